"""Jobs over the side tables: zones, weather, holidays and the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.columns import PICKUP
from farelens.operators import enrichment
from farelens.plans.common import CLEAN_WEATHER_SQL, checked_trips
from farelens.sources.readers import read_holidays, read_weather, read_zones


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone id as text and its borough, ready to join to cleaned trips."""
    return enrichment.zone_dimension(read_zones(spark, data_dir))


ZONE_DIMENSION_SQL = "SELECT CAST(LocationID AS VARCHAR) AS LocationID, Borough FROM zones"


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather sheet with scrubbed text, numeric precipitation (missing
    as zero) and each day's weather type."""
    return enrichment.clean_weather(read_weather(spark, data_dir))



def weather_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather days whose precipitation text is not a usable number."""
    return enrichment.weather_parse_failures(read_weather(spark, data_dir))


WEATHER_PARSE_FAILURES_SQL = """
SELECT obs_date, Precipitation AS raw_precipitation, cleaned AS cleaned_text
FROM (SELECT obs_date, Precipitation,
             trim(replace(replace(replace(replace(Precipitation, chr(202), ''), chr(194), ''),
                                  chr(8239), ''), chr(160), ''), ' ') AS cleaned
      FROM weather) w
WHERE Precipitation IS NULL OR TRY_CAST(cleaned AS DOUBLE) IS NULL OR CAST(TRY_CAST(cleaned AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')
"""


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday, weekend and holiday flags for every pickup date of the raw
    trips. Dates are distinct per task before the shuffle, so the shuffle
    carries a few rows per task."""
    trips = checked_trips(spark, data_dir)
    dates = trips.select(F.to_date(PICKUP).alias("transaction_date")).distinct()
    return enrichment.calendar_flags(dates, read_holidays(spark, data_dir))


CALENDAR_FLAGS_SQL = """
SELECT d AS transaction_date,
       CAST(isodow(d) - 1 AS INTEGER) AS transaction_week_day,
       coalesce(isodow(d) >= 6, false) AS weekend,
       EXISTS (SELECT 1 FROM holidays h WHERE h.holiday_date = d) AS is_holiday
FROM (SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS d FROM trips) t
"""


def dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of zones, weather and holidays that are NULL or repeated, with
    their number of rows. An empty result means the dimensions join safely."""
    return (
        enrichment.key_problems(read_zones(spark, data_dir), "LocationID", "zones")
        .unionByName(enrichment.key_problems(read_weather(spark, data_dir), "obs_date", "weather"))
        .unionByName(enrichment.key_problems(read_holidays(spark, data_dir), "holiday_date", "holidays"))
    )


DIMENSION_KEY_CHECK_SQL = """
SELECT 'zones' AS table_name, CAST(LocationID AS VARCHAR) AS key_value, count(*) AS occurrences
FROM zones GROUP BY LocationID HAVING LocationID IS NULL OR count(*) > 1
UNION ALL
SELECT 'weather', strftime(obs_date, '%Y-%m-%d'), count(*)
FROM weather GROUP BY obs_date HAVING obs_date IS NULL OR count(*) > 1
UNION ALL
SELECT 'holidays', strftime(holiday_date, '%Y-%m-%d'), count(*)
FROM holidays GROUP BY holiday_date HAVING holiday_date IS NULL OR count(*) > 1
"""
