"""Pieces shared by the named jobs: checked inputs and the SQL statements of
a valid trip and of the zone-hour statistics.

Each job module keeps, beside a job, a SQL statement of the same result over
views named ``trips``, ``zones``, ``weather`` and ``holidays``. The
statements use only SQL that DuckDB runs, so tests can compare every job with
an independent engine. DuckDB reads a NaN from these Parquet files in a way
its ``isnan`` misses inside filters, so the statements test NaN as text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.sources.readers import read_trips
from farelens.sources.schema_check import require_trip_schema


def checked_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips, after checking the nine columns the cleaning needs."""
    return require_trip_schema(read_trips(spark, data_dir))


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked trips for a job on one month, with the partition columns of a
    table stored by month, so that only this month is read."""
    return require_trip_schema(read_trips(spark, data_dir, with_partitions=True))


def months_of(stored: DataFrame, loaded: DataFrame, year: str, month: str) -> DataFrame:
    """The rows of ``stored`` in the months that ``loaded`` has.

    A folder partitioned by month may also hold months of earlier loads. There
    are few months, so they become a filter that prunes whole partitions.
    """
    months = loaded.select(year, month).distinct().collect()
    return stored.where(
        reduce(
            lambda some, m: some | (F.col(year).eqNullSafe(m[0]) & F.col(month).eqNullSafe(m[1])), months, F.lit(False)
        )
    )


# A valid trip of September 2024: amount strictly between 0 and 350, none of
# the nine columns NULL or NaN, pickup in the month, passengers above 0.
VALID_TRIPS_SQL = """
SELECT *
FROM trips
WHERE total_amount > 0 AND total_amount < 350
  AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND passenger_count IS NOT NULL
  AND trip_distance IS NOT NULL AND NOT CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')
  AND RatecodeID IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND payment_type IS NOT NULL
  AND total_amount IS NOT NULL AND NOT CAST(total_amount AS VARCHAR) IN ('nan', '-nan')
  AND tpep_pickup_datetime >= TIMESTAMP '2024-09-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2024-10-01 00:00:00'
  AND passenger_count > 0
"""

# The same without the month rule.
VALID_TRIPS_ANY_MONTH_SQL = """
SELECT *
FROM trips
WHERE total_amount > 0 AND total_amount < 350
  AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND passenger_count IS NOT NULL
  AND trip_distance IS NOT NULL AND NOT CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')
  AND RatecodeID IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  AND payment_type IS NOT NULL
  AND total_amount IS NOT NULL AND NOT CAST(total_amount AS VARCHAR) IN ('nan', '-nan')
  AND passenger_count > 0
"""

# Zone-hour statistics over the valid trips of September 2024.
ZONE_HOUR_STATS_SQL = f"""
SELECT CAST(PULocationID AS VARCHAR) AS PULocationID,
       CAST(tpep_pickup_datetime AS DATE) AS transaction_date,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS transaction_month,
       CAST(day(tpep_pickup_datetime) AS INTEGER) AS transaction_day,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS transaction_hour,
       avg(trip_distance) AS mean_trip_distance,
       avg(total_amount) AS mean_total_amount,
       count(*) AS count_of_transactions
FROM ({VALID_TRIPS_SQL}) v
GROUP BY 1, 2, 3, 4, 5
"""

# Cleaned weather: scrubbed text, precipitation as a float with missing
# values as zero, and the day's weather type.
CLEAN_WEATHER_SQL = """
SELECT obs_date,
       trim(replace(replace(replace(replace(station, chr(202), ''), chr(194), ''), chr(8239), ''), chr(160), ''), ' ')
           AS station,
       max_temp, min_temp, avg_wind,
       CAST(coalesce(CASE WHEN CAST(p AS VARCHAR) IN ('nan', '-nan') THEN 0 ELSE p END, 0) AS FLOAT) AS Precipitation,
       CASE WHEN coalesce(CASE WHEN CAST(p AS VARCHAR) IN ('nan', '-nan') THEN 0 ELSE p END, 0) = 0 THEN 'sunny'
            WHEN coalesce(CASE WHEN CAST(p AS VARCHAR) IN ('nan', '-nan') THEN 0 ELSE p END, 0) < CAST(0.1 AS DOUBLE) THEN 'cloudy'
            ELSE 'rainy' END AS Weather_Type
FROM (SELECT *,
             TRY_CAST(trim(replace(replace(replace(replace(Precipitation, chr(202), ''), chr(194), ''),
                                           chr(8239), ''), chr(160), ''), ' ') AS FLOAT) AS p
      FROM weather) w
"""
