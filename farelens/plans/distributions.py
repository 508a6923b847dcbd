"""Distribution profiles of the raw trips: histograms and time-order profiles.

These are the data behind the exploration charts: each returns the binned
counts as a DataFrame instead of collecting values for plotting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.columns import AMOUNT, AMOUNT_EXTREME, DISTANCE, PASSENGERS, PICKUP
from farelens.operators import profiling
from farelens.plans.audits import TRIP_NUMERIC_COLUMNS, trip_numeric_columns
from farelens.plans.common import checked_trips

HISTOGRAM_BINS = 60
PROFILE_BUCKETS = 100


def trip_numeric_histograms(spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of every numeric trip column, outliers included."""
    trips = checked_trips(spark, data_dir)
    return profiling.numeric_histograms(trips, trip_numeric_columns(trips), bins)


def _histogram_sql(values_sql: str, bins: int = HISTOGRAM_BINS) -> str:
    """Equal-width histogram of ``values_sql`` (column_name, x), every bin."""
    return f"""
WITH vals AS (SELECT column_name, x FROM ({values_sql}) s WHERE x IS NOT NULL AND NOT CAST(x AS VARCHAR) IN ('nan', '-nan')),
r0 AS (SELECT column_name, min(x) AS lo0, max(x) AS hi0 FROM vals GROUP BY column_name),
r AS (SELECT column_name,
             CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
      FROM r0),
b AS (SELECT v.column_name, least({bins - 1}, CAST(floor((v.x - r.lo) / (r.hi - r.lo) * {bins}) AS INTEGER)) AS bin
      FROM vals v JOIN r ON v.column_name = r.column_name),
c AS (SELECT column_name, bin, count(*) AS n FROM b GROUP BY 1, 2),
g AS (SELECT column_name, lo, hi, CAST(i AS INTEGER) AS bin FROM r, range({bins}) t(i))
SELECT g.column_name, g.bin,
       g.lo + CAST(g.bin AS DOUBLE) * (g.hi - g.lo) / {float(bins)} AS bin_lo,
       g.lo + CAST(g.bin + 1 AS DOUBLE) * (g.hi - g.lo) / {float(bins)} AS bin_hi,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c ON g.column_name = c.column_name AND g.bin = c.bin
"""


# 60-bin histograms of every numeric trip column.
TRIP_NUMERIC_HISTOGRAMS_SQL = _histogram_sql(
    "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM trips" for c in TRIP_NUMERIC_COLUMNS)
)


def negative_amount_distance_histogram(
    spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Histogram of distance among trips charged a negative amount, over
    that subset's own range."""
    trips = checked_trips(spark, data_dir)
    return profiling.filtered_histogram(trips, DISTANCE, F.col(AMOUNT) < 0, bins)


NEGATIVE_AMOUNT_DISTANCE_HISTOGRAM_SQL = f"""
SELECT bin, bin_lo, bin_hi, n FROM ({_histogram_sql(
    "SELECT 'trip_distance' AS column_name, trip_distance AS x FROM trips WHERE total_amount < 0")}) h
"""


def amount_position_profile(spark: SparkSession, data_dir: str, buckets: int = PROFILE_BUCKETS) -> DataFrame:
    """Count, min, max and mean amount per equal pickup-time bucket, for
    amounts below 1000; far-off pickups stretch the range."""
    trips = checked_trips(spark, data_dir)
    return profiling.position_profile(trips, AMOUNT, PICKUP, F.col(AMOUNT) < F.lit(AMOUNT_EXTREME), buckets)


def _profile_sql(where: str, buckets: int = PROFILE_BUCKETS) -> str:
    return f"""
WITH s AS (SELECT epoch_us(tpep_pickup_datetime) AS t, total_amount AS v FROM trips WHERE {where}),
r AS (SELECT min(t) AS lo, max(t) AS hi FROM s)
SELECT CAST(CASE WHEN r.hi = r.lo THEN 0
                 ELSE least({buckets - 1}, floor(CAST(s.t - r.lo AS DOUBLE) / CAST(r.hi - r.lo AS DOUBLE) * {buckets}))
            END AS INTEGER) AS bucket,
       count(*) AS trip_count,
       min(v) AS min_total_amount,
       max(v) AS max_total_amount,
       avg(v) AS mean_total_amount
FROM s, r
GROUP BY 1
"""


AMOUNT_POSITION_PROFILE_SQL = _profile_sql("total_amount < 1000")


def missing_passenger_amount_profile(
    spark: SparkSession, data_dir: str, buckets: int = PROFILE_BUCKETS
) -> DataFrame:
    """The pickup-time profile of in-range amounts for trips whose passenger
    count is missing."""
    trips = checked_trips(spark, data_dir)
    return profiling.missing_profile(trips, PASSENGERS, AMOUNT, PICKUP, buckets)


MISSING_PASSENGER_AMOUNT_PROFILE_SQL = _profile_sql(
    "total_amount > 0 AND total_amount < 350 AND passenger_count IS NULL"
)
