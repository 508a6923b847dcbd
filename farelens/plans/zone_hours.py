"""Jobs over valid trips: the cleaned table and the zone-hour statistics.

All of them share one plan shape: a Parquet scan with the cleaning filters
pushed down and only the needed columns read, a partial aggregation in each
task, one shuffle of partial rows, and a final aggregation. Dimensions are
joined after aggregating, so the join sees a few thousand rows.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.columns import (
    AMOUNT,
    DEFAULT_MONTH,
    DEFAULT_YEAR,
    DISTANCE,
    PICKUP,
    PICKUP_ZONE,
    ZONE_HOUR_COLUMNS,
)
from farelens.operators import aggregates, cleaning, enrichment, profiling
from farelens.plans.common import (
    VALID_TRIPS_ANY_MONTH_SQL,
    VALID_TRIPS_SQL,
    ZONE_HOUR_STATS_SQL,
    checked_trips,
    months_of,
    trips_by_month,
)
from farelens.functions.predicates import in_month
from farelens.runtime import cut_lineage, stable_dir
from farelens.sources.readers import read_zones
from farelens.sources.sinks import read_partitioned, write_partitions


def clean_trips(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Valid trips of one month, ids as text, pickup date parts added."""
    return cleaning.clean_trips(trips_by_month(spark, data_dir), year, month)


CLEAN_TRIPS_SQL = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       CAST(RatecodeID AS VARCHAR) AS RatecodeID,
       CAST(PULocationID AS VARCHAR) AS PULocationID,
       CAST(DOLocationID AS VARCHAR) AS DOLocationID,
       CAST(payment_type AS VARCHAR) AS payment_type,
       total_amount,
       CAST(tpep_pickup_datetime AS DATE) AS transaction_date,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS transaction_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS transaction_month,
       CAST(day(tpep_pickup_datetime) AS INTEGER) AS transaction_day,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS transaction_hour
FROM ({VALID_TRIPS_SQL}) v
"""


def zone_hour_stats(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Per pickup zone, date and hour of the month: mean distance, mean
    amount and number of valid trips. Hours without trips are absent."""
    valid = cleaning.valid_trips(trips_by_month(spark, data_dir), year, month)
    return aggregates.zone_hour_stats(valid)


# Columns of the month-partitioned zone-hour folder, partition columns last.
_MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("PULocationID", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("transaction_day", T.IntegerType()),
        T.StructField("transaction_hour", T.IntegerType()),
        T.StructField("mean_trip_distance", T.DoubleType()),
        T.StructField("mean_total_amount", T.DoubleType()),
        T.StructField("count_of_transactions", T.LongType()),
        T.StructField("transaction_year", T.IntegerType()),
        T.StructField("transaction_month", T.IntegerType()),
    ]
)


def valid_months(trips: DataFrame) -> DataFrame:
    """The pickup months that have valid trips."""
    return (
        cleaning.valid_trips(trips, None, None)
        .select(F.year(PICKUP).alias("transaction_year"), F.month(PICKUP).alias("transaction_month"))
        .distinct()
    )


def write_zone_hour_stats_monthly(trips: DataFrame, path: str, resume: bool = False) -> DataFrame:
    """Zone-hour statistics of valid trips of every month, written to
    ``path`` partitioned by transaction_year and transaction_month.

    The trips are read once for all months. Each month is then committed on its
    own and replaces what the folder had of it, so its rows are present once
    after any number of runs. With ``resume``, months that the folder already
    has are not computed again: use it after a stopped run over the same trips.
    Returns the statistics that were written.
    """
    valid = cleaning.valid_trips(trips, None, None)
    months = ["transaction_year", "transaction_month"]
    if resume:
        for year, month in stored_statistics(trips.sparkSession, path).select(months).distinct().collect():
            valid = valid.where(~in_month(PICKUP, trips.schema[PICKUP].dataType, year, month))
    stats = cut_lineage(aggregates.zone_hour_stats(valid, with_year=True).select(*_MONTHLY_SCHEMA.names))
    for year, month in sorted(stats.select(months).distinct().collect()):
        write_partitions(stats.where((F.col(months[0]) == year) & (F.col(months[1]) == month)), path, months)
    return stats


def stored_statistics(spark: SparkSession, path: str) -> DataFrame:
    """What the folder of monthly statistics has; nothing if it does not exist yet."""
    try:
        return read_partitioned(spark, path, _MONTHLY_SCHEMA)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _MONTHLY_SCHEMA)


def zone_hour_stats_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """Zone-hour statistics for every pickup month present, kept in a folder
    partitioned by year and month; returns the months of these trips.
    ``resume`` finishes a stopped run without redoing its finished months."""
    path = output_dir or stable_dir(spark, "zone_hour_stats_monthly", data_dir)
    trips = trips_by_month(spark, data_dir)
    written = write_zone_hour_stats_monthly(trips, path, resume)
    months = valid_months(trips) if resume else written
    stored = months_of(stored_statistics(spark, path), months, "transaction_year", "transaction_month")
    return stored.select(*ZONE_HOUR_COLUMNS, "transaction_year")


ZONE_HOUR_STATS_MONTHLY_SQL = f"""
SELECT CAST(PULocationID AS VARCHAR) AS PULocationID,
       CAST(tpep_pickup_datetime AS DATE) AS transaction_date,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS transaction_month,
       CAST(day(tpep_pickup_datetime) AS INTEGER) AS transaction_day,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS transaction_hour,
       avg(trip_distance) AS mean_trip_distance,
       avg(total_amount) AS mean_total_amount,
       count(*) AS count_of_transactions,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS transaction_year
FROM ({VALID_TRIPS_ANY_MONTH_SQL}) v
GROUP BY 1, 2, 3, 4, 5, 9
"""


def borough_hour_stats(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Per borough, pickup date and hour: valid trips, mean distance and mean
    amount. Unmatched zones and NULL boroughs form the NULL borough.

    Trips are first summed per zone-hour (partial aggregation absorbs busy
    zones); the zone lookup is then joined to that small result and the
    sums are rolled up to boroughs.
    """
    valid = cleaning.valid_trips(trips_by_month(spark, data_dir), year, month)
    sums = enrichment.join_zones(aggregates.zone_hour_sums(valid), read_zones(spark, data_dir))
    return sums.groupBy("Borough", "transaction_date", "transaction_hour").agg(
        F.sum("trip_count").alias("trip_count"),
        (F.sum("sum_trip_distance") / F.sum("trip_count")).alias("mean_trip_distance"),
        (F.sum("sum_total_amount") / F.sum("trip_count")).alias("mean_total_amount"),
    )


BOROUGH_HOUR_STATS_SQL = f"""
SELECT z.Borough AS Borough,
       CAST(v.tpep_pickup_datetime AS DATE) AS transaction_date,
       CAST(hour(v.tpep_pickup_datetime) AS INTEGER) AS transaction_hour,
       count(*) AS trip_count,
       avg(v.trip_distance) AS mean_trip_distance,
       avg(v.total_amount) AS mean_total_amount
FROM ({VALID_TRIPS_SQL}) v
LEFT JOIN zones z ON z.LocationID = v.PULocationID
GROUP BY 1, 2, 3
"""


def weekday_hour_demand(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Valid trips and mean amount and distance per weekday (Monday 0) and
    hour of the pickup."""
    valid = cleaning.valid_trips(trips_by_month(spark, data_dir), year, month)
    return valid.groupBy(
        F.weekday(F.col(PICKUP)).alias("transaction_week_day"),
        F.hour(PICKUP).alias("transaction_hour"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg(AMOUNT).alias("mean_total_amount"),
        F.avg(DISTANCE).alias("mean_trip_distance"),
    )


WEEKDAY_HOUR_DEMAND_SQL = f"""
SELECT CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS transaction_week_day,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS transaction_hour,
       count(*) AS trip_count,
       avg(total_amount) AS mean_total_amount,
       avg(trip_distance) AS mean_trip_distance
FROM ({VALID_TRIPS_SQL}) v
GROUP BY 1, 2
"""


def top_pickup_zones(
    spark: SparkSession, data_dir: str, n: int = 10, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """The ``n`` pickup zones with the most valid trips (ties by zone id),
    with zone name and borough.

    Counts per zone are one row per zone after partial aggregation; the
    ordered limit keeps a top-n per task, and only the n winners meet the
    zone lookup.
    """
    valid = cleaning.valid_trips(trips_by_month(spark, data_dir), year, month)
    counts = valid.groupBy(PICKUP_ZONE).agg(F.count(F.lit(1)).alias("trip_count"))
    top = counts.orderBy(F.desc("trip_count"), F.asc(PICKUP_ZONE)).limit(n)
    # At most n rows reach this window.
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc("trip_count"), F.asc(PICKUP_ZONE))).cast("int"),
    )
    named = enrichment.join_zones(ranked, read_zones(spark, data_dir), zone_cols=("Zone", "Borough"))
    return named.select("rank", PICKUP_ZONE, "trip_count", "Zone", "Borough")


TOP_PICKUP_ZONES_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, PULocationID, trip_count, z.Zone AS Zone, z.Borough AS Borough
FROM (SELECT PULocationID, count(*) AS trip_count,
             row_number() OVER (ORDER BY count(*) DESC, PULocationID ASC) AS rank
      FROM ({VALID_TRIPS_SQL}) v
      GROUP BY PULocationID) c
LEFT JOIN zones z ON z.LocationID = c.PULocationID
WHERE rank <= 10
"""


def zone_fare_quantiles(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Per pickup zone: exact valid-trip count and approximate median and
    90th percentile of the amount, each an amount of that zone's trips.

    Quantile sketches of bounded size are built per task and zone and merged
    in two levels, so a zone holding a third of all trips is never gathered
    in one task, nor are all of its sketches."""
    valid = cleaning.valid_trips(trips_by_month(spark, data_dir), year, month)
    per_zone = profiling.grouped_quantiles(valid, F.col(PICKUP_ZONE), AMOUNT, (0.5, 0.9))
    return per_zone.select(
        F.col("_key").cast("string").alias(PICKUP_ZONE),
        "trip_count",
        F.col("q0").alias("median_total_amount"),
        F.col("q1").alias("p90_total_amount"),
    )


def modelling_distinct_counts(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Exact distinct values of each candidate categorical feature over valid
    trips, NULL counted as a value.

    Every valid trip falls in exactly one zone-hour row, so the distinct
    values are counted over the much smaller zone-hour aggregate.
    """
    valid = cleaning.valid_trips(trips_by_month(spark, data_dir), year, month)
    stats = aggregates.zone_hour_stats(valid)
    return profiling.distinct_counts(
        stats, ["PULocationID", "transaction_month", "transaction_day", "transaction_hour"]
    )


MODELLING_DISTINCT_COUNTS_SQL = f"""
SELECT count(DISTINCT CAST(PULocationID AS VARCHAR)) + max(CASE WHEN PULocationID IS NULL THEN 1 ELSE 0 END)
           AS PULocationID,
       count(DISTINCT month(tpep_pickup_datetime)) AS transaction_month,
       count(DISTINCT day(tpep_pickup_datetime)) AS transaction_day,
       count(DISTINCT hour(tpep_pickup_datetime)) AS transaction_hour
FROM ({VALID_TRIPS_SQL}) v
"""


def borough_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per borough over every raw trip, largest first (ties by
    borough, NULL last). Unmatched zones and NULL boroughs count under NULL,
    apart from the label 'Unknown'.

    Trips are counted per zone first (one partial row per zone and task), the
    lookup is joined to those counts and they are rolled up to boroughs.
    """
    return enrichment.pickups_by_borough(checked_trips(spark, data_dir), read_zones(spark, data_dir))


BOROUGH_PICKUPS_SQL = """
SELECT z.Borough AS Borough, count(*) AS Pickup_Count
FROM trips t LEFT JOIN zones z ON z.LocationID = t.PULocationID
GROUP BY 1
ORDER BY 2 DESC, 1 ASC NULLS LAST
"""


def unmatched_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zone ids with no row in the zone lookup, with their trip counts
    (a NULL id is one value)."""
    trips = checked_trips(spark, data_dir)
    per_zone = trips.groupBy(PICKUP_ZONE).agg(F.count(F.lit(1)).alias("trip_count"))
    zones = enrichment.checked_dimension(read_zones(spark, data_dir).select("LocationID"), "LocationID", "zones")
    return per_zone.join(zones, per_zone[PICKUP_ZONE] == zones["LocationID"], "left_anti")


UNMATCHED_PICKUP_ZONES_SQL = """
SELECT PULocationID, count(*) AS trip_count
FROM trips t
WHERE NOT EXISTS (SELECT 1 FROM zones z WHERE z.LocationID = t.PULocationID)
GROUP BY 1
"""


def zone_pair_flows(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Origin-destination matrix of valid trips: per (pickup zone, drop-off
    zone) the trip count and mean distance and amount. At most zones^2 groups,
    each reduced in every task before the shuffle."""
    valid = cleaning.valid_trips(trips_by_month(spark, data_dir), year, month)
    return valid.groupBy(PICKUP_ZONE, "DOLocationID").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg(DISTANCE).alias("mean_trip_distance"),
        F.avg(AMOUNT).alias("mean_total_amount"),
    )


ZONE_PAIR_FLOWS_SQL = f"""
SELECT PULocationID, DOLocationID, count(*) AS trip_count,
       avg(trip_distance) AS mean_trip_distance, avg(total_amount) AS mean_total_amount
FROM ({VALID_TRIPS_SQL}) v
GROUP BY 1, 2
"""


def borough_day_fare_trend(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Per borough and pickup date: valid trips and mean amount, to follow
    demand per borough through the month. Zone-day sums are joined to the
    zone lookup and rolled up; unmatched zones form the NULL borough."""
    valid = cleaning.valid_trips(trips_by_month(spark, data_dir), year, month)
    per_zone_day = valid.groupBy(PICKUP_ZONE, F.to_date(PICKUP).alias("transaction_date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(AMOUNT).alias("amount")
    )
    named = enrichment.join_zones(per_zone_day, read_zones(spark, data_dir))
    return named.groupBy("Borough", "transaction_date").agg(
        F.sum("n").alias("trip_count"), (F.sum("amount") / F.sum("n")).alias("mean_total_amount")
    )


BOROUGH_DAY_FARE_TREND_SQL = f"""
SELECT z.Borough AS Borough, CAST(v.tpep_pickup_datetime AS DATE) AS transaction_date,
       count(*) AS trip_count, avg(v.total_amount) AS mean_total_amount
FROM ({VALID_TRIPS_SQL}) v
LEFT JOIN zones z ON z.LocationID = v.PULocationID
GROUP BY 1, 2
"""


def zone_hour_history_features(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Demand and fares of every pickup zone in every hour of the month, quiet
    hours included, with what was known of them before the hour began.

    That is the zone's trips one day and one week earlier (NULL before the
    month), and the trips and their mean amount over the last 24 hours.
    Trips are summed per zone and hour first. A zone then has at most one entry
    for each hour of the month, whatever its number of trips, so one task can
    fill in its quiet hours and look back.
    """
    first = date(year, month, 1)
    sums = aggregates.zone_hour_sums(cleaning.valid_trips(trips_by_month(spark, data_dir), year, month))
    every = aggregates.every_zone_hour(sums, first, 24 * monthrange(year, month)[1])
    zone = Window.partitionBy(PICKUP_ZONE).orderBy("hour")
    last_day = zone.rowsBetween(-24, -1)
    recent = F.coalesce(F.sum("trip_count").over(last_day), F.lit(0))
    return every.select(
        PICKUP_ZONE,
        "transaction_date",
        "transaction_hour",
        "trip_count",
        F.try_divide("amount", "trip_count").alias("mean_total_amount"),
        F.lag("trip_count", 24).over(zone).alias("trips_day_before"),
        F.lag("trip_count", 168).over(zone).alias("trips_week_before"),
        recent.alias("trips_last_24h"),
        F.try_divide(F.sum("amount").over(last_day), recent).alias("mean_amount_last_24h"),
    )


ZONE_HOUR_HISTORY_FEATURES_SQL = f"""
WITH v AS (SELECT CAST(PULocationID AS VARCHAR) AS zone, date_trunc('hour', tpep_pickup_datetime) AS h, total_amount
           FROM ({VALID_TRIPS_SQL}) t),
g AS (SELECT zone, h FROM (SELECT DISTINCT zone FROM v) z,
      (SELECT unnest(generate_series(TIMESTAMP '2024-09-01', TIMESTAMP '2024-09-30 23:00:00', INTERVAL 1 HOUR)) AS h) s),
c AS (SELECT g.zone, g.h, count(v.h) AS n, avg(v.total_amount) AS mean, sum(v.total_amount) AS amount
      FROM g LEFT JOIN v ON v.zone = g.zone AND v.h = g.h GROUP BY 1, 2)
SELECT c.zone AS PULocationID, CAST(c.h AS DATE) AS transaction_date, CAST(hour(c.h) AS INTEGER) AS transaction_hour,
       c.n AS trip_count, c.mean AS mean_total_amount, d.n AS trips_day_before, w.n AS trips_week_before,
       (SELECT CAST(coalesce(sum(l.n), 0) AS BIGINT) FROM c l
        WHERE l.zone = c.zone AND l.h < c.h AND l.h >= c.h - INTERVAL 24 HOUR) AS trips_last_24h,
       (SELECT sum(l.amount) / sum(l.n) FROM c l
        WHERE l.zone = c.zone AND l.h < c.h AND l.h >= c.h - INTERVAL 24 HOUR AND l.n > 0) AS mean_amount_last_24h
FROM c
LEFT JOIN c d ON d.zone = c.zone AND d.h = c.h - INTERVAL 24 HOUR
LEFT JOIN c w ON w.zone = c.zone AND w.h = c.h - INTERVAL 168 HOUR
"""
