"""Grouped means and counts, and the zone-hour statistics.

Aggregations are single ``groupBy().agg()`` calls: Spark aggregates each
partition first (map-side combine) and shuffles only one partial row per
group and partition, so a zone holding a large share of all trips costs no
more shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.columns import AMOUNT, DISTANCE, PICKUP, PICKUP_ZONE


def group_means(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """``mean_<col>`` of each column per group."""
    return df.groupBy(*keys).agg(*[F.avg(c).alias(f"mean_{c}") for c in cols])


def group_counts(df: DataFrame, keys: Sequence[str], name: str = "count_of_transactions") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def join_aggregates(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join of two aggregates on their keys, which appear once.

    A group whose key holds a NULL on both sides is dropped (NULL never
    equals NULL). Prefer one ``agg`` with all measures where both sides come
    from the same input: that scans and shuffles once.
    """
    return left.join(right, list(keys), "inner")


def zone_hour_stats(valid: DataFrame, with_year: bool = False) -> DataFrame:
    """Mean distance, mean amount and trip count per pickup zone, date and hour.

    ``valid`` holds valid trips with the raw integer zone id. The grouping key
    is the narrow (zone id, date, hour); the zone's text form and the month and
    day, which follow from the date, are added after the aggregation so the
    shuffle carries as little as possible.
    """
    grouped = valid.groupBy(
        F.col(PICKUP_ZONE).alias("_zone"),
        F.to_date(PICKUP).alias("transaction_date"),
        F.hour(PICKUP).alias("transaction_hour"),
    ).agg(
        F.avg(DISTANCE).alias("mean_trip_distance"),
        F.avg(AMOUNT).alias("mean_total_amount"),
        F.count(F.lit(1)).alias("count_of_transactions"),
    )
    cols = [
        F.col("_zone").cast("string").alias("PULocationID"),
        "transaction_date",
        F.month("transaction_date").alias("transaction_month"),
        F.dayofmonth("transaction_date").alias("transaction_day"),
        "transaction_hour",
        "mean_trip_distance",
        "mean_total_amount",
        "count_of_transactions",
    ]
    if with_year:
        cols.append(F.year("transaction_date").alias("transaction_year"))
    return grouped.select(*cols)


def zone_hour_sums(valid: DataFrame) -> DataFrame:
    """Per (zone id, date, hour): trip count and the sums behind the means.

    Sums re-aggregate exactly to any coarser grain (borough, day), so a
    dimension can be joined to this small result instead of to raw trips.
    """
    return valid.groupBy(
        F.col(PICKUP_ZONE),
        F.to_date(PICKUP).alias("transaction_date"),
        F.hour(PICKUP).alias("transaction_hour"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(DISTANCE).alias("sum_trip_distance"),
        F.sum(AMOUNT).alias("sum_total_amount"),
    )


def every_zone_hour(sums: DataFrame, first: date, hours: int) -> DataFrame:
    """The zones of ``zone_hour_sums`` in each of ``hours`` hours from ``first`` on, quiet ones included.

    Returns the zone as text, ``hour`` (from 0), ``transaction_date``,
    ``transaction_hour``, ``trip_count`` and ``amount`` (NULL without trips). Its
    size is that of the calendar, whatever the number of trips.
    """
    zone = F.col(PICKUP_ZONE).cast("string").alias(PICKUP_ZONE)
    hour = F.datediff("transaction_date", F.lit(first)) * 24 + F.col("transaction_hour")
    busy = sums.select(zone, hour.alias("hour"), "trip_count", F.col("sum_total_amount").alias("amount"))
    every = sums.select(zone).distinct().withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))))
    return every.join(busy, [PICKUP_ZONE, "hour"], "left").select(
        PICKUP_ZONE,
        "hour",
        F.date_add(F.lit(first), F.floor(F.col("hour") / 24).cast("int")).alias("transaction_date"),
        (F.col("hour") % 24).alias("transaction_hour"),
        F.coalesce("trip_count", F.lit(0)).alias("trip_count"),
        "amount",
    )


def daily_sums(valid: DataFrame) -> DataFrame:
    """Per pickup date: trip count and the sums of distance and amount."""
    return valid.groupBy(F.to_date(PICKUP).alias("transaction_date")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(DISTANCE).alias("sum_trip_distance"),
        F.sum(AMOUNT).alias("sum_total_amount"),
    )
