"""Demand per zone and hour: what is usual, what stands out, and what to expect next."""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.columns import DEFAULT_MONTH, DEFAULT_YEAR, PICKUP_ZONE
from farelens.operators import aggregates, cleaning
from farelens.plans.common import VALID_TRIPS_SQL, trips_by_month


def _every_zone_hour(spark: SparkSession, data_dir: str, year: int, month: int) -> DataFrame:
    """Valid trips of every zone in every hour of the month."""
    valid = cleaning.valid_trips(trips_by_month(spark, data_dir), year, month)
    return aggregates.every_zone_hour(aggregates.zone_hour_sums(valid), date(year, month, 1), 24 * monthrange(year, month)[1])


def _median(values: Column) -> Column:
    """The median of a short array; the mean of the middle two if their number is even."""
    ordered, size = F.sort_array(values), F.size(values)
    middle = F.element_at(ordered, F.floor((size + 1) / 2).cast("int")) + F.element_at(ordered, F.floor(size / 2 + 1).cast("int"))
    return middle / 2


def unusual_zone_hours(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH, limit: float = 5
) -> DataFrame:
    """Trips of every zone and hour against what is usual for the zone at that hour of the week.

    Usual is the median over the month's weeks, and its deviation the median
    distance from it. An hour is unusual if it differs by more than ``limit``
    times the largest of that deviation, the deviation that chance alone would
    give such a count, and 1.
    """
    week_hour = (F.col("hour") % 168).alias("week_hour")
    counts = F.collect_list(F.struct("transaction_date", "transaction_hour", "trip_count"))  # one for each week
    weeks = _every_zone_hour(spark, data_dir, year, month).groupBy(PICKUP_ZONE, week_hour).agg(counts.alias("hours"))
    weeks = weeks.withColumn("usual_count", _median(F.col("hours.trip_count")))
    distances = F.transform("hours.trip_count", lambda n: F.abs(n - F.col("usual_count")))
    weeks = weeks.withColumn("usual_deviation", _median(distances)).withColumn("h", F.explode("hours"))
    expected = F.greatest("usual_deviation", F.sqrt("usual_count"), F.lit(1.0))
    return weeks.select(
        PICKUP_ZONE,
        "h.*",
        "usual_count",
        "usual_deviation",
        (F.abs(F.col("h.trip_count") - F.col("usual_count")) > limit * expected).alias("unusual"),
    )


UNUSUAL_ZONE_HOURS_SQL = f"""
WITH v AS (SELECT CAST(PULocationID AS VARCHAR) AS zone, date_trunc('hour', tpep_pickup_datetime) AS h
           FROM ({VALID_TRIPS_SQL}) t),
g AS (SELECT zone, h FROM (SELECT DISTINCT zone FROM v) z,
      (SELECT unnest(generate_series(TIMESTAMP '2024-09-01', TIMESTAMP '2024-09-30 23:00:00', INTERVAL 1 HOUR)) AS h) s),
c AS (SELECT g.zone, g.h, count(v.h) AS n FROM g LEFT JOIN v ON v.zone = g.zone AND v.h = g.h GROUP BY 1, 2),
u AS (SELECT *, median(n) OVER (PARTITION BY zone, dayofweek(h), hour(h)) AS usual FROM c),
d AS (SELECT *, median(abs(n - usual)) OVER (PARTITION BY zone, dayofweek(h), hour(h)) AS deviation FROM u)
SELECT zone AS PULocationID, CAST(h AS DATE) AS transaction_date, CAST(hour(h) AS INTEGER) AS transaction_hour,
       n AS trip_count, usual AS usual_count, deviation AS usual_deviation,
       abs(n - usual) > 5 * greatest(deviation, sqrt(usual), 1) AS unusual
FROM d
"""


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH, weeks: int = 3, weight: float = 6
) -> DataFrame:
    """Trips to expect in each zone and hour after the month's first ``weeks``, and how many there were.

    Only those first weeks count. A zone's trips at the same hour of the week are
    averaged with what its total would give if it followed the hours of all zones
    together; that counts as much as ``weight`` weeks. It steadies quiet zones,
    whose few trips say little about a single hour.
    """
    past = F.col("hour") < 168 * weeks
    every = _every_zone_hour(spark, data_dir, year, month).withColumn("week_hour", F.col("hour") % 168)
    learnt = every.where(past).groupBy(PICKUP_ZONE, "week_hour").agg(F.sum("trip_count").alias("seen"))
    zones = learnt.groupBy(PICKUP_ZONE).agg(F.sum("seen").alias("of_zone")).where("of_zone > 0")
    hours = learnt.groupBy("week_hour").agg(F.sum("seen").alias("of_hour"))
    total = learnt.agg(F.sum("seen")).first()[0] or 1
    profile = F.col("of_zone") * F.col("of_hour") / total / weeks
    forecast = (F.col("seen") + weight * profile) / (weeks + weight)
    return every.where(~past).join(learnt, [PICKUP_ZONE, "week_hour"]).join(zones, PICKUP_ZONE).join(hours, "week_hour").select(
        PICKUP_ZONE, "transaction_date", "transaction_hour", "trip_count", forecast.alias("forecast")
    )
