"""How cabs move: trips under way, waits for the next passenger, and where trips lead."""

from __future__ import annotations

from calendar import monthrange
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.columns import DEFAULT_MONTH, DEFAULT_YEAR, DROPOFF, DROPOFF_ZONE, PICKUP, PICKUP_ZONE
from farelens.functions.dates import epoch_micros
from farelens.operators import cleaning
from farelens.plans.common import VALID_TRIPS_ANY_MONTH_SQL, VALID_TRIPS_SQL, checked_trips, trips_by_month
from farelens.runtime import cut_lineage

_MINUTE = 60_000_000  # microseconds


def trips_under_way(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Trips under way at the start of every minute of the month, whenever they began.

    A trip adds one at the first minute it is seen in and takes one away at the
    first it is not. These changes are summed per minute in every task, then
    within each day, and a day begins with the sum of the days before it.
    """
    trips = cleaning.valid_trips(checked_trips(spark, data_dir), None, None)
    start = int((datetime(year, month, 1) - datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    minutes = 24 * 60 * monthrange(year, month)[1]

    def first_minute(c: str) -> Column:
        after = F.ceil((epoch_micros(c, trips.schema[c].dataType) - start) / _MINUTE)
        return F.greatest(after, F.lit(0)).cast("long")

    seen = trips.select(first_minute(PICKUP).alias("begins"), first_minute(DROPOFF).alias("ends")).where("begins < ends")
    change = F.explode(F.create_map("begins", F.lit(1), "ends", F.lit(-1))).alias("id", "n")
    changes = seen.select(change).groupBy("id").agg(F.sum("n").alias("n"))

    every = spark.range(minutes).join(changes, "id", "left").select(
        "id", F.floor(F.col("id") / 1440).alias("day"), F.coalesce("n", F.lit(0)).alias("n")
    )
    days = every.groupBy("day").agg(F.sum("n").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))  # one row a day
    days = days.select("day", F.coalesce(earlier, F.lit(0)).alias("before"))
    so_far = F.sum("n").over(Window.partitionBy("day").orderBy("id"))
    first = F.lit(datetime(year, month, 1)).cast("timestamp_ntz")
    return every.withColumn("so_far", so_far).join(days, "day").select(
        (first + F.make_dt_interval(mins=F.col("id").cast("int"))).alias("minute"),
        (F.col("before") + F.col("so_far")).alias("trips_under_way"),
    )


TRIPS_UNDER_WAY_SQL = f"""
WITH v AS (SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM ({VALID_TRIPS_ANY_MONTH_SQL}) t),
m AS (SELECT unnest(generate_series(TIMESTAMP '2024-09-01', TIMESTAMP '2024-09-30 23:59:00', INTERVAL 1 MINUTE)) AS minute),
begun AS (SELECT m.minute, count(*) AS n FROM m JOIN v ON v.a <= m.minute WHERE v.b > v.a GROUP BY 1),
ended AS (SELECT m.minute, count(*) AS n FROM m JOIN v ON v.b <= m.minute WHERE v.b > v.a GROUP BY 1)
SELECT m.minute, coalesce(begun.n, 0) - coalesce(ended.n, 0) AS trips_under_way
FROM m LEFT JOIN begun USING (minute) LEFT JOIN ended USING (minute)
"""


def next_pickup_waits(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Per drop-off zone and hour of day, how long until the next trip starts in the zone.

    Trips that do not end after they began are left out. Pickups and drop-offs
    of a zone are first reduced to one row for each instant. Each is then looked
    up among the later ones of its hour or, if none follows there, among the
    first pickups of later hours. So no task holds more of a zone than an hour.
    """
    trips = cleaning.valid_trips(trips_by_month(spark, data_dir), year, month).where(F.col(DROPOFF) > F.col(PICKUP))
    times = {c: epoch_micros(c, trips.schema[c].dataType) for c in (PICKUP, DROPOFF)}
    pickups = trips.select(F.col(PICKUP_ZONE).alias("zone"), times[PICKUP].alias("at"), F.lit(0).alias("dropoffs"), F.lit(True).alias("starts"))
    dropoffs = trips.select(F.col(DROPOFF_ZONE), times[DROPOFF], F.lit(1), F.lit(False))
    instants = pickups.union(dropoffs).groupBy("zone", "at").agg(
        F.sum("dropoffs").alias("dropoffs"), F.min(F.when(F.col("starts"), F.col("at"))).alias("pickup")
    )
    instants = instants.withColumn("hour", F.floor(F.col("at") / (60 * _MINUTE)))

    hours = instants.groupBy("zone", "hour").agg(F.min("pickup").alias("pickup"))
    # Latest first, a minimum runs on from row to row. A frame up to the end is computed anew for each.
    later = Window.partitionBy("zone").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("zone", "hour", F.min("pickup").over(later).alias("later_pickup"))
    same_hour = Window.partitionBy("zone", "hour").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0)
    following = instants.withColumn("next", F.min("pickup").over(same_hour)).where("dropoffs > 0")
    wait = F.coalesce("next", "later_pickup") - F.col("at")
    waits = following.join(hours, ["zone", "hour"]).withColumn("wait", wait)
    served = F.sum(F.when(F.col("wait").isNotNull(), F.col("dropoffs")))
    return waits.groupBy(F.col("zone").cast("string").alias(DROPOFF_ZONE), F.pmod("hour", F.lit(24)).cast("int").alias("dropoff_hour")).agg(
        F.sum("dropoffs").alias("dropoff_count"),
        F.coalesce(F.sum(F.when(F.col("wait").isNull(), F.col("dropoffs"))), F.lit(0)).alias("no_pickup_count"),
        (F.sum(F.col("wait") * F.col("dropoffs")) / served / _MINUTE).alias("mean_wait_minutes"),
    )


NEXT_PICKUP_WAITS_SQL = f"""
WITH v AS (SELECT * FROM ({VALID_TRIPS_SQL}) t WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
p AS (SELECT DISTINCT PULocationID AS zone, tpep_pickup_datetime AS pickup FROM v),
w AS (SELECT v.DOLocationID AS zone, v.tpep_dropoff_datetime AS dropoff, p.pickup
      FROM v ASOF LEFT JOIN p ON v.DOLocationID = p.zone AND v.tpep_dropoff_datetime <= p.pickup)
SELECT CAST(zone AS VARCHAR) AS DOLocationID, CAST(hour(dropoff) AS INTEGER) AS dropoff_hour,
       count(*) AS dropoff_count, count_if(pickup IS NULL) AS no_pickup_count,
       avg(epoch_us(pickup) - epoch_us(dropoff)) / 60000000 AS mean_wait_minutes
FROM w GROUP BY 1, 2
"""


def flow_rank(
    flows: DataFrame, damping: float = 0.85, precision: float = 1e-8, steps: int = 8, most_steps: int = 400
) -> DataFrame:
    """Weighted PageRank: ``zone`` and ``rank`` from ``source, target, trips``.

    A zone where no trip starts leads to all zones alike. That raises all ranks
    by one factor, so such zones may as well lead nowhere if the ranks are scaled
    to a sum of 1 at the end. ``steps`` rounds run as one job. It ends when what
    further rounds could add to all ranks together is below ``precision``, and
    fails if that takes over ``most_steps``.
    """
    totals = flows.groupBy("source").agg(F.sum("trips").alias("starting"))
    shares = flows.join(totals, "source").select("source", "target", (F.col("trips") / F.col("starting")).alias("share"))
    zones = cut_lineage(flows.select(F.explode(F.array("source", "target")).alias("zone")).distinct())
    n = zones.count()
    itself = zones.select("zone", "zone", F.lit(0.0))  # so that every zone is reached by some row
    shares = cut_lineage(shares.union(itself).coalesce(1 + n // 1000))

    ranks, done, left = zones.withColumn("rank", F.lit(1 / max(n, 1))), 0, 1.0
    while n and left > precision:
        if done >= most_steps:
            raise RuntimeError(f"the ranks still change after {done} rounds")
        after = ranks
        for _ in range(steps):
            moved = F.sum(F.col("rank") * F.col("share"))
            after = shares.join(after, F.col("source") == F.col("zone")).groupBy(F.col("target").alias("zone"))
            after = after.agg((1 / n + damping * moved).alias("rank"))
        after = cut_lineage(after)
        change = after.join(ranks.toDF("zone", "old"), "zone").agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks, done = after, done + steps
        left = change * damping**steps / (1 - damping**steps)
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.withColumn("rank", F.col("rank") / total)


def zone_flow_rank(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """How central each zone is: where passengers end up if trips are followed from zone to zone."""
    valid = cleaning.valid_trips(trips_by_month(spark, data_dir), year, month)
    flows = valid.groupBy(F.col(PICKUP_ZONE).alias("source"), F.col(DROPOFF_ZONE).alias("target")).agg(F.count("*").alias("trips"))
    return flow_rank(cut_lineage(flows)).select(F.col("zone").cast("string").alias("LocationID"), F.col("rank").alias("flow_rank"))
