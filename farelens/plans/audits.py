"""Audits of the raw trip table: amount classes, missing values, repeats,
outliers, the cleaning funnel and the quarantine of rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.columns import (
    AMOUNT,
    DEFAULT_MONTH,
    DEFAULT_YEAR,
    PASSENGERS,
    PAYMENT,
    PICKUP,
    CLEANING_COLUMNS,
)
from farelens.functions.predicates import complete, in_month, month_partition, open_range, outlier_class
from farelens.operators import profiling
from farelens.operators.cleaning import columns_of_kind
from farelens.plans.common import checked_trips, trips_by_month
from farelens.runtime import run_dir
from farelens.sources.readers import TRIP_VIEW, sql_view
from farelens.sources.sinks import write_new

# Audit counts over the raw trips, answered through SQL over the session view.
# The six amount classes partition the rows; NaN is tested explicitly because
# it sorts above every number.
AMOUNT_AUDIT_QUERY = f"""
SELECT count(*) AS trips_total,
       count_if(passenger_count > 0) AS passengers_above_0,
       count_if(total_amount IS NULL OR isnan(total_amount)) AS amount_missing,
       count_if(total_amount < 0) AS amount_below_0,
       count_if(total_amount = 0) AS amount_zero,
       count_if(total_amount > 0 AND total_amount < 350) AS amount_in_range,
       count_if(total_amount = 350) AS amount_350,
       count_if(total_amount > 350 AND NOT isnan(total_amount)) AS amount_above_350,
       count_if(total_amount > 1000 AND NOT isnan(total_amount)) AS amount_above_1000
FROM {TRIP_VIEW}
"""

# The same counts over a view named ``trips``, in DuckDB (NaN tested as text).
AMOUNT_AUDIT_SQL = """
SELECT count(*) AS trips_total,
       count_if(passenger_count > 0) AS passengers_above_0,
       count_if(total_amount IS NULL OR CAST(total_amount AS VARCHAR) IN ('nan', '-nan')) AS amount_missing,
       count_if(total_amount < 0) AS amount_below_0,
       count_if(total_amount = 0) AS amount_zero,
       count_if(total_amount > 0 AND total_amount < 350) AS amount_in_range,
       count_if(total_amount = 350) AS amount_350,
       count_if(total_amount > 350 AND NOT CAST(total_amount AS VARCHAR) IN ('nan', '-nan')) AS amount_above_350,
       count_if(total_amount > 1000 AND NOT CAST(total_amount AS VARCHAR) IN ('nan', '-nan')) AS amount_above_1000
FROM trips
"""


def trip_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers above zero and the amount classes over every raw trip,
    through SQL over the ``yellow_tripdata`` session view."""
    return sql_view(checked_trips(spark, data_dir), TRIP_VIEW, AMOUNT_AUDIT_QUERY)


def amount_class_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The amount classes per payment type (NULL a group)."""
    trips = checked_trips(spark, data_dir)
    return trips.groupBy(PAYMENT).agg(
        F.count(F.lit(1)).alias("trips_total"), *profiling.amount_audit_counts(AMOUNT).values()
    )


AMOUNT_CLASS_BY_PAYMENT_SQL = """
SELECT payment_type,
       count(*) AS trips_total,
       count_if(total_amount IS NULL OR CAST(total_amount AS VARCHAR) IN ('nan', '-nan')) AS amount_missing,
       count_if(total_amount < 0) AS amount_below_0,
       count_if(total_amount = 0) AS amount_zero,
       count_if(total_amount > 0 AND total_amount < 350) AS amount_in_range,
       count_if(total_amount = 350) AS amount_350,
       count_if(total_amount > 350 AND NOT CAST(total_amount AS VARCHAR) IN ('nan', '-nan')) AS amount_above_350
FROM trips
GROUP BY payment_type
"""


def passenger_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips per recorded passenger count, zero and NULL included."""
    return profiling.value_counts(checked_trips(spark, data_dir), PASSENGERS, name="trip_count")


PASSENGER_COUNT_DISTRIBUTION_SQL = """
SELECT passenger_count, count(*) AS trip_count FROM trips GROUP BY passenger_count
"""


def trip_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per cleaning column among trips with an in-range amount,
    before incomplete rows are dropped. NaN is not counted."""
    trips = checked_trips(spark, data_dir)
    return profiling.null_counts(trips.where(open_range(AMOUNT)), CLEANING_COLUMNS)


TRIP_NULL_AUDIT_SQL = "SELECT " + ",\n       ".join(
    f"count_if({c} IS NULL) AS {c}" for c in CLEANING_COLUMNS
) + "\nFROM trips WHERE total_amount > 0 AND total_amount < 350"


def negative_amount_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips charged a negative amount, per payment type."""
    trips = checked_trips(spark, data_dir)
    return profiling.value_counts(trips, PAYMENT, where=F.col(AMOUNT) < 0, name="trip_count")


NEGATIVE_AMOUNT_BY_PAYMENT_SQL = """
SELECT payment_type, count(*) AS trip_count FROM trips WHERE total_amount < 0 GROUP BY payment_type
"""


def amount_outlier_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips whose amount is outside (0, 350), with the kind of outlier."""
    trips = checked_trips(spark, data_dir)
    classified = trips.withColumn("amount_class", outlier_class(AMOUNT))
    return classified.where(F.col("amount_class").isNotNull())


AMOUNT_OUTLIER_TRIPS_SQL = """
SELECT *
FROM (SELECT *,
             CASE WHEN total_amount IS NULL OR CAST(total_amount AS VARCHAR) IN ('nan', '-nan') THEN 'missing'
                  WHEN total_amount < 0 THEN 'negative'
                  WHEN total_amount = 0 THEN 'zero'
                  WHEN total_amount < 350 THEN NULL
                  WHEN total_amount = 350 THEN 'exactly_350'
                  WHEN total_amount <= 1000 THEN 'above_350'
                  ELSE 'above_1000' END AS amount_class
      FROM trips) t
WHERE amount_class IS NOT NULL
"""


def duplicate_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records occurring more than once, identical in every column,
    with their number of copies."""
    return profiling.duplicate_rows(checked_trips(spark, data_dir))


DUPLICATE_TRIP_AUDIT_SQL = """
SELECT *, count(*) AS copies FROM trips GROUP BY ALL HAVING count(*) > 1
"""


def out_of_month_trips(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Raw trips per pickup date outside the file's month. On a table
    partitioned by pickup month, the month's own partition is not read."""
    trips = trips_by_month(spark, data_dir)
    outside = ~in_month(PICKUP, trips.schema[PICKUP].dataType, year, month)
    partition = month_partition(trips.schema, year, month)
    if partition is not None:
        outside = ~partition & outside
    return (
        trips.where(outside)
        .groupBy(F.to_date(PICKUP).alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


OUT_OF_MONTH_TRIPS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trip_count
FROM trips
WHERE NOT (tpep_pickup_datetime >= TIMESTAMP '2024-09-01 00:00:00'
           AND tpep_pickup_datetime < TIMESTAMP '2024-10-01 00:00:00')
GROUP BY 1
"""

# Steps of the cleaning chain, in order.
CLEANING_STEPS = ("raw", "amount_in_range", "complete", "in_month", "passengers_above_0", "zone_hour_groups")


def cleaning_step_counts(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Rows left after each cleaning step, and the zone-hour groups of the
    valid rows: (step_no, step, row_count).

    One scan: each row is tagged with the number of consecutive steps it
    passes, valid rows also with their zone-hour. Grouping by (stage,
    zone-hour) collapses the data to at most a few rows per zone-hour; the
    step counts and the number of groups are read off that small result.
    """
    trips = checked_trips(spark, data_dir).select(*CLEANING_COLUMNS)
    schema = trips.schema
    def passed(cond):
        return F.coalesce(cond, F.lit(False))

    s2 = passed(open_range(AMOUNT))
    s3 = s2 & passed(complete(schema, CLEANING_COLUMNS))
    s4 = s3 & passed(in_month(PICKUP, schema[PICKUP].dataType, year, month))
    s5 = s4 & passed(F.col(PASSENGERS) > 0)
    stage = F.lit(1) + s2.cast("int") + s3.cast("int") + s4.cast("int") + s5.cast("int")

    def valid_only(c):
        return F.when(s5, c)

    staged = trips.groupBy(
        stage.alias("stage"),
        valid_only(F.col("PULocationID")).alias("z"),
        valid_only(F.to_date(PICKUP)).alias("d"),
        valid_only(F.hour(PICKUP)).alias("h"),
    ).agg(F.count(F.lit(1)).alias("n"))
    totals = staged.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("stage") >= k, F.col("n")).otherwise(0)), F.lit(0)).alias(f"s{k}")
            for k in range(1, 6)
        ],
        F.count_if(F.col("stage") == 5).alias("s6"),
    )
    rows = [
        F.struct(F.lit(k).alias("step_no"), F.lit(name).alias("step"), F.col(f"s{k}").cast("long").alias("row_count"))
        for k, name in enumerate(CLEANING_STEPS, start=1)
    ]
    return totals.select(F.inline(F.array(*rows)))


CLEANING_STEP_COUNTS_SQL = """
WITH t AS (
  SELECT *,
         total_amount > 0 AND total_amount < 350 AS s2,
         tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
           AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL AND NOT CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')
           AND RatecodeID IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
           AND payment_type IS NOT NULL AND total_amount IS NOT NULL AND NOT CAST(total_amount AS VARCHAR) IN ('nan', '-nan') AS c,
         tpep_pickup_datetime >= TIMESTAMP '2024-09-01 00:00:00'
           AND tpep_pickup_datetime < TIMESTAMP '2024-10-01 00:00:00' AS m,
         passenger_count > 0 AS p
  FROM trips)
SELECT 1 AS step_no, 'raw' AS step, count(*) AS row_count FROM t
UNION ALL SELECT 2, 'amount_in_range', count(*) FROM t WHERE s2
UNION ALL SELECT 3, 'complete', count(*) FROM t WHERE s2 AND c
UNION ALL SELECT 4, 'in_month', count(*) FROM t WHERE s2 AND c AND m
UNION ALL SELECT 5, 'passengers_above_0', count(*) FROM t WHERE s2 AND c AND m AND p
UNION ALL SELECT 6, 'zone_hour_groups', count(*) FROM (
  SELECT DISTINCT PULocationID, CAST(tpep_pickup_datetime AS DATE), hour(tpep_pickup_datetime)
  FROM t WHERE s2 AND c AND m AND p) g
"""

# Numeric columns of the raw trip table (int, bigint, float, double).
TRIP_NUMERIC_COLUMNS = (
    "VendorID",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
)


def trip_numeric_columns(trips: DataFrame) -> list[str]:
    """Numeric columns of the trip table, in file order."""
    return columns_of_kind(trips.schema, "numeric")


def trip_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, NaN, min, max and mean of every numeric trip column."""
    trips = checked_trips(spark, data_dir)
    return profiling.column_summary(trips, trip_numeric_columns(trips))


def _column_summary_sql(cols: tuple[str, ...]) -> str:
    parts = []
    for c in cols:
        value = f"CASE WHEN {c} IS NOT NULL AND NOT CAST(CAST({c} AS DOUBLE) AS VARCHAR) IN ('nan', '-nan') THEN CAST({c} AS DOUBLE) END"
        parts.append(
            f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS null_count, "
            f"count_if(CAST(CAST({c} AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) AS nan_count, count({value}) AS non_missing, "
            f"min({value}) AS min_value, max({value}) AS max_value, avg({value}) AS mean_value FROM trips"
        )
    return "\nUNION ALL\n".join(parts)


# Per numeric column: NULLs, NaNs, the rest, and their min, max and mean.
TRIP_COLUMN_SUMMARY_SQL = _column_summary_sql(TRIP_NUMERIC_COLUMNS)

# Output of the quarantine: the raw columns plus the first rule a row breaks.
REJECT_REASONS = ("amount_out_of_range", "missing_value", "outside_month", "no_passengers")


def reject_reason(schema: T.StructType, year: int, month: int):
    """First cleaning rule a row breaks, in the chain's order; NULL if none."""
    return (
        F.when(~F.coalesce(open_range(AMOUNT), F.lit(False)), F.lit("amount_out_of_range"))
        .when(~complete(schema, CLEANING_COLUMNS), F.lit("missing_value"))
        .when(~in_month(PICKUP, schema[PICKUP].dataType, year, month), F.lit("outside_month"))
        .when(~(F.col(PASSENGERS) > 0), F.lit("no_passengers"))
    )


def route_trips(trips: DataFrame, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Every raw trip with ``reject_reason`` (NULL for a valid trip)."""
    return trips.withColumn("reject_reason", reject_reason(trips.schema, year, month))


def write_quarantine(routed: DataFrame, path: str) -> None:
    """Write valid and rejected rows in one pass, as two tables:
    ``path/route=valid`` and ``path/route=quarantine``."""
    route = F.when(F.col("reject_reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    write_new(routed.withColumn("route", route), path, partition_by=["route"])


def trip_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Route every raw trip to the valid table or to the quarantine with the
    first rule it breaks; returns both tables read back together."""
    trips = checked_trips(spark, data_dir)
    path = output_dir or run_dir(spark, "trip_quarantine")
    routed = route_trips(trips, year, month)
    write_quarantine(routed, path)
    schema = T.StructType(routed.schema.fields + [T.StructField("route", T.StringType())])
    stored = spark.read.schema(schema).option("basePath", path).parquet(path)
    return stored.select(*routed.columns)


TRIP_QUARANTINE_SQL = """
SELECT *,
       CASE WHEN NOT coalesce(total_amount > 0 AND total_amount < 350, false) THEN 'amount_out_of_range'
            WHEN NOT (tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
                      AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL AND NOT CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')
                      AND RatecodeID IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
                      AND payment_type IS NOT NULL AND total_amount IS NOT NULL AND NOT CAST(total_amount AS VARCHAR) IN ('nan', '-nan'))
                 THEN 'missing_value'
            WHEN NOT (tpep_pickup_datetime >= TIMESTAMP '2024-09-01 00:00:00'
                      AND tpep_pickup_datetime < TIMESTAMP '2024-10-01 00:00:00') THEN 'outside_month'
            WHEN NOT (passenger_count > 0) THEN 'no_passengers'
       END AS reject_reason
FROM trips
"""


def approx_trip_distinct_counts(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct values of key trip columns, from HyperLogLog
    sketches of fixed size: cheap at any scale."""
    trips = checked_trips(spark, data_dir)
    cols = ["PULocationID", "DOLocationID", "tpep_pickup_datetime", "trip_distance", "total_amount"]
    return profiling.approx_distinct_counts(trips, cols, lg_config_k)


# Percentiles used to choose outlier bounds.
AMOUNT_PERCENTILES = (0.001, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 0.999)


def trip_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of amount and distance over all raw trips,
    from mergeable quantile sketches."""
    trips = checked_trips(spark, data_dir)
    return profiling.approx_quantiles(trips, [AMOUNT, "trip_distance"], AMOUNT_PERCENTILES)


def trip_duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time and distance anomalies of the raw trips, in one scan: drop-off
    missing, drop-off before pickup, zero duration, trips over a day, zero
    distance, distance over 100 miles, and NaN distance."""
    trips = checked_trips(spark, data_dir)
    pickup, dropoff, dist = F.col(PICKUP), F.col("tpep_dropoff_datetime"), F.col("trip_distance")
    seconds = F.timestamp_diff("SECOND", pickup, dropoff)
    number = dist.isNotNull() & ~F.isnan(dist)
    return trips.agg(
        F.count(F.lit(1)).alias("trips_total"),
        F.count_if(dropoff.isNull()).alias("dropoff_missing"),
        F.count_if(dropoff < pickup).alias("dropoff_before_pickup"),
        F.count_if(dropoff == pickup).alias("zero_duration"),
        F.count_if(seconds > 86_400).alias("over_one_day"),
        F.count_if(number & (dist == 0)).alias("zero_distance"),
        F.count_if(number & (dist > 100)).alias("distance_over_100"),
        F.count_if(F.isnan(dist)).alias("distance_nan"),
    )


TRIP_DURATION_AUDIT_SQL = """
SELECT count(*) AS trips_total,
       count_if(tpep_dropoff_datetime IS NULL) AS dropoff_missing,
       count_if(tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
       count_if(tpep_dropoff_datetime = tpep_pickup_datetime) AS zero_duration,
       count_if(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) > 86400) AS over_one_day,
       count_if(trip_distance = 0 AND NOT CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')) AS zero_distance,
       count_if(trip_distance > 100 AND NOT CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')) AS distance_over_100,
       count_if(CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')) AS distance_nan
FROM trips
"""


def trip_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter vendor: raw trips with a positive duration and distance, how
    many imply more than 60 and more than 100 miles per hour, and the highest
    implied speed, to choose a speed rule for cleaning. One scan, one row per
    vendor after partial aggregation."""
    trips = checked_trips(spark, data_dir)
    dist = F.col("trip_distance")
    micros = F.timestamp_diff("MICROSECOND", F.col(PICKUP), F.col("tpep_dropoff_datetime"))
    timed = trips.where((micros > 0) & dist.isNotNull() & ~F.isnan(dist) & (dist > 0))
    speed = dist / (micros / F.lit(3_600_000_000.0))
    return timed.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("timed_trips"),
        F.count_if(speed > 60).alias("over_60_mph"),
        F.count_if(speed > 100).alias("over_100_mph"),
        F.max(speed).alias("max_speed_mph"),
    )


TRIP_SPEED_OUTLIERS_SQL = """
SELECT VendorID,
       count(*) AS timed_trips,
       count_if(trip_distance / (us / 3600000000.0) > 60) AS over_60_mph,
       count_if(trip_distance / (us / 3600000000.0) > 100) AS over_100_mph,
       max(trip_distance / (us / 3600000000.0)) AS max_speed_mph
FROM (SELECT *, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS us FROM trips) t
WHERE us > 0 AND trip_distance IS NOT NULL AND NOT CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')
  AND trip_distance > 0
GROUP BY VendorID
"""


AMOUNT_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
)


def amount_component_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment type, trips whose total is over a cent away from the sum of their amounts.

    Amounts are compared in whole cents. A missing component counts as 0, and
    mismatches of such trips are also counted on their own, since the missing
    value alone may explain them. A missing total never mismatches.
    """

    def cents(name: str):
        return F.round(F.nanvl(name, F.lit(None).cast("double")) * 100).cast("long")

    components = [cents(c) for c in AMOUNT_COMPONENTS]
    total = sum((F.coalesce(c, F.lit(0)) for c in components), F.lit(0))
    checked = checked_trips(spark, data_dir).select(
        PAYMENT,
        cents(AMOUNT).isNull().alias("no_total"),
        F.coalesce(F.abs(cents(AMOUNT) - total) > 1, F.lit(False)).alias("differs"),
        F.greatest(*(c.isNull() for c in components)).alias("incomplete"),
    )
    return checked.groupBy(PAYMENT).agg(
        F.count("*").alias("trip_count"),
        F.count_if("no_total").alias("missing_total_count"),
        F.count_if("differs").alias("mismatch_count"),
        F.count_if("incomplete").alias("missing_component_count"),
        F.count_if(F.col("differs") & F.col("incomplete")).alias("missing_component_mismatch_count"),
    )
