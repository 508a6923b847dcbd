"""Running totals over trip files as they arrive.

Trip files land in a folder in any order; a late file may hold pickups older
than ones already counted, and nothing is dropped for lateness (there is no
watermark). Each stream keeps its totals in Spark's checkpointed state store,
whose size is bounded by the result (zone-hours of one month, boroughs, or a
single audit row), not by the number of trips.

Results are written by ``foreachBatch`` in complete mode: every micro-batch
writes the whole current result, marked with its batch id as ``epoch``, over
the last but one, in one of two partitions ``slot=0`` and ``slot=1``. The
previous result stays whole while the next is written, and no more than two are
stored. A batch that is replayed after a failure rewrites its own partition,
and a restarted query resumes from the checkpoint's offsets and state, so no
file is lost or counted twice. The current result has the highest epoch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from farelens.columns import AMOUNT, DEFAULT_MONTH, DEFAULT_YEAR, DISTANCE, PASSENGERS, PICKUP, PICKUP_MONTH, PICKUP_ZONE
from farelens.operators import cleaning, enrichment, profiling


def trip_file_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Trip rows from the Parquet files appearing at ``source``, a folder or a pattern of files and folders.

    A ``schema`` with the pickup year and month stands for a table stored by
    month, whose folder is ``source``.
    """
    reader = spark.readStream.schema(schema)
    if PICKUP_MONTH in schema.names:
        reader = reader.option("basePath", source)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def zone_hour_totals(trips: DataFrame, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH) -> DataFrame:
    """Valid trips summed per (zone id, pickup date, hour): count and sums."""
    valid = cleaning.valid_trips(trips, year, month)
    return valid.groupBy(
        F.col(PICKUP_ZONE),
        F.to_date(PICKUP).alias("transaction_date"),
        F.hour(PICKUP).alias("transaction_hour"),
    ).agg(
        F.count(F.lit(1)).alias("count_of_transactions"),
        F.sum(DISTANCE).alias("sum_trip_distance"),
        F.sum(AMOUNT).alias("sum_total_amount"),
    )


def zone_hour_stats_from_totals(totals: DataFrame) -> DataFrame:
    """Zone-hour statistics from the running sums."""
    return totals.select(
        F.col(PICKUP_ZONE).cast("string").alias("PULocationID"),
        "transaction_date",
        F.month("transaction_date").alias("transaction_month"),
        F.dayofmonth("transaction_date").alias("transaction_day"),
        "transaction_hour",
        (F.col("sum_trip_distance") / F.col("count_of_transactions")).alias("mean_trip_distance"),
        (F.col("sum_total_amount") / F.col("count_of_transactions")).alias("mean_total_amount"),
        "count_of_transactions",
    )


def amount_audit_totals(trips: DataFrame) -> DataFrame:
    """One running row: all trips, passengers above 0 and the amount classes."""
    return trips.agg(
        F.count(F.lit(1)).alias("trips_total"),
        F.count_if(F.col(PASSENGERS) > 0).alias("passengers_above_0"),
        *profiling.amount_audit_counts(AMOUNT).values(),
    )


def borough_totals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Running pickups per borough; unmatched zones and NULL boroughs under
    NULL. The checked zone lookup is joined to each micro-batch."""
    named = enrichment.join_zones(trips.select(PICKUP_ZONE), zones)
    return named.groupBy("Borough").agg(F.count(F.lit(1)).alias("Pickup_Count"))


def epoch_writer(result_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing a batch's complete result over the
    last but one, idempotently."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        (
            batch.withColumns({"epoch": F.lit(epoch_id).cast("long"), "slot": F.lit(epoch_id % 2)})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("slot")
            .parquet(result_dir)
        )

    return write


def start_totals(
    totals: DataFrame,
    result_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a complete-mode query that keeps ``result_dir`` up to date.

    ``available_now`` processes what has arrived and stops; otherwise the
    query runs on a ``processing_time`` trigger until stopped. Restarting
    with the same ``checkpoint_dir`` resumes where the last run stopped.
    """
    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(epoch_writer(result_dir))
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def last_written_epoch(query: StreamingQuery) -> int | None:
    """Batch id of the last micro-batch a finished query ran on new rows, or
    None when this run processed nothing (idle progress reports no batch)."""
    ids = [p.batchId for p in query.recentProgress if p.numInputRows > 0]
    return max(ids) if ids else None


def latest_result(spark: SparkSession, result_dir: str, schema: StructType, epoch: int | None = None) -> DataFrame:
    """The most recent complete result written by ``start_totals``.

    With ``epoch`` (known from the query that just ran) only that partition
    is read; otherwise the highest epoch present is found first. Returns an
    empty frame when no batch has been written yet.
    """
    full = StructType(schema.fields + [StructField("epoch", LongType())])
    if epoch is not None:
        stored = spark.read.schema(full).parquet(f"{result_dir}/slot={epoch % 2}")
        return stored.where(F.col("epoch") == F.lit(epoch)).drop("epoch")
    try:
        stored = spark.read.schema(full).parquet(result_dir)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    last = stored.agg(F.max("epoch")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    return stored.where(F.col("epoch") == F.lit(last)).select(*schema.names)
