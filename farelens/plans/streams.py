"""Streaming jobs: the zone-hour statistics, the amount audit and the
borough pickups kept up to date while trip files arrive.

Each job reads the trip files of ``data_dir`` (names matching ``trips*``) as
a file stream, runs until all present files are processed, and returns the
current result. Point ``output_dir`` at the same folder again to resume a
stopped run: its checkpoint holds the processed files and the running state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farelens.columns import PICKUP_MONTH
from farelens.runtime import run_dir
from farelens.sources.readers import read_zones, table_path
from farelens.sources.schema_check import require_schema, require_trip_schema
from farelens.streaming import trip_streams

TRIP_FILE_GLOB = "trips*.parquet"  # single files and folders of part files
FILES_PER_BATCH = 1000  # a stop loses at most the work on these

ZONE_HOUR_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("transaction_hour", T.IntegerType()),
        T.StructField("count_of_transactions", T.LongType()),
        T.StructField("sum_trip_distance", T.DoubleType()),
        T.StructField("sum_total_amount", T.DoubleType()),
    ]
)

AMOUNT_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.LongType())
        for name in (
            "trips_total",
            "passengers_above_0",
            "amount_missing",
            "amount_below_0",
            "amount_zero",
            "amount_in_range",
            "amount_350",
            "amount_above_350",
        )
    ]
)

BOROUGH_PICKUPS_SCHEMA = T.StructType(
    [T.StructField("Borough", T.StringType()), T.StructField("Pickup_Count", T.LongType())]
)


def trip_stream_schema(spark: SparkSession, data_dir: str) -> T.StructType:
    """The checked schema of the trip files already in ``data_dir``."""
    present = spark.read.parquet(f"{data_dir}/{TRIP_FILE_GLOB}")
    return require_trip_schema(present).schema


def _trip_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None, schema: T.StructType | None = None
) -> DataFrame:
    """Trip files of ``data_dir`` as a stream. Without ``schema`` it is read
    from the files already present; give it to start on an empty folder."""
    if schema is None:
        schema = trip_stream_schema(spark, data_dir)
    else:
        require_schema(schema)
    source = table_path(data_dir, "trips") if PICKUP_MONTH in schema.names else f"{data_dir}/{TRIP_FILE_GLOB}"
    return trip_streams.trip_file_stream(spark, source, schema, max_files_per_trigger)


def _run(totals: DataFrame, base: str) -> int | None:
    """Process the files present, then stop; the last batch id written, if
    this run wrote one."""
    query = trip_streams.start_totals(totals, f"{base}/result", f"{base}/checkpoint", available_now=True)
    query.awaitTermination()
    return trip_streams.last_written_epoch(query)


def zone_hour_stats_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Zone-hour statistics of valid September 2024 trips, kept by a stream
    over the arriving trip files; equal to the batch job once all files are
    processed."""
    base = output_dir or run_dir(spark, "zone_hour_stats_stream")
    epoch = _run(trip_streams.zone_hour_totals(_trip_stream(spark, data_dir, max_files_per_trigger, schema)), base)
    totals = trip_streams.latest_result(spark, f"{base}/result", ZONE_HOUR_TOTALS_SCHEMA, epoch)
    return trip_streams.zone_hour_stats_from_totals(totals)


def trip_amount_audit_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Running audit counts (all trips, passengers above 0, amount classes)."""
    base = output_dir or run_dir(spark, "trip_amount_audit_stream")
    epoch = _run(trip_streams.amount_audit_totals(_trip_stream(spark, data_dir, max_files_per_trigger, schema)), base)
    return trip_streams.latest_result(spark, f"{base}/result", AMOUNT_AUDIT_SCHEMA, epoch)


def borough_pickups_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Running pickups per borough over the arriving trip files."""
    base = output_dir or run_dir(spark, "borough_pickups_stream")
    stream = _trip_stream(spark, data_dir, max_files_per_trigger, schema)
    epoch = _run(trip_streams.borough_totals(stream, read_zones(spark, data_dir)), base)
    return trip_streams.latest_result(spark, f"{base}/result", BOROUGH_PICKUPS_SCHEMA, epoch)


# The batch statement of the running audit, over a view named ``trips``.
AMOUNT_AUDIT_STREAM_SQL = """
SELECT count(*) AS trips_total,
       count_if(passenger_count > 0) AS passengers_above_0,
       count_if(total_amount IS NULL OR CAST(total_amount AS VARCHAR) IN ('nan', '-nan')) AS amount_missing,
       count_if(total_amount < 0) AS amount_below_0,
       count_if(total_amount = 0) AS amount_zero,
       count_if(total_amount > 0 AND total_amount < 350) AS amount_in_range,
       count_if(total_amount = 350) AS amount_350,
       count_if(total_amount > 350 AND NOT CAST(total_amount AS VARCHAR) IN ('nan', '-nan')) AS amount_above_350
FROM trips
"""
