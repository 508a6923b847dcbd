"""Loading jobs: the raw table as a view and catalog table, its shape and
schema check, row ids, a preview and a partitioned copy."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.columns import PICKUP, CLEANING_COLUMNS
from farelens.operators import cleaning, profiling
from farelens.plans.common import checked_trips, months_of
from farelens.runtime import run_dir, stable_dir
from farelens.sources.readers import TRIP_VIEW, read_trips, sql_view
from farelens.sources.schema_check import require_trip_schema, trip_schema_report
from farelens.sources.sinks import read_partitioned, save_table, write_partitions


def trip_table_load(
    spark: SparkSession,
    data_dir: str,
    table_name: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Read the raw trip file with its own schema, expose it to SQL as
    ``yellow_tripdata`` and save it as a Parquet catalog table.

    Saving fails if ``table_name`` already exists. Without a name, a new one
    is made for this run; without a location the table's files go to a new
    folder under the shared directory. Returns the saved table.
    """
    trips = checked_trips(spark, data_dir)
    view = sql_view(trips, TRIP_VIEW)
    name = table_name or f"yellow_tripdata_{uuid.uuid4().hex[:12]}"
    path = location or run_dir(spark, "trip_table_load")
    return save_table(view, name, fmt="parquet", path=path)


TRIP_TABLE_LOAD_SQL = "SELECT * FROM trips"


def trip_schema_check(spark: SparkSession, data_dir: str, stop: bool = True) -> DataFrame:
    """Presence and type of each column the cleaning needs.

    When a column is absent or of another type, the report is shown and the run
    ends with an error, as it does in all other jobs on trips. Without ``stop`` the
    report is returned all the same.
    """
    trips = read_trips(spark, data_dir)
    report = trip_schema_report(trips)
    if stop and not report.where("NOT accepted").isEmpty():
        report.show(truncate=False)
        require_trip_schema(trips)
    return report


def trip_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, number of columns and column names of the raw trip table."""
    return profiling.table_shape(checked_trips(spark, data_dir))


def trip_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip with a unique 64-bit ``index``."""
    return cleaning.add_row_id(checked_trips(spark, data_dir), "index")


def trip_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the nine cleaning columns in sorted order."""
    nine = checked_trips(spark, data_dir).select(*CLEANING_COLUMNS)
    return profiling.preview(nine, n, order_by=CLEANING_COLUMNS)


TRIP_PREVIEW_SQL = (
    "SELECT "
    + ", ".join(CLEANING_COLUMNS)
    + " FROM trips ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in CLEANING_COLUMNS)
    + " LIMIT 20"
)


def with_pickup_partition(trips: DataFrame) -> DataFrame:
    """Add pickup_year and pickup_month, the wall-clock year and month."""
    return trips.withColumns(
        {"pickup_year": F.year(PICKUP).cast("int"), "pickup_month": F.month(PICKUP).cast("int")}
    )


def save_trips_partitioned(trips: DataFrame, path: str) -> None:
    """Store trips partitioned by pickup year and month.

    Only the partitions present in ``trips`` are replaced, so loading the same
    input again, or again after a stopped load, leaves each row once.
    """
    write_partitions(with_pickup_partition(trips), path, ["pickup_year", "pickup_month"])


def trip_partitioned_save(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Store the raw trips partitioned by pickup year and month and return
    what was stored, without months that only earlier loads had."""
    trips = checked_trips(spark, data_dir)
    path = location or stable_dir(spark, "trip_partitioned_save", data_dir)
    save_trips_partitioned(trips, path)
    schema = T.StructType(
        trips.schema.fields
        + [T.StructField("pickup_year", T.IntegerType()), T.StructField("pickup_month", T.IntegerType())]
    )
    stored = read_partitioned(spark, path, schema)
    return months_of(stored, with_pickup_partition(trips), "pickup_year", "pickup_month")


TRIP_PARTITIONED_SAVE_SQL = """
SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month
FROM trips
"""
