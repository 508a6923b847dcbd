"""Readers for trip files and their side tables, and session views."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelens.columns import PICKUP_MONTH, PICKUP_YEAR

# Session view name under which the raw trips are queried with SQL.
TRIP_VIEW = "yellow_tripdata"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_format(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read ``path`` in format ``fmt`` with reader options.

    Options that do not apply to a format (such as CSV's ``header`` for
    Parquet) are ignored by Spark, so one call shape serves every format.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the schema stored in the files."""
    return spark.read.parquet(path)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read CSV with a header row.

    Without ``schema`` the column types are inferred, which costs an extra
    pass over the file; give a schema for large inputs.
    """
    reader = spark.read.option("header", "true").option("encoding", encoding)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_csv_encoded(
    spark: SparkSession,
    path: str,
    encoding: str = "ISO-8859-1",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a CSV sheet stored in a legacy charset (Latin-1 by default)."""
    return scan_csv(spark, path, schema=schema, encoding=encoding)


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """A small lookup relation from literal rows."""
    return spark.createDataFrame(list(rows), schema)


def sql_view(df: DataFrame, name: str, query: str | None = None) -> DataFrame:
    """Register ``df`` as session view ``name`` and query it.

    Without ``query`` the view is read back whole with ``SELECT *``.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query if query is not None else f"SELECT * FROM `{name}`")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str, with_partitions: bool = False) -> DataFrame:
    """Raw trip records: one row per reported trip.

    A table stored by month also has a pickup year and month. They are part of
    its layout, not of the records, and only come along ``with_partitions``,
    for jobs that filter by them.
    """
    trips = read_table(spark, data_dir, "trips")
    return trips if with_partitions else trips.drop(PICKUP_YEAR, PICKUP_MONTH)


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi zone lookup: LocationID, Borough, Zone, service_zone."""
    return read_table(spark, data_dir, "zones")


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather sheet with precipitation as raw text."""
    return read_table(spark, data_dir, "weather")


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public holidays: holiday_date, holiday_name."""
    return read_table(spark, data_dir, "holidays")
