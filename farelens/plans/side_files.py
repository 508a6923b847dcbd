"""Bring files as users have them into the tables that the jobs read.

The zone lookup and the weather sheet come as CSV, and the layout of trip files
has changed over the years. Each loader writes its table into a data folder,
where every other job finds it, and never replaces one that is there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.sources.readers import read_trips, read_weather, read_zones, scan_format, table_path
from farelens.sources.sinks import write_new

ZONES_LAYOUT = "LocationID int, Borough string, Zone string, service_zone string"
WEATHER_LAYOUT = "obs_date date, station string, max_temp double, min_temp double, avg_wind double, Precipitation string"
TRIPS_LAYOUT = """
    VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string,
    PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, extra double,
    mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double,
    total_amount double, congestion_surcharge double, Airport_fee double
"""

# Texts are taken as they are: quotes are doubled within quotes, line breaks may
# stand there, and a backslash is a plain character. An empty field is NULL and
# a quoted empty one an empty text, for which NULL needs a mark that no text is.
EXACT_TEXT = {
    "header": "true",
    "enforceSchema": "false",
    "multiLine": "true",
    "escape": '"',
    "nullValue": "\uffff",
    "mode": "FAILFAST",
}


def load_zones_csv(spark: SparkSession, csv_path: str, data_dir: str) -> DataFrame:
    """Load a zone lookup from CSV (UTF-8, with a header) into the zones table of ``data_dir``."""
    write_new(scan_format(spark, csv_path, "csv", ZONES_LAYOUT, **EXACT_TEXT), table_path(data_dir, "zones"))
    return read_zones(spark, data_dir)


def load_weather_csv(spark: SparkSession, csv_path: str, data_dir: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Load a daily weather sheet from CSV, Latin-1 by default, into the weather table of ``data_dir``.

    Precipitation stays raw text, stray characters included; cleaning it is a job of its own.
    """
    sheet = scan_format(spark, csv_path, "csv", WEATHER_LAYOUT, encoding=encoding, **EXACT_TEXT)
    write_new(sheet, table_path(data_dir, "weather"))
    return read_weather(spark, data_dir)


def _converted(column: Column, old: T.DataType, new: T.DataType) -> Column:
    """``column`` in another type. NaN, which has no whole number, becomes
    NULL; any other value that the new type cannot hold stops the load."""
    if old == new:
        return column
    value = F.nanvl(column, F.lit(None).cast(old)) if isinstance(old, (T.FloatType, T.DoubleType)) else column
    cast = value.try_cast(new)
    changed = value.isNotNull() & ~F.coalesce(cast.try_cast(old) == value, F.lit(False))
    return F.when(changed, F.raise_error(F.lit(f"a value does not fit {new.simpleString()}"))).otherwise(cast)


def in_layout(trips: DataFrame, layout: T.StructType) -> DataFrame:
    """``trips`` with the column names, order and types of ``layout``.

    Names match in any casing. A column that the trips lack is NULL.
    """
    present = {field.name.lower(): field for field in trips.schema}
    columns = []
    for field in layout:
        old = present.get(field.name.lower())
        value = _converted(F.col(old.name), old.dataType, field.dataType) if old else F.lit(None).cast(field.dataType)
        columns.append(value.alias(field.name))
    return trips.select(*columns)


def combine_trip_files(spark: SparkSession, paths: Sequence[str], data_dir: str) -> DataFrame:
    """Write trip files of different layouts as the one trips table of ``data_dir``.

    Each path is a file, or a folder of files that share a layout. Paths with
    the same layout are read together, so the plan grows with the number of
    layouts and not of files.
    """
    by_layout: dict[str, list[str]] = {}
    for path in paths:
        by_layout.setdefault(spark.read.parquet(path).schema.json(), []).append(path)
    layout = T.StructType.fromDDL(TRIPS_LAYOUT)
    combined = spark.createDataFrame([], layout)
    for same in by_layout.values():
        combined = combined.unionAll(in_layout(spark.read.parquet(*same), layout))
    write_new(combined, table_path(data_dir, "trips"))
    return read_trips(spark, data_dir)
