"""Check that a trip table carries the columns the cleaning needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from farelens.columns import CLEANING_COLUMNS

_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)
_INTEGERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERICS = (T.NumericType,)

# Accepted Spark types per required column.
REQUIRED_TYPES = {
    "tpep_pickup_datetime": _TIMESTAMPS,
    "tpep_dropoff_datetime": _TIMESTAMPS,
    "passenger_count": _INTEGERS,
    "trip_distance": _NUMERICS,
    "RatecodeID": _INTEGERS,
    "PULocationID": _INTEGERS,
    "DOLocationID": _INTEGERS,
    "payment_type": _INTEGERS,
    "total_amount": _NUMERICS,
}

SCHEMA_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
        T.StructField("data_type", T.StringType(), True),
        T.StructField("accepted", T.BooleanType(), False),
    ]
)


def schema_report_rows(schema: T.StructType) -> list[tuple]:
    """(column_name, present, data_type, accepted) per required column.

    Names match exactly, case included.
    """
    fields = {f.name: f.dataType for f in schema.fields}
    rows = []
    for name in CLEANING_COLUMNS:
        dtype = fields.get(name)
        if dtype is None:
            rows.append((name, False, None, False))
        else:
            rows.append((name, True, dtype.simpleString().lower(), isinstance(dtype, REQUIRED_TYPES[name])))
    return rows


def trip_schema_report(df: DataFrame) -> DataFrame:
    """The schema check as a DataFrame, one row per required column."""
    return df.sparkSession.createDataFrame(schema_report_rows(df.schema), SCHEMA_REPORT_SCHEMA)


class TripSchemaError(ValueError):
    """The trip table lacks a required column or has an unusable type."""


def require_schema(schema: T.StructType) -> T.StructType:
    """Raise ``TripSchemaError`` when a required column is absent or of the
    wrong type; return the schema otherwise."""
    problems = [
        f"{name} ({dtype or 'absent'})"
        for name, present, dtype, accepted in schema_report_rows(schema)
        if not accepted
    ]
    if problems:
        raise TripSchemaError("trip table cannot be cleaned: " + ", ".join(problems))
    return schema


def require_trip_schema(df: DataFrame) -> DataFrame:
    """Stop the run when a required column is absent or of the wrong type."""
    require_schema(df.schema)
    return df
