"""Projections, filters and derived columns of the trip cleaning chain.

Everything here is a narrow transformation: no shuffle, no action. The
filters are plain comparisons so that Catalyst pushes them into the Parquet
scan, and the projections keep only the columns later steps read.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.columns import (
    AMOUNT,
    AMOUNT_HIGH,
    AMOUNT_LOW,
    CATEGORICAL_ID_COLUMNS,
    DEFAULT_MONTH,
    DEFAULT_YEAR,
    PASSENGERS,
    PICKUP,
    CLEANING_COLUMNS,
)
from farelens.functions.dates import date_parts
from farelens.functions.predicates import compare, complete, in_month, month_partition, open_range

# Types the numeric profiles cover; decimal, smallint and tinyint are skipped.
NUMERIC_TYPES = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols)


def columns_of_kind(schema: T.StructType, kind: str) -> list[str]:
    """Names of the ``numeric`` (int, bigint, float, double) or ``string``
    columns, in schema order."""
    if kind == "numeric":
        wanted: tuple = NUMERIC_TYPES
    elif kind == "string":
        wanted = (T.StringType,)
    else:
        raise ValueError(f"kind must be 'numeric' or 'string', not {kind!r}")
    return [f.name for f in schema.fields if type(f.dataType) in wanted]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    return df.select(*columns_of_kind(df.schema, kind))


def filter_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Keep rows where ``col <op> value``; NULL never passes."""
    return df.where(compare(col, op, value))


def filter_open_range(
    df: DataFrame, col: str = AMOUNT, lo: float = AMOUNT_LOW, hi: float = AMOUNT_HIGH
) -> DataFrame:
    """Keep ``lo < col < hi``: both bounds exclusive, NULL and NaN dropped."""
    return df.where(open_range(col, lo, hi))


def filter_missing(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a NULL or NaN in any column of ``subset`` (all columns
    by default). Unlike ``na.drop`` the NULL tests reach the scan."""
    return df.where(complete(df.schema, list(subset) if subset is not None else df.columns))


def filter_month(
    df: DataFrame, ts: str = PICKUP, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """Keep rows whose ``ts`` falls in one calendar month (wall clock). On a
    table partitioned by pickup year and month only that month is read."""
    cond = in_month(ts, df.schema[ts].dataType, year, month)
    partition = month_partition(df.schema, year, month) if ts == PICKUP else None
    return df.where(cond if partition is None else partition & cond)


def add_row_id(df: DataFrame, name: str = "index") -> DataFrame:
    """Add a unique 64-bit id. Ids are not consecutive and depend on the
    partitioning; only uniqueness within one evaluation is promised."""
    return df.withColumn(name, F.monotonically_increasing_id())


def cast_categorical(df: DataFrame, cols: Sequence[str] = CATEGORICAL_ID_COLUMNS) -> DataFrame:
    """Turn integral id columns into decimal text in place (161 -> '161').

    Fractional ids would become '1.0', so only integer types are accepted.
    """
    for c in cols:
        if not isinstance(df.schema[c].dataType, _INTEGRAL):
            raise TypeError(f"{c} must be an integer column to become a category")
    return df.withColumns({c: F.col(c).cast("string") for c in cols})


def add_date_parts(df: DataFrame, ts: str = PICKUP) -> DataFrame:
    """Add transaction_date, _year, _month, _day and _hour of ``ts``."""
    return df.withColumns(date_parts(ts))


def valid_trip_condition(
    schema: T.StructType, year: int | None = DEFAULT_YEAR, month: int | None = DEFAULT_MONTH
) -> Column:
    """A valid trip: amount strictly between 0 and 350, none of the nine
    cleaning columns NULL or NaN, pickup in the month (any month when
    ``year`` is None) and at least one passenger."""
    cond = open_range(AMOUNT) & complete(schema, CLEANING_COLUMNS)
    if year is not None:
        cond = cond & in_month(PICKUP, schema[PICKUP].dataType, year, month)
        partition = month_partition(schema, year, month)
        if partition is not None:
            cond = partition & cond
    return cond & (F.col(PASSENGERS) > 0)


def valid_trips(
    trips: DataFrame, year: int | None = DEFAULT_YEAR, month: int | None = DEFAULT_MONTH
) -> DataFrame:
    """The nine cleaning columns of valid trips, repeats kept."""
    return trips.where(valid_trip_condition(trips.schema, year, month)).select(*CLEANING_COLUMNS)


def clean_trips(
    trips: DataFrame, year: int = DEFAULT_YEAR, month: int = DEFAULT_MONTH
) -> DataFrame:
    """The cleaning chain: nine columns, amount range, no NULL or NaN, one
    month, passengers above 0; ids as text and pickup date parts added.

    Columns outside the nine never cause a drop. One projection over one
    filter, with no shuffle.
    """
    return add_date_parts(cast_categorical(valid_trips(trips, year, month)))


def add_date(df: DataFrame, ts: str = PICKUP, name: str = "transaction_date") -> DataFrame:
    """Add the calendar date of ``ts`` (wall clock)."""
    return df.withColumn(name, F.to_date(F.col(ts)))
