"""Row predicates of the trip cleaning and audits.

All are plain Spark column expressions, so Catalyst pushes the comparisons
into the Parquet scan and evaluates the rest inside whole-stage codegen.

Spark orders NaN above every number: ``NaN > 350`` is true and ``NaN < 350``
false. The amount classes below therefore test NaN explicitly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.columns import AMOUNT_EXTREME, AMOUNT_HIGH, AMOUNT_LOW, CLEANING_COLUMNS, PICKUP_MONTH, PICKUP_YEAR

_FLOATING = (T.FloatType, T.DoubleType)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FLOATING)


def is_missing(c: str | Column, dtype: T.DataType) -> Column:
    """NULL, or NaN for a floating-point column."""
    c = col_of(c)
    return (c.isNull() | F.isnan(c)) if is_floating(dtype) else c.isNull()


def is_present(c: str | Column, dtype: T.DataType) -> Column:
    """Neither NULL nor (for floating-point columns) NaN.

    Written as separate conjuncts so that ``IS NOT NULL`` reaches the scan.
    """
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c) if is_floating(dtype) else c.isNotNull()


def complete(schema: T.StructType, cols: Iterable[str] = CLEANING_COLUMNS) -> Column:
    """True when none of ``cols`` is NULL or NaN."""
    types = {f.name: f.dataType for f in schema.fields}
    cond = F.lit(True)
    for name in cols:
        cond = cond & is_present(name, types[name])
    return cond


def open_range(c: str | Column, lo: float = AMOUNT_LOW, hi: float = AMOUNT_HIGH) -> Column:
    """``lo < c < hi``; NULL and NaN never pass."""
    c = col_of(c)
    return (c > F.lit(lo)) & (c < F.lit(hi))


def compare(c: str | Column, op: str, value) -> Column:
    """``c <op> value`` for op in <, <=, >, >=, =, !=; NULL never passes."""
    c = col_of(c)
    ops = {
        "<": c.__lt__,
        "<=": c.__le__,
        ">": c.__gt__,
        ">=": c.__ge__,
        "=": c.__eq__,
        "==": c.__eq__,
        "!=": c.__ne__,
    }
    if op not in ops:
        raise ValueError(f"unknown comparison {op!r}")
    return ops[op](F.lit(value))


def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    """First instant of the month and of the next month (wall clock)."""
    start = dt.datetime(year, month, 1)
    nxt = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, nxt


def wall_clock_literal(value: dt.datetime, dtype: T.DataType) -> Column:
    """A timestamp literal of the column's own type, so the comparison stays
    a plain range that Spark pushes into the scan."""
    text = value.strftime("%Y-%m-%d %H:%M:%S")
    target = "timestamp_ntz" if isinstance(dtype, T.TimestampNTZType) else "timestamp"
    return F.lit(text).cast(target)


def in_month(c: str, dtype: T.DataType, year: int, month: int) -> Column:
    """``start <= c < start of next month``, a half-open wall-clock range."""
    start, nxt = month_bounds(year, month)
    col = F.col(c)
    return (col >= wall_clock_literal(start, dtype)) & (col < wall_clock_literal(nxt, dtype))


def month_partition(schema: T.StructType, year: int, month: int) -> Column | None:
    """Equality tests on the pickup_year and pickup_month columns when the
    table is stored partitioned by them, so that Spark reads only that
    month's folder; None for a table without them."""
    names = {f.name for f in schema.fields}
    if PICKUP_YEAR in names and PICKUP_MONTH in names:
        return (F.col(PICKUP_YEAR) == F.lit(year)) & (F.col(PICKUP_MONTH) == F.lit(month))
    return None


def amount_classes(c: str | Column) -> dict[str, Column]:
    """The six classes that partition every amount, NULL and NaN included.

    Each test is true or false, never NULL."""
    c = col_of(c)
    number = c.isNotNull() & ~F.isnan(c)
    return {
        "amount_missing": c.isNull() | F.isnan(c),
        "amount_below_0": number & (c < 0),
        "amount_zero": number & (c == 0),
        "amount_in_range": number & open_range(c),
        "amount_350": number & (c == F.lit(AMOUNT_HIGH)),
        "amount_above_350": number & (c > F.lit(AMOUNT_HIGH)),
    }


def outlier_class(c: str | Column) -> Column:
    """Kind of an amount outside the accepted range; NULL for in-range amounts."""
    c = col_of(c)
    return (
        F.when(c.isNull() | F.isnan(c), F.lit("missing"))
        .when(c < 0, F.lit("negative"))
        .when(c == 0, F.lit("zero"))
        .when(c < F.lit(AMOUNT_HIGH), F.lit(None).cast("string"))
        .when(c == F.lit(AMOUNT_HIGH), F.lit("exactly_350"))
        .when(c <= F.lit(AMOUNT_EXTREME), F.lit("above_350"))
        .otherwise(F.lit("above_1000"))
    )
