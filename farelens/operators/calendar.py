"""Calendar attributes of a date column, one step at a time.

``enrichment.calendar_flags`` adds all three at once from a holiday table;
these steps take any date, timestamp or ISO-text column and a holiday list
given as values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.dates import as_date, weekday_index, weekend_flag


def add_weekday(df: DataFrame, date: str = "transaction_date", name: str = "transaction_week_day") -> DataFrame:
    """Monday 0 to Sunday 6; NULL for a NULL date."""
    return df.withColumn(name, weekday_index(as_date(date)))


def add_weekend(df: DataFrame, date: str = "transaction_date", name: str = "weekend") -> DataFrame:
    """Saturday or Sunday; false for a NULL date."""
    return df.withColumn(name, weekend_flag(as_date(date)))


def add_holiday(
    df: DataFrame, holidays: Iterable[dt.date | str], date: str = "transaction_date", name: str = "is_holiday"
) -> DataFrame:
    """The date is one of ``holidays`` (a short list of values); false for a
    NULL date. For a holiday table, join it with ``calendar_flags`` instead."""
    days = [d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in holidays]
    if not days:
        return df.withColumn(name, F.lit(False))
    return df.withColumn(name, F.coalesce(as_date(date).isin(days), F.lit(False)))
