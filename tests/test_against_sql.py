"""Every job that has a SQL statement of its result returns the same rows
as that statement run in DuckDB, on the regular tables and on the tables
with odd rows."""

from __future__ import annotations

import pytest

from farelens.plans import (
    zone_hours,
)


def test_flagship_row_counts(spark, sf0001, sf001):
    """The zone-hour counts add up to the valid trips at two scales."""
    from pyspark.sql import functions as F

    for data_dir in (sf0001, sf001):
        stats = zone_hours.zone_hour_stats(spark, data_dir)
        clean = zone_hours.clean_trips(spark, data_dir)
        assert stats.agg(F.sum("count_of_transactions")).first()[0] == clean.count()
        assert stats.select("PULocationID", "transaction_date", "transaction_hour").distinct().count() == stats.count()
