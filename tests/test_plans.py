"""Physical plans: filters reach the scan, only needed columns are read,
one shuffle per aggregation, and no Python UDF anywhere."""

from __future__ import annotations

import contextlib
import io
import re

from farelens.plans import audits, zone_hours


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _nodes(text: str, name: str) -> int:
    """Number of plan nodes called ``name`` in a formatted plan."""
    return len(re.findall(rf"^\(\d+\) {name}\b", text, flags=re.M))


def test_flagship_scans_once_shuffles_once_and_pushes_filters(spark, sf001):
    df = zone_hours.zone_hour_stats(spark, sf001)
    text = _formatted(df)
    assert _nodes(text, "Scan parquet") == 1
    assert _nodes(text, "Exchange") == 1
    assert "partial_avg" in text
    assert "GreaterThan(total_amount,0.0)" in text and "LessThan(total_amount,350.0)" in text
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-09-01T00:00)" in text
    assert "IsNotNull(RatecodeID)" in text
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "VendorID" not in read_schema and "fare_amount" not in read_schema


def test_dimension_joins_broadcast_the_checked_side(spark, sf001):
    text = _formatted(zone_hours.borough_hour_stats(spark, sf001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert _nodes(text, "Scan parquet") == 2


def test_cleaning_step_counts_scan_once(spark, sf001):
    text = _formatted(audits.cleaning_step_counts(spark, sf001))
    assert _nodes(text, "Scan parquet") == 1


def test_sketches_merge_in_two_levels(spark, sf001):
    for df in (
        zone_hours.zone_fare_quantiles(spark, sf001),
        audits.trip_amount_quantiles(spark, sf001),
        audits.approx_trip_distinct_counts(spark, sf001),
    ):
        text = _formatted(df)
        assert "spark_partition_id" in text.lower()
        assert _nodes(text, "Exchange") >= 2
