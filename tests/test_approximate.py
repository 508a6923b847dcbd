"""Approximate aggregates stay within their stated error of the exact values."""

from __future__ import annotations

import bisect
import math

from pyspark.sql import functions as F

from farelens.plans import audits, zone_hours
from farelens.sources.readers import read_trips


def _sorted_values(df, col):
    return sorted(
        r[0] for r in df.select(F.col(col).cast("double")).where(F.col(col).isNotNull() & ~F.isnan(col)).collect()
    )


def _rank_ok(values, p, v) -> bool:
    """Some 1-based position r holding ``v`` satisfies |r - p*N| <= max(1, 0.01*N)."""
    n = len(values)
    lo = bisect.bisect_left(values, v) + 1
    hi = bisect.bisect_right(values, v)
    if lo > hi:
        return False
    target, slack = p * n, max(1.0, 0.01 * n)
    return not (hi < target - slack or lo > target + slack)


def test_trip_amount_quantiles_rank_error(spark, sf001):
    trips = read_trips(spark, sf001)
    result = audits.trip_amount_quantiles(spark, sf001).collect()
    assert len(result) == 2 * len(audits.AMOUNT_PERCENTILES)
    values = {c: _sorted_values(trips, c) for c in ("total_amount", "trip_distance")}
    for r in result:
        assert _rank_ok(values[r.column_name], r.percentile, r.value), r


def test_zone_fare_quantiles_rank_error(spark, odd):
    from farelens.operators import cleaning

    valid = cleaning.valid_trips(read_trips(spark, odd))
    per_zone = {}
    for r in valid.select("PULocationID", "total_amount").collect():
        per_zone.setdefault(str(r.PULocationID), []).append(r.total_amount)
    result = zone_hours.zone_fare_quantiles(spark, odd).collect()
    assert {r.PULocationID for r in result} == set(per_zone)
    for r in result:
        values = sorted(per_zone[r.PULocationID])
        assert r.trip_count == len(values)
        assert _rank_ok(values, 0.5, r.median_total_amount), r
        assert _rank_ok(values, 0.9, r.p90_total_amount), r


def test_approx_distinct_within_five_percent(spark, sf001):
    trips = read_trips(spark, sf001)
    got = {r.column_name: r.approx_distinct for r in audits.approx_trip_distinct_counts(spark, sf001).collect()}
    for col, estimate in got.items():
        exact = trips.where(F.col(col).isNotNull()).select(col).distinct().count()
        assert math.isclose(estimate, exact, rel_tol=0.05), (col, estimate, exact)
