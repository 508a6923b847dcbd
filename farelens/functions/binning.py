"""Equal-width bins and position buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.functions.predicates import col_of


def widen_constant(lo: float, hi: float) -> tuple[float, float]:
    """A constant column gets the range lo-0.5 .. hi+0.5."""
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def equal_width_bin(x: str | Column, lo: float, hi: float, bins: int) -> Column:
    """``least(bins-1, floor((x-lo)/(hi-lo)*bins))`` in double, so the maximum
    falls in the last bin. ``lo < hi`` is required."""
    x = col_of(x).cast("double")
    return F.least(
        F.lit(bins - 1),
        F.floor((x - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins)).cast("int"),
    )


def position_bucket(t: Column, tmin: int, tmax: int, buckets: int) -> Column:
    """Equal-width bucket of an integer position; 0 when the range is empty."""
    if tmax == tmin:
        return F.lit(0)
    return F.least(
        F.lit(buckets - 1),
        F.floor((t - F.lit(tmin)).cast("double") / F.lit(float(tmax - tmin)) * F.lit(buckets)).cast("int"),
    )
