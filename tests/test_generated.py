"""Generated inputs: the column expressions agree with plain-Python versions
of their rules on values drawn at random, NULL and NaN included."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farelens.functions.binning import equal_width_bin, widen_constant
from farelens.functions.predicates import amount_classes, outlier_class

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

amounts = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.sampled_from([0.0, -0.0, 350.0, 1000.0, 349.99, 0.01, 1000.01]),
    st.floats(min_value=-2000, max_value=2000, allow_nan=False),
)


def python_outlier_class(x):
    if x is None or math.isnan(x):
        return "missing"
    if x < 0:
        return "negative"
    if x == 0:
        return "zero"
    if x < 350:
        return None
    if x == 350:
        return "exactly_350"
    return "above_350" if x <= 1000 else "above_1000"


@SETTINGS
@given(values=st.lists(amounts, min_size=1, max_size=40))
def test_amount_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a double")
    classes = amount_classes("a")
    rows = df.select("a", outlier_class("a").alias("k"), *[c.alias(n) for n, c in classes.items()]).collect()
    for r in rows:
        assert r.k == python_outlier_class(r.a)
        assert sum(int(r[n]) for n in classes) == 1


@SETTINGS
@given(
    values=st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40),
    bins=st.integers(min_value=1, max_value=80),
)
def test_bins_match_the_formula(spark, values, bins):
    lo, hi = widen_constant(min(values), max(values))
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.b for r in df.select(equal_width_bin("x", lo, hi, bins).alias("b")).collect()]
    want = [min(bins - 1, math.floor((v - lo) / (hi - lo) * bins)) for v in values]
    assert got == want
    assert all(0 <= b < bins for b in got)


# Made-up text mixing letters, digits, spaces, tabs and the stray characters.
texts = st.text(alphabet=st.sampled_from(list("ab1.0 \t") + ["\u00ca", "\u00c2", "\u202f", "\u00a0"]), max_size=12)
