"""Data-exploration profiles of a trip table.

Each profile is one or two scans. Where a profile needs a data-dependent
constant (a histogram's range, a bucket origin), that constant comes from a
one-row aggregate that is collected (a few numbers, whatever the input size);
the per-row work then runs as built-in expressions with partial aggregation.
Nothing proportional to the data reaches the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.columns import AMOUNT, AMOUNT_EXTREME, PASSENGERS
from farelens.functions.binning import equal_width_bin, position_bucket, widen_constant
from farelens.functions.dates import epoch_micros
from farelens.functions.predicates import amount_classes, is_floating, is_present, open_range


def table_shape(df: DataFrame) -> DataFrame:
    """One row: row_count, column_count and column_names in schema order."""
    cols = df.columns
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(cols)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in cols]).cast("array<string>").alias("column_names"),
    )


def count_where(df: DataFrame, named_predicates: Mapping[str, Column]) -> DataFrame:
    """One row with the number of rows passing each predicate, in one scan."""
    return df.agg(*[F.count_if(p).alias(name) for name, p in named_predicates.items()])


def amount_audit_counts(amount: str = AMOUNT) -> dict[str, Column]:
    """Six amount classes that partition the rows, as count aggregates."""
    return {name: F.count_if(cond).alias(name) for name, cond in amount_classes(amount).items()}


def amount_audit(df: DataFrame, amount: str = AMOUNT, passengers: str = PASSENGERS) -> DataFrame:
    """trips_total, passengers_above_0, the six amount classes and
    amount_above_1000 (a subset of amount_above_350), in one scan."""
    amt = F.col(amount)
    return df.agg(
        F.count(F.lit(1)).alias("trips_total"),
        F.count_if(F.col(passengers) > 0).alias("passengers_above_0"),
        *amount_audit_counts(amount).values(),
        F.count_if(amt.isNotNull() & ~F.isnan(amt) & (amt > F.lit(AMOUNT_EXTREME))).alias(
            "amount_above_1000"
        ),
    )


def value_counts(
    df: DataFrame, col: str, where: Column | None = None, name: str = "count"
) -> DataFrame:
    """Rows per value of ``col`` (NULL is a group), optionally over a subset."""
    if where is not None:
        df = df.where(where)
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row with each column's NULL count. NaN is a value, not NULL."""
    cols = list(cols) if cols is not None else df.columns
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with each column's exact number of distinct values, NULL
    counting as one more value when present; 0 for a table without rows."""
    return df.agg(
        *[
            (F.count_distinct(F.col(c)) + F.coalesce(F.max(F.col(c).isNull().cast("long")), F.lit(0))).alias(c)
            for c in cols
        ]
    )


def _stack(rows: Sequence[Sequence[Column]], names: Sequence[str]) -> Column:
    """Expression turning one wide row into ``len(rows)`` narrow rows."""
    return F.inline(F.array(*[F.struct(*[v.alias(n) for v, n in zip(r, names)]) for r in rows]))


def column_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: null_count, nan_count, non_missing, and min, max and mean
    of the non-missing values as doubles. One scan, then one row per column.

    Each column costs five aggregation buffers (NULLs, NaNs, sum, min, max);
    the count of non-missing values and the mean are derived from them and
    one shared row count. Keeping the buffers few keeps the aggregation
    inside whole-stage codegen, which Spark abandons beyond 100 fields.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        dtype = types[c]
        value = F.when(is_present(c, dtype), F.col(c).cast("double"))
        nan = F.count_if(F.isnan(c)) if is_floating(dtype) else F.lit(0).cast("long")
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            nan.alias(f"{c}__nan"),
            F.sum(value).alias(f"{c}__sum"),
            F.min(value).alias(f"{c}__min"),
            F.max(value).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    names = ["column_name", "null_count", "nan_count", "non_missing", "min_value", "max_value", "mean_value"]
    rows = []
    for c in cols:
        nulls, nans = F.col(f"`{c}__null`"), F.col(f"`{c}__nan`")
        present = F.col("_rows") - nulls - nans
        mean = F.when(present > 0, F.col(f"`{c}__sum`") / present)
        rows.append([F.lit(c), nulls, nans, present, F.col(f"`{c}__min`"), F.col(f"`{c}__max`"), mean])
    return wide.select(_stack(rows, names))


def value_ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float] | None]:
    """Min and max of each column's non-missing values, from one collected
    row of 2 x len(cols) numbers. None when a column has no such value."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(cols):
        value = F.when(is_present(c, types[c]), F.col(c).cast("double"))
        aggs += [F.min(value).alias(f"lo{i}"), F.max(value).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    out: dict[str, tuple[float, float] | None] = {}
    for i, c in enumerate(cols):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        out[c] = None if lo is None else widen_constant(float(lo), float(hi))
    return out


def numeric_histograms(
    df: DataFrame, cols: Sequence[str], bins: int = 60, ranges: Mapping | None = None
) -> DataFrame:
    """Equal-width histograms: (column_name, bin, bin_lo, bin_hi, n).

    The range of each column is its own min and max (NULL and NaN excluded),
    widened by 0.5 each way for a constant column. All ``bins`` bins are
    emitted, empty ones with n = 0; a column with no values yields no rows.

    One scan for the ranges, one for the counts: each row becomes an array of
    its bin numbers, exploded with the column's position and counted per
    (position, bin) with partial aggregation, so the shuffle carries at most
    ``len(cols) * bins`` rows per task whatever the input size.
    """
    spark = df.sparkSession
    ranges = dict(ranges) if ranges is not None else value_ranges(df, cols)
    kept = [c for c in cols if ranges.get(c) is not None]
    if not kept:
        schema = "column_name string, bin int, bin_lo double, bin_hi double, n bigint"
        return spark.createDataFrame([], schema)
    types = {f.name: f.dataType for f in df.schema.fields}
    bin_of = [F.when(is_present(c, types[c]), equal_width_bin(c, *ranges[c], bins)) for c in kept]
    counts = (
        df.select(F.posexplode(F.array(*bin_of)).alias("position", "bin"))
        .where(F.col("bin").isNotNull())
        .groupBy("position", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = (
        spark.createDataFrame(
            [(i, c, float(ranges[c][0]), float(ranges[c][1])) for i, c in enumerate(kept)],
            "position int, column_name string, lo double, hi double",
        )
        .select("position", "column_name", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
        .select(
            "position",
            "column_name",
            "bin",
            (F.col("lo") + F.col("bin").cast("double") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias(
                "bin_lo"
            ),
            (
                F.col("lo") + (F.col("bin") + 1).cast("double") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))
            ).alias("bin_hi"),
        )
    )
    # Both sides hold at most len(cols) * bins rows.
    return grid.join(F.broadcast(counts), ["position", "bin"], "left").select(
        "column_name", "bin", "bin_lo", "bin_hi", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n")
    )


def filtered_histogram(df: DataFrame, col: str, where: Column, bins: int = 60) -> DataFrame:
    """Histogram of ``col`` over the rows passing ``where``, over that subset's
    own range: (bin, bin_lo, bin_hi, n)."""
    subset = df.where(where).select(col)
    return numeric_histograms(subset, [col], bins).drop("column_name")


def position_profile(
    df: DataFrame, value: str, position: str, where: Column | None = None, buckets: int = 100
) -> DataFrame:
    """Count, min, max and mean of ``value`` per equal-width bucket of the
    timestamp ``position`` (in microseconds) over the rows passing ``where``.

    The bucket origin and width come from the subset's own least and greatest
    position. Only non-empty buckets are returned.
    """
    subset = df.where(where) if where is not None else df
    dtype = df.schema[position].dataType
    subset = subset.select(epoch_micros(position, dtype).alias("_t"), F.col(value).alias("_v"))
    bounds = subset.agg(F.min("_t").alias("lo"), F.max("_t").alias("hi")).first()
    if bounds["lo"] is None:
        schema = f"bucket int, trip_count bigint, min_{value} double, max_{value} double, mean_{value} double"
        return df.sparkSession.createDataFrame([], schema)
    bucket = position_bucket(F.col("_t"), int(bounds["lo"]), int(bounds["hi"]), buckets)
    return (
        subset.groupBy(bucket.alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.min("_v").cast("double").alias(f"min_{value}"),
            F.max("_v").cast("double").alias(f"max_{value}"),
            F.avg("_v").alias(f"mean_{value}"),
        )
    )


def missing_profile(
    df: DataFrame, missing_col: str, value: str, position: str, buckets: int = 100
) -> DataFrame:
    """The position profile of in-range ``value`` (strictly between 0 and
    350) over the rows whose ``missing_col`` is NULL."""
    where = open_range(value) & F.col(missing_col).isNull()
    return position_profile(df, value, position, where, buckets)


# Buckets of the first level of a two-level sketch merge.
SKETCH_MERGE_BUCKETS = 1024
# KLL sketch size: a normalised rank error near 0.2% at 99% confidence.
KLL_K = 1000


def merge_bucket(buckets: int = SKETCH_MERGE_BUCKETS) -> Column:
    """First-level group of a two-level merge: rows of one input partition
    share a bucket, so each task still emits one partial sketch, and no final
    task has to merge one sketch from every task of a huge input."""
    return F.pmod(F.spark_partition_id(), F.lit(buckets))


def kll_sketch(value: Column, k: int = KLL_K) -> Column:
    return F.call_function("kll_sketch_agg_double", value.cast("double"), F.lit(k))


def kll_merge(sketch: Column, k: int = KLL_K) -> Column:
    return F.call_function("kll_merge_agg_double", sketch, F.lit(k))


def kll_quantile(sketch: Column, p: float) -> Column:
    """A value of the sketched column at normalised rank ``p``."""
    return F.call_function("kll_sketch_get_quantile_double", sketch, F.lit(float(p)))


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], k: int = KLL_K
) -> DataFrame:
    """Approximate percentiles of each column's non-missing values:
    (column_name, percentile, value), each value one of the column's values.

    KLL quantile sketches (rank error near 0.2% at the default size) are
    built per task, merged per bucket of input partitions, then per column,
    so neither a column nor its sketches gather in one task.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(is_present(c, types[c]), F.col(c).cast("double")).alias("value"),
        )
        for c in cols
    ]
    long = df.select(F.inline(F.array(*pairs))).where(F.col("value").isNotNull())
    partial = long.groupBy("column_name", merge_bucket().alias("_bucket")).agg(kll_sketch(F.col("value"), k).alias("_s"))
    merged = partial.groupBy("column_name").agg(kll_merge(F.col("_s"), k).alias("_s"))
    rows = F.array(
        *[F.struct(F.lit(float(p)).alias("percentile"), kll_quantile(F.col("_s"), p).alias("value")) for p in probs]
    )
    return merged.select("column_name", F.inline(rows))


def grouped_quantiles(
    df: DataFrame, key: Column, value: str, probs: Sequence[float], k: int = KLL_K
) -> DataFrame:
    """Per group of ``key``: exact row count (``trip_count``) and approximate
    percentiles of ``value`` as ``q0``, ``q1``, ... A group holding a large
    share of the rows is sketched in every task and merged in two levels."""
    partial = df.groupBy(key.alias("_key"), merge_bucket().alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_n"), kll_sketch(F.col(value), k).alias("_s")
    )
    merged = partial.groupBy("_key").agg(F.sum("_n").alias("trip_count"), kll_merge(F.col("_s"), k).alias("_s"))
    return merged.select(
        "_key", "trip_count", *[kll_quantile(F.col("_s"), p).alias(f"q{i}") for i, p in enumerate(probs)]
    )


def sketch_input(c: str, dtype: T.DataType) -> Column:
    """A column in a form the HyperLogLog sketch accepts (integer or text)
    with the same equality: timestamps as microseconds, floating-point values
    as their text (every NaN is the one text 'NaN')."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return epoch_micros(c, dtype)
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.col(c).cast("string")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return F.col(c)
    if isinstance(dtype, T.DateType):
        return F.col(c).cast("string")
    raise TypeError(f"no sketch encoding for {dtype.simpleString()}")


def approx_distinct_counts(df: DataFrame, cols: Sequence[str], lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimates of each column's distinct non-NULL values:
    (column_name, approx_distinct).

    Mergeable HLL sketches with 2^lg_config_k slots (about 0.8% relative
    standard error at the default, and exact for small counts): one per task
    and column, unioned per bucket of input partitions and then overall.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    partial = df.groupBy(merge_bucket().alias("_bucket")).agg(
        *[F.hll_sketch_agg(sketch_input(c, types[c]), lg_config_k).alias(f"s{i}") for i, c in enumerate(cols)]
    )
    wide = partial.agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(F.col(f"s{i}"))).alias(f"d{i}") for i, c in enumerate(cols)]
    )
    rows = [[F.lit(c), F.col(f"d{i}")] for i, c in enumerate(cols)]
    return wide.select(_stack(rows, ["column_name", "approx_distinct"]))


def duplicate_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Rows that occur more than once, identical in every column (NULL equal
    to NULL, NaN to NaN), with their number of copies.

    Hashes are counted first, which takes far less memory than whole rows. Only
    rows whose hash repeats are then compared in full. Partial aggregation folds
    copies inside each task before the shuffle, so a group of copies holding a
    large share of the rows costs one row per task.
    """
    key = F.xxhash64(*df.columns)
    repeated = df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_key")
    candidates = df.join(repeated, key == F.col("_key"), "left_semi")
    return candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` in ascending order, NULL first
    and NaN after all numbers. An ordered limit runs as a per-task top-n."""
    if order_by:
        df = df.orderBy(*[F.asc_nulls_first(c) for c in order_by])
    return df.limit(n)
