"""Filter documents by simple rules whose cutoffs have a guaranteed error.

Each rule rejects documents in which one ratio is above a cutoff. Labelled good
documents show how many good ones a cutoff would reject. For every stratum
(by default the language) a rule gets the strictest cutoff for which an exact
binomial bound on the rate of such false rejections stays within the allowance.
The bounds hold for all strata, rules and cutoffs together. A stratum with too
few labels for any guarantee gets no cutoff, so nothing is rejected there.

Repeated words have a fixed limit for all documents and so no rule here: it
would take a share of the allowance from the others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import tables
from farelens.runtime import cut_lineage

_BLANK = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

#: The ratio each rule looks at, and its cutoffs from lenient to strict.
RULES = {
    "symbols": (("n_symbols", "word_chars"), (0.5, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03)),
    "duplicate_lines": (("n_dup_lines", "n_lines"), (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3)),
}


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Number of words that lie in a window of ``width`` words occurring more than once.

    Windows are numbered by content: first single words, then windows of one
    word more each time, from the number of the shorter window and the next
    word. Equal numbers mean equal words, without hashing.
    """
    if len(words) <= width:
        return 0
    seen: dict[bytes, int] = {}
    word = np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)
    if len(seen) == len(words):
        return 0
    window, times = word, None
    for size in range(2, width + 1):
        pairs = window[: len(words) - size + 1] * len(words) + word[size - 1 :]
        _, window, times = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(times) == len(window):
            return 0
    starts = np.flatnonzero(times[window] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return int((change.cumsum() > 0).sum())


def rule_counts(text: str | None) -> tuple[int, ...]:
    """The counts in the order of ``_COUNTS``, all zero for a null or empty text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    blanks = len(data) - len(data.translate(None, _BLANK))
    lines = [line for line in data.split(b"\n") if line.strip()]
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    return len(words), len(text) - blanks, symbols, len(lines) - len(set(lines)), repeated_words(words), len(lines)


def count_columns(text: Column) -> Column:
    """A struct of the counts that the rules use."""

    @F.arrow_udf("struct<" + ",".join(f"{name}:long" for name in _COUNTS) + ">")
    def counted(texts: pa.Array) -> pa.Array:
        counts = np.array([rule_counts(x.as_py()) for x in texts], np.int64).reshape(-1, len(_COUNTS))
        return pa.StructArray.from_arrays([pa.array(column) for column in counts.T.copy()], list(_COUNTS))

    return counted(text)


def highest_rate(rejected: int, total: int, risk: float) -> float:
    """Upper Clopper-Pearson bound: with a higher true rate than this, ``rejected``
    or fewer of ``total`` would be seen with a probability below ``risk``."""
    if rejected >= total:
        return 1.0

    def chance(rate: float) -> float:
        logs = [
            math.lgamma(total + 1)
            - math.lgamma(k + 1)
            - math.lgamma(total - k + 1)
            + k * math.log(rate)
            + (total - k) * math.log1p(-rate)
            for k in range(rejected + 1)
        ]
        return math.fsum(map(math.exp, logs))

    low, high = rejected / total, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if chance(middle) > risk else (low, middle)
    return high


def _ratio(rule: str) -> Column:
    part, whole = RULES[rule][0]
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def controlled_cutoffs(
    counted: DataFrame, labels: DataFrame, stratum: str, most_false: float = 0.05, risk: float = 0.05
) -> DataFrame:
    """Per ``stratum`` the cutoff of every rule, null where none is safe.

    With probability ``1 - risk`` all rules together reject at most a share
    ``most_false`` of the good documents in every stratum. All labelled good
    documents count, each id once; only their number per stratum, rule and cutoff
    is gathered.
    """
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    above = [
        F.count_if(F.col(rule) > cutoff).alias(f"{rule}_{i}")
        for rule, (_, cutoffs) in RULES.items()
        for i, cutoff in enumerate(cutoffs)
    ]
    # Repeated rows are no further evidence.
    documents = counted.join(good, "doc_id").groupBy(stratum, "doc_id").agg(*(F.max(_ratio(rule)).alias(rule) for rule in RULES))
    seen = cut_lineage(documents.groupBy(stratum).agg(F.count("*").alias("total"), *above))
    tests = seen.count() * len(above)

    @F.udf("struct<" + ",".join(f"{rule}:double" for rule in RULES) + ">")
    def chosen(total: int, rejected: list[int]) -> tuple:
        result, at = [], 0
        for _, cutoffs in RULES.values():
            safe = [
                cutoff
                for cutoff, n in zip(cutoffs, rejected[at:])
                if n <= most_false * total and highest_rate(n, total, risk / tests) <= most_false / len(RULES)
            ]
            result.append(min(safe, default=None))
            at += len(cutoffs)
        return tuple(result)

    rejected = F.array(*(c for c in seen.columns if c not in (stratum, "total")))
    return seen.select(stratum, chosen("total", rejected).alias("cutoff"))


def apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
) -> DataFrame:
    """Count what the rules look at in every row of ``docs`` and decide which rows to keep.

    Returns ``doc_id``, the counts, ``base_failed`` (under ten words, or over a
    fifth of the words repeated) and ``kept``. Rows with a null id or stratum are
    judged like others; a null or empty text fails. Repeated rows are repeated.
    """
    named = docs.select(docs[id_col].alias("doc_id"), docs[stratum_col].alias("stratum"), docs[text_col].alias("text"))
    counted = named.select("doc_id", "stratum", count_columns(F.col("text").cast("string")).alias("counts"))
    counted = cut_lineage(counted.select("doc_id", "stratum", "counts.*"))
    cutoffs = controlled_cutoffs(counted, labels, "stratum")
    judged = counted.alias("c").join(cutoffs.alias("k"), F.expr("c.stratum <=> k.stratum"), "left")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rejected = F.lit(False)
    for rule in RULES:
        rejected = rejected | F.coalesce(_ratio(rule) > F.col(f"cutoff.{rule}"), F.lit(False))
    return judged.select("doc_id", *_COUNTS, failed.alias("base_failed"), (~failed & ~rejected).alias("kept"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind each decision."""
    return apply_rules(tables.documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
