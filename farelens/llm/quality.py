"""Score documents for quality with boosted trees over document statistics.

The statistics describe the form of the whole text: its mix of characters,
words and lines. A document's id, language and source take no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import tables
from farelens.llm.boosting import BoostedTrees, fit_boosted_trees

# Kinds of bytes whose share of the text is a statistic.
_BYTE_KINDS = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" ",
    b"\n",
    b".,;:",
    b"!?",
    b"|",
    b"#*$%&<>",
    b"{}[]()=/\\_\"'",
    bytes(range(0x80, 0x100)),
)
_IN_KIND = np.array([[b in kind for kind in _BYTE_KINDS] for b in range(256)], float)


def document_statistics(texts: Iterable[str | None]) -> np.ndarray:
    """One row of statistics per text; a null or empty text has zeros only."""
    rows = []
    for text in texts:
        data = (text or "").encode()
        counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
        more = (0.0,) * 7
        if words:
            letters, different = sum(map(len, words)), set(words)
            more = (
                np.log(len(data)),
                letters / len(words),
                len(different) / len(words),
                sum(map(len, different)) / len(different),
                len(words) / len(lines),
                len(set(lines)) / len(lines),
                sum(not w[-1:].isalnum() for w in different) / len(different),
            )
        rows.append([*(counts @ _IN_KIND / max(len(data), 1)), *more])
    return np.array(rows, float).reshape(len(rows), len(_BYTE_KINDS) + 7)


def _one_by_one(texts: pa.Array) -> Iterator[str | None]:
    """The texts of a batch, only one of which is held as a string at a time."""
    return (text.as_py() for text in texts)


def _statistics_column(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def described(texts: pa.Array) -> pa.Array:
        return pa.array(document_statistics(_one_by_one(texts)).tolist(), pa.list_(pa.float64()))

    return described(text)


def held_out(doc_id: Column) -> Column:
    """The third of all documents from which no label is learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_labels: int = 20_000,
) -> BoostedTrees:
    """Learn quality from the labelled documents that are not held out.

    At most ``most_labels`` labels are used, those with the smallest hash of
    their id, which bounds both the broadcast to the documents and the rows
    that reach the driver. Labels without an id or a quality do not count; of
    repeated ones the best does, and of repeated documents one.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_labels)
    )
    labelled = tables.id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id")
    described = labelled.select("doc_id", "quality", _statistics_column(F.col("text")).alias("statistics"))
    rows = described.groupBy("doc_id").agg(F.min("statistics"), F.min("quality")).drop("doc_id").collect()
    x = np.array([row[0] for row in rows], float).reshape(len(rows), len(_BYTE_KINDS) + 7)
    return fit_boosted_trees(x, np.array([row[1] for row in rows], float))


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """From 0 to 1, higher for better texts; null and empty texts get a score, too."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(document_statistics(_one_by_one(texts))))

    return scored(text)


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from 0.5 up) of every row of ``docs``.

    Repeated rows are scored alike and other columns are left behind. Without
    any label every score is 0.5.
    """
    model = fit_quality_model(docs, labels, id_col, text_col)
    scored = tables.id_and_text(docs, id_col, text_col).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good_documents(
    docs: DataFrame, labels: DataFrame, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score ``least`` or more.

    A null text is scored as an empty one. Repeated rows are kept or dropped
    together. Without any label every score is 0.5.
    """
    model = fit_quality_model(docs, labels, id_col, text_col)
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    return docs.where(quality_score(text, model) >= least)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    return score_quality(tables.documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
