"""Find documents with the same text, white space aside.

Copies combine in three steps, and each compares whole contents, not only their
digests: within every task as it reads, then per content and salt, then per
content. Even if a third of all documents are copies of one text, a task sends
on one row for it, and no task receives more such rows than there are tasks per
salt.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import tables

_BLANKS = " \t\n\v\f\r"
_HALF, _STEP = Decimal(10**19), Decimal(10**20)  # beyond any 64-bit id, and beyond twice that


def without_blanks(text: Column) -> Column:
    """The text without the six ASCII white space characters."""
    for blank in _BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def group_exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 256
) -> DataFrame:
    """Name for every row of ``docs`` the document that stands for its text.

    That is the one with the longest original text and, of those, the smallest
    id, which must be an integer. Returns ``doc_id, keep_id, group_size, kept,
    text_sha256``; other columns are left behind. Null and blank texts are alike.
    A row without an id is counted, and kept only if no copy has an id. Copies
    with the same id, or all without one, are marked alike.
    """
    rows = tables.id_and_text(docs, id_col, text_col)
    rows = rows.select("doc_id", F.char_length("text").alias("length"), without_blanks(F.col("text")).alias("content"))
    rows = rows.withColumn("text_sha256", F.sha2("content", 256))

    # Larger for longer texts, then for smaller ids; hash aggregation can hold a number but no struct.
    exact = "decimal(38,0)"
    rank = F.col("length").cast("decimal(10,0)") * F.lit(_STEP) + (
        F.lit(_HALF) - F.col("doc_id").cast("decimal(20,0)")
    )
    salted = rows.select(
        (F.spark_partition_id() % salts).alias("salt"), "text_sha256", "content", rank.cast(exact).alias("rank"), F.lit(1).alias("size")
    )
    best = (F.max("rank").alias("rank"), F.sum("size").alias("size"))
    winners = salted.groupBy("salt", "text_sha256", "content").agg(*best).groupBy("text_sha256", "content").agg(*best)

    size = F.when(F.count("*") == 1, F.max("size")).otherwise(F.raise_error(F.lit("two contents share a digest")))
    groups = winners.groupBy("text_sha256").agg(F.max("rank").alias("rank"), size.alias("group_size"))
    keep_id = (F.lit(_HALF) - F.col("rank") % F.lit(_STEP)).cast("long")
    groups = groups.select("text_sha256", "group_size", keep_id.alias("keep_id"))
    named = tables.join_hot_keys(rows.select("doc_id", "text_sha256"), groups, "text_sha256")
    return named.select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each different text, with all its columns.

    It is the row that ``group_exact_copies`` names. Identical rows leave one,
    and a text whose id also occurs with another text stays. A row without an id
    stays only if its text occurs with no id at all.
    """
    named = group_exact_copies(docs, id_col, text_col).where("kept").select("doc_id", F.col("text_sha256").alias("key"))
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    return tables.rows_named(docs, id_col, text_col, F.sha2(without_blanks(text), 256), named.distinct())


def document_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and the one of each that stays."""
    return group_exact_copies(tables.documents(spark, data_dir))
