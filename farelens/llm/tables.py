"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table stored below ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, as ``doc_id`` and ``text``; a null text is empty.

    Other columns are left behind, so none can clash with an operator's own.
    """
    return docs.select(
        docs[id_col].alias("doc_id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text")
    )


def with_text(docs: DataFrame, text_col: str, text: Column) -> DataFrame:
    """``docs`` with a new text and, where the table has it, its length in ``n_chars``."""
    changed = docs.withColumn(text_col, text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.char_length(text_col).cast(kind))
    return changed


def join_hot_keys(rows: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
    """Join ``rows`` to ``groups``, which has one row per key, even if most rows share a key.

    The side computed from the keys adds nothing to the condition. It has
    ``groups`` dealt out anew instead of joined where it was aggregated, and only
    then can adaptive execution split a key over several tasks. There may be as
    many groups as rows, so they are never broadcast.
    """
    side = F.pmod(F.xxhash64(*keys), F.lit(2)).alias("key_side")
    return rows.select("*", side).join(never_broadcast(groups.select("*", side)), [*keys, "key_side"]).drop("key_side")


def never_broadcast(rows: DataFrame) -> DataFrame:
    """``rows`` for a join in which they always stay on the executors.

    Spark broadcasts what is small when compressed. Hashes hardly compress, but a
    few megabytes of them take the driver many times that to build into a table.
    """
    return rows.hint("merge")


def rows_named(docs: DataFrame, id_col: str, text_col: str, key: Column, named: DataFrame) -> DataFrame:
    """One row of ``docs`` for each row of ``named``, which has ``doc_id`` and ``key``.

    Both must agree, so another text with the same id is another row; null ids
    agree. If several rows do, the one with the longest text stays. The rows keep
    all their columns.
    """
    # Without nulls in its keys, the join leaves equal rows where the window needs them.
    def keys(of: Column, key: Column) -> list[Column]:
        return [F.coalesce(of.cast("string"), F.lit("")).alias("id"), of.isNull().alias("no_id"), key.alias("row_key")]

    same = ["id", "no_id", "row_key"]
    rows = docs.select(F.struct("*").alias("row"), *keys(docs[id_col], key))
    text = F.col("row").getField(text_col)
    first = Window.partitionBy(same).orderBy(F.desc(F.char_length(text)), text)
    found = rows.join(never_broadcast(named.select(keys(named["doc_id"], named["key"]))), same).withColumn("place", F.row_number().over(first))
    return found.where("place = 1").select("row.*")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file, read once on the driver.

    Tasks receive the few megabytes with their function, so executors need no
    copy of the folder. It defaults to the one that TOKENIZER_DIR names.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
