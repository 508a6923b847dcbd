"""Find near duplicates by the Hamming distance of SimHash fingerprints.

Fingerprints are cut into segments, and each segment has a table of them by its
value. If two fingerprints differ in few bits, at least one segment differs in
no more than its share of these. So each table is asked for all values in that
small Hamming ball around a fingerprint's own segment, and every match is
compared in full.

Not every table needs the same ball. With two bits and two segments, the first is
asked for values one bit away. It only misses fingerprints that differ there in
both bits, and these have the second segment in common. Balls also need to be
looked up from one side only, so a value asks for higher ones and for itself.

Near copies by the thousand can crowd one value of a segment. The fingerprints
around such a value are not compared in pairs. They are filed under all whole
fingerprints half the distance away, where similar ones meet and any two are
similar.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import tables
from farelens.llm.components import connected_components
from farelens.runtime import cut_lineage

_SEED = 42
_AT_ONCE = 65_536


def fingerprint(text: str | None, width: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A bit is set if it is set in over half the shingles' hashes. A text with
    fewer words than a shingle is one shingle, and one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width))) if len(words) > width else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), _SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _AT_ONCE):
        some = hashes[i : i + _AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, width: int = 3) -> Column:
    """The fingerprints of a text column as signed 64-bit integers."""

    @F.arrow_udf("long")
    def marked(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(x.as_py(), width) for x in texts], np.uint64).view(np.int64))

    return marked(text)


def _ball(centre: str, radius: int, width: int) -> Column:
    """All values that differ from ``centre`` in up to ``radius`` of the lowest ``width`` bits."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(width), n)]
    signed = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in masks))
    return F.transform(signed, lambda mask: F.col(centre).bitwiseXOR(mask))


def _similar(a: str, b: str, most_bits: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= most_bits


def _crowded_links(fingerprints: DataFrame, most_bits: int) -> DataFrame:
    """Links that connect all similar fingerprints, however many are similar to one.

    Whatever meets under a value lies within ``most_bits`` of each other, so one
    link each to the smallest fingerprint there connects them all. An odd number
    of bits is shared unevenly: the larger half is looked up, the smaller filed.
    """
    filed = fingerprints.select(F.explode(_ball("fingerprint", most_bits // 2, 64)).alias("value"), "fingerprint")
    first = filed.groupBy("value").agg(F.min("fingerprint").alias("other"))
    around = _ball("fingerprint", most_bits - most_bits // 2, 64)
    asked = fingerprints.select(F.explode(around).alias("value"), "fingerprint")
    return asked.join(tables.never_broadcast(first), "value").where("fingerprint != other").select("fingerprint", "other")


def similar_links(fingerprints: DataFrame, most_bits: int = 2, segments: int = 2, crowd: int = 256) -> DataFrame:
    """Links between distinct ``fingerprints`` that connect all within ``most_bits`` bits.

    A value of a segment that more than ``crowd`` fingerprints share is handled
    without comparing them in pairs.
    """
    width = 64 // segments
    radius, last_wide = divmod(most_bits, segments)
    number = F.explode(F.sequence(F.lit(0), F.lit(segments - 1 if radius else last_wide)))
    value = F.expr(f"shiftrightunsigned(fingerprint, cast(segment * {width} AS int)) & {2**width - 1 if segments > 1 else -1}")
    table = fingerprints.select(number.alias("segment"), "fingerprint").select("segment", value.alias("value"), "fingerprint")
    sizes = table.groupBy("segment", "value").agg(F.count("*").alias("size"), F.min("fingerprint").alias("other"))
    wide, narrow = (_ball("value", r, width) for r in (radius, max(radius - 1, 0)))
    near = F.explode(F.when(F.col("segment") <= last_wide, wide).otherwise(narrow)).alias("near")
    asked = table.select("segment", "value", near, "fingerprint").where("near >= value")
    asked = asked.select("segment", F.col("near").alias("value"), "fingerprint")
    met = asked.join(tables.never_broadcast(sizes), ["segment", "value"])
    met = cut_lineage(met.where("size > 1 OR fingerprint != other"))

    several = met.where((F.col("size") > 1) & (F.col("size") <= crowd)).drop("other", "size")
    pairs = several.join(tables.never_broadcast(table.withColumnRenamed("fingerprint", "other")), ["segment", "value"])
    pairs = met.where("size = 1").select("fingerprint", "other").union(pairs.select("fingerprint", "other"))
    pairs = pairs.where((F.col("fingerprint") != F.col("other")) & _similar("fingerprint", "other", most_bits))
    crowded = met.where(F.col("size") > crowd).select("fingerprint").distinct()
    return pairs.union(_crowded_links(crowded, most_bits))


def _grouped(docs: DataFrame, width: int, most_bits: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, key, fingerprint`` and ``component`` of every row; the key is a hash of the text."""
    rows = tables.id_and_text(docs, id_col, text_col)
    marked = rows.select("doc_id", F.xxhash64("text").alias("key"), fingerprint_column(F.col("text"), width).alias("fingerprint"))
    marked = cut_lineage(marked)
    classes = marked.select("fingerprint").distinct()
    components = connected_components(similar_links(classes, most_bits)).withColumnRenamed("node", "fingerprint")
    grouped = classes.join(tables.never_broadcast(components), "fingerprint", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "fingerprint"))
    return tables.join_hot_keys(marked, grouped, "fingerprint")


def group_near_duplicates(
    docs: DataFrame, width: int = 3, most_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed) and ``component_id`` of every row of ``docs``.

    The component is the smallest id reachable over fingerprints that differ in
    at most ``most_bits`` bits. Texts without a word have fingerprint 0 and are
    alike. A null id belongs to its text's component, which is null if it has no
    other id. Repeated rows are repeated; other columns are left behind.
    """
    grouped = _grouped(docs, width, most_bits, id_col, text_col)
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return tables.join_hot_keys(grouped, least, "component").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, width: int = 3, most_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, with all its columns.

    It is the one with the smallest id. Identical rows leave one, and a text
    stays if its id only occurs with texts of other groups. A row without an id
    stays only if its whole group has none.
    """
    grouped = _grouped(docs, width, most_bits, id_col, text_col)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")
    named = grouped.groupBy("component").agg(first).select("first.doc_id", "first.key")
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    return tables.rows_named(docs, id_col, text_col, F.xxhash64(text), named)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, over shingles of three words."""
    grouped = group_near_duplicates(tables.documents(spark, data_dir))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select("doc_id", digits.alias("fingerprint"), "component_id")
