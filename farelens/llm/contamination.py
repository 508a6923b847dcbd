"""Find passages of benchmark items in documents by winnowing.

Of the word sequences in a sliding window, winnowing keeps the one with the
smallest hash. Two texts that share as many words as a window spans therefore
share its fingerprint, wherever the passage stands in them. Documents and items
meet under these fingerprints, and the window around each is then compared word
for word. Windows that agree and overlap make up one span, so spans extend as
far as the texts agree.

Items shorter than a window count as a whole. They are looked up at every
place: a window of one sequence, as long as the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import tables
from farelens.llm.bitmaps import Bitmap
from farelens.llm.repeats import window_hashes
from farelens.runtime import cut_lineage

# Digits, letters without regard to ASCII case, and everything beyond ASCII make up words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_MOST_BROADCAST = 1_000_000  # windows of items, 40 bytes each


def words_of(text: str) -> list[bytes]:
    """The words that count for a comparison, in lower case."""
    return text.encode().translate(_WORD_BYTES).split()


def fingerprints(words: np.ndarray, length: int, span: int) -> np.ndarray:
    """The winnowed hash of every window of ``length`` words, given as hashes.

    Full windows keep the smallest hash of the sequences of half their length in
    them. Shorter ones, of short items, are one sequence.
    """
    if length < span or len(words) < length:
        return window_hashes(words, length)
    short = max(span // 2, 1)
    sequences = window_hashes(words, short)
    return np.lib.stride_tricks.sliding_window_view(sequences, span - short + 1).min(axis=1)


def _windows(words: list[bytes], lengths: list[int], span: int, wanted: Bitmap | None) -> Iterator[tuple]:
    """Start, length, fingerprint and digest in two halves of all windows with a wanted fingerprint."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    for length in lengths:
        found = fingerprints(hashes, length, span)
        for start in range(len(found)) if wanted is None else np.flatnonzero(wanted.has(found)).tolist():
            digest = xxhash.xxh3_128_digest(b" ".join(words[start : start + length]))
            yield start, length, int(found[start].view(np.int64)), digest


_FIELDS = ("start", "length", "fingerprint", "high", "low")
_WINDOWS = f"array<struct<{','.join(f'{name}:long' for name in _FIELDS)}>>"
_SPANS = "array<struct<start:long,end:long>>"


def _window_lists(rows: list[list[tuple]]) -> pa.ListArray:
    flat = [window for row in rows for window in row]
    start, length, fingerprint, digests = zip(*flat) if flat else [()] * 4
    halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
    columns = [pa.array(x, pa.int64()) for x in (start, length, fingerprint, halves[:, 0].copy(), halves[:, 1].copy())]
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, list(_FIELDS)))


def _item_windows(items: DataFrame, span: int, id_col: str, text_col: str) -> DataFrame:
    """Every different window of every item: ``item_id``, its length, fingerprint and digest."""

    @F.arrow_udf(_WINDOWS)
    def windows(texts: pa.Array) -> pa.Array:
        words = [words_of(x.as_py()) for x in texts]
        return _window_lists([[*_windows(w, [min(len(w), span)], span, None)] if w else [] for w in words])

    rows = tables.id_and_text(items, id_col, text_col).withColumnRenamed("doc_id", "item_id")
    each = rows.select(F.col("item_id").cast("string"), F.explode(windows("text")).alias("w"))
    return each.select("item_id", "w.length", "w.fingerprint", "w.high", "w.low").distinct()


def _candidates(docs: DataFrame, lengths: list[int], span: int, wanted: Bitmap) -> DataFrame:
    """Number of words of every document, and its windows with a fingerprint that an item may have."""

    @F.arrow_udf(f"struct<n_words:long,windows:{_WINDOWS}>")
    def found(texts: pa.Array) -> pa.Array:
        sizes, rows = [], []
        for text in texts:
            words = words_of(text.as_py())
            sizes.append(len(words))
            rows.append([*_windows(words, lengths, span, wanted)])
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), _window_lists(rows)], ["n_words", "windows"])

    return docs.select("doc_id", found("text").alias("f")).select("doc_id", "f.*")


def _united(spans: Column) -> Column:
    """Spans in order, those that touch or overlap as one."""

    @F.arrow_udf(_SPANS)
    def united(rows: pa.Array) -> pa.Array:
        starts, ends, sizes = [], [], [0]
        for row in rows:
            start, end = (row.values.field(i).to_numpy() for i in (0, 1))
            order = np.argsort(start)
            start, end = start[order], np.maximum.accumulate(end[order])
            new = np.append(True, start[1:] > end[:-1])
            starts.append(start[new])
            ends.append(end[np.append(new[1:], True)])
            sizes.append(sizes[-1] + len(starts[-1]))
        columns = [pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (starts, ends)]
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "end"]))

    return united(spans)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    span: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Where documents share ``span`` words in a row with an item, or all words of a shorter one.

    Returns ``doc_id``, ``n_words``, ``spans`` (the longest runs of shared
    windows, as positions of words from 0 with exclusive ends) and ``items`` (the
    ids of all items with such a window, as text and in order) for every row of
    ``docs``; other columns are left behind. Null texts have no words and share
    none. Repeated rows give repeated results. Items with one id count as one,
    and an item without an id marks words but is not named.
    """
    windows = cut_lineage(_item_windows(items, span, item_id_col, item_text_col))
    lengths = sorted(row["length"] for row in windows.select("length").distinct().collect())  # at most ``span``
    wanted = Bitmap.of(windows, F.col("fingerprint"))
    found = cut_lineage(_candidates(tables.id_and_text(docs, id_col, text_col), lengths, span, wanted))
    found = found.withColumn("row", F.monotonically_increasing_id())
    candidates = found.select("row", F.explode("windows").alias("w")).select("row", "w.*")

    keys = ["fingerprint", "length", "high", "low"]
    small = windows.count() <= _MOST_BROADCAST

    def meet(rows: DataFrame, groups: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(groups), keys) if small else tables.join_hot_keys(rows, groups, *keys)

    hits = meet(candidates, windows.select(keys).distinct())
    end = (F.col("start") + F.col("length")).alias("end")
    spans = hits.groupBy("row").agg(F.collect_list(F.struct("start", end)).alias("spans"))
    named = meet(hits.select("row", *keys).distinct(), windows).where("item_id IS NOT NULL")
    named = named.groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    both = spans.join(named, "row", "left").select("row", _united(F.col("spans")).alias("spans"), "items")
    return (
        found.select("row", "doc_id", "n_words")
        .join(both, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in items of the benchmark, and in which.

    ``items_sha256`` is the digest of their ids, which shows cheaply whether two
    searches agree.
    """
    found = find_contamination(tables.documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
