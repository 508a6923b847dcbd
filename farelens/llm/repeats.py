"""Remove passages that an earlier document already has, word for word.

Every document is cut into blocks of fixed length that do not overlap, and
these form the index. Every rolling window of the same length is looked up in
it. Blocks are half as long as a passage, so a passage that two documents share
always holds a whole block, which a window of the other document meets. Around
each hit the passage is extended: all windows of the full length that contain
the hit are compared, and those that also begin in a document with a smaller id
are removed. Together they make up the maximal repeats.

Neighbouring windows travel together. Each has as its key the smallest hash
among the short word sequences in it. Equal windows have equal keys, and
neighbours mostly share theirs, so a run of windows with one key is one row.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm import tables
from farelens.llm.bitmaps import Bitmap
from farelens.runtime import cut_lineage

_BASE = 0x9E3779B97F4A7C15
_AT_ONCE = 500_000  # windows held in memory, unless one document has more
_MOST_TOGETHER = 1_000_000  # a key of more windows is split
_LEAST_SHARE = 50_000  # so is one of a larger share of all windows than one in so many
_COUNTED = 100
_SPREAD = np.uint64(_BASE)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every window of ``length`` consecutive words, given as hashes.

    It is a polynomial modulo 2**64, taken from running sums, so a longer window
    costs no more.
    """
    if len(words) < length:
        return np.zeros(0, np.uint64)
    powers = np.full(len(words), _BASE, np.uint64).cumprod()
    back = np.full(len(words), pow(_BASE, -1, 2**64), np.uint64).cumprod()
    sums = np.concatenate([np.zeros(1, np.uint64), (words * powers).cumsum()])
    return (sums[length:] - sums[:-length]) * back[: len(words) - length + 1]


def window_keys(words: np.ndarray, length: int) -> np.ndarray:
    """For every window the smallest hash among the sequences of a third of its length in it."""
    short = max(length // 3, 1)
    smallest, width, span = window_hashes(words, short), length - short + 1, 1
    if len(words) < length:
        return smallest[:0]
    while 2 * span <= width:
        smallest = np.minimum(smallest[:-span], smallest[span:])
        span *= 2
    rest = width - span
    return np.minimum(smallest[: len(smallest) - rest], smallest[rest:])


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by the last key first, and where in it a new combination of all but the first key begins."""
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys[1:]], axis=0)
    return order, new


def _portions(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Key, hash, start, block and document of all windows, for one portion of the documents after another.

    A last array tells the windows that occur more than once in their portion.
    These surely are hits and only stand for themselves. The first of them is
    there once more, to be compared with other portions, so no window is
    compared more often than there are portions.
    """

    def parts() -> Iterator[tuple[np.ndarray, ...]]:
        found, size = [], 0
        for batch in batches:
            for doc_id, text in zip(*map(batch.column, ("doc_id", "text"))):
                if not doc_id.is_valid:
                    continue
                words = _word_hashes(text.as_py().encode().split())
                hashes, keys = window_hashes(words, length), window_keys(words, length)
                starts = np.arange(len(hashes))
                found.append((keys, hashes, starts, starts % length == 0, np.full(len(hashes), doc_id.as_py(), np.int64)))
                size += len(hashes)
                if size >= _AT_ONCE:
                    yield tuple(map(np.concatenate, zip(*found)))
                    found, size = [], 0
        if size:
            yield tuple(map(np.concatenate, zip(*found)))

    for keys, hashes, starts, block, doc_id in parts():
        order, new = _groups(doc_id, hashes)
        first = np.flatnonzero(new)
        times = np.diff(first, append=len(order))
        asks, sure = order[first], np.sort(order[np.repeat(times > 1, times)])
        block[asks] = np.maximum.reduceat(block[order], first)
        both = np.concatenate([np.sort(asks), sure])
        yield *(x[both] for x in (keys, hashes, starts, block, doc_id)), np.arange(len(both)) >= len(asks)


def _frequent_keys(rows: DataFrame, length: int) -> Bitmap:
    """Keys of more windows than one task should compare.

    Every task counts all windows, but sends few of the counts on: a key of fewer
    than ``_COUNTED`` windows in a portion is drawn with a chance in proportion to
    their number, and then stands for ``_COUNTED``. On average this gives every
    key its true count. A key judged otherwise than its true count would have it
    only changes where its windows are compared, never what is found.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _, _, _, doc_id, sure in _portions(batches, length):
            found, n = np.unique(keys[~sure], return_counts=True)
            draw = ((found ^ doc_id[:1].view(np.uint64)) * _SPREAD >> np.uint64(32)) % np.uint64(_COUNTED)
            sent = draw < n.astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([None, *found[sent].view(np.int64).tolist()], pa.int64()),
                    pa.array([n.sum(), *np.maximum(n[sent], _COUNTED).tolist()], pa.int64()),
                ],
                ["key", "n"],
            )

    found = cut_lineage(rows.mapInArrow(counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    total = found.where("key IS NULL").agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    most = min(total / _LEAST_SHARE, _MOST_TOGETHER)
    return Bitmap.of(found.where(F.col("key").isNotNull() & (F.col("n") > most)), F.col("key"))


def _runs(length: int, frequent: Bitmap):
    """For batches of ``doc_id, text`` the runs of neighbouring windows with one key.

    ``place`` has twice the start of the first, plus 1 for sure hits. ``marks``
    has 15 bits of each window's hash, and as lowest bit whether it is a block.
    Few different windows share a key, and whatever meets is compared in full
    later. A window with a frequent key has its own hash as key instead.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, hashes, starts, block, doc_id, sure in _portions(batches, length):
            keys = np.where(frequent.has(keys) & ~sure, hashes, keys)
            new = np.ones(len(keys), bool)
            new[1:] = (np.diff(starts) != 1) | (np.diff(doc_id) != 0) | np.diff(sure) | (~sure[1:] & (keys[1:] != keys[:-1]))
            first = np.flatnonzero(new)
            own = (doc_id[first].view(np.uint64) * _SPREAD + starts[first].view(np.uint64)) * _SPREAD
            marks = (hashes >> np.uint64(48)).astype(np.uint16) & np.uint16(0xFFFE) | block
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.where(sure[first], own, keys[first]).view(np.int64)),
                    pa.array(doc_id[first]),
                    pa.array(2 * starts[first] + sure[first]),
                    pa.ListArray.from_arrays(pa.array(np.append(first, len(keys)), pa.int32()), pa.array(marks.view(np.int16))),
                ],
                ["key", "doc_id", "place", "marks"],
            )

    return runs


def _hits(rows: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``hits``: where windows begin that equal a block elsewhere, or a window nearby."""
    runs = rows.mapInArrow(_runs(length, _frequent_keys(rows, length)), "key long, doc_id long, place long, marks array<short>")
    # A fixed number of partitions: judged by their packed size, they would be merged into too large ones.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    windows = runs.repartition(partitions, "key").select("key", "doc_id", "place", F.posexplode("marks").alias("nth", "mark"))
    same = Window.partitionBy("key", F.shiftright("mark", 1))
    windows = windows.withColumns({"n": F.count("*").over(same), "block": F.max(F.col("mark").bitwiseAND(1)).over(same)})
    hits = windows.where("place % 2 = 1 OR (n > 1 AND block > 0)")
    return hits.groupBy("doc_id").agg(F.collect_set(F.shiftright("place", 1) + F.col("nth")).alias("hits"))


def _starts_near(hits: np.ndarray, words: int, passage: int, length: int) -> np.ndarray:
    """Where windows of ``passage`` words begin that contain a hit of ``length`` words."""
    change = np.zeros(words + 2, np.int64)
    np.add.at(change, np.maximum(hits + length - passage, 0), 1)
    np.add.at(change, hits + 1, -1)
    return np.flatnonzero(change.cumsum()[: max(words - passage + 1, 0)])


def _windows_around_hits(passage: int, length: int):
    """For batches of ``doc_id, packed, hits`` the windows of ``passage`` words that contain a hit.

    A window is 96 bits of its digest: ``high``, and the upper half of ``low``.
    The lower half of ``low`` has twice its start. Of windows that several
    documents of a batch share, only the smallest id's is compared with other
    batches, and only once: ``more`` has the starts at which that document repeats
    it. The others surely are repeats: 1 is added to them, and a digest of their
    own spreads them over all tasks.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, ids, starts = [], [], []
            for doc_id, packed, hits in zip(*map(batch.column, ("doc_id", "packed", "hits"))):
                if not hits.is_valid:
                    continue
                words = zlib.decompress(packed.as_py()).split()
                at = _starts_near(hits.values.to_numpy(), len(words), passage, length)
                digests += [xxhash.xxh3_128_digest(b" ".join(words[i : i + passage])) for i in at]
                ids.append(np.full(len(at), doc_id.as_py(), np.int64))
                starts.append(at)
            if not digests:
                continue
            high, low = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2).T
            doc_id, start = np.concatenate(ids), np.concatenate(starts).astype(np.uint64)
            low = low >> np.uint64(32)
            order, new = _groups(doc_id, low, high)
            doc_id, start, low, high = (x[order] for x in (doc_id, start, low, high))
            smallest = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
            sure = doc_id > doc_id[smallest]
            repeats = ~sure & ~new  # these directly follow the window that stands for them
            sent = np.flatnonzero(~repeats)
            numbers = np.diff(sent, append=len(order)) - 1
            ends = pa.array(np.append(0, numbers.cumsum()), pa.int32())
            more = pa.ListArray.from_arrays(ends, pa.array(start[repeats].view(np.int64)), mask=pa.array(numbers == 0))
            own = (high + doc_id.view(np.uint64) + start) * _SPREAD
            marked = (low << np.uint64(32)) | (start << np.uint64(1)) | sure.astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.where(sure, own, high)[sent].view(np.int64)),
                    pa.array(marked[sent].view(np.int64)),
                    pa.array(doc_id[sent]),
                    more,
                ],
                ["high", "low", "doc_id", "more"],
            )

    return windows


def without_passages(text: bytes, starts: np.ndarray, passage: int) -> tuple[int, int, bytes]:
    """Number of words, number removed, and the kept words joined by single spaces."""
    words = text.split()
    if not len(starts):
        return len(words), 0, b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + passage, -1)
    kept = np.flatnonzero(change[:-1].cumsum() == 0)
    return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept])


def _compressed(text: str) -> Column:
    @F.arrow_udf("binary")
    def compressed(texts: pa.Array) -> pa.Array:
        return pa.array([zlib.compress(x.as_py().encode(), 1) for x in texts], pa.binary())

    return compressed(text)


def _later_copies(rows: DataFrame, passage: int) -> DataFrame:
    """``doc_id`` and ``n_words`` of documents that repeat all words of one with a smaller id."""

    @F.arrow_udf("struct<n_words:long,high:long,low:long>")
    def summary(texts: pa.Array) -> pa.Array:
        words = [x.as_py().encode().split() for x in texts]
        digests = b"".join(xxhash.xxh3_128_digest(b" ".join(w)) for w in words)
        high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T.copy()
        lengths = pa.array([len(w) for w in words], pa.int64())
        return pa.StructArray.from_arrays([lengths, pa.array(high), pa.array(low)], ["n_words", "high", "low"])

    all_words = cut_lineage(rows.select("doc_id", summary("text").alias("s")).select("doc_id", "s.*"))
    long = all_words.where(F.col("n_words") >= passage)
    firsts = long.groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copies = tables.join_hot_keys(long, firsts.where("first < last"), "high", "low").where("doc_id > first")
    return copies.groupBy("doc_id").agg(F.max("n_words").alias("n_words"))


def remove_repeats(
    docs: DataFrame, passage: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word within ``passage`` words that also stand in a document with a smaller id.

    Passages are judged on the input, not on what is left of it. Returns
    ``doc_id, n_words, n_removed, kept_text`` for every row, the kept words
    joined by single spaces; other columns are left behind. Ids are integers. A
    null text has no words, and a document without an id loses nothing and takes
    nothing from others. Rows repeated with one id are versions of one document:
    they take nothing from each other and lose words at the same places.
    """
    length = (passage + 1) // 2
    rows = tables.id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))

    packed = rows.select("doc_id", _compressed("text").alias("packed"))  # crosses the network once

    keyed = "high long, low long, doc_id long, more array<long>"
    # Whole copies lose all words, so a text that a third of the documents share is compared once.
    copies = cut_lineage(_later_copies(rows, passage))
    hits = _hits(rows, length).join(copies, "doc_id", "left_anti")
    windows = packed.join(hits, "doc_id", "left").mapInArrow(_windows_around_hits(passage, length), keyed)
    same = Window.partitionBy("high", F.shiftright("low", 32))
    repeated = windows.withColumn("first", F.min("doc_id").over(same)).where("doc_id > first OR low % 2 != 0")
    start = F.shiftright(F.col("low").bitwiseAND(0xFFFFFFFF), 1)
    starts = F.concat(F.collect_set(start), F.flatten(F.collect_list("more")))  # leaves nulls out
    removed = repeated.groupBy("doc_id").agg(starts.alias("starts"))
    removed = removed.join(copies, "doc_id", "full")

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept_text:string>")
    def rest(texts: pa.Array, starts: pa.Array) -> pa.Array:
        none = np.zeros(0, np.int64)
        parts = [
            without_passages(zlib.decompress(text.as_py()), s.values.to_numpy() if s.is_valid else none, passage)
            for text, s in zip(texts, starts)
        ]
        n_words, n_removed, kept = zip(*parts) if parts else ((), (), ())
        kept = pa.array(kept, pa.binary()).cast(pa.string())
        columns = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), kept]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_text"])

    left = packed.join(removed, "doc_id", "left").select("doc_id", "n_words", rest("packed", "starts").alias("rest"))
    is_copy = F.col("n_words").isNotNull()
    return left.select(
        "doc_id",
        "rest.n_words",
        F.when(is_copy, F.col("n_words")).otherwise(F.col("rest.n_removed")).alias("n_removed"),
        F.when(is_copy, "").otherwise(F.col("rest.kept_text")).alias("kept_text"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    left = remove_repeats(tables.documents(spark, data_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
