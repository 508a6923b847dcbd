"""Pack tokenised documents into training sequences of a fixed length.

How documents fit together depends only on their lengths, and there are no
more lengths than tokens in a sequence. So the plan is made on the driver from
the number of documents of each length, whatever their total, and every task
then looks up the place of its documents.

Pieces above a third of a sequence go in first, at most two to a sequence, each
matched with the largest that still fits. The smaller ones follow by size, each
into the tightest gap that takes it.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm import tables
from farelens.llm.bpe import byte_letters
from farelens.runtime import run_dir

# Unicode white space, as the vocabulary's split pattern understands it.
_BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Each match is one or more whole words of that pattern, so it encodes the same alone.
_SEGMENT = re.compile(f" ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]")
_LONGEST_KEPT = 64
_IDS_AT_ONCE = 500_000
_SEPARATOR = bytes(4)  # id 0 ends every document


# How the vocabulary splits text into words, none of which crosses a merge.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class SegmentEncoder(dict):
    """Text segment -> its ids as packed 32-bit integers, remembered up to ``most_kept`` segments."""

    def __init__(self, vocabulary: bytes, most_kept: int = 300_000):
        super().__init__()
        described = json.loads(vocabulary)
        model, byte = described["model"], {letter: b for b, letter in byte_letters().items()}
        made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if made != sorted(made):
            raise ValueError("the ids do not follow the order of the merges, so they are no ranks")
        ranks = {bytes(byte[letter] for letter in token): i for token, i in model["vocab"].items()}
        self.encoding = tiktoken.Encoding("packing", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.added = {t["content"]: np.array(t["id"], "<u4").tobytes() for t in described["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.most_kept = most_kept

    def __missing__(self, segment: str) -> bytes:
        ids = array("I", self.encoding.encode_ordinary(segment)).tobytes()
        if len(segment) <= _LONGEST_KEPT:
            if len(self) >= self.most_kept:
                self.clear()
            self[segment] = ids
        return ids

    def ids(self, text: str) -> bytes:
        parts = self.special.split(text) if self.special else [text]
        return b"".join(
            self.added[part] if i % 2 else b"".join(map(self.__getitem__, _SEGMENT.findall(part)))
            for i, part in enumerate(parts)
        )


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> SegmentEncoder:
    return SegmentEncoder(vocabulary)


def cut_points(tokens: int, capacity: int) -> list[int]:
    """Where the pieces of a document begin and the last ends; only the first may be shorter."""
    first = tokens % capacity or capacity
    return [0, *range(first, tokens + 1, capacity)]


def tokenised_pieces(
    docs: DataFrame, vocabulary: bytes, capacity: int, id_col: str, text_col: str, keep_ids: bool
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32`` and, if wanted, ``ids``.

    Tasks send ids on whenever they have about ``_IDS_AT_ONCE``, so besides one
    text and its ids they hold little.
    """
    rows = tables.id_and_text(docs, id_col, text_col)

    def table(out: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
        row, piece, start, length, crc, part = zip(*out) if out else [()] * 6
        columns = [
            batch.column("doc_id").take(pa.array(row, pa.int64())),
            pa.array(piece, pa.int32()),
            pa.array(start, pa.int64()),
            pa.array(length, pa.int64()),
            pa.array(crc, pa.int64()),
            *([pa.array(part, pa.binary())] if keep_ids else []),
        ]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
        return pa.RecordBatch.from_arrays(columns, names)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary).ids
        for batch in batches:
            out: list[tuple] = []
            held = 0
            for row, text in enumerate(batch.column("text")):
                ids = encode(text.as_py()) + _SEPARATOR
                cuts = cut_points(len(ids) // 4, capacity)
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * start : 4 * end]
                    out.append((row, piece, start, end - start, zlib.crc32(part), part if keep_ids else None))
                    held += end - start
                    if held >= _IDS_AT_ONCE:
                        yield table(out, batch)
                        out, held = [], 0
            yield table(out, batch)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return rows.mapInArrow(pieces, schema)


class Placement(NamedTuple):
    """Where the pieces of one length go whose numbers begin at ``first``.

    Each sequence from ``sequence`` on takes ``each`` of them, one behind the
    other from ``offset``.
    """

    length: int
    first: int
    sequence: int
    offset: int
    each: int


def packing_plan(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Place ``counts[length]`` pieces of every length into as few sequences as best fit finds.

    Sequences filled alike are handled together, so the work and the size of
    the plan depend on the capacity, not on the number of pieces.
    """
    left = {length: n for length, n in sorted(counts.items(), reverse=True) if n}
    placed = dict.fromkeys(left, 0)
    plan: list[Placement] = []
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by gap: first sequence, how many
    sequences = 0

    def place(length: int, sequence: int, offset: int, each: int, pieces: int) -> None:
        plan.append(Placement(length, placed[length], sequence, offset, each))
        placed[length] += pieces
        left[length] -= pieces

    large = [length for length in left if 3 * length > capacity]
    for length in large:
        while left[length]:
            room = capacity - length
            mate = next((m for m in large if m <= min(room, length) and left[m] > (m == length)), None)
            if mate is None:
                filled = left[length]
                place(length, sequences, 0, 1, filled)
            elif mate == length:
                filled = left[length] // 2
                place(length, sequences, 0, 2, 2 * filled)
            else:
                filled = min(left[length], left[mate])
                place(length, sequences, 0, 1, filled)
                place(mate, sequences, length, 1, filled)
            gaps[room - (mate or 0)].append((sequences, filled))
            sequences += filled

    for length in left:
        while left[length]:
            gap = next((g for g in range(length, capacity + 1) if gaps[g]), None)
            if gap is None:
                gap, sequence, alike = capacity, sequences, -(-left[length] // (capacity // length))
                sequences += alike
            else:
                sequence, alike = gaps[gap].pop()
            each = min(gap // length, left[length])
            filled = min(alike, left[length] // each)
            place(length, sequence, capacity - gap, each, filled * each)
            gaps[gap - each * length].append((sequence, filled))
            if alike > filled:
                gaps[gap].append((sequence + filled, alike - filled))
    return plan


def _numbered(pieces: DataFrame, counts: dict[int, int], rows_per_task: int) -> DataFrame:
    """Number the pieces of each length from 0, in slices of about ``rows_per_task``."""
    slices = [-(-counts.get(length, 0) // rows_per_task) or 1 for length in range(max(counts) + 1)]
    length = F.col("length").cast("int")
    sliced = pieces.withColumn(
        "slice", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.array(*map(F.lit, slices))[length]).cast("int")
    )
    sizes = sliced.groupBy("length", "slice").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "slice", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "ids_crc32")
    ranked = sliced.withColumn("number", F.row_number().over(within) - 1)
    return ranked.join(firsts, ["length", "slice"]).withColumn("number", F.col("number") + F.col("first"))


def _looked_up(length: Column, number: Column, plan: list[Placement]) -> Column:
    """``sequence_id`` and ``offset`` of the pieces with these lengths and numbers."""
    steps = np.array(sorted(plan), np.int64).reshape(-1, 5)
    keys = (steps[:, 0] << 48) + steps[:, 1]

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def found(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        of, nth = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        _, first, sequence, offset, each = steps[np.searchsorted(keys, (of << 48) + nth, "right") - 1].T
        full, rest = np.divmod(nth - first, each)
        return pa.StructArray.from_arrays(
            [pa.array(sequence + full), pa.array(offset + rest * of)], ["sequence_id", "offset"]
        )

    return found(length, number)


def pack_documents(
    docs: DataFrame,
    vocabulary: bytes,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = False,
    rows_per_task: int = 100_000,
) -> DataFrame:
    """Place every document, ended by id 0, in sequences of at most ``capacity`` tokens.

    Longer documents are cut into pieces of ``capacity`` tokens, of which only
    the first may be shorter. Returns per piece ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset`` and, with ``keep_ids``, the packed ``ids``.
    A null or empty text is a document of one token. Repeated rows are packed as
    often as they occur; other columns are left behind.
    """
    spark = docs.sparkSession
    folder = f"{run_dir(spark, 'packing')}/pieces"
    tokenised = tokenised_pieces(docs, vocabulary, capacity, id_col, text_col, keep_ids)
    tokenised.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    pieces = stored.drop("ids")  # the ids stay behind until every piece has its place
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    if not counts:
        return stored.drop("row").withColumns({c: F.lit(0).cast("long") for c in ("sequence_id", "offset")})
    numbered = _numbered(pieces, counts, rows_per_task)
    place = _looked_up(F.col("length"), F.col("number"), packing_plan(counts, capacity))
    placed = numbered.withColumn("place", place).select(*pieces.columns, "place.*")
    if keep_ids:
        placed = placed.join(stored.select("row", "ids"), "row")
    return placed.select(*tokenised.columns, "sequence_id", "offset")


def assembled_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id`` and packed ``ids``.

    ``packed`` comes from ``pack_documents`` with ``keep_ids``. A sequence is
    never longer than the capacity, and neither is what a group collects.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place every document of the corpus in training sequences of 2048 tokens."""
    return pack_documents(tables.documents(spark, data_dir), tables.tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
