"""Compress vectors to short codes: one entry of a small codebook for each part.

The codebooks are learnt by Lloyd's method over cover trees. Every batch of
vectors gets one tree for each part, built once and kept. A node stands for all
points within its radius, which lie side by side, so running sums give the sum
over any node. If by the triangle inequality all of a node's points have the
same nearest entry, they are assigned at once. Only the other nodes descend, at
last to single points, which are compared exactly.

Vectors are rounded to whole numbers first, and all sums and distances are
exact, so the result does not depend on how the table is divided.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import tables
from farelens.runtime import cut_lineage

_STEPS = 256  # whole numbers for each unit of a component
_LARGEST = 2**19  # beyond it, squared distances could pass 64 bits
_SLACK = 1e-6  # far above the rounding of square roots, far below the distance of whole numbers


class CoverTree(NamedTuple):
    """Points in an order in which every node is a range that begins with its centre.

    ``levels`` has for each level the starts and radii of its nodes. Children of
    a node are more than the level's distance apart and cover all its points. In
    the last level every point is a node.
    """

    order: np.ndarray
    points: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def cover_tree(points: np.ndarray) -> CoverTree:
    """The cover tree of a batch of whole-number points, all nodes of a level built together."""
    order, starts, levels = np.arange(len(points)), np.zeros(1, np.int64), []
    reach = np.sqrt(_squares(points, points[0]).max(initial=0))
    while len(points) > 4 * len(starts) and reach >= 1:
        # Every node makes its first point without a child the next child's centre, until none is left.
        node = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(points)))
        child, left, number = np.zeros(len(points), np.int64), np.arange(len(points)), 0
        far = np.zeros(len(points))
        while len(left):
            first = np.append(True, node[left[1:]] != node[left[:-1]])
            centre = left[first][first.cumsum() - 1]
            distance = _squares(points[left], points[centre])
            near = distance <= (reach / 2) ** 2
            child[left[near]], far[left[near]] = number, distance[near]
            left, number = left[~near], number + 1
        moved = np.lexsort((child, node))
        points, order, far, node, child = (x[moved] for x in (points, order, far, node, child))
        starts = np.flatnonzero(np.append(True, (np.diff(node) != 0) | (np.diff(child) != 0)))
        levels.append((starts, np.sqrt(np.maximum.reduceat(far, starts))))
        reach /= 2
    levels.append((np.arange(len(points)), np.zeros(len(points))))
    return CoverTree(order, points, levels)


def _nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the nearest entry, the first of equals, and the squares of the two least distances."""
    squares = np.stack([_squares(points, entry) for entry in entries], axis=1)
    best = squares.argmin(axis=1)
    least = squares[np.arange(len(points)), best]
    squares[np.arange(len(points)), best] = np.iinfo(np.int64).max
    return best, least, squares.min(axis=1)


def assigned_ranges(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of the tree's points and the nearest entry of all points in each."""
    open_points = np.ones(len(tree.points), bool)
    found = []
    for starts, radii in tree.levels:
        ends = np.append(starts[1:], len(tree.points))
        todo = open_points[starts]
        starts, ends, radii = starts[todo], ends[todo], radii[todo]
        best, least, second = _nearest(tree.points[starts], entries)
        sure = (radii == 0) | (np.sqrt(second) - np.sqrt(least) > 2 * radii + _SLACK)
        found.append((starts[sure], ends[sure], best[sure]))
        change = np.zeros(len(tree.points) + 1, np.int64)
        change[starts[sure]] += 1
        np.subtract.at(change, ends[sure], 1)
        open_points &= change[:-1].cumsum() == 0
    return tuple(map(np.concatenate, zip(*found)))


def entry_sums(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many points each entry is nearest to, and their sums."""
    starts, ends, best = assigned_ranges(tree, entries)
    running = np.vstack([np.zeros((1, tree.points.shape[1]), np.int64), tree.points.cumsum(axis=0, dtype=np.int64)])
    counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    np.add.at(counts, best, ends - starts)
    np.add.at(sums, best, running[ends] - running[starts])
    return counts, sums


def codes_and_errors(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point, in the order they were given, and its squared distance."""
    starts, ends, best = assigned_ranges(tree, entries)
    inner = np.argsort(starts)
    sorted_codes = np.repeat(best[inner], (ends - starts)[inner])
    codes, errors = np.empty(len(tree.order), np.int64), np.empty(len(tree.order), np.int64)
    codes[tree.order] = sorted_codes
    errors[tree.order] = _squares(tree.points, entries[sorted_codes])
    return codes, errors


def _whole(vectors: pa.ListArray, parts: int) -> np.ndarray:
    """Vectors as whole numbers, with axes for the vector, the part and the place in it."""
    flat = np.floor(_STEPS * vectors.flatten().to_numpy().astype(float)).astype(np.int64)
    return flat.reshape(len(vectors), parts, -1) if len(vectors) else flat.reshape(0, parts, 0)


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _trees(vectors: DataFrame, parts: int) -> DataFrame:
    """One row for each batch: its ids, labels and the pickled trees of all parts."""

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole(batch.column("vector"), parts)
            trees = [cover_tree(whole[:, part]) for part in range(parts if len(whole) else 0)]
            small = np.min_scalar_type(-int(np.abs(whole).max(initial=1)) - 1)
            packed = [pickle.dumps(t._replace(order=t.order.astype(np.int32), points=t.points.astype(small))) for t in trees]
            ends = pa.array([0, len(batch)], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, batch.column(name)) for name in ("vec_id", "label")]
            yield pa.RecordBatch.from_arrays([*lists, pa.array([packed], pa.list_(pa.binary()))], ["vec_id", "label", "trees"])

    kinds = {name: vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    schema = f"vec_id array<{kinds['vec_id']}>, label array<{kinds['label']}>, trees array<binary>"
    return vectors.select("vec_id", "label", "vector").mapInArrow(grown, schema)


def _unpacked(packed: bytes) -> CoverTree:
    tree = pickle.loads(packed)
    return tree._replace(points=tree.points.astype(np.int64))


def _improved(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry moves to the mean of its points, rounded down."""
    parts, entries, width = books.shape
    places = [f"s{i}" for i in range(width)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for packed in batch.column("trees"):
                for part, tree in enumerate(packed):
                    n, s = entry_sums(_unpacked(tree.as_py()), books[part])
                    counts[part] += n
                    total[part] += s
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *total[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["part", "entry", "n", *places])

    schema = ", ".join(f"{name} long" for name in ("part", "entry", "n", *places))
    found = trees.mapInArrow(sums, schema).groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in ("n", *places)))
    moved = books.copy()
    for row in found.collect():  # at most one row for each entry
        moved[row["part"], row["entry"]] = [row[c] // row["n"] for c in places]
    return moved


class CompressedVectors(NamedTuple):
    """``codes`` has ``vec_id, label, code, error``; ``codebooks`` is indexed by part, entry and place."""

    codes: DataFrame
    codebooks: np.ndarray


def compress_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> CompressedVectors:
    """Replace every vector by the nearest entries of learnt codebooks.

    A vector is cut into ``parts`` of equal length. The codebooks start with the
    vectors of the smallest ids, or fewer if the table has fewer. ``code`` has
    one byte for each part, and ``error`` is the squared distance to what the
    code stands for, in steps of 1/256. Vectors that are null or have a null,
    NaN or infinite component are left out. Repeated rows count and are returned
    as often as they occur; an id or a label may be null, and other columns are
    left behind. Components beyond 2**19 in size, and vectors that cannot be
    cut into equal parts or differ in length, are an error.
    """
    kept = vectors.select(
        vectors[id_col].alias("vec_id"), vectors[label_col].alias("label"), vectors[vector_col].alias("vector")
    ).where(_usable(F.col("vector")))
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).toArrow()["vector"]
    widths = set(map(len, first)) or {parts}
    width = min(widths)
    if len(widths) > 1 or width % parts or not width:
        raise ValueError(f"vectors of {sorted(widths)} components cannot all be cut into {parts} equal parts")
    fits = (F.size("vector") == width) & F.forall("vector", lambda x: F.abs(x) <= _LARGEST)
    problem = F.raise_error(F.lit(f"a vector has not {width} components or one of them is beyond {_LARGEST}"))
    kept = kept.withColumn("vector", F.when(fits, F.col("vector")).otherwise(problem))
    books = _whole(first.combine_chunks(), parts).transpose(1, 0, 2) if len(first) else np.zeros((parts, 1, 1), np.int64)

    trees = cut_lineage(_trees(kept, parts))
    for _ in range(rounds):
        books = _improved(trees, books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, packed in enumerate(batch.column("trees")):
                found = [codes_and_errors(_unpacked(tree.as_py()), books[part]) for part, tree in enumerate(packed)]
                if not found:
                    continue
                codes = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8)
                columns = [batch.column(name)[row].values for name in ("vec_id", "label")]
                errors = pa.array(sum(errors for _, errors in found))
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(map(bytes, codes), pa.binary()), errors], ["vec_id", "label", "code", "error"]
                )

    kinds = {name: kept.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long"
    return CompressedVectors(trees.mapInArrow(coded, schema), books)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with the loss of each and of its label's vectors together.

    ``codebooks_sha256`` is the digest of the codebooks, which shows cheaply
    whether two runs agree.
    """
    codes, books = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    codes = cut_lineage(codes)
    no_label = F.col("label").isNull().alias("no_label")
    label = F.coalesce("label", F.lit(0)).alias("of_label")
    losses = codes.groupBy(no_label, label).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return tables.join_hot_keys(codes.select("*", no_label, label), losses, "no_label", "of_label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
