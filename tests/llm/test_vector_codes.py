"""Codes of vectors, against Lloyd's method by comparing all points with all entries."""

from __future__ import annotations

import math

import numpy as np
import pytest

from farelens.llm import vector_codes


def expected(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[list, np.ndarray]:
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    points = np.array([[math.floor(256 * x) for x in r[1]] for r in kept]).reshape(len(kept), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()

    def nearest() -> np.ndarray:
        return ((points[:, :, None] - books[None]) ** 2).sum(-1).argmin(-1)

    for _ in range(rounds):
        codes = nearest()
        for part, entry in np.ndindex(*books.shape[:2]):
            if (mine := codes[:, part] == entry).any():
                books[part, entry] = points[mine, part].sum(0) // mine.sum()
    codes = nearest()
    errors = ((points - books[np.arange(parts), codes]) ** 2).sum((1, 2))
    return [(r[0], r[2], bytes(c), e) for r, c, e in zip(kept, codes.astype(np.uint8), errors.tolist())], books


@pytest.mark.parametrize("spread", [0.01, 0.3, 20.0])
def test_codes_equal_full_comparison(spark, spread):
    random = np.random.default_rng(7)
    centres = random.normal(size=(20, 12))
    vectors = [(centres[i % 20] + random.normal(size=12) * spread).tolist() for i in range(700)]
    rows = [(i, vector, i % 5 or None) for i, vector in enumerate(vectors)]
    rows += [(None, vectors[0], 1), rows[5], *((1000 + i, vectors[9], 2) for i in range(300))]
    odd = [(-1, None, 1), (-2, [math.nan] * 12, 1), (-3, [math.inf] * 12, 1), (-4, [None, *vectors[0][1:]], 1)]
    table = [(*row, "clash", 1) for row in rows + odd]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, code string, n int")
    codes, books = vector_codes.compress_vectors(vectors, parts=4, entries=16, rounds=3)
    found, learnt = expected(rows, 4, 16, 3)
    assert (books == learnt).all()
    assert sorted(map(repr, map(tuple, codes.collect()))) == sorted(repr((i, la, c, e)) for i, la, c, e in found)


def test_trees_cover_their_points_and_part_siblings():
    points = np.random.default_rng(1).integers(-100, 100, (3000, 3))
    tree = vector_codes.cover_tree(points)
    assert (points[tree.order] == tree.points).all() and len(tree.levels) > 2
    for (starts, radii), (inner, _) in zip(tree.levels, tree.levels[1:]):
        assert set(starts) <= set(inner)
        for start, end, radius in zip(starts, [*starts[1:], len(points)], radii):
            distances = np.sqrt(((tree.points[start:end] - tree.points[start]) ** 2).sum(1))
            assert distances.max() <= radius + 1e-9


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(2, [1.0, -0.001], 1), (1, [0.0, 3.0], None)], "vec_id long, embedding array<float>, label int")
    codes, books = vector_codes.compress_vectors(rows, parts=2)
    assert sorted(map(tuple, codes.collect())) == [(1, None, b"\0\0", 0), (2, 1, b"\1\1", 0)]
    assert books.tolist() == [[[0], [256]], [[768], [-1]]]
    assert vector_codes.compress_vectors(rows.limit(0), parts=2).codes.count() == 0


def test_vectors_that_do_not_fit_are_reported(spark):
    rows = [(1, [1.0, 2.0]), (2, [2.0, 1.0]), (3, [1.0]), (4, [1e9, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "0 label")
    for first, entries, message in ((3, 64, "cannot all be cut"), (3, 2, "has not 2 components"), (4, 2, "has not 2 components")):
        with pytest.raises(Exception, match=message):
            some = vectors.where(f"vec_id < 3 OR vec_id = {first}")
            vector_codes.compress_vectors(some, parts=2, entries=entries).codes.count()


def test_stored_table(spark, tmp_path):
    rows = [(i, [float(i % 70)] * 16, None if i % 2 else 3) for i in range(140)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {row["vec_id"]: row for row in vector_codes.vector_codes(spark, str(tmp_path)).collect()}
    assert len(found) == 140 and found[0]["code"] == "00" * 16
    assert found[0]["label_error"] == sum(found[i]["error"] for i in range(0, 140, 2)) > 0
    assert found[1]["label_error"] == sum(found[i]["error"] for i in range(1, 140, 2)) > 0
