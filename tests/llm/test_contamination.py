"""Passages of benchmark items in documents, against a search by plain comparison of words."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from farelens.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents: list[tuple], items: list[tuple], span: int) -> list[tuple]:
    windows: dict[tuple, set] = {}
    for item_id, text in items:
        found = words(text)
        for i in range(max(len(found) - span + 1, 1)):
            if found:
                windows.setdefault(tuple(found[i : i + span]), set()).add(item_id)
    rows = []
    for doc_id, text in documents:
        found, hit, named = words(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    named |= ids - {None}
        rows.append((doc_id, len(found), len(hit), sorted(map(str, named))))
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def tables():
    """Made-up texts of few different words, so that passages of any length are shared by chance."""
    random = np.random.default_rng(3)

    def text(most: int) -> str:
        chosen = random.choice(["a", "B", "c9", "É", "ß-b"], random.integers(0, most))
        return "".join(str(word) + str(random.choice([" ", ", ", "\n", "  "])) for word in chosen)

    documents = [(i, text(60)) for i in range(150)] + [(None, "a B c9 a B c9"), (900, None), (901, ""), (902, "-- \x00 ,")]
    documents += [documents[3], (903, "a b " * 5000)]
    items = [(i, text(14)) for i in range(40)] + [(7, text(14)), (None, "c9 É b a"), (50, None), (51, " ."), (52, "zz")]
    return documents, items


@pytest.mark.parametrize("span", [1, 4, 10])
def test_spans_and_items_equal_a_plain_search(spark, tables, span):
    documents, items = tables
    docs = spark.createDataFrame([(*d, "clash", 1) for d in documents], "doc_id long, text string, items string, row int")
    found = contamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), span)
    rows = []
    for row in found.collect():
        for a, b in zip(row["spans"], row["spans"][1:]):
            assert a["end"] < b["start"]
        hit = sum(s["end"] - s["start"] for s in row["spans"])
        rows.append((row["doc_id"], row["n_words"], hit, row["items"]))
    assert sorted(rows, key=repr) == expected(documents, items, span)


def test_large_benchmarks_are_joined_without_a_broadcast(spark, tables, monkeypatch):
    documents, items = tables
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    small = contamination.find_contamination(docs, benchmark).collect()
    monkeypatch.setattr(contamination, "_MOST_BROADCAST", 0)
    large = contamination.find_contamination(docs, benchmark).collect()
    assert sorted(map(repr, small)) == sorted(map(repr, large))


def test_empty_tables(spark, tables):
    documents, items = tables
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert contamination.find_contamination(docs.limit(0), benchmark).count() == 0
    clean = contamination.find_contamination(docs, benchmark.limit(0))
    assert clean.where("size(spans) = 0 AND size(items) = 0").count() == len(documents)


def test_stored_tables(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven"
    documents, items = [(1, f"x {passage} y"), (2, passage[4:-7])], [(10, passage), (9, passage.upper())]
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = sorted(map(tuple, contamination.document_contamination(spark, str(tmp_path)).collect()))
    digests = [hashlib.sha256(ids.encode()).hexdigest() for ids in ("10,9", "")]
    assert found == [(1, 13, 11, 2, digests[0], True), (2, 9, 0, 0, digests[1], False)]
