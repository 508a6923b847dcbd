"""Exact and near duplicates: groups against brute force, and which rows are dropped."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from farelens.llm import exact_dedup, simhash
from farelens.llm.components import connected_components

A, B, C = "one two three four five", "six seven eight nine ten", "entirely other words stand here now"


def slow_fingerprint(text: str | None) -> int:
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words]
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_within(values: list[int], most_bits: int) -> dict[int, int]:
    """Every value with the smallest signed value that it is connected to."""
    signed = {v: v - 2**64 if v >> 63 else v for v in values}
    group = {v: signed[v] for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if group[b] < group[a] and (a ^ b).bit_count() <= most_bits:
                    group[a], changed = group[b], True
    return {signed[v]: g for v, g in group.items()}


@pytest.mark.parametrize("most_bits, segments", [(0, 2), (1, 2), (2, 2), (2, 4), (3, 2)])
@pytest.mark.parametrize("crowd", [1, 256])
def test_links_connect_all_similar_fingerprints(spark, most_bits, segments, crowd):
    random = np.random.default_rng(most_bits)
    values = {int(v) for v in random.integers(0, 2**64, 30, dtype=np.uint64)}
    for value in list(values)[:6]:
        for _ in range(15):
            values.add(value ^ sum({1 << int(b) for b in random.integers(0, 64, 2)}) ^ 1 << int(random.integers(0, 4)))
    expected = groups_within(list(values), most_bits)
    rows = spark.createDataFrame([(v,) for v in expected], "fingerprint long")
    links = simhash.similar_links(rows, most_bits, segments, crowd)
    found = {row["node"]: row["component"] for row in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in expected} == expected


@pytest.mark.parametrize("most_bits, segments", [(1, 1), (2, 2), (3, 2), (2, 3), (5, 3)])
def test_links_reach_fingerprints_at_the_limit_wherever_their_bits_differ(spark, most_bits, segments):
    random = np.random.default_rng(segments)
    pairs = set()
    for value in random.integers(-(2**63), 2**63, 300).tolist():
        other = np.int64(value)
        for bit in random.choice(64, most_bits, replace=False):
            other ^= np.array(1 << int(bit), np.uint64).view(np.int64)
        pairs.add(frozenset((value, int(other))))
    rows = spark.createDataFrame([(v,) for pair in pairs for v in pair], "fingerprint long")
    assert {frozenset(link) for link in simhash.similar_links(rows, most_bits, segments).collect()} == pairs


def test_only_one_of_two_similar_fingerprints_asks_for_the_other(spark):
    rows = spark.createDataFrame([(0b110 << 32 | 0b101,), (0b111 << 32 | 0b100,)], "fingerprint long")
    assert simhash.similar_links(rows).count() == 1


def test_near_duplicate_groups_of_a_stored_table(spark, tmp_path):
    random = np.random.default_rng(8)
    long = " ".join(f"w{i}" for i in random.integers(0, 900, 400))
    texts = [None, "", " \n", A, A.upper(), B, "one", "One two", long, long + " end", "Start " + long, C, "é É " * 4]
    rows = [(i + 5, text, "clash") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, component string").write.parquet(f"{tmp_path}/documents.parquet")
    prints = {i: slow_fingerprint(text) for i, text, _ in rows}
    group = groups_within(list(set(prints.values())), 2)
    signed = {i: v - 2**64 if v >> 63 else v for i, v in prints.items()}
    first = {g: min(i for i in signed if group[signed[i]] == g) for g in group.values()}
    expected = {(i, f"{prints[i]:016x}", first[group[signed[i]]]) for i in prints}
    assert {tuple(row) for row in simhash.document_near_duplicates(spark, str(tmp_path)).collect()} == expected
    assert len(set(first.values())) < len(texts) - 4


def test_exact_groups_of_a_stored_table(spark, tmp_path):
    random = np.random.default_rng(9)
    texts = ["".join(random.choice(["a", "b", " ", "\n", " "], 4)) for _ in range(200)] + [None, ""]
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    bare = {i: re.sub("[ \t-\r]", "", text or "") for i, text in rows}
    sizes = Counter(bare.values())
    keep = {b: min((-len(texts[i] or ""), i) for i in bare if bare[i] == b)[1] for b in sizes}
    expected = {
        (i, keep[b], sizes[b], keep[b] == i, hashlib.sha256(b.encode()).hexdigest()) for i, b in bare.items()
    }
    assert {tuple(row) for row in exact_dedup.document_exact_copies(spark, str(tmp_path)).collect()} == expected


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_copies, simhash.drop_near_duplicates])
def test_one_row_of_each_text_stays(spark, drop):
    rows = [(1, A), (2, A), (2, B), (3, C), (3, C), (None, A), (None, None), (None, ""), (None, "only without an id")]
    docs = spark.createDataFrame([(*row, "kept", 7) for row in rows], "doc_id long, text string, key string, place int")
    found = [tuple(row) for row in drop(docs).collect()]
    assert sorted((row[0] or 0, (row[1] or "").strip()) for row in found) == [(0, ""), (0, "only without an id"), (1, A), (2, B), (3, C)]
    assert {row[2:] for row in found} == {("kept", 7)}
    assert drop(docs.limit(0)).count() == 0
