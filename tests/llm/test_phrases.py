"""Strongest phrases, against counting every sequence of words."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from farelens.llm import phrases


def expected(texts: list[tuple], top: int, least: int) -> dict:
    counts: dict[str, Counter] = defaultdict(Counter)
    sizes: Counter = Counter()
    for lang, text in texts:
        for stretch in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", stretch)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {}
    for lang, known in counts.items():
        candidates = {p: a for p, a in known.items() if len(p) > 1 and a >= least}
        longest: Counter = Counter()
        for phrase, a in candidates.items():
            for n in range(2, len(phrase)):
                for i in range(len(phrase) - n + 1):
                    longest[phrase[i : i + n]] = max(longest[phrase[i : i + n]], a)
        ranked = []
        for p, a in candidates.items():
            if not longest[p] or 100 * longest[p] < 80 * a:
                score, k = min((2_000_000 * a // (known[p[:k]] + known[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), known[p[:k]], known[p[k:]]))
        for place, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found[lang, place] = (phrase.decode(), -a, left, right, sizes[lang], -score)
    return found


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts: frequent words at random, and fixed phrases between them."""
    random = np.random.default_rng(5)
    fixed = ["New York City hall", "of the", "as well as", "é ß", "a a a a", "x,y"]
    rows = []
    for n in range(120):
        chosen = random.choice([*"abcdefgh", *fixed, ".", "\n", "\tB"], 60, p=[0.07] * 8 + [0.05] * 6 + [0.14 / 3] * 3)
        rows.append(([None, "en", "und", "fr"][n % 4], " ".join(chosen)))
    return [*rows, ("en", None), ("xx", ""), (None, "!?"), rows[0], ("de", "the end " * 3000)]


@pytest.mark.parametrize("top, least", [(2000, 30), (5, 10), (20, 2), (1, 1)])
def test_phrases_equal_full_counts(spark, texts, top, least):
    docs = spark.createDataFrame([(*row, 1, "clash") for row in texts], "lang string, text string, a int, words string")
    found = phrases.find_phrases(docs, top, least).collect()
    assert {(row["lang"], row["rank"]): tuple(row)[2:] for row in found} == expected(texts, top, least)


def test_long_texts_are_read_in_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(phrases, "_BLOCK", 50)
    text = "\n".join(text or "" for _, text in texts)
    blocks = list(phrases._blocks(text.encode()))
    assert len(blocks) > 100 and b"".join(blocks) == re.sub("[\n.,!?]", "\udcff", text).lower().encode(errors="surrogateescape")


def test_no_documents(spark, texts):
    docs = spark.createDataFrame(texts, "lang string, text string")
    assert phrases.find_phrases(docs.limit(0)).count() == 0


def test_a_phrase_is_sent_once_however_many_batches_have_it():
    batch = pa.record_batch({"hashes": pa.array([[7, 8, 9, 0], [7, 8, 0]], pa.list_(pa.int64()))})
    found = pa.Table.from_batches(phrases._phrase_counts(iter([batch] * 50), {2: [], 3: []}))
    rows = sorted(zip(*(column.to_pylist() for column in found.columns)))
    assert rows == [(7, 8, 0, 100), (7, 8, 9, 50), (8, 9, 0, 50)]


def test_only_a_search_of_many_rounds_looks_further_ahead(spark, texts, monkeypatch):
    seen, to_grow = [], phrases._to_grow

    def noted(known, grown, top, ahead, *limits):
        seen.append(ahead)
        return to_grow(known, grown, top, ahead, *limits)

    monkeypatch.setattr(phrases, "_to_grow", noted)
    docs = spark.createDataFrame(texts, "lang string, text string")
    found = phrases.find_phrases(docs, 5, 10).collect()
    assert {(row["lang"], row["rank"]): tuple(row)[2:] for row in found} == expected(texts, 5, 10)
    assert len(seen) > 2 and seen[:3] == [10, 10, 10] and seen[3:] == [20 * 2**n for n in range(len(seen) - 3)]
