"""Very long and crowded texts take time in proportion to their length."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from farelens.llm import bpe, personal_data, repeats, tables


def test_running_sums(spark):
    for size in (0, 1, 2, 3, 50, 1000):
        numbers = [i % 7 for i in range(size)]
        table = spark.createDataFrame([(numbers,)], "numbers array<int>")
        assert table.select(personal_data.running_sums(table["numbers"])).first()[0] == np.cumsum(numbers).tolist()


def test_many_addresses_in_one_text(spark):
    addresses = [f"user{i}@mail{i % 9}.example.org" for i in range(100_000)]  # made up for the test
    docs = spark.createDataFrame([(1, " ".join(addresses))], "doc_id long, text string")
    found = personal_data.find_personal_data(docs).first()["found"]
    ends = np.cumsum([len(a) + 1 for a in addresses]) - 1
    assert [(s["start"], s["end"]) for s in found] == [(e - len(a), e) for a, e in zip(addresses, ends.tolist())]


def test_long_words_have_the_ids_of_the_library():
    vocabulary = tables.tokenizer_file("word_bpe_49k.json")
    library, encoder = Tokenizer.from_str(vocabulary.decode()), bpe.WordEncoder(vocabulary)
    draw = random.Random(4)
    for letters, size in (("ab", 70), ("thein", 5000), ("etaoinshrdlu", 9000), ("a", 4000), ("abcdefghijklmnopqrstuvwxyz", 1_000_000)):
        word = "".join(draw.choices(letters, k=size))
        ids = np.frombuffer(encoder.encoded(word), "<u4").tolist()
        assert ids == library.encode(word, add_special_tokens=False).ids


def test_a_passage_that_one_document_repeats_often(spark):
    line = "again and again the same ten words in one line "
    docs = [(1, line * 8), (2, "start " + line * 3000), (3, line * 40 + "end"), (4, "x " * 500), (5, "x " * 60)]
    for parts in (1, 5):  # documents meet within a task, and between tasks
        table = spark.createDataFrame(docs, "doc_id long, text string").repartition(parts, "doc_id")
        removed = {row["doc_id"]: (row["n_words"], row["n_removed"]) for row in repeats.remove_repeats(table).collect()}
        assert removed == {1: (80, 0), 2: (30_001, 30_000), 3: (401, 400), 4: (500, 0), 5: (60, 60)}
