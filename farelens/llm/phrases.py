"""Find each language's strongest phrases without counting all of them.

A phrase scores by how much more often its words stand together than its two
halves do, at the weakest place to cut it. The search starts from all pairs of
frequent words and grows phrases by a word at a time, best first. Counts bound
what can still be found: a longer phrase occurs at most as often as its
beginning, and cut after its first word it scores at most what that allows. It
ends when every language's last wanted score is settled: nothing that is left
to grow could reach it, also not as a longer phrase that absorbs a found one.

Words are known by 64-bit hashes that include their language, and phrases by
the hashes of all their words. The texts are turned into such hashes once, and
each round of growth reads these. What to count travels to the tasks as bitmaps
of fixed size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm import tables
from farelens.llm.bitmaps import Bitmap, joined_key, joined_key_column
from farelens.runtime import cut_lineage, run_dir

_BREAK = b"\xff"  # occurs in no UTF-8 text
_BREAKS = bytes(255 if b in b".,;:!?\n\v\f\r" else b for b in range(256))
_AT_ONCE = 1_000_000  # words held in memory, unless one stretch without a break has more
_BLOCK = 4_000_000  # bytes of a text split into words at once
_MOST_KEPT = 500_000  # words whose hashes a worker remembers
_LONGEST = 4
_SETTLING = 3  # rounds of growth before the search looks further ahead
_ROWS_EACH = 200_000  # phrases that a task reads
_ROW_WORDS = 100  # about as many words are stored in one row, more if no break allows a cut


def _blocks(text: bytes) -> Iterator[bytes]:
    """The text in lower case with all breaks as one byte, cut at some of them if it is very long."""
    text, start = text.lower().translate(_BREAKS), 0
    while len(text) - start > _BLOCK and (end := text.find(_BREAK, start + _BLOCK)) >= 0:
        yield text[start:end]
        start = end
    yield text[start:]


def _seed(lang: str) -> int:
    return xxhash.xxh3_64_intdigest(lang.encode())


class _WordHashes(dict):
    """Word -> its hash within one language, or 0 for breaks and for words that are not frequent."""

    def __init__(self, lang: str, frequent: Bitmap):
        super().__init__({_BREAK: 0})
        self.seed, self.frequent = _seed(lang), frequent

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh3_64_intdigest(word, self.seed)
        if not self.frequent.has_one(found):
            return 0
        if len(self) < _MOST_KEPT:
            self[word] = found
        return found


def _portions(batches: Iterator[pa.RecordBatch], frequent: Bitmap) -> Iterator[np.ndarray]:
    """Hashes of many words in order, with a 0 wherever no phrase can continue."""
    hashes: dict[str, _WordHashes] = {}
    found, size = [], 0
    for batch in batches:
        for lang, text in zip(*map(batch.column, ("lang", "text"))):
            lang = lang.as_py()
            known = hashes.get(lang) or hashes.setdefault(lang, _WordHashes(lang, frequent))
            for block in _blocks(text.as_py().encode()):
                words = block.replace(_BREAK, b" \xff ").split()
                words.append(_BREAK)
                found.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
                size += len(words)
                if size >= _AT_ONCE:
                    yield np.concatenate(found)
                    found, size = [], 0
    if size:
        yield np.concatenate(found)


def count_words(texts: DataFrame) -> DataFrame:
    """``lang``, ``word``, its hash as ``words`` (a phrase of one) and ``a``, how often it occurs."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
            for lang, words in found.items():
                seed = _seed(lang)
                keys = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(words), pa.string()),
                        pa.array(list(words), pa.binary()).cast(pa.string()),
                        pa.array(keys.view(np.int64)),
                        pa.array(words.values(), pa.int64()),
                    ],
                    ["lang", "word", "hash", "a"],
                )

        found: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(*map(batch.column, ("lang", "text"))):
                words = found.setdefault(lang.as_py(), Counter())
                for block in _blocks(text.as_py().encode()):
                    words.update(block.replace(_BREAK, b" ").split())
            if sum(map(len, found.values())) >= _AT_ONCE:
                yield from rows(found)
                found = {}
        yield from rows(found)

    counted = texts.mapInArrow(counts, "lang string, word string, hash long, a long")
    return counted.groupBy("lang", "word", "hash").agg(F.sum("a").alias("a")).select(
        "lang", "word", F.array("hash").alias("words"), "a"
    )


def _stored_stretches(texts: DataFrame, frequent: Bitmap) -> DataFrame:
    """``hashes`` of all stretches of two or more frequent words, each closed by a 0, from a new table."""

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes in _portions(batches, frequent):
            words = np.diff(np.flatnonzero(hashes == 0), prepend=-1) - 1
            hashes = hashes[np.repeat(words > 1, words + 1)]
            ends = np.flatnonzero(hashes == 0) + 1
            cuts = ends[np.diff(ends // _ROW_WORDS, append=-1) != 0]
            rows = pa.ListArray.from_arrays(pa.array(np.append(0, cuts), pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([rows], ["hashes"])

    folder = run_dir(texts.sparkSession, "phrases")
    texts.mapInArrow(stretches, "hashes array<long>").write.parquet(folder)
    return texts.sparkSession.read.parquet(folder)


def _phrase_counts(
    batches: Iterator[pa.RecordBatch], tests: dict[int, list[tuple[int, int, Bitmap]]]
) -> Iterator[pa.RecordBatch]:
    """Each phrase of the stretches once, with its count, however many batches it is in.

    Columns are the words, 0 after the last, and ``a``. Only where a million places or more pass the
    ``tests`` does a phrase come again.
    """
    longest = max(tests)

    def combined(found: list[np.ndarray]) -> pa.RecordBatch:
        words = np.concatenate(found, axis=1)
        words = words[:, np.argsort(joined_key(list(words)))]
        new = np.ones(words.shape[1], bool)
        new[1:] = np.any(words[:, 1:] != words[:, :-1], axis=0)
        new = np.flatnonzero(new)
        columns = [*words[:, new].view(np.int64), np.diff(new, append=words.shape[1])]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], [*(f"w{i}" for i in range(longest)), "a"])

    found, places = [], 0
    for batch in batches:
        hashes = batch.column("hashes").flatten().to_numpy().view(np.uint64)
        stops = np.flatnonzero(hashes == 0)
        room = np.repeat(stops, np.diff(stops, prepend=-1)) - np.arange(len(hashes))
        for size, parts in tests.items():
            at = np.flatnonzero(room >= size)
            for first, length, known in parts:
                at = at[known.has(joined_key([hashes[at + first + i] for i in range(length)]))]
            words = np.zeros((longest, len(at)), np.uint64)
            for i in range(size):
                words[i] = hashes[at + i]
            found.append(words)
            places += len(at)
        if places >= _AT_ONCE:
            yield combined(found)
            found, places = [], 0
    if places:
        yield combined(found)


def _count_phrases(stretches: DataFrame, tests: dict[int, list[tuple[int, int, Bitmap]]], least: int) -> DataFrame:
    """Phrases of frequent words that occur ``least`` times, ``words``, and how often they do, ``a``.

    ``tests`` has the lengths to count, and for each which parts of a phrase
    (first word, number of words) must be in which bitmap.
    """
    places = [f"w{i}" for i in range(max(tests))]

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _phrase_counts(batches, tests)

    counted = stretches.mapInArrow(counts, ", ".join(f"{c} long" for c in (*places, "a")))
    counted = counted.groupBy(places).agg(F.sum("a").alias("a")).where(F.col("a") >= least)
    return counted.select(F.array_remove(F.array(places), 0).alias("words"), "a")


def _key(words: Column, size: int) -> Column:
    return joined_key_column([words[i] for i in range(size)])


def _part(first: int, length: Column | int) -> Column:
    return F.slice("words", first, length)


def _scored(phrases: DataFrame, counted: DataFrame) -> DataFrame:
    """``phrases`` (``words, a``) with their language, first word's count and weakest cut: ``l, r, score``.

    ``counted`` has the counts of all their parts, and the language of the words.
    """
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumns({"left": _part(1, F.col("k")), "right": F.slice("words", F.col("k") + 1, F.size("words"))})
    cuts = tables.join_hot_keys(cuts, counted.select(F.col("words").alias("left"), "lang", F.col("a").alias("l")), "left")
    cuts = tables.join_hot_keys(cuts, counted.select(F.col("words").alias("right"), F.col("a").alias("r")), "right")
    score = F.expr("cast((2000000 * cast(a AS decimal(20,0))) div (l + r) AS long)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("weakest")
    first = F.max(F.when(F.col("k") == 1, F.col("l"))).alias("first")
    scored = cuts.groupBy("words", "a").agg(F.max("lang").alias("lang"), weakest, first)
    return scored.select("lang", "words", "a", "first", "weakest.l", "weakest.r", "weakest.score")


def _surviving(phrases: DataFrame, absorbed: float) -> DataFrame:
    """``phrases`` without those that a longer one absorbs, as far as longer ones are known."""
    longer = phrases.where(F.size("words") > 2)
    parts = F.explode(F.array(_part(1, F.size("words") - 1), _part(2, F.size("words") - 1)))
    most = longer.select(parts.alias("words"), "a").groupBy("words").agg(F.max("a").alias("longer"))
    lasts = F.col("longer").isNull() | (100 * F.col("longer") < round(100 * absorbed) * F.col("a"))
    return phrases.join(most, "words", "left").where(lasts).drop("longer")


def _last_scores(phrases: DataFrame, **places: int) -> DataFrame:
    """For each language and each of ``places`` the score of the phrase there, or 0 if it has fewer."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
    first = phrases.select("lang", "score", place.alias("place")).where(F.col("place") <= max(places.values()))
    last = {name: F.max(F.when(F.col("place") == n, F.col("score"))) for name, n in places.items()}
    return first.groupBy("lang").agg(*(F.coalesce(score, F.lit(0)).alias(name) for name, score in last.items()))


def _to_grow(
    phrases: DataFrame, grown: DataFrame, top: int, ahead: int, least: int, absorbed: float
) -> DataFrame:
    """``words`` of the phrases whose longer ones must be known to settle the first ``ahead`` places.

    ``due`` tells those that already the first ``top`` places need.
    """
    last = _last_scores(_surviving(phrases, absorbed), top=top, ahead=ahead)
    judged = phrases.where(F.size("words") < _LONGEST).join(F.broadcast(last), "lang")

    # Longer phrases that begin with this one could reach the score.
    judged = judged.withColumn("bound", F.expr("(2000000 * cast(a AS decimal(20,0))) div (first + a)"))
    promising = judged.where("bound >= ahead").select("words", F.expr("bound >= top").alias("due"))

    # A phrase of enough score could be absorbed by one that begins a word earlier. That one is found by
    # growing its own beginning, which ends where the phrase's own beginning does.
    enough = F.greatest(F.lit(least), F.ceil(F.col("a") * round(100 * absorbed) / 100) - 1).alias("enough")
    begins = F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda n: F.slice("words", 1, n)))
    needs = judged.where("score >= ahead").select(begins.alias("end"), enough, F.expr("score >= top").alias("due"))
    needs = needs.groupBy("end").agg(F.min("enough").alias("enough"), F.expr("min(enough) FILTER (WHERE due)").alias("now"))
    ends = judged.select("words", "a", F.slice("words", 2, F.size("words")).alias("end"))
    absorbing = tables.join_hot_keys(ends, needs, "end").where("a >= enough").select("words", F.expr("a >= now"))

    # To score four words, the last three must be counted, too.
    wanted = promising.union(absorbing)
    tails = F.when(F.size("words") == 3, F.array("words", _part(2, 2))).otherwise(F.array("words"))
    wanted = wanted.select(F.explode(tails).alias("words"), "due").groupBy("words")
    return wanted.agg(F.expr("coalesce(bool_or(due), false)").alias("due")).join(grown, "words", "left_anti")


def _few_parts(rows: DataFrame) -> DataFrame:
    """``rows`` written once, and read in as many parts as their number needs."""
    written = cut_lineage(rows)
    return written.coalesce(1 + written.count() // _ROWS_EACH)


def find_phrases(
    docs: DataFrame,
    top: int = 2000,
    least: int = 30,
    absorbed: float = 0.8,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """The ``top`` phrases of two to four words of every language.

    Returns ``lang, rank, phrase, a, l, r, n, score``: how often the phrase, the
    two parts at its weakest cut, and all words of the language occur. Phrases
    do not reach over ``.,;:!?`` or the end of a line, occur at least ``least``
    times, and are left out if a longer one has ``absorbed`` of their
    occurrences. Ties in score go to the more frequent, then to the first in
    order of bytes. Null texts are empty, a null language is ``und``, repeated
    rows count as often as they occur, and other columns have no effect.
    """
    texts = docs.select(
        F.coalesce(docs[lang_col].cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"),
    )
    vocabulary = cut_lineage(count_words(texts))
    words = vocabulary.where(F.col("a") >= least).select("lang", "words", "a", "word")
    frequent = Bitmap.of(words, _key(F.col("words"), 1))
    stretches = _stored_stretches(texts, frequent)
    pairs = _few_parts(_count_phrases(stretches, {2: []}, least))
    phrases = _few_parts(_scored(pairs, words))
    frequent_pairs = Bitmap.of(phrases, _key(F.col("words"), 2))
    grown = phrases.select("words").limit(0)

    # Phrases are complete after two rounds, and a third settles what moves up for absorbed ones. Looking further
    # ahead would count ever more phrases that no ranking needs, so only later rounds do, to remain few.
    for further in chain([1] * _SETTLING, (2**n for n in count(1))):
        ahead = 2 * top * further
        growing = _few_parts(_to_grow(phrases, grown, top, ahead, least, absorbed))
        if growing.where("due").isEmpty():
            break
        growing = growing.select("words")
        tests = {}
        for size in (2, 3):
            starts = growing.where(F.size("words") == size)
            if not starts.isEmpty():
                begins = Bitmap.of(starts, _key(F.col("words"), size))
                tests[size + 1] = [(0, size, begins), (size - 1, 2, frequent_pairs)]
        found = _count_phrases(stretches, tests, least).withColumn("start", _part(1, F.size("words") - 1))
        found = _few_parts(found.join(growing.toDF("start"), "start", "left_semi").drop("start"))
        counted = words.select("lang", "words", "a").union(phrases.select("words", "a").union(found).select(F.lit(None), "words", "a"))
        phrases = phrases.union(_few_parts(_scored(found, counted)))
        grown = grown.union(growing)

    surviving = _surviving(phrases, absorbed)
    best = surviving.join(F.broadcast(_last_scores(surviving, last=top)), "lang").where("score >= last")
    named = best.select("*", F.posexplode("words").alias("at", "hash")).withColumn("one", F.array("hash"))
    named = named.join(words.select(F.col("words").alias("one"), "word"), "one")
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
    named = named.groupBy("lang", "words", "a", "l", "r", "score").agg(text.alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = vocabulary.groupBy("lang").agg(F.sum("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language in the corpus."""
    return find_phrases(tables.documents(spark, data_dir))
