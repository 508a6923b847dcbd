"""Encode documents with a byte-level BPE vocabulary, and decode them again.

Merges run in a streaming transducer. Text to the right of a position can
change tokens to its left only through a chain of merges, each later in the
merge list than the one before, and the longest such chain is found from the
list alone. Tokens further back than that are final and leave the buffer, so
a word of any length is encoded in constant memory.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelens.llm import tables

_LONGEST_KEPT = 64

# Chunks of printable ASCII and accented Latin-1 letters need no normalising but lower case, and the
# split pattern of the vocabulary reads them like this.
_LATIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_LATIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def sufficient_lookahead(merges: Iterable[tuple[str, str]], length=len) -> int:
    """How many symbols before the end of what was read a token can still change.

    What follows the read part can first change the token that ends there, by
    merging with it: the reach is then that token's length. A later merge
    carries the change on to the token before if its right half begins with
    the token last reached. ``length`` counts the symbols of a token.
    """
    reach: dict[str, int] = {}
    furthest = 0
    for left, right in merges:
        before = max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        now = length(left) + before
        reach[left] = max(reach.get(left, 0), now)
        furthest = max(furthest, now)
    return furthest


class StreamingMerger:
    """Merge the letters of one word at a time into ids, emitting each once it is final."""

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        made: set[str] = set()
        products = {a + b for a, b in merges}
        for a, b in merges:
            if (a in products and a not in made) or (b in products and b not in made):
                raise ValueError("a merge uses a token that only a later one makes")
            made.add(a + b)
        results = [ids[a + b] for a, b in merges]
        if results != sorted(results):
            raise ValueError("the ids do not follow the order of the merges, so they are no ranks")
        self.ids, self.word_end = ids, word_end
        self.none = max(ids.values()) + 1
        # Both ids in one number lead to the id that the pair becomes, which also is its rank.
        self.pairs = {ids[a] * self.none + ids[b]: ids[a + b] for a, b in merges}
        symbols = (lambda t: len(t.removesuffix(word_end))) if word_end else len
        self.symbols = {i: symbols(token) for token, i in ids.items()}
        self.lookahead = sufficient_lookahead(merges, symbols)

    def merged(self, ids: list[int]) -> list[int]:
        """``ids`` after all merges: the first in the list is made first, from the left."""
        if len(ids) > _LONGEST_KEPT:
            return self._merged_by_heap(ids)
        pair, none = self.pairs.get, self.none
        become = [pair(a * none + b, none) for a, b in zip(ids, ids[1:])]
        while become and (best := min(become)) < none:
            i = become.index(best)
            ids[i : i + 2] = (best,)
            del become[i]
            if i:
                become[i - 1] = pair(ids[i - 1] * none + best, none)
            if i < len(become):
                become[i] = pair(best * none + ids[i + 1], none)
        return ids

    def _merged_by_heap(self, ids: list[int]) -> list[int]:
        """The same for long stretches: the next merge comes from a heap, and neighbours are linked."""
        pair, none, size = self.pairs.get, self.none, len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = [
            (become, at, a, b)
            for at, (a, b) in enumerate(zip(ids, ids[1:]))
            if (become := pair(a * none + b, none)) < none
        ]
        heapify(waiting)
        while waiting:
            become, at, a, b = heappop(waiting)
            right = after[at]
            if ids[at] != a or right == size or ids[right] != b:
                continue  # one of the two has merged otherwise since
            ids[at], ids[right] = become, -1
            after[at] = beyond = after[right]
            if beyond < size:
                before[beyond] = at
                if (then := pair(become * none + ids[beyond], none)) < none:
                    heappush(waiting, (then, at, become, ids[beyond]))
            if (back := before[at]) >= 0 and (then := pair(ids[back] * none + become, none)) < none:
                heappush(waiting, (then, back, ids[back], become))
        return [i for i in ids if i >= 0]

    def tokens(self, word: str) -> Iterator[int]:
        """The ids of a word, read in blocks and emitted as they become final."""
        block = 4 * self.lookahead + 128
        last = self.ids[word[-1] + self.word_end]
        letters = map(self.ids.__getitem__, islice(word, len(word) - 1))
        held = list(islice(letters, block))
        while len(held) == block:
            final, read, count = block - self.lookahead, 0, 0
            merged = self.merged(held.copy())
            while read + self.symbols[merged[count]] <= final:
                read += self.symbols[merged[count]]
                count += 1
            yield from merged[:count]
            held = held[read:]
            held += islice(letters, block - len(held))
        yield from self.merged([*held, last])


class WordEncoder(dict):
    """White-space delimited chunk (UTF-8) -> its ids as packed 32-bit integers.

    For vocabularies whose words end at white space and do not contain any.
    At most ``most_kept`` chunks are remembered, and no very long ones.
    """

    def __init__(self, vocabulary: bytes, most_kept: int = 500_000):
        super().__init__()
        self.library = Tokenizer.from_str(vocabulary.decode())
        described = json.loads(vocabulary)
        model = described["model"]
        self.special = {t["content"]: np.array(t["id"], "<u4").tobytes() for t in described["added_tokens"]}
        self.special_text = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.merger = StreamingMerger(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.letters = byte_letters()
        self.words: dict[str, bytes] = {}
        self.most_kept = most_kept

    def _word(self, word: str) -> bytes:
        return self._lettered(word if word.isascii() else "".join(map(self.letters.__getitem__, word.encode())))

    def _lettered(self, word: str) -> bytes:
        """The ids of a word whose bytes are written as letters."""
        if (ids := self.words.get(word)) is None:
            ids = array("I", self.merger.tokens(word)).tobytes()
            if len(word) <= _LONGEST_KEPT:
                if len(self.words) >= self.most_kept:
                    self.words.clear()
                self.words[word] = ids
        return ids

    def encoded(self, chunk: str) -> bytes:
        if _LATIN.fullmatch(chunk) and not any(name in chunk for name in self.special):
            return b"".join(map(self._word, _LATIN_WORDS.findall(chunk.lower())))
        parts = self.special_text.split(chunk) if self.special_text else [chunk]
        found: list[bytes] = []
        for i, part in enumerate(parts):
            if i % 2:
                found.append(self.special[part])
            elif part:
                words = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
                found += [self._lettered(word) for word, _ in words]
        return b"".join(found)

    def __missing__(self, chunk: bytes) -> bytes:
        ids = self.encoded(chunk.decode())
        if len(chunk) <= _LONGEST_KEPT:
            if len(self) >= self.most_kept:
                self.clear()
            self[chunk] = ids
        return ids


class TextDecoder:
    """Turn ids back into text piece by piece.

    With a byte-level decoder the state is the unfinished character at the end
    of what was fed; a vocabulary without a decoder joins its tokens by spaces,
    and the state is whether one has been written.
    """

    def __init__(self, vocabulary: bytes):
        described = json.loads(vocabulary)
        added = {t["id"]: t["content"] for t in described["added_tokens"]}
        names = {i: token for token, i in described["model"]["vocab"].items()} | added
        self.by_bytes = described["decoder"] is not None
        if self.by_bytes:
            if described["decoder"]["type"] != "ByteLevel":
                raise ValueError(f"unknown decoder {described['decoder']['type']}")
            byte = {letter: b for b, letter in byte_letters().items()}
            self.pieces = {
                i: name.encode() if i in added else bytes(byte[letter] for letter in name) for i, name in names.items()
            }
        else:
            self.pieces = {i: " " + name for i, name in names.items()}
        self.restart()

    def restart(self) -> None:
        self.pending = codecs.getincrementaldecoder("utf-8")("replace")
        self.begun = False

    def feed(self, ids: Iterable[int]) -> str:
        """The text that ``ids`` complete."""
        if self.by_bytes:
            return self.pending.decode(b"".join(map(self.pieces.__getitem__, ids)))
        text = "".join(map(self.pieces.__getitem__, ids))
        if text and not self.begun:
            self.begun, text = True, text[1:]
        return text

    def finish(self) -> str:
        """What is left when no more ids come; the decoder can then be used again."""
        rest = self.pending.decode(b"", final=True)
        self.restart()
        return rest


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> WordEncoder:
    return WordEncoder(vocabulary)


@lru_cache(maxsize=1)
def _decoder(vocabulary: bytes) -> TextDecoder:
    return TextDecoder(vocabulary)


def encode(text: Column, vocabulary: bytes) -> Column:
    """The ids of a text column as packed little-endian 32-bit integers."""

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        chunk = _encoder(vocabulary).__getitem__
        return pa.array(
            [b"".join(map(chunk, (x.as_py() or "").encode().split())) for x in texts], pa.binary()
        )

    return encoded(text)


def decode(ids: Column, vocabulary: bytes, block: int = 65_536) -> Column:
    """The text of packed ids; null ids give an empty text."""

    @F.arrow_udf("string")
    def decoded(packed: pa.Array) -> pa.Array:
        decoder, texts = _decoder(vocabulary), []
        for x in packed:
            numbers = np.frombuffer(x.as_py() or b"", "<u4")
            parts = [decoder.feed(numbers[i : i + block].tolist()) for i in range(0, len(numbers), block)]
            texts.append("".join(parts) + decoder.finish())
        return pa.array(texts, pa.string())

    return decoded(ids)


def encode_documents(
    docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``ids`` (packed little-endian 32-bit integers) of every row.

    Repeated rows are encoded as often as they occur and a null id stays null.
    Other columns are left behind; a null or empty text has no ids.
    """
    return tables.id_and_text(docs, id_col, text_col).select("doc_id", encode(F.col("text"), vocabulary).alias("ids"))


def document_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode the ids again.

    The digests of ids and decoded text show whether two installations of a
    vocabulary agree, without storing either.
    """
    vocabulary = tables.tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    encoded = encode_documents(tables.documents(spark, data_dir), vocabulary)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )
