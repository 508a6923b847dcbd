"""Find credentials in documents.

An Aho-Corasick automaton passes once over each text and reports the places
where a keyword occurs: the name of a secret in any casing, a key prefix, or
four hexadecimal digits in a row. Only there is a regular expression tried,
anchored at the keyword. Tokens of formats that carry a checksum count only if
the checksum agrees with the token's body.
"""

from __future__ import annotations

import re
import string
import zlib
from functools import lru_cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import spans, tables

BASE_KINDS = ("assign", "access", "hex")
CHECKED_KINDS = ("github", "npm")
KINDS = BASE_KINDS + CHECKED_KINDS

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def _base62(number: int, width: int) -> str:
    digits = ""
    for _ in range(width):
        number, rest = divmod(number, 62)
        digits = _BASE62[rest] + digits
    return digits


def checksum_agrees(token: str) -> bool:
    """Whether a prefixed token ends in the CRC-32 of its body, as six base-62 digits."""
    body = token.partition("_")[2]
    return _base62(zlib.crc32(body[:-6].encode()), 6) == body[-6:]


# By kind: the anchored pattern, and what a match must fulfil.
_RULES = (
    (
        re.compile(
            r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
        ),
        lambda m: m.end(1) - m.start(1) >= 6,
    ),
    (re.compile(r"AKIA[A-Z0-9]+"), lambda m: m.end() - m.start() >= 20),
    (re.compile(r"[0-9a-f]+"), lambda m: m.end() - m.start() >= 24),
    (re.compile(r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: checksum_agrees(m[0])),
    (re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: checksum_agrees(m[0])),
)


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    """Every keyword with its kind's number and its length."""
    found = ahocorasick.Automaton()
    for name in ("password", "passwd", "secret", "token", "apikey", "api_key"):
        for cased in product(*({c, c.upper()} for c in name)):
            found.add_word("".join(cased), (0, len(name)))
    found.add_word("AKIA", (1, 4))
    for digits in product("0123456789abcdef", repeat=4):
        found.add_word("".join(digits), (2, 4))
    for letter in "pousr":
        found.add_word(f"gh{letter}_", (3, 4))
    found.add_word("npm_", (4, 4))
    found.make_automaton()
    return found


def secret_spans(text: str | None) -> list[tuple[int, int, int]]:
    """Start, number of the kind in ``KINDS`` and end of every secret, in that order.

    Matches of one kind do not overlap: the next begins after the last match,
    also after one that was too short to count.
    """
    found, done = [], [0] * len(KINDS)
    for last, (kind, length) in _keywords().iter(text or ""):
        start = last - length + 1
        if start < done[kind]:
            continue
        pattern, holds = _RULES[kind]
        if match := pattern.match(text, start):
            done[kind] = match.end()
            if holds(match):
                found.append((start, kind, match.end()))
    return sorted(found)


def find_secrets(text: Column) -> Column:
    """The secrets in a text column as spans; none for a null or empty text."""

    @F.arrow_udf(spans.SPANS_TYPE)
    def marked(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(
            [
                [{"kind": KINDS[k], "start": start, "end": end} for start, k, end in secret_spans(x.as_py())]
                for x in texts
            ],
            kind,
        )

    return marked(text)


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret, or run of overlapping secrets, replaced by ``mask``.

    All rows and columns stay; a null text stays null, and ``n_chars`` follows
    the text.
    """

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([None if x is None else _masked(x, mask) for x in texts.to_pylist()], pa.string())

    return tables.with_text(docs, text_col, masked(docs[text_col].cast("string")))


def _masked(text: str, mask: str) -> str:
    parts, done = [], 0
    for start, _, end in secret_spans(text):
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join(parts) + text[done:]


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its secrets in ``found``, and no other columns.

    Repeated rows give repeated results and a null id stays null.
    """
    rows = tables.id_and_text(docs, id_col, text_col)
    return rows.select("doc_id", find_secrets(F.col("text")).alias("found"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets of each kind in every document, and where they stand.

    ``base_sha256`` is the digest of the spans of the three plain kinds, which
    shows cheaply whether two scans agree; ``spans`` also has checked tokens.
    """
    found = F.col("found")
    return scan_secrets(tables.documents(spark, data_dir)).select(
        "doc_id",
        *(spans.count_kind(found, kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(spans.as_text(spans.of_kinds(found, BASE_KINDS)), 256).alias("base_sha256"),
        spans.as_text(found).alias("spans"),
    )
