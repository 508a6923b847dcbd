"""Count the tokens that a SentencePiece BPE model makes of each document.

No vocabulary entry has a space behind another character, and none has a line
feed, so no merge crosses the start of a run of spaces or a line feed: the text
falls into pre-tokens there, and their counts add up. Which entries encode
alone as one token is established once, before any text is read; these are
counted by lookup. Only the remaining pre-tokens are merged, by the model.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import tables

_SPACE = "▁"  # how the model writes a space
_PRE_TOKEN = re.compile(r" +[^ \n]*|\n[^ \n]*")
_LONGEST_KEPT = 64


class TokenCounter(dict):
    """Pre-token -> number of tokens: whole tokens always, others as they occur.

    At most ``most_kept`` pre-tokens are remembered, and no very long ones.
    """

    def __init__(self, model: bytes, most_kept: int = 1_000_000):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.most_kept = most_kept
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(_SPACE in p.lstrip(_SPACE) or "\n" in p for p in pieces):
            raise ValueError("the model merges across spaces or line feeds, so pre-tokens cannot be counted alone")
        words = [p[1:] for p in pieces if p.startswith(_SPACE) and len(p) > 1]
        self.whole = {
            " " + word.replace(_SPACE, " "): 1
            for word, ids in zip(words, self.model.encode(words, num_threads=1))
            if len(ids) == 1
        }
        super().__init__(self.whole)

    def __missing__(self, pre_token: str) -> int:
        if pre_token[0] == "\n":  # the space that the model puts before any text is a token of its own here
            n = len(self.model.encode(pre_token)) - 1
        else:
            n = len(self.model.encode(pre_token[1:])) if len(pre_token) > 1 else 1
        if len(pre_token) <= _LONGEST_KEPT:
            if len(self) >= self.most_kept:
                self.clear()
                self.update(self.whole)
            self[pre_token] = n
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, _PRE_TOKEN.findall(" " + text.replace(_SPACE, " "))))


@lru_cache(maxsize=1)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def token_count(text: Column, model: bytes) -> Column:
    """Number of tokens of a text column; 0 for a null or empty text."""

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        count = _counter(model).count
        return pa.array([count(x.as_py() or "") for x in texts], pa.int64())

    return counted(text)


def count_tokens(
    docs: DataFrame, model: bytes, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    One row for each input row, repeated rows included; other columns are left
    behind, and a null text counts as empty.
    """
    rows = tables.id_and_text(docs, id_col, text_col)
    counted = rows.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), token_count(F.col("text"), model).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, to plan training runs and find those too long for one context."""
    return count_tokens(tables.documents(spark, data_dir), tables.tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
