"""Bitmaps of fixed size that tell tasks which keys are worth sending on.

A key that is in a table always finds its bit set. So may a few others, and a
join with the table itself sorts them out. The size stays the same however
large the table is, so tasks can always receive the whole bitmap.
"""

from __future__ import annotations

from functools import cached_property, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 26  # 8 MB
_TURN = 23


def joined_key(parts: list[np.ndarray]) -> np.ndarray:
    """One 64-bit key for several columns of hashes; their order matters."""
    turn, back = np.uint64(_TURN), np.uint64(64 - _TURN)
    return reduce(lambda key, part: (key << turn | key >> back) ^ part, parts)


def joined_key_column(parts: list[Column]) -> Column:
    """The same key in SQL."""

    def add(key: Column, part: Column) -> Column:
        turned = F.shiftleft(key, _TURN).bitwiseOR(F.shiftrightunsigned(key, 64 - _TURN))
        return turned.bitwiseXOR(part)

    return reduce(add, parts)


class Bitmap:
    """Membership of 64-bit keys, without false negatives."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @cached_property
    def bytes(self) -> bytes:
        return self.words.astype("<u8").tobytes()

    @classmethod
    def of(cls, rows: DataFrame, key: Column) -> Bitmap:
        """The bitmap of a column of hashes. At most 2**20 rows of 64 bits reach the driver."""
        place = rows.select(key.bitwiseAND(2**_BITS - 1).alias("place"))
        bit = F.expr("bit_or(shiftleft(1L, cast(place & 63 AS int)))")
        found = place.groupBy(F.shiftright("place", 6).alias("word")).agg(bit.alias("bits")).toArrow()
        words = np.zeros(2 ** (_BITS - 6), np.uint64)
        words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        return cls(words)

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64(2**_BITS - 1)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)

    def has_one(self, key: int) -> bool:
        """The same for a single key, as a plain number."""
        place = key & (2**_BITS - 1)
        return bool(self.bytes[place >> 3] >> (place & 7) & 1)
