"""Integer bitsets stored as 64-bit words.

Barcodes and ids are issued in blocks of consecutive numbers. Grouping them by word and combining their bits
with ``bit_or`` is exact, and shuffles up to 64 times fewer rows than grouping by value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_index(value: Column) -> Column:
    return F.shiftright(value.cast("bigint"), 6)


def bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with only the value's bit set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )


def word_values(word_idx: Column) -> Column:
    """Return an array of the 64 values covered by a word."""
    return F.sequence(word_idx * 64, word_idx * 64 + 63)


def has_bit(bits: Column, value: Column) -> Column:
    return bits.bitwiseAND(bit_mask(value)) != 0
