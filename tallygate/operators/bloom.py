"""A distributed Bloom filter, stored as a table so that it never has to fit on one machine.

Each key sets a few bits within one 64-bit word (Putze, Sanders and Singler, 2007). Building the filter is
then an aggregation by word, and probing it is a join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.bitsets import bit_mask
from tallygate.sources.folders import list_folder_numbers
from tallygate.sources.stored import get_latest_version_path, publish_version

# Five keys per word and five bits per key give a false positive rate of about 1 in 110. A stored word takes
# at most 16 bytes including its index, which is 3.2 bytes per key.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 5

# Maximum number of words in a broadcast filter: 32 MB including their indexes.
_MAX_BROADCAST_WORDS = 1 << 21


@dataclass(frozen=True)
class BloomFilter:
    """``words`` holds the non-zero ``bits`` by ``word_no``. Probe with the key type used to build the filter."""

    words: DataFrame
    word_count: int

    @classmethod
    def build(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a filter sized to the input, so that the false positive rate stays constant."""
        word_count = df.count() // _KEYS_PER_WORD + 1
        return cls(_build_bitset_words(df, column, word_count), word_count)

    @classmethod
    def for_broadcast(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a broadcast filter of bounded size that can be probed without a shuffle.

        Beyond ten million keys, the false positive rate rises because the filter does not grow.
        """
        return cls(
            F.broadcast(_build_bitset_words(df, column, _MAX_BROADCAST_WORDS)),
            _MAX_BROADCAST_WORDS,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BloomFilter:
        version_path = get_latest_version_path(spark, folder)
        (word_count,) = list_folder_numbers(spark, version_path, "word_count")
        words = spark.read.schema("word_no bigint, bits bigint").parquet(
            f"{version_path}/word_count={word_count}"
        )
        return cls(words, word_count)

    def save(self, folder: str) -> None:
        subdir = f"word_count={self.word_count}"
        publish_version(
            self.words.sparkSession,
            folder,
            lambda path: self.words.write.parquet(f"{path}/{subdir}"),
        )

    def mark(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``maybe_known``, which is false only if the key is definitely not in the filter."""
        probed = df.select("*", _word_index(column, self.word_count)).join(
            self.words, "word_no", "left"
        )
        mask = _mask(column)
        return probed.select(
            *df.columns,
            F.col("bits").bitwiseAND(mask).eqNullSafe(mask).alias("maybe_known"),
        )

    def screen(self, df: DataFrame, column: str) -> DataFrame:
        """Return each distinct non-null key with its ``maybe_known`` flag."""
        return self.mark(df.select(column).dropna().distinct(), column)


def _build_bitset_words(df: DataFrame, column: str, word_count: int) -> DataFrame:
    keys = df.filter(F.isnotnull(column))
    return keys.groupBy(_word_index(column, word_count)).agg(
        F.bit_or(_mask(column)).alias("bits")
    )


def _word_index(column: str, word_count: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(word_count)).alias("word_no")


def _mask(column: str) -> Column:
    """Return the key's bit mask. Each bit position comes from a different six bits of a second hash."""
    second_hash = F.xxhash64(column, F.lit(1))
    bits = (bit_mask(F.shiftright(second_hash, 6 * i)) for i in range(_BITS_PER_KEY))
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
