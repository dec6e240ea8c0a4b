"""A Bloom filter stored as a DataFrame, so that it can scale beyond a single machine.

This is a blocked Bloom filter (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom
filters"): each value hashes to one 64-bit word and sets a few bits in it. The filter is built by
aggregating on the word index and probed by joining on it. The number of words scales with the
number of values, which keeps the false positive rate near 0.5% at any size.

Only `split_by_bloom_filter` broadcasts a filter. Its bit array is capped at 8 MB, beyond which the
false positive rate increases.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUES_PER_WORD = 4
BITS_PER_VALUE = 6
MAX_BROADCAST_WORDS = 2**20
_BIT_INDEX_WIDTH = 6


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A Bloom filter of `size` words, with the non-zero ones stored in `words` (`word`, `bits`)."""

    words: DataFrame
    size: int

    @classmethod
    def build(
        cls, rows: DataFrame, column: str, max_words: float = math.inf
    ) -> BloomFilter:
        """Build a filter from the non-null values of a column."""
        size = min(max(1, math.ceil(rows.count() / VALUES_PER_WORD)), max_words)
        grouped = rows.filter(F.isnotnull(column)).groupBy(
            _word(column, size).alias("word")
        )
        return cls(grouped.agg(F.bit_or(_bits(column)).alias("bits")), size)

    def screen(self, rows: DataFrame, column: str, flag: str) -> DataFrame:
        """Return a column's distinct non-null values, with `flag` false if definitely absent."""
        values = rows.select(column).dropna().distinct()
        probed = values.join(
            self.words, _word(column, self.size) == F.col("word"), "left"
        )
        return probed.select(column, _is_set(column, "bits").alias(flag))


def key_filter(keys: DataFrame) -> BloomFilter:
    """Build a broadcastable Bloom filter over the rows of `keys` for `split_by_bloom_filter`."""
    return BloomFilter.build(keys.select(_row_hash(keys)), "_hash", MAX_BROADCAST_WORDS)


def split_by_bloom_filter(
    rows: DataFrame,
    keys: DataFrame,
    build_filter: Callable[[DataFrame], BloomFilter] = key_filter,
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches on the columns of `keys`.

    Matching is null-safe and does not shuffle `rows`. `keys` should be cheap to read repeatedly.

    Args:
        build_filter: Returns the `key_filter` of `keys`, possibly from a cache.
    """
    if rows.select(keys.columns).dtypes != keys.dtypes:
        # Equal values of two different types hash differently.
        return rows, rows.limit(0)
    bloom_filter = build_filter(keys)
    words = F.broadcast(bloom_filter.words.toDF("_word", "_bits"))
    join_condition = _word("_hash", bloom_filter.size) == F.col("_word")
    probed = rows.select("*", _row_hash(keys)).join(words, join_condition, "left")
    might_match = _is_set("_hash", "_bits")
    return probed.filter(might_match).select(rows.columns), probed.filter(
        ~might_match
    ).select(rows.columns)


def _row_hash(keys: DataFrame) -> Column:
    return F.xxhash64(*keys.columns).alias("_hash")


def _is_set(column: str, bits_col: str) -> Column:
    return _bits(column).bitwiseAND(F.bitwise_not(F.zeroifnull(bits_col))) == 0


def _word(column: str, size: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("word"), column), F.lit(size))


def _bits(column: str) -> Column:
    """Derive several bit positions from one hash and return a mask with those bits set."""
    hashed = F.xxhash64(F.lit("bits"), column)
    bits = F.lit(0).cast("bigint")
    for i in range(BITS_PER_VALUE):
        position = F.shiftright(hashed, i * _BIT_INDEX_WIDTH).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        )
    return bits
