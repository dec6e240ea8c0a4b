"""Salted joins that preserve parallelism when join keys are skewed.

No broadcast hints are used. If one side's source files are below the broadcast threshold, Spark is
left to broadcast it, which avoids the shuffle entirely. Otherwise, hot keys are detected by
sampling and each is salted in proportion to its share of the rows. The sample affects only
partitioning; every row is joined either way.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubweave.operators.sizes import (
    UNKNOWN_SIZE,
    is_statically_broadcastable,
    input_bytes,
    is_small,
)

SAMPLE_BYTES_PER_PARTITION = 2**20
_BUCKETS_PER_SLOT = 8


class HotKeys:
    """Hot values for one or more keys of a table, detected lazily from a single sample.

    A value is hot if its rows would fill more than half of an average shuffle partition. Null is
    treated as a regular value. With P partitions a key has fewer than 2P hot values, and only their
    hashes are collected to the driver.

    With `distinct`, duplicate rows count once. Use it when rows are deduplicated before the join,
    to avoid salting a value that is frequent only because of duplicates.
    """

    def __init__(
        self, rows: DataFrame | None, *keys: Sequence[str], distinct: bool = False
    ):
        self._rows, self._distinct = rows, distinct
        self._keys = [list(key) for key in keys]
        self._lock = Lock()

    def loads(self, key: Sequence[str]) -> dict[int, float]:
        """Map the hash of each hot value of `key` to its load, measured in half partitions."""
        if self._rows is None:
            return {}
        with self._lock:
            return self._loads[self._keys.index(list(key))]

    def pieces(self, key: Sequence[str]) -> Column | None:
        """Return an expression for each row's salt bucket count, or None if no value is hot."""
        # Rounding up to powers of two needs only a few set lookups, however many values are hot.
        hashes_by_salt_count = defaultdict(list)
        for key_hash, load in self.loads(key).items():
            hashes_by_salt_count[2 ** math.ceil(math.log2(2 * load))].append(key_hash)
        cases = [
            F.when(F.xxhash64(*key).isin(hashes), count)
            for count, hashes in hashes_by_salt_count.items()
        ]
        return F.coalesce(*cases, F.lit(1)) if cases else None

    @cached_property
    def _loads(self) -> list[dict[int, float]]:
        rows, loads = self._rows, [{} for _ in self._keys]
        if is_small(rows):
            return loads
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sample = self._sample(SAMPLE_BYTES_PER_PARTITION * num_partitions)
        hashes = sample.select(
            F.posexplode(F.array(*(F.xxhash64(*key) for key in self._keys)))
        )
        hashes = hashes.toDF("position", "value").persist()
        try:
            for key_index, key_hash, load in _find_frequent_hashes(
                hashes, 2 * num_partitions * len(self._keys)
            ):
                loads[key_index][key_hash] = load
        finally:
            hashes.unpersist()
        return loads

    def _sample(self, target_bytes: int) -> DataFrame:
        rows = self._rows
        total_bytes = input_bytes(self._rows)
        downsample_factor = (
            max(1, total_bytes // target_bytes) if total_bytes < UNKNOWN_SIZE else 1
        )
        if self._distinct:
            # Sample by row hash so every distinct row is equally likely, regardless of duplicates.
            return rows.filter(
                F.pmod(F.xxhash64(*rows.columns), F.lit(downsample_factor)) == 0
            ).distinct()
        return rows.sample(1 / downsample_factor, seed=0)


class UnionHotKeys(HotKeys):
    """Hot values of a union, combined from those of its inputs and weighted by row count."""

    def __init__(self, parts: Mapping[HotKeys, int]):
        super().__init__(None)
        self._parts = parts

    def loads(self, key: Sequence[str]) -> dict[int, float]:
        total_rows = sum(self._parts.values())
        loads = Counter()
        for part, row_count in self._parts.items():
            loads.update(
                {
                    key_hash: load * row_count / total_rows
                    for key_hash, load in part.loads(key).items()
                }
            )
        return {key_hash: load for key_hash, load in loads.items() if load > 1}


# For inputs that cannot be skewed, such as rows just deduplicated on the join key.
NO_HOT_KEYS = HotKeys(None)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    lookup_hot: HotKeys = NO_HOT_KEYS,
    drop_repeats: bool = False,
) -> DataFrame:
    """Return `rows.join(lookup, keys, how)`, salting any hot keys.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
        hot: The hot keys of a table upstream of `rows`. If omitted, `rows` is sampled and therefore
            computed twice, so pass it unless `rows` is a plain scan.
        lookup_hot: The hot keys of `lookup`, if it can have any. Only an inner join salts them;
            semi and anti joins deduplicate `lookup` instead.
        drop_repeats: Deduplicate `rows` within the join's own shuffle. A row with a hot key can
            still appear once per salt bucket.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be split on its left side")
    keys = list(keys)
    is_semi_or_anti = how in ("left_semi", "left_anti")
    unsalted_rows = rows.distinct() if drop_repeats else rows
    plain_join = unsalted_rows.join(lookup, keys, how)
    if is_small(plain_join) or is_statically_broadcastable(
        lookup.select(keys) if is_semi_or_anti else lookup
    ):
        return plain_join
    if is_semi_or_anti:
        lookup = lookup.select(keys).distinct()
    if not is_small(lookup) and not is_small(rows):
        # Force a sort-merge join: Spark can underestimate a few columns of compressed files by 20x.
        lookup = lookup.hint("merge")

    # Equal values of different types hash differently, so they cannot be salted consistently.
    if rows.isStreaming or rows.select(keys).dtypes != lookup.select(keys).dtypes:
        return unsalted_rows.join(lookup, keys, how)
    salt_columns = []
    if (salt_count := (hot or HotKeys(rows, keys)).pieces(keys)) is not None:
        salt_columns.append("_salt")
        rows, lookup = _salt_join_inputs(rows, lookup, salt_count, salt_columns[-1])
    if how == "inner" and (salt_count := lookup_hot.pieces(keys)) is not None:
        salt_columns.append("_lookup_salt")
        lookup, rows = _salt_join_inputs(lookup, rows, salt_count, salt_columns[-1])
    if drop_repeats:
        rows = rows.repartition(*keys, *salt_columns).distinct()
    return rows.join(lookup, keys + salt_columns, how).drop(*salt_columns)


def sort_balanced(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally, breaking ties by source partition so that skewed sort keys can be split."""
    tagged = rows.withColumn("_source", F.spark_partition_id())
    return tagged.orderBy(*order_by, "_source").drop("_source")


def _find_frequent_hashes(
    hashes: DataFrame, num_slots: int
) -> list[tuple[int, int, float]]:
    """Return (`position`, `value`, load) for each hash with more than 1/`num_slots` of the rows.

    The load is the hash's share of the rows times `num_slots`. The bucket of a frequent hash also
    exceeds the threshold, so buckets are counted first to keep the long tail out of the shuffle.
    """
    bucket = F.pmod("value", F.lit(_BUCKETS_PER_SLOT * num_slots))
    bucket_sizes = dict(hashes.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    min_count = max(1, total_rows // num_slots) + 1
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size >= min_count
    ]
    if not hot_buckets:
        return []
    counts = (
        hashes.filter(bucket.isin(hot_buckets)).groupBy("position", "value").count()
    )
    frequent = sorted(counts.filter(F.col("count") >= min_count).collect())
    return [
        (key_index, key_hash, count * num_slots / total_rows)
        for key_index, key_hash, count in frequent
    ]


def _salt_join_inputs(
    skewed_df: DataFrame, other_df: DataFrame, salt_count: Column, salt_column: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each `skewed_df` row one salt, and replicate `other_df` rows for all their key's salts.

    Hashing in the source partition id spreads duplicate rows across salts. Unlike a random number,
    it is stable across task retries.
    """
    salt = F.pmod(F.hash(F.spark_partition_id(), *skewed_df.columns), salt_count)
    return (
        skewed_df.withColumn(salt_column, F.when(salt_count > 1, salt).otherwise(0)),
        other_df.withColumn(
            salt_column, F.explode(F.sequence(F.lit(0), salt_count - 1))
        ),
    )
