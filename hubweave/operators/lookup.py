"""Key lookups and semi joins against large stored tables."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubweave.operators.bloom import BloomFilter, key_filter, split_by_bloom_filter
from hubweave.operators.sizes import is_statically_broadcastable, is_small
from hubweave.operators.skew import skew_join
from hubweave.sources.files import Folder, create_scratch_folder

MAX_PUSHED_VALUES = 200
# Longer IN lists are pushed down to Parquet only as a min/max range.
_VALUES_PER_PREDICATE = 10


def rows_with_keys(table: DataFrame, keys: DataFrame, work: Folder) -> DataFrame:
    """Semi join `table` to `keys` on the columns of `keys` and materialise the result in `work`.

    `keys` should be read from files, so that Spark knows its size. If it is small enough to
    broadcast, `table` is not shuffled. If its first column has few distinct values, they are also
    pushed down to the scan, which skips most of a table sorted by that column. Nulls in the first
    column never match; the other columns use null-safe equality.
    """
    leading_key = F.col(keys.columns[0])
    keys = keys.filter(leading_key.isNotNull())
    values = [
        value
        for (value,) in keys.select(leading_key).distinct().take(MAX_PUSHED_VALUES + 1)
    ]
    if len(values) <= MAX_PUSHED_VALUES:
        predicates = (
            leading_key.isin(*batch) for batch in batched(values, _VALUES_PER_PREDICATE)
        )
        table = table.filter(reduce(operator.or_, predicates, F.lit(False)))
    join_key = F.struct(*keys.columns).alias("_key")
    matched = skew_join(
        table.select("*", join_key), keys.select(join_key), ["_key"], "left_semi"
    )
    return work.materialize(matched.drop("_key"))[0]


def prefilter_by_keys(
    df: DataFrame,
    keys: DataFrame,
    build_filter: Callable[[DataFrame], BloomFilter] = key_filter,
) -> DataFrame:
    """Bloom-filter a large DataFrame before a join, dropping most rows with no match in `keys`.

    `build_filter` is passed to `split_by_bloom_filter`.
    """
    return df if is_small(df) else split_by_bloom_filter(df, keys, build_filter)[0]


def semi_join_null_safe(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join `df` to `keys` on the columns of `keys`, using null-safe equality.

    Very few unmatched rows are shuffled, even if `keys` is too large to broadcast.
    """
    keys = materialise_for_broadcast(keys.distinct())
    if not is_statically_broadcastable(keys):
        df = prefilter_by_keys(df, keys)
    join_key = F.struct(*keys.columns).alias("_key")
    return skew_join(
        df.select("*", join_key), keys.select(join_key), ["_key"], "left_semi"
    ).drop("_key")


def apply_key_filter(
    df: DataFrame, keys: Sequence[str], filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `filter_fn`, which must read only `keys`, keeping other columns out of large joins."""
    if is_small(df):
        return filter_fn(df)
    return semi_join_null_safe(df, filter_fn(df.select(*keys)))


def materialise_for_broadcast(df: DataFrame) -> DataFrame:
    """Materialise a result derived from large tables, so Spark can broadcast it if it is small."""
    if is_small(df):
        return df
    return create_scratch_folder(df.sparkSession, "lookup").materialize(df)[0]
