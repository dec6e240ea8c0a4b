"""Operators for history tables, which store every version of a row with a timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubweave.functions.units import timestamp_ntz_literal
from hubweave.operators.rows import all_not_null
from hubweave.operators.skew import HotKeys

_UNBUCKETED = -1


def get_state_as_of(
    versions: DataFrame, keys: Sequence[str], timestamp_column: str, as_of: datetime
) -> DataFrame:
    """Return the latest row per key at or before `as_of`, treating null as a regular key value.

    Ties are broken by taking the greatest row. Using an aggregate allows partial aggregation before
    the shuffle.
    """
    latest = F.max(
        F.struct(F.col(timestamp_column).alias("_stamp"), *versions.columns)
    ).alias("_row")
    eligible_versions = versions.filter(
        F.col(timestamp_column) <= timestamp_ntz_literal(as_of)
    )
    return eligible_versions.groupBy(*keys).agg(latest).select("_row.*").drop("_stamp")


def diff_states(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], timestamp_column: str
) -> DataFrame:
    """Compare two snapshots with one row per key, using null-safe equality for keys and values.

    Returns the keys that were `added`, `removed` or `changed` (ignoring `timestamp_column`), with
    the `changed_columns` and both timestamps.
    """

    def to_keyed_structs(snapshot: DataFrame, side: str) -> DataFrame:
        return snapshot.select(
            F.struct(*keys).alias("key"), F.struct(*snapshot.columns).alias(side)
        )

    before, after = F.col("old"), F.col("new")
    value_columns = [
        name for name in new_df.columns if name not in (*keys, timestamp_column)
    ]
    changed_columns = F.concat_ws(
        ",", *(F.when(~before[c].eqNullSafe(after[c]), c) for c in value_columns)
    )
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(F.col("differing") != "", "changed")
    )
    return (
        to_keyed_structs(old_df, "old")
        .join(to_keyed_structs(new_df, "new"), "key", "full")
        .withColumn("differing", changed_columns)
        .withColumn("change", change_type)
        .filter(F.isnotnull("change"))
        .select(
            "key.*",
            "change",
            F.when(F.col("change") == "changed", F.col("differing")).alias(
                "changed_columns"
            ),
            before[timestamp_column].alias("old_stamp"),
            after[timestamp_column].alias("new_stamp"),
        )
    )


def build_validity_periods(
    versions: DataFrame,
    keys: Sequence[str],
    timestamp_column: str,
    state_columns: Sequence[str],
) -> DataFrame:
    """Return each key's periods of unchanged state, from `valid_from` to `valid_to` (null if open).

    Rows with a null key or timestamp are dropped; timestamp ties keep the greatest state. The
    history of a hot key is first range-partitioned into time slices that are merged in parallel, so
    only the first and last period of each slice need to be shuffled to a single task.
    """
    valid_versions = versions.filter(all_not_null([*keys, timestamp_column]))
    periods = (
        valid_versions.groupBy(*keys, F.col(timestamp_column).alias("valid_from"))
        .agg(F.max(F.struct(*state_columns)).alias("_state"))
        .withColumn(
            "valid_to", F.lit(None).cast(versions.schema[timestamp_column].dataType)
        )
        .withColumn("_slice", F.lit(_UNBUCKETED))
    )
    salt_count = HotKeys(valid_versions, keys).pieces(keys)
    if salt_count is not None:
        hot_periods = periods.filter(salt_count > 1).repartitionByRange(
            *keys, "valid_from"
        )
        merged = _merge_adjacent_periods(
            hot_periods.withColumn("_slice", F.spark_partition_id()), keys
        )
        periods = periods.filter(salt_count == 1).unionByName(merged)
    return _merge_adjacent_periods(periods, keys).select(
        *keys, "valid_from", "valid_to", "_state.*"
    )


def _merge_adjacent_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive periods with equal state within each slice.

    The first and last period of a slice are marked `_UNBUCKETED` so they can be merged across
    slices. A non-null `valid_to` means the period is already known to end in a state change.
    """
    window = Window.partitionBy(*keys, "_slice").orderBy("valid_from")
    state = F.col("_state")
    is_open = F.isnull("valid_to")
    merges_with_next = is_open & state.eqNullSafe(F.lead(state).over(window))
    merges_with_previous = F.lag(is_open).over(window) & state.eqNullSafe(
        F.lag(state).over(window)
    )
    flagged = periods.withColumns(
        {
            "_starts": ~merges_with_previous,
            "_ends": ~merges_with_next,
            "_first": F.isnull(F.lag(state).over(window)),
            "_until": F.coalesce("valid_to", F.lead("valid_from").over(window)),
        }
    )
    # Once interior rows are dropped, a period's start row is directly followed by its end row.
    valid_to = F.when(F.col("_ends"), F.col("_until")).otherwise(
        F.lead("_until").over(window)
    )
    merged = (
        flagged.filter("_starts OR _ends")
        .withColumn("valid_to", valid_to)
        .filter("_starts")
    )
    is_slice_boundary = F.col("_first") | is_open
    slice_id = F.when(is_slice_boundary, _UNBUCKETED).otherwise(F.col("_slice"))
    return merged.withColumn("_slice", slice_id).select(periods.columns)
