"""Conditional upsert of timestamped source rows into a target table. Rows are never deleted."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubweave.operators.absence import not_exists
from hubweave.operators.bloom import split_by_bloom_filter
from hubweave.operators.lookup import apply_key_filter, materialise_for_broadcast
from hubweave.operators.rows import all_not_null, smallest_per_key, union_all
from hubweave.operators.sizes import is_statically_broadcastable, is_small
from hubweave.operators.skew import HotKeys, skew_join

KEEP = "keep"
UPDATE = "update"
CONFLICT = "conflict"
INSERT = "insert"


class MergeConflictError(RuntimeError):
    """Raised by a strict merge when multiple source rows would update the same target row."""


@dataclass(frozen=True, eq=False)
class Merge:
    """A merge of `source` into `target`, with methods that return each part of the result.

    Source and target rows are matched on `keys`; null keys never match. A match is eligible if the
    source row satisfies `update_if` and changed after the target row was loaded. A single eligible
    match overwrites `values`, including with nulls. Multiple eligible matches are a conflict and
    leave the target row unchanged.

    Attributes:
        changed_at: The source column holding the change timestamp.
        loaded_at: The target column holding the load timestamp.
        update_if: Condition for a source row to update the target. Defaults to all rows.
        insert_if: Condition for an unmatched source row to be inserted. Defaults to all rows.
        latest_wins: Resolve conflicts by the latest change, breaking ties by the greatest values.
        insert_once: Deduplicate inserts, keeping the smallest row for each new key.
        target_hot: The target's hot keys, if known. By default, they are detected by sampling.
    """

    target: DataFrame
    source: DataFrame
    keys: Sequence[str]
    values: Sequence[str]
    changed_at: str
    loaded_at: str
    update_if: Column | None = None
    insert_if: Column | None = None
    latest_wins: bool = False
    insert_once: bool = False
    target_hot: HotKeys | None = None

    def updaters(self) -> DataFrame:
        """Return the source rows that satisfy `update_if` and have non-null keys and timestamps."""
        return _optional_filter(self.source, self.update_if).filter(
            all_not_null([*self.keys, self.changed_at])
        )

    def matched(self) -> DataFrame:
        """Return each target row once, unchanged, with `action` and `offer` columns added.

        `offer` is the candidate update: a struct of the change timestamp and values from the latest
        source row for the key.
        """
        loaded_at = F.col(self.loaded_at)
        action = (
            F.when(F.col("_rival_at") > loaded_at, CONFLICT)
            .when(F.col("offer")[self.changed_at] > loaded_at, UPDATE)
            .otherwise(KEEP)
        )
        possible_matches, unmatched_dfs = self.target, []
        if not is_small(self.target) and not is_statically_broadcastable(self._offers):
            # Both have the same keys, but `_offers` is cheaper to read only when materialised.
            changes = self.updaters() if self.update_if is None else self._offers
            possible_matches, *unmatched_dfs = split_by_bloom_filter(
                self.target, changes.select(*self.keys)
            )
        hot_keys = self.target_hot or HotKeys(self.target, self.keys)
        joined = union_all(
            [
                skew_join(possible_matches, self._offers, self.keys, "left", hot_keys),
                *unmatched_dfs,
            ]
        )
        return joined.select(*self.target.columns, action.alias("action"), "offer")

    def applied(self) -> DataFrame:
        """Return each target row once, with updates applied and its `action`.

        Updated rows also carry the change timestamp of their source row.
        """
        is_update = F.col("action") == UPDATE
        new_values = {
            name: F.when(is_update, F.col(f"offer.{name}")) for name in self.values
        }
        merged_cols = {
            name: value.otherwise(F.col(name)) for name, value in new_values.items()
        }
        merged_cols[self.changed_at] = F.when(
            is_update, F.col("offer")[self.changed_at]
        )
        return self.matched().withColumns(merged_cols).drop("offer")

    def inserts(self) -> DataFrame:
        """Return the keys and values to insert for source rows with no match in the target."""
        df = _optional_filter(self.source, self.insert_if).select(
            *self.keys, *self.values
        )
        df = apply_key_filter(
            df,
            self.keys,
            lambda source_df: not_exists(source_df, self.target, self.keys),
        )
        return smallest_per_key(df, self.keys) if self.insert_once else df

    def refuse_conflicts(self) -> None:
        """Raise `MergeConflictError` if there is a conflict. Reads only keys and timestamps."""
        conflict_count = self.matched().filter(F.col("action") == CONFLICT).count()
        if conflict_count:
            raise MergeConflictError(
                f"{conflict_count} rows would each be updated more than once"
            )

    def conflicting_sources(self, merged_df: DataFrame) -> DataFrame:
        """Return the conflicting source rows, given the output of `applied` or a persisted copy."""
        conflict_keys = (
            merged_df.filter(F.col("action") == CONFLICT)
            .groupBy(*self.keys)
            .agg(F.min(self.loaded_at).alias("_loaded_at"))
        )
        candidates = skew_join(
            self.updaters(), materialise_for_broadcast(conflict_keys), self.keys
        )
        return candidates.filter(F.col(self.changed_at) > F.col("_loaded_at")).drop(
            "_loaded_at"
        )

    @cached_property
    def _offers(self) -> DataFrame:
        """Return the latest source row per key, with the timestamp of the second latest.

        This is enough to distinguish zero, one and multiple eligible matches for any load time.
        """
        df = self.updaters()
        second_latest_at = F.lit(None)
        if not self.latest_wins:
            # Spark applies this limit in every task before the shuffle, so hot keys cause no skew.
            latest_first = Window.partitionBy(*self.keys).orderBy(
                F.desc(self.changed_at)
            )
            df = df.withColumn("_rank", F.row_number().over(latest_first)).filter(
                "_rank <= 2"
            )
            second_latest_at = F.when(F.count("*") > 1, F.min(self.changed_at))
        latest_change = F.max(F.struct(self.changed_at, *self.values))
        candidates = df.groupBy(*self.keys).agg(
            latest_change.alias("offer"), second_latest_at.alias("_rival_at")
        )
        # A daily increment is small regardless of source size. Materialising it lets Spark see its
        # size and broadcast it instead of shuffling the target. Candidates from the full source are
        # too large to broadcast, so the join reuses their existing partitioning.
        return (
            candidates
            if self.update_if is None
            else materialise_for_broadcast(candidates)
        )


def _optional_filter(df: DataFrame, condition: Column | None) -> DataFrame:
    return df if condition is None else df.filter(condition)
