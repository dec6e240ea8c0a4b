"""Consecutive, deterministic row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubweave.operators.sizes import is_small
from hubweave.operators.skew import sort_balanced
from hubweave.sources.files import ManagedFolder

# `monotonically_increasing_id` stores the row offset within a partition in this many low bits.
_ROW_OFFSET_BITS = 33


def number_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    work: ManagedFolder,
    **metric_exprs,
) -> tuple[DataFrame, dict]:
    """Add `output_col` with each row's 1-based position when sorted by `order_by`.

    Rows are range-partitioned, sorted and materialised in `work`, which fixes each row's offset
    within its partition. Only partition sizes are then collected, to compute the global offsets. If
    `order_by` covers all columns, the result is independent of input order and partitioning.

    Returns the numbered rows, read from `work`, and a dict of the row count and requested metrics.
    """
    if not is_small(rows):
        # A sort reads its input twice. Adding a shuffle first makes upstream joins run only once.
        rows = rows.hint("rebalance")
    sorted_df = sort_balanced(rows, order_by).select(
        F.monotonically_increasing_id().alias(output_col), "*"
    )
    partition_id = F.shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    sorted_df, metrics = work.materialize(
        sorted_df, last_range=F.max(partition_id), **metric_exprs
    )

    row_number = F.col(output_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1) + 1
    max_partition_id = metrics.pop("last_range")
    if max_partition_id:
        partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (partition_sizes.get(i, 0) for i in range(max_partition_id)), initial=0
        )
        row_number += F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
            partition_id
        ]
    return sorted_df.withColumn(output_col, row_number), metrics
