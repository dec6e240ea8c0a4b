"""Generate candidate pairs by blocking, splitting oversized blocks before the join."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubweave.operators.rows import union_all
from hubweave.operators.skew import HotKeys, skew_join
from hubweave.sources.files import create_scratch_folder

# A block is oversized if both sides have more rows than this. Any other block produces at most
# this many pairs per row.
CROWD = 32


def generate_blocked_pairs(
    rows: DataFrame,
    split_blocks: Callable[[DataFrame], DataFrame],
    screened: Column | None = None,
) -> DataFrame:
    """Return each pair of `left` and `right` items once per final block that they share.

    Block sizes are counted before any pairs are generated. Oversized blocks are passed to
    `split_blocks` and recounted until no divisible block is oversized.

    Args:
        rows: Input with the columns `item`, `is_left`, `block` (a hash) and `divisible`, plus any
            that `split_blocks` needs. A block can be split if any of its rows is `divisible`.
        split_blocks: Assigns each row to zero or more sub-blocks, keeping the same columns.
        screened: True for rows in blocks where the caller prunes most pairs with a cheap join
            predicate. The size limit for these blocks is `CROWD` times higher.
    """
    work = create_scratch_folder(rows.sparkSession, "blocks")
    is_left = F.col("is_left")
    min_side_count = F.least(F.count_if(is_left), F.count_if(~is_left))
    size_limit = (
        CROWD
        if screened is None
        else F.when(F.bool_and(screened), CROWD**2).otherwise(CROWD)
    )
    needs_split = (min_side_count > size_limit) & F.bool_or("divisible")
    final_blocks = []
    while True:
        blocks = rows.groupBy("block").agg(
            (min_side_count > 0).alias("met"), needs_split.alias("crowded")
        )
        # Prevent a broadcast: Spark's size estimates ignore that a row can be in many blocks.
        flagged = skew_join(
            rows, blocks.filter("met").drop("met").hint("merge"), ["block"]
        )
        flagged, metrics = work.materialize(flagged, crowded=F.count_if("crowded"))
        final_blocks.append(flagged.filter(~F.col("crowded")))
        if not metrics["crowded"]:
            break
        rows = split_blocks(flagged.filter("crowded").drop("crowded"))

    left, right = (
        union_all(final_blocks)
        .filter(side_filter)
        .select("block", F.col("item").alias(name))
        for name, side_filter in (("left", is_left), ("right", ~is_left))
    )
    return skew_join(left, right, ["block"], lookup_hot=HotKeys(right, ["block"])).drop(
        "block"
    )
