"""Anti joins with SQL `NOT EXISTS` and `NOT IN` null semantics, for a right side of any size.

With `NOT EXISTS`, null never matches, so a row with a null key is always returned. With `NOT IN`,
comparisons with null are unknown, so a row is returned only if it definitely differs from every
right row. Spark's built-in `NOT IN` broadcasts the right side regardless of size and uses a nested
loop join for composite keys; this module uses a few equi-joins instead. The `hot_keys` parameter is
passed to `skew_join`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubweave.operators.lookup import prefilter_by_keys
from hubweave.operators.rows import all_not_null, union_all
from hubweave.operators.sizes import is_statically_broadcastable, is_small
from hubweave.operators.skew import NO_HOT_KEYS, HotKeys, skew_join


def not_exists(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of `left` with no matching key in `right`. Null keys never match.

    Args:
        origin: A DataFrame that is cheap to read and contains every key in `left`. Used to
            prefilter `right` before the shuffle.
    """
    if not is_small(right) and is_statically_broadcastable(left):
        # Spark cannot broadcast the left side of an anti join, and would shuffle all of `right`.
        right = right.join(left, list(keys), "left_semi")
    elif origin is not None:
        right = prefilter_by_keys(right, origin.select(*keys))
    return skew_join(left, right, keys, "left_anti", hot_keys).select(left.columns)


def not_in(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
    null_key_df: DataFrame | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of `left` whose key is `NOT IN` the keys of `right`.

    A row must differ from every right row in a key column that is non-null on both sides. All rows
    are returned if `right` is empty, and none if it contains an all-null key.

    Args:
        null_key_df: For a single-column key, the rows of `right` with a null key. Pass this if the
            column is derived, since a filter on it could not use file statistics.
        origin: Used only for a single-column key. See `not_exists`.
    """
    if len(keys) > 1:
        return (
            flag_not_in(left, right, keys, "_absent").filter("_absent").drop("_absent")
        )
    if not (
        right.filter(F.isnull(*keys)) if null_key_df is None else null_key_df
    ).isEmpty():
        return left.limit(0)
    if right.isEmpty():
        return left
    return not_exists(left.filter(all_not_null(keys)), right, keys, hot_keys, origin)


def flag_not_in(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    flag: str,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column `flag` that is true where the key is `NOT IN` the keys of `right`.

    Right rows are grouped by a bitmask of their non-null key columns; usually there is only one
    mask. Within a group, a right row is a possible match for a left row if and only if their keys
    are equal after masking out the columns that are null on either side, which is an equi-join.

    Args:
        origin: A DataFrame that is cheaper to read than `left` and contains all of its keys.
    """
    origin = left if origin is None else origin
    left_masks, right_masks = _collect_non_null_masks(origin, right, keys)
    comparable_masks = [
        mask
        for mask in left_masks
        if all(mask & right_mask for right_mask in right_masks)
    ]
    if not comparable_masks:
        return left.withColumn(flag, F.lit(False))

    row_mask = _non_null_mask(keys)
    probes = {f"_key_{m}": _masked_key(keys, m) for m in right_masks}
    hot_keys = HotKeys(origin.withColumns(probes), *([name] for name in probes))
    flagged = left.withColumn(flag, row_mask.isin(comparable_masks))
    for right_mask, (name, probe) in zip(right_masks, probes.items(), strict=True):
        masked_keys = [
            _masked_key(keys, overlap)
            for overlap in {mask & right_mask for mask in comparable_masks}
        ]
        right_keys = right.filter(row_mask == right_mask).select(
            F.explode(F.array(*masked_keys)).alias(name)
        )
        right_keys = right_keys.distinct().withColumn("_known", F.lit(True))
        joined = skew_join(
            flagged.withColumn(name, probe), right_keys, [name], "left", hot_keys
        )
        flagged = joined.withColumn(flag, F.col(flag) & F.isnull("_known")).drop(
            name, "_known"
        )
    return flagged


def find_unseen_rows(df: DataFrame, seen: DataFrame) -> DataFrame:
    """Project `df` to the columns of `seen` and return distinct rows not in `seen` (null-safe)."""
    row_struct = F.struct(*seen.columns).alias("_row")
    unseen = not_exists(
        df.select(row_struct).distinct(), seen.select(row_struct), ["_row"], NO_HOT_KEYS
    )
    return unseen.select("_row.*")


def _non_null_mask(keys: Sequence[str]) -> Column:
    """Return a bitmask of the non-null key columns."""
    return sum(
        F.isnotnull(key).cast("int") * (1 << bit) for bit, key in enumerate(keys)
    )


def _masked_key(keys: Sequence[str], mask: int) -> Column:
    """Return the key as a struct for null-safe comparison, nulling the columns outside `mask`."""
    fields = (
        F.when(F.lit(bool(mask >> bit & 1)), F.col(key)).alias(key)
        for bit, key in enumerate(keys)
    )
    return F.struct(*fields)


def _collect_non_null_masks(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[list[int]]:
    """Collect each side's distinct non-null masks (at most 2**len(keys)), in descending order."""
    tagged = union_all(
        df.select(F.lit(side).alias("side"), _non_null_mask(keys).alias("shape"))
        for side, df in enumerate((left, right))
    )
    mask_rows = sorted(tagged.distinct().collect(), reverse=True)
    return [
        [mask for side, mask in mask_rows if side == target_side]
        for target_side in (0, 1)
    ]
