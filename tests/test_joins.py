"""Compare salted skew joins and anti joins with plain Spark joins and brute-force results."""

from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hubweave.operators.absence import flag_not_in, find_unseen_rows, not_exists, not_in
from hubweave.operators.lookup import rows_with_keys
from hubweave.operators.sizes import is_statically_broadcastable, input_bytes, is_small
from hubweave.operators.skew import HotKeys, UnionHotKeys, skew_join
from hubweave.sources.files import create_scratch_folder
from hubweave.sources.schemas import scan_table
from tests.support import (
    assert_scalable,
    bag,
    before_each_write,
    create_df,
    get_physical_plan,
    get_sample_data_dir,
    session_settings,
    values,
)

JOIN_KEYS = ["a", "b", "c"]
TRIPLE_SCHEMA = "a int, b int, c int"

cell = st.sampled_from([None, 1, 2, 3])
triples = st.lists(st.tuples(cell, cell, cell), max_size=12)


def has_non_null_mismatch(left, right):
    return any(None not in (a, b) and a != b for a, b in zip(left, right, strict=True))


@pytest.mark.parametrize(
    ("known", "by_not_in", "by_not_exists"),
    [
        ([1], [2, 2], [2, 2, None]),
        ([1, None], [], [2, 2, None]),
        ([], [1, 2, 2, None], None),
    ],
)
def test_anti_join_null_semantics_on_a_single_column(
    spark, known, by_not_in, by_not_exists
):
    df = create_df(spark, "k int", [(1,), (2,), (2,), (None,)])
    lookup_df = create_df(spark, "k int", [(key,) for key in known])
    assert values(not_in(df, lookup_df, ["k"]), "k") == Counter(by_not_in)
    assert values(not_exists(df, lookup_df, ["k"]), "k") == Counter(
        by_not_exists or by_not_in
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(left=triples, right=triples.map(lambda rows: rows[:3]))
@example(left=[(1, None, 2), (None, None, None), (2, 2, None)], right=[])
@example(
    left=[(1, None, 2), (None, 3, 1), (2, 2, None)], right=[(1, 1, None), (None, 2, 3)]
)
def test_not_in_on_composite_keys_matches_brute_force(spark, left, right):
    expected = [
        row for row in left if all(has_non_null_mismatch(row, other) for other in right)
    ]
    unmatched_df = not_in(
        create_df(spark, TRIPLE_SCHEMA, left),
        create_df(spark, TRIPLE_SCHEMA, right),
        JOIN_KEYS,
    )
    assert bag(unmatched_df) == Counter(expected)


def test_not_in_does_not_broadcast_large_tables(spark, as_if_large):
    left = [(1, None, 2)] * 20 + [(2, 2, 2), (3, None, None), (None, 1, 1)]
    right = [(1, 5, None), (2, 2, 3)]
    unmatched_df = not_in(
        create_df(spark, TRIPLE_SCHEMA, left),
        create_df(spark, TRIPLE_SCHEMA, right),
        JOIN_KEYS,
    )
    assert bag(unmatched_df) == Counter(left[20:])
    assert "Broadcast" not in get_physical_plan(unmatched_df)


def test_not_exists_broadcasts_small_batch_to_avoid_shuffling_large_table(spark):
    batch_df = create_df(spark, "id bigint", [(5,), (5,), (-1,), (None,)])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        unmatched_df = not_exists(batch_df, spark.range(100_000), ["id"])
        assert "BroadcastHashJoin LeftSemi" in get_physical_plan(unmatched_df)
        assert values(unmatched_df, "id") == Counter([-1, None])


def test_find_unseen_rows_treats_nulls_as_equal(spark):
    df = create_df(spark, TRIPLE_SCHEMA, [(1, None, 1), (2, None, 1), (2, None, 1)])
    assert bag(
        find_unseen_rows(df, create_df(spark, TRIPLE_SCHEMA, [(1, None, 1)]))
    ) == Counter([(2, None, 1)])


def test_flag_not_in_does_not_drop_or_duplicate_rows(spark):
    df = create_df(spark, "k int", [(1,), (1,), (2,), (None,)])
    flagged_df = flag_not_in(
        df, create_df(spark, "k int", [(1,), (1,)]), ["k"], "absent"
    )
    assert bag(flagged_df) == Counter(
        [(1, False), (1, False), (2, True), (None, False)]
    )


def create_skewed_df(spark, hot_key):
    """Create 24,000 rows, a third of which are exact duplicates with the key `hot_key`."""
    is_hot = F.col("id") % 3 == 0
    return spark.range(0, 24_000, numPartitions=48).select(
        F.when(is_hot, F.lit(hot_key)).otherwise(F.col("id")).alias("key"),
        F.when(~is_hot, F.col("id") * 2).alias("payload"),
    )


@pytest.mark.parametrize(
    ("how", "hot"), [("inner", 0), ("left", None), ("left_semi", 0), ("left_anti", -1)]
)
def test_skew_join_salts_hot_key_and_matches_plain_join(spark, as_if_large, how, hot):
    df = create_skewed_df(spark, hot)
    lookup_df = spark.range(24_000).select(
        (F.col("id") - F.col("id") % 2).alias("key"), "id"
    )
    joined_df = skew_join(df, lookup_df, ["key"], how).withColumn(
        "task", F.spark_partition_id()
    )

    actual = joined_df.collect()
    assert Counter(row[:-1] for row in actual) == bag(df.join(lookup_df, "key", how))
    assert max(Counter(row.task for row in actual).values()) < 0.25 * len(actual)


def test_skew_join_salts_hot_keys_from_each_side(spark, as_if_large):
    df = create_skewed_df(spark, 1)
    lookup_df = create_skewed_df(spark, 2).toDF("key", "detail")
    joined_df = skew_join(
        df, lookup_df, ["key"], lookup_hot=HotKeys(lookup_df, ["key"])
    )

    actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:-1] for row in actual) == bag(df.join(lookup_df, "key"))
    assert max(Counter(row.task for row in actual).values()) < 0.25 * len(actual)


def test_hot_key_on_both_sides_produces_each_pair_once(spark, as_if_large):
    df, lookup_df = (
        spark.range(30).select(F.lit(1), "id").toDF("key", name) for name in "ab"
    )
    joined_df = skew_join(
        df, lookup_df, ["key"], lookup_hot=HotKeys(lookup_df, ["key"])
    )
    assert bag(joined_df) == Counter((1, a, b) for a in range(30) for b in range(30))


def test_narrow_projection_of_large_table_is_not_broadcast(spark):
    links_df = scan_table(spark, get_sample_data_dir("sf0.01"), "hub_links")
    ids_df = links_df.select("customer_id")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": input_bytes(links_df) // 2}
    ):
        assert "Broadcast" in get_physical_plan(links_df.join(ids_df, "customer_id"))
        assert "Broadcast" not in get_physical_plan(
            skew_join(links_df, ids_df, ["customer_id"])
        )


def test_size_estimates_use_source_file_sizes(spark):
    file_size = Path(get_sample_data_dir("sf0.01"), "hub_links.parquet").stat().st_size
    filtered_df = scan_table(spark, get_sample_data_dir("sf0.01"), "hub_links").filter(
        "customer_id = 1"
    )
    assert (input_bytes(filtered_df), input_bytes(filtered_df.union(filtered_df))) == (
        file_size,
        2 * file_size,
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": 2 * file_size}
    ):
        joined_df = filtered_df.join(filtered_df, "customer_id")
        assert (
            is_statically_broadcastable(filtered_df)
            and is_small(joined_df)
            and not is_statically_broadcastable(joined_df)
        )
        assert not is_small(joined_df.join(filtered_df, "customer_id"))


def test_plan_check_covers_intermediate_writes(spark):
    cross_joined_df = spark.range(2).crossJoin(spark.range(2).toDF("other"))
    with before_each_write(assert_scalable), pytest.raises(
        AssertionError, match="NestedLoop"
    ):
        create_scratch_folder(spark, "test").materialize(cross_joined_df)


@pytest.mark.parametrize("wanted", [0, 25, 300])
def test_key_lookup_returns_each_matching_row_once(spark, wanted):
    rows = [(a, b, 0) for a in (None, *range(0, 400, 2)) for b in (None, 1, 1, 2)]
    keys_df = create_df(
        spark, "a int, b int", product([None, *range(wanted)], [None, 1, 1])
    )
    matched_df = rows_with_keys(
        create_df(spark, TRIPLE_SCHEMA, rows),
        keys_df,
        create_scratch_folder(spark, "test"),
    )
    assert bag(matched_df) == Counter(
        row for row in rows if row[0] in range(wanted) and row[1] != 2
    )


def test_union_hot_keys_uses_weighted_frequency_across_inputs(spark, as_if_large):
    uniform = HotKeys(spark.range(900), ["id"])
    skewed = HotKeys(create_skewed_df(spark, 7).toDF("id", "payload"), ["id"])
    assert UnionHotKeys({uniform: 1, skewed: 1}).pieces(["id"]) is not None
    assert UnionHotKeys({uniform: 100, skewed: 1}).pieces(["id"]) is None


def test_uniform_keys_are_not_salted(spark, as_if_large):
    hot_keys = HotKeys(
        spark.range(1000).withColumn("constant", F.lit(1)), ["id"], ["constant"]
    )
    assert hot_keys.pieces(["id"]) is None and hot_keys.pieces(["constant"]) is not None


def test_join_keys_of_different_types_still_match(spark, as_if_large):
    df = create_df(spark, "id int", [(1,)] * 50)
    lookup_df = spark.range(3)
    assert skew_join(df, lookup_df, ["id"]).count() == 50


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), ["id"], "full")
