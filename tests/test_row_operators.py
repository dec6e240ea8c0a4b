"""Test the row numbering, merge, take-until and comparison operators."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hubweave.operators.checks import check_not_empty, profile_text
from hubweave.operators.merge import Merge, MergeConflictError
from hubweave.operators.numbering import number_rows
from hubweave.operators.rows import compare_multisets, smallest_per_key, take_until
from hubweave.sources.files import create_scratch_folder
from tests.support import bag, create_df


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(
    spark, as_if_large, partitions
):
    names = [f"n{i % 150}" for i in range(200)] + ["copy"] * 100 + ["Z", "é", "￿", "𝒜"]
    random.Random(partitions).shuffle(names)
    df = create_df(spark, "name string", [(name,) for name in names]).repartition(
        partitions
    )
    with create_scratch_folder(spark, "test") as scratch:
        numbered_df, metrics = number_rows(df, ["name"], "n", scratch)
        assert bag(numbered_df) == Counter(enumerate(sorted(names), start=1))
    assert metrics == {"rows": len(names)}


def test_number_rows_handles_empty_input(spark):
    with create_scratch_folder(spark, "test") as scratch:
        numbered_df, metrics = number_rows(
            create_df(spark, "name string", []), ["name"], "n", scratch
        )
        assert (numbered_df.columns, numbered_df.count(), metrics["rows"]) == (
            ["n", "name"],
            0,
            0,
        )


@pytest.fixture
def merge(spark):
    target_rows = [
        (1, "once", "old", 10),
        (2, "twice", "old", 10),
        (3, "twice", "old", 25),
        (4, "stale", "old", 10),
        (5, "undated", "old", None),
        (6, None, "old", 10),
    ]
    source_rows = [
        ("once", None, 20),
        ("once", "too early", 10),
        ("twice", "first", 20),
        ("twice", "second", 30),
        ("stale", "no time", None),
        ("undated", "new", 20),
        ("fresh", "b", 1),
        ("fresh", "a", None),
        (None, "keyless", 20),
    ]
    return Merge(
        create_df(spark, "id int, k string, v string, loaded int", target_rows),
        create_df(spark, "k string, v string, changed int", source_rows),
        keys=["k"],
        values=["v"],
        changed_at="changed",
        loaded_at="loaded",
    )


def test_merge_compares_changes_to_each_target_row_load_time(merge):
    assert sorted(bag(merge.applied(), "id", "v", "action").elements()) == [
        (1, None, "update"),
        (2, "old", "conflict"),
        (3, "second", "update"),
        (4, "old", "keep"),
        (5, "old", "keep"),
        (6, "old", "keep"),
    ]
    conflicts_df = merge.conflicting_sources(merge.applied())
    assert bag(conflicts_df) == Counter(
        [("twice", "first", 20), ("twice", "second", 30)]
    )


def test_merge_inserts_all_unmatched_rows_unless_deduplicated_or_filtered(merge):
    assert bag(merge.inserts()) == Counter(
        [("fresh", "a"), ("fresh", "b"), (None, "keyless")]
    )
    dedup_merge = replace(merge, insert_once=True, insert_if=F.isnotnull("k"))
    assert bag(dedup_merge.inserts()) == Counter([("fresh", "a")])


def test_merge_conflicts_raise_unless_latest_wins(merge):
    with pytest.raises(MergeConflictError):
        merge.refuse_conflicts()
    resolved_merge = replace(merge, latest_wins=True)
    resolved_merge.refuse_conflicts()
    assert bag(resolved_merge.applied().filter("id = 2"), "v", "changed") == Counter(
        [("second", 30)]
    )


@pytest.mark.parametrize(
    ("prices", "expected"),
    [
        ([5, None, 0, 7, 0], [(0, 5, False), (1, None, False), (2, 0, True)]),
        ([0, 5], [(0, 0, True)]),
        ([5, None], [(0, 5, False), (1, None, False)]),
        ([], []),
    ],
)
def test_take_until_stops_at_first_match(spark, prices, expected):
    df = create_df(spark, "n int, price int", enumerate(prices))
    assert bag(take_until(df, ["n"], F.col("price") == 0, "stops")) == Counter(expected)


def test_take_until_returns_duplicate_stop_row_once(spark):
    df = create_df(
        spark, "n int, price int", [(1, None), (1, None), (1, 0), (1, 0), (1, 3)]
    )
    result_df = take_until(df, ["n", "price"], F.col("price") == 0, "stops")
    assert bag(result_df) == Counter([(1, None, False), (1, None, False), (1, 0, True)])


def test_smallest_per_key_sorts_nulls_first(spark):
    df = create_df(spark, "v string, k int", [("a", 1), (None, 1), ("b", 2), ("B", 2)])
    assert bag(smallest_per_key(df, ["k"])) == Counter([(None, 1), ("B", 2)])


def test_compare_multisets_counts_duplicates_and_distinguishes_empty_from_null(spark):
    left_df = create_df(spark, "v string", [("a",), ("a",), (None,), ("",)])
    right_df = create_df(spark, "v string", [("a",), (None,), (None,)])
    assert bag(compare_multisets(left_df, right_df)) == Counter([(4, 3, 3)])


def test_empty_source_is_reported_with_error_code(spark):
    expected_keys_df = create_df(spark, "k string", [("x",), ("x",), (None,)])
    sources = {
        "full": create_df(spark, "k string", [("x",), ("y",)]),
        "empty": expected_keys_df.limit(0),
    }
    assert bag(check_not_empty(expected_keys_df, sources, "k")) == Counter(
        [("x", "full", 1, True, None), ("x", "empty", 0, False, -20999)]
    )


def test_profile_text_includes_empty_tables(spark):
    texts = [None, "", "  ", " a", "Éa", "Éa"]
    df = create_df(spark, "n int, v string", enumerate(texts))
    assert bag(profile_text({"full": df, "empty": df.limit(0)})) == Counter(
        [("full", "v", 6, 1, 2, 1, 2, 4, 2), ("empty", "v", 0, 0, 0, 0, 0, 0, None)]
    )
