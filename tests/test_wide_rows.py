"""Test that joins avoid shuffling rows they would discard or leave unchanged."""

from collections import Counter

import pytest

from hubweave.operators import bloom
from hubweave.operators.merge import Merge
from tests.support import bag, create_df, count_shuffled_values


@pytest.mark.parametrize("words", [1, bloom.MAX_BROADCAST_WORDS])
def test_bloom_filter_split_preserves_all_rows_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_WORDS", words)
    rows = [(a, b) for a in (None, *range(100)) for b in (None, "x", "x")]
    input_dfs = (
        create_df(spark, "a int, b string", data) for data in (rows, rows[:30])
    )
    candidates, unmatched = map(bag, bloom.split_by_bloom_filter(*input_dfs))
    assert candidates + unmatched == Counter(rows) and candidates >= Counter(rows[:30])


def test_bloom_filter_excludes_no_rows_when_key_types_differ(spark):
    candidate_df, unmatched_df = bloom.split_by_bloom_filter(
        spark.range(3), create_df(spark, "id int", [(1,)])
    )
    assert (candidate_df.count(), unmatched_df.count()) == (3, 0)


def build_merge_with_large_target(spark, keys):
    target_df = create_df(
        spark, "k int, v string, loaded int", [(k, "old", 1) for k in range(1000)]
    )
    source_df = create_df(
        spark, "k int, v string, changed int", [(k, "new", 2) for k in keys]
    )
    return Merge(target_df, source_df, ["k"], ["v"], "changed", "loaded")


def test_merge_avoids_shuffling_unmatched_target_rows(spark, as_if_large):
    merged_df, shuffle_counts = count_shuffled_values(
        spark, build_merge_with_large_target(spark, range(50)).applied
    )
    assert bag(merged_df, "v", "action") == {
        ("new", "update"): 50,
        ("old", "keep"): 950,
    }
    assert 0 < shuffle_counts["loaded"] < 100


def test_merge_inserts_avoid_shuffling_value_columns_of_existing_keys(
    spark, as_if_large
):
    merge = build_merge_with_large_target(spark, [*range(1001), 1000, None])
    inserts_df, shuffle_counts = count_shuffled_values(spark, merge.inserts)
    assert bag(inserts_df) == {(1000, "new"): 2, (None, "new"): 1}
    assert 0 < shuffle_counts["v"] < 50
