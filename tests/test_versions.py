import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import groupby, zip_longest

from hubweave.operators.versions import (
    diff_states,
    get_state_as_of,
    build_validity_periods,
)
from tests.support import bag, create_df, get_physical_plan


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


def test_state_as_of_returns_latest_row_and_distinguishes_null_from_empty_keys(spark):
    versions = [
        ("a", "old", day(1)),
        ("a", None, day(5)),
        ("a", "greatest", day(5)),
        ("a", "future", day(6)),
        ("b", "undated", None),
        (None, "null key", day(1)),
        ("", "empty key", day(1)),
    ]
    df = create_df(spark, "k string, v string, at timestamp_ntz", versions)
    assert bag(get_state_as_of(df, ["k"], "at", day(5))) == Counter(
        [versions[2], *versions[5:]]
    )


def test_diff_lists_changed_columns_and_ignores_timestamp(spark):
    schema = "k string, x string, y string, at int"
    old_rows = [("same", "1", None, 1), (None, "", "1", 1), ("gone", "1", "1", 1)]
    new_rows = [("same", "1", None, 2), (None, None, "2", 2), ("fresh", "1", "1", 2)]
    diff_df = diff_states(
        create_df(spark, schema, old_rows),
        create_df(spark, schema, new_rows),
        ["k"],
        "at",
    )
    assert bag(diff_df) == Counter(
        [
            (None, "changed", "x,y", 1, 2),
            ("gone", "removed", None, 1, None),
            ("fresh", "added", None, None, 2),
        ]
    )


def periods_by_brute_force(versions):
    states_by_key = defaultdict(lambda: defaultdict(list))
    for key, timestamp, state in versions:
        if key is not None and timestamp is not None:
            states_by_key[key][timestamp].append(state)
    for key, states_by_ts in states_by_key.items():
        timeline = [
            (ts, max(states_by_ts[ts], key=lambda s: s or ""))
            for ts in sorted(states_by_ts)
        ]
        starts = [
            next(group) for _, group in groupby(timeline, key=lambda point: point[1])
        ]
        for (valid_from, state), (valid_to, _) in zip_longest(
            starts, starts[1:], fillvalue=(None, None)
        ):
            yield key, valid_from, valid_to, state


def test_validity_periods_of_hot_keys_are_merged_across_range_partitions(
    spark, as_if_large
):
    rng = random.Random(3)
    versions = [("steady", ts, "x") for ts in range(600)]
    versions += [("slow", ts, "xy"[ts // 170 % 2]) for ts in range(900)]
    versions += [
        ("busy", rng.randrange(500), rng.choice(["x", None])) for _ in range(900)
    ]
    versions += [(f"k{i % 40}", rng.randrange(9), rng.choice("xy")) for i in range(200)]
    versions += [(None, 1, "x"), ("busy", None, "y")]

    df = create_df(spark, "k string, at int, state string", versions)
    periods_df = build_validity_periods(df, ["k"], "at", ["state"])
    assert "rangepartitioning" in get_physical_plan(periods_df)
    assert bag(periods_df) == Counter(periods_by_brute_force(versions))
