import random
import string
from collections import Counter

import pytest

from hubweave.identity import sql
from hubweave.identity.matching import similar_company_names
from hubweave.operators import blocking
from hubweave.operators.similarity import find_candidate_texts, find_similar_texts
from tests.support import (
    bag,
    edit_distance,
    create_df,
    run_sql,
    get_sample_data_dir,
    count_shuffled_values,
)

LETTERS = "abcé𝒜"


def add_typos(text, num_typos, rng):
    """Return `text` with up to `num_typos` random insertions, deletions or substitutions."""
    for _ in range(num_typos):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("crowd", [0, 1, blocking.CROWD], ids=["all", "some", "no"])
def test_finds_all_pairs_within_two_edits_regardless_of_block_size_threshold(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(blocking, "CROWD", crowd)
    rng = random.Random(11)
    left = [
        (
            f"block{i % 12}",
            "".join(rng.choices(LETTERS, k=rng.choice([1, 4, 6, 7, 13, 40]))),
        )
        for i in range(240)
    ]
    right = [
        (block, add_typos(text, i % 4, rng)) for i, (block, text) in enumerate(left * 3)
    ]
    expected = {
        (left_block, left_text, right_text, distance)
        for left_block, left_text in left
        for right_block, right_text in right
        if left_block == right_block
        and (distance := edit_distance(left_text, right_text)) <= 2
    }

    null_rows = [(None, "abcabc"), ("block0", None)]
    input_dfs = (
        create_df(spark, "block string, text string", rows + null_rows)
        for rows in (left, right)
    )
    assert bag(find_similar_texts(*input_dfs, "block", "text")) == Counter(expected)


def test_long_common_prefixes_and_suffixes_yield_few_candidates_per_name(spark):
    rng = random.Random(3)
    templates = ["{}internationalholdingsltd", "thefirstnationalbankof{}"]
    names = [
        (
            "one zip",
            templates[i % 2].format("".join(rng.choices(string.ascii_lowercase, k=8))),
        )
        for i in range(20_000)
    ]
    near_duplicates = [(block, add_typos(name, 2, rng)) for block, name in names[:100]]
    splits = names[:10_000], names[10_000:] + near_duplicates
    input_dfs = [create_df(spark, "zip string, name string", rows) for rows in splits]
    candidates = bag(find_candidate_texts(*input_dfs, "zip", "name"))
    assert all(
        (*names[i], edited) in candidates
        for i, (_, edited) in enumerate(near_duplicates)
    )
    assert candidates.total() < 2 * len(names)


@pytest.mark.parametrize(("size", "copies"), [(200, 4), (1500, 15)])
def test_large_zip_block_shuffles_few_copies_of_each_name(spark, size, copies):
    rng = random.Random(5)
    names = ["".join(rng.choices(string.ascii_lowercase, k=18)) for _ in range(size)]
    edited_names = [add_typos(name, 2, rng) for name in names]
    input_dfs = [
        create_df(
            spark, "zip string, name string", [("one zip", name) for name in side]
        )
        for side in (names, edited_names)
    ]
    pairs_df, shuffle_counts = count_shuffled_values(
        spark, lambda: find_similar_texts(*input_dfs, "zip", "name")
    )
    assert bag(pairs_df, "left_text", "right_text") == Counter(
        zip(names, edited_names, strict=True)
    )
    assert 0 < shuffle_counts["item"] < copies * 2 * size


def test_similar_company_names_matches_brute_force_comparison(spark):
    data_dir = get_sample_data_dir("sf0.01")
    expected = {}
    for *pair, left_name, right_name in run_sql(data_dir, sql.COMPANY_LABEL_PAIRS)[1]:
        distance = edit_distance(left_name, right_name)
        if distance <= expected.get(tuple(pair), 2):
            expected[tuple(pair)] = distance

    assert set(expected.values()) > {0}
    actual = bag(similar_company_names(spark, data_dir))
    assert actual == Counter((*pair, distance) for pair, distance in expected.items())
