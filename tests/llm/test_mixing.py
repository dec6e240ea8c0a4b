import random
from collections import Counter

import pytest

from hubweave.llm.mixing import MixConfig, mix_sources, plan_mix, source_mix
from tests.llm.corpora import EDGE_CASE_ROWS, documents, split_words
from tests.support import bag, session_settings, values


def make_source_documents(source, word_counts, first_id):
    return [
        (first_id + i, "w " * num_words, None, source)
        for i, num_words in enumerate(word_counts)
    ]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, corpus):
    # Of the 1.5 * 2000 word budget, "B" is capped at 200 and "a" at 600. The other 2200 is split 1:5.
    rows = [
        *make_source_documents("B", [10] * 10, 0),
        *make_source_documents("a", [20] * 15, 100),
        *make_source_documents("é", [25] * 24, 200),
        *make_source_documents(None, [50] * 20 + [0], 300),
    ]
    plan = source_mix(spark, corpus(documents=rows)).collect()
    targets = {(row.source, row.source_size): row.target for row in plan}
    assert targets == pytest.approx(
        {
            ("B", 100): 200,
            ("a", 300): 600,
            ("é", 600): 2200 / 6,
            (None, 1000): 2200 * 5 / 6,
        }
    )
    for (source, _), target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) < max(
            row.size for row in source_rows
        )
    assert len(plan) == len(rows) and all(row.taken <= 2 * row.size for row in plan)


def test_sample_approximates_target_and_is_independent_of_partitioning(
    spark, as_if_huge
):
    rng = random.Random(1)
    word_counts = [int(rng.lognormvariate(3, 1)) for _ in range(2000)]
    rows = [
        *make_source_documents("hot", word_counts, 0),
        *make_source_documents("long", [100_000], 5000),
        *EDGE_CASE_ROWS,
    ]
    config = MixConfig({"hot": 1000, None: 1}, share=0.5)
    plan = plan_mix(documents(spark, rows), config).collect()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert bag(plan_mix(documents(spark, rows[::-1]), config)) == Counter(
            map(tuple, plan)
        )

    assert Counter(row.size for row in plan) == Counter(
        len(split_words(row[1])) for row in rows
    )
    hot_rows = [row for row in plan if row.source == "hot"]
    assert abs(
        sum(row.size * row.copies for row in hot_rows) - hot_rows[0].target
    ) < max(word_counts)
    assert {row.copies for row in hot_rows if row.size} == {1, 2}
    assert not any(row.copies for row in plan if row.source == "long" or not row.size)


def test_upsamples_rows_as_planned_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    mixed_df = mix_sources(docs_df, MixConfig(share=2))
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    assert bag(mixed_df, "doc_id", "text") == Counter(
        2 * [r for r in EDGE_CASE_ROWS if split_words(r[1])]
    )
    assert values(mixed_df.filter("doc_id = 9004"), "epoch") == Counter([1, 2])
