"""Tests for benchmark decontamination. All benchmark questions defined here are synthetic."""

import random
from collections import Counter

import pyarrow as pa

from hubweave.llm import decontamination
from hubweave.llm.corpus import SCHEMAS, read_table
from hubweave.llm.decontamination import (
    benchmark_leaks,
    drop_contaminated,
    find_contamination,
)
from hubweave.llm.question_templates import NAME, NUMBER, UNIT, WORD, tokenise
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_random_text
from tests.support import bag, create_df, get_sample_data_dir

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market while {3} walks only 4 {4} to the river."
    " If {5} meets {6} after {7} stops, who is more tired?"
)
QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 12, "miles", "Mary", "miles", "Tom", "Mary", 12
)
BENCHMARK = [
    (1, QUESTION),
    (1, QUESTION),
    (2, "welche straße führt zum großen fluss"),
    (None, generate_random_text(random.Random(1), 60)),
    (4, "10 20 30 40 50 60 70 80 90 100"),
    (5, "one id"),
    (6, None),
    (7, ""),
]


def test_tokenise_tags_numbers_names_and_units():
    tokens = tokenise(pa.array(["Zoë ran 1,200.5km in TWO Hours", "", "m is NOT"]))
    assert tokens.kinds.tolist() == [
        NAME,
        WORD,
        NUMBER,
        UNIT,
        WORD,
        NUMBER,
        UNIT,
        WORD,
        WORD,
        WORD,
    ]
    assert tokens.bounds.tolist() == [0, 7, 7, 10]


def test_detects_questions_with_consistently_substituted_values(
    spark, corpus, as_if_huge
):
    rng = random.Random(2)
    passage = BENCHMARK[3][1].split()
    expected_leaks = {
        QUESTION: (1, False),
        QUESTION.upper().replace(" ", "\n"): (1, False),
        QUESTION.replace("while", "and then"): (1, False),
        QUESTION_TEMPLATE.format(
            "Ana", "seven", "km", "Li", "km", "Ana", "Li", "seven"
        ): (1, True),
        f"{generate_random_text(rng, 100_000)} {BENCHMARK[2][1].upper()}": (2, False),
        " ".join(passage[20:33]): (None, False),
    }
    clean_texts = [
        QUESTION_TEMPLATE.format("Ana", 3, "km", "Li", "hours", "Omar", "Eve", 9),
        " ".join(passage[20:32]),
        "1 2 3 4 5 6 7 8 9 10",
        "welche straße führt",
        "zum großen fluss",
    ]
    rows = [
        *enumerate([*expected_leaks, *clean_texts]),
        (0, QUESTION),
        (None, QUESTION),
        *EDGE_CASE_ROWS,
    ]
    result_df = benchmark_leaks(spark, corpus(documents=rows, benchmark=BENCHMARK))
    assert bag(
        result_df, "doc_id", "contaminated", "n_items", "item_id", "reparameterised"
    ) == Counter(
        (
            doc_id,
            text in expected_leaks,
            int(text in expected_leaks),
            *expected_leaks.get(text, (None, False)),
        )
        for doc_id, text in rows
    )


def test_detects_embedded_questions_in_languages_without_spaces(spark, corpus):
    math_template = "小明有{}个苹果，他吃掉了{}个之后还剩下多少个苹果？"
    phrase = "次のうち正しいものはどれですか"
    items = [
        (1, "为什么夏天的白天比冬天的白天更长"),
        (2, f"江戸時代の農村における年貢の仕組みについて{phrase}"),
        (3, math_template.format(12, 5)),
        (4, "ประเทศไทยมีกี่ภาค"),
    ]
    rows = [(i, f"今天的问题是{text}请回答") for i, text in items]
    rows += [
        (5, math_template.format(30, 7)),
        (6, f"犬の飼い方として{phrase}"),
        (7, "夏天的白天很热"),
    ]
    data_dir = corpus(documents=rows, benchmark=items)
    contaminated_df = benchmark_leaks(spark, data_dir).filter("contaminated")
    assert bag(
        contaminated_df, "doc_id", "item_id", "coverage", "reparameterised"
    ) == Counter([*((i, i, 1.0, False) for i, _ in items), (5, 3, 1.0, True)])
    clean_df = drop_contaminated(
        documents(spark, rows), read_table(spark, data_dir, "benchmark")
    )
    assert {row.doc_id for row in clean_df.collect()} == {6, 7}


def test_common_phrase_creates_no_candidates_but_counts_towards_coverage(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(3)
    phrase = "which of the following statements is true about the"
    prompt = generate_random_text(rng, 13)
    items = [(i, f"{phrase} {generate_random_text(rng, 21)}") for i in range(200)]
    items += [(i, f"{prompt} {generate_random_text(rng, 13)}") for i in range(200, 220)]
    rows = [(i, f"{phrase} {generate_random_text(rng, 20)}") for i in range(200)]
    rows += [
        (200, items[7][1]),
        (201, " ".join(items[8][1].split()[:15])),
        (202, prompt),
    ]

    match_counts = []
    original_passages = decontamination._passages

    def spy_on_passages(matches, rule):
        match_counts.append(matches.count())
        return original_passages(matches, rule)

    monkeypatch.setattr(decontamination, "_passages", spy_on_passages)
    leaks_df = find_contamination(
        documents(spark, rows), create_df(spark, SCHEMAS["benchmark"], items)
    )
    expected = [
        (200, 7, 1.0),
        (201, 8, 0.5),
        *((202, item_id, 0.5) for item_id in range(200, 220)),
    ]
    assert bag(leaks_df, "key.doc_id", "item_id", "coverage") == Counter(expected)
    # A passage of n tokens has n - 7 sliding windows.
    assert match_counts == [(30 - 7) + (15 - 7) + 20 * (13 - 7)]


def test_drops_only_contaminated_rows(spark):
    docs_df = documents(
        spark, [(9006, QUESTION), (None, f"So: {QUESTION}"), *EDGE_CASE_ROWS]
    )
    clean_df = drop_contaminated(
        docs_df, create_df(spark, SCHEMAS["benchmark"], BENCHMARK)
    )
    assert clean_df.columns == docs_df.columns and bag(
        clean_df, "doc_id", "text"
    ) == Counter(EDGE_CASE_ROWS)


def test_matches_brute_force_search_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    items = [
        row.text.upper() for row in read_table(spark, data_dir, "benchmark").collect()
    ]
    docs = read_table(spark, data_dir, "documents").collect()
    expected = {
        doc.doc_id for doc in docs if any(item in doc.text.upper() for item in items)
    }
    contaminated_rows = (
        benchmark_leaks(spark, data_dir).filter("contaminated").collect()
    )
    assert expected and {row.doc_id for row in contaminated_rows} == expected
