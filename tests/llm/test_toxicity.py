"""Tests for toxicity scoring. All insults and obfuscated variants here are synthetic test data."""

import random
import string
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from hubweave.llm import batches, deobfuscation
from hubweave.llm.corpus import read_table
from hubweave.llm.deobfuscation import ORDER, SYMBOLS, deobfuscate, restore_texts
from hubweave.llm.toxicity import (
    document_toxicity,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, is_in_fold
from tests.support import bag, create_df, get_sample_data_dir

NON_TOXIC_WORDS = (
    "you are a good neighbour with little to tell about rivers été or apples".split()
)
INSULTS = ["idiot", "loser", "stupid"]


def examples(num_docs):
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(num_docs):
        words = rng.choices(NON_TOXIC_WORDS, k=20) + rng.choices(
            INSULTS, k=doc_id % 5 == 0
        )
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append((doc_id, None, int(doc_id % 5 == 0)))
    return rows, labels


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = examples(1000)
    labels += [
        labels[0],
        (None, None, 1),
        (1, None, None),
        (9001, None, 0),
        (12345, None, 1),
    ]
    labels = create_df(spark, "doc_id bigint, score int, toxic int", labels)
    return train_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS), labels, max_examples=800
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("1d10t", "idiot"),
        ("$TUP!D  l0$3r.", "stupid loser."),
        ("you are a l o s e r, neighbour", "you are a loser, neighbour"),
        ("s.t.u.p.i.d i-d-1-o-t", "stupid idiot"),
        ("you are a stu pid 1d iot", "you are a stupid idiot"),
        ("loooooser stuuuuup1111d", "loser stupid"),
        ("goooood littttle ÉTÉÉÉ", "good little été"),
        ("good apples, 2024 or 1 0 5!", "good apples, 2024 or 1 0 5!"),
        ("", ""),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, written, meant):
    assert (
        restore_texts(pa.array(["a", written, "a"]), model.characters.value)[1].as_py()
        == meant
    )


def test_viterbi_finds_minimum_cost_path():
    rng = np.random.default_rng(1)
    ngram_costs = rng.random(SYMBOLS**ORDER, np.float32) * 6
    words = pa.array(
        ["a" + "".join(rng.choice(list("ab1$."), length)) for length in [5, 2, 6] * 20]
    )
    code_points, lengths = batches.to_code_points(words)
    word_indices, offsets = batches.expand_runs(lengths)
    positions, candidates, costs = deobfuscation._build_lattice(
        code_points, word_indices, offsets
    )
    lengths = lengths[np.unique(word_indices[positions])]
    decoded = deobfuscation._viterbi(candidates, costs, lengths, ngram_costs)

    def compute_path_cost(path):
        state, total = 0, sum(cost for _, cost in path)
        for symbol in deobfuscation._to_symbols(
            np.array([code for code, _ in path if code >= 0] + [ord(" ")])
        ):
            ngram = state * SYMBOLS + symbol
            state = ngram % SYMBOLS ** (ORDER - 1) * (symbol > 0)
            total = total + ngram_costs[ngram]
        return total

    for span in np.split(np.arange(len(positions)), np.cumsum(lengths)[:-1]):
        lattice = [
            {
                code: cost
                for code, cost in zip(candidates[i], costs[i], strict=True)
                if cost < 99
            }
            for i in span
        ]
        viterbi_path = [
            (code, step_costs[code])
            for code, step_costs in zip(decoded[span], lattice, strict=True)
        ]
        min_cost = min(
            map(
                compute_path_cost,
                product(*(step_costs.items() for step_costs in lattice)),
            )
        )
        assert compute_path_cost(viterbi_path) == pytest.approx(min_cost, rel=1e-5)


def test_scores_obfuscated_insults_high_and_edge_cases_low(spark, model):
    toxic_rows = [
        (1, "you 1d10t"),
        (2, "L O S E R"),
        (3, "good apples " * 100_000 + "$tuuuupid"),
    ]
    non_toxic_rows = [(4, "good n3ighb0ur"), (5, "x1" * 50_000), *EDGE_CASE_ROWS]
    docs_df = documents(spark, toxic_rows + non_toxic_rows)
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == len(toxic_rows + non_toxic_rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.score >= 0.7} == {1, 2, 3}
    restored_texts = dict(deobfuscate(docs_df, model.characters).collect())
    assert (restored_texts[1], restored_texts[9001]) == ("you idiot", "")


def test_learns_every_insult_in_large_vocabulary(spark):
    rng = random.Random(2)
    insults = ["".join(rng.sample(string.ascii_lowercase, 9)) for _ in range(1000)]
    suffixes = insults * 6 + [""] * 12_000
    rows = [
        (i, " ".join([*rng.choices(NON_TOXIC_WORDS, k=12), suffix]))
        for i, suffix in enumerate(suffixes)
    ]
    labels = [(i, int(bool(suffix))) for i, suffix in enumerate(suffixes)]
    model = train_toxicity_model(
        documents(spark, rows), create_df(spark, "doc_id bigint, toxic int", labels)
    )
    scored_rows = score_toxicity(
        documents(spark, list(enumerate(insults))), model
    ).collect()
    assert sum(bool(row.cues) for row in scored_rows) == len(insults)


def test_held_out_labels_do_not_affect_scores(spark, corpus):
    rows, labels = examples(200)
    flipped_labels = [(i, None, toxic ^ is_in_fold(i, 1, 3)) for i, _, toxic in labels]
    results = [
        document_toxicity(spark, corpus(documents=rows, labels=v))
        for v in (labels, flipped_labels)
    ]
    assert flipped_labels != labels and bag(results[0]) == bag(results[1])


def test_held_out_accuracy(spark):
    data_dir = get_sample_data_dir("sf0.01")
    scored_df = document_toxicity(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    confusion_matrix = bag(labelled_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] >= 0.7 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
