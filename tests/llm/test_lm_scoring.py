import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hubweave.llm import subword_lattice
from hubweave.llm.corpus import in_fold
from hubweave.llm.lm_scoring import document_likelihoods, score_texts
from hubweave.llm.subword_lattice import END, Lattice, make_vocabulary, read_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    is_in_fold,
    generate_random_text,
    split_words,
)
from tests.support import get_sample_data_dir

PIECES = {
    " ": -2.0,
    " a": -2.5,
    " ab": -3.0,
    "a": -1.5,
    "b": -2.0,
    "ab": -2.2,
    "bab": -4,
    "é": -5,
}
VOCABULARY = make_vocabulary(PIECES)


def get_piece_index(piece):
    node = 0
    for byte in piece:
        if 256 * node + byte not in VOCABULARY.branches:
            return -1
        node = VOCABULARY.branches.get_loc(256 * node + byte) + 1
    return VOCABULARY.piece_at[node]


def enumerate_segmentations(data):
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if (piece := get_piece_index(data[:end])) >= 0:
            yield from ([piece, *rest] for rest in enumerate_segmentations(data[end:]))


def get_weighted_segmentations(token):
    segmentations = enumerate_segmentations(f" {token}".encode())
    return [
        (pieces, math.exp(VOCABULARY.scores[pieces].sum())) for pieces in segmentations
    ]


def probability(token):
    return sum(weight for _, weight in get_weighted_segmentations(token))


def test_vocabulary_normalises_scores_by_constant_offset():
    scores = VOCABULARY.scores[[get_piece_index(piece.encode()) for piece in PIECES]]
    assert np.ptp(scores - list(PIECES.values())) == pytest.approx(0)
    assert np.exp(VOCABULARY.scores).sum() == pytest.approx(1)


def test_forward_backward_matches_brute_force_enumeration():
    tokens = ["abab", "a", END, "bababé", "x𝒜ab"]
    frequencies = np.array([3, 1, 2, 5, 1])
    lattice = Lattice(pa.array(tokens), VOCABULARY)
    expected = [math.log(probability(token)) for token in tokens]
    assert lattice.log_likelihoods(VOCABULARY.scores) == pytest.approx(expected)

    expected_counts = np.zeros(len(VOCABULARY.scores))
    for token, frequency in zip(tokens, frequencies, strict=True):
        for pieces, weight in get_weighted_segmentations(token):
            np.add.at(expected_counts, pieces, frequency * weight / probability(token))
    assert lattice.expected_counts(VOCABULARY.scores, frequencies) == pytest.approx(
        expected_counts
    )


def test_long_word_does_not_underflow():
    space_score, letter_score = (
        VOCABULARY.scores[get_piece_index(piece)] for piece in (b" ", b"b")
    )
    lattice = Lattice(pa.array(["b" * 50_000]), VOCABULARY)
    assert lattice.log_likelihoods(VOCABULARY.scores) == pytest.approx(
        [space_score + 50_000 * letter_score]
    )


def test_step_count_equals_longest_segment_for_text_without_spaces():
    lattice = Lattice(pa.array(["ababé" * 100_000]), VOCABULARY)
    repeat_probability = sum(
        math.exp(VOCABULARY.scores[pieces].sum())
        for pieces in enumerate_segmentations("ababé".encode())
    )
    expected = math.log(probability("ababé")) + 99_999 * math.log(repeat_probability)
    assert lattice.log_likelihoods(VOCABULARY.scores) == pytest.approx([expected])
    assert len(list(lattice._walk(lattice._starts, 1))) == len(" abab")


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 2_000], ids=["all joined", "some broadcast"]
)
def test_scores_match_reference_implementation(spark, as_if_huge, broadcast_bytes):
    rng = random.Random(1)
    rows = [
        (i, generate_random_text(rng, i, "abA")) for i in range(40)
    ] + EDGE_CASE_ROWS
    tokens_by_doc = [[*split_words(text), END] for _, text in rows]
    held_out_mask = [is_in_fold(doc_id, 0, 10) for doc_id, _ in rows]
    counts = Counter(
        t
        for tokens, is_held_out in zip(tokens_by_doc, held_out_mask, strict=True)
        if not is_held_out
        for t in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (
            round(
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in tokens
                ),
                6,
            ),
        )
        + (round(sum(math.log10(probability(token)) for token in tokens), 6),)
        for (doc_id, _), is_held_out, tokens in zip(
            rows, held_out_mask, tokens_by_doc, strict=True
        )
    ]
    scored_df = score_texts(
        documents(spark, rows), VOCABULARY, in_fold(0, 10), broadcast_bytes
    )
    actual = [
        (*row[:5], round(row.base_score, 6), round(row.vocabulary_score, 6))
        for row in scored_df.collect()
    ]
    assert any(held_out_mask) and Counter(actual) == Counter(expected)


def test_adaptation_improves_held_out_likelihood(spark):
    held_out_rows = (
        document_likelihoods(spark, get_sample_data_dir("sf0.001"))
        .filter("held_out")
        .collect()
    )
    assert len(held_out_rows) > 10
    assert all(row.vocabulary_score < row.score < 0 for row in held_out_rows)


def test_probabilities_decrease_with_merge_rank(monkeypatch):
    monkeypatch.setattr(subword_lattice, "make_vocabulary", dict)
    scores = read_vocabulary()
    assert np.exp(list(scores.values())).sum() == pytest.approx(1)
    assert scores[" the"] > scores[" water"] > scores[" Harbor"]
