import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hubweave.llm import language_id
from hubweave.llm.corpus import read_table
from hubweave.llm.language_id import (
    document_languages,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    is_in_fold,
    generate_random_text,
)
from tests.support import bag, get_sample_data_dir, values

ALPHABETS = {"el": "αβγδεζ", "first": "abcdefgh", "second": "efghijkl"}


def generate_documents(rng, docs_per_language, num_words):
    languages = enumerate(list(ALPHABETS) * docs_per_language)
    return [
        (doc_id, generate_random_text(rng, num_words, ALPHABETS[lang]), lang)
        for doc_id, lang in languages
    ]


def has_letter(text):
    return any(character.isalpha() for character in text or "")


def test_counts_character_ngrams_within_word_boundaries():
    samples = ["Abba, ab!", "", "12", "é"]
    row_indices, _, counts = language_id._sparse_ngram_counts(pa.array(samples))
    for row_index, words in enumerate([[" abba ", " ab "], [], [], [" é "]]):
        ngrams = Counter(
            word[i : i + n]
            for word in words
            for n in range(1, 5)
            for i in range(len(word) - n + 1)
        )
        del ngrams[" "]
        assert sorted(counts[row_indices == row_index]) == sorted(ngrams.values())


def test_classifies_unseen_texts_and_edge_cases(spark, as_if_huge):
    rng = random.Random(1)
    model = train_language_model(
        documents(spark, [*generate_documents(rng, 20, 50), (1, "1", "digits")])
    )
    assert model.languages == list(ALPHABETS)
    assert np.exp(model.log_probabilities.value).sum(axis=1) == pytest.approx(
        1, abs=1e-3
    )

    mostly_greek_row = (
        99,
        f"{generate_random_text(rng, 5_000, 'abcdefgh')} {generate_random_text(rng, 50_000, 'αβγδεζ')}",
        "el",
    )
    rows = [*generate_documents(rng, 10, 5), mostly_greek_row]
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    predictions = identify_languages(docs_df, model).collect()
    assert len(predictions) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {(r.doc_id, r.lang_pred) for r in predictions} >= {
        (i, lang) for i, _, lang in rows
    }
    undetermined = Counter(row.doc_id for row in predictions if row.lang_pred == "und")
    assert undetermined == Counter(
        doc_id for doc_id, text in EDGE_CASE_ROWS if not has_letter(text)
    )

    filtered_df = filter_by_language_score(docs_df, model, min_score=0)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "text") == Counter(
        row[1] for row in rows + EDGE_CASE_ROWS if has_letter(row[1])
    )


def test_rejects_document_with_evenly_mixed_languages(spark):
    rng = random.Random(2)
    alphabets = {"x": "abcdef", "y": "ghijkl", "z": "mnopqr"}
    rows = [
        (i, generate_random_text(rng, 3000, alphabets[lang]), lang)
        for i, lang in enumerate(alphabets)
    ]
    docs_df = documents(spark, [*rows, (3, " ".join(text for _, text, _ in rows))])
    assert values(
        filter_by_language_score(docs_df, train_language_model(docs_df)), "doc_id"
    ) == Counter([0, 1, 2])


def test_breaks_ties_alphabetically_and_excludes_held_out_rows_from_training(
    spark, corpus
):
    train_ids = [doc_id for doc_id in range(20) if not is_in_fold(doc_id, 1, 3)]
    held_out_id = next(doc_id for doc_id in range(20) if is_in_fold(doc_id, 1, 3))
    rows = [
        (train_ids[0], "same", "y"),
        (train_ids[1], "same", "x"),
        (train_ids[2], "same"),
        (held_out_id, "same", "a"),
    ]
    result_df = document_languages(spark, corpus(documents=rows))
    assert bag(result_df) == Counter(
        (row[0], row[0] == held_out_id, "x", 0.5) for row in rows
    )


def test_held_out_accuracy(spark):
    data_dir = get_sample_data_dir("sf0.01")
    predictions_df = document_languages(spark, data_dir).filter("held_out")
    confusion_matrix = bag(
        predictions_df.join(read_table(spark, data_dir, "documents"), "doc_id"),
        "lang",
        "lang_pred",
    )
    num_correct = sum(
        count
        for (lang, predicted), count in confusion_matrix.items()
        if lang == predicted
    )
    assert num_correct >= 0.98 * confusion_matrix.total()
