"""Tests that processing long texts in chunks bounds memory usage without changing results."""

import random
import tracemalloc
from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from hubweave.llm import batches, deobfuscation, language_id, toxicity
from hubweave.llm.minhash import MinHash
from hubweave.llm.question_templates import NAME, NUMBER, UNIT, WORD, tokenise
from tests.llm.corpora import generate_random_text

FRAGMENTS = [
    "a",
    "Bé",
    "𝒜",
    "ß",
    "1",
    "2.5",
    "km",
    "$",
    "ooo",
    ".",
    " ",
    " ",
    " a b c ",
    "\n\x0b",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
)
SIZES = st.integers(1, 20)

CHARACTER_MODEL = np.random.default_rng(1).random(
    deobfuscation.SYMBOLS**deobfuscation.ORDER, np.float32
)
LANGUAGE_MODEL = language_id.LanguageModel(
    ["x", "y"],
    np.zeros(2),
    SimpleNamespace(
        value=np.random.default_rng(2).integers(-20, 0, (2, language_id.BUCKETS))
    ),
)

KERNELS = {
    "language": lambda texts: language_id._log_joint(LANGUAGE_MODEL, texts),
    "shingles": lambda texts: MinHash(shingle_words=3)._shingle_hashes(texts),
    "templates": lambda texts: vars(tokenise(texts)).values(),
    "restored": lambda texts: [deobfuscation.restore_texts(texts, CHARACTER_MODEL)],
    "cues": lambda texts: toxicity._extract_distinct_words(texts),
}


@given(TEXTS, SIZES)
def test_chunks_concatenate_to_original_texts(texts, size):
    chunks_by_row = [[] for _ in texts]
    for first_row, batch in batches.iter_text_chunks(
        pa.array(["before", *texts])[1:], size
    ):
        for row_index, chunk in enumerate(batch.to_pylist(), first_row):
            chunks_by_row[row_index].append(chunk)
    assert ["".join(chunks) for chunks in chunks_by_row] == texts
    assert [" ".join(chunks).split() for chunks in chunks_by_row] == [
        text.split() for text in texts
    ]


@pytest.mark.parametrize("kernel", KERNELS)
@settings(max_examples=60, deadline=None)
@given(texts=TEXTS, size=SIZES)
@example(texts=["...ab", "c d e f"], size=4)
def test_results_are_independent_of_chunk_size(kernel, texts, size):
    expected = [output.tolist() for output in KERNELS[kernel](pa.array(texts))]
    with (
        patch.object(batches, "EXCERPT_BYTES", size),
        patch.object(deobfuscation, "_DECODED_BYTES", size),
    ):
        assert [
            output.tolist() for output in KERNELS[kernel](pa.array(texts))
        ] == expected


@pytest.mark.parametrize("kernel", KERNELS)
def test_peak_memory_is_bounded_for_long_text(kernel):
    text = f"{generate_random_text(random.Random(1), 1000)} " * 1200
    texts = pa.array([text])
    tracemalloc.start()
    try:
        KERNELS[kernel](texts)
        assert tracemalloc.get_traced_memory()[1] < 12 * len(text)
    finally:
        tracemalloc.stop()


def test_tags_symbol_as_unit_only_after_number_in_same_text():
    tokens = tokenise(pa.array(["m of 3", "km Mi 4 Mi 5"]))
    assert tokens.kinds.tolist() == [
        WORD,
        WORD,
        NUMBER,
        WORD,
        NAME,
        NUMBER,
        UNIT,
        NUMBER,
    ]
