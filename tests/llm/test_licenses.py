import random
import re
from collections import Counter

import pytest

from hubweave.llm.license_texts import KNOWN_LICENSES, NOTICES, Template
from hubweave.llm.licenses import find_licenses, license_scan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    generate_random_text,
)
from tests.support import bag

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_phrase_search(doc_id, text):
    words = tokenize_words(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, ",".join(labels)


def test_base_license_names_match_reference_search(spark, corpus, as_if_huge):
    rng = random.Random(1)
    fragments = [
        *" ".join(PHRASES).split(),
        "GNU General Public",
        "MİT",
        "licenseé",
        "x1",
    ]
    rows = [
        (i, "".join(rng.choice(fragments) + rng.choice(" \n-_@[`{") for _ in range(i)))
        for i in range(80)
    ]
    rows += [
        rows[-1],
        (None, "CC-BY"),
        (100, "so MIT License " * 20_000),
        *EDGE_CASE_ROWS,
    ]
    results = license_scan(spark, corpus(documents=rows)).collect()
    assert Counter(row[:6] for row in results) == Counter(
        reference_phrase_search(*row) for row in rows
    )
    assert all(
        row.labels == row.base_labels and row.score == bool(row.labels)
        for row in results
    )


def test_identifies_notices_despite_insertions_and_deletions(spark):
    rng, rows, expected = random.Random(2), [], []
    for doc_id, notice in enumerate(NOTICES):
        words = tokenize_words(notice.text)
        edited_words = [*words[:3], "added", *words[3:-4], *words[-3:]]
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_random_text(rng, 7),
                        *edited_words,
                        generate_random_text(rng, 5),
                    ]
                ).title(),
            )
        )
        expected.append((doc_id, 7, len(words), notice.label, 1 - 2 / len(words)))
        reversed_chunks = [
            words[i * len(words) // 3 : (i + 1) * len(words) // 3] for i in (2, 1, 0)
        ]
        rows.append(
            (
                100 + doc_id,
                " ".join(word for chunk in reversed_chunks for word in chunk),
            )
        )

    spans_df = find_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "inline(spans)"
    )
    notices_df = spans_df.filter(f"template >= {KNOWN_LICENSES.index(NOTICES[0])}")
    assert bag(notices_df.drop("template")) == Counter(expected)


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="a word each"):
        find_licenses(documents(spark, []), [Template("none", "...")])
