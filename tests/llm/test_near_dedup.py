import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from hubweave.llm import near_dedup
from hubweave.llm.minhash import MinHash, as_matrix
from hubweave.llm.near_dedup import drop_near_duplicates, near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    min_non_null,
    generate_random_text,
    split_words,
)
from tests.support import bag, values


def shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def compare_all_pairs(rows):
    shingle_sets = [shingles(text, 2) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 80 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    min_ids = [
        min_non_null(rows[member][0] for member in cluster) for cluster in clusters
    ]
    assignments = zip(rows, shingle_sets, min_ids, strict=True)
    return Counter(
        (doc_id, len(s), min_id, doc_id == min_id)
        for (doc_id, _), s, min_id in assignments
    )


def generate_near_duplicates(rng):
    """Generate chains of lightly edited copies, so many pairs fall near the similarity threshold."""
    texts = []
    for num_variants in (2, 5, 120):
        variants = [generate_random_text(rng, 60).split()]
        while len(variants) < num_variants:
            words = list(rng.choice(variants))
            for position in rng.sample(range(60), rng.randrange(6)):
                words[position] = generate_random_text(rng, 1)
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    boundary_cases = [
        "a b c d e f",
        "A b c d e",
        "a b c d",
        "alone",
        "ALONE\n",
        "Älone",
        "älone",
    ]
    return [*enumerate(texts + boundary_cases), (None, texts[0]), *EDGE_CASE_ROWS]


def test_clusters_match_all_pairs_comparison(spark, corpus):
    rows = generate_near_duplicates(random.Random(1))
    long_text = generate_random_text(random.Random(2), 100_000)
    rows += [(500, long_text), (501, f"{long_text} and more")]
    assert bag(near_duplicates(spark, corpus(documents=rows))) == compare_all_pairs(
        rows
    )


def test_second_pass_alone_finds_all_duplicates_with_small_tiles(
    spark, corpus, as_if_huge, monkeypatch
):
    first_pass = near_dedup._likeliest_pairs
    monkeypatch.setattr(
        near_dedup, "_likeliest_pairs", lambda *args: first_pass(*args).limit(0)
    )
    monkeypatch.setattr(near_dedup, "TILE_NODES", 16)
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", 1000)
    rows = generate_near_duplicates(random.Random(3))
    assert bag(near_duplicates(spark, corpus(documents=rows))) == compare_all_pairs(
        rows
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_random_text(random.Random(4), 200)
    docs_df = documents(
        spark, [(None, text), (2, f"{text} more"), (1, text.upper()), *EDGE_CASE_ROWS]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == Counter(
        [1, *(doc_id for doc_id, _ in set(EDGE_CASE_ROWS))]
    )


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("size", [10, 1000])
def test_jaccard_estimates_correct_for_hash_collisions(bits, size):
    minhash = MinHash(shingle_words=1, minima=4096, bits=bits)
    words = [f"w{i}" for i in range(2 * size)]
    texts = [
        " ".join(words[start : start + size])
        for start in (0, size // 10, size // 2, size)
    ]
    signatures = as_matrix(minhash.sketch(pa.array(texts))["signature"])
    assert signatures.shape == (4, 4096 * bits // 64)
    estimates = minhash.estimate(signatures[[0] * 4], signatures)
    assert estimates == pytest.approx([1, 9 / 11, 1 / 3, 0], abs=0.05)


def test_default_bands_have_low_false_negative_rate_at_threshold():
    minhash = MinHash()
    assert (1 - 0.8**minhash.band_rows) ** minhash.bands < 1e-6
    with pytest.raises(ValueError, match="more minima"):
        MinHash(bands=100)
