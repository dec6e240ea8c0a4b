"""Score documents by likelihood under a subword unigram model, marginalised over segmentations.

Subword pieces never cross word boundaries, so a text's lattice factorises into per-word lattices
whose log-probabilities are summed. The forward algorithm therefore runs once per distinct word in
the corpus. The most frequent words are broadcast, up to a size limit. The remaining words are
joined, and since none of them is frequent, that join has no hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.llm import batches
from hubweave.llm.batches import (
    WIDE_SLICE_BYTES,
    Columns,
    map_batches,
    map_texts,
    as_numpy,
)
from hubweave.llm.corpus import in_fold, read_table, text_or_empty
from hubweave.llm.subword_lattice import END, Lattice, Vocabulary, read_vocabulary
from hubweave.sources.files import create_scratch_folder

WORD_SMOOTHING = 0.1
# Weight of the original vocabulary scores as a prior, in equivalent training pieces.
PRIOR_PIECES = 10_000
BROADCAST_BYTES = 16 * 2**20

_METRICS = ("n_known", "base_score", "score", "vocabulary_score")
_METRIC_BYTES = 40


def score_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Score the full `text` of each row, training on the rows that are not `held_out`.

    Tokens are the ASCII-lowercased words plus one end-of-text token. The result contains `doc_id`,
    `held_out` and the following columns, where all scores are log10 probabilities:

    - `n_tokens`: the token count, of which `n_known` were seen in training.
    - `train_tokens`: the total number of training tokens.
    - `base_score`: a baseline computed from smoothed whole-token counts.
    - `vocabulary_score`: marginalised over all segmentations, using the original vocabulary scores.
    - `score`: the same, using vocabulary scores adapted to the training texts.

    Null and blank texts contain only the end-of-text token. Rows with null or duplicate IDs are
    counted and scored individually. Without training rows, `score` equals `vocabulary_score`. Other
    columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    doc_id = F.col("doc_id").cast("bigint")
    texts = docs.select(
        doc_id, held_out.eqNullSafe(True).alias("held_out"), text_or_empty()
    )
    result_dir = create_scratch_folder(spark, "likelihoods")
    with create_scratch_folder(spark, "tokens") as work:
        partial_counts = map_texts(
            texts,
            _count_tokens,
            "token string, seen bigint, n bigint",
            WIDE_SLICE_BYTES,
        )
        counts, train_stats = work.materialize(
            partial_counts.groupBy("token").agg(
                F.sum("seen").alias("seen"), F.sum("n").alias("n")
            ),
            tokens=F.coalesce(F.sum("n"), F.lit(0)),
            distinct=F.count_if(F.col("n") > 0),
        )
        adapted = _adapt_vocabulary(vocabulary, counts.filter(F.col("n") > 0))
        normaliser = train_stats["tokens"] + WORD_SMOOTHING * (
            train_stats["distinct"] + 1
        )
        token_metrics, _ = result_dir.materialize(
            _compute_token_metrics(counts, normaliser, vocabulary, adapted)
        )

    frequent = spark.sparkContext.broadcast(
        _collect_frequent_tokens(token_metrics, broadcast_bytes)
    )
    schema = "doc_id bigint, held_out boolean, n_tokens bigint, rare array<string>"
    schema += "".join(f", {metric} double" for metric in _METRICS)
    doc_sums = map_texts(
        texts, partial(_sum_frequent_token_metrics, frequent), schema, WIDE_SLICE_BYTES
    )
    doc_sums, _ = result_dir.materialize(
        doc_sums.withColumn("row", F.monotonically_increasing_id())
    )

    rare = doc_sums.select("row", F.explode("rare").alias("token")).join(
        token_metrics, "token"
    )
    rare_sums = rare.groupBy("row").agg(
        F.struct(*(F.sum(m).alias(m) for m in _METRICS)).alias("rest")
    )
    totals = {m: F.col(m) + F.coalesce(f"rest.{m}", F.lit(0.0)) for m in _METRICS}
    scored = doc_sums.join(rare_sums, "row", "left").withColumns(totals)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.col("n_known").cast("bigint"),
        F.lit(train_stats["tokens"]).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "vocabulary_score",
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Score all documents, holding out 10% of them from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs, read_vocabulary(vocabulary_file), in_fold(0, 10))


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words followed by one end-of-text token per text, and each token's row index."""
    words, rows = batches.split_words(pc.ascii_lower(texts))
    end_tokens = pa.repeat(pa.scalar(END, words.type), len(texts))
    return pa.concat_arrays([words, end_tokens]), np.concatenate(
        [rows, np.arange(len(texts))]
    )


def _count_tokens(docs: pa.RecordBatch) -> Columns:
    tokens, rows = _tokens(docs["text"])
    encoded = tokens.dictionary_encode()
    token_ids = as_numpy(encoded.indices)
    is_training = ~as_numpy(docs["held_out"])[rows]
    return {
        "token": encoded.dictionary,
        "seen": np.bincount(token_ids),
        "n": np.bincount(token_ids[is_training], minlength=len(encoded.dictionary)),
    }


def _adapt_vocabulary(vocabulary: Vocabulary, counts: DataFrame) -> Vocabulary:
    """Re-estimate piece scores from their expected counts in the training token lattices."""

    def compute_expected_counts(
        token_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        piece_counts = np.zeros(len(vocabulary.scores))
        for batch in batches.iter_text_slices(token_batches, column="token"):
            lattice = Lattice(batch["token"], vocabulary)
            piece_counts += lattice.expected_counts(
                vocabulary.scores, as_numpy(batch["n"])
            )
        yield {
            "piece": np.flatnonzero(piece_counts),
            "uses": piece_counts[piece_counts > 0],
        }

    partial_counts = map_batches(
        counts.select("token", "n"), compute_expected_counts, "piece int, uses double"
    )
    piece_totals = (
        partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    smoothed_counts = PRIOR_PIECES * np.exp(vocabulary.scores)
    smoothed_counts[piece_totals["piece"].to_numpy()] += piece_totals["uses"].to_numpy()
    return replace(vocabulary, scores=np.log(smoothed_counts / smoothed_counts.sum()))


def _compute_token_metrics(
    counts: DataFrame, normaliser: float, vocabulary: Vocabulary, adapted: Vocabulary
) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> Columns:
        lattice = Lattice(batch["token"], vocabulary)
        train_counts = as_numpy(batch["n"])
        return {
            "token": batch["token"],
            "seen": batch["seen"],
            "n_known": (train_counts > 0).astype(float),
            "base_score": np.log10((train_counts + WORD_SMOOTHING) / normaliser),
            "score": lattice.log_likelihoods(adapted.scores) / math.log(10),
            "vocabulary_score": lattice.log_likelihoods(vocabulary.scores)
            / math.log(10),
        }

    schema = "token string, seen bigint" + "".join(
        f", {metric} double" for metric in _METRICS
    )
    return map_texts(counts, score_batch, schema, column="token")


def _collect_frequent_tokens(tokens: DataFrame, max_bytes: int) -> pa.Table:
    """Collect complete token frequency buckets, most frequent first, up to `max_bytes`."""
    frequency_bucket = F.floor(4 * F.log2("seen"))
    sizes = tokens.groupBy(frequency_bucket).agg(
        F.sum(F.octet_length("token") + _METRIC_BYTES)
    )
    min_bucket = math.inf
    for bucket, size in sorted(sizes.collect(), reverse=True):
        if size > max_bytes:
            break
        min_bucket, max_bytes = bucket, max_bytes - size
    return (
        tokens.filter(frequency_bucket >= min_bucket)
        .drop("seen")
        .toArrow()
        .combine_chunks()
    )


def _sum_frequent_token_metrics(frequent: Broadcast, docs: pa.RecordBatch) -> Columns:
    """Sum the metrics of each document's frequent tokens and list the other tokens in `rare`."""
    lookup, (tokens, rows) = frequent.value, _tokens(docs["text"])
    lookup_idx = as_numpy(pc.index_in(tokens, lookup["token"]).fill_null(-1))
    rare_idx = np.flatnonzero(lookup_idx < 0)
    rare_idx = rare_idx[np.argsort(rows[rare_idx], kind="stable")]
    sums = {
        m: np.bincount(rows, np.append(lookup[m].to_numpy(), 0)[lookup_idx])
        for m in _METRICS
    }
    return sums | {
        "doc_id": docs["doc_id"],
        "held_out": docs["held_out"],
        "n_tokens": np.bincount(rows),
        "rare": batches.build_list_array(
            tokens.take(rare_idx), rows[rare_idx], docs.num_rows
        ),
    }
