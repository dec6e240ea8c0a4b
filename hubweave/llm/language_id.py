"""Language identification using multinomial naive Bayes over hashed character n-grams.

N-grams are counted per language in each partition, then summed by Spark. Feature hashing limits the
model to `BUCKETS` values per language regardless of corpus size, so the log-probability matrix can
be broadcast. Scoring multiplies it by each batch's sparse count matrix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.llm import batches
from hubweave.llm.batches import Columns, map_batches, as_numpy
from hubweave.llm.corpus import in_fold, read_table, text_or_empty

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 16
BUCKETS = 2**BUCKET_BITS
# Caps the broadcast matrix at 128 MB.
MAX_LANGUAGES = 512
# Overlapping n-grams are highly correlated, so raw posteriors are close to 1 even for
# mixed-language text. Scoring caps each text's effective n-gram count at this value.
INDEPENDENT_NGRAMS = 16


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and per-bucket log-probabilities for each language, sorted by language."""

    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: Broadcast


def train_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train on the full `text` of every row with a non-null `lang` and at least one letter."""
    labelled = docs.filter(F.col("lang").isNotNull()).select("lang", text_or_empty())
    language_rows = (
        labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    languages = sorted(row.lang for row in language_rows)

    partial_counts = map_batches(
        labelled, partial(_count_ngrams_by_language, languages), "cell int, n bigint"
    )
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), BUCKETS + 1))
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()

    observed_ids = np.flatnonzero(counts[:, BUCKETS])
    ngram_counts = counts[observed_ids, :BUCKETS] + smoothing
    doc_counts = counts[observed_ids, BUCKETS]
    log_probs = np.log(ngram_counts / ngram_counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(
        [languages[i] for i in observed_ids],
        np.log(doc_counts / doc_counts.sum()),
        docs.sparkSession.sparkContext.broadcast(log_probs),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and its probability `score` for each row of `docs`.

    Predictions depend only on the text. The result is `und` with score 0 if the text is null or has
    no letters, or if the model has no languages. Ties go to the language that sorts first. IDs may
    be null or duplicated, extra columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", _prediction_column(model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows with an identified language scoring at least `min_score`, unchanged."""
    prediction = _prediction_column(model)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _sparse_ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse n-gram counts as row, bucket and count arrays, sorted by row.

    Texts are lowercased and non-letters are replaced with spaces. Each n-gram must contain a letter
    and fit within a single word and its surrounding spaces.
    """
    code_points, sizes = batches.to_code_points(
        batches.wrap_texts(" ", pc.utf8_lower(texts), " ")
    )
    is_letter = batches.is_letter(code_points)
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))
    row_bits = np.repeat(np.arange(len(texts), dtype=np.uint32) << BUCKET_BITS, sizes)

    cells = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        num_ngrams = len(hashes)
        interior_masks = [is_letter[i : i + num_ngrams] for i in range(1, offset)]
        is_valid = (
            np.logical_and.reduce(interior_masks)
            if interior_masks
            else is_letter[:num_ngrams] | is_letter[offset:]
        )
        cells.append((row_bits[:num_ngrams] | hashes >> (32 - BUCKET_BITS))[is_valid])
    cells = np.sort(np.concatenate(cells))
    run_starts = batches.find_run_starts(cells)
    counts = np.diff(run_starts, append=len(cells))
    cells = cells[run_starts].astype(np.intp)
    return cells >> BUCKET_BITS, cells & (BUCKETS - 1), counts


def _iter_chunk_counts(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield per-chunk sparse n-gram counts that sum to the counts for `texts`."""
    for first_row, chunk in batches.iter_text_chunks(texts):
        rows, buckets, counts = _sparse_ngram_counts(chunk)
        yield first_row + rows, buckets, counts


def _count_ngrams_by_language(
    languages: Sequence[str], labelled: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the nonzero cells of a partition's count matrix. The last column counts documents."""
    totals = np.zeros(len(languages) * (BUCKETS + 1), np.int64)
    for docs in batches.iter_text_slices(labelled):
        language_ids = as_numpy(
            pc.index_in(docs["lang"], pa.array(languages, docs["lang"].type))
        )
        language_offsets = language_ids.astype(np.intp) * (BUCKETS + 1)
        has_letter = np.zeros(docs.num_rows, bool)
        for rows, buckets, counts in _iter_chunk_counts(docs["text"]):
            np.add.at(totals, language_offsets[rows] + buckets, counts)
            has_letter[rows] = True
        np.add.at(totals, language_offsets[has_letter] + BUCKETS, 1)
    nonzero_cells = np.flatnonzero(totals)
    yield {"cell": nonzero_cells, "n": totals[nonzero_cells]}


def _prediction_column(model: LanguageModel) -> Column:
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        slices = batches.iter_text_slices([pa.record_batch({"text": texts})])
        return pa.concat_arrays([_predict_batch(model, docs) for docs in slices])

    return predict(text_or_empty())


def _predict_batch(model: LanguageModel, docs: pa.RecordBatch) -> pa.StructArray:
    labels = pa.array([*model.languages, UNDETERMINED])
    label_ids = np.full(docs.num_rows, len(model.languages))
    scores = np.zeros(docs.num_rows)
    if model.languages:
        log_joint, ngram_counts = _log_joint(model, docs["text"])
        has_letter = ngram_counts > 0
        log_joint = log_joint[has_letter]
        label_ids[has_letter] = log_joint.argmax(axis=1)
        log_joint *= np.minimum(INDEPENDENT_NGRAMS / ngram_counts[has_letter], 1)[
            :, None
        ]
        scores[has_letter] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
    return pa.StructArray.from_arrays(
        [labels.take(label_ids), scores], ["lang_pred", "score"]
    )


def _log_joint(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the joint log-probability per text and language, and the n-gram count per text."""
    log_probs = model.log_probabilities.value
    log_joint = np.tile(model.log_priors, (len(texts), 1))
    ngram_counts = np.zeros(len(texts), np.int64)
    for rows, buckets, counts in _iter_chunk_counts(texts):
        row_starts = batches.find_run_starts(rows)
        log_likelihoods = [
            np.add.reduceat(weights[buckets] * counts, row_starts)
            for weights in log_probs
        ]
        log_joint[rows[row_starts]] += np.transpose(log_likelihoods)
        ngram_counts[rows[row_starts]] += np.add.reduceat(counts, row_starts)
    return log_joint, ngram_counts
