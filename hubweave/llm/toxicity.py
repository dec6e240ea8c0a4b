"""Toxicity scoring on text normalised to undo leetspeak, spacing and repetition.

The classifier's features, called cues, are whole words and word prefixes. Each cue in a text adds
to the odds that it is toxic, so an insult has the same effect regardless of text length. During
training, responsibility for a toxic example is split among its cues, so words that merely co-occur
with insults get little weight.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.llm import batches
from hubweave.llm.batches import WIDE_SLICE_BYTES, Columns, map_texts, as_numpy
from hubweave.llm.corpus import materialise_lookup, in_fold, read_table, text_or_empty
from hubweave.llm.deobfuscation import restore_texts, train_character_model
from hubweave.sources.files import ManagedFolder, create_scratch_folder

PREFIX_LENGTHS = (5, 6, 7, 8)
THRESHOLD = 0.7

# Smoothing pseudocount: penalise every cue as if it also occurred in this many clean texts.
_MIN_PENALTY = 0.1
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class ToxicityModel:
    """Per-cue weights added to the `background` odds. A trailing space marks a whole-word cue."""

    characters: Broadcast
    cues: Mapping[str, float]
    background: float


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a character model on all `docs` and cue weights on those in `labels` (`doc_id`, `toxic`).

    Args:
        max_examples: Maximum number of labelled ids used to fit the classifier, sampled by hash.

    Labels with a null id or value are ignored, and an id with conflicting labels is treated as
    toxic. Each id contributes one example, its lexicographically greatest text, and examples are
    deduplicated. If there are no toxic examples, the model has no cues.
    """
    char_model = train_character_model(docs)
    valid_labels = labels.select(
        "doc_id", (F.col("toxic") == 1).alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = materialise_lookup(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = docs.select("doc_id", text_or_empty()).join(sample, "doc_id")
    examples = (
        examples.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )

    def deobfuscate_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "toxic": batch["toxic"],
            "text": restore_texts(batch["text"], char_model.value),
        }

    with create_scratch_folder(docs.sparkSession, "examples") as work:
        schema = "toxic boolean, text string"
        examples, metrics = work.materialize(
            map_texts(examples.distinct(), deobfuscate_batch, schema, WIDE_SLICE_BYTES),
            clean=F.count_if(~F.col("toxic")),
        )
        predictive_cues = _select_predictive_cues(examples, work)
        cues = predictive_cues["cue"].combine_chunks()
        cue_indices = map_texts(
            examples.filter("toxic"),
            partial(_extract_cue_indices, cues),
            "cues array<int>",
        )
        cue_indices = cue_indices.toArrow()["cues"].combine_chunks()

    *odds, background = _fit_odds(
        cue_indices,
        np.append(predictive_cues["doubt"].to_numpy(), metrics["clean"] + 1),
    )
    cue_weights = zip(cues.to_pylist(), odds, strict=True)
    return ToxicityModel(
        char_model, {cue: weight for cue, weight in cue_weights if weight}, background
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (the toxicity probability) and the matched `cues` for each row.

    The score depends only on the text. Null and empty texts get the model's background probability.
    Ids may be null or duplicated, other columns are ignored, and an empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    schema = "doc_id bigint, score double, cues array<string>"
    return map_texts(texts, partial(_score_batch, model), schema, WIDE_SLICE_BYTES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with a third of the labels held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _extract_distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the batch's distinct words (runs of letters) and distinct (row, word index) pairs."""
    words, rows = [], []
    for first_row, chunk in batches.iter_text_chunks(texts):
        code_points, sizes = batches.to_code_points(chunk)
        letters = np.where(
            batches.is_letter(code_points), code_points, np.uint32(ord(" "))
        )
        chunk_words, chunk_rows = batches.split_words(
            batches.from_code_points(letters, sizes)
        )
        words.append(chunk_words)
        rows.append(first_row + chunk_rows)
    encoded = pa.concat_arrays(words).dictionary_encode()
    return encoded.dictionary, *_distinct_pairs(
        np.concatenate(rows), as_numpy(encoded.indices)
    )


def _distinct_pairs(
    rows: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = batches.distinct(rows << 32 | indices)
    return pairs >> 32, pairs & (2**32 - 1)


def _generate_cues(words: pa.Array) -> Iterator[pa.Array]:
    """Yield whole-word cues, then prefix cues of each length (null where the word is too short)."""
    yield batches.wrap_texts("", words, " ")
    lengths = pc.utf8_length(words)
    for length in PREFIX_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(words, 0, length)
        yield pc.if_else(pc.greater_equal(lengths, length), prefixes, None)


def _find_cues(texts: pa.Array, cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, cue index) matches, sorted by row."""
    words, rows, word_indices = _extract_distinct_words(texts)
    matched_rows, matched_cues = [], []
    for candidates in _generate_cues(words):
        cue_indices = as_numpy(pc.index_in(candidates, cues).fill_null(-1))[
            word_indices
        ]
        matched_rows.append(rows[cue_indices >= 0])
        matched_cues.append(cue_indices[cue_indices >= 0])
    return _distinct_pairs(np.concatenate(matched_rows), np.concatenate(matched_cues))


def _extract_cue_indices(cues: pa.Array, examples: pa.RecordBatch) -> Columns:
    rows, cue_indices = _find_cues(examples["text"], cues)
    return {
        "cues": batches.build_list_array(
            cue_indices.astype(np.int32), rows, examples.num_rows
        )
    }


def _score_batch(model: ToxicityModel, docs: pa.RecordBatch) -> Columns:
    cues = pa.array(list(model.cues), pa.string())
    weights = np.array(list(model.cues.values()))
    rows, cue_indices = _find_cues(
        restore_texts(docs["text"], model.characters.value), cues
    )
    odds = model.background + np.bincount(rows, weights[cue_indices], docs.num_rows)
    return {
        "doc_id": docs["doc_id"],
        "score": odds / (1 + odds),
        "cues": batches.build_list_array(cues.take(cue_indices), rows, docs.num_rows),
    }


def _count_cues(examples: pa.RecordBatch) -> Columns:
    """Count cue matches by label, once per distinct word per text. The empty cue matches all."""
    words, rows, word_indices = _extract_distinct_words(examples["text"])
    is_toxic = as_numpy(examples["toxic"])[rows]
    counts = {
        "toxic": np.bincount(word_indices[is_toxic], minlength=len(words)),
        "clean": np.bincount(word_indices[~is_toxic], minlength=len(words)),
    }
    cue_arrays = [pa.repeat("", len(words)), *_generate_cues(words)]
    table = pa.concat_tables(
        pa.table({"cue": cues, **counts}) for cues in cue_arrays
    ).drop_null()
    sums = table.group_by("cue", use_threads=False).aggregate(
        [(name, "sum") for name in counts]
    )
    return {
        name.removesuffix("_sum"): sums[name].combine_chunks()
        for name in sums.column_names
    }


def _select_predictive_cues(examples: DataFrame, work: ManagedFolder) -> pa.Table:
    """Return the cues that recur and are over-represented in toxic texts, with their penalties.

    The penalty (`doubt`) is the cue's count in clean texts, plus the number of cues expected to
    look as predictive by chance.
    """
    batch_counts = map_texts(
        examples, _count_cues, "cue string, toxic long, clean long", WIDE_SLICE_BYTES
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    counts = batch_counts.groupBy("cue").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    toxic_rate = toxic / (toxic + clean)
    counts, metrics = work.materialize(
        counts.filter(toxic > 1), usual=F.max(F.when(F.col("cue") == "", toxic_rate))
    )
    base_rate = min(metrics["usual"] or 0.5, 0.99)
    log_likelihood_ratio = toxic * F.log(toxic_rate / base_rate)
    log_likelihood_ratio += F.when(
        clean > 0, clean * F.log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    penalty = clean + _MIN_PENALTY + metrics["rows"] * F.exp(-log_likelihood_ratio)
    selected = counts.filter(toxic_rate > max(base_rate, 0.5)).orderBy(
        log_likelihood_ratio.desc(), F.desc("cue")
    )
    return selected.select("cue", penalty.alias("doubt")).toArrow()


def _fit_odds(cue_indices: pa.ListArray, penalties: np.ndarray) -> list[float]:
    """Fit each cue's odds as its total responsibility for toxic examples divided by its penalty.

    Responsibility for each example is split among its cues in proportion to their toxicity
    probabilities, which are re-estimated until convergence. The last entry of `penalties` is for
    the background term, modelled as a cue present in every text.
    """
    examples = np.arange(len(cue_indices))
    background = np.full(len(cue_indices), len(penalties) - 1)
    rows = np.concatenate([as_numpy(pc.list_parent_indices(cue_indices)), examples])
    cues = np.concatenate([as_numpy(cue_indices.flatten()), background])
    probs, prev_probs = 1 / (1 + penalties), np.inf
    while np.abs(probs - prev_probs).max() > _TOLERANCE:
        weights = probs[cues]
        responsibility = np.bincount(
            cues, weights / np.bincount(rows, weights)[rows], len(penalties)
        )
        probs, prev_probs = responsibility / (responsibility + penalties), probs
    return (responsibility / penalties).round(4).tolist()
