"""Benchmark contamination detection that is robust to changed numbers, names and units.

Documents and benchmark items are converted to templates and joined on the hashes of short token
windows. A bounded-size bitset prefilters windows that cannot match, which keeps the shuffle small.
The matches in a passage must then bind the template slots consistently: where the question repeats
a value, the passage must repeat a value too. Verbatim matches do not need this check.

Common phrases such as "which of the following" occur in many items and many documents. They are
joined only for candidate pairs found through another window, which causes no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubweave.llm import batches
from hubweave.llm.batches import KEY_FIELD, Columns, map_batches
from hubweave.llm.corpus import (
    materialise_lookup,
    document_key,
    to_keyed_rows,
    read_table,
    text_or_empty,
)
from hubweave.llm.question_templates import WORD, WORD_WEIGHT, Tokens, tokenise
from hubweave.operators.skew import HotKeys, skew_join
from hubweave.sources.files import ManagedFolder, create_scratch_folder

# Caps the bitset at 32 MB. A larger benchmark only lets more false positives reach the join.
MAX_FILTER_BITS = 2**28
_BITS_PER_WINDOW = 2**12
# Windows with more benchmark occurrences than this are common phrases. Does not affect results.
STOCK_USES = 16

_WINDOW = (
    f"{KEY_FIELD}, length int, place int, hash long,"
    " values array<long>, weights array<int>, slots array<int>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        window: Tokens per window. A shorter item forms a single window.
        min_item_tokens: Minimum item length. Shorter items are too generic and never match.
        min_plain_words: Windows with fewer non-placeholder words only match verbatim.
        min_consistency: Minimum fraction of an item's repeated values a passage must also repeat.
        passage_tokens: Number of item tokens a single passage must match to flag the document.
            Characters in scripts without spaces are weighted as a fraction of a word.
        coverage: Alternatively, the fraction of item tokens all passages combined must match.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_plain_words: int = 3
    min_consistency: float = 0.6
    passage_tokens: int = 13
    coverage: float = 0.6


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per document (`key`) and `benchmark` item it contains.

    The other columns are `item_id`, `first_token` (zero-based), `coverage` (the matched fraction of
    the item) and `reparameterised` (whether any slot value differs). Matching ignores case and
    punctuation. Null and empty texts never match, on either side. IDs may be null or duplicated;
    duplicate rows are reported once. Extra columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").alias("doc_id"), "text")
    items = items.select(document_key(), text_or_empty()).distinct()
    with create_scratch_folder(spark, "windows") as work:
        item_windows, metrics = work.materialize(
            map_batches(items, partial(_extract_item_windows, rule), _WINDOW),
            widths=F.collect_set(F.size("values")),
        )
        bits = spark.sparkContext.broadcast(
            _build_window_bitset(item_windows, metrics["rows"])
        )
        texts = docs.select(document_key(), text_or_empty())
        doc_windows = map_batches(
            texts, partial(_prefilter_windows, bits, list(metrics["widths"])), _WINDOW
        )
        doc_windows, _ = work.materialize(
            doc_windows.select("key", "place", "hash", "values")
        )

        item_windows = item_windows.withColumnsRenamed(
            {"key": "item", "place": "offset", "values": "asked"}
        )
        passages = _passages(
            _match_windows(doc_windows, item_windows, rule, work), rule
        )
        return create_scratch_folder(spark, "leaks").materialize(
            _aggregate_contamination(passages, rule)
        )[0]


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows of `docs` that `find_contamination` does not flag, unchanged."""
    contaminated_keys = materialise_lookup(
        find_contamination(docs, benchmark, rule).select("key").distinct()
    )
    return (
        to_keyed_rows(docs, document_key())
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination status and its highest-coverage benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    contamination = find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ).groupBy("key")
    contamination = contamination.agg(
        F.count("*").alias("n_items"),
        F.min(F.struct(-F.col("coverage"), "item_id"))["item_id"].alias("item_id"),
        F.max("coverage").alias("coverage"),
        F.max("reparameterised").alias("reparameterised"),
    )
    report = docs.select(document_key()).join(
        materialise_lookup(contamination), "key", "left"
    )
    report = report.fillna({"n_items": 0, "coverage": 0.0, "reparameterised": False})
    contaminated = (F.col("n_items") > 0).alias("contaminated")
    return report.select("key.doc_id", contaminated, *contamination.columns[1:])


def _build_window_rows(
    keys: pa.Array, tokens: Tokens, starts: np.ndarray, width: int, hashes: np.ndarray
) -> Columns:
    """Build a row per window at `starts`, skipping windows that run past the end of their text."""
    rows = tokens.rows_at(starts)
    in_bounds = starts + width <= tokens.bounds[rows + 1]
    starts, rows = starts[in_bounds], rows[in_bounds]
    window_ids, offsets = batches.expand_runs(np.full(len(starts), width))
    is_slot = tokens.kinds[starts[window_ids] + offsets] != WORD
    values = tokens.values[starts[window_ids] + offsets].view(np.int64)
    weights = tokens.weights[starts[window_ids] + offsets].astype(np.int32)
    return {
        "key": keys.take(rows),
        "length": np.diff(tokens.bounds)[rows],
        "place": starts - tokens.bounds[rows],
        "hash": hashes[starts].view(np.int64),
        "values": batches.build_list_array(values, window_ids, len(starts)),
        "weights": batches.build_list_array(weights, window_ids, len(starts)),
        "slots": batches.build_list_array(
            offsets[is_slot].astype(np.int32), window_ids[is_slot], len(starts)
        ),
    }


def _extract_item_windows(
    rule: ContaminationRule, parts: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    widths = range(rule.min_item_tokens, rule.window + 1)
    for items in batches.iter_text_slices(parts):
        tokens = tokenise(items["text"])
        item_widths = np.minimum(np.diff(tokens.bounds), rule.window)
        word_prefix_sums = batches.sizes_to_offsets(tokens.kinds == WORD)
        for width, verbatim_hashes, template_hashes in tokens.windows(widths):
            starts = np.flatnonzero(
                item_widths[tokens.rows_at(np.arange(len(verbatim_hashes)))] == width
            )
            yield _build_window_rows(
                items["key"], tokens, starts, width, verbatim_hashes
            )
            word_counts = word_prefix_sums[starts + width] - word_prefix_sums[starts]
            starts = starts[
                (word_counts >= rule.min_plain_words) & (word_counts < width)
            ]
            yield _build_window_rows(
                items["key"], tokens, starts, width, template_hashes
            )


def _build_window_bitset(windows: DataFrame, num_windows: int) -> np.ndarray:
    """Return a bitset of 64-bit words with the bit for each window hash set."""
    num_bits = min(
        2 ** (_BITS_PER_WINDOW * max(num_windows, 1)).bit_length(), MAX_FILTER_BITS
    )
    bit_index = F.col("hash").bitwiseAND(num_bits - 1)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    nonzero_words = windows.groupBy(F.shiftright(bit_index, 6).alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    nonzero_words = nonzero_words.toArrow()
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _prefilter_windows(
    bits: Broadcast, widths: Sequence[int], parts: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def might_match(hashes: np.ndarray) -> np.ndarray:
        bit_index = hashes.view(np.int64) & (64 * len(bits.value) - 1)
        return (bits.value[bit_index >> 6] >> (bit_index & 63) & 1).astype(bool)

    for docs in batches.iter_text_slices(parts):
        tokens = tokenise(docs["text"])
        for width, verbatim_hashes, template_hashes in tokens.windows(widths):
            for hashes, is_new in (
                (verbatim_hashes, True),
                (template_hashes, template_hashes != verbatim_hashes),
            ):
                if len(starts := np.flatnonzero(might_match(hashes) & is_new)):
                    yield _build_window_rows(docs["key"], tokens, starts, width, hashes)


def _collect_array_union(arrays: Column | str) -> Column:
    """Aggregate arrays into their distinct elements. Here the size is bounded by the item length."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _window_span() -> Column:
    """Return the position and `weight` of each item token covered by a window."""
    return F.transform(
        "weights",
        lambda weight, i: F.struct(F.col("offset") + i, weight.alias("weight")),
    )


def _span_word_count(span_col: str) -> Column:
    """Return the weighted word count of the tokens in a span."""
    return (
        F.aggregate(f"{span_col}.weight", F.lit(0), lambda acc, weight: acc + weight)
        / WORD_WEIGHT
    )


def _is_contaminated(
    max_passage_words: Column, coverage: Column, rule: ContaminationRule
) -> Column:
    return (max_passage_words >= rule.passage_tokens) | (coverage >= rule.coverage)


def _match_windows(
    doc_windows: DataFrame,
    item_windows: DataFrame,
    rule: ContaminationRule,
    work: ManagedFolder,
) -> DataFrame:
    """Return all matching windows for each document-item pair that could be contaminated."""

    def join_on_hash(windows: DataFrame) -> DataFrame:
        return skew_join(
            doc_windows, windows, ["hash"], lookup_hot=HotKeys(windows, ["hash"])
        )

    hash_counts = item_windows.groupBy("hash").count()
    common_hashes, metrics = work.materialize(
        hash_counts.filter(F.col("count") > STOCK_USES)
    )
    if not metrics["rows"]:
        return join_on_hash(item_windows)

    common_windows = skew_join(item_windows, common_hashes, ["hash"], "left_semi")
    items = common_windows.groupBy("item", "length").agg(
        _collect_array_union(_window_span()).alias("tokens")
    )
    # Common phrases are safe to defer if together they fall below the item's thresholds, because
    # any contaminated document must then match another window too.
    items = items.filter(
        ~_is_contaminated(
            _span_word_count("tokens"), F.size("tokens") / F.col("length"), rule
        )
    )
    deferred_windows, _ = work.materialize(
        common_windows.join(items, "item", "left_semi")
    )
    seed_windows, _ = work.materialize(
        item_windows.join(deferred_windows, ["item", "hash"], "left_anti")
    )

    seed_matches, _ = work.materialize(join_on_hash(seed_windows))
    candidate_pairs, _ = work.materialize(seed_matches.select("key", "item").distinct())
    return seed_matches.unionByName(
        skew_join(candidate_pairs, deferred_windows, ["item"]).join(
            doc_windows, ["key", "hash"]
        )
    )


def _passages(matches: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Group matches into passages by alignment offset and return their `matched` item tokens."""
    offset, item_values, values, span = (
        F.col("offset"),
        F.col("asked"),
        F.col("values"),
        _window_span(),
    )
    slot_bindings = F.transform(
        "slots",
        lambda i: F.struct(
            offset + i, item_values[i].alias("asked"), values[i].alias("given")
        ),
    )
    passages = matches.groupBy("key", "item", "length", F.col("place") - offset).agg(
        F.min("place").alias("first_token"),
        _collect_array_union(span).alias("as_template"),
        _collect_array_union(F.when(item_values == values, span)).alias("as_written"),
        _collect_array_union(slot_bindings).alias("fillings"),
    )
    item_values, doc_values = F.col("fillings.asked"), F.col("fillings.given")
    item_repeats = F.size(item_values) - F.size(F.array_distinct(item_values))
    preserved_repeats = F.size(item_values) - F.size(
        F.array_distinct(F.arrays_zip(item_values, doc_values))
    )
    is_consistent = preserved_repeats >= rule.min_consistency * item_repeats
    return passages.select(
        *("key", "item", "length", "first_token"),
        F.when(is_consistent, F.col("as_template"))
        .otherwise(F.col("as_written"))
        .alias("matched"),
        (is_consistent & (item_values != doc_values)).alias("reparameterised"),
    )


def _aggregate_contamination(passages: DataFrame, rule: ContaminationRule) -> DataFrame:
    pair_stats = passages.groupBy("key", "item", "length").agg(
        F.min("first_token").alias("first_token"),
        F.max(_span_word_count("matched")).alias("longest"),
        (F.size(_collect_array_union("matched")) / F.col("length")).alias("coverage"),
        F.max("reparameterised").alias("reparameterised"),
    )
    meets_threshold = _is_contaminated(F.col("longest"), F.col("coverage"), rule)
    item_id = F.col("item.doc_id").alias("item_id")
    return pair_stats.filter(meets_threshold).select(
        "key", item_id, "first_token", "coverage", "reparameterised"
    )
