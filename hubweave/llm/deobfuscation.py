"""Deobfuscation of leetspeak, inserted spacing and repeated letters with a noisy-channel model.

Each input character can be kept, replaced by a lookalike letter, or deleted if it only separates or
repeats letters. These candidates form a lattice. The Viterbi algorithm finds the path that
minimises the sum of channel costs and character language model costs. The model state resets at
word boundaries, so each distinct word in a batch is decoded only once. Each space between words is
then scored with the same model to detect words that were split in two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubweave.llm import batches
from hubweave.llm.batches import (
    WIDE_SLICE_BYTES,
    Columns,
    map_batches,
    map_texts,
    as_numpy,
)
from hubweave.llm.corpus import text_or_empty

# Maps each digit or special character to the letters it commonly replaces.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "(": "c",
    "€": "e",
}

# Channel costs, in nats. Keeping a letter unchanged has zero cost.
LOOKALIKE_COST = 0.5  # Replace a lookalike character with a letter.
LITERAL_COST = 2.0  # Keep a lookalike character unchanged.
SEPARATOR_COST = 2.0  # Delete a single separator between two letters.
BREAK_COST = (
    5.0  # Keep one of a series of separators, as in w.o.r.d, as a word boundary.
)
SPLIT_COST = 12.0  # Delete a space between two runs of letters.
DOUBLED_COST = 9.0  # Delete the second of two identical letters.
STRETCHED_COST = 0.3  # Delete one of three or more identical letters.

# Model alphabet: word boundary (0), a to z, and hash buckets for all other letters.
SYMBOLS = 40
ORDER = 4
# Longer runs without whitespace are decoded in segments of this length.
STRETCH = 256

_STATES = SYMBOLS ** (ORDER - 1)
_NOTHING = -1
_MIN_SPACED_LETTERS = 3
_DECODED_BYTES = 2**20


def train_character_model(docs: DataFrame) -> Broadcast:
    """Train a character n-gram model on `text` and broadcast its costs by state and symbol.

    Uses Witten-Bell smoothing. The table has `SYMBOLS ** ORDER` entries regardless of corpus size.
    """
    partial_counts = map_batches(
        docs.select(text_or_empty()), _count_ngrams, "gram int, n bigint"
    )
    ngram_counts = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((SYMBOLS,) * ORDER)
    counts.flat[ngram_counts["gram"].to_numpy()] = ngram_counts["n"].to_numpy()

    probs = np.full(SYMBOLS, 1 / SYMBOLS)
    for num_dropped_axes in reversed(range(ORDER)):
        marginal_counts = counts.sum(axis=tuple(range(num_dropped_axes)))
        num_successors = np.maximum(
            np.count_nonzero(marginal_counts, axis=-1, keepdims=True), 1
        )
        probs = (marginal_counts + num_successors * probs) / (
            marginal_counts.sum(axis=-1, keepdims=True) + num_successors
        )
    costs = -np.log(probs, dtype=np.float32).ravel()
    costs[0] = 0
    return docs.sparkSession.sparkContext.broadcast(costs)


def deobfuscate(docs: DataFrame, character_model: Broadcast) -> DataFrame:
    """Return `doc_id` and the restored `text` for each row, lowercased and single-spaced.

    Null text becomes empty. IDs may be null or duplicated, and extra columns are ignored.
    """

    def restore_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "text": restore_texts(batch["text"], character_model.value),
        }

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    return map_texts(
        texts, restore_batch, "doc_id bigint, text string", WIDE_SLICE_BYTES
    )


def restore_texts(texts: pa.Array, model: np.ndarray) -> pa.Array:
    """Return the most likely original form of each text."""
    words, edge_symbols, rows = [], [], []
    for first_row, chunk in batches.iter_text_chunks(texts, _DECODED_BYTES):
        units, unit_ids, chunk_rows = _split_units(pc.utf8_lower(chunk))
        units = _decode_units(units, model)
        words.append(units.take(unit_ids))
        edge_symbols.append(_word_edge_symbols(units)[unit_ids])
        rows.append(first_row + chunk_rows)
    words = pa.concat_arrays(words)
    rows = np.concatenate(rows)

    is_word_start = np.ones(len(rows), bool)
    is_word_start[1:] = (rows[1:] != rows[:-1]) | (
        _space_costs(np.concatenate(edge_symbols), model) <= SPLIT_COST
    )
    words = pc.binary_join(
        batches.build_list_array(
            words, np.cumsum(is_word_start) - 1, is_word_start.sum()
        ),
        "",
    )
    return pc.binary_join(
        batches.build_list_array(words, rows[is_word_start], len(texts)), " "
    )


def _word_edge_symbols(words: pa.Array) -> np.ndarray:
    """Return each word's first and last `ORDER - 1` symbols, read inwards up to a boundary."""
    sides = []
    for oriented_words in (words, pc.utf8_reverse(words)):
        prefixes = pc.utf8_rpad(
            pc.utf8_slice_codeunits(oriented_words, 0, ORDER - 1), ORDER - 1
        )
        symbols = _to_symbols(batches.to_code_points(prefixes)[0]).reshape(
            -1, ORDER - 1
        )
        sides.append(symbols * np.logical_and.accumulate(symbols > 0, axis=1))
    return np.stack(sides, axis=1).astype(np.uint8)


def _space_costs(edge_symbols: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Return the extra cost of keeping each pair of adjacent words separate instead of merged."""

    def score_prefixes(state: np.ndarray) -> np.ndarray:
        total = np.zeros(len(state), np.float32)
        for symbol in edge_symbols[1:, 0].T:
            ngram = state * SYMBOLS + symbol
            total = total + model[ngram]
            state = ngram % _STATES * (symbol > 0)
        return total

    end_state = edge_symbols[:-1, 1] @ SYMBOLS ** np.arange(ORDER - 1, dtype=np.int32)
    return (
        model[end_state * SYMBOLS]
        + score_prefixes(np.zeros_like(end_state))
        - score_prefixes(end_state)
    )


def _decode_units(units: pa.Array, model: np.ndarray) -> pa.Array:
    code_points, sizes = batches.to_code_points(units)
    unit_ids, offsets = batches.expand_runs(sizes)
    ambiguous_positions, candidates, costs = _build_lattice(
        code_points, unit_ids, offsets
    )
    segment_sizes = np.diff(
        np.flatnonzero(offsets[ambiguous_positions] % STRETCH == 0),
        append=len(ambiguous_positions),
    )

    code_points = code_points.astype(np.int32)
    code_points[ambiguous_positions] = _viterbi(candidates, costs, segment_sizes, model)
    keep_mask = code_points != _NOTHING
    return batches.from_code_points(
        code_points[keep_mask], np.bincount(unit_ids[keep_mask], minlength=len(units))
    )


def _to_symbols(code_points: np.ndarray) -> np.ndarray:
    code_range = np.arange(int(code_points.max(initial=0)) + 1, dtype=np.int32)
    symbol_table = np.where(
        code_range <= ord("z"),
        code_range - ord("a") + 1,
        27 + code_range % (SYMBOLS - 27),
    )
    return (symbol_table.clip(0) * batches.is_letter(code_range))[code_points]


def _count_ngrams(parts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals = np.zeros(SYMBOLS**ORDER, np.int64)
    for batch in batches.iter_text_slices(parts):
        for _, chunk in batches.iter_text_chunks(batch["text"]):
            np.add.at(totals, _ngram_indices(chunk), 1)
    yield {"gram": np.flatnonzero(totals), "n": totals[totals > 0]}


def _ngram_indices(texts: pa.Array) -> np.ndarray:
    """Return the model's n-gram index for every letter and word-ending boundary."""
    padded = batches.wrap_texts(" " * (ORDER - 1), pc.utf8_lower(texts), " ")
    symbols = _to_symbols(batches.to_code_points(padded)[0])
    ngrams = symbols[ORDER - 1 :].copy()
    in_word = True
    for lag in range(1, ORDER):
        prev_symbols = symbols[ORDER - 1 - lag : -lag] * in_word
        ngrams += prev_symbols * SYMBOLS**lag
        in_word = prev_symbols > 0
    return ngrams[ngrams > 0]


def _split_units(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on whitespace, keeping s p a c e d characters together as one unit.

    Returns the unit dictionary, plus the dictionary index and row index of each occurrence.
    """
    words, rows = batches.split_words(texts)
    encoded = words.dictionary_encode()
    unit_ids = as_numpy(encoded.indices).copy()
    is_single_char = as_numpy(pc.utf8_length(encoded.dictionary)) == 1
    can_end_run = (
        as_numpy(pc.utf8_length(pc.ascii_rtrim(encoded.dictionary, ".,;:!?"))) == 1
    )
    continues_run = np.zeros(len(unit_ids), bool)
    continues_run[1:] = (
        is_single_char[unit_ids[:-1]]
        & (is_single_char | can_end_run)[unit_ids[1:]]
        & (rows[1:] == rows[:-1])
    )

    starts = np.flatnonzero(~continues_run)
    lengths = np.diff(starts, append=len(unit_ids))
    starts, lengths = (
        values[lengths >= _MIN_SPACED_LETTERS] for values in (starts, lengths)
    )
    run_ids, offsets = batches.expand_runs(lengths)
    word_indices = starts[run_ids] + offsets
    spaced_units = pc.binary_join(
        batches.build_list_array(words.take(word_indices), run_ids, len(starts)), " "
    )
    unit_ids[word_indices] = _NOTHING
    unit_ids[starts] = len(encoded.dictionary) + np.arange(len(starts))
    keep_mask = unit_ids != _NOTHING
    return (
        pa.concat_arrays([encoded.dictionary, spaced_units]),
        unit_ids[keep_mask],
        rows[keep_mask],
    )


def _build_lattice(
    code_points: np.ndarray, unit_ids: np.ndarray, place: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the character positions in ambiguous units, with their candidates and costs.

    Each position has four candidates: the original character, two lookalikes and deletion. Invalid
    candidates have infinite cost. Units without letters, such as numbers, are left unchanged.
    """
    lookalike_table = np.zeros(
        (max(int(code_points.max(initial=0)), *map(ord, LOOKALIKES)) + 1, 2), np.int32
    )
    for lookalike, letters in LOOKALIKES.items():
        lookalike_table[ord(lookalike), : len(letters)] = list(map(ord, letters))
    is_letter = batches.is_letter(code_points)
    substitutes = lookalike_table[code_points, 0]
    lookalike = substitutes > 0
    has_previous = place > 0
    is_letter_like = is_letter | lookalike
    normalised = np.where(lookalike, substitutes, code_points)

    is_separator = (
        ~is_letter_like
        & has_previous
        & np.roll(is_letter_like, 1)
        & np.roll(is_letter_like & has_previous, -1)
    )
    is_paired = (
        is_separator
        & np.roll(is_separator, 2)
        & (code_points == np.roll(code_points, 2))
    )
    is_spacing = is_paired | np.roll(is_paired, -2)
    is_repeat = is_letter_like & has_previous & (normalised == np.roll(normalised, 1))
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    starts = np.flatnonzero(~has_previous)
    is_ambiguous = np.logical_or.reduceat(lookalike | is_separator | is_repeat, starts)
    positions = np.flatnonzero(
        (is_ambiguous & np.logical_or.reduceat(is_letter, starts))[unit_ids]
    )

    candidates = np.full((len(positions), 4), _NOTHING, np.int32)
    candidates[:, 0], candidates[:, 1:3] = (
        code_points[positions],
        lookalike_table[code_points[positions]],
    )
    costs = np.where(candidates > 0, np.float32(LOOKALIKE_COST), np.float32(np.inf))
    costs[:, 0] = (
        LITERAL_COST * lookalike[positions] + BREAK_COST * is_spacing[positions]
    )
    deletion_masks = [
        is_elongated[positions],
        is_repeat[positions],
        is_spacing[positions],
        is_separator[positions],
    ]
    costs[:, 3] = np.select(
        deletion_masks, [STRETCHED_COST, DOUBLED_COST, 0, SEPARATOR_COST], np.inf
    )
    return positions, candidates, costs


def _viterbi(
    candidates: np.ndarray,
    costs: np.ndarray,
    segment_sizes: np.ndarray,
    model: np.ndarray,
) -> np.ndarray:
    """Return the candidate at each position on the minimum-cost path through its segment.

    All segments are decoded in lockstep, keeping only the best path per segment and state.
    """
    symbols = _to_symbols(candidates.clip(0))
    starts = batches.sizes_to_offsets(segment_sizes)
    segment = np.arange(len(segment_sizes))
    state = np.zeros(len(segment_sizes), np.int64)
    path_costs = np.zeros(len(segment_sizes), np.float32)
    active = segment
    backpointers = []
    while len(active):
        path, choice = np.nonzero(
            np.isfinite(costs[starts[segment[active]] + len(backpointers)])
        )
        parent = active[path]
        segment, state = segment[parent], state[parent]
        positions = starts[segment] + len(backpointers)
        candidate = candidates[positions, choice]
        symbol = symbols[positions, choice]
        ngram = state * SYMBOLS + symbol
        is_deletion = candidate == _NOTHING
        path_costs = (
            path_costs[parent]
            + costs[positions, choice]
            + np.where(is_deletion, 0, model[ngram])
        )
        state = np.where(is_deletion, state, ngram % _STATES * (symbol > 0))

        # The end of a segment is a word boundary, so all its paths merge into one state.
        is_final = positions + 1 == starts[segment + 1]
        path_costs[is_final] += model[state[is_final] * SYMBOLS]
        state[is_final] = 0
        best = _argmin_per_key(segment * _STATES + state, path_costs)
        backpointers.append((positions, candidate, parent, best[is_final[best]]))
        active = best[~is_final[best]]

    decoded = np.empty(len(candidates), np.int32)
    paths = active
    for positions, candidate, parent, finished in reversed(backpointers):
        paths = np.concatenate([paths, finished])
        decoded[positions[paths]] = candidate[paths]
        paths = parent[paths]
    return decoded


def _argmin_per_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the first index with the minimum cost for each distinct key."""
    order = np.argsort(keys, kind="stable")
    keys, costs = keys[order], costs[order]
    starts = batches.find_run_starts(keys)
    min_costs = np.repeat(
        np.minimum.reduceat(costs, starts), np.diff(starts, append=len(keys))
    )
    min_indices = np.flatnonzero(costs == min_costs)
    return order[min_indices[batches.find_run_starts(keys[min_indices])]]
