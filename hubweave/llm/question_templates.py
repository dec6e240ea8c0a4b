"""Convert text to templates by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hubweave.llm import batches

WORD, NUMBER, NAME, UNIT = range(4)

# English number words, unit words (with an optional plural "s"), and symbols that count as units
# only after a number.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot
    feet yard mile milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre
    pint quart gallon acre hectare second minute hour day week month year cent dollar euro yen rupee
    percent degree volt watt joule calorie byte
""".split()
UNIT_SYMBOLS = (
    "mm cm m km ft yd mi mg g kg oz lb lbs ml l s sec min h hr hrs mph kph".split()
)

_UNIT_SYMBOL = 4

WORD_WEIGHT = 8
# In scripts without spaces, each letter is a token weighted by its approximate fraction of a word.
_UNSPACED_WEIGHTS = {
    # Han and Yi
    6: [(0x3005, 0x3007), (0x3400, 0xA48F), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
    # Kana, Bopomofo and Tibetan
    3: [(0x3031, 0x312F), (0x31A0, 0x31FF), (0xFF66, 0xFF9F), (0x0F00, 0x0FFF)],
    # Thai, Lao, Myanmar, Khmer, the Tai scripts, Balinese and Javanese
    2: [
        (0x0E00, 0x0EFF),
        (0x1000, 0x109F),
        (0x1780, 0x17FF),
        (0x1950, 0x1B7F),
        (0xA980, 0xAADF),
    ],
}


@dataclass(frozen=True)
class Tokens:
    """The word and number tokens of a batch of texts, stored as flat arrays.

    In scripts written without spaces, each letter is a token.

    Attributes:
        values: The case-insensitive hash of each token.
        kinds: `WORD`, or the token's placeholder type.
        weights: `WORD_WEIGHT`, or less for a token that only continues a run of letters.
        bounds: The start offset of each text's tokens, followed by the final end offset.
    """

    values: np.ndarray
    kinds: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def windows(
        self, widths: Sequence[int]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each width with the literal and template hashes of all n-grams of that width."""
        template = np.where(self.kinds == WORD, self.values, self.kinds)
        tokens = np.stack([self.values, template])
        hashes = np.ones((2, tokens.shape[1] + 1), np.uint64)
        for width in range(1, max(widths, default=0) + 1):
            hashes = hashes[:, :-1]
            hashes = (hashes ^ hashes >> 32) * np.uint64(0x9E3779B97F4A7C15)
            hashes += tokens[:, width - 1 :]
            if width in widths:
                yield width, *hashes

    def rows_at(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, starts, side="right") - 1


def tokenise(texts: pa.Array) -> Tokens:
    """Split texts into typed tokens. Any capitalised word may be a name; punctuation is skipped."""
    values = []
    kinds = []
    weights = []
    counts = np.zeros(len(texts), np.int64)
    for first_row, chunk in batches.iter_text_chunks(texts):
        tokens = _classify_tokens(chunk)
        values.append(tokens.values)
        kinds.append(tokens.kinds)
        weights.append(tokens.weights)
        counts[first_row : first_row + len(chunk)] += np.diff(tokens.bounds)
    kinds = np.concatenate(kinds)
    bounds = batches.sizes_to_offsets(counts)

    after_number = np.concatenate([[False], kinds == NUMBER])
    after_number[bounds] = False
    is_unit = (kinds >= _UNIT_SYMBOL) & after_number[:-1]
    kinds = np.where(is_unit, UNIT, kinds % _UNIT_SYMBOL)
    return Tokens(np.concatenate(values), kinds, np.concatenate(weights), bounds)


def _classify_tokens(texts: pa.Array) -> Tokens:
    """Classify tokens without context, adding `_UNIT_SYMBOL` to the kind of each unit symbol."""
    # Normalise the sharp s to "ss" so that it matches its two-letter uppercase form.
    texts = batches.wrap_texts("", pc.replace_substring(texts, "ß", "ss"), " ")
    original, sizes = batches.to_code_points(texts)
    lowered, _ = batches.to_code_points(pc.utf8_lower(texts))
    is_letter = batches.is_letter(lowered)
    is_digit = (lowered >= ord("0")) & (lowered <= ord("9"))
    is_separator = (lowered == ord(".")) | (lowered == ord(","))
    is_digit[1:-1] |= is_separator[1:-1] & is_digit[:-2] & is_digit[2:]

    in_token = is_letter | is_digit
    is_unspaced = is_letter & (_LETTER_WEIGHTS[lowered] < WORD_WEIGHT)
    char_classes = is_letter.view(np.int8) - is_digit.view(np.int8)
    # Alternate letters of unspaced scripts between two extra classes so each forms its own run.
    char_classes[is_unspaced] = 2 + np.flatnonzero(is_unspaced) % 2
    starts = batches.find_run_starts(char_classes)
    lengths = np.diff(starts, append=len(lowered))[in_token[starts]]
    starts = starts[in_token[starts]]
    values = batches.hash_runs(lowered[in_token], lengths)

    kinds = _LISTED_KINDS[_LISTED.get_indexer(values)]
    kinds[is_digit[starts]] = NUMBER
    is_upper = original != lowered
    is_capitalised = is_upper[starts] & (lengths > 1) & ~is_upper[starts + 1]
    kinds[(kinds % _UNIT_SYMBOL == WORD) & is_capitalised] += NAME
    weights = np.where(
        is_letter[starts - 1], _LETTER_WEIGHTS[lowered[starts]], WORD_WEIGHT
    )
    return Tokens(
        values, kinds, weights, np.searchsorted(starts, batches.sizes_to_offsets(sizes))
    )


def _build_letter_weights() -> np.ndarray:
    """Return the weights of tokens that directly follow a letter, indexed by first code point."""
    weights = np.full(sys.maxunicode + 1, WORD_WEIGHT, np.uint8)
    for weight, ranges in _UNSPACED_WEIGHTS.items():
        for first, last in ranges:
            weights[first : last + 1] = weight
    return weights


def _build_word_kind_lookup() -> tuple[pd.Index, np.ndarray]:
    """Return hashes and kinds for number and unit words, with `WORD` appended as the default."""
    kinds = dict.fromkeys(NUMBER_WORDS, NUMBER) | dict.fromkeys(
        UNIT_SYMBOLS, _UNIT_SYMBOL
    )
    kinds |= {unit + suffix: UNIT for unit in UNIT_WORDS for suffix in ("", "s")}
    hashes = batches.hash_runs(*batches.to_code_points(pa.array(list(kinds))))
    return pd.Index(hashes), np.array([*kinds.values(), WORD], np.uint8)


_LISTED, _LISTED_KINDS = _build_word_kind_lookup()
_LETTER_WEIGHTS = _build_letter_weights()
