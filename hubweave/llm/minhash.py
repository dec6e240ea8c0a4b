"""b-bit MinHash sketches of word shingles (Li and König, "b-Bit Minwise Hashing")."""

from __future__ import annotations

import math
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hubweave.llm import batches
from hubweave.llm.batches import Columns, mix

SKETCH_FIELDS = (
    "n_shingles bigint, digest binary, signature array<bigint>, bands array<bigint>"
)

# Prune pairs whose estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 5.5
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection using MinHash and locality-sensitive hashing (LSH).

    With the defaults, LSH banding and estimate-based pruning have a combined false negative rate
    below one in a million for pairs at the threshold, and far lower for pairs above it.

    Attributes:
        shingle_words: ASCII-lowercased words per shingle. A shorter text forms a single shingle.
        percent: Minimum Jaccard similarity between two shingle sets, as a percentage.
        minima: Number of hash functions, each contributing its minimum over the set.
        bits: Number of low bits of each minimum stored in the signature: 1, 2, 4 or 8.
        bands, band_rows: Texts are candidates if all `band_rows` minima match in any band.
    """

    shingle_words: int = 5
    percent: int = 80
    minima: int = 512
    bits: int = 2
    bands: int = 50
    band_rows: int = 6

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.minima * self.bits % 64:
            raise ValueError("minima of 1, 2, 4 or 8 bits must fill whole 64-bit words")
        if self.bands * self.band_rows > self.minima:
            raise ValueError("the bands need more minima than there are")

    def sketch(self, texts: pa.Array) -> Columns:
        """Return the `SKETCH_FIELDS` of each text. Identical shingle sets have the same digest."""
        shingles, counts = self._shingle_hashes(texts)
        seeds = np.arange(self.minima, dtype=np.uint64)
        multipliers = mix(seeds).astype(np.uint32) | 1
        minima = np.full((len(texts), self.minima), 2**32 - 1, np.uint32)
        sizes, digests = [], []
        for row_minima, (start, end) in zip(
            minima, pairwise(batches.sizes_to_offsets(counts)), strict=True
        ):
            unique_shingles = batches.distinct(shingles[start:end])
            sizes.append(len(unique_shingles))
            digests.append(blake2b(unique_shingles, digest_size=16).digest())
            column = unique_shingles.astype(np.uint32)[:, None]
            for i in range(0, len(unique_shingles), _SHINGLE_BATCH_SIZE):
                permuted = column[i : i + _SHINGLE_BATCH_SIZE] * multipliers
                np.minimum(row_minima, permuted.min(axis=0), out=row_minima)

        # A product's low bits barely depend on the multiplier, so rehash before truncating.
        minima = mix(seeds << 32 | minima)
        low_bits = (minima & (2**self.bits - 1)).reshape(
            len(texts), -1, 64 // self.bits
        )
        packed = np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, np.uint64), axis=2
        )
        banded = minima[:, : self.bands * self.band_rows].reshape(
            len(texts), self.bands, -1
        )
        return {
            "n_shingles": sizes,
            "digest": digests,
            "signature": _as_list_array(packed),
            "bands": _as_list_array(banded.sum(axis=2)),
        }

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate row-wise Jaccard similarity from packed signatures, corrected for collisions."""
        diff_bits = (left ^ right).view(np.uint64)
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            diff_bits |= diff_bits >> shift
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        mismatches = np.bitwise_count(diff_bits & low_bit_mask).sum(axis=1)
        return 1 - mismatches / self.minima / (1 - 2.0**-self.bits)

    @property
    def min_estimate(self) -> float:
        """Minimum estimated similarity for a pair to proceed to exact verification."""
        p_no_collision = 1 - 2.0**-self.bits
        p_mismatch = (1 - self.percent / 100) * p_no_collision
        standard_error = (
            math.sqrt(p_mismatch * (1 - p_mismatch) / self.minima) / p_no_collision
        )
        return self.percent / 100 - _STANDARD_ERRORS * standard_error

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the set of unhashed word shingles in `text`."""
        words = text.lower().split()
        shifted = [words[i:] for i in range(min(self.shingle_words, len(words)))]
        return set(map(b" ".join, zip(*shifted, strict=False)))

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        n_shared = len(left & right)
        return n_shared > 0 and 100 * n_shared >= self.percent * (
            len(left) + len(right) - n_shared
        )

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes, concatenated in text order, and the shingle count per text."""
        word_hashes, n_words = _hash_words(texts)
        width = np.clip(n_words, 1, self.shingle_words)
        counts = n_words - width + 1
        rows, positions = batches.expand_runs(counts)
        starts = batches.sizes_to_offsets(n_words)[rows] + positions
        width = width[rows]
        hashes = np.zeros(len(starts), np.uint64)
        for i in range(self.shingle_words):
            hashes = mix(
                hashes + word_hashes.take(starts + i, mode="clip") * (i < width)
            )
        return hashes, counts


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length signatures or bands to a matrix with one row per list."""
    return batches.as_numpy(lists.flatten()).reshape(len(lists), -1)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes, concatenated in text order, and the word count per text."""
    hashes = []
    n_words = np.zeros(len(texts), np.int64)
    for first_row, chunk in batches.iter_text_chunks(texts):
        words, rows = batches.split_words(pc.ascii_lower(chunk))
        hashes.append(batches.hash_runs(*batches.to_utf8_bytes(words)))
        n_words += np.bincount(first_row + rows, minlength=len(texts))
    return np.concatenate(hashes), n_words


def _as_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.view(np.int64).ravel())
