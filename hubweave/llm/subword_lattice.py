"""Subword lattice for marginalising over all segmentations of a word in log space."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from hubweave.llm.batches import wrap_texts, sizes_to_offsets, to_utf8_bytes

# End-of-text token. It is whitespace, so it cannot collide with a word.
END = "\t"

DEFAULT_VOCABULARY = "piece_bpe_32k.model"

# Log-space defaults for pieces missing from a vocabulary: the end-of-text score, and the
# byte-fallback penalty relative to the rarest piece.
_END_SCORE = -7.0
_BYTE_PENALTY = 10.0
_NO_PIECE = -1


@dataclass(frozen=True)
class Vocabulary:
    """A unigram distribution over pieces, with a trie for matching them in UTF-8 text.

    Attributes:
        scores: Each piece's natural log-probability.
        branches: Entry i is `256 * parent + byte` for trie node i + 1. Node 0 is the root.
        piece_at: The id of the piece that ends at each node, or `_NO_PIECE`.
    """

    scores: np.ndarray
    branches: pd.Index
    piece_at: np.ndarray


def make_vocabulary(piece_scores: Mapping[str, float]) -> Vocabulary:
    """Build a vocabulary from log-weights. A leading space marks a piece that starts a word.

    Pieces with any other whitespace are dropped. Byte-fallback pieces and the end-of-text token are
    added so that every text has a segmentation, and the probabilities are normalised to sum to 1.
    """
    fallback_score = min(piece_scores.values()) - _BYTE_PENALTY
    weights = {bytes([byte]): fallback_score for byte in range(256)}
    weights |= {piece.encode(): score for piece, score in piece_scores.items()}
    weights = {
        piece: score for piece, score in weights.items() if _is_single_word_piece(piece)
    }
    weights[f" {END}".encode()] = _END_SCORE

    trie: dict[int, int] = {}
    terminal_nodes = []
    for piece in weights:
        node = 0
        for byte in piece:
            node = trie.setdefault(256 * node + byte, len(trie) + 1)
        terminal_nodes.append(node)
    piece_at = np.full(len(trie) + 1, _NO_PIECE, np.int32)
    piece_at[terminal_nodes] = np.arange(len(terminal_nodes))
    scores = np.array(list(weights.values()))
    return Vocabulary(
        scores - np.logaddexp.reduce(scores), pd.Index(list(trie)), piece_at
    )


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`.

    Unigram model scores are log-probabilities and are used as is. BPE model scores are only ranks;
    they are detected by being integers and converted to probabilities using Zipf's law.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if np.array_equal(scores, scores.round()):
        scores = -np.log1p(np.arange(len(ids)))
        scores -= np.logaddexp.reduce(scores)
    pieces = [
        model.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", " ") for i in ids
    ]
    return make_vocabulary(dict(zip(pieces, scores, strict=True)))


class Lattice:
    """A lattice of the vocabulary pieces that occur in a batch of tokens.

    A position that no piece spans is a boundary in every segmentation, so the segments between
    such boundaries are independent. The forward and backward passes are vectorised across segments
    and take only one step per byte of the longest segment, even in scripts written without spaces.
    """

    def __init__(self, tokens: pa.Array, vocabulary: Vocabulary):
        # No piece contains a newline, so using it as a separator prevents matches across tokens.
        data, sizes = to_utf8_bytes(wrap_texts(" ", tokens, "\n"))
        by_length = []
        match_ends = np.zeros(len(data), np.int64)
        pos = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        while len(pos):
            node = (
                vocabulary.branches.get_indexer(256 * node + data[pos + len(by_length)])
                + 1
            )
            pos, node = pos[node > 0], node[node > 0]
            by_length.append(np.full(len(data), _NO_PIECE, np.int32))
            by_length[-1][pos] = vocabulary.piece_at[node]
            match_starts = pos[vocabulary.piece_at[node] != _NO_PIECE]
            match_ends[match_starts] = match_starts + len(by_length)
        # Row i, column j: the piece that starts at byte i and is j + 1 bytes long.
        self._pieces = np.stack(by_length[:-1], axis=1)
        self._lengths = np.arange(1, len(by_length))

        is_spanned = np.maximum.accumulate(match_ends)[:-1] > np.arange(1, len(data))
        self._spanned = np.concatenate([[False], is_spanned])
        boundaries = np.flatnonzero(~self._spanned)
        in_token = data[boundaries[:-1]] != ord("\n")
        self._starts = boundaries[:-1][in_token]
        self._ends = boundaries[1:][in_token]
        self._tokens = (
            np.searchsorted(sizes_to_offsets(sizes), self._starts, side="right") - 1
        )

    def log_likelihoods(self, scores: np.ndarray) -> np.ndarray:
        """Return each token's natural log-probability, marginalised over its segmentations."""
        return np.bincount(self._tokens, self._forward(np.append(scores, -np.inf))[1])

    def expected_counts(
        self, scores: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, given the token `frequencies`."""
        padded = np.append(scores, -np.inf)
        (forward, log_likelihoods), backward = self._forward(padded), self._backward(
            padded
        )
        segment_weights = np.log(frequencies)[self._tokens] - log_likelihoods
        pos, column = np.nonzero(self._pieces != _NO_PIECE)
        weights = np.repeat(
            segment_weights, np.diff(self._starts, append=len(forward))
        )[pos]
        pieces = self._pieces[pos, column]
        edge_counts = np.exp(
            forward[pos] + scores[pieces] + backward[pos + column + 1] + weights
        )
        return np.bincount(pieces, edge_counts, minlength=len(scores))

    def _forward(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment-prefix log-probability at each byte, and the total per segment."""
        (alpha, incoming), columns = np.zeros((2, len(self._pieces))), self._lengths - 1
        for pos in self._walk(self._starts, 1):
            sources = pos[:, None] - self._lengths
            path_scores = alpha[sources] + scores[self._pieces[sources, columns]]
            incoming[pos] = log_sums = np.logaddexp.reduce(path_scores, axis=1)
            alpha[pos] = np.where(self._spanned[pos], log_sums, 0)
        return alpha, incoming[self._ends]

    def _backward(self, scores: np.ndarray) -> np.ndarray:
        """Return the segment-suffix log-probability at each byte inside a segment."""
        beta = np.zeros(len(self._pieces) + len(self._lengths))
        for pos in self._walk(self._ends, -1):
            path_scores = beta[pos[:, None] + self._lengths] + scores[self._pieces[pos]]
            beta[pos] = np.where(
                self._spanned[pos], np.logaddexp.reduce(path_scores, axis=1), 0
            )
        return beta

    def _walk(self, origins: np.ndarray, direction: int) -> Iterator[np.ndarray]:
        """Yield the positions 1, 2, ... bytes from `origins`, skipping exhausted segments."""
        sizes = self._ends - self._starts
        order = np.argsort(sizes, kind="stable")
        origins = origins[order]
        steps = np.arange(1, sizes.max() + 1)
        finished_counts = np.searchsorted(sizes[order], steps)
        for step, n_finished in zip(steps * direction, finished_counts, strict=True):
            yield origins[n_finished:] + step


def _is_single_word_piece(piece: bytes) -> bool:
    stripped = piece.removeprefix(b" ")
    return not stripped or stripped.split() == [stripped]
