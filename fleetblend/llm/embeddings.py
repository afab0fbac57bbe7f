"""Word embeddings with two parts: one for the whole word and one for its character n-grams.

The n-gram part lets a model recognise inflections and misspellings of the words it was trained on.
Only features in the table have a vector, so unknown words embed to zeros and cannot collide with known ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetblend.llm.batches import byte_view, lengths_to_offsets, ranges, segment_sums

_GRAM_SIZES = range(4, 7)

# The 64-bit FNV prime, used as the base of a polynomial hash.
_HASH_BASE = np.int64(0x100000001B3)


class WordFeatures(NamedTuple):
    """Feature hashes or embedding row indices per word. Word ``i`` has ``keys[offsets[i]:offsets[i + 1]]``."""

    keys: np.ndarray
    offsets: np.ndarray

    def of(self, word_indices: np.ndarray) -> WordFeatures:
        """Select the features of the words at the given indices."""
        counts = self.offsets[word_indices + 1] - self.offsets[word_indices]
        return WordFeatures(
            self.keys[ranges(self.offsets[word_indices], counts)],
            lengths_to_offsets(counts),
        )


class EmbeddingTable(NamedTuple):
    """Embedding matrix with one row of ``vectors`` per feature hash in ``hashes``."""

    hashes: np.ndarray
    vectors: np.ndarray

    def look_up(self, features: WordFeatures) -> WordFeatures:
        """Map feature hashes to row indices, dropping features that are not in the table."""
        rows = (
            pc.index_in(features.keys, pa.array(self.hashes)).fill_null(-1).to_numpy()
        )
        known = np.flatnonzero(rows >= 0)
        return WordFeatures(rows[known], np.searchsorted(known, features.offsets))

    def embed(self, rows: WordFeatures) -> np.ndarray:
        """Sum each word's feature vectors and divide by the square root of its feature count."""
        return segment_sums(
            self.vectors[rows.keys], rows.offsets
        ) * _normalization_factors(rows)

    def gradient(self, rows: WordFeatures, grad_output: np.ndarray) -> np.ndarray:
        """Backpropagate a gradient from the output of ``embed`` to the embedding vectors."""
        grad_vectors = np.zeros_like(self.vectors)
        np.add.at(
            grad_vectors,
            rows.keys,
            (grad_output * _normalization_factors(rows)).repeat(
                np.diff(rows.offsets), axis=0
            ),
        )
        return grad_vectors


def hash_word_features(words: pa.Array) -> Iterator[WordFeatures]:
    """Yield whole-word hashes, then character n-gram hashes. Each word is padded with a space on both sides."""
    data, offsets = byte_view(words)
    padded = np.insert(data, offsets.repeat(2)[1:-1], ord(" "))
    code_points = np.frombuffer(
        padded.tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    boundaries = np.flatnonzero(code_points == ord(" "))
    lengths = boundaries[1::2] - boundaries[::2] + 1
    remaining = (boundaries[1::2] + 1).repeat(lengths) - np.arange(len(code_points))

    powers = np.full(lengths.max(initial=0) + 1, _HASH_BASE).cumprod()
    yield WordFeatures(
        segment_sums(code_points * powers[remaining], lengths_to_offsets(lengths)),
        np.arange(len(words) + 1),
    )

    ngrams = []
    rolling_hash = np.zeros_like(code_points)
    for size in range(1, _GRAM_SIZES.stop):
        rolling_hash = rolling_hash * _HASH_BASE + np.roll(code_points, 1 - size)
        if size in _GRAM_SIZES:
            ngrams.append(rolling_hash)
    counts = sum((lengths - size + 1).clip(0) for size in _GRAM_SIZES)
    yield WordFeatures(
        np.column_stack(ngrams)[remaining[:, None] >= np.array(_GRAM_SIZES)],
        lengths_to_offsets(counts),
    )


def _normalization_factors(rows: WordFeatures) -> np.ndarray:
    return np.diff(rows.offsets).clip(1).astype(np.float32)[:, None] ** -0.5
