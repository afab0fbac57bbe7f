"""Lattice of all segmentations of a set of words into vocabulary pieces, built on the words' prefix trie.

Each node is a distinct prefix. An arc connects a shorter prefix to a longer one if the bytes between
them form a piece, so per-prefix values are computed once for all words that share the prefix.
The trie is processed level by level. A word too long to share levels with many others is stored as a separate
*chain* of prefixes whose arcs are processed sequentially. This affects performance only, not the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetblend.llm.batches import byte_view, lengths_to_offsets, ranges
from fleetblend.llm.vocabulary import DEAD, NO_PIECE, ROOT, PieceTrie

MAX_LEVELS = 256

_ORIGINS_AT_ONCE = 1 << 15


class Level(NamedTuple):
    """All prefixes of one length and their incoming arcs, sorted by ``target``.

    ``target`` is relative to the start of ``nodes``, and ``first_arcs`` holds the index of each node's first arc.
    """

    nodes: slice
    origin: np.ndarray
    piece: np.ndarray
    target: np.ndarray
    first_arcs: np.ndarray


class PrefixLattice:
    """Segmentation lattice for non-empty words. Node 0 is the empty prefix, and word ``i`` ends at ``terminal[i]``."""

    def __init__(self, words: pa.Array, vocabulary: PieceTrie):
        data, offsets = byte_view(words)
        self.levels: list[Level] = []
        self.terminal = np.zeros(len(words), np.intp)
        self.n_nodes = 1

        # Sorting makes words with a common prefix adjacent.
        word_idx = pc.sort_indices(words).to_numpy().astype(np.intp)
        is_long = np.diff(offsets) > MAX_LEVELS
        word_idx = word_idx[~is_long[word_idx]]
        pos = offsets[word_idx]
        end = offsets[word_idx + 1]
        parent = np.zeros(len(word_idx), np.intp)
        matches = _PartialMatches(vocabulary)
        while len(word_idx):
            byte = data[pos]
            is_new = np.ones(len(word_idx), bool)
            is_new[1:] = (parent[1:] != parent[:-1]) | (byte[1:] != byte[:-1])
            node = is_new.cumsum() - 1
            level = matches.extend(parent[is_new], byte[is_new], self.n_nodes)
            self.levels.append(level)
            self.terminal[word_idx], self.n_nodes = (
                level.nodes.start + node,
                level.nodes.stop,
            )
            active = np.flatnonzero(pos + 1 < end)
            word_idx = word_idx[active]
            pos = pos[active] + 1
            end = end[active]
            parent = node[active]

        self._vocabulary, self._chains = vocabulary, []
        for word_idx in np.flatnonzero(is_long):
            self._chains.append(
                (self.n_nodes - 1, data[offsets[word_idx] : offsets[word_idx + 1]])
            )
            self.n_nodes += offsets[word_idx + 1] - offsets[word_idx]
            self.terminal[word_idx] = self.n_nodes - 1

    def chain_arcs(self, direction: int = 1) -> Iterator[tuple[int, int, int]]:
        """Yield ``(origin, target, piece)`` per chain arc by ascending origin (descending if ``direction`` is -1)."""
        for node_offset, word in self._chains:
            for batch_start in range(0, len(word), _ORIGINS_AT_ONCE)[::direction]:
                start = end = np.arange(
                    batch_start, min(batch_start + _ORIGINS_AT_ONCE, len(word))
                )
                state, arc_chunks = np.full(len(start), ROOT), []
                while len(start):
                    state = self._vocabulary.step(state, word[end])
                    end = end + 1
                    piece = self._vocabulary.piece[state]
                    arc_chunks.append(
                        np.array(
                            [
                                (node_offset + start) * (start > 0),
                                node_offset + end,
                                piece,
                            ]
                        )[:, piece != NO_PIECE]
                    )
                    active = (state != DEAD) & (end < len(word))
                    start = start[active]
                    end = end[active]
                    state = state[active]
                arcs = np.hstack(arc_chunks)
                yield from zip(
                    *arcs[:, arcs[0].argsort(kind="stable")[::direction]].tolist()
                )

    def forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Run the forward algorithm: return the log of each prefix's total probability over all segmentations."""
        log_alpha = np.append(0.0, np.full(self.n_nodes - 1, -np.inf))
        for level in self.levels:
            arc_scores = log_alpha.take(level.origin) + log_probabilities.take(
                level.piece
            )
            log_alpha[level.nodes] = np.logaddexp.reduceat(arc_scores, level.first_arcs)
        alpha_view = memoryview(log_alpha)
        log_prob_view = memoryview(log_probabilities)
        for origin, target, piece in self.chain_arcs():
            current = alpha_view[target]
            arc_score = alpha_view[origin] + log_prob_view[piece]
            alpha_view[target] = max(current, arc_score) + math.log1p(
                math.exp(-abs(current - arc_score))
            )
        return log_alpha


class _PartialMatches:
    """Tracks, for each prefix in the current level, the suffixes that match the start of a vocabulary piece."""

    def __init__(self, vocabulary: PieceTrie):
        self.vocabulary = vocabulary
        self.first_node = 0
        self.offsets = np.zeros(2, np.intp)
        self.state = np.zeros(1, np.int32)
        self.origin = np.zeros(1, np.intp)

    def extend(self, parent: np.ndarray, byte: np.ndarray, first_node: int) -> Level:
        """Build the next level. Each new prefix extends its parent's matches and starts a new one at its last byte."""
        counts = self.offsets[parent + 1] - self.offsets[parent] + 1
        inherited_idx = ranges(self.offsets[parent], counts)
        new_idx = counts.cumsum() - 1
        state = self.state.take(inherited_idx, mode="clip")
        origin = self.origin.take(inherited_idx, mode="clip")
        state[new_idx], origin[new_idx] = ROOT, self.first_node + parent
        target = np.arange(len(parent)).repeat(counts)
        state = self.vocabulary.step(state, byte[target])

        active = np.flatnonzero(state != DEAD)
        self.state, self.origin, target = state[active], origin[active], target[active]
        self.first_node, self.offsets = first_node, lengths_to_offsets(
            np.bincount(target)
        )
        piece = self.vocabulary.piece.take(self.state)
        arcs = np.flatnonzero(piece != NO_PIECE)
        nodes = slice(first_node, first_node + len(parent))
        target = target[arcs]
        return Level(
            nodes,
            self.origin[arcs],
            piece[arcs],
            target,
            lengths_to_offsets(np.bincount(target))[:-1],
        )
