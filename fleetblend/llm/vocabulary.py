"""Public byte-level vocabularies and a trie for matching their tokens in text.

Vocabulary files are read on the driver and shipped with the job, so executors need no local copy.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np

DEAD, ROOT, NO_PIECE = 0, 1, -1


def resolve_vocabulary_path(name: str) -> Path:
    """Resolve ``name`` against ``TOKENIZER_DIR`` unless it is already an absolute path."""
    return (
        Path(name) if os.path.isabs(name) else Path(os.environ["TOKENIZER_DIR"], name)
    )


def read_ranked_pieces(name: str) -> list[bytes]:
    """Read the tokens of a tiktoken rank file, sorted by rank."""
    lines = map(bytes.split, resolve_vocabulary_path(name).read_bytes().splitlines())
    ranked = sorted(
        (int(rank), base64.b64decode(piece)) for piece, rank in filter(None, lines)
    )
    return [piece for _, piece in ranked if piece]


class PieceTrie:
    """A vocabulary trie for vectorized prefix matching.

    ``piece[node]`` is the vocabulary index of the token that ends at a node. Each transition looks up
    the high nibble and then the low nibble of a byte, which keeps the table at a tenth of its dense size.
    """

    def __init__(self, pieces: Sequence[bytes]):
        if len({piece for piece in pieces if len(piece) == 1}) < 256:
            raise ValueError("a byte-level vocabulary must hold every single byte")
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = ROOT
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 2)
            terminal_nodes.append(node)
        self.size = len(pieces)
        self.piece = np.full(len(children) + 2, NO_PIECE, np.int32)
        self.piece[terminal_nodes] = np.arange(len(pieces))
        edges = np.fromiter(children, np.int64)
        block_keys, block_ids = np.unique(edges >> 4, return_inverse=True)
        self._blocks = np.zeros(16 * len(self.piece), np.int32)
        self._blocks[block_keys] = 16 * np.arange(1, len(block_keys) + 1)
        self._children = np.zeros(16 * (len(block_keys) + 1), np.int32)
        self._children[16 * (block_ids + 1) + (edges & 15)] = np.arange(
            2, len(edges) + 2
        )

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for its next byte, or ``DEAD`` if there is no such transition."""
        return self._children.take(
            self._blocks.take(nodes * 16 + (next_bytes >> 4)) + (next_bytes & 15)
        )

    def longest(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the vocabulary index of the longest prefix match in each range of ``data``. Ranges must be non-empty."""
        matches = np.empty(len(starts), np.int32)
        range_ids = np.arange(len(starts))
        nodes = np.full(len(starts), ROOT, np.int32)
        pos = starts
        while len(pos):
            nodes = self.step(nodes, data.take(pos))
            pos = pos + 1
            pieces = self.piece.take(nodes)
            terminal = np.flatnonzero(pieces != NO_PIECE)
            matches[range_ids.take(terminal)] = pieces.take(terminal)
            active = np.flatnonzero((nodes != DEAD) & (pos < ends))
            range_ids = range_ids.take(active)
            nodes = nodes.take(active)
            pos = pos.take(active)
            ends = ends.take(active)
        return matches
