"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by a list of BPE merges.

The construction follows Berglund, Martens and van der Merwe (2024). It starts with a single state that
accepts any byte sequence. Each merge ``u + v`` then adds a gadget:

1. for every path ``u, v``, a transition ``uv`` to the state where that path ends;
2. a copy of the target state of ``u`` without the transition ``v``, which becomes the new target of ``u``.

All transitions on a token share one target state, so the table needs a single bit per state and token.
Two optimizations keep it to a few megabytes. First, tokens get integer *labels* such that the tokens later
formed by appending to ``u`` directly follow ``u``. A transition then covers a range of labels, and step 1
only splits that range. Second, each state's bitset is stored in pages that are shared copy-on-write.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from fleetblend.llm.batches import lengths_to_offsets
from fleetblend.llm.vocabulary import NO_PIECE, PieceTrie

REJECT, START = 0, 1

_PAGE_BITS = 512

# Below this many words, vectorization is not worth the overhead.
_MIN_WORDS_IN_STEP = 32


class TokenAutomaton:
    """DFA compiled from BPE merges in rank order. ``tokens[label]`` holds the token bytes for that label."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        builder = _AutomatonBuilder(merges)
        for left, right in merges:
            builder.add_gadget(left, right)
        self.tokens, self._targets, self._rows, self._pages = builder.tables()
        self._trie = PieceTrie(self.tokens)
        self._lengths = np.array([len(token) for token in self.tokens])
        token_bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        offsets = lengths_to_offsets(self._lengths)
        merged = np.flatnonzero(self._lengths > 1)
        self._shorter = np.full(len(self.tokens), NO_PIECE, np.int32)
        self._shorter[merged] = self._trie.longest(
            token_bytes, offsets[merged], offsets[merged + 1] - 1
        )

    def step(self, states: np.ndarray | int, labels: np.ndarray | int) -> np.ndarray:
        """Return the next state for each state and label, or ``REJECT`` if there is no such transition."""
        bits = self._pages[
            self._rows[states, labels // _PAGE_BITS], (labels & _PAGE_BITS - 1) >> 3
        ]
        return self._targets[labels] * (bits >> (labels & 7) & 1)

    def spell(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize non-empty words. Return, per byte, the label of the token that ends there, or ``NO_PIECE``.

        The search tries the longest matching token first, falls back to a shorter one if there is no
        transition, and backtracks when no candidate is left. Each prefix has only one accepted path,
        so no position is entered twice and the running time is linear in the word length.
        """
        end_labels = np.full(len(data), NO_PIECE, np.int32)
        state_at = np.full(len(data), START, np.int32)
        pos, end = offsets[:-1].copy(), offsets[1:]
        label = self._trie.longest(data, pos, end)
        while len(pos) >= _MIN_WORDS_IN_STEP:
            next_state = self.step(state_at[pos], label)
            valid = np.flatnonzero(next_state != REJECT)
            rejected = np.flatnonzero(next_state == REJECT)
            pos[valid] += self._lengths[label[valid]]
            end_labels[pos[valid] - 1] = label[valid]
            valid = valid[pos[valid] < end[valid]]
            state_at[pos[valid]], label[valid] = next_state[valid], self._trie.longest(
                data, pos[valid], end[valid]
            )
            while len(rejected):
                label[rejected] = self._shorter[label[rejected]]
                rejected = rejected[label[rejected] == NO_PIECE]
                label[rejected], end_labels[pos[rejected] - 1] = (
                    end_labels[pos[rejected] - 1],
                    NO_PIECE,
                )
                pos[rejected] -= self._lengths[label[rejected]]
            unfinished = np.flatnonzero(pos < end)
            pos = pos[unfinished]
            end = end[unfinished]
            label = label[unfinished]
        for start, stop in zip(offsets[np.searchsorted(offsets, end) - 1], end):
            end_labels[start:stop] = self._spell_alone(data[start:stop])
        return end_labels

    def _spell_alone(self, word: np.ndarray) -> list[int]:
        """Tokenize a single word of any length. This is the scalar version of ``spell``."""
        size = len(word)
        longest = self._trie.longest(
            word, np.arange(size), np.full(size, size)
        ).tolist()
        end_labels = [NO_PIECE] * size
        state_at = [START] * size
        pos = 0
        label = longest[0]
        while True:
            next_state = self.step(state_at[pos], label)
            if next_state == REJECT:
                while (label := self._shorter.item(label)) == NO_PIECE:
                    label, end_labels[pos - 1] = end_labels[pos - 1], NO_PIECE
                    pos -= self._lengths.item(label)
                continue
            pos += self._lengths.item(label)
            end_labels[pos - 1] = label
            if pos == size:
                return end_labels
            state_at[pos], label = next_state, longest[pos]


class _AutomatonBuilder:
    """Builds the automaton incrementally, one merge at a time."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        self.family = _subtree_sizes(merges)
        self.labels: dict[bytes, range] = {}
        for byte in (bytes([value]) for value in range(256)):
            start = next(reversed(self.labels.values()), range(0)).stop
            self.labels[byte] = range(start, start + self.family[byte])
        self.target = dict.fromkeys(self.labels, START)
        self.pages = [0, (1 << _PAGE_BITS) - 1]
        self.page_number = {bits: index for index, bits in enumerate(self.pages)}
        self.rows = np.zeros(
            (len(merges) + 2, len(self.family) // _PAGE_BITS + 1), np.int32
        )
        self.rows[START], self.n_states = 1, 2

    def add_gadget(self, left: bytes, right: bytes) -> None:
        """Apply a merge: accept the token ``left + right`` in place of the sequence ``left, right``."""
        merged = left + right
        left_state = self.target[left]
        page, bit = divmod(self.labels[right].start, _PAGE_BITS)
        if self.pages[self.rows[left_state, page]] >> bit & 1:
            self.target[merged] = self.target[right]
            self.target[left] = self._copy_without(left_state, self.labels[right])
        else:
            self.target[merged] = REJECT
        labels = self.labels[left]
        size = self.family[merged]
        self.labels[left], self.labels[merged] = labels[:-size], labels[-size:]

    def tables(self) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """Return the tokens and target states by label, the page table of the states in use, and the pages."""
        tokens = sorted(self.labels, key=lambda token: self.labels[token].start)
        states, targets = np.unique(
            [REJECT, START, *map(self.target.get, tokens)], return_inverse=True
        )
        pages = np.frombuffer(
            b"".join(bits.to_bytes(_PAGE_BITS // 8, "little") for bits in self.pages),
            np.uint8,
        )
        page_table = self.rows[states].astype(np.min_scalar_type(len(self.pages)))
        return (
            tokens,
            targets[2:].astype(np.int32),
            page_table,
            pages.reshape(len(self.pages), -1),
        )

    def _copy_without(self, state: int, labels: range) -> int:
        new_row = self.rows[self.n_states]
        new_row[:] = self.rows[state]
        for page in range(
            labels.start // _PAGE_BITS, (labels.stop - 1) // _PAGE_BITS + 1
        ):
            low = max(labels.start - page * _PAGE_BITS, 0)
            high = min(labels.stop - page * _PAGE_BITS, _PAGE_BITS)
            bits = self.pages[new_row[page]] & ~((1 << high) - (1 << low))
            if bits not in self.page_number:
                self.page_number[bits] = len(self.pages)
                self.pages.append(bits)
            new_row[page] = self.page_number[bits]
        self.n_states += 1
        return self.n_states - 1


def _subtree_sizes(merges: Sequence[tuple[bytes, bytes]]) -> dict[bytes, int]:
    """Count, for each token, the tokens formed by appending to it, including the token itself."""
    sizes = {bytes([value]): 1 for value in range(256)}
    for left, right in merges:
        if left not in sizes or right not in sizes or left + right in sizes:
            raise ValueError(
                f"a merge must make a new token of two earlier ones, unlike {left!r} + {right!r}"
            )
        sizes[left + right] = 1
    for left, right in reversed(merges):
        sizes[left] += sizes[left + right]
    return sizes
