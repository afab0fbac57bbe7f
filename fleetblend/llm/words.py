"""Vectorized splitting of texts into dictionary-encoded words.

A *pre-token* is a match of ``PRE_TOKEN_PATTERN``; no token of a byte-level vocabulary crosses its boundaries.
Those boundaries depend only on neighbouring characters, so they can be found with array comparisons.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from fleetblend.llm.batches import binary_array, byte_view, lengths_to_offsets, ranges

# Split pattern for the public byte-level vocabularies, and the contractions it matches.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# Split pattern for vocabularies with an end-of-word marker. It drops whitespace and matches digits individually.
BARE_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
)

_LETTER, _DIGIT, _SYMBOL, _SPACE = range(4)
_ASCII_KINDS = bytes(
    (
        _LETTER
        if byte.isalpha()
        else _DIGIT if byte.isdigit() else _SPACE if byte.isspace() else _SYMBOL
    )
    for byte in (bytes([value]) for value in range(256))
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. Text ``i`` consists of the ``distinct`` words at ``index[offsets[i]:offsets[i + 1]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray


def pre_tokens(texts: pa.Array, reserved: Collection[bytes] = ()) -> TokenizedTexts:
    """Split each text into pre-tokens, preserving every byte.

    Each occurrence of a ``reserved`` string becomes a single pre-token and splits the surrounding text.
    """
    data, offsets = byte_view(texts)
    spans = _find_reserved(data, offsets, reserved)
    is_start = _pre_token_start_mask(data, np.concatenate([offsets, spans.ravel()]))
    is_start[ranges(spans[:, 0] + 1, spans[:, 1] - spans[:, 0] - 1)] = False
    starts = np.flatnonzero(is_start)
    return _dictionary_encode(
        binary_array(data, starts), np.searchsorted(starts, offsets)
    )


def alphanumeric_words(texts: pa.Array) -> TokenizedTexts:
    """Extract the runs of letters and digits from each text."""
    data, offsets = byte_view(texts)
    in_run = _byte_kinds(data) <= _DIGIT
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = in_run[1:] & in_run[:-1]
    continues_run[offsets] = False
    return _extract_runs(data, offsets, in_run, continues_run)


def split_on_separators(
    texts: pa.Array, separators: bytes, reserved: Collection[bytes] = ()
) -> TokenizedTexts:
    """Split each text into non-empty runs on the ASCII ``separators``. Each ``reserved`` string is a separate run."""
    data, offsets = byte_view(texts)
    in_run = np.frombuffer(
        bytearray(data).translate(bytes(byte not in separators for byte in range(256))),
        bool,
    )
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = in_run[1:] & in_run[:-1]
    continues_run[offsets] = continues_run[
        _find_reserved(data, offsets, reserved).ravel()
    ] = False
    return _extract_runs(data, offsets, in_run, continues_run)


def bare_pre_tokens(texts: pa.Array) -> TokenizedTexts:
    """Extract the matches of ``BARE_PRE_TOKEN_PATTERN`` from each text."""
    data, offsets = byte_view(texts)
    kinds = _byte_kinds(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= (kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT) & (
        data[1:] >> 6 != 0b10
    )
    _split_contractions(data, is_start, is_boundary)
    return _extract_runs(data, offsets, kinds != _SPACE, ~is_start)


def letter_pre_tokens(texts: pa.Array) -> TokenizedTexts:
    """Return only the ``pre_tokens`` that contain letters."""
    words = pre_tokens(texts)
    last_byte_indices = np.diff(byte_view(words.distinct)[1])[words.index].cumsum() - 1
    has_letters = _byte_kinds(byte_view(texts)[0])[last_byte_indices] == _LETTER
    is_used = np.zeros(len(words.distinct), bool)
    is_used[words.index[has_letters]] = True
    index = lengths_to_offsets(is_used)[words.index[has_letters]]
    return TokenizedTexts(
        words.distinct.filter(is_used),
        index,
        lengths_to_offsets(has_letters)[words.offsets],
    )


def _extract_runs(
    data: np.ndarray, offsets: np.ndarray, in_run: np.ndarray, continues_run: np.ndarray
) -> TokenizedTexts:
    starts = np.flatnonzero(in_run & ~continues_run[:-1])
    ends = np.flatnonzero(in_run & ~continues_run[1:])
    return _dictionary_encode(
        binary_array(data[in_run], lengths_to_offsets(ends - starts + 1)),
        np.searchsorted(starts, offsets),
    )


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), offsets
    )


def _find_reserved(
    data: np.ndarray, offsets: np.ndarray, reserved: Collection[bytes]
) -> np.ndarray:
    spans = []
    if reserved:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(reserved, key=len, reverse=True)))
        )
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            spans += [match.span() for match in pattern.finditer(data, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2)


def _pre_token_start_mask(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token starts, including the end position. Matching never looks across ``boundaries``."""
    kinds = _byte_kinds(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= kinds[1:] != kinds[:-1]

    # Split the last whitespace character before a word from its run. An ASCII space becomes the word's prefix.
    last_space = np.flatnonzero((kinds == _SPACE) & is_start[1:] & ~is_boundary[1:])
    last_byte = data[last_space]
    is_start[last_space + 1] = last_byte != ord(" ")
    multibyte = np.flatnonzero(last_byte >= 0x80)
    last_space[multibyte] -= np.where(data[last_space[multibyte] - 1] >= 0xC0, 1, 2)
    is_start[last_space] = True
    _split_contractions(data, is_start, is_boundary)
    return is_start


def _split_contractions(
    data: np.ndarray, is_start: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset in range(1, len(contraction)):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == contraction[offset]]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the character it belongs to. ``data`` must be valid UTF-8."""
    kinds = np.frombuffer(bytearray(data).translate(_ASCII_KINDS), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    if len(non_ascii):
        encoded = data[non_ascii]
        offsets = np.append(np.flatnonzero(encoded >= 0xC0), len(encoded))
        chars = binary_array(encoded, offsets).dictionary_encode()
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        char_kinds = np.array(
            [
                _classify_character(char.decode(), pre_tokenizer)
                for char in chars.dictionary.to_pylist()
            ],
            np.uint8,
        )
        kinds[non_ascii] = char_kinds[chars.indices.to_numpy()].repeat(np.diff(offsets))
    return kinds


def _classify_character(char: str, pre_tokenizer: ByteLevel) -> int:
    """Classify a character by probing the tokenizers library, whose Unicode version may differ from Python's."""
    for kind, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SYMBOL, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + char)) == 1:
            return kind
    return _SPACE
