"""BPE encoding for vocabularies that lowercase text, drop whitespace and use an end-of-word marker.

The marker is represented by a byte that never occurs in UTF-8 and merges with a word's last byte at the highest
priority. The merges then compile into the same kind of automaton as those of a byte-level vocabulary.
"""

from __future__ import annotations

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase, Replace, Sequence
from tokenizers.pre_tokenizers import ByteLevel

from fleetblend.llm.automaton import TokenAutomaton
from fleetblend.llm.batches import binary_array, byte_view, lengths_to_offsets
from fleetblend.llm.bpe import TOKEN_ID
from fleetblend.llm.vocabulary import NO_PIECE, resolve_vocabulary_path
from fleetblend.llm.words import (
    BARE_PRE_TOKEN_PATTERN,
    TokenizedTexts,
    bare_pre_tokens,
    split_on_separators,
)

_WORD_END = b"\xff"
_NORMALIZER = Sequence([NFC(), Replace(Regex(r"\s+"), " "), Lowercase()])


class WordBpeEncoder:
    """A BPE encoder that matches the tokenizers library without adding special tokens. Rejects unsupported files."""

    def __init__(self, tokenizer_file: str = "word_bpe_49k.json"):
        spec = json.loads(resolve_vocabulary_path(tokenizer_file).read_bytes())
        _validate_word_bpe_spec(spec)
        decoded = _decode_vocabulary(spec["model"])
        single_bytes = (bytes([value]) for value in range(_WORD_END[0]))
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [(byte, _WORD_END) for byte in single_bytes] + [
            (decoded[left], decoded[right]) for left, right in pairs
        ]
        ids = {
            token_bytes: spec["model"]["vocab"][token]
            for token, token_bytes in decoded.items()
        }
        self.automaton = TokenAutomaton(merges)
        self.added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self._id_of_label = np.array(
            [ids.get(token, 0) for token in self.automaton.tokens], TOKEN_ID
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text.

        No step crosses whitespace, so each distinct whitespace-delimited run is encoded only once.
        """
        runs = split_on_separators(texts, string.whitespace.encode(), self.added)
        words = bare_pre_tokens(_normalize(runs.distinct.cast(pa.large_string())))
        encoded_runs = _concat_per_text(self._encode_words(words.distinct), words)
        for token, token_id in self.added.items():
            encoded_runs = pc.if_else(
                pc.equal(runs.distinct, token),
                np.array(token_id, TOKEN_ID).tobytes(),
                encoded_runs,
            )
        ids, offsets = byte_view(_concat_per_text(encoded_runs, runs))
        return ids.view(TOKEN_ID), offsets // TOKEN_ID.itemsize

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = byte_view(words)
        data = np.insert(data, offsets[1:], _WORD_END[0])
        offsets = offsets + np.arange(len(offsets))
        labels = self.automaton.spell(data, offsets)
        is_token_end = labels != NO_PIECE
        return binary_array(
            self._id_of_label[labels[is_token_end]],
            lengths_to_offsets(is_token_end)[offsets],
        )


def _normalize(runs: pa.Array) -> pa.Array:
    """Normalize each run. Non-ASCII runs use the tokenizers library, whose Unicode version may differ from Arrow's."""
    is_non_ascii = pc.invert(pc.string_is_ascii(runs))
    normalized = map(_NORMALIZER.normalize_str, runs.filter(is_non_ascii).to_pylist())
    return pc.replace_with_mask(
        pc.ascii_lower(runs), is_non_ascii, pa.array(normalized, runs.type)
    )


def _concat_per_text(encoded_words: pa.Array, words: TokenizedTexts) -> pa.Array:
    """Concatenate the encoded words of each text. ``encoded_words`` is aligned with ``words.distinct``."""
    data, offsets = byte_view(encoded_words.take(words.index))
    return binary_array(data, offsets[words.offsets])


def _decode_vocabulary(model: dict) -> dict[str, bytes]:
    """Map each token that can occur in UTF-8 to its bytes. Files store unprintable bytes as code points from U+0100."""
    unprintable = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
    to_latin = dict(enumerate(unprintable, 0x100))
    decoded = {}
    for token in model["vocab"]:
        stem = token.removesuffix(model["end_of_word_suffix"])
        token_bytes = stem.translate(to_latin).encode("latin-1")
        if _WORD_END not in token_bytes:
            decoded[token] = token_bytes if stem == token else token_bytes + _WORD_END
    return decoded


def _validate_word_bpe_spec(spec: dict) -> None:
    model = spec["model"]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    split = {
        "type": "Split",
        "pattern": {"Regex": BARE_PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    unsupported = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported += [
        step.get(option)
        for step in steps
        for option in ("add_prefix_space", "use_regex")
    ]
    options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported += [
        token[option] for token in spec["added_tokens"] for option in options
    ]
    is_standard = spec["normalizer"] == json.loads(
        _NORMALIZER.__getstate__()
    ) and steps[:-1] == [split]
    if not (
        is_standard
        and model.get("end_of_word_suffix")
        and steps[-1]["type"] == "ByteLevel"
    ) or any(unsupported):
        raise ValueError(
            "only lower-case BPE with word ends, the standard split and no further options is supported"
        )
