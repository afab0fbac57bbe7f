"""Byte-level BPE encoding and decoding using a tokenization automaton.

The merges are compiled once on the driver. Tasks split their texts into words, run each distinct
word through the automaton, and decode by concatenating token bytes. No shuffle is needed.
Token ids are stored in the format that training data loaders read: a binary column of little-endian
unsigned 32-bit integers.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from fleetblend.llm.automaton import TokenAutomaton
from fleetblend.llm.batches import (
    apply_kernel,
    binary_array,
    byte_view,
    lengths_to_offsets,
    sanitize_text,
)
from fleetblend.llm.vocabulary import NO_PIECE, resolve_vocabulary_path
from fleetblend.llm.words import pre_tokens

TOKEN_ID = np.dtype("<u4")

# Tokenizer files map these bytes to their own code points, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class BpeCodec:
    """A BPE vocabulary and its compiled automaton. Text matching one of ``added_tokens`` encodes to that token."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        added_tokens: Mapping[bytes, int] | None = None,
    ):
        self.automaton = TokenAutomaton(merges)
        self.added = dict(added_tokens or {})
        self._id_of_label = np.array(
            [ids[token] for token in self.automaton.tokens] + [NO_PIECE], np.int32
        )
        id_to_token = {
            token_id: token for token, token_id in (*ids.items(), *self.added.items())
        }
        # Out-of-range ids map to an extra empty entry at the end.
        self.spellings = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )

    @classmethod
    def from_file(cls, tokenizer_file: str = "byte_bpe_50k.json") -> BpeCodec:
        """Load a plain byte-level BPE file in ``tokenizers`` format. Raise ``ValueError`` for other tokenizers."""
        spec = json.loads(resolve_vocabulary_path(tokenizer_file).read_bytes())
        _validate_byte_level_spec(spec)
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        to_latin = {
            0x100 + position: byte for position, byte in enumerate(non_printable)
        }
        token_bytes = {
            token: token.translate(to_latin).encode("latin-1")
            for token in spec["model"]["vocab"]
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        return cls(
            {
                token_bytes[token]: token_id
                for token, token_id in spec["model"]["vocab"].items()
            },
            [(token_bytes[left], token_bytes[right]) for left, right in pairs],
            {token["content"].encode(): token["id"] for token in spec["added_tokens"]},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        words = pre_tokens(texts, self.added)
        data, offsets = byte_view(words.distinct)
        ids_by_byte = self._id_of_label[self.automaton.spell(data, offsets)]
        for token, token_id in self.added.items():
            if (word_idx := pc.index(words.distinct, token).as_py()) >= 0:
                ids_by_byte[offsets[word_idx] : offsets[word_idx + 1]] = [NO_PIECE] * (
                    len(token) - 1
                ) + [token_id]
        is_token_end = ids_by_byte != NO_PIECE
        encoded = binary_array(
            ids_by_byte[is_token_end].astype(TOKEN_ID),
            lengths_to_offsets(is_token_end)[offsets],
        )
        ids, id_offsets = byte_view(encoded.take(words.index))
        return ids.view(TOKEN_ID), id_offsets[words.offsets] // TOKEN_ID.itemsize

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each packed sequence of token ids to text."""
        data, offsets = byte_view(packed_ids)
        if (offsets % TOKEN_ID.itemsize).any():
            raise ValueError(f"token ids take {TOKEN_ID.itemsize} bytes each")
        token_bytes, bounds = byte_view(
            self.spellings.take(
                np.minimum(data.view(TOKEN_ID), len(self.spellings) - 1)
            )
        )
        texts = binary_array(token_bytes, bounds[offsets // TOKEN_ID.itemsize])
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def encode(docs_df: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. The ids match the ``tokenizers`` library, with no special tokens inserted.

    Null or empty text yields no ids. Texts and words may be of any length. Duplicate rows are each
    encoded, other columns pass through unless overwritten, and empty input yields empty output.
    """
    ids = apply_kernel(
        lambda texts: binary_array(*codec.encode(texts)).cast(pa.binary()),
        sanitize_text(),
        "binary",
    )
    n_tokens = expr(f"octet_length(token_ids) div {TOKEN_ID.itemsize}")
    return docs_df.withColumn("token_ids", ids).withColumn("n_tokens", n_tokens)


def decode(df: DataFrame, codec: BpeCodec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, keeping added tokens.

    Null ``token_ids`` yield an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    return df.withColumn(
        "decoded", apply_kernel(codec.decode, coalesce("token_ids", lit(b"")), "string")
    )


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[option]
        for token in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "only byte-level BPE with the standard split and no further options is supported"
        )
