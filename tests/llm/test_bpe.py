"""Test the tokenization automaton against a reference BPE merge, and the codec against the tokenizers library."""

from __future__ import annotations

import hashlib
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetblend.llm import bpe, queries
from fleetblend.llm.automaton import REJECT, START, TokenAutomaton
from fleetblend.llm.batches import byte_view, slices
from fleetblend.llm.vocabulary import NO_PIECE
from tests.compare import index_by, get_physical_plan, to_records
from tests.llm.corpus import make_edge_case_rows
from tests.odd_fleet import frame

hypothesis_settings = settings(
    max_examples=80, deadline=None, derandomize=True, database=None
)

# Fragments that exercise the boundary cases of the pre-tokenization pattern.
FRAGMENTS = [
    *"ab'sdmt1!-é٣😀 \n\t\x00\x1c\x85  ᠎",
    "  ",
    "re",
    "ll",
    "ve",
    "the",
    "<|endoftext|>",
    "<|",
]


def reference_bpe_merge(word: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    for left, right in merges:
        index = 0
        while index < len(tokens):
            if tokens[index : index + 2] == [left, right]:
                tokens[index : index + 2] = [left + right]
            index += 1
    return tokens


def random_merges(seed: int) -> list[tuple[bytes, bytes]]:
    """Generate merge rules over a two-letter alphabet. Some merge a token with itself, and some can never apply."""
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 10:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    return merges


def encode_texts(codec, texts: list[str]) -> list[list[int]]:
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("seed", range(20))
def test_automaton_accepts_exactly_the_canonical_tokenizations(seed):
    merges = random_merges(seed)
    automaton = TokenAutomaton(merges)
    labels = [
        label
        for label, token in enumerate(automaton.tokens)
        if set(token) <= set(b"ab")
    ]
    for path in product(labels, repeat=3):
        state = START
        tokens = [automaton.tokens[label] for label in path]
        for label in path:
            state = automaton.step(state, label)
        assert (state != REJECT) == (
            reference_bpe_merge(b"".join(tokens), merges) == tokens
        )


@pytest.mark.parametrize("n_words", [3, 300])
@pytest.mark.parametrize("seed", range(10))
def test_automaton_matches_reference_on_small_and_large_batches(seed, n_words):
    rng = random.Random(seed)
    merges = random_merges(seed)
    words = [bytes(rng.choices(b"ab", k=rng.randint(1, 25))) for _ in range(n_words)]
    automaton = TokenAutomaton(merges)
    actual = [
        automaton.tokens[label]
        for label in automaton.spell(*byte_view(pa.array(words)))
        if label != NO_PIECE
    ]
    assert actual == [
        token for word in words for token in reference_bpe_merge(word, merges)
    ]


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=30,
    )
)
def test_token_ids_match_reference_tokenizer(codec, tokenizer, texts):
    assert encode_texts(codec, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_unicode_splitting_matches_reference_tokenizer(codec, tokenizer):
    characters = [
        chr(code_point)
        for code_point in range(0, 0x33500, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(f"a{char}1{char} {char}'s" for char in characters)
    assert encode_texts(codec, [text]) == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(codec, tokenizer, ids):
    decoded = codec.decode(pa.array([np.array(ids, bpe.TOKEN_ID).tobytes()]))
    assert decoded.to_pylist() == [tokenizer.decode(ids, skip_special_tokens=False)]


def test_edge_case_rows_round_trip(codec, tokenizer, odd_docs):
    rows = to_records(bpe.decode(bpe.encode(odd_docs, codec), codec))
    assert [(row["doc_id"], row["text"]) for row in rows] == make_edge_case_rows()
    for row in rows:
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], bpe.TOKEN_ID).tolist() == ids
        assert (row["n_tokens"], row["decoded"], row["odd.name"]) == (
            len(ids),
            row["text"] or "",
            "own",
        )


def test_handles_empty_input_and_null_token_ids(spark, codec, no_docs):
    assert bpe.decode(bpe.encode(no_docs, codec), codec).isEmpty()
    assert (
        bpe.decode(frame(spark, "token_ids binary", [(None,)]), codec).first().decoded
        == ""
    )


def test_query_hashes_ids_and_text_without_shuffle(
    spark, sample_dir, sample_docs, tokenizer
):
    result = queries.bpe_round_trip(spark, sample_dir)
    rows = index_by(result, "doc_id")
    assert rows.keys() == sample_docs.keys() and "Exchange" not in get_physical_plan(
        result
    )
    for doc_id, doc in sample_docs.items():
        ids = np.array(
            tokenizer.encode(doc["text"], add_special_tokens=False).ids, "<u4"
        )
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), doc["text"].encode())
        ]
        assert list(rows[doc_id].values()) == [doc_id, len(ids), *digests]


def test_rejects_unsupported_tokenizers_and_invalid_merges():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BpeCodec.from_file("word_bpe_49k.json")
    with pytest.raises(ValueError, match="earlier"):
        TokenAutomaton([(b"ab", b"c"), (b"a", b"b")])


def test_slices_preserve_all_texts_and_limit_batch_size():
    texts = ["x" * size for size in (3, 0, 4, 50, 1, 1, 9, 0)]
    batches = [
        batch.to_pylist()
        for batch in slices(pa.array(["skipped", *texts])[1:], max_bytes=8)
    ]
    assert sum(batches, []) == texts and all(
        len("".join(batch[:-1])) < 8 for batch in batches
    )
