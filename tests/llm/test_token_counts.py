"""Tests for token counts against a reference that segments each word independently."""

from __future__ import annotations

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import regex

from fleetblend.llm import lattice, queries
from fleetblend.llm.lattice import PrefixLattice
from fleetblend.llm.token_counts import UnigramModel, count_tokens
from fleetblend.llm.vocabulary import read_ranked_pieces
from fleetblend.llm.words import PRE_TOKEN_PATTERN
from tests.compare import index_by, get_physical_plan, to_records
from tests.llm.corpus import make_edge_case_rows

BYTE_TOKENS = [bytes([value]) for value in range(256)]


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_ranks()


@pytest.fixture(scope="module")
def count_by_hand(model):
    log_probs = dict(
        zip(read_ranked_pieces("byte_bpe_50k.tiktoken"), model.log_probabilities)
    )
    max_piece_len = max(map(len, log_probs))

    @cache
    def segment(word: bytes) -> tuple[float, int, float]:
        viterbi, forward = [(0.0, 0)], [0.0]
        for end in range(1, len(word) + 1):
            starts = [
                start
                for start in range(max(end - max_piece_len, 0), end)
                if word[start:end] in log_probs
            ]
            viterbi.append(
                max(
                    (
                        viterbi[start][0] + log_probs[word[start:end]],
                        viterbi[start][1] - 1,
                    )
                    for start in starts
                )
            )
            forward.append(
                np.logaddexp.reduce(
                    [forward[start] + log_probs[word[start:end]] for start in starts]
                )
            )
        return *viterbi[-1], forward[-1]

    def count(text: str | None) -> tuple[int, int, float, float]:
        word_stats = [
            segment(pre_token.encode())
            for pre_token in regex.findall(PRE_TOKEN_PATTERN, text or "")
        ]
        best_log_prob, neg_token_count, log_likelihood = np.reshape(
            word_stats, (-1, 3)
        ).sum(axis=0)
        return (
            -neg_token_count,
            len(word_stats),
            pytest.approx(best_log_prob),
            pytest.approx(log_likelihood),
        )

    return count


def counts(row: dict) -> tuple:
    return (
        row["n_tokens"],
        row["n_pre_tokens"],
        row["log_probability"],
        row["log_likelihood"],
    )


def test_sample_counts_match_reference_and_approximate_bpe(
    spark, sample_dir, sample_docs, count_by_hand, tokenizer
):
    result_df = queries.token_counts(spark, sample_dir)
    actual = {
        doc_id: counts(row) for doc_id, row in index_by(result_df, "doc_id").items()
    }
    assert actual == {
        doc_id: count_by_hand(doc["text"]) for doc_id, doc in sample_docs.items()
    }
    bpe_token_count = sum(
        len(tokenizer.encode(doc["text"])) for doc in sample_docs.values()
    )
    assert sum(n_tokens for n_tokens, *_ in actual.values()) == pytest.approx(
        bpe_token_count, rel=0.05
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_edge_case_rows_and_empty_input(
    model, odd_docs, no_docs, count_by_hand
):
    rows = to_records(count_tokens(odd_docs, model))
    assert list(map(counts, rows)) == [
        count_by_hand(text) for _, text in make_edge_case_rows()
    ]
    assert {row["score"] for row in rows} == {"own"} and count_tokens(
        no_docs, model
    ).isEmpty()


def test_segments_long_words_without_truncation(model, count_by_hand, monkeypatch):
    monkeypatch.setattr(lattice, "_ORIGINS_AT_ONCE", 777)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("etaoinshré", k=20_000)),
        "the " + "-" * 3_000 + " " + "a" * 257,
    ]
    assert list(map(counts, model.count(pa.array(texts)).to_pylist())) == list(
        map(count_by_hand, texts)
    )


def test_counts_are_independent_of_other_texts_in_batch(model):
    rng = random.Random(0)
    texts = ["".join(rng.choices("the ré1!\n", k=rng.randrange(40))) for _ in range(60)]
    assert model.count(pa.array(texts)).to_pylist() == [
        model.count(pa.array([text]))[0].as_py() for text in texts
    ]


def test_uses_most_likely_segmentation_and_breaks_ties_by_fewest_tokens():
    model = UnigramModel([*BYTE_TOKENS, b"ab", b"cd"], [-1.0] * 256 + [-2.0, -2.5])
    assert model.count(pa.array(["ab", "cd"])).field("n_tokens").to_pylist() == [1, 2]


def test_likelihood_sums_over_all_segmentations():
    model = UnigramModel(
        [*BYTE_TOKENS, b"ab", b"bc"], np.log([0.002] * 256 + [0.1, 0.2])
    )
    (actual,) = model.count(pa.array(["abc"])).to_pylist()
    assert np.exp(actual["log_probability"]) == pytest.approx(0.002 * 0.2)
    assert np.exp(actual["log_likelihood"]) == pytest.approx(
        0.002**3 + 0.1 * 0.002 + 0.002 * 0.2
    )


def test_lattice_shares_nodes_for_common_prefixes(model):
    trie = PrefixLattice(pa.array([b"there", b"the", b"then", b"to"]), model.vocabulary)
    assert trie.n_nodes == len({"", "t", "th", "the", "ther", "there", "then", "to"})


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        UnigramModel(BYTE_TOKENS[1:], [-1.0] * 255)
