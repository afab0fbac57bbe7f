"""Tests for language identification: likelihoods against brute-force segmentation, and held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from fleetblend.llm import queries
from fleetblend.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from fleetblend.llm.lattice import PrefixLattice
from fleetblend.llm.sampling import (
    class_sizes,
    is_held_out,
    sample_key,
    sample_per_class,
)
from fleetblend.llm.vocabulary import PieceTrie, read_ranked_pieces
from fleetblend.llm.words import letter_pre_tokens
from fleetblend.operators.relational import union_all
from tests.compare import index_by, to_records
from tests.llm.corpus import SYLLABLES, make_documents, held_out, prose

PIECES = [bytes([value]) for value in range(256)] + [
    b"ab",
    b"ba",
    b"aba",
    b"abab",
    b"bbb",
]
WORDS = [b"ababab", b"aba", b"b", b"abbba", b"ababb"]


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if word.startswith(piece)
    ]
    return (
        [
            [head, *rest]
            for head in prefix_ids
            for rest in enumerate_segmentations(word[len(PIECES[head]) :])
        ]
        if word
        else [[]]
    )


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        make_documents(spark, [prose(seed, lang=lang) for seed in range(20)], lang)
        for lang in SYLLABLES
    ]
    unlabelled = [
        make_documents(spark, ["Привет мир", None], lang) for lang in (None, "und")
    ]
    return train_language_model(
        union_all([*labelled, *unlabelled]).coalesce(2), docs_per_language=15
    )


@pytest.mark.parametrize("max_levels", [256, 3, 0])
def test_forward_algorithm_and_expected_counts_match_brute_force(
    monkeypatch, max_levels
):
    monkeypatch.setattr("fleetblend.llm.lattice.MAX_LEVELS", max_levels)
    monkeypatch.setattr("fleetblend.llm.lattice._ORIGINS_AT_ONCE", 2)
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    model = LanguageModel(["only"], PieceTrie(PIECES), np.log(probs)[None])
    likelihoods = [
        sum(math.prod(probs[piece_ids]) for piece_ids in enumerate_segmentations(word))
        for word in WORDS
    ]
    lattice = PrefixLattice(pa.array(WORDS), model.vocabulary)
    assert lattice.forward(model.log_probabilities[0])[
        lattice.terminal
    ] == pytest.approx(np.log(likelihoods))

    expected = Counter()
    for n, (word, likelihood) in enumerate(zip(WORDS, likelihoods), 1):
        for piece_ids in enumerate_segmentations(word):
            for piece_id in piece_ids:
                expected[piece_id] += n * math.prod(probs[piece_ids]) / likelihood
    (actual,) = model.expected_uses(
        [pa.record_batch({"language": [0] * 5, "word": WORDS, "n": [1, 2, 3, 4, 5]})]
    )
    assert {row["piece"]: row["uses"] for row in actual.to_pylist()} == pytest.approx(
        dict(expected)
    )


def test_predictions_and_scores_match_reference_forward_pass(model):
    id_by_piece = {
        piece: i
        for i, piece in enumerate(read_ranked_pieces("byte_bpe_multi_50k.tiktoken"))
    }
    uniform_log_probs = np.full(
        len(id_by_piece), -math.log(len(id_by_piece)), np.float32
    )
    log_probs = np.vstack([model.log_probabilities, uniform_log_probs])
    max_piece_len = max(map(len, id_by_piece))

    def reference_log_likelihoods(word: bytes) -> np.ndarray:
        forward = [np.zeros(len(log_probs))]
        for end in range(1, len(word) + 1):
            candidates = (
                (start, id_by_piece.get(word[start:end]))
                for start in range(max(end - max_piece_len, 0), end)
            )
            arcs = [
                forward[start] + log_probs[:, piece_id]
                for start, piece_id in candidates
                if piece_id is not None
            ]
            forward.append(np.logaddexp.reduce(arcs))
        return forward[-1]

    texts = [
        "Es 12, ON!",
        "a",
        "ein mente",
        prose(50, 30, "cc"),
        "ther" * 2_500 + "einung" * 1_667,
    ]
    for text, actual in zip(texts, model.predict(pa.array(texts)).to_pylist()):
        log_likelihoods = sum(
            reference_log_likelihoods(word.encode())
            for word in regex.findall(r" ?\p{L}+", text.lower())
        )
        score = math.exp(
            log_likelihoods[:-1].max() - np.logaddexp.reduce(log_likelihoods)
        )
        assert actual == {
            "lang_pred": model.languages[log_likelihoods[:-1].argmax()],
            "score": pytest.approx(score),
        }
        assert model.log_likelihoods(letter_pre_tokens(pa.array([text.lower()])))[
            :, 0
        ] == pytest.approx(log_likelihoods)


def test_accuracy_on_held_out_sample_documents(spark, sample_dir, sample_docs):
    rows = index_by(queries.language_id(spark, sample_dir), "doc_id")
    assert {doc_id: row["held_out"] for doc_id, row in rows.items()} == {
        key: held_out(key) for key in sample_docs
    }
    is_correct = [
        row["lang_pred"] == sample_docs[doc_id]["lang"]
        for doc_id, row in rows.items()
        if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.95 and all(
        0 <= row["score"] <= 1 for row in rows.values()
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = make_documents(spark, [prose(seed) for seed in range(30)])
    relabelled_df = docs.withColumn("held", is_held_out()).selectExpr(
        "doc_id", "text", "IF(held, 'leak', lang) AS lang"
    )
    relabelled_df.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.lang_pred for row in queries.language_id(spark, str(tmp_path)).collect()
    } == {"aa"}


def test_identifies_short_uppercase_and_mixed_language_texts(model):
    lang_by_text = {
        prose(100 + seed, 6, lang).upper(): lang
        for lang in ("aa", "cc")
        for seed in range(20)
    }
    lang_by_text[prose(0, 2_000, "aa") + prose(0, 9_000, "bb")] = "bb"
    assert list(model.languages) == list(SYLLABLES)
    assert model.predict(pa.array(list(lang_by_text))).field(
        "lang_pred"
    ).to_pylist() == list(lang_by_text.values())


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    docs = make_documents(
        spark,
        [
            prose(99),
            "12 + ٣ = 😀",
            "Все люди рождаются свободными и равными",
            None,
            "é",
        ],
    )
    actual = [
        (row.lang_pred == "und", round(row.score))
        for row in identify_languages(docs, model).collect()
    ]
    assert (
        actual[:4] == [(False, 1), (True, 0), (False, 0), (True, 0)]
        and not actual[4][0]
    )
    assert [
        row.doc_id
        for row in filter_by_language_score(docs.filter("doc_id < 4"), model).collect()
    ] == [0]


def test_trains_and_predicts_on_edge_case_rows(odd_docs):
    rows = to_records(identify_languages(odd_docs, train_language_model(odd_docs)))
    assert [row["lang_pred"] for row in rows] == ["und"] * 3 + ["aa"] * 9
    assert all(0 <= row["score"] <= 1 and row["label"] == "own" for row in rows)


def test_model_trained_on_empty_input_predicts_undetermined(odd_docs, no_docs):
    empty_model = train_language_model(no_docs)
    assert identify_languages(no_docs, empty_model).isEmpty()
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(odd_docs, empty_model).collect()
    } == {("und", 0)}


def test_tie_break_picks_first_language():
    tied_model = LanguageModel(
        ["xx", "yy"], PieceTrie(PIECES), np.full((2, len(PIECES)), -1.0)
    )
    assert tied_model.predict(pa.array(["ab"]))[0]["lang_pred"].as_py() == "xx"


def test_sampling_caps_each_class_and_keeps_all_rare_class_rows(spark):
    df = (
        spark.range(5_000)
        .selectExpr("id", "IF(id < 7, 'rare', 'common') AS label")
        .withColumn("lot", sample_key("id"))
    )
    assert class_sizes(sample_per_class(df, class_sizes(df), 50)) == {
        "rare": 7,
        "common": 50,
    }
