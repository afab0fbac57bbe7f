"""Tests for the toxicity model: gradients, windowing and holdout accuracy. All insults are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from fleetblend.llm import queries
from fleetblend.llm.embeddings import EmbeddingTable, hash_word_features
from fleetblend.llm.gru import GruNetwork
from fleetblend.llm.toxicity import (
    ToxicityTrainingConfig,
    out_of_fold_scores,
    score_toxicity,
    train_toxicity_model,
)
from tests.compare import index_by, to_records
from tests.llm.corpus import make_documents, held_out, prose
from tests.odd_fleet import frame

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grumblok", "grumblash", "snarvik", "plonkwit"]


def insulting(seed: int, insults=INSULTS) -> str:
    rng = random.Random(seed)
    words = prose(seed).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def make_labelled_documents(spark, n_docs: int, should_flip_label=lambda doc_id: False):
    texts = [prose(seed) if seed % 5 else insulting(seed) for seed in range(n_docs)]
    labels = [
        (doc_id, int((doc_id % 5 == 0) != should_flip_label(doc_id)))
        for doc_id in range(n_docs)
    ]
    return make_documents(spark, texts).coalesce(2), frame(
        spark, LABELS_SCHEMA, labels
    ).coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(
        *make_labelled_documents(spark, 400),
        ToxicityTrainingConfig(docs_per_class=200, steps=120),
    )


def score_texts(model, texts: list[str]) -> np.ndarray:
    return model.score(pa.array(texts)).to_numpy()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = GruNetwork(
        *(
            rng.normal(0, 0.6, values.shape)
            for values in GruNetwork.untrained(3, 2, rng)
        )
    )
    inputs = rng.normal(size=(5, 3, 4))
    labels = np.array([0, 1, 1, 0])
    mask = np.arange(5)[:, None] < [5, 1, 3, 5]

    def compute_loss() -> float:
        logits = network.logits(inputs, mask)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    param_grads, input_grad = network.gradient(inputs, mask, labels)
    for values, grad in zip([*network, inputs], [*param_grads, input_grad]):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert grad[index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-5
            )


def test_score_matches_max_window_score_of_reference_gru(model):
    network = model.network
    hidden_size = model.network.from_state.shape[-1]

    def sigmoid(value):
        return 1 / (1 + np.exp(-value))

    def embed_word(word: str) -> np.ndarray:
        embeddings = []
        for table, features in zip(model.tables, hash_word_features(pa.array([word]))):
            known_vectors = [
                table.vectors[table.hashes == key][0]
                for key in features.keys
                if key in table.hashes
            ]
            embeddings.append(
                sum(known_vectors, np.zeros(table.vectors.shape[1]))
                / max(len(known_vectors), 1) ** 0.5
            )
        return np.concatenate(embeddings)

    def run_gru(direction: int, vectors: list) -> list:
        states = [np.zeros(hidden_size)]
        for vector in vectors:
            input_proj = np.split(
                network.from_input[direction] @ vector
                + network.gate_bias[direction][:, 0],
                3,
            )
            hidden_proj = np.split(network.from_state[direction] @ states[-1], 3)
            update = sigmoid(input_proj[0] + hidden_proj[0])
            reset = sigmoid(input_proj[1] + hidden_proj[1])
            states.append(
                (1 - update) * states[-1]
                + update * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        return states[1:]

    def score_window(vectors: list) -> float:
        hidden_states = np.hstack(
            [run_gru(0, vectors), run_gru(1, vectors[::-1])[::-1]]
        )
        pooled = np.average(
            hidden_states, axis=0, weights=np.exp(hidden_states @ network.attention)
        )
        return sigmoid(pooled @ network.readout + network.bias[0])

    texts = [
        insulting(1_001),
        prose(1_002),
        prose(1_003, 5),
        f"{prose(1_004, 70)} Grumblok!",
    ]
    for text, actual in zip(texts, score_texts(model, texts)):
        vectors = [embed_word(word) for word in re.findall(r"\w+", text.lower())]
        starts = [
            *range(0, len(vectors) - model.window, model.stride),
            max(len(vectors) - model.window, 0),
        ]
        assert actual == pytest.approx(
            max(score_window(vectors[i : i + model.window]) for i in starts), rel=1e-3
        )


def test_embedding_gradient_is_adjoint_of_forward_pass():
    rng, (_, ngrams) = np.random.default_rng(0), hash_word_features(
        pa.array(["réeux", "a", "réeuxon", "other"])
    )
    hashes = np.unique(ngrams.keys[: ngrams.offsets[1]])
    table = EmbeddingTable(hashes, rng.normal(size=(len(hashes), 3)))
    rows = table.look_up(ngrams)
    word_grad = rng.normal(size=(4, 3))
    assert np.diff(rows.offsets).tolist() == [9, 0, 6, 0]
    assert (table.embed(rows) * word_grad).sum() == pytest.approx(
        (table.gradient(rows, word_grad) * table.vectors).sum()
    )


@pytest.mark.parametrize("n_words", [0, 1, 32, 33, 56, 57, 1_000])
def test_windows_overlap_and_cover_every_word(model, n_words):
    windows = model.cut(pa.array(["word " * n_words]))
    assert {
        i for start, end in zip(windows.start, windows.end) for i in range(start, end)
    } == set(range(n_words))
    assert (windows.end[:-1] - windows.start[1:] >= model.window - model.stride).all()


def test_generalizes_to_unseen_texts_and_inflections(model):
    seeds = range(1_000, 1_100)
    assert (score_texts(model, list(map(prose, seeds))) < 0.3).mean() >= 0.98
    assert (score_texts(model, list(map(insulting, seeds))) >= 0.3).mean() >= 0.98
    assert (
        score_texts(
            model, [insulting(seed, ["SNARVIKS!", "plonkwitted"]) for seed in seeds]
        )
        >= 0.3
    ).mean() >= 0.9


def test_detects_toxic_passage_anywhere_in_long_text(model):
    clean, passage = prose(7, 40_000), insulting(8)
    scores = score_texts(
        model,
        [
            clean,
            f"{passage} {clean}",
            f"{clean} {passage} {clean}",
            f"{clean} {passage}",
        ],
    )
    assert scores[0] < 0.3 <= scores[1:].min()


def test_holdout_f1_on_sample_data_exceeds_threshold(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.001", "sf0.1")
    rows = index_by(queries.toxicity(spark, data_dir), "doc_id")
    labels = to_records(queries.read_table(spark, data_dir, "labels"))
    holdout = [
        (label["toxic"], rows[label["doc_id"]]["predicted"])
        for label in labels
        if held_out(label["doc_id"])
    ]
    toxic, predicted = np.array(holdout).T
    assert 2 * (toxic & predicted).sum() / (toxic.sum() + predicted.sum()) > 0.85
    for doc_id, row in rows.items():
        assert (row["predicted"], row["held_out"]) == (
            row["score"] >= 0.3,
            held_out(doc_id),
        )


def test_holdout_labels_do_not_leak_into_results(spark, tmp_path):
    results = []
    for name, should_flip_label in (
        ("true", lambda doc_id: False),
        ("flipped", held_out),
    ):
        for table, df in zip(
            ("documents", "labels"),
            make_labelled_documents(spark, 60, should_flip_label),
        ):
            df.write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        results.append(
            index_by(queries.toxicity(spark, f"{tmp_path}/{name}"), "doc_id")
        )
    assert results[0] == results[1]


def test_handles_edge_case_documents_and_labels(spark, odd_docs):
    labels = [
        (1, 1),
        (2, 0),
        (None, 1),
        (5, 1),
        (5, 1),
        (5, 0),
        (6, 0),
        (7, None),
        (9, 7),
        (404, 1),
        (-(2**63), 0),
    ]
    model = train_toxicity_model(
        odd_docs, frame(spark, LABELS_SCHEMA, labels), ToxicityTrainingConfig(steps=5)
    )
    rows = to_records(score_toxicity(odd_docs, model))
    assert [row["score"] for row in rows[:3]] == [0, 0, 0] and rows[4][
        "score"
    ] == pytest.approx(rows[5]["score"])
    assert len(rows) == 12 and all(
        0 <= row["score"] <= 1 and row["label"] == "own" for row in rows
    )


def test_model_trained_without_labels_predicts_non_toxic(spark, odd_docs, no_docs):
    untrained_model = train_toxicity_model(no_docs, frame(spark, LABELS_SCHEMA, []))
    assert score_toxicity(no_docs, untrained_model).isEmpty()
    assert {
        row.predicted for row in score_toxicity(odd_docs, untrained_model).collect()
    } == {0}


def test_fold_is_scored_without_its_own_labels(spark):
    config = ToxicityTrainingConfig(steps=20)
    baseline = index_by(
        out_of_fold_scores(*make_labelled_documents(spark, 120), config, n_folds=2),
        "doc_id",
    )
    first_fold_ids = {doc_id for doc_id, row in baseline.items() if row["fold"] == 0}
    flipped = index_by(
        out_of_fold_scores(
            *make_labelled_documents(spark, 120, first_fold_ids.__contains__),
            config,
            n_folds=2,
        ),
        "doc_id",
    )
    unchanged_ids = {
        doc_id
        for doc_id, row in baseline.items()
        if row["score"] == pytest.approx(flipped[doc_id]["score"])
    }
    assert (
        len(baseline) == 120
        and 30 < len(first_fold_ids) < 90
        and unchanged_ids == first_fold_ids
    )
