"""Toxicity scoring with a recurrent network over sliding windows of each text.

A document's score is the maximum over its windows, so one abusive passage counts regardless of how much
harmless text surrounds it. Labels are per document, and training uses the same max pooling: it backpropagates
only through each document's highest-scoring window.

Spark draws a bounded sample of the labelled documents and selects discriminative words and character
n-grams. The network is trained on that sample and then scores every text without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, length, lit

from fleetblend.llm.adam import Adam
from fleetblend.llm.batches import (
    apply_kernel,
    lengths_to_offsets,
    ranges,
    slices,
    sanitize_text,
)
from fleetblend.llm.embeddings import WordFeatures, EmbeddingTable, hash_word_features
from fleetblend.llm.gru import GruNetwork, sigmoid
from fleetblend.llm.sampling import class_sizes, sample_key, sample_per_class
from fleetblend.llm.words import TokenizedTexts, alphanumeric_words
from fleetblend.operators.relational import union_all
from fleetblend.sources.scratch import materialize, scratch_scope

_WINDOWS_PER_BATCH = 1_024
_COUNT_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sample limits, network dimensions and training hyperparameters.

    The sample has at most ``docs_per_class`` documents of each class, with at most
    ``max_doc_chars`` characters each. These limits never apply to scoring.

    ``chance_features`` roughly bounds the expected number of features selected by chance. Embeddings are initialized
    from class log-ratios, and their learning rate is divided by ``vector_damping``. Tune with ``out_of_fold_scores``.
    """

    docs_per_class: int = 2_000
    max_doc_chars: int = 20_000
    telling_features: int = 8_192
    chance_features: float = 8
    frequent_words: int = 256
    vector_size: int = 6
    hidden_size: int = 8
    window: int = 32
    stride: int = 24
    steps: int = 240
    docs_per_step: int = 32
    learning_rate: float = 0.03
    vector_damping: float = 9
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "the stride must be positive and at most the window, or words would be skipped"
            )


class Windows(NamedTuple):
    """Sliding windows over a batch of texts. Text ``i`` has windows ``offsets[i]`` to ``offsets[i + 1]``.

    A window covers ``words[start:end]``. Each word is an index into the ``rows`` of every
    embedding table; all out-of-vocabulary words share one index.
    """

    words: np.ndarray
    rows: Sequence[WordFeatures]
    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A GRU classifier with its word and character n-gram embedding tables."""

    tables: Sequence[EmbeddingTable]
    network: GruNetwork
    window: int
    stride: int

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the maximum toxicity probability over each text's windows, or 0 for a text without words."""
        windows = self.cut(texts)
        scores = np.zeros(len(texts))
        logits = self.logits(
            windows, self.embed(windows), np.arange(len(windows.start))
        )
        non_empty = np.flatnonzero(np.diff(windows.offsets))
        scores[non_empty] = sigmoid(
            np.maximum.reduceat(logits, windows.offsets[non_empty]).astype(float)
        )
        return pa.array(scores)

    def cut(self, texts: pa.Array) -> Windows:
        """Split texts into windows every ``stride`` words, shifting the last one back to end where the text ends."""
        words = _tokenize(texts)
        table_rows = [
            table.look_up(features)
            for table, features in zip(self.tables, hash_word_features(words.distinct))
        ]
        in_vocab = sum(np.diff(rows.offsets) for rows in table_rows) > 0
        vocab_idx = np.append(np.flatnonzero(in_vocab), np.flatnonzero(~in_vocab)[:1])
        index_map = np.where(in_vocab, in_vocab.cumsum() - 1, len(vocab_idx) - 1)

        lengths = np.diff(words.offsets)
        max_start = (lengths - self.window).clip(0)
        n_windows = (lengths > 0) + -(-max_start // self.stride)
        relative_start = np.minimum(
            self.stride * ranges(np.zeros_like(n_windows), n_windows),
            max_start.repeat(n_windows),
        )
        start = words.offsets[:-1].repeat(n_windows) + relative_start
        end = start + np.minimum(lengths, self.window).repeat(n_windows)
        return Windows(
            index_map[words.index],
            [rows.of(vocab_idx) for rows in table_rows],
            start,
            end,
            lengths_to_offsets(n_windows),
        )

    def embed(self, windows: Windows) -> np.ndarray:
        """Return one row per distinct word, concatenating its embeddings from all tables."""
        return np.hstack(
            [table.embed(rows) for table, rows in zip(self.tables, windows.rows)]
        )

    def logits(
        self, windows: Windows, embeddings: np.ndarray, window_idx: np.ndarray
    ) -> np.ndarray:
        """Compute the logits of the selected windows."""
        logits = np.empty(len(window_idx), np.float32)
        for start in range(0, len(window_idx), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            words, mask = self.lay_out(windows, window_idx[batch])
            logits[batch] = self.network.logits(
                embeddings.take(words, axis=0).transpose(0, 2, 1), mask
            )
        return logits

    def lay_out(
        self, windows: Windows, window_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected windows' word indices and mask (False for padding), both shaped (time step, window)."""
        positions = windows.start[window_idx] + np.arange(self.window)[:, None]
        return (
            windows.words.take(positions, mode="clip"),
            positions < windows.end[window_idx],
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Null ids and labels are ignored, and only the maximum text is used among rows that share an id.
    Texts are deduplicated, and a text is toxic if any of its sampled labels is toxic.
    If either class has no texts, the model predicts the smoothed rate of toxic labels for every
    text, which is close to 0 if there are none.
    """
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS label").filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    class_counts = class_sizes(valid_labels)
    rng = np.random.default_rng(config.seed)
    sampled_labels = sample_per_class(
        valid_labels.withColumn("lot", sample_key("doc_id")),
        class_counts,
        config.docs_per_class,
    ).distinct()
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("text", sanitize_text())
    )
    short_texts = texts.filter(length("text") <= config.max_doc_chars)
    deduplicated = short_texts.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    with scratch_scope(docs.sparkSession):
        train_docs = materialize(
            deduplicated.groupBy("text").agg(F.max("label").alias("label"))
        )
        tables = _init_embedding_tables(train_docs, config, rng)
        sample = train_docs.toArrow().sort_by("text")

    network = GruNetwork.untrained(
        len(tables) * config.vector_size, config.hidden_size, rng
    )
    model = ToxicityModel(tables, network, config.window, config.stride)
    _fit(
        model,
        model.cut(sample["text"].combine_chunks()),
        sample["label"].to_numpy(),
        config,
        rng,
    )
    # Training batches are class-balanced, so add the prior log-odds back to the bias.
    prior_log_odds = math.log(
        (class_counts.get(1, 0) + 0.01) / (class_counts.get(0, 0) + 1)
    )
    return replace(model, network=network._replace(bias=network.bias + prior_log_odds))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold`` and 0 otherwise.

    Every window is scored, regardless of text length. A text that is null or has no letters or digits
    scores 0. Duplicate rows are each scored, other columns pass through unless overwritten, and empty
    input gives empty output.
    """
    scored = docs.withColumn(
        "score", apply_kernel(model.score, sanitize_text(), "double")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def out_of_fold_scores(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    n_folds: int = 3,
) -> DataFrame:
    """Return out-of-fold predictions as ``(doc_id, toxic, fold, score, predicted)`` for each labelled document.

    Identical texts share a fold to prevent label leakage. Null ids and labels are dropped, null texts are treated as
    empty, duplicate rows are each scored, other columns are ignored, and the result is empty if there are no labels.
    """
    if n_folds < 2:
        raise ValueError("cross-validation takes at least two folds")
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").filter(
        "toxic IN (0, 1)"
    )
    texts = docs.select("doc_id", "text").join(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id"
    )
    labelled = materialize(
        texts.withColumn("fold", sample_key(sanitize_text()) % n_folds)
    )

    def score_fold(fold: int) -> DataFrame:
        train_docs = labelled.filter(col("fold") != fold)
        return score_toxicity(
            labelled.filter(col("fold") == fold),
            train_toxicity_model(train_docs, train_docs, config),
        )

    return union_all(map(score_fold, range(n_folds))).drop("text")


def _fit(
    model: ToxicityModel,
    windows: Windows,
    labels: np.ndarray,
    config: ToxicityTrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Train the model in place on class-balanced mini-batches."""
    class_indices = [
        np.flatnonzero((labels == label) & (np.diff(windows.offsets) > 0))
        for label in (0, 1)
    ]
    if not all(map(len, class_indices)):
        return
    network_optimizer = Adam(model.network, 0)
    embedding_optimizer = Adam([table.vectors for table in model.tables], 0)
    for learning_rate in np.linspace(
        config.learning_rate, 0, config.steps, endpoint=False
    ):
        doc_idx = np.concatenate(
            [
                rng.choice(indices, config.docs_per_step // 2)
                for indices in class_indices
            ]
        )
        embeddings = model.embed(windows)
        words, mask = model.lay_out(
            windows, _find_most_toxic_windows(model, windows, embeddings, doc_idx)
        )
        network_grads, input_grads = model.network.gradient(
            embeddings[words].transpose(0, 2, 1), mask, labels[doc_idx] == 1
        )
        word_grads = np.split(
            input_grads.transpose(0, 2, 1)[mask], len(model.tables), axis=1
        )
        network_optimizer.rate, embedding_optimizer.rate = (
            learning_rate,
            learning_rate / config.vector_damping,
        )
        network_optimizer.step(network_grads)
        embedding_optimizer.step(
            map(
                EmbeddingTable.gradient,
                model.tables,
                (rows.of(words[mask]) for rows in windows.rows),
                word_grads,
            )
        )


def _find_most_toxic_windows(
    model: ToxicityModel, windows: Windows, embeddings: np.ndarray, doc_idx: np.ndarray
) -> np.ndarray:
    n_windows = np.diff(windows.offsets)[doc_idx]
    window_idx = ranges(windows.offsets[doc_idx], n_windows)
    order = np.lexsort(
        [
            model.logits(windows, embeddings, window_idx),
            np.arange(len(doc_idx)).repeat(n_windows),
        ]
    )
    return window_idx[order[n_windows.cumsum() - 1]]


def _init_embedding_tables(
    train_docs: DataFrame, config: ToxicityTrainingConfig, rng: np.random.Generator
) -> list[EmbeddingTable]:
    """Initialize embeddings for the discriminative features and the most frequent words.

    Features are selected by a likelihood-ratio test (Dunning, 1993) whose threshold grows with the number of
    features tested. Each embedding's first dimension starts as the feature's log-ratio between the classes,
    which lets the network learn from a few dozen toxic documents.
    """
    class_counts = class_sizes(train_docs)
    n_non_toxic = class_counts.get(0, 0)
    n_toxic = class_counts.get(1, 0)
    gain_sql = (
        f"{_log_likelihood_sql('toxic', 'other')} + {_log_likelihood_sql(f'{n_toxic} - toxic', f'{n_non_toxic} - other')}"
        f" - {_log_likelihood_sql(n_toxic, n_non_toxic)}"
    )
    toxic_rate = (n_toxic + 1) / (n_toxic + n_non_toxic + 2)
    log_ratio_sql = f"ln((toxic + {toxic_rate:e}) / (other + {1 - toxic_rate:e}) * {(1 - toxic_rate) / toxic_rate:e})"
    partial_counts = train_docs.mapInArrow(
        _count_features, "kind long, hash long, toxic long, other long"
    )
    totals = partial_counts.groupBy("kind", "hash").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )
    scored = totals.filter("toxic + other > 1").selectExpr(
        "*", f"{gain_sql} AS gain", f"{log_ratio_sql} AS evidence"
    )
    features = materialize(scored)

    tables = []
    for kind, n_frequent in enumerate([config.frequent_words, 0]):
        candidates = features.filter(col("kind") == kind)
        n_features, max_gain = candidates.agg(F.count("*"), F.max("gain")).first()
        discriminative = candidates.filter(
            col("gain")
            >= min(
                math.log(1 + n_features / config.chance_features), (max_gain or 0) / 2
            )
        )
        discriminative = (
            discriminative.orderBy(desc("gain"), "hash")
            .limit(config.telling_features)
            .select("hash", "evidence")
        )
        frequent = (
            candidates.orderBy(expr("toxic + other").desc(), "hash")
            .limit(n_frequent)
            .select("hash", lit(0.0))
        )
        log_ratio_by_hash = dict(frequent.collect()) | dict(discriminative.collect())
        embeddings = rng.normal(
            0, 0.01, (len(log_ratio_by_hash), config.vector_size)
        ).astype(np.float32)
        embeddings[:, 0] = np.array(list(log_ratio_by_hash.values())) / 4
        tables.append(
            EmbeddingTable(np.array(list(log_ratio_by_hash), np.int64), embeddings)
        )
    return tables


def _log_likelihood_sql(n_positive: str | int, n_negative: str | int) -> str:
    """Build SQL for the Bernoulli log-likelihood of the given counts at their observed rate."""
    terms = (
        f"({count}) * ln(greatest({count}, 1))"
        for count in (n_positive, n_negative, f"{n_positive} + {n_negative}")
    )
    return "({} + {} - {})".format(*terms)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the toxic and non-toxic documents that contain each feature."""
    for batch in batches:
        for label in (0, 1):
            for words in map(
                _tokenize,
                slices(
                    batch["text"].filter(pc.equal(batch["label"], label)),
                    _COUNT_SLICE_BYTES,
                ),
            ):
                words_by_doc = [
                    np.unique(word_idx)
                    for word_idx in np.split(words.index, words.offsets[1:-1])
                ]
                for kind, features in enumerate(hash_word_features(words.distinct)):
                    doc_freqs = pa.concat_arrays(
                        [
                            pc.unique(features.of(word_idx).keys)
                            for word_idx in words_by_doc
                        ]
                    ).value_counts()
                    counts = doc_freqs.field("counts").to_numpy()
                    columns = [
                        np.full(len(counts), kind),
                        doc_freqs.field("values"),
                        counts * label,
                        counts * (1 - label),
                    ]
                    yield pa.record_batch(columns, ["kind", "hash", "toxic", "other"])


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return alphanumeric_words(pc.utf8_lower(texts))
