"""Language identification with one unigram model per language over a shared, fixed vocabulary.

Each model assigns a probability to every subword piece. The forward algorithm sums a word's likelihood over
all its segmentations, so no language is scored with another's segmentation. The probabilities are learned
by expectation maximization (Kudo, 2018), with the expected counts aggregated in Spark.
Texts are lowercased, and digits and punctuation are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from fleetblend.llm.batches import (
    apply_kernel,
    segment_sums,
    slices,
    sanitize_text,
    with_kernel_columns,
)
from fleetblend.llm.lattice import PrefixLattice
from fleetblend.llm.sampling import class_sizes, sample_key, sample_per_class
from fleetblend.llm.vocabulary import PieceTrie, read_ranked_pieces
from fleetblend.llm.words import TokenizedTexts, letter_pre_tokens
from fleetblend.models.arrow import column
from fleetblend.sources.schemas import DOUBLE, STRING, struct
from fleetblend.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Fraction of each language's probability mass that is spread uniformly, so that no piece has zero probability.
_SMOOTHING = 0.05

_PREDICTION_SCHEMA = struct(lang_pred=STRING, score=DOUBLE)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has one row per language and one column per piece."""

    languages: Sequence[str]
    vocabulary: PieceTrie
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for a batch of texts. See ``identify_languages``."""
        words = _tokenize(texts)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        non_empty = np.flatnonzero(np.diff(words.offsets))
        if self.languages:
            log_likelihoods = self.log_likelihoods(words)[:, non_empty]
            labels[non_empty] = np.array(self.languages, object)[
                log_likelihoods[:-1].argmax(axis=0)
            ]
            scores[non_empty] = np.exp(
                log_likelihoods[:-1].max(axis=0) - np.logaddexp.reduce(log_likelihoods)
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], _PREDICTION_SCHEMA.names
        )

    def log_likelihoods(self, words: TokenizedTexts) -> np.ndarray:
        """Return a (language, text) log-likelihood matrix. An extra last row models an unknown language as uniform."""
        lattice = PrefixLattice(words.distinct, self.vocabulary)
        models = [*self.log_probabilities, _uniform_log_probabilities(self.vocabulary)]
        word_scores = (
            lattice.forward(log_probs)[lattice.terminal] for log_probs in models
        )
        return np.array(
            [
                segment_sums(scores.take(words.index), words.offsets)
                for scores in word_scores
            ]
        )

    def expected_uses(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute expected piece counts over all segmentations of the ``(language, word, n)`` rows (the E-step)."""
        counts = np.zeros(self.log_probabilities.shape)
        for language, words in _split_by_language(batches):
            lattice = PrefixLattice(words["word"], self.vocabulary)
            log_probs = self.log_probabilities[language]
            log_alpha = lattice.forward(log_probs)
            # Propagate word counts backward from the terminal nodes, splitting them across arcs by probability.
            node_counts = np.bincount(
                lattice.terminal, column(words, "n"), lattice.n_nodes
            )
            for level in reversed(lattice.levels):
                target = level.nodes.start + level.target
                arc_count = node_counts[target] * np.exp(
                    log_alpha[level.origin] + log_probs[level.piece] - log_alpha[target]
                )
                np.add.at(node_counts, level.origin, arc_count)
                np.add.at(counts[language], level.piece, arc_count)
            node_counts_view, log_alpha_view, log_probs_view, counts_view = map(
                memoryview, (node_counts, log_alpha, log_probs, counts[language])
            )
            for origin, target, piece in lattice.chain_arcs(-1):
                arc_count = node_counts_view[target] * math.exp(
                    log_alpha_view[origin]
                    + log_probs_view[piece]
                    - log_alpha_view[target]
                )
                node_counts_view[origin] += arc_count
                counts_view[piece] += arc_count
        language, piece = np.nonzero(counts)
        yield pa.record_batch(
            {"language": language, "piece": piece, "uses": counts[language, piece]}
        )


def train_language_model(
    docs: DataFrame,
    rank_file: str = "byte_bpe_multi_50k.tiktoken",
    docs_per_language: int = 5_000,
    iterations: int = 3,
) -> LanguageModel:
    """Train on the full ``text`` of up to ``docs_per_language`` documents per ``lang``, sampled by ``doc_id``.

    Rows whose ``lang`` is null or ``und`` are ignored. If no rows remain, the model has no languages.
    Every task holds the whole model, so more than ``sampling.MAX_CLASSES`` languages raise ``ValueError``.
    """
    vocabulary = PieceTrie(read_ranked_pieces(rank_file))
    labelled = docs.select(
        col("lang").cast("string").alias("label"),
        sample_key("doc_id").alias("lot"),
        "text",
    )
    labelled = labelled.filter(col("label") != UNDETERMINED)
    sizes = class_sizes(labelled)
    languages = sorted(sizes)
    model = LanguageModel(
        languages,
        vocabulary,
        np.tile(_uniform_log_probabilities(vocabulary), (len(languages), 1)),
    )
    if not languages:
        return model

    language_index = array_position(lit(languages), col("label")) - 1
    sample = (
        sample_per_class(labelled, sizes, docs_per_language)
        .select(language_index, sanitize_text())
        .toDF("language", "text")
    )
    partial_counts = sample.mapInArrow(
        _count_words, "language long, word binary, n long"
    )
    with scratch_scope(docs.sparkSession):
        word_counts = materialize(
            partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
        )
        for _ in range(iterations):
            model = _reestimate(model, word_counts)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and ``score``, its posterior probability.

    The prior is uniform over all languages plus one unknown language, so text in a script unseen in
    training scores near 0. Ties are broken by language name, ascending. Text that is null or has no letters
    gets ``und`` with score 0, as does all text if the model has no languages. Duplicate rows are scored
    independently, other columns pass through unless overwritten, and empty input produces an empty result.
    """
    return with_kernel_columns(docs, model.predict, _PREDICTION_SCHEMA)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows, unmodified, for which ``identify_languages`` predicts a language scoring at least ``min_score``."""
    prediction = apply_kernel(model.predict, sanitize_text(), _PREDICTION_SCHEMA)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _reestimate(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    expected_counts = word_counts.mapInArrow(
        model.expected_uses, "language long, piece long, uses double"
    )
    totals = (
        expected_counts.groupBy("language", "piece")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros(model.log_probabilities.shape)
    counts[totals["language"].to_numpy(), totals["piece"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    probabilities = counts / counts.sum(axis=1, keepdims=True).clip(1)
    smoothed = (1 - _SMOOTHING) * probabilities + _SMOOTHING / model.vocabulary.size
    # Cast to float32 to drop the low-order bits, which depend on summation order.
    return LanguageModel(
        model.languages, model.vocabulary, np.log(smoothed).astype(np.float32)
    )


def _uniform_log_probabilities(vocabulary: PieceTrie) -> np.ndarray:
    return np.full(vocabulary.size, -np.log(vocabulary.size), np.float32)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return letter_pre_tokens(pc.utf8_lower(texts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, docs in _split_by_language(batches):
        for words in map(_tokenize, slices(docs["text"])):
            counts = np.bincount(words.index)
            distinct_words = words.distinct.cast(pa.binary())
            yield pa.record_batch(
                {
                    "language": np.full(len(counts), language),
                    "word": distinct_words,
                    "n": counts,
                }
            )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        languages = column(batch, "language")
        for language in np.unique(languages):
            yield language, batch.filter(languages == language)
