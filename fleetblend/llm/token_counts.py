"""Count tokens under a unigram model without materializing them.

The distinct pre-tokens in each batch of a few megabytes of text are inserted into a trie. A top-down traversal
computes forward scores once per shared prefix: the sum over all its segmentations, and the score and length of the
best one (Kudo, 2018). The count at a word's terminal node is reused for all its occurrences. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetblend.llm.batches import segment_sums, with_kernel_columns
from fleetblend.llm.lattice import PrefixLattice
from fleetblend.llm.vocabulary import PieceTrie, read_ranked_pieces
from fleetblend.llm.words import pre_tokens
from fleetblend.sources.schemas import BIGINT, DOUBLE, struct

_COUNTS = struct(
    n_tokens=BIGINT, n_pre_tokens=BIGINT, log_probability=DOUBLE, log_likelihood=DOUBLE
)


class UnigramModel:
    """A unigram tokenizer model of byte-level pieces and their log-probabilities."""

    def __init__(self, pieces: Sequence[bytes], log_probabilities: Sequence[float]):
        if len(pieces) != len(log_probabilities):
            raise ValueError("every piece needs one probability")
        self.vocabulary = PieceTrie(pieces)
        self.log_probabilities = np.asarray(log_probabilities, float)

    @classmethod
    def from_ranks(cls, rank_file: str = "byte_bpe_50k.tiktoken") -> UnigramModel:
        """Load a rank file. It has no probabilities, so they are derived from the ranks using Zipf's law."""
        pieces = read_ranked_pieces(rank_file)
        weights = 1 / np.arange(1, len(pieces) + 1).clip(256)
        return cls(pieces, np.log(weights / weights.sum()))

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Compute the ``count_tokens`` columns for a batch of texts."""
        words = pre_tokens(texts)
        lattice = PrefixLattice(words.distinct, self.vocabulary)
        word_stats = (
            *self._best_segmentations(lattice),
            lattice.forward(self.log_probabilities)[lattice.terminal],
        )
        n_tokens, log_probability, log_likelihood = (
            segment_sums(values.take(words.index), words.offsets)
            for values in word_stats
        )
        return pa.StructArray.from_arrays(
            [n_tokens, np.diff(words.offsets), log_probability, log_likelihood],
            _COUNTS.names,
        )

    def _best_segmentations(
        self, lattice: PrefixLattice
    ) -> tuple[np.ndarray, np.ndarray]:
        n_tokens = np.zeros(lattice.n_nodes, np.int64)
        scores = np.zeros(lattice.n_nodes)
        for level in lattice.levels:
            arc_scores = scores.take(level.origin) + self.log_probabilities.take(
                level.piece
            )
            scores[level.nodes] = best_scores = np.maximum.reduceat(
                arc_scores, level.first_arcs
            )
            prefix_counts = np.where(
                arc_scores == best_scores.take(level.target),
                n_tokens.take(level.origin),
                lattice.n_nodes,
            )
            n_tokens[level.nodes] = (
                np.minimum.reduceat(prefix_counts, level.first_arcs) + 1
            )
        count_view, score_view, log_prob_view = map(
            memoryview, (n_tokens, scores, self.log_probabilities)
        )
        for origin, target, piece in lattice.chain_arcs():
            new_score = score_view[origin] + log_prob_view[piece]
            new_count = count_view[origin] + 1
            if not count_view[target] or (new_score, -new_count) > (
                score_view[target],
                -count_view[target],
            ):
                score_view[target], count_view[target] = new_score, new_count
        return n_tokens[lattice.terminal], scores[lattice.terminal]


def count_tokens(docs: DataFrame, model: UnigramModel | None = None) -> DataFrame:
    """Add ``n_pre_tokens``, plus ``n_tokens`` and ``log_probability`` for each text's Viterbi segmentation.

    ``log_likelihood`` is the log of the text's probability summed over all its segmentations.
    Ties between equally likely segmentations go to the one with the fewest tokens. Null or empty texts get
    zeros. Texts and words may be of any length. Duplicate rows are each counted, other columns pass
    through unless overwritten, and empty input gives empty output.
    """
    return with_kernel_columns(
        docs, (model or UnigramModel.from_ranks()).count, _COUNTS
    )
