"""A linear-chain conditional random field (CRF) with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fleetblend.llm.adam import Adam
from fleetblend.llm.batches import lengths_to_offsets


class ChainModel(NamedTuple):
    """CRF parameters. Label 1 has emission score ``features @ weights``; adjacent labels add ``transitions[a, b]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the highest-scoring labels for one sequence using Viterbi decoding. Ties go to label 0."""
        emissions = (features @ self.weights).tolist()
        if not emissions:
            return []
        (t00, t01), (t10, t11) = self.transitions.tolist()
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            backpointers.append(
                (score_1 + t10 > score_0 + t00, score_1 + t11 > score_0 + t01)
            )
            score_0, score_1 = (
                max(score_0 + t00, score_1 + t10),
                max(score_0 + t01, score_1 + t11) + emission,
            )
        labels = [score_1 > score_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


class LabelledChains:
    """Concatenated non-empty training sequences, with one row of ``features`` and one label per position."""

    def __init__(
        self, features: np.ndarray, labels: np.ndarray, lengths: Sequence[int]
    ):
        self.features = features.astype(float)
        self.labels = labels.astype(int)
        offsets = lengths_to_offsets(lengths)
        self.last = (offsets[1:] - 1).repeat(lengths)
        timesteps = np.arange(len(labels)) - offsets[:-1].repeat(lengths)
        # Group positions by timestep so that each step is vectorized across all sequences.
        self.steps = np.split(
            np.argsort(timesteps, kind="stable"), np.bincount(timesteps).cumsum()[:-1]
        )[1:]
        self.inner = np.flatnonzero(timesteps)

    def loss(self, model: ChainModel) -> tuple[float, ChainModel]:
        """Compute the negative log-likelihood and its gradient using the forward-backward algorithm."""
        emissions = np.column_stack(
            [np.zeros(len(self.labels)), self.features @ model.weights]
        )
        log_alpha = emissions.copy()
        log_beta = np.zeros_like(emissions)
        for pos in self.steps:
            path_scores = log_alpha[pos - 1, :, None] + model.transitions
            log_alpha[pos] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for pos in reversed(self.steps):
            path_scores = model.transitions + (emissions[pos] + log_beta[pos])[:, None]
            log_beta[pos - 1] = np.logaddexp(path_scores[..., 0], path_scores[..., 1])
        log_z = np.logaddexp(*log_alpha[self.last].T)
        pos = self.inner

        marginals = np.exp(log_alpha[:, 1] + log_beta[:, 1] - log_z)
        suffix_scores = emissions[pos] + log_beta[pos] - log_z[pos, None]
        expected_counts = np.exp(
            log_alpha[pos - 1, :, None] + model.transitions + suffix_scores[:, None]
        ).sum(axis=0)
        observed_counts = np.bincount(
            2 * self.labels[pos - 1] + self.labels[pos], minlength=4
        ).reshape(2, 2)
        loss = (
            log_z[np.unique(self.last)].sum()
            - emissions[:, 1] @ self.labels
            - (observed_counts * model.transitions).sum()
        )
        return loss, ChainModel(
            (marginals - self.labels) @ self.features, expected_counts - observed_counts
        )


def fit_chain_model(
    chains: LabelledChains, l2: float = 0.3, iterations: int = 150
) -> ChainModel:
    """Fit a CRF by maximum likelihood, with an L2 penalty of ``l2 / 2`` times the sum of squared parameters."""
    model = ChainModel(np.zeros(chains.features.shape[1]), np.zeros((2, 2)))
    optimizer = Adam(model, 0)
    for learning_rate in np.linspace(0.5, 0, iterations, endpoint=False):
        optimizer.rate = learning_rate
        optimizer.step(
            [
                gradient + l2 * param
                for gradient, param in zip(chains.loss(model)[1], model)
            ]
        )
    return model
