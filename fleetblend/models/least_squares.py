"""Non-negative least squares from mergeable summaries.

The triangular factor R of a QR decomposition of ``[1, features, target]`` has the same
least-squares solutions as the original rows, and factors can be merged by stacking them and factoring
again (Demmel et al., 2012). Unlike the normal equations, this is numerically stable when forecasts are
nearly collinear or a thousand times too large.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Relative tolerances for treating a direction as rounding noise and two gradients as tied.
_NOISE_TOLERANCE = 1e-12
_TIE_TOLERANCE = 1e-9


class LinearFit(NamedTuple):
    """A fitted linear blend and its training RMSE."""

    intercept: float
    coefficients: np.ndarray
    fit_rmse: float


class LeastSquaresSummary(NamedTuple):
    """QR summary of any number of rows: a factor with at most k + 2 rows and columns ``[1, k providers, target]``."""

    providers: np.ndarray
    factor: np.ndarray

    @classmethod
    def of(
        cls,
        providers: np.ndarray,
        features: np.ndarray,
        target: np.ndarray,
        weight: np.ndarray,
    ) -> LeastSquaresSummary:
        """Summarize rows whose missing values are already imputed. ``providers`` must be sorted ascending."""
        weighted_rows = (
            np.column_stack([np.ones(len(target)), features, target])
            * np.sqrt(weight)[:, None]
        )
        return cls(providers, np.linalg.qr(weighted_rows, mode="r"))

    def merge(self, other: LeastSquaresSummary) -> LeastSquaresSummary:
        """Merge two summaries over the union of their providers."""
        if np.array_equal(self.providers, other.providers):
            return LeastSquaresSummary(
                self.providers,
                np.linalg.qr(np.vstack([self.factor, other.factor]), mode="r"),
            )
        providers = np.union1d(self.providers, other.providers)
        stacked = np.vstack([self._widened(providers), other._widened(providers)])
        return LeastSquaresSummary(providers, np.linalg.qr(stacked, mode="r"))

    def _widened(self, providers: np.ndarray) -> np.ndarray:
        # Providers missing from this summary are imputed with the row mean. The mean is a
        # linear function of the columns, so it can be applied to the factor instead of the rows.
        known_features = self.factor[:, 1:-1]
        features = np.repeat(
            known_features.mean(axis=1, keepdims=True), len(providers), axis=1
        )
        features[:, np.searchsorted(providers, self.providers)] = known_features
        return np.column_stack([self.factor[:, 0], features, self.factor[:, -1]])

    def solve(self) -> LinearFit:
        """Return the least-squares fit with non-negative coefficients and an unconstrained intercept."""
        if not np.isfinite(self.factor).all():
            raise ArithmeticError("the forecasts are too large to fit a model on")
        # The first row of the factor encodes the means; the remaining rows describe the centered data.
        means = self.factor[0, 1:] / self.factor[0, 0]
        features = self.factor[1:, 1:-1]
        target = self.factor[1:, -1]
        norms = np.hypot.reduce(features, axis=0)
        has_variance = norms > _NOISE_TOLERANCE * np.abs(self.factor[0, 1:-1])
        tolerance = _NOISE_TOLERANCE * np.hypot.reduce(self.factor[:, -1])
        coefficients = np.zeros(len(self.providers))
        coefficients[has_variance] = (
            _solve_nnls(
                features[:, has_variance] / norms[has_variance], target, tolerance
            )
            / norms[has_variance]
        )
        rmse = np.hypot.reduce(target - features @ coefficients) / abs(
            self.factor[0, 0]
        )
        return LinearFit(
            float(means[-1] - means[:-1] @ coefficients), coefficients, float(rmse)
        )


def _solve_nnls(
    features: np.ndarray, target: np.ndarray, tolerance: float
) -> np.ndarray:
    """Minimize ``|features @ x - target|`` subject to ``x >= 0`` (Lawson and Hanson, 1974).

    A column that is linearly dependent on the selected columns has zero gradient and is never selected, so
    collinear providers need no special handling. Ties go to the first column, which makes the fit deterministic.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(10 * len(weights)):
        is_selected = weights > 0
        gradient = np.where(
            is_selected, 0.0, features.T @ (target - features @ weights)
        )
        if gradient.max() <= tolerance:
            break
        is_selected[np.argmax(gradient >= gradient.max() * (1 - _TIE_TOLERANCE))] = True
        while True:
            candidate = np.zeros_like(weights)
            candidate[is_selected] = np.linalg.lstsq(features[:, is_selected], target)[
                0
            ]
            negative_idx = np.flatnonzero(candidate < 0)
            if not len(negative_idx):
                break
            step_sizes = weights[negative_idx] / (
                weights[negative_idx] - candidate[negative_idx]
            )
            weights = np.maximum(weights + step_sizes.min() * (candidate - weights), 0)
            is_selected[negative_idx[step_sizes.argmin()]] = False
        weights = candidate
    return weights
