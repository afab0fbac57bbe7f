"""Row and feature sampling that needs no coordination between the tasks that hold a farm's rows.

Each draw hashes the tree's *salt* with the row key or feature index. Bootstrap samples use the Poisson
bootstrap: each row's count is Poisson-distributed with mean 1 (Oza and Russell, 2001).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def tree_salts(tree_ids: Sequence[int], seed: int) -> np.ndarray:
    """Derive a distinct hash salt for each tree from the seed."""
    return mix64(mix64(np.array([seed])) + np.array(tree_ids, np.uint64))


def poisson_draws(
    keys: np.ndarray, weight: np.ndarray, sample_ids: Sequence[int], seed: int
) -> np.ndarray:
    """Return each point's count in each bootstrap sample, where a point represents ``weight`` rows."""

    def pmf_ratios(n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        counts = _counts_around(n_rows)
        return counts, n_rows / counts.clip(1)

    return _sample_counts(keys, weight, tree_salts(sample_ids, seed), pmf_ratios)


def binomial_draws(
    keys: np.ndarray,
    weight: np.ndarray,
    sample_ids: Sequence[int],
    seed: int,
    fraction: float,
) -> np.ndarray:
    """Like ``poisson_draws``, but sample rows without replacement with probability ``fraction``, which must be below 1."""

    def pmf_ratios(n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        counts = _counts_around(int(n_rows * fraction))
        counts = counts[counts <= n_rows]
        return counts, (n_rows - counts + 1) / counts.clip(1) * fraction / (
            1 - fraction
        )

    return _sample_counts(keys, weight, tree_salts(sample_ids, seed), pmf_ratios)


def sample_feature_mask(
    salts: np.ndarray, n_features: int, n_selected: int
) -> np.ndarray:
    """Return a mask of ``n_selected`` random features per salt, with one row per feature and one column per salt."""
    hashes = mix64(salts + np.arange(n_features, dtype=np.uint64)[:, None])
    return hashes <= np.sort(hashes, axis=0)[n_selected - 1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a pseudo-random permutation of the 64-bit integers."""
    mixed = values.view(np.uint64) + _GOLDEN
    mixed = (mixed ^ mixed >> 30) * _MIX_1
    mixed = (mixed ^ mixed >> 27) * _MIX_2
    return mixed ^ mixed >> 31


def _counts_around(mean: int) -> np.ndarray:
    half_width = 10 * int(mean**0.5) + 10
    return np.arange(max(mean - half_width, 0), mean + half_width)


def _sample_counts(
    keys: np.ndarray, weight: np.ndarray, salts: np.ndarray, pmf_ratios: Callable
) -> np.ndarray:
    """Draw counts by inverse CDF sampling. ``pmf_ratios`` maps a weight to its possible counts k and P(k) / P(k - 1)."""
    uniform = (mix64(keys.view(np.uint64) + salts[:, None]) >> 11) / 2**53
    draws = np.empty(uniform.shape, np.int64)
    for n_rows in np.unique(weight):
        counts, ratios = pmf_ratios(n_rows)
        log_pmf = np.log(ratios).cumsum()
        cdf = np.exp(log_pmf - log_pmf.max()).cumsum()
        mask = weight == n_rows
        draws[:, mask] = counts[np.searchsorted(cdf / cdf[-1], uniform[:, mask])]
    return draws
