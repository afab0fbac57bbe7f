"""Quantization for tree training: features become quantile bins and targets become fixed-point integers.

Integer sums are exact, so the resulting tree does not depend on how a farm's rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fleetblend.models.trees import Trees

# Number of points sampled per bin to estimate the quantiles.
SAMPLE_PER_BIN = 16

MAX_BINS = 1 << 16

# The sum of a farm's targets fits in this many bits, leaving int64 headroom for resampling and residuals.
_SUM_BITS = 56


class TargetScale(NamedTuple):
    """The range and count of all of a farm's training targets."""

    lowest: float
    highest: float
    n_rows: int

    @property
    def unit(self) -> float:
        """The quantization step for the farm's targets, always a power of two."""
        exponent = math.frexp(max(-self.lowest, self.highest) * self.n_rows)[1]
        return math.ldexp(1, max(exponent - _SUM_BITS, -1000))

    def in_units(self, target: np.ndarray) -> np.ndarray:
        """Quantize targets to integer counts of ``unit``."""
        return np.rint(target / self.unit).astype(np.int64)


class Bins(NamedTuple):
    """Feature bins. ``cuts`` has one row of ascending upper bin edges per feature, padded with infinity."""

    cuts: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray, keys: np.ndarray, max_bin: int) -> Bins:
        """Compute approximate equal-frequency bins, or one bin per value for low-cardinality features.

        Edges come from the points with the lowest keys. Keys are hashes, so this bottom-k sample is random
        and mergeable: any subset of rows that contains it gives the same bins, regardless of row order.
        """
        sample = features[keys.argsort()[: SAMPLE_PER_BIN * max_bin]]
        cuts = np.full((sample.shape[1], min(max_bin, len(sample))), np.inf)
        # Casting to float32 drops the low-order bits of an average, which depend on summation order.
        for feature_cuts, values in zip(
            cuts, np.sort(sample.T.clip(-1e38, 1e38).astype(np.float32)).astype(float)
        ):
            cut_indices = np.flatnonzero(values[1:] != values[:-1])
            if len(cut_indices) >= max_bin:
                quantiles = np.arange(1, max_bin) * len(values) // max_bin - 1
                cut_indices = np.unique(
                    cut_indices.take(
                        np.searchsorted(cut_indices, quantiles), mode="clip"
                    )
                )
            feature_cuts[: len(cut_indices)] = (
                values[cut_indices] + values[cut_indices + 1]
            ) / 2
        return cls(cuts)

    def numbers(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of every value, with one row per feature."""
        return np.array(
            [
                np.searchsorted(cuts, values)
                for cuts, values in zip(self.cuts, features.T)
            ],
            np.uint16,
        )

    def in_values(self, trees: Trees) -> Trees:
        """Convert the trees' split thresholds from bin indices to the equivalent feature values."""
        split_nodes = np.flatnonzero(trees.feature >= 0)
        threshold = np.zeros(len(trees.feature))
        threshold[split_nodes] = self.cuts[
            trees.feature[split_nodes], trees.threshold[split_nodes].astype(np.intp)
        ]
        return trees._replace(threshold=threshold)


class BinnedPoints(NamedTuple):
    """Binned points in columnar layout. ``columns`` has one row of bin indices per feature."""

    keys: np.ndarray
    weight: np.ndarray
    units: np.ndarray
    columns: np.ndarray

    @classmethod
    def concat(cls, parts: Sequence[BinnedPoints]) -> BinnedPoints:
        """Concatenate the points of all parts."""
        return cls(*map(np.hstack, zip(*parts)))

    @classmethod
    def unpack(cls, packed: bytes, n_features: int) -> BinnedPoints:
        """Deserialize the output of ``pack``."""
        n_points = len(packed) // (24 + 2 * n_features)
        int64_fields = np.frombuffer(packed, "<i8", 3 * n_points).reshape(3, n_points)
        return cls(
            *int64_fields,
            np.frombuffer(packed, "<u2", offset=int64_fields.nbytes).reshape(
                n_features, n_points
            ),
        )

    def pack(self) -> bytes:
        """Serialize the points to bytes, column by column."""
        return (
            np.array(self[:3], "<i8").tobytes() + self.columns.astype("<u2").tobytes()
        )

    def take(self, indices: np.ndarray) -> BinnedPoints:
        """Select the points at the given indices."""
        return BinnedPoints(*(field.take(indices, axis=-1) for field in self))

    def row_by_row(self) -> BinnedPoints:
        """Expand each point into ``weight`` copies of weight 1."""
        expanded = self.take(np.arange(len(self.keys)).repeat(self.weight))
        return expanded._replace(weight=np.ones_like(expanded.weight))
