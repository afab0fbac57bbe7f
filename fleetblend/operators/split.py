"""Train/test split by whole days, to prevent leakage between neighbouring timestamps."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, count, row_number


def select_test_day_indices(
    n_days: int, test_fraction: float, seed: int
) -> frozenset[int]:
    """Sample zero-based test day indices from ``n_days`` days, leaving at least one day for training."""
    n_test = min(math.ceil(test_fraction * n_days), n_days - 1)
    return frozenset(np.random.RandomState(seed).permutation(n_days)[:n_test].tolist())


def mark_test_days(days: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    """Add ``n_days``, ``day_index`` and ``is_test`` to rows of ``(asset_id, utc_day, first_issue)``.

    Days are indexed by their first forecast issue time. The sample depends only on the seed
    and the farm's number of days, not on row order, partitioning or other farms.
    """

    @arrow_udf("boolean")
    def is_test(day_index: pa.Array, n_days: pa.Array) -> pa.Array:
        indices = day_index.to_numpy()
        day_counts = n_days.to_numpy()
        test_keys = [
            n << 32 | day
            for n in np.unique(day_counts).tolist()
            for day in select_test_day_indices(n, test_fraction, seed)
        ]
        return pa.array(np.isin(day_counts << 32 | indices, test_keys))

    farm_window = Window.partitionBy("asset_id")
    indexed_days = days.withColumns(
        {
            "n_days": count("*").over(farm_window),
            "day_index": row_number().over(
                farm_window.orderBy("first_issue", "utc_day")
            )
            - 1,
        }
    )
    return indexed_days.withColumn("is_test", is_test("day_index", "n_days"))
