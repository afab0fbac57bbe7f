"""Deterministic sampling of training data for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    create_map,
    lit,
    pmod,
    row_number,
    try_element_at,
    xxhash64,
)

MAX_CLASSES = 500

_SAMPLE_KEY_RANGE = 2**62


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set. Documents with a null id are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def sample_key(*key_cols: Column | str) -> Column:
    """Hash a row's key columns into a deterministic pseudo-random sample key."""
    return pmod(xxhash64(*key_cols), lit(_SAMPLE_KEY_RANGE))


def class_sizes(df: DataFrame) -> dict:
    """Count rows per ``label``. Raise ``ValueError`` if there are more than ``MAX_CLASSES`` labels."""
    class_counts = dict(df.groupBy("label").count().limit(MAX_CLASSES + 1).collect())
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"a classifier can tell at most {MAX_CLASSES} labels apart")
    return class_counts


def sample_per_class(df: DataFrame, class_counts: dict, n_per_class: int) -> DataFrame:
    """Return the rows with the ``n_per_class`` lowest distinct sample keys (column ``lot``) for each ``label``.

    Each label's threshold is computed from a small oversample of the keys, without the other columns.
    The full rows are only filtered, never shuffled.
    """
    initial_thresholds = {
        label: min(_SAMPLE_KEY_RANGE * (2 * n_per_class + 64) // n, _SAMPLE_KEY_RANGE)
        for label, n in class_counts.items()
        if n > n_per_class
    }
    if not initial_thresholds:
        return df
    candidate_keys = (
        df.filter(col("lot") <= _label_threshold(initial_thresholds))
        .select("label", "lot")
        .distinct()
    )
    ranked = candidate_keys.withColumn(
        "place", row_number().over(Window.partitionBy("label").orderBy("lot"))
    )
    exact_thresholds = dict(
        ranked.filter(col("place") <= n_per_class)
        .groupBy("label")
        .agg(F.max("lot"))
        .collect()
    )
    return df.filter(
        col("lot") <= _label_threshold(initial_thresholds | exact_thresholds)
    )


def _label_threshold(thresholds: dict) -> Column:
    map_args = (lit(value) for pair in thresholds.items() for value in pair)
    return coalesce(
        try_element_at(create_map(*map_args), col("label")), lit(_SAMPLE_KEY_RANGE)
    )
