"""Tests for random forests and boosted trees in Spark jobs."""

from __future__ import annotations

from dataclasses import replace
from statistics import median

import numpy as np
import pyarrow as pa
import pytest

from fleetblend.models.learners import FarmDataset, RandomForest
from fleetblend.sources.files import get_folder_size, write_parquet
from tests.compare import to_records


def test_stored_forest_uses_under_five_bytes_per_node(spark, tmp_path):
    values = np.random.default_rng(0).uniform(0, 1_000, (300, 4))
    (model,) = RandomForest().fit(
        [FarmDataset(values[:, 1:], values[:, 0], np.ones(300, int), np.arange(300))]
    )
    trees = pa.ListArray.from_arrays([0, 100], model["trees"].to_arrow())
    write_parquet(
        spark.createDataFrame(pa.table({"trees": trees})),
        model_dir := str(tmp_path / "models"),
    )
    assert get_folder_size(spark, model_dir) < 5 * model["trees"].sizes.sum()
    assert to_records(spark.read.parquet(model_dir)) == [{"trees": trees[0].as_py()}]
