"""Test that partitioning by lot preserves rows and keeps shuffle sizes small in downstream jobs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from fleetblend.clients import Client
from fleetblend.models import fleet, linear
from fleetblend.operators import forecasts
from fleetblend.operators.lots import lots_of
from fleetblend.operators.training_set import TrainingSet, build_training_pairs
from fleetblend.settings import LINEAR, Settings
from fleetblend.sources.readers import ParquetSource
from tests.compare import assert_same_rows
from tests.measure import measured
from tests.odd_fleet import START, at, frame

_NOW = f"{START.timestamp():.0f}"


def issued_forecasts(spark):
    """Generate forecasts from four providers for 50 farms: 30 daily runs, each with a 48-hour horizon."""
    issue_time_expr = f"{_NOW} - 86400 * (id div 9600)"
    return spark.range(0, 288_000, numPartitions=4).selectExpr(
        "id div 192 % 50 AS asset_id",
        f"timestamp_seconds({issue_time_expr}) AS available_date",
        f"timestamp_seconds({issue_time_expr} + 3600 * (id % 48)) AS prediction_date",
        "id div 48 % 4 AS provider_id",
        "pmod(hash(id), 50000) / 10D AS forecast_value",
    )


def measure_baseline_shuffle_bytes(df) -> int:
    """Return the bytes shuffled by a single plain repartition on asset_id."""
    with measured(df.sparkSession) as metrics:
        df.repartition("asset_id").write.save(format="noop", mode="overwrite")
    return metrics["shuffle_bytes"]


def tally(df) -> Counter:
    return Counter(map(repr, df.toArrow().to_pylist()))


@pytest.fixture
def client(no_broadcast, tmp_path):
    client = Client(no_broadcast, "tenant_a", str(tmp_path))
    read_at = f"timestamp_seconds({_NOW} - 3600 * (id div 50)) AS read_at"
    tables = {
        "asset": no_broadcast.range(50).selectExpr("id", "1 AS asset_type_id"),
        "asset_type": frame(no_broadcast, "id long, name string", [(1, "Wind farm")]),
        "ml_model_type": frame(
            no_broadcast, client.lake.table("ml_model_type").schema, [(1, LINEAR)]
        ),
        "power_forecast_data": issued_forecasts(no_broadcast),
        "farm_data_power_real": no_broadcast.range(36_000).selectExpr(
            "id % 50 AS farm_id", read_at, "id % 997 AS power_real"
        ),
    }
    for table, df in tables.items():
        client.lake.table(table).replace(df)
    return client


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_partitioning_preserves_nulls_and_duplicates_and_splits_skewed_asset(
    no_broadcast, monkeypatch, max_broadcast
):
    monkeypatch.setattr("fleetblend.operators.lots._MAX_BROADCAST_IDS", max_broadcast)
    df = no_broadcast.range(0, 30_000, numPartitions=1).selectExpr(
        "IF(id % 3 > 0, 7, nullif(id % 10, 0)) AS asset_id",
        "timestamp_seconds(nullif(id % 500, 3)) AS prediction_date",
        "nullif(id % 4, 1) / 2D AS value",
    )
    assets_df = frame(no_broadcast, "asset_id int", [(7,), (7,), (2,), (99,), (None,)])
    with lots_of(df, assets_df, 1_000) as partitioner:
        partitioned_df = partitioner.store(
            partitioner.of_assets(partitioner.gather(df, ["prediction_date"]))
        )
    assert tally(partitioned_df.select(*df.columns)) == tally(
        df.filter("asset_id IN (2, 7)")
    )
    assert (
        max(
            row["count"]
            for row in partitioned_df.groupBy("asset_id", "lot").count().collect()
        )
        < 2_000
    )
    assert (
        no_broadcast.conf.get("spark.sql.requireAllClusterKeysForCoPartition", None)
        is None
    )
    assert not [
        table
        for table in no_broadcast.catalog.listTables()
        if table.name.startswith("fleetblend_")
    ]


def test_training_pairs_are_invariant_to_partitioning(spark, odd_dir, scenario):
    source = ParquetSource(spark, odd_dir)
    farms = scenario.client(spark, odd_dir).farms()
    settings = Settings(task_rows=500)
    expected_df = build_training_pairs(source, farms, START, settings)
    assert_same_rows(
        TrainingSet.build(source, farms, START, settings).pairs.select(
            *expected_df.columns
        ),
        expected_df,
    )


def test_training_set_shuffles_history_once_and_linear_fit_does_not_reshuffle_it(
    no_broadcast, client
):
    baseline_bytes = measure_baseline_shuffle_bytes(issued_forecasts(no_broadcast))
    with measured(no_broadcast) as build_metrics:
        training = TrainingSet.build(
            client.source, client.farms(), START, client.settings
        )
    with measured(no_broadcast) as fit_metrics:
        errors = (
            fleet.fit_and_test(training, [LINEAR])
            .errors.select("asset_id", "mae", "rmse")
            .toArrow()
        )
    assert (
        0 < build_metrics["shuffle_bytes"] < 0.6 * baseline_bytes
        and 0 < fit_metrics["shuffle_bytes"] < 0.2 * baseline_bytes
    )
    assert_same_rows(
        errors,
        linear.compute_test_errors(
            training.rows, linear.fit_on_train_rows(training.rows)
        ),
    )


def test_upsert_compares_keys_only_with_existing_rows_from_same_runs(
    no_broadcast, tmp_path
):
    table = Client(no_broadcast, "tenant_a", str(tmp_path)).predictions
    limits = "NULL AS lower_limit", "NULL AS upper_limit"
    existing_df = table.replace(
        issued_forecasts(no_broadcast).selectExpr(
            "*", "provider_id AS model_type_id", *limits
        )
    )
    run_df = existing_df.filter(
        (col("available_date") == at(-9)) & (col("model_type_id") == 0)
    )
    with measured(no_broadcast) as metrics:
        table.upsert(run_df.withColumn("model_type_id", lit(9)))
    assert (
        0 < metrics["shuffle_bytes"] < 0.2 * measure_baseline_shuffle_bytes(existing_df)
        and table.read().count() == 288_000 + 2_400
    )
