"""Tests for streaming jobs with late or out-of-order data and mid-batch failures."""

from __future__ import annotations

import os
import threading
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, input_file_name, spark_partition_id
from fleetblend.operators import forecasts
from fleetblend.plans import streams_sql
from fleetblend.settings import Settings
from fleetblend.sources import tables
from fleetblend.sources.schemas import TABLES
from fleetblend.streaming.forecasts import LatestForecasts, PredictionRefresh
from fleetblend.streaming.readings import ForecastErrors, LinearRefit, ReadingChecks
from fleetblend.streaming.stores import AliasTracker, PredictionUpserter
from tests import brute_force, odd_fleet
from tests.compare import (
    assert_same_rows,
    index_by,
    get_physical_plan,
    to_records,
    run_sql,
)
from tests.measure import measured
from tests.odd_fleet import COLLINEAR, LARGE, NAN, OUT_OF_RANGE, PLAIN, START, at, frame


@pytest.fixture
def client(spark, odd_dir, scenario):
    return scenario.client(spark, odd_dir)


def feed(job, rows, table=None):
    table = table or job.inputs[0]
    job.inboxes[table].deliver(
        frame(job.spark, TABLES[table], rows) if isinstance(rows, list) else rows
    )
    job.drain()


@pytest.mark.parametrize(
    ("make_job", "result_of", "sql"),
    [
        (LatestForecasts, LatestForecasts.latest, streams_sql.STREAM_LATEST_FORECASTS),
        (ForecastErrors, ForecastErrors.report, streams_sql.STREAM_FORECAST_ERRORS),
        (
            lambda client: PredictionRefresh(client, START),
            lambda job: job.client.predictions.read(),
            streams_sql.STREAM_REFRESH_PREDICTIONS,
        ),
    ],
    ids=["latest", "errors", "refresh"],
)
def test_results_are_independent_of_arrival_order(
    client, odd_dir, make_job, result_of, sql
):
    job = make_job(client)
    shuffled_tables = odd_fleet.tables(order_seed=5)
    for batch_index in range(3):
        for table, inbox in job.inboxes.items():
            inbox.deliver(
                frame(job.spark, TABLES[table], shuffled_tables[table][batch_index::3])
            )
        job.drain()
    assert_same_rows(result_of(job), run_sql(odd_dir, sql))


def test_replayed_batch_is_counted_exactly_once(client):
    class FailAfterWriteChecks(ReadingChecks):
        def process(self, batch, label):
            super().process(batch, label)
            raise InterruptedError

    feed(ReadingChecks(client), [(PLAIN, at(hours=1), 5.0)])
    with pytest.raises(StreamingQueryException):
        feed(FailAfterWriteChecks(client), [(PLAIN, at(hours=2), NAN)])
    job = ReadingChecks(client)
    feed(job, [(PLAIN, at(hours=3), -1.0)])
    assert [tuple(row.values())[2:] for row in to_records(job.report())] == [
        (3, 1, 1, 0, False)
    ]


def test_file_with_old_modification_time_is_processed(client):
    job = ReadingChecks(client)
    feed(job, [(PLAIN, START, 5.0)])
    path = f"{job.inboxes['farm_data_power_real'].path}/arrived/old.parquet"
    pq.write_table(
        odd_fleet.to_arrow_table(TABLES["farm_data_power_real"], [(PLAIN, START, 6.0)]),
        path,
    )
    os.utime(path, (0, time.time() - timedelta(days=400).total_seconds()))
    job.drain()
    assert [row["n_readings"] for row in to_records(job.report())] == [2]


def test_latest_issue_ties_are_aggregated_across_batches(client):
    job = LatestForecasts(client)
    for issue_day, values in ((-1, [10.0, None]), (-2, [99.0]), (-1, [10.0, 40.0])):
        feed(job, [(PLAIN, at(issue_day), START, 1, value) for value in values])
    assert [tuple(row.values())[3:] for row in to_records(job.latest())] == [
        (at(-1), 4, 20.0)
    ]


def generate_forecasts(spark, n_rows):
    time_exprs = [
        "timestamp_seconds(0) AS available_date",
        "timestamp_seconds(id) AS prediction_date",
    ]
    columns = [
        "7L AS asset_id",
        *time_exprs,
        "1L AS provider_id",
        "5D AS forecast_value",
    ]
    return spark.range(0, n_rows, numPartitions=1).selectExpr(*columns)


def test_history_is_staged_in_batches_without_sorting(spark, client):
    (inbox,) = LatestForecasts(client).inboxes.values()
    history = generate_forecasts(spark, 3_000).withColumn(
        "available_date", col("prediction_date")
    )
    with measured(spark) as metrics:
        inbox.stage("history", history, [999, 999.5])
    assert metrics["rows_written"] == 3_000 and metrics["execution_memory"] == 0
    for batch_index in range(3):
        inbox.release("history", batch_index)
    counts_by_batch = {
        batch_dir.name: pq.read_table(batch_dir).num_rows
        for batch_dir in Path(inbox.path, "arrived").iterdir()
    }
    assert counts_by_batch == {"history-0": 1_000, "history-2": 2_000}


def test_large_batch_is_repartitioned_before_selecting_latest_issues(
    spark, odd_dir, scenario, monkeypatch
):
    partition_sizes = []
    original_issue_totals = forecasts.issue_totals

    def capture_partition_sizes(df):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_issue_totals(df)

    monkeypatch.setattr(forecasts, "issue_totals", capture_partition_sizes)
    job = LatestForecasts(
        scenario.client(spark, odd_dir, tasks=Settings(task_rows=1_000))
    )
    feed(job, generate_forecasts(spark, 20_000))
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 1_200
    assert job.latest().filter("n_rows = 1 AND power_forecast = 5").count() == 20_000


def test_refresh_rewrites_only_affected_targets_and_deletes_those_without_values(
    client,
):
    def index_values_by_date(df):
        return {row["prediction_date"]: row["forecast_value"] for row in to_records(df)}

    job = PredictionRefresh(client, START)
    table = client.predictions
    feed(job, [(LARGE, at(-2), at(day), 1, 100.0) for day in (1, 2, 3)])
    assert index_values_by_date(table.read()) == {at(1): 70, at(2): 70, at(3): 70}
    feed(job, [(LARGE, at(-2), at(1), 2, 300.0), (LARGE, at(-1), at(2), 1, NAN)])
    assert index_values_by_date(table.read()) == {at(1): 170, at(3): 70}
    assert index_values_by_date(table.written(table.last_label())) == {at(1): 170}


def test_refresh_rewrites_only_files_with_changed_offers(client, monkeypatch):
    def count_rows_on_disk() -> int:
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(table.path).rglob("*.parquet")
        )

    monkeypatch.setattr(tables, "FILE_ROWS", 100)
    table = client.predictions
    forecast_rows = [
        (LARGE, at(-2), at(minutes=15 * step), 1, 100.0) for step in range(1_441)
    ]
    feed(PredictionRefresh(client, START), forecast_rows)
    assert count_rows_on_disk() == 1_441
    feed(
        PredictionRefresh(client, START),
        forecast_rows
        + [
            (LARGE, at(-3), target_time, 2, 5.0)
            for _, _, target_time, *_ in forecast_rows
        ],
    )
    assert count_rows_on_disk() == 1_441
    feed(PredictionRefresh(client, START), [(LARGE, at(-2), at(1), 1, 400.0)])
    assert count_rows_on_disk() <= 1_441 + 100
    assert dict(table.read().groupBy("forecast_value").count().collect()) == {
        70: 1_440,
        170: 1,
    }


def test_forecasts_and_readings_join_in_either_arrival_order(client):
    job = ForecastErrors(client)
    feed(job, [(PLAIN, at(-300), 10.0)], "farm_data_power_real")
    feed(job, [(PLAIN, at(-301), at(-300), 1, 13.0)] * 2, "power_forecast_data")
    feed(job, [(PLAIN, at(-300), 17.0)], "farm_data_power_real")
    (row,) = to_records(job.report())
    assert (row["n_pairs"], row["mae"], row["rmse"]) == pytest.approx(
        (4, 3.5, 12.5**0.5)
    )


def test_large_single_week_batch_is_aggregated_and_written_to_balanced_files(
    spark, odd_dir, scenario
):
    job = ForecastErrors(
        scenario.client(spark, odd_dir, tasks=Settings(task_rows=1_000))
    )
    forecasts_df = generate_forecasts(spark, 20_000)
    feed(job, forecasts_df)
    rows_per_file = [
        row["count"]
        for row in job.forecasts.read().groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 20_000 and max(rows_per_file) < 1_200
    readings_df = forecasts_df.selectExpr(
        "asset_id AS farm_id", "prediction_date AS read_at", "3D AS power_real"
    )
    feed(job, readings_df, "farm_data_power_real")
    assert [(row["n_pairs"], row["mae"]) for row in to_records(job.report())] == [
        (20_000, 2.0)
    ]


def test_late_write_with_lower_id_is_ignored(client):
    job = PredictionUpserter(client)
    for write_id in (5, 9, 7):
        feed(job, [(write_id, PLAIN, 1, START, START, float(write_id), None, None)])
    assert [row["forecast_value"] for row in to_records(client.predictions.read())] == [
        9
    ]


def test_late_alias_update_with_lower_seq_is_ignored(client):
    job = AliasTracker(client)
    for seq, version in ((8, 1), (3, 2)):
        feed(job, [(seq, "tenant_a", "positive_linear", None, "champion", version)])
    assert [(row["seq"], row["run_id"]) for row in to_records(job.current())] == [
        (8, "run-11")
    ]


def test_refit_adds_updates_and_removes_farm_models(client, odd_farms):
    job = LinearRefit(client, START)
    readings_df = client.source.read("farm_data_power_real")
    is_early = col("read_at") < at(-30)
    feed(job, readings_df.filter(is_early))
    models = index_by(job.models.read(), "asset_id")
    assert models[PLAIN]["providers"] == [1, 2, 10] and COLLINEAR not in models

    is_valid = col("power_real").between(0, 1e6).eqNullSafe(True)
    feed(job, readings_df.filter(~is_early & is_valid))
    assert OUT_OF_RANGE in index_by(job.models.read(), "asset_id")
    feed(job, readings_df.filter(~is_early & ~is_valid))
    assert job.models.written(job.models.last_label()).isEmpty()
    brute_force.assert_best_blends(index_by(job.models.read(), "asset_id"), odd_farms)


def test_refit_shuffles_offers_once_before_writing(client, monkeypatch):
    plans, original_write = {}, tables.write_parquet

    def capture_plan_and_write(df, path, **options):
        plans[path] = get_physical_plan(df)
        original_write(df, path, **options)

    monkeypatch.setattr(tables, "write_parquet", capture_plan_and_write)
    job = LinearRefit(client, START)
    feed(job, client.source.read("farm_data_power_real"))
    (offers_plan,) = (
        plan for path, plan in plans.items() if path.startswith(job.offers.path)
    )
    assert offers_plan.count("hashpartitioning") == 1 and PLAIN in index_by(
        job.models.read(), "asset_id"
    )
