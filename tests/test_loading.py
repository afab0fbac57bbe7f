"""Test ingestion of tables and data deliveries into the data lake, alternative sources, and the CLI."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetblend.__main__ import main
from fleetblend.jobs.predict import predict
from fleetblend.jobs.train import train
from fleetblend.operators.forecasts import ISSUE_KEY, read_forecasts
from fleetblend.plans import intake
from fleetblend.sources.readers import CatalogSource, ParquetSource
from fleetblend.sources.schemas import SchemaError
from tests import odd_fleet
from tests.compare import assert_same_rows, index_by, to_records


def test_load_is_idempotent(spark, odd_dir, scenario):
    for _ in range(2):
        intake.load_client_tables(spark, odd_dir, scenario)
    client = scenario.client(spark, odd_dir)
    loaded_df = client.lake.read("power_forecast_data").withColumnRenamed(
        "forecast_value", "power_forecast"
    )
    assert_same_rows(loaded_df, read_forecasts(client.source))


def test_load_writes_nothing_when_source_schema_is_invalid(spark, tmp_path, scenario):
    input_dir = odd_fleet.write_tables(tmp_path / "tables")
    pq.write_table(
        pa.table({"farm_id": [1], "read_at": ["noon"]}),
        f"{input_dir}/farm_data_power_real.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="read_at should be timestamp but is string; power_real .* missing",
    ):
        intake.load_client_tables(spark, input_dir, scenario)
    assert not Path(scenario.output).exists()


@pytest.mark.parametrize("job", [train, predict])
def test_jobs_reject_source_with_missing_column(spark, tmp_path, scenario, job):
    input_dir = odd_fleet.write_tables(tmp_path / "tables", **odd_fleet.tables())
    path = f"{input_dir}/power_forecast_data.parquet"
    pq.write_table(
        pq.read_table(path).rename_columns({"forecast_value": "value"}), path
    )
    with pytest.raises(
        SchemaError, match="forecast_value should be double but is missing"
    ):
        job(scenario.client(spark, input_dir))


def test_pivot_creates_column_for_each_provider_with_values(spark, odd_dir, scenario):
    forecasts = index_by(intake.pivot_providers(spark, odd_dir, scenario), *ISSUE_KEY)
    wide_df = spark.read.parquet(
        f"{scenario.output}/tenant_a/forecasts_by_provider/data",
        recursiveFileLookup=True,
    )
    providers = sorted(
        {
            provider
            for forecast in forecasts.values()
            for provider in forecast["providers"]
        }
    )
    assert wide_df.columns == ISSUE_KEY + [
        f"provider_{provider}" for provider in providers
    ]
    rows = index_by(wide_df, *ISSUE_KEY)
    assert rows.keys() == forecasts.keys()
    for key, forecast in forecasts.items():
        values_by_provider = dict(
            zip(forecast["providers"], forecast["forecast_values"])
        )
        assert [rows[key][f"provider_{provider}"] for provider in providers] == list(
            map(values_by_provider.get, providers)
        )


def test_naive_timestamps_are_read_as_utc_from_parquet_and_catalog(spark, tmp_path):
    table = "farm_data_power_real"
    naive_timestamp = datetime(2024, 3, 10, 2, 30)
    path = f"{tmp_path}/{table}.parquet"
    pq.write_table(
        pa.table(
            {
                "note": ["extra"],
                "farm_id": [1],
                "read_at": [naive_timestamp],
                "power_real": [2.0],
            }
        ),
        path,
    )
    spark.read.parquet(path).createOrReplaceGlobalTempView(table)
    for source in (
        ParquetSource(spark, str(tmp_path)),
        CatalogSource(spark, "global_temp"),
    ):
        source.validate(table)
        assert to_records(source.read(table)) == [
            {
                "farm_id": 1,
                "read_at": naive_timestamp.replace(tzinfo=UTC),
                "power_real": 2,
            }
        ]


def test_cli_loads_trains_and_predicts(spark, odd_dir, tmp_path, capsys, monkeypatch):
    def run_cli(*args: str) -> dict:
        main(
            [
                *args,
                "--client",
                "newcomer",
                "--root",
                str(tmp_path),
                "--at",
                "2024-07-01T02:00+02:00",
            ]
        )
        return json.loads(capsys.readouterr().out)

    monkeypatch.setattr("fleetblend.__main__.build_session", lambda name: spark)
    assert run_cli("load", "--tables", odd_dir)["asset"] == 16
    assert run_cli("train", "--assets", "1", "5", "20") == {
        "ready": 1,
        "too_few_rows": 1,
    }
    assert run_cli("predict") == {"ready": 1, "no_champion": 5, "no_data": 6}

    tasks_path = tmp_path / "tasks.json"
    tasks_path.write_text(
        json.dumps({"default": {}, "recent": {"training_interval": {"days": 5}}})
    )
    assert run_cli(
        "train", "--assets", "1", "--tasks", str(tasks_path), "--task", "recent"
    ) == {"too_few_rows": 1}
    for invalid_args in (["--model", "ridge"], ["--task", "recent"]):
        with pytest.raises(SystemExit):
            run_cli("predict", *invalid_args)
