"""Tests for JDBC reads and upserts, using the embedded Derby database that ships with Spark."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime
from uuid import uuid4

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id

from fleetblend.clients import Client
from fleetblend.jobs.predict import predict
from fleetblend.plans import prediction_sql
from fleetblend.sources.database import ConnectionConfig, DatabaseSource
from fleetblend.sources.model_store import ReadOnlyModelStore
from fleetblend.sources.readers import AssetSelection, ParquetSource, Period
from fleetblend.sources.schemas import (
    CLIENT_TABLES,
    PREDICTION_KEY,
    PREDICTIONS,
    READINGS,
    SchemaError,
)
from tests.compare import assert_same_rows, get_physical_plan, to_records, run_sql
from tests.odd_fleet import NAN, START, at, frame

# In the JVM's time zone (New York), the first wall-clock time falls in a DST gap and the next two share a local time.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30, 0, 123_456, UTC),
    datetime(2023, 11, 5, 5, 30, tzinfo=UTC),
    datetime(2023, 11, 5, 6, 30, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 10, UTC),
]


@pytest.fixture
def client(spark, tmp_path):
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    table_names = {"farm_data_power_real": "warehouse.readings"}
    connection = ConnectionConfig(
        f"jdbc:derby:memory:{uuid4().hex};create=true",
        tables=table_names,
        max_connections=3,
    )
    client = Client.with_database(spark, "tenant_a", str(tmp_path), connection)
    client.source.create_table("prediction_data", PREDICTION_KEY)
    return client


def predictions(spark, values):
    return frame(
        spark,
        PREDICTIONS,
        [(1, 1, START, time, value, None, value) for time, value in values],
    )


def test_timestamps_are_stored_and_filtered_in_utc(spark, client):
    database = client.source
    database.create_table("farm_data_power_real")
    readings_df = frame(
        spark, READINGS, [(1, time, 0.1) for time in [*EDGE_CASE_TIMESTAMPS, None]] * 2
    )
    database.insert("farm_data_power_real", readings_df)
    database.validate("farm_data_power_real")
    assert_same_rows(database.read("farm_data_power_real"), readings_df)

    database.execute(
        "INSERT INTO warehouse.readings VALUES (NULL, '2024-07-01 00:00:00', NULL)"
    )
    recent_df = database.read(
        "farm_data_power_real", Period("read_at", EDGE_CASE_TIMESTAMPS[0])
    )
    assert sorted(row["read_at"] for row in to_records(recent_df)) == [
        EDGE_CASE_TIMESTAMPS[0],
        EDGE_CASE_TIMESTAMPS[0],
        START,
    ]
    assert database.read(
        "farm_data_power_real", Period("read_at", at(1), at(2))
    ).isEmpty()
    assert [
        database.only(ids).read("farm_data_power_real").count()
        for ids in ([1, 2], [2], [])
    ] == [10, 0, 0]


def test_tz_aware_reads_preserve_database_instants(spark, client):
    client.source.create_table("farm_data_power_real")
    for local_time in ("19:59:59", "20:00:00"):
        client.source.execute(
            f"INSERT INTO warehouse.readings VALUES (1, '2024-06-30 {local_time}', 0.1)"
        )
    # Derby has no timezone-aware type, but it still returns instants by interpreting timestamps in the JVM's time zone.
    tz_source = DatabaseSource(
        spark, replace(client.source.connection, zoned_times=True, max_connections=1)
    )
    assert [
        row["read_at"]
        for row in to_records(
            tz_source.read("farm_data_power_real", Period("read_at", START))
        )
    ] == [START]


def test_partition_predicates_match_each_row_once_across_session_time_zones(spark):
    tz_source = DatabaseSource(
        spark, ConnectionConfig("jdbc:duckdb:", zoned_times=True)
    )
    predicates, rows = (
        tz_source.periods("read_at", ["2024-07-02 00:00:00", "2024-07-03 00:00:00"]),
        [],
    )
    with duckdb.connect() as database:
        read_at = (
            "TIMESTAMPTZ '2024-07-01 00:00:00+00' + INTERVAL (nullif(step, 0)) HOUR"
        )
        database.execute(
            f"CREATE TABLE readings AS SELECT step, {read_at} AS read_at FROM range(72) steps(step)"
        )
        for zone, predicate in zip(
            ["Asia/Tokyo", "America/New_York", "UTC"], predicates, strict=True
        ):
            database.execute(f"SET TimeZone = '{zone}'")
            rows += database.execute(
                f"SELECT step FROM readings WHERE {predicate} ORDER BY step"
            ).fetchall()
    assert [step for (step,) in rows] == list(range(72))


def get_partition_sizes(df) -> list[int]:
    return sorted(n for _, n in df.groupBy(spark_partition_id()).count().collect())


def test_outlier_timestamps_do_not_skew_partitions(spark, client):
    times = [at(minutes=-15 * step) for step in range(3_000)] + [
        at(-19_000),
        at(200_000),
        None,
    ]
    client.source.create_table("farm_data_power_real")
    client.source.insert(
        "farm_data_power_real",
        frame(spark, READINGS, [(1, time, 0.1) for time in times]),
    )
    sizes = get_partition_sizes(client.source.read("farm_data_power_real"))
    assert sum(sizes) == len(times) and sizes == pytest.approx([1_001] * 3, abs=5)


def test_large_asset_filters_are_pushed_down(spark, client):
    database = client.source
    table = "farm_data_power_real"
    database.create_table(table)
    database.insert(
        table, frame(spark, READINGS, [(farm, START, 0.1) for farm in range(9_000)])
    )
    filtered_df = database.only(range(0, 8_002, 2)).read(table)
    assert sorted(farm for farm, *_ in filtered_df.collect()) == list(
        range(0, 8_002, 2)
    ) and "Filter" not in get_physical_plan(filtered_df)
    assert len(get_partition_sizes(filtered_df)) == database.connection.max_connections
    assert (
        database.only(AssetSelection([(-5, 9), (8_990, 2**62)])).read(table).count()
        == 20
    )


def test_schema_validation_rejects_wrong_column_type(client):
    client.source.execute("CREATE TABLE asset (id VARCHAR(9))")
    with pytest.raises(
        SchemaError, match="id should be bigint but is string; asset_type_id .* missing"
    ):
        client.source.validate("asset")


def test_upsert_replaces_whole_rows_and_deduplicates(spark, client):
    first, second, third, fourth = EDGE_CASE_TIMESTAMPS
    client.predictions.upsert(predictions(spark, [(first, 1.0), (second, 2.0)]))
    for batch in (
        [(second, NAN), (third, 3.0), (fourth, 4.0)] * 2,
        [(third, 3.0), (first, 1.0)],
        [],
    ):
        client.predictions.upsert(predictions(spark, batch))
    expected_df = predictions(
        spark, [(first, 1.0), (second, None), (third, 3.0), (fourth, 4.0)]
    )
    assert_same_rows(client.predictions.read(), expected_df)


def test_failed_upsert_leaves_table_unchanged(spark, client):
    initial_df = predictions(spark, [(at(1), 1.0)])
    client.predictions.upsert(initial_df)
    client.source.execute(
        "ALTER TABLE prediction_data ADD CHECK (forecast_value < 100)"
    )
    with pytest.raises(Py4JJavaError):
        client.predictions.upsert(
            predictions(spark, [(at(1), 5.0), (at(2), 6.0), (at(3), 100.0)])
        )
    assert_same_rows(client.predictions.read(), initial_df)


def test_prediction_job_runs_with_database_source_and_sink(spark, sample_dir, client):
    parquet_source = ParquetSource(spark, sample_dir)
    for table in CLIENT_TABLES:
        client.source.create_table(table)
        client.source.insert(table, parquet_source.read(table))
    client.models.seed(ReadOnlyModelStore(parquet_source).read())
    predict(client, start=START)
    assert_same_rows(
        client.predictions.read(),
        run_sql(sample_dir, prediction_sql.PREDICT_FLEET_LINEAR),
    )
