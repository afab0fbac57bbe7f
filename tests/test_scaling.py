"""Tests for query plan properties that matter on a large cluster, and the helpers that provide them."""

from __future__ import annotations

import random
import re
from itertools import accumulate, takewhile

import pytest
from pyspark.sql.functions import col, expr, lit

from fleetblend.jobs.predict import predict
from fleetblend.jobs.train import train
from fleetblend.models import fleet, linear
from fleetblend.models.learners import BoostedTrees
from fleetblend.models.plugins import SkillBlend
from fleetblend.models.tasks import fit_fleet
from fleetblend.operators import forecasts, registry
from fleetblend.operators.farms import push_down_asset_filter, select_farms
from fleetblend.operators.readings import deduplicate_with_weights
from fleetblend.operators.relational import max_as_of, explode_by_weight, running_total
from fleetblend.operators.training_set import (
    TrainingSet,
    build_day_profiles,
    build_model_rows,
    join_with_readings,
    build_training_pairs,
)
from fleetblend.plans import intake, prediction_inputs, training_data
from fleetblend.session import RUNTIME_DEFAULTS
from fleetblend.settings import LINEAR, Settings
from fleetblend.sources import scratch
from fleetblend.sources.readers import LakeSource, ParquetSource
from tests.compare import assert_same_rows, get_physical_plan, to_records
from tests.measure import measured
from tests.odd_fleet import LARGE, PLAIN, START, at, frame


@pytest.mark.parametrize(
    "query", [training_data.training_status, prediction_inputs.prediction_status]
)
def test_forecast_aggregation_and_small_fleet_filter_precede_shuffle(
    spark, no_broadcast, odd_dir, query
):
    def get_plan_before_first_shuffle(session) -> str:
        lines = (
            query(session, odd_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
            .splitlines()
        )
        scan_index = next(
            index
            for index, line in enumerate(lines)
            if "FileScan" in line and "forecast_value" in line
        )
        return " ".join(
            takewhile(lambda line: "Exchange" not in line, reversed(lines[:scan_index]))
        )

    assert "HashAggregate" in get_plan_before_first_shuffle(no_broadcast)
    assert re.search("LeftSemi.*HashAggregate", get_plan_before_first_shuffle(spark))


def test_day_profiles_avoid_sort_based_aggregation(spark, odd_dir):
    source = ParquetSource(spark, odd_dir)
    settings = Settings()
    day_profiles = build_day_profiles(
        build_training_pairs(source, select_farms(source, settings), START, settings),
        settings,
    )
    assert not re.search(
        "ObjectHashAggregate|SortAggregate", get_physical_plan(day_profiles)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_physical_plan(prediction_inputs.prediction_features(spark, odd_dir))
    assert (
        "GreaterThanOrEqual(prediction_date" in plan
        and "LessThanOrEqual(prediction_date" in plan
    )
    assert "EqualTo(client_name,tenant_a)" in plan and "leaf_value" not in plan
    assert "GreaterThan(available_date" in get_physical_plan(
        training_data.training_status(spark, odd_dir)
    )


@pytest.mark.parametrize(
    ("job", "columns"), [(train, ["asset_id", "farm_id"]), (predict, ["asset_id"])]
)
def test_asset_filter_is_pushed_down_to_history_scans(
    spark, odd_dir, scenario, monkeypatch, job, columns
):
    plans, original_write = [], scratch.write_parquet

    def capture_plan_and_write(df, path, **options):
        plans.append(get_physical_plan(df))
        original_write(df, path, **options)

    monkeypatch.setattr(scratch, "write_parquet", capture_plan_and_write)
    job(scenario.client(spark, odd_dir, copy_models=True), None, [PLAIN, LARGE], START)
    pushed_filters = re.findall(
        r"(?:power_forecast_data|farm_data_power_real).parquet\]\nPushedFilters: (.*)",
        "".join(plans),
    )
    assert (
        sorted(
            {
                re.search(r"In\((\w+), \[1,7\]\)", filters)[1]
                for filters in pushed_filters
            }
        )
        == columns
    )


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Return a lake source with two weeks of hourly readings for 3,000 farms, written in timestamp order."""
    source = LakeSource(spark, str(tmp_path_factory.mktemp("lake")))
    columns = [
        "id % 3000 AS farm_id",
        "timestamp_seconds(3600 * (id div 3000)) AS read_at",
        "id AS power_real",
    ]
    source.table("farm_data_power_real").append(
        spark.range(3_000 * 336).selectExpr(*columns)
    )
    return source


@pytest.mark.parametrize(
    ("ids", "max_listed", "share"),
    [
        ([1_234], 50_000, 0.01),
        ([*range(500), *range(2_499, 3_000)], 50_000, 0.35),
        ([*range(300), 2_999], 100, 0.11),
    ],
    ids=["one", "over a thousand", "too many to list"],
)
def test_asset_filter_limits_rows_scanned_from_lake(
    spark, lake, monkeypatch, ids, max_listed, share
):
    monkeypatch.setattr("fleetblend.operators.farms.MAX_LISTED_ASSETS", max_listed)
    source = push_down_asset_filter(
        lake, frame(spark, "asset_id long", [(asset_id,) for asset_id in ids * 2])
    )
    with measured(spark) as metrics:
        counts_by_farm = dict(
            source.read("farm_data_power_real").groupBy("farm_id").count().collect()
        )
    assert (
        counts_by_farm == dict.fromkeys(ids, 336)
        and metrics["rows_read"] < share * 3_000 * 336
    )


def test_reading_source_does_not_modify_session_config(spark, odd_dir):
    session = spark.newSession()
    ParquetSource(session, odd_dir).read("asset")
    assert all(session.conf.get(name, None) is None for name in RUNTIME_DEFAULTS)


def test_explode_by_weight_produces_exact_row_counts(spark):
    weights = {1: 1, 2: 8, 3: 9, 4: 16, 5: 1_001}
    exploded_df = explode_by_weight(
        frame(spark, "id int, weight long", list(weights.items())), block=8
    )
    assert (
        exploded_df.columns == ["id"]
        and dict(exploded_df.groupBy("id").count().collect()) == weights
    )


def test_training_stays_within_spark_job_budget(spark, odd_dir, scenario):
    client = scenario.client(spark, odd_dir, copy_models=True)
    with measured(spark) as metrics:
        train(client, as_of=START)
    assert 0 < metrics["jobs"] <= 55


def test_skewed_farm_uses_skew_join_and_is_sharded_evenly(no_broadcast):
    pairs = no_broadcast.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, -1, id % 1000) AS asset_id",
        "timestamp_seconds(0) AS available_date",
        "timestamp_seconds(id) AS prediction_date",
        "map(1L, 2D) AS forecasts",
        "1D AS power_real",
    )
    profile_rows = [
        (-1, 30_000, [1]),
        *((asset_id, 60, [1]) for asset_id in range(1, 1000, 2)),
    ]
    profiles = frame(
        no_broadcast, "asset_id long, n_rows long, providers array<long>", profile_rows
    )
    shards = (
        build_model_rows(pairs, profiles, Settings(task_rows=1_000))
        .groupBy("asset_id", "shard")
        .count()
    )
    counts = [row["count"] for row in shards.collect()]
    assert sum(counts) == 60_000 and max(counts) < 1_200
    assert "skew=true" in get_physical_plan(shards)


def test_forecasts_and_readings_are_deduplicated_before_join(spark):
    duplicates_df = spark.range(200_000).select(
        lit(7).alias("asset_id"), lit(START).alias("prediction_date")
    )
    forecasts_df = duplicates_df.selectExpr(
        "*",
        "prediction_date AS available_date",
        "1L AS provider_id",
        "2D AS power_forecast",
    )
    pairs = join_with_readings(
        forecasts.build_offers(forecasts_df),
        deduplicate_with_weights(duplicates_df.selectExpr("*", "3D AS power_real")),
    )
    assert [(row["forecasts"], row["weight"]) for row in to_records(pairs)] == [
        ([(1, 2.0)], 200_000)
    ]


def test_offers_match_when_provider_list_limit_is_exceeded(spark, odd_dir):
    forecasts_df = forecasts.read_forecasts(ParquetSource(spark, odd_dir))
    providers = forecasts.list_providers(forecasts_df)
    assert forecasts.list_providers(forecasts_df, at_most=len(providers) - 1) is None
    columns = [*forecasts.ISSUE_KEY, "map_keys(forecasts)", "map_values(forecasts)"]
    assert_same_rows(
        *(
            forecasts.build_offers(forecasts_df, provider_ids).selectExpr(*columns)
            for provider_ids in (providers, None)
        )
    )


def test_running_total_accumulates_across_buckets(spark):
    rng = random.Random(0)
    increments = [
        (position, rng.randint(1, 9))
        for position in sorted(rng.sample(range(-500, 500), 60))
    ]
    df = frame(
        spark,
        "key int, position int, amount int",
        [(key, *increment) for key in (1, None) for increment in increments],
    )
    totals = running_total(
        df, ["key"], ["position"], expr("floor(position / 30)"), col("amount"), "total"
    )
    expected = dict(
        zip(
            (position for position, _ in increments),
            accumulate(amount for _, amount in increments),
        )
    )
    assert totals.count() == 120 and all(
        row["total"] == expected[row["position"]] for row in to_records(totals)
    )


def test_max_as_of_matches_brute_force(spark):
    rng = random.Random(0)
    events = [
        (rng.randrange(3), at(hours=rng.randrange(50, 400)), rng.randrange(100))
        for _ in range(40)
    ]
    probes = [(key, at(hours=hour)) for key in range(4) for hour in range(450)]
    result_df = max_as_of(
        frame(spark, "key int, asked timestamp", probes),
        frame(spark, "key int, happened timestamp, value int", events),
        key="key",
        probe_time="asked",
        event_time="happened",
        value="value",
    )
    values_as_of = {
        (key, probe_time): [
            v for k, event_time, v in events if k == key and event_time <= probe_time
        ]
        for key, probe_time in probes
    }
    expected = [
        {"key": key, "asked": probe_time, "value": max(values)}
        for (key, probe_time), values in values_as_of.items()
        if values
    ]
    assert_same_rows(result_df, expected)


def test_max_as_of_avoids_join_on_dense_events(spark):
    events = spark.range(80_000).selectExpr(
        "1 AS key", "timestamp_seconds(id div 2) AS happened", "id AS value"
    )
    null_time_events = spark.range(1).selectExpr(
        "1 AS key", "timestamp(NULL) AS happened", "999999 AS value"
    )
    probes = spark.range(-5, 40_000).selectExpr(
        "1 AS key", "timestamp_seconds(id) AS asked", "id"
    )
    result_df = max_as_of(
        probes, events.union(null_time_events), "key", "asked", "happened", "value"
    )
    assert "Join" not in get_physical_plan(result_df)
    assert tuple(
        result_df.selectExpr("count(*)", "count_if(value = 2 * id + 1)").first()
    ) == (40_000, 40_000)


def test_assign_versions_splits_same_key_and_timestamp_across_buckets(
    no_broadcast, monkeypatch
):
    no_broadcast.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )
    key_exprs = [
        "'tenant_a' AS client_name",
        "'xgboost' AS model_type",
        "IF(id % 10 = 0, NULL, 7L) AS asset_id",
    ]
    run_exprs = ["lpad(id, 5, '0') AS run_id", "timestamp_seconds(0) AS trained_at"]
    candidates = no_broadcast.range(20_000).selectExpr(*key_exprs, *run_exprs)
    existing_versions = candidates.filter("run_id = '00001'").withColumn(
        "model_version", lit(40)
    )
    bucket_sizes = []

    def capture_bucket_sizes(df, key, order, bucket, *args):
        bucket_sizes.extend(
            row["count"] for row in df.groupBy(*key, bucket).count().collect()
        )
        return running_total(df, key, order, bucket, *args)

    monkeypatch.setattr(registry, "running_total", capture_bucket_sizes)
    versioned_rows = to_records(
        registry.assign_versions(candidates, existing_versions).orderBy("run_id")
    )
    assert [row["model_version"] for row in versioned_rows if row["asset_id"]] == list(
        range(41, 41 + 17_999)
    )
    assert [
        row["model_version"] for row in versioned_rows if not row["asset_id"]
    ] == list(range(1, 2_001))
    assert max(bucket_sizes) < 5_000


def test_forecasts_are_shuffled_once_regardless_of_run_count(no_broadcast):
    columns = [
        "id div 400 AS asset_id",
        "id % 4 AS provider_id",
        "sqrt(id) AS power_forecast",
    ]
    target_time_expr = f"timestamp_seconds({at(days=2).timestamp():.0f} + 900 * (id div 4 % 100)) AS prediction_date"
    forecasts_df = (
        no_broadcast.range(20_000)
        .selectExpr(*columns, target_time_expr)
        .withColumn("available_date", lit(START))
    )
    shuffle_bytes = []
    for n_runs in (1, 6):
        start_times = [at(hours=4 * run) for run in range(n_runs)]
        with measured(no_broadcast) as metrics:
            offers = forecasts.build_run_offers(
                forecasts.issue_totals(forecasts_df), start_times, Settings()
            ).toArrow()
        assert len(offers) == 5_000 * n_runs
        shuffle_bytes.append(metrics["shuffle_bytes"])
    assert 0 < shuffle_bytes[1] < 1.1 * shuffle_bytes[0]


@pytest.fixture
def wide_farms(no_broadcast):
    """Return a training set of 20 farms with six providers, and the shuffle bytes of one linear fit on it."""
    map_entries = ", ".join(
        f"{provider}L, sqrt(id) + sin(id * {provider})" for provider in range(1, 7)
    )
    time_exprs = [
        f"timestamp_seconds(60 * id) AS {name}"
        for name in ("available_date", "prediction_date")
    ]
    columns = [
        "id % 20 AS asset_id",
        *time_exprs,
        f"map({map_entries}) AS forecasts",
        "sqrt(id) AS power_real",
        "1L AS weight",
    ]
    pairs = no_broadcast.range(40_000).selectExpr(*columns)
    training_set = TrainingSet._of_pairs(pairs, pairs, Settings())
    with measured(no_broadcast) as metrics:
        assert len(linear.fit(training_set.rows).collect()) == 20
    return training_set, metrics["shuffle_bytes"]


def test_linear_fit_and_test_shuffles_pairs_once(no_broadcast, wide_farms):
    training_set, baseline_shuffle_bytes = wide_farms
    with measured(no_broadcast) as metrics:
        errors = (
            fleet.fit_and_test(training_set, [LINEAR])
            .errors.select("asset_id", "mae", "rmse")
            .toArrow()
        )
    assert metrics["shuffle_bytes"] < 0.8 * baseline_shuffle_bytes
    assert_same_rows(
        errors,
        linear.compute_test_errors(
            training_set.rows, linear.fit_on_train_rows(training_set.rows)
        ),
    )


@pytest.mark.parametrize(
    "features",
    [{}, {"highest": "array_max(map_values(forecasts))", "hour": "hour(issued_at)"}],
)
def test_sharded_join_matches_unsharded_rows(spark, odd_dir, features):
    source = ParquetSource(spark, odd_dir)
    settings = Settings(task_rows=1_000, features=features)
    training_set = TrainingSet.build(
        source, select_farms(source, settings), START, settings
    )
    columns = training_set.rows.drop("forecasts").columns
    unsharded, sharded = (
        df.select(*columns).collect()
        for df in (training_set.rows, training_set.sharded_rows())
    )
    assert any(row.shard for row in sharded) and sorted(map(repr, sharded)) == sorted(
        map(repr, unsharded)
    )


def test_latest_issues_and_scoring_offers_share_one_shuffle(spark, odd_dir):
    forecasts_df = forecasts.read_forecasts(ParquetSource(spark, odd_dir))
    offers = forecasts.build_scoring_offers(
        forecasts_df, spark.range(100).toDF("asset_id")
    )
    assert get_physical_plan(offers).count("hashpartitioning") == 2


def test_evaluating_large_farm_separately_does_not_reshuffle_other_farms(no_broadcast):
    time_exprs = [
        f"timestamp_seconds(60 * id) AS {name}"
        for name in ("available_date", "prediction_date")
    ]
    value_exprs = [
        "map(1L, sqrt(id) + sin(id), 2L, cos(id)) AS forecasts",
        "sqrt(id) AS power_real",
        "1L AS weight",
    ]
    pairs = no_broadcast.range(40_000).selectExpr(
        "greatest(id % 20, 1) AS asset_id", *time_exprs, *value_exprs
    )
    shuffle_bytes, errors = [], []
    for task_rows in (5_000, 2_500):
        settings = Settings(task_rows=task_rows).with_regressor(
            "skill_blend", SkillBlend
        )
        training_set = TrainingSet._of_pairs(pairs, pairs, settings)
        with measured(no_broadcast) as metrics:
            errors.append(
                fleet.fit_and_test(training_set, ["skill_blend"])
                .errors.select("asset_id", "rmse")
                .toArrow()
            )
        shuffle_bytes.append(metrics["shuffle_bytes"])
    assert_same_rows(*errors)
    assert 0 < shuffle_bytes[1] < 1.2 * shuffle_bytes[0]


def test_build_offers_uses_codegen_compatible_expressions(spark):
    schema = "asset_id long, available_date timestamp, prediction_date timestamp, provider_id long"
    forecast_rows = [
        (1, START, START, 0, 0.0),
        (1, START, START, -3, 4.0),
        (2, START, START, 5, 6.0),
    ]
    offers = forecasts.build_offers(
        frame(spark, f"{schema}, power_forecast double", forecast_rows), [-3, 0, 5]
    )
    assert "lambda" not in get_physical_plan(offers)
    assert sorted(row["forecasts"] for row in to_records(offers)) == [
        [(-3, 4.0), (0, 0.0)],
        [(5, 6.0)],
    ]


def test_fitting_subset_shuffles_only_selected_farms(no_broadcast, wide_farms):
    (training_set, _), shuffle_bytes = wide_farms, []
    for n_farms in (2, 20):
        subset = training_set.only(no_broadcast.range(n_farms).toDF("asset_id"))
        with measured(no_broadcast) as metrics:
            assert (
                len(
                    fit_fleet(
                        subset, BoostedTrees(1), keep_models=False
                    ).errors.collect()
                )
                == n_farms
            )
        shuffle_bytes.append(metrics["shuffle_bytes"])
    assert 0 < shuffle_bytes[0] < 0.15 * shuffle_bytes[1]
