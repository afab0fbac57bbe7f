"""Variants of the prediction job. Those that persist their output upsert into a copy of ``prediction_data``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from fleetblend.functions.parsing import parse_time
from fleetblend.jobs.deliveries import predict_after_delivery
from fleetblend.jobs.predict import Predictor, predict
from fleetblend.jobs.requests import predict_requested
from fleetblend.jobs.schedule import PredictionSchedule
from fleetblend.operators.farms import get_farms_with_type
from fleetblend.operators.relational import union_all
from fleetblend.plans.scenario import DEFAULT, Scenario
from fleetblend.settings import BOOSTED, FOREST, LINEAR
from fleetblend.sources.readers import CompositeSource
from fleetblend.sources.schemas import PREDICTIONS


def predict_fleet_linear(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Generate and store predictions over the horizon with each farm's linear champion model."""
    return _predict_fleet(spark, folder, scenario, [LINEAR])


def predict_fleet_forest(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Generate and store predictions over the horizon with each farm's random forest champion model."""
    return _predict_fleet(spark, folder, scenario, [FOREST])


def predict_fleet_boosted(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Generate and store predictions over the horizon with each farm's gradient-boosted champion model."""
    return _predict_fleet(spark, folder, scenario, [BOOSTED])


def predict_all_model_types(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Predict with the champions of every model type, using a single forecast read and a single write."""
    return _predict_fleet(spark, folder, scenario, scenario.settings.model_types)


def predict_requested_runs(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Generate and store predictions for ``run_requests``, using each request's farm, model type and start time."""
    client = scenario.client(spark, folder, copy_predictions=True)
    return predict_requested(
        client, client.source.read("run_requests")
    ).predictions.select(*PREDICTIONS.names)


def predict_on_schedule(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Backfill one day of scheduled linear runs in two passes; the second skips completed runs."""
    client = scenario.client(spark, folder, copy_predictions=True)
    for elapsed in (timedelta(hours=12), timedelta(hours=24)):
        PredictionSchedule(client, LINEAR).catch_up(
            scenario.as_of, scenario.as_of + elapsed - timedelta.resolution
        )
    return PredictionSchedule(client, LINEAR).published().select(*PREDICTIONS.names)


def ingest_then_predict(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Ingest forecast deliveries in two batches, rerunning predictions for the affected farms after each.

    The runs start 28 and 32 hours after ``as_of``. The first batch holds forecasts issued by the first start time.
    """
    client = scenario.client(spark, folder, copy_predictions=True)
    table_name = "power_forecast_data"
    client.lake.table(table_name).append(client.source.read(table_name), "seed")
    client.source = CompositeSource([table_name], client.lake, client.source)
    deliveries = client.source.read("forecast_delivery")
    start_times = [scenario.as_of + timedelta(hours=hours) for hours in (28, 32)]
    in_first_batch = (parse_time("available_date") <= start_times[0]).eqNullSafe(True)
    batches = zip(
        [deliveries.filter(in_first_batch), deliveries.filter(~in_first_batch)],
        start_times,
    )
    prediction_dfs = [
        predict_after_delivery(client, batch_df, LINEAR, start_time)
        for batch_df, start_time in batches
    ]
    return union_all(prediction_dfs).select(*PREDICTIONS.names, "issued_at")


def predict_with_best_model(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Predict one series per farm using the champion with the best stored metric. The output is not stored."""
    client = scenario.client(spark, folder)
    settings = scenario.settings
    predictor = Predictor(client, settings.model_types)
    best_models = client.models.read().best_champions(
        settings.selection_metric, settings.highest_is_best
    )
    best_models = best_models.filter(col("client_name") == client.name)
    offers = scenario.current_offers(client).join(
        best_models.select("asset_id", "model_type"), "asset_id"
    )
    return predictor.predictions(
        predictor.score(offers.withColumn("available_date", lit(scenario.as_of)))
    )


def fleet_forecast_totals(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Sum the linear predictions per farm type and target time, and count the farms with no prediction."""
    client = scenario.client(spark, folder)
    predictor = Predictor(client, [LINEAR])
    farms = get_farms_with_type(client.source, scenario.settings)
    totals = (
        predictor.score(predictor.for_each_type(scenario.current_offers(client)))
        .filter("model_version IS NOT NULL")
        .join(farms, "asset_id")
        .groupBy("type_name", "prediction_date")
        .agg(expr("sum(forecast_value) AS total_forecast"), expr("count(*) AS n_farms"))
    )
    farm_counts = farms.groupBy("type_name").agg(expr("count(*) AS n_all"))
    return (
        totals.join(farm_counts, "type_name")
        .withColumn("n_absent", expr("n_all - n_farms"))
        .drop("n_all")
    )


def _predict_fleet(
    spark: SparkSession, folder: str, scenario: Scenario, model_types: Sequence[str]
) -> DataFrame:
    client = scenario.client(spark, folder, copy_predictions=True)
    return predict(client, model_types, start=scenario.as_of).predictions.select(
        *PREDICTIONS.names
    )
