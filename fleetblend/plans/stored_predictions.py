"""Upserts into the prediction table and reports on the stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetblend.functions.times import lead_days
from fleetblend.functions.values import unrounded_error_metrics
from fleetblend.jobs.predict import apply_writes
from fleetblend.operators.forecasts import TARGET_KEY
from fleetblend.operators.predictions import get_latest_predictions
from fleetblend.operators.readings import compute_actuals, read_readings
from fleetblend.plans.scenario import DEFAULT, Scenario
from fleetblend.sources.readers import ParquetSource
from fleetblend.sources.schemas import PREDICTION_KEY
from fleetblend.sources.scratch import materialize


def upsert_predictions(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Upsert ``prediction_writes`` into a copy of the prediction table and return it with each row's ``outcome``."""
    client = scenario.client(spark, folder, copy_predictions=True)
    existing_df = client.predictions.read()
    incoming_df = client.source.read("prediction_writes")
    apply_writes(client, incoming_df)
    upserted_keys = incoming_df.select(*PREDICTION_KEY).distinct()
    updated_keys = existing_df.join(
        upserted_keys, PREDICTION_KEY, "left_semi"
    ).selectExpr(*PREDICTION_KEY, "'updated' AS outcome")
    outcomes = materialize(
        upserted_keys.join(updated_keys, PREDICTION_KEY, "left").fillna(
            "inserted", "outcome"
        )
    )
    return (
        client.predictions.read()
        .join(outcomes, PREDICTION_KEY, "left")
        .fillna("kept", "outcome")
    )


def current_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest run's prediction for each asset, model type and target time."""
    return get_latest_predictions(ParquetSource(spark, folder).read("prediction_data"))


def stale_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Count target times with a forecast issued after the latest run, per asset and model type."""
    source = ParquetSource(spark, folder)
    latest_issue_times = (
        source.read("power_forecast_data")
        .groupBy(*TARGET_KEY)
        .agg(expr("max(available_date) AS issued"))
    )
    return (
        get_latest_predictions(source.read("prediction_data"))
        .join(latest_issue_times, TARGET_KEY, "left")
        .groupBy("asset_id", "model_type_id")
        .agg(
            expr("count(*) AS n_targets"),
            expr("count_if(issued > available_date) AS n_stale"),
            expr(
                "min(IF(issued > available_date, prediction_date, NULL)) AS first_stale_target"
            ),
        )
    )


def published_accuracy(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Evaluate stored predictions from all runs against measured power, by model type and lead time in days."""
    source = ParquetSource(spark, folder)
    error_metrics = (
        source.read("prediction_data")
        .dropna(subset="forecast_value")
        .join(compute_actuals(read_readings(source), scenario.settings), TARGET_KEY)
        .groupBy(
            "model_type_id",
            lead_days("available_date", "prediction_date").alias("lead_days"),
        )
        .agg(
            expr("count(*) AS n_rows"),
            *unrounded_error_metrics("forecast_value - actual"),
        )
    )
    model_type_lookup = source.read("ml_model_type").selectExpr(
        "id AS model_type_id", "name AS model_type"
    )
    report_df = error_metrics.join(model_type_lookup, "model_type_id", "left")
    return report_df.select(
        "model_type_id", "lead_days", "model_type", "n_rows", "bias", "mae", "rmse"
    )
