"""Inputs to a prediction run, and checks that the champion models are still compatible with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from fleetblend.functions.features import count_present, imputed_features
from fleetblend.operators import forecasts
from fleetblend.operators.checks import check_provider_coverage, with_run_status
from fleetblend.operators.farms import of_assets
from fleetblend.plans.scenario import DEFAULT, Scenario
from fleetblend.sources.readers import ParquetSource


def latest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each provider's latest forecast rows per asset and target time, over the full history."""
    return forecasts.get_latest_issue_rows(
        forecasts.read_forecasts(ParquetSource(spark, folder))
    )


def horizon_forecasts(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Return each provider's latest forecast rows per farm and grid-aligned target time in the horizon."""
    client = scenario.client(spark, folder)
    horizon_df = forecasts.read_horizon_forecasts(
        client.source, scenario.horizon(), scenario.settings
    )
    return of_assets(forecasts.get_latest_issue_rows(horizon_df), client.farms())


def prediction_features(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Return imputed features for each farm's champion of the default model type, in the model's provider order."""
    return _offers_with_providers(spark, folder, scenario).select(
        "asset_id",
        "prediction_date",
        "issued_at",
        "providers",
        imputed_features().alias("features"),
        count_present().alias("n_present"),
    )


def check_complete_provider(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Check that at least one of the champion's providers covers the farm's full horizon before imputation."""
    return check_provider_coverage(_offers_with_providers(spark, folder, scenario))


def prediction_status(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Report whether each farm and model type is ready for prediction, with the reason if it is not."""
    client = scenario.client(spark, folder)
    model_types = scenario.settings.model_types
    target_counts = (
        scenario.current_offers(client)
        .groupBy("asset_id")
        .agg(expr("count(*) AS n_targets"))
    )
    runs = client.farms().withColumn("model_type", explode(lit(list(model_types))))
    status_df = with_run_status(
        runs.join(target_counts, "asset_id", "left"),
        client.registry(*model_types).resolve(),
    )
    return status_df.select(
        "asset_id", "model_type", "status", "n_targets", "model_version"
    )


def provider_drift(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Compare each champion's training providers with the active ones, labeling each ``kept``, ``gone`` or ``new``."""
    client = scenario.client(spark, folder)
    champions = of_assets(
        client.registry(scenario.settings.default_model_type).resolve(), client.farms()
    )
    horizon_df = forecasts.read_horizon_forecasts(
        client.source, scenario.horizon(), scenario.settings
    )
    active_providers = (
        forecasts.newest_issues(forecasts.issue_totals(horizon_df))
        .filter("n_values > 0")
        .groupBy("asset_id", "provider_id")
        .agg(expr("count(*) AS n_targets"))
    )
    training_providers = champions.selectExpr(
        "asset_id", "explode(providers) AS provider_id", "true AS listed"
    )
    return training_providers.join(
        of_assets(active_providers, champions), ["asset_id", "provider_id"], "full"
    ).selectExpr(
        "asset_id",
        "provider_id",
        "CASE WHEN listed IS NULL THEN 'new' WHEN n_targets IS NULL THEN 'gone' ELSE 'kept' END AS drift",
        "coalesce(n_targets, 0) AS n_targets",
    )


def _offers_with_providers(
    spark: SparkSession, folder: str, scenario: Scenario
) -> DataFrame:
    client = scenario.client(spark, folder)
    champions = client.registry(scenario.settings.default_model_type).resolve()
    return scenario.current_offers(client).join(
        champions.select("asset_id", "providers"), "asset_id"
    )
