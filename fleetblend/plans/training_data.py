"""Standalone plans for each step from raw history to validated, split training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fleetblend.functions.features import imputed_features
from fleetblend.operators.farms import of_assets
from fleetblend.operators.forecasts import ISSUE_KEY, read_forecast_history
from fleetblend.operators.readings import read_reading_history
from fleetblend.operators.relational import explode_by_weight
from fleetblend.operators.training_set import (
    build_day_profiles,
    build_farm_profiles,
    build_signatures,
    build_training_pairs,
)
from fleetblend.plans.scenario import DEFAULT, Scenario
from fleetblend.sources.scratch import materialize


def scan_forecast_history(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Return all farm forecasts issued within the training interval."""
    client = scenario.client(spark, folder)
    return of_assets(
        read_forecast_history(client.source, scenario.as_of, scenario.settings),
        client.farms(),
    )


def scan_actuals(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Return all farm power readings within the training interval."""
    client = scenario.client(spark, folder)
    return of_assets(
        read_reading_history(client.source, scenario.as_of, scenario.settings),
        client.farms(),
    )


def training_rows(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Return one row per forecast issue and matching reading, with imputed features. Readings are not validated."""
    pairs = materialize(_load_farms_and_pairs(spark, folder, scenario)[1])
    joined = pairs.join(
        build_signatures(pairs, scenario.settings).select("asset_id", "providers"),
        "asset_id",
    )
    return explode_by_weight(
        joined.select(
            *ISSUE_KEY,
            "providers",
            imputed_features().alias("features"),
            "power_real",
            "weight",
        )
    )


def training_status(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Return each farm's training data status: ready, or the first validation check that failed."""
    farms, pairs = _load_farms_and_pairs(spark, folder, scenario)
    profiles = build_farm_profiles(
        farms, build_day_profiles(pairs, scenario.settings), scenario.settings
    )
    return profiles.select(
        "asset_id", "status", "n_rows", "n_days", "n_out_of_range", "n_missing"
    )


def model_signatures(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Return the input providers for each farm's model, with the farm's first row as an input example."""
    signatures = build_signatures(
        _load_farms_and_pairs(spark, folder, scenario)[1], scenario.settings
    )
    time_cols = ["first_offer.available_date", "first_offer.prediction_date"]
    return signatures.select("asset_id", "providers", *time_cols, "input_example")


def split_by_day(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Return the train/test split by day for each farm with at least two days of data."""
    day_profiles = build_day_profiles(
        _load_farms_and_pairs(spark, folder, scenario)[1], scenario.settings
    )
    return day_profiles.filter("n_days > 1").select(
        "asset_id", "utc_day", "day_index", "n_rows", "is_test"
    )


def provider_coverage(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Summarize present versus imputed training values per farm and provider."""
    pairs = _load_farms_and_pairs(spark, folder, scenario)[1]
    exploded = pairs.selectExpr(
        "*", "posexplode(map_keys(forecasts)) AS (slot, provider_id)"
    )
    per_provider = exploded.groupBy("asset_id", "provider_id").agg(
        expr("sum(weight) AS n_present"),
        expr("sum(IF(slot = 0, weight, 0)) AS n_first"),
        expr("sum(IF(size(forecasts) = 1, weight, 0)) AS n_alone"),
        expr("min(prediction_date) AS first_target"),
        expr("max(prediction_date) AS last_target"),
    )
    # Every row has exactly one first provider, so summing n_first gives the farm's row count.
    return per_provider.withColumn(
        "n_rows", F.sum("n_first").over(Window.partitionBy("asset_id"))
    ).selectExpr(
        "asset_id",
        "provider_id",
        "n_rows",
        "n_present",
        "(n_rows - n_present) / n_rows AS filled_share",
        "n_alone",
        "first_target",
        "last_target",
    )


def _load_farms_and_pairs(
    spark: SparkSession, folder: str, scenario: Scenario
) -> tuple[DataFrame, DataFrame]:
    client = scenario.client(spark, folder)
    farms = client.farms()
    return farms, build_training_pairs(
        client.source, farms, scenario.as_of, scenario.settings
    )
