"""Data quality reports on the raw data: coverage, invalid rows, and rows excluded from training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from fleetblend.functions.times import is_minute_aligned, utc_day
from fleetblend.operators import forecasts, readings
from fleetblend.operators.checks import check_values, violation_counts
from fleetblend.operators.farms import get_farms_with_type
from fleetblend.operators.forecasts import CELL_KEY, TARGET_KEY
from fleetblend.plans.scenario import DEFAULT, Scenario
from fleetblend.sources.readers import ParquetSource


def farm_inventory(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Return the counts and latest timestamps of each farm's forecasts and readings in the training interval."""
    client = scenario.client(spark, folder)
    forecast_stats = (
        forecasts.read_forecast_history(
            client.source, scenario.as_of, scenario.settings
        )
        .groupBy("asset_id")
        .agg(
            expr("count(*) AS n_forecasts"),
            expr("count(DISTINCT provider_id) AS n_providers"),
            expr("max(available_date) AS last_issue"),
        )
    )
    reading_stats = (
        readings.read_reading_history(client.source, scenario.as_of, scenario.settings)
        .groupBy("asset_id")
        .agg(
            expr("count(*) AS n_readings"), expr("max(prediction_date) AS last_reading")
        )
    )
    count_cols = ["n_forecasts", "n_providers", "n_readings"]
    farms = get_farms_with_type(client.source, scenario.settings)
    inventory = (
        farms.join(forecast_stats, "asset_id", "left")
        .join(reading_stats, "asset_id", "left")
        .fillna(0, count_cols)
    )
    return inventory.select(
        "asset_id", "type_name", *count_cols, "last_issue", "last_reading"
    )


def check_readings(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Run the empty, negative, null and range checks on each farm's full history of power readings."""
    client = scenario.client(spark, folder)
    settings = scenario.settings
    readings_df = readings.read_readings(client.source)
    return check_values(
        client.farms(),
        readings_df,
        "power_real",
        settings.power_min,
        settings.power_max,
    )


def check_forecasts(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Count invalid forecast rows per provider and issue day. A row may fail several checks."""
    forecasts_df = forecasts.read_forecasts(ParquetSource(spark, folder))
    null_key_condition = " OR ".join(f"{col_name} IS NULL" for col_name in CELL_KEY)
    return forecasts_df.groupBy(
        "provider_id", utc_day("available_date").alias("issue_day")
    ).agg(
        expr("count(*) AS n_rows"),
        expr(f"count_if({null_key_condition}) AS n_null_key"),
        *violation_counts("power_forecast", scenario.settings),
        expr("count_if(available_date > prediction_date) AS n_after_target"),
        count_if(
            ~is_minute_aligned("prediction_date", scenario.settings.grid_minutes)
        ).alias("n_off_grid"),
    )


def repeated_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate keys and keys with conflicting values per series and asset. Training masks both."""
    source = ParquetSource(spark, folder)
    forecast_counts = _count_duplicate_keys(
        forecasts.drop_null_key_forecasts(forecasts.read_forecasts(source)),
        CELL_KEY,
        "power_forecast",
    )
    reading_counts = _count_duplicate_keys(
        readings.drop_null_key_readings(readings.read_readings(source)),
        TARGET_KEY,
        "power_real",
    )
    return forecast_counts.selectExpr("'forecast' AS series", "*").unionByName(
        reading_counts.selectExpr("'reading' AS series", "*")
    )


def match_audit(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Count each farm's timestamps in the training interval that have only a forecast, only a reading, or both."""
    client = scenario.client(spark, folder)
    forecasts_df = forecasts.drop_incomplete_forecasts(
        forecasts.read_forecast_history(
            client.source, scenario.as_of, scenario.settings
        )
    )
    readings_df = readings.read_reading_history(
        client.source, scenario.as_of, scenario.settings
    )
    match_counts = (
        forecasts_df.selectExpr(*TARGET_KEY, "true AS is_forecast")
        .unionByName(readings_df.selectExpr(*TARGET_KEY, "false AS is_forecast"))
        .groupBy(*TARGET_KEY)
        .agg(
            expr("bool_or(is_forecast) AS forecast"),
            expr("bool_or(NOT is_forecast) AS measured"),
        )
        .groupBy("asset_id")
        .agg(
            expr("count_if(forecast AND measured) AS n_matched"),
            expr("count_if(NOT measured) AS n_forecast_only"),
            expr("count_if(NOT forecast) AS n_reading_only"),
        )
    )
    return client.farms().join(match_counts, "asset_id", "left").fillna(0)


def _count_duplicate_keys(
    df: DataFrame, key_cols: list[str], value_col: str
) -> DataFrame:
    # Comparing min and max detects conflicts without the extra shuffle of a distinct count.
    conflict_condition = f"min({value_col}) < max({value_col}) OR count({value_col}) BETWEEN 1 AND count(*) - 1"
    key_stats = df.groupBy(*key_cols).agg(
        expr("count(*) AS copies"), expr(conflict_condition).alias("conflict")
    )
    return key_stats.groupBy("asset_id").agg(
        expr("sum(copies) AS n_rows"),
        expr("count(*) AS n_keys"),
        expr("count_if(copies > 1) AS n_repeated_keys"),
        expr("count_if(conflict) AS n_conflicting_keys"),
    )
