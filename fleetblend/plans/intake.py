"""Ingestion of source tables, forecast deliveries and run requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetblend.jobs.load import DeliveryIntake, load_tables
from fleetblend.operators import forecasts
from fleetblend.operators.requests import expand_fleet_requests, validate_requests
from fleetblend.plans.scenario import DEFAULT, Scenario
from fleetblend.sources.scratch import materialize
from fleetblend.sources.tables import AppendTable


def load_client_tables(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Load the five source tables into the client's data lake and return row counts by table and day."""
    client = scenario.client(spark, folder)
    return load_tables(client, client.source)


def ingest_forecast_deliveries(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Parse raw text forecasts, quarantine malformed rows, and return each row's validation result."""
    client = scenario.client(spark, folder)
    intake = DeliveryIntake(client)
    intake.ingest(client.source.read("forecast_delivery"))
    return intake.ledger.read().drop("original")


def pivot_providers(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Return providers and their forecast values as parallel arrays per asset, issue time and target time.

    Also writes the same rows to the client's ``forecasts_by_provider`` table, with one column per provider.
    """
    client = scenario.client(spark, folder)
    forecasts_df = forecasts.read_forecasts(client.source)
    offers = materialize(
        forecasts.build_offers(forecasts_df, forecasts.list_providers(forecasts_df))
    )
    pivoted_df = forecasts.pivot_offers(offers)
    AppendTable(
        spark, f"{client.home}/forecasts_by_provider", pivoted_df.schema
    ).replace(pivoted_df)
    return offers.selectExpr(
        *forecasts.ISSUE_KEY,
        "map_keys(forecasts) AS providers",
        "map_values(forecasts) AS forecast_values",
    )


def resolve_run_requests(
    spark: SparkSession, folder: str, scenario: Scenario = DEFAULT
) -> DataFrame:
    """Validate each train or predict request and resolve its farms, model type ID and horizon."""
    client = scenario.client(spark, folder)
    read_table = client.source.read
    farms = client.farms()
    return expand_fleet_requests(
        validate_requests(
            read_table("run_requests"),
            farms,
            read_table("ml_model_type"),
            scenario.settings,
        ),
        farms,
    )
