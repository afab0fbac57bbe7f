"""Provider forecasts: filtering, selecting the latest issue, and pivoting by provider.

A *cell* is one provider's value for one asset, issue time and target time. An *offer* holds the
cells of all providers for one asset, issue and target, in the ``forecasts`` map column.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, explode, expr, lit, when

from fleetblend.functions.times import as_utc, is_minute_aligned, shift_time
from fleetblend.functions.values import nan_to_null
from fleetblend.operators.farms import of_assets
from fleetblend.operators.relational import join_null_safe, latest_per_key
from fleetblend.settings import Settings
from fleetblend.sources.readers import Period, Source

TARGET_KEY = ["asset_id", "prediction_date"]
ISSUE_KEY = ["asset_id", "available_date", "prediction_date"]
CELL_KEY = [*ISSUE_KEY, "provider_id"]

# With this sort order, an issue's sequence of target times repeats for each provider.
SERIES_ORDER = ["asset_id", "available_date", "provider_id", "prediction_date"]

# Spark skips whole-stage codegen for an aggregation with many more columns than this.
_MAX_PROVIDER_COLUMNS = 40


def normalize_forecasts(raw_forecasts: DataFrame) -> DataFrame:
    """Select the cell key and the value as ``power_forecast``, converting NaN to null."""
    return raw_forecasts.select(
        *CELL_KEY, nan_to_null("forecast_value").alias("power_forecast")
    )


def read_forecasts(source: Source, period: Period | None = None) -> DataFrame:
    """Read and normalize the source's forecasts."""
    return normalize_forecasts(source.read("power_forecast_data", period))


def read_forecast_history(
    source: Source, as_of: datetime, settings: Settings
) -> DataFrame:
    """Read every forecast issued strictly after the start of the training interval, with no upper bound."""
    since = as_utc(as_of) - settings.training_interval
    return read_forecasts(source, Period("available_date", since)).filter(
        F.col("available_date") > since
    )


def get_horizon(
    start: datetime, settings: Settings, last_start: datetime | None = None
) -> Period:
    """Return the target time range of one run, or of all runs from ``start`` to ``last_start``."""
    return Period(
        "prediction_date", as_utc(start), as_utc(last_start or start) + settings.horizon
    )


def read_horizon_forecasts(
    source: Source, horizon: Period | None, settings: Settings
) -> DataFrame:
    """Read the forecasts of every issue for grid-aligned target times, limited to ``horizon`` if given."""
    return read_forecasts(source, horizon).filter(
        is_minute_aligned("prediction_date", settings.grid_minutes)
    )


def drop_null_key_forecasts(forecasts: DataFrame) -> DataFrame:
    """Drop forecasts with a null asset, provider, issue time or target time."""
    return forecasts.filter(" AND ".join(f"{name} IS NOT NULL" for name in CELL_KEY))


def drop_incomplete_forecasts(forecasts: DataFrame) -> DataFrame:
    """Drop forecasts with a null key column or a null value."""
    return drop_null_key_forecasts(forecasts).filter("power_forecast IS NOT NULL")


def aggregate_provider_cells(
    forecasts: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per cell, dropping incomplete forecasts and averaging duplicates."""
    return (
        drop_incomplete_forecasts(forecasts)
        .groupBy(*within, *CELL_KEY)
        .agg(avg("power_forecast").alias("power_forecast"))
    )


def list_providers(
    forecasts: DataFrame, at_most: int = _MAX_PROVIDER_COLUMNS
) -> list[int] | None:
    """Return the distinct provider ids in ascending order, or None if there are more than ``at_most``."""
    rows = (
        forecasts.select("provider_id")
        .filter("provider_id IS NOT NULL")
        .distinct()
        .take(at_most + 1)
    )
    return (
        sorted(provider_id for (provider_id,) in rows) if len(rows) <= at_most else None
    )


def build_offers(
    forecasts: DataFrame,
    providers: Sequence[int] | None = None,
    assets: DataFrame | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Build one offer per asset (in ``assets``, if given), issue and target that has a cell, with providers sorted.

    Given a complete list of ``providers``, this runs as a single hash aggregation that shuffles offers.
    Otherwise it supports any number of providers, but needs two aggregations that both shuffle cells.
    ``within`` lists additional grouping columns.
    """
    if not providers:
        provider_map = "map_from_entries(sort_array(collect_list(struct(provider_id, power_forecast))))"
        by_issue = aggregate_provider_cells(forecasts, within).groupBy(
            *within, *ISSUE_KEY
        )
        offers = by_issue.agg(expr(provider_map).alias("forecasts"))
        return offers if assets is None else of_assets(offers, assets)
    wide_offers = build_wide_offers(forecasts, providers, within)
    wide_offers = wide_offers if assets is None else of_assets(wide_offers, assets)
    # Use a sentinel, because filtering with a lambda would disable whole-stage codegen for the aggregation.
    sentinel = "struct(0L AS id, double(NULL) AS value)"
    columns = {p: _provider_column_name(p) for p in sorted(providers)}
    entries = (
        f"IF({col} IS NULL, {sentinel}, struct({p}L AS id, {col} AS value))"
        for p, col in columns.items()
    )
    provider_map = (
        f"map_from_entries(array_remove(array({', '.join(entries)}), {sentinel}))"
    )
    return wide_offers.select(
        *within, *ISSUE_KEY, expr(provider_map).alias("forecasts")
    )


def build_wide_offers(
    forecasts: DataFrame, providers: Sequence[int], within: Sequence[str] = ()
) -> DataFrame:
    """Build offers with a ``provider_<id>`` column for each of ``providers``, null where the provider has no cell."""
    agg_exprs = (
        f"avg(IF(provider_id = {p}L, power_forecast, NULL)) AS {_provider_column_name(p)}"
        for p in providers
    )
    filtered = drop_incomplete_forecasts(forecasts).filter(
        F.col("provider_id").isin(*providers)
    )
    return filtered.groupBy(*within, *ISSUE_KEY).agg(*map(expr, agg_exprs))


def pivot_offers(offers: DataFrame) -> DataFrame:
    """Pivot offers to the ``build_wide_offers`` format, with one column for each provider present.

    Like Spark's ``pivot``, this raises an error if there are more providers than ``spark.sql.pivotMaxValues``.
    """
    max_providers = int(offers.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    providers = list_providers(
        offers.selectExpr("explode(map_keys(forecasts)) AS provider_id"), max_providers
    )
    if providers is None:
        raise ValueError(
            f"more than {max_providers} providers; raise spark.sql.pivotMaxValues for a wide table"
        )
    return offers.selectExpr(
        *ISSUE_KEY,
        *(f"forecasts[{p}L] AS {_provider_column_name(p)}" for p in providers),
    )


def _provider_column_name(provider_id: int) -> str:
    return f"`provider_{provider_id}`"


def get_latest_issue_rows(forecasts: DataFrame) -> DataFrame:
    """Return the rows of each provider's latest issue for every asset and target.

    Ties and duplicates are kept, and the latest row supersedes older ones even if its value is null. This
    uses a join because Spark can split a heavily skewed key across tasks in a join, but not in a window.
    """
    series_key = [*TARGET_KEY, "provider_id"]
    with_issue_time = forecasts.filter("available_date IS NOT NULL")
    latest_issues = with_issue_time.groupBy(*series_key).agg(
        F.max("available_date").alias("available_date")
    )
    return join_null_safe(with_issue_time, latest_issues, CELL_KEY, "left_semi")


def issue_totals(forecasts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute each cell's row count (``n_rows``), non-null value count (``n_values``) and sum (``total``).

    Cells with only null values are kept, since they supersede older issues. Totals are additive across batches.
    """
    return (
        drop_null_key_forecasts(forecasts)
        .groupBy(*within, *CELL_KEY)
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(power_forecast) AS n_values"),
            expr("sum(power_forecast) AS total"),
        )
    )


def newest_issues(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each provider's latest ``issue_totals`` row per asset, target and ``within`` group."""
    return latest_per_key(
        totals, [*within, *TARGET_KEY, "provider_id"], "available_date"
    )


def current_offers(latest_issues: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of ``newest_issues`` into the single offer to score for each asset and target.

    Only providers with a value at ``issued_at``, the latest issue time that has one, are included. This
    mirrors training, where all features of a row come from the same issue time.
    """
    group_keys = [*within, *TARGET_KEY]
    cell_expr = "struct(available_date, struct(provider_id, try_divide(total, n_values)) AS entry)"
    # Filtering before the aggregation would prevent Spark from pushing ``of_assets`` down to the scan.
    return (
        latest_issues.groupBy(*group_keys)
        .agg(
            expr("max(available_date) FILTER (WHERE n_values > 0) AS issued_at"),
            expr(f"collect_list({cell_expr}) FILTER (WHERE n_values > 0) AS cells"),
        )
        .filter("issued_at IS NOT NULL")
        .selectExpr(
            *group_keys,
            "issued_at",
            "map_from_entries(filter(cells, cell -> cell.available_date = issued_at).entry) AS forecasts",
        )
    )


def build_run_offers(
    totals: DataFrame,
    starts: Sequence[datetime],
    settings: Settings,
    within: Sequence[str] = (),
) -> DataFrame:
    """Build point-in-time ``current_offers`` from ``issue_totals`` for the horizon of each run ``start``.

    Only a provider's latest issue between two starts is kept. These rows are partitioned by target before being
    exploded across the runs they are visible to, so the copies are never shuffled. If ``within`` is given, the
    totals are assumed to be partitioned by asset and those columns already, and are not repartitioned.
    """
    first_seen = coalesce(
        *(
            when(F.col("available_date") <= start, lit(start))
            for start in sorted(starts)
        )
    )
    available_totals = totals.filter(F.col("available_date") <= max(starts)).withColumn(
        "first_seen", first_seen
    )
    latest_issues = newest_issues(available_totals, [*within, "first_seen"])
    run_issues = (
        (latest_issues if within else latest_issues.repartition(*TARGET_KEY))
        .withColumn("start", explode(lit(list(starts))))
        .filter("first_seen <= start")
        .filter(
            F.col("prediction_date").between(
                F.col("start"), shift_time("start", settings.horizon)
            )
        )
    )
    return current_offers(
        newest_issues(run_issues.drop("first_seen"), [*within, "start"]),
        [*within, "start"],
    )


def build_scoring_offers(forecasts: DataFrame, farms: DataFrame) -> DataFrame:
    """Build the farms' ``current_offers`` from the forecasts of all issues.

    A single shuffle by target serves both to select each provider's latest issue and to aggregate across providers.
    """
    return current_offers(
        newest_issues(
            of_assets(issue_totals(forecasts), farms).repartition(*TARGET_KEY)
        )
    )


def read_horizon_offers(
    source: Source, farms: DataFrame, horizon: Period, settings: Settings
) -> DataFrame:
    """Read the current offer for each farm and grid-aligned target time in the horizon."""
    return build_scoring_offers(
        read_horizon_forecasts(source, horizon, settings), farms
    )
