"""DuckDB SQL reference implementations of the ``accuracy`` queries."""

from fleetblend.plans.shared_sql import (
    ALIAS_CTES,
    CURRENT_OFFERS_CTES,
    EXACT_ERRORS,
    FEATURES,
    LEAD_DAYS,
    MODEL_TYPES,
    ROUNDED_ERRORS,
    SCORING_CTES,
    SERIES_CTES,
    utc_day_sql,
    on_grid,
)

EVALUATE_CHAMPIONS = f"""
WITH RECURSIVE {SERIES_CTES}, {ALIAS_CTES},
inputs AS (
    SELECT asset_id, model_type, model_version, run_id, actual, {FEATURES} AS features
    FROM offers JOIN actuals USING (asset_id, prediction_date) JOIN own_champions USING (asset_id)
    SEMI JOIN farms USING (asset_id) WHERE prediction_date > trained_at),
{SCORING_CTES},
errors AS (
    SELECT asset_id, model_type, model_version, count(*) AS n_rows, {ROUNDED_ERRORS}
    FROM (SELECT *, forecast_value - actual AS miss FROM scored) GROUP BY ALL)
SELECT *, mae > 10000 OR rmse > 15000 AS degraded FROM errors"""

CHAMPION_VS_CHALLENGER = f"""
WITH RECURSIVE {SERIES_CTES}, {ALIAS_CTES},
rivals AS (
    SELECT *, max(trained_at) OVER (PARTITION BY asset_id, model_type) AS since FROM aliased
    WHERE client_name = 'tenant_a' AND model_type IN {MODEL_TYPES} AND alias_name IN ('champion', 'challenger')),
inputs AS (
    SELECT asset_id, model_type, alias_name, model_version, run_id, actual, {FEATURES} AS features
    FROM offers JOIN actuals USING (asset_id, prediction_date) JOIN rivals USING (asset_id)
    SEMI JOIN farms USING (asset_id) WHERE prediction_date > since),
{SCORING_CTES},
errors AS (
    SELECT asset_id, model_type, alias_name, model_version, count(*) AS n_rows, {ROUNDED_ERRORS}
    FROM (SELECT *, forecast_value - actual AS miss FROM scored) GROUP BY ALL)
SELECT asset_id, model_type, a.model_version AS champion_version, b.model_version AS challenger_version, a.n_rows,
       a.rmse AS champion_rmse, b.rmse AS challenger_rmse, b.rmse < a.rmse AS challenger_wins
FROM errors a JOIN errors b USING (asset_id, model_type)
WHERE a.alias_name = 'champion' AND b.alias_name = 'challenger'"""

DAY_AHEAD_BACKTEST = f"""
WITH RECURSIVE {SERIES_CTES},
visible AS (
    SELECT *, prediction_date - INTERVAL 24 HOURS AS run_start FROM forecasts SEMI JOIN farms USING (asset_id)
    WHERE available_date <= run_start AND {on_grid("prediction_date")}),
{CURRENT_OFFERS_CTES},
inputs AS (
    SELECT asset_id, prediction_date, model_version, run_id, actual, {FEATURES} AS features
    FROM current_offers JOIN actuals USING (asset_id, prediction_date) JOIN model_versions USING (asset_id)
    WHERE client_name = 'tenant_a' AND model_type = 'positive_linear' AND trained_at <= run_start
    QUALIFY row_number() OVER (
        PARTITION BY asset_id, prediction_date ORDER BY model_version DESC, trained_at DESC, run_id DESC) = 1),
{SCORING_CTES}
SELECT asset_id, prediction_date, model_version, forecast_value, actual FROM scored"""

CELL_ERRORS_CTES = f"""{SERIES_CTES},
misses AS (SELECT *, cell - actual AS miss FROM cells JOIN actuals USING (asset_id, prediction_date))"""

PROVIDER_ACCURACY = f"""
WITH {CELL_ERRORS_CTES},
errors AS (
    SELECT asset_id, provider_id, count(*) AS n_cells, avg(miss) AS bias, {ROUNDED_ERRORS} FROM misses GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY asset_id ORDER BY rmse, provider_id) AS INTEGER) AS accuracy_rank
FROM errors"""

PROVIDER_ACCURACY_BY_LEAD = f"""
WITH {CELL_ERRORS_CTES}
SELECT provider_id, {LEAD_DAYS} AS lead_days, count(*) AS n_cells, {EXACT_ERRORS} FROM misses GROUP BY ALL"""

PROVIDER_ERROR_CORRELATION = f"""
WITH {CELL_ERRORS_CTES}
SELECT a.provider_id AS provider_a, b.provider_id AS provider_b, count(*) AS n_shared,
       CASE WHEN min(a.miss) < max(a.miss) AND min(b.miss) < max(b.miss) THEN corr(a.miss, b.miss) END AS correlation
FROM misses a JOIN misses b USING (asset_id, available_date, prediction_date)
WHERE a.provider_id < b.provider_id GROUP BY ALL"""

# Exact reference values for the two sketch-based approximate queries.
SORTED_ABSOLUTE_ERRORS = f"""
WITH {CELL_ERRORS_CTES}
SELECT provider_id, list_sort(list(abs(miss))) AS errors FROM misses GROUP BY provider_id"""

EXACT_PROVIDER_REACH = f"""
WITH {SERIES_CTES}
SELECT provider_id, CAST(date_trunc('month', {utc_day_sql("available_date")}) AS DATE) AS issue_month, count(*) AS n_rows,
       count(DISTINCT asset_id) AS n_assets, count(DISTINCT (asset_id, available_date)) AS n_issues,
       count(DISTINCT (asset_id, prediction_date)) AS n_targets
FROM complete GROUP BY ALL"""
