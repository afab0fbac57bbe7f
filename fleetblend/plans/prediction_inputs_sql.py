"""DuckDB SQL equivalents of the queries in ``prediction_inputs``."""

from fleetblend.plans.shared_sql import (
    ALIAS_CTES,
    FEATURES,
    HORIZON_CTES,
    MODEL_TYPES,
    PROVIDER_VALUES,
    SERIES_CTES,
)

LATEST_FORECAST = f"""
WITH {SERIES_CTES}
SELECT * FROM forecasts
QUALIFY available_date = max(available_date) OVER (PARTITION BY asset_id, prediction_date, provider_id)"""

HORIZON_FORECASTS = f"""
WITH {HORIZON_CTES}
SELECT * EXCLUDE (run_start) FROM newest"""

ALIGNED_OFFERS_CTES = f"""{HORIZON_CTES}, {ALIAS_CTES},
provider_lists AS (
    SELECT asset_id, providers FROM own_champions SEMI JOIN farms USING (asset_id)
    WHERE model_type = 'positive_linear'),
aligned AS (
    SELECT *, {PROVIDER_VALUES} AS own_values, {FEATURES} AS features
    FROM current_offers JOIN provider_lists USING (asset_id))"""

PREDICTION_FEATURES = f"""
WITH {ALIGNED_OFFERS_CTES}
SELECT asset_id, prediction_date, issued_at, providers, features, CAST(list_count(own_values) AS INTEGER) AS n_present
FROM aligned"""

CHECK_COMPLETE_PROVIDER = f"""
WITH {ALIGNED_OFFERS_CTES},
counts AS (
    SELECT asset_id, count(*) AS n_rows, max(len(providers)) AS n_providers,
           len(list_distinct(flatten(list([p FOR p IN providers IF p NOT IN present])))) AS n_incomplete,
           count(*) FILTER (list_count(own_values) = 0) AS n_blank_rows
    FROM aligned GROUP BY asset_id)
SELECT asset_id, n_rows, CAST(n_providers AS INTEGER) AS n_providers,
       CAST(n_providers - n_incomplete AS INTEGER) AS n_complete, n_blank_rows, n_incomplete < n_providers AS passed
FROM counts"""

PREDICTION_STATUS = f"""
WITH {HORIZON_CTES}, {ALIAS_CTES},
runs AS (
    SELECT asset_id, count(prediction_date) AS n_targets, unnest({MODEL_TYPES}) AS model_type
    FROM farms LEFT JOIN current_offers USING (asset_id) GROUP BY asset_id)
SELECT asset_id, model_type,
       CASE WHEN n_targets = 0 THEN 'no_data' WHEN model_version IS NULL THEN 'no_champion' ELSE 'ready' END AS status,
       n_targets, model_version
FROM runs LEFT JOIN own_champions USING (asset_id, model_type)"""

PROVIDER_DRIFT = f"""
WITH {ALIGNED_OFFERS_CTES},
listed AS (SELECT asset_id, unnest(providers) AS provider_id FROM provider_lists),
delivering AS (
    SELECT asset_id, provider_id, count(DISTINCT prediction_date) AS n_targets
    FROM newest_cells SEMI JOIN provider_lists USING (asset_id) GROUP BY ALL)
SELECT asset_id, provider_id,
       CASE WHEN listed.asset_id IS NULL THEN 'new' WHEN n_targets IS NULL THEN 'gone' ELSE 'kept' END AS drift,
       coalesce(n_targets, 0) AS n_targets
FROM listed FULL JOIN delivering USING (asset_id, provider_id)"""
