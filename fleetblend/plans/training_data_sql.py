"""DuckDB SQL equivalents of the ``training_data`` plans."""

from fleetblend.plans.shared_sql import (
    FEATURES,
    SERIES_CTES,
    TRAINING_START,
    utc_day_sql,
)

SCAN_FORECAST_HISTORY = f"""
WITH {SERIES_CTES}
SELECT * FROM forecasts SEMI JOIN farms USING (asset_id) WHERE available_date > {TRAINING_START}"""

SCAN_ACTUALS = f"""
WITH {SERIES_CTES}
SELECT * FROM readings SEMI JOIN farms USING (asset_id) WHERE prediction_date > {TRAINING_START}"""

IMPUTED_PAIRS_CTES = f"""{SERIES_CTES},
pairs AS (
    SELECT * FROM offers JOIN readings USING (asset_id, prediction_date) SEMI JOIN farms USING (asset_id)
    WHERE available_date > {TRAINING_START} AND prediction_date > {TRAINING_START}),
provider_lists AS (
    SELECT asset_id, list(provider_id ORDER BY provider_id) AS providers
    FROM (SELECT DISTINCT asset_id, unnest(present) AS provider_id FROM pairs) GROUP BY asset_id),
filled AS (SELECT *, {FEATURES} AS features FROM pairs JOIN provider_lists USING (asset_id))"""

TRAINING_ROWS = f"""
WITH {IMPUTED_PAIRS_CTES}
SELECT asset_id, available_date, prediction_date, providers, features, power_real FROM filled"""

TRAINING_STATUS = f"""
WITH {IMPUTED_PAIRS_CTES},
counts AS (
    SELECT asset_id, count(features) AS n_rows, count(DISTINCT {utc_day_sql("prediction_date")}) AS n_days,
           count(*) FILTER (power_real NOT BETWEEN 0 AND 1000000) AS n_out_of_range,
           count(features) - count(power_real) AS n_missing,
           bool_and(list_bool_and([isfinite(feature) FOR feature IN features])) AS finite
    FROM farms LEFT JOIN filled USING (asset_id) GROUP BY asset_id)
SELECT asset_id,
       CASE WHEN n_rows = 0 THEN 'no_data' WHEN n_out_of_range > 0 THEN 'out_of_range'
            WHEN n_missing > 0 THEN 'missing_target' WHEN n_rows < 100 THEN 'too_few_rows'
            WHEN n_days = 1 THEN 'too_few_days' WHEN NOT finite THEN 'infinite_feature' ELSE 'ready' END AS status,
       n_rows, n_days, n_out_of_range, n_missing
FROM counts"""

MODEL_SIGNATURES = f"""
WITH {IMPUTED_PAIRS_CTES}
SELECT asset_id, providers, available_date, prediction_date, features AS input_example FROM filled
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY available_date, prediction_date) = 1"""

PROVIDER_COVERAGE = f"""
WITH {IMPUTED_PAIRS_CTES},
slots AS (SELECT *, provider_id IN present AS own FROM (SELECT *, unnest(providers) AS provider_id FROM filled))
SELECT asset_id, provider_id, count(*) AS n_rows, count(*) FILTER (own) AS n_present,
       count(*) FILTER (NOT own) / count(*) AS filled_share, count(*) FILTER (own AND len(present) = 1) AS n_alone,
       min(prediction_date) FILTER (own) AS first_target, max(prediction_date) FILTER (own) AS last_target
FROM slots GROUP BY ALL"""
