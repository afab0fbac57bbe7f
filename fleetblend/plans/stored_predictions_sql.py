"""DuckDB SQL equivalents of the ``stored_predictions`` plans."""

from fleetblend.plans.shared_sql import EXACT_ERRORS, LEAD_DAYS, SERIES_CTES, number

PREDICTION_KEY_SQL = "asset_id, model_type_id, available_date, prediction_date"

UPSERT_PREDICTIONS = f"""
WITH winners AS (
    SELECT {PREDICTION_KEY_SQL}, forecast_value, {number("lower_limit")} AS lower_limit, {number("upper_limit")} AS upper_limit
    FROM prediction_writes QUALIFY row_number() OVER (PARTITION BY {PREDICTION_KEY_SQL} ORDER BY write_id DESC) = 1)
SELECT *, 'kept' AS outcome FROM prediction_data ANTI JOIN winners USING ({PREDICTION_KEY_SQL})
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN prediction_data USING ({PREDICTION_KEY_SQL})
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN prediction_data USING ({PREDICTION_KEY_SQL})"""

CURRENT_PREDICTIONS = """
SELECT *, count(*) OVER series AS n_runs FROM prediction_data
WINDOW series AS (PARTITION BY asset_id, model_type_id, prediction_date)
QUALIFY available_date = max(available_date) OVER series"""

STALE_PREDICTIONS = f"""
WITH judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM power_forecast_data f
        WHERE f.asset_id = p.asset_id AND f.prediction_date = p.prediction_date
          AND f.available_date > p.available_date) AS stale
    FROM ({CURRENT_PREDICTIONS}) p)
SELECT asset_id, model_type_id, count(*) AS n_targets, count(*) FILTER (stale) AS n_stale,
       min(prediction_date) FILTER (stale) AS first_stale_target
FROM judged GROUP BY ALL"""

PUBLISHED_ACCURACY = f"""
WITH {SERIES_CTES},
misses AS (
    SELECT model_type_id, {LEAD_DAYS} AS lead_days, forecast_value - actual AS miss
    FROM prediction_data JOIN actuals USING (asset_id, prediction_date) WHERE {number("forecast_value")} IS NOT NULL)
SELECT model_type_id, lead_days, name AS model_type, count(*) AS n_rows, {EXACT_ERRORS}
FROM misses LEFT JOIN ml_model_type ON id = model_type_id GROUP BY ALL"""
