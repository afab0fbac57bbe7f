"""DuckDB SQL equivalents of the final tables produced by ``streams``."""

from fleetblend.plans.intake_sql import INGEST_FORECAST_DELIVERIES
from fleetblend.plans.prediction_sql import PREDICT_FLEET_LINEAR
from fleetblend.plans.shared_sql import (
    ALIAS_CTES,
    SERIES_CTES,
    utc_day_sql,
    same_model_key,
)
from fleetblend.plans.stored_predictions_sql import UPSERT_PREDICTIONS

STREAM_INGEST_DELIVERIES = f"SELECT * EXCLUDE (bad_field) FROM ({INGEST_FORECAST_DELIVERIES}) WHERE bad_field IS NULL"

STREAM_REFRESH_PREDICTIONS = PREDICT_FLEET_LINEAR

STREAM_UPSERT_PREDICTIONS = f"SELECT * EXCLUDE (outcome) FROM ({UPSERT_PREDICTIONS})"

STREAM_LATEST_FORECASTS = f"""
WITH {SERIES_CTES},
newest AS (
    SELECT * FROM forecasts WHERE asset_id IS NOT NULL AND prediction_date IS NOT NULL AND provider_id IS NOT NULL
    QUALIFY available_date = max(available_date) OVER (PARTITION BY asset_id, prediction_date, provider_id))
SELECT asset_id, prediction_date, provider_id, available_date, count(*) AS n_rows, avg(power_forecast) AS power_forecast
FROM newest GROUP BY ALL"""

STREAM_READING_CHECKS = f"""
WITH {SERIES_CTES}
SELECT asset_id, {utc_day_sql("prediction_date")} AS utc_day, count(*) AS n_readings,
       count(*) FILTER (power_real IS NULL) AS n_missing, count(*) FILTER (power_real < 0) AS n_negative,
       count(*) FILTER (power_real > 1000000) AS n_too_large,
       bool_and(coalesce(power_real BETWEEN 0 AND 1000000, false)) AS passed
FROM readings WHERE asset_id IS NOT NULL AND prediction_date IS NOT NULL GROUP BY ALL"""

STREAM_FORECAST_ERRORS = f"""
WITH {SERIES_CTES}
SELECT provider_id, {utc_day_sql("prediction_date")} AS utc_day, count(*) AS n_pairs,
       avg(abs(power_forecast - power_real)) AS mae, sqrt(avg((power_forecast - power_real) ^ 2)) AS rmse
FROM complete JOIN readings USING (asset_id, prediction_date) WHERE power_real BETWEEN 0 AND 1000000 GROUP BY ALL"""

STREAM_MODEL_ALIASES = f"""
WITH {ALIAS_CTES}
SELECT m.client_name, m.model_type, m.asset_id, m.alias_name, m.seq, m.model_version, v.run_id
FROM moves m LEFT JOIN named_runs v ON {same_model_key("m", "v")} AND m.model_version = v.model_version"""
