"""DuckDB SQL equivalents of the queries in ``intake``."""

from fleetblend.plans.shared_sql import (
    FARMS_CTE,
    REQUEST_CTES,
    SERIES_CTES,
    utc_day_sql,
)

LOAD_CLIENT_TABLES = f"""
WITH {SERIES_CTES},
loaded AS (
    SELECT 'asset' AS table_name, CAST(NULL AS DATE) AS utc_day, false AS missing FROM asset
    UNION ALL SELECT 'asset_type', NULL, false FROM asset_type
    UNION ALL SELECT 'ml_model_type', NULL, false FROM ml_model_type
    UNION ALL SELECT 'power_forecast_data', {utc_day_sql("prediction_date")}, power_forecast IS NULL FROM forecasts
    UNION ALL SELECT 'farm_data_power_real', {utc_day_sql("prediction_date")}, power_real IS NULL FROM readings)
SELECT table_name, utc_day, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing FROM loaded GROUP BY ALL"""

INGEST_FORECAST_DELIVERIES = r"""
WITH fields AS (
    SELECT delivery_id, field, trim(text, ' ') AS text
    FROM forecast_delivery
    UNPIVOT INCLUDE NULLS (text FOR field IN (asset_id, available_date, prediction_date, provider_id, forecast_value))),
pieces AS (
    SELECT *,
           regexp_extract(
               text,
               '^(\d{4}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
               || '(?:Z|([+-])(\d\d)(?::([0-5]\d))?)?$',
               ['day', 'clock', 'sign', 'hours', 'minutes']) AS piece,
           CAST('0' || piece['hours'] AS INTEGER) * 60 + CAST('0' || piece['minutes'] AS INTEGER) AS shift
    FROM fields),
parsed AS (
    SELECT delivery_id, field,
           CASE WHEN regexp_full_match(text, '\d+(\.0)?') THEN TRY_CAST(split_part(text, '.', 1) AS BIGINT) END AS id,
           CASE WHEN shift <= 18 * 60 AND piece.day >= '0001'
                THEN (TRY_CAST(piece.day || ' ' || piece.clock AS TIMESTAMP)
                      - to_minutes(CASE piece.sign WHEN '-' THEN -shift ELSE shift END)) AT TIME ZONE 'UTC'
                END AS moment,
           CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(TRY_CAST(text AS DOUBLE))
                THEN TRY_CAST(text AS DOUBLE) END AS amount,
           coalesce(lower(text) IN ('', 'nan'), true) AS missing
    FROM pieces),
typed AS (
    SELECT delivery_id,
           max(id) FILTER (field = 'asset_id') AS asset_id,
           max(moment) FILTER (field = 'available_date') AS available_date,
           max(moment) FILTER (field = 'prediction_date') AS prediction_date,
           max(id) FILTER (field = 'provider_id') AS provider_id,
           max(amount) FILTER (field = 'forecast_value') AS forecast_value,
           bool_or(missing) FILTER (field = 'forecast_value') AS no_value
    FROM parsed GROUP BY delivery_id)
SELECT * EXCLUDE (no_value),
       CASE WHEN asset_id IS NULL THEN 'asset_id'
            WHEN available_date IS NULL THEN 'available_date'
            WHEN prediction_date IS NULL THEN 'prediction_date'
            WHEN provider_id IS NULL THEN 'provider_id'
            WHEN forecast_value IS NULL AND NOT no_value THEN 'forecast_value' END AS bad_field
FROM typed"""

PIVOT_PROVIDERS = f"""
WITH {SERIES_CTES}
SELECT asset_id, available_date, prediction_date, present AS providers, cells AS forecast_values FROM offers"""

RESOLVE_RUN_REQUESTS = f"""
WITH {FARMS_CTE}, {REQUEST_CTES}
SELECT *, start_date + INTERVAL 360 HOURS AS end_date FROM requests"""
