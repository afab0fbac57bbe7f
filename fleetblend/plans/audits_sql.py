"""DuckDB SQL equivalents of the queries in ``audits``."""

from fleetblend.plans.shared_sql import (
    SERIES_CTES,
    TRAINING_START,
    utc_day_sql,
    on_grid,
)

FARM_INVENTORY = f"""
WITH {SERIES_CTES},
issued AS (
    SELECT asset_id, count(*) AS n, count(DISTINCT provider_id) AS n_providers, max(available_date) AS last_issue
    FROM forecasts WHERE available_date > {TRAINING_START} GROUP BY asset_id),
measured AS (
    SELECT asset_id, count(*) AS n, max(prediction_date) AS last_reading
    FROM readings WHERE prediction_date > {TRAINING_START} GROUP BY asset_id)
SELECT asset_id, type_name, coalesce(issued.n, 0) AS n_forecasts, coalesce(n_providers, 0) AS n_providers,
       coalesce(measured.n, 0) AS n_readings, last_issue, last_reading
FROM farms LEFT JOIN issued USING (asset_id) LEFT JOIN measured USING (asset_id)"""

CHECK_READINGS = f"""
WITH {SERIES_CTES},
counts AS (
    SELECT asset_id,
           CAST(count(readings.asset_id) = 0 AS BIGINT) AS not_empty,
           count(*) FILTER (power_real < 0) AS negative,
           count(readings.asset_id) - count(power_real) AS "null",
           count(*) FILTER (power_real < 0 OR power_real > 1000000) AS "range"
    FROM farms LEFT JOIN readings USING (asset_id) GROUP BY asset_id)
SELECT asset_id, check_name, violations, violations = 0 AS passed
FROM counts UNPIVOT (violations FOR check_name IN (not_empty, negative, "null", "range"))"""

CHECK_FORECASTS = f"""
WITH {SERIES_CTES}
SELECT provider_id, {utc_day_sql("available_date")} AS issue_day, count(*) AS n_rows,
       count(*) FILTER (asset_id IS NULL OR provider_id IS NULL
                        OR available_date IS NULL OR prediction_date IS NULL) AS n_null_key,
       count(*) FILTER (power_forecast IS NULL) AS n_missing,
       count(*) FILTER (power_forecast < 0) AS n_negative,
       count(*) FILTER (power_forecast > 1000000) AS n_too_large,
       count(*) FILTER (available_date > prediction_date) AS n_after_target,
       count(*) FILTER (NOT {on_grid("prediction_date")}) AS n_off_grid
FROM forecasts GROUP BY ALL"""

REPEATED_KEY_AUDIT = f"""
WITH {SERIES_CTES},
per_key AS (
    SELECT 'forecast' AS series, asset_id, count(*) AS n, count(DISTINCT coalesce(power_forecast, 'NaN')) AS n_values
    FROM forecasts WHERE available_date IS NOT NULL AND prediction_date IS NOT NULL AND provider_id IS NOT NULL
    GROUP BY asset_id, available_date, prediction_date, provider_id
    UNION ALL
    SELECT 'reading', asset_id, count(*), count(DISTINCT coalesce(power_real, 'NaN'))
    FROM readings WHERE prediction_date IS NOT NULL GROUP BY asset_id, prediction_date)
SELECT series, asset_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_keys,
       count(*) FILTER (n > 1) AS n_repeated_keys, count(*) FILTER (n_values > 1) AS n_conflicting_keys
FROM per_key WHERE asset_id IS NOT NULL GROUP BY ALL"""

MATCH_AUDIT = f"""
WITH {SERIES_CTES},
issued AS (SELECT DISTINCT asset_id, prediction_date, true AS forecast FROM complete WHERE available_date > {TRAINING_START}),
measured AS (SELECT DISTINCT asset_id, prediction_date, true AS seen FROM readings WHERE prediction_date > {TRAINING_START})
SELECT asset_id,
       count(*) FILTER (forecast AND seen) AS n_matched,
       count(*) FILTER (forecast AND seen IS NULL) AS n_forecast_only,
       count(*) FILTER (seen AND forecast IS NULL) AS n_reading_only
FROM farms LEFT JOIN (SELECT * FROM issued FULL JOIN measured USING (asset_id, prediction_date)) USING (asset_id)
GROUP BY asset_id"""
