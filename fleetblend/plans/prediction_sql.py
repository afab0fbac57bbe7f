"""DuckDB SQL equivalents of the queries in ``prediction``."""

from fleetblend.plans.intake_sql import INGEST_FORECAST_DELIVERIES
from fleetblend.plans.model_store_sql import SELECT_BEST_MODEL
from fleetblend.plans.shared_sql import (
    ALIAS_CTES,
    CURRENT_OFFERS_CTES,
    FEATURES,
    HORIZON_CTES,
    IN_HORIZON,
    REQUEST_CTES,
    SCORING_CTES,
    SERIES_CTES,
    RUN_START,
    TYPE_IDS_CTE,
)

# Score ``current_offers`` with all of the client's champion models.
PREDICTED_CTES = f"""{ALIAS_CTES},
inputs AS (
    SELECT asset_id, run_start, prediction_date, model_type, model_version, run_id, {FEATURES} AS features
    FROM current_offers JOIN own_champions USING (asset_id)),
{SCORING_CTES},
predicted AS (SELECT * FROM scored JOIN type_ids USING (model_type))"""

PREDICTION_COLUMNS = """asset_id, model_type_id, run_start AS available_date, prediction_date, forecast_value,
       CAST(NULL AS DOUBLE) AS lower_limit, CAST(NULL AS DOUBLE) AS upper_limit"""

PREDICT_ALL_MODEL_TYPES = f"""
WITH RECURSIVE {HORIZON_CTES}, {TYPE_IDS_CTE}, {PREDICTED_CTES}
SELECT {PREDICTION_COLUMNS} FROM predicted"""

PREDICT_FLEET_LINEAR = f"{PREDICT_ALL_MODEL_TYPES} WHERE model_type = 'positive_linear'"
PREDICT_FLEET_FOREST = f"{PREDICT_ALL_MODEL_TYPES} WHERE model_type = 'random_forest'"
PREDICT_FLEET_BOOSTED = f"{PREDICT_ALL_MODEL_TYPES} WHERE model_type = 'xgboost'"

INGEST_THEN_PREDICT = f"""
WITH RECURSIVE {SERIES_CTES}, {TYPE_IDS_CTE},
loads AS (
    SELECT asset_id, available_date, prediction_date, provider_id, forecast_value AS power_forecast,
           {RUN_START} + to_hours(IF(available_date <= {RUN_START} + INTERVAL 28 HOURS, 28, 32)) AS loaded_at
    FROM ({INGEST_FORECAST_DELIVERIES}) WHERE bad_field IS NULL),
runs AS (SELECT DISTINCT asset_id, loaded_at AS run_start FROM loads SEMI JOIN farms USING (asset_id)),
visible AS (
    SELECT * FROM (FROM forecasts UNION ALL BY NAME FROM loads) JOIN runs USING (asset_id)
    WHERE coalesce(loaded_at <= run_start, true) AND {IN_HORIZON}),
{CURRENT_OFFERS_CTES}, {PREDICTED_CTES}
SELECT {PREDICTION_COLUMNS}, issued_at
FROM predicted JOIN current_offers USING (asset_id, run_start, prediction_date) WHERE model_type = 'positive_linear'
"""

PREDICT_REQUESTED_RUNS = f"""
WITH RECURSIVE {SERIES_CTES}, {REQUEST_CTES},
runs AS (SELECT asset_id, model_type, start_date AS run_start FROM requests WHERE start_date IS NOT NULL),
visible AS (
    SELECT * FROM forecasts JOIN (SELECT DISTINCT asset_id, run_start FROM runs) USING (asset_id) WHERE {IN_HORIZON}),
{CURRENT_OFFERS_CTES}, {PREDICTED_CTES}
SELECT {PREDICTION_COLUMNS} FROM predicted SEMI JOIN runs USING (asset_id, model_type, run_start)"""

PREDICT_ON_SCHEDULE = f"""
WITH RECURSIVE {SERIES_CTES}, {TYPE_IDS_CTE},
runs AS (SELECT asset_id, {RUN_START} + to_hours(unnest([0, 4, 8, 12, 16, 20])) AS run_start FROM farms),
visible AS (SELECT * FROM forecasts JOIN runs USING (asset_id) WHERE {IN_HORIZON} AND available_date <= run_start),
{CURRENT_OFFERS_CTES}, {PREDICTED_CTES}
SELECT {PREDICTION_COLUMNS} FROM predicted WHERE model_type = 'positive_linear'"""

PREDICT_WITH_BEST_MODEL = f"""
WITH RECURSIVE {HORIZON_CTES}, {TYPE_IDS_CTE}, {PREDICTED_CTES},
best AS (SELECT * FROM ({SELECT_BEST_MODEL}) WHERE client_name = 'tenant_a')
SELECT {PREDICTION_COLUMNS}, model_version FROM predicted SEMI JOIN best USING (asset_id, model_type)"""

FLEET_FORECAST_TOTALS = f"""
WITH RECURSIVE {HORIZON_CTES}, {TYPE_IDS_CTE}, {PREDICTED_CTES},
portfolios AS (SELECT *, count(*) OVER (PARTITION BY type_name) AS n_all FROM farms)
SELECT type_name, prediction_date, sum(forecast_value) AS total_forecast, count(*) AS n_farms,
       max(n_all) - count(*) AS n_absent
FROM predicted JOIN portfolios USING (asset_id) WHERE model_type = 'positive_linear' GROUP BY ALL"""
