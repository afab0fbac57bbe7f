"""DuckDB common table expressions shared by the ``*_sql`` modules. They assume the default scenario."""

RUN_START = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"
TRAINING_START = "TIMESTAMPTZ '2023-07-01 00:00:00+00'"
MODEL_TYPES = "['positive_linear', 'xgboost', 'random_forest']"


def same_model_key(left: str, right: str) -> str:
    """Return a SQL condition that joins two table aliases on the model key."""
    return (
        f"{left}.client_name = {right}.client_name AND {left}.model_type = {right}.model_type"
        f" AND {left}.asset_id IS NOT DISTINCT FROM {right}.asset_id"
    )


def utc_day_sql(timestamp_col: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    return f"CAST({timestamp_col} AT TIME ZONE 'UTC' AS DATE)"


def on_grid(timestamp_col: str) -> str:
    """Return a SQL condition that checks whether a timestamp's minute is aligned to the 15-minute grid."""
    return f"minute({timestamp_col} AT TIME ZONE 'UTC') IN (0, 15, 30, 45)"


def number(expr: str) -> str:
    """Return SQL that converts NaN to null. DuckDB would optimize ``isnan`` away, as Parquet statistics omit NaN."""
    return f"CASE WHEN CAST({expr} AS VARCHAR) NOT LIKE '%nan' THEN {expr} END"


def round_half_even_sql(expr: str, decimals: int) -> str:
    """Return a SQL expression that rounds a double half to even using decimal arithmetic."""
    decimal_expr = f"TRY_CAST({expr} AS DECIMAL(30, {decimals + 6}))"
    return f"coalesce(CAST(round_even({decimal_expr}, {decimals}) AS DOUBLE), {expr})"


FARMS_CTE = """
farms AS (
    SELECT asset.id AS asset_id, asset_type.name AS type_name
    FROM asset JOIN asset_type ON asset.asset_type_id = asset_type.id
    WHERE asset_type.name IN ('Wind farm', 'Solar farm'))"""

SERIES_CTES = f"""{FARMS_CTE},
forecasts AS (
    SELECT * EXCLUDE (forecast_value), {number("forecast_value")} AS power_forecast FROM power_forecast_data),
complete AS (
    SELECT * FROM forecasts
    WHERE asset_id IS NOT NULL AND available_date IS NOT NULL AND prediction_date IS NOT NULL
      AND provider_id IS NOT NULL AND power_forecast IS NOT NULL),
cells AS (
    SELECT asset_id, available_date, prediction_date, provider_id, avg(power_forecast) AS cell
    FROM complete GROUP BY ALL),
offers AS (
    SELECT asset_id, available_date, prediction_date,
           list(provider_id ORDER BY provider_id) AS present, list(cell ORDER BY provider_id) AS cells
    FROM cells GROUP BY ALL),
readings AS (
    SELECT farm_id AS asset_id, read_at AS prediction_date, {number("power_real")} AS power_real
    FROM farm_data_power_real),
actuals AS (
    SELECT asset_id, prediction_date, avg(power_real) AS actual
    FROM readings WHERE power_real BETWEEN 0 AND 1000000 GROUP BY ALL)"""

ALIAS_CTES = f"""
moves AS (
    SELECT * FROM model_aliases
    QUALIFY row_number() OVER (PARTITION BY client_name, model_type, asset_id, alias_name ORDER BY seq DESC) = 1),
named_runs AS (
    SELECT * FROM model_versions
    QUALIFY row_number() OVER (
        PARTITION BY client_name, model_type, asset_id, model_version ORDER BY trained_at DESC, run_id DESC) = 1),
aliased AS (
    SELECT v.*, m.alias_name
    FROM named_runs v JOIN moves m ON {same_model_key("v", "m")} AND v.model_version = m.model_version),
champions AS (SELECT * EXCLUDE (alias_name) FROM aliased WHERE alias_name = 'champion'),
own_champions AS (SELECT * FROM champions WHERE client_name = 'tenant_a' AND model_type IN {MODEL_TYPES})"""

TYPE_IDS_CTE = """
type_ids AS (SELECT name AS model_type, min(id) AS model_type_id FROM ml_model_type GROUP BY name)"""

# These expressions require an offer's ``present`` and ``cells`` lists and a model's ``providers`` list.
PROVIDER_VALUES = "[cells[list_position(present, provider)] FOR provider IN providers]"
FEATURES = (
    f"[coalesce(own, list_avg({PROVIDER_VALUES}), 0) FOR own IN {PROVIDER_VALUES}]"
)

# Build the scoring inputs from ``visible``, which holds the forecasts available to each ``run_start``.
CURRENT_OFFERS_CTES = """
newest AS (
    SELECT * FROM visible
    QUALIFY available_date = max(available_date) OVER (PARTITION BY run_start, asset_id, prediction_date, provider_id)),
newest_cells AS (
    SELECT run_start, asset_id, prediction_date, available_date AS issued_at, provider_id, avg(power_forecast) AS cell
    FROM newest WHERE provider_id IS NOT NULL AND power_forecast IS NOT NULL GROUP BY ALL),
current_offers AS (
    SELECT run_start, asset_id, prediction_date, issued_at,
           list(provider_id ORDER BY provider_id) AS present, list(cell ORDER BY provider_id) AS cells
    FROM newest_cells GROUP BY run_start, asset_id, prediction_date, issued_at
    QUALIFY issued_at = max(issued_at) OVER (PARTITION BY run_start, asset_id, prediction_date))"""

IN_HORIZON = f"prediction_date BETWEEN run_start AND run_start + INTERVAL 360 HOURS AND {on_grid('prediction_date')}"

HORIZON_CTES = f"""{SERIES_CTES},
visible AS (SELECT *, {RUN_START} AS run_start FROM forecasts SEMI JOIN farms USING (asset_id) WHERE {IN_HORIZON}),
{CURRENT_OFFERS_CTES}"""

# Score ``inputs`` (rows with ``run_id`` and ``features``) to produce ``scored``, which adds ``forecast_value``.
SCORING_CTES = """
cases AS (SELECT DISTINCT run_id, features FROM inputs),
nodes AS (
    SELECT run_id, tree, generate_subscripts(tree_nodes, 1) - 1 AS node, unnest(tree_nodes, recursive := true)
    FROM (SELECT run_id, generate_subscripts(trees, 1) AS tree, unnest(trees) AS tree_nodes FROM model_versions)),
paths AS (
    SELECT run_id, features, tree, node FROM cases JOIN nodes USING (run_id) WHERE node = 0
    UNION ALL
    SELECT run_id, features, tree, CASE WHEN features[feature + 1] <= threshold THEN left_child ELSE right_child END
    FROM paths JOIN nodes USING (run_id, tree, node) WHERE feature <> -1),
leaves AS (
    SELECT run_id, features, sum(leaf_value) AS total, avg(leaf_value) AS mean
    FROM paths JOIN nodes USING (run_id, tree, node) WHERE feature = -1 GROUP BY ALL),
scored AS (
    SELECT inputs.*,
           CASE v.model_type
               WHEN 'random_forest' THEN leaves.mean
               WHEN 'xgboost' THEN v.intercept + leaves.total
               ELSE v.intercept + list_sum([term[1] * term[2] FOR term IN list_zip(v.coefficients, features)])
           END AS forecast_value
    FROM inputs JOIN model_versions v USING (run_id) LEFT JOIN leaves USING (run_id, features))"""

REQUEST_CTES = f"""{TYPE_IDS_CTE},
judged AS (
    SELECT r.*, model_type_id,
           CASE WHEN job_kind NOT IN ('train', 'predict') THEN 'bad_job'
                WHEN model_type NOT IN {MODEL_TYPES} OR model_type_id IS NULL THEN 'bad_model'
                WHEN asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM farms) THEN 'not_a_farm'
                ELSE 'accepted' END AS status
    FROM (SELECT * REPLACE (coalesce(nullif(model_type, ''), 'positive_linear') AS model_type) FROM run_requests) r
    LEFT JOIN type_ids USING (model_type)),
requests AS (
    SELECT request_id,
           unnest(CASE WHEN status = 'accepted' AND asset_id IS NULL
                       THEN (SELECT list(asset_id) FROM farms) ELSE [asset_id] END) AS asset_id,
           job_kind, model_type, status,
           CASE WHEN status = 'accepted' THEN model_type_id END AS model_type_id,
           CASE WHEN status = 'accepted' AND job_kind = 'predict'
                THEN coalesce(start_date, date_trunc('second', requested_at)) END AS start_date
    FROM judged)"""

LEAD_DAYS = "CAST(floor((epoch_us(prediction_date) - epoch_us(available_date)) / 86400e6) AS INTEGER)"
EXACT_ERRORS = (
    "avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse"
)
ROUNDED_ERRORS = f"{round_half_even_sql('avg(abs(miss))', 2)} AS mae, {round_half_even_sql('sqrt(avg(miss * miss))', 2)} AS rmse"
