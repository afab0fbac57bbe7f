"""DuckDB SQL equivalents of the queries in ``model_store``."""

from fleetblend.plans.shared_sql import (
    ALIAS_CTES,
    round_half_even_sql,
    number,
    same_model_key,
)

MODEL_KEY_SQL = "client_name, model_type, asset_id"
RUN_NAME = (
    "model_type || '_client_' || client_name || coalesce('_asset_' || asset_id, '')"
)

LOAD_CHAMPIONS = f"""
WITH {ALIAS_CTES}
SELECT {MODEL_KEY_SQL}, model_version, run_id, trained_at, providers, {number("mae")} AS mae, {number("rmse")} AS rmse
FROM champions"""

MODEL_RUNS = f"""
WITH {ALIAS_CTES}
SELECT run_id, {RUN_NAME} AS run_name, {MODEL_KEY_SQL}, model_version, trained_at,
       {number("mae")} AS mae, {number("rmse")} AS rmse, providers,
       [param['param_name'] || '=' || param['param_value'] FOR param IN params] AS params,
       list_sort(ARRAY(SELECT alias_name FROM aliased WHERE aliased.run_id = v.run_id)) AS aliases
FROM model_versions v"""

SELECT_BEST_MODEL = f"""
WITH {ALIAS_CTES}
SELECT client_name, asset_id, model_type, model_version, rmse,
       count(*) OVER (PARTITION BY client_name, asset_id) AS n_compared
FROM champions WHERE asset_id IS NOT NULL AND NOT isnan(rmse)
QUALIFY row_number() OVER (PARTITION BY client_name, asset_id ORDER BY rmse, model_type) = 1"""

VERSION_REGRESSIONS = f"""
WITH {ALIAS_CTES},
rated AS (SELECT {MODEL_KEY_SQL}, model_version, run_id, {number("rmse")} AS rmse FROM model_versions)
SELECT {MODEL_KEY_SQL}, model_version, run_id, previous_version, rmse, previous_rmse, rmse > previous_rmse AS is_worse,
       run_id IN (SELECT run_id FROM champions) AS is_champion
FROM rated v
JOIN LATERAL (
    SELECT p.model_version AS previous_version, {number("p.rmse")} AS previous_rmse
    FROM named_runs p WHERE {same_model_key("p", "v")} AND p.model_version < v.model_version
    ORDER BY p.model_version DESC LIMIT 1) ON true"""

PROVIDER_WEIGHTS = f"""
WITH slots AS (
    SELECT run_id, unnest(providers) AS provider_id, {MODEL_KEY_SQL}, model_version, generate_subscripts(providers, 1) AS slot,
           abs(unnest(CASE model_type WHEN 'positive_linear' THEN coefficients ELSE importances END)) AS weight
    FROM model_versions),
shares AS (
    SELECT *, coalesce({round_half_even_sql("100 * weight / nullif(total, 0)", 1)}, 0) AS weight_pct
    FROM (SELECT *, sum(weight) OVER (PARTITION BY run_id) AS total FROM slots))
SELECT * EXCLUDE (slot, weight, total),
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY weight_pct DESC, slot) AS INTEGER) AS weight_rank
FROM shares"""

LINEAR_PROVIDER_WEIGHTS = f"{PROVIDER_WEIGHTS} WHERE model_type = 'positive_linear'"
TREE_PROVIDER_WEIGHTS = (
    f"{PROVIDER_WEIGHTS} WHERE model_type IN ('random_forest', 'xgboost')"
)

QUALITY_GATE = f"""
WITH judged AS (
    SELECT *, CASE WHEN {number("mae")} IS NULL THEN ['mae', 'missing']
                   WHEN mae > 10000 THEN ['mae', 'above_max']
                   WHEN {number("rmse")} IS NULL THEN ['rmse', 'missing']
                   WHEN rmse > 15000 THEN ['rmse', 'above_max'] END AS failure
    FROM model_candidates)
SELECT run_id, {MODEL_KEY_SQL}, failure IS NULL AS passed, failure[1] AS failed_metric, failure[2] AS reason FROM judged"""

REGISTER_CANDIDATES = f"""
SELECT run_id, {MODEL_KEY_SQL}, {RUN_NAME} AS run_name,
       CAST(coalesce((SELECT max(model_version) FROM model_versions v WHERE {same_model_key("v", "c")}), 0)
            + row_number() OVER (PARTITION BY {MODEL_KEY_SQL} ORDER BY trained_at, run_id) AS INTEGER) AS model_version,
       mae, rmse
FROM model_candidates c
WHERE {number("mae")} <= 10000 AND {number("rmse")} <= 15000 AND run_id NOT IN (SELECT run_id FROM model_versions)"""

PROMOTE_CHAMPIONS = f"""
WITH {ALIAS_CTES},
added AS ({REGISTER_CANDIDATES}),
changes AS (
    SELECT *, (SELECT model_version FROM champions c WHERE {same_model_key("c", "k")}) AS old_version,
           (SELECT max(model_version) FROM added a WHERE {same_model_key("a", "k")}) AS highest
    FROM (SELECT DISTINCT {MODEL_KEY_SQL} FROM model_candidates) k)
SELECT {MODEL_KEY_SQL}, old_version, coalesce(highest, old_version) AS new_version, highest IS NOT NULL AS promoted
FROM changes"""

RESUME_MODEL_SAVES = f"""
WITH {ALIAS_CTES},
highest AS (
    SELECT {MODEL_KEY_SQL}, model_version, run_id FROM named_runs
    QUALIFY model_version = max(model_version) OVER (PARTITION BY {MODEL_KEY_SQL}))
SELECT *, (SELECT model_version FROM champions c WHERE {same_model_key("c", "h")}) AS old_version
FROM highest h
WHERE NOT EXISTS (
    SELECT 1 FROM model_aliases m
    WHERE {same_model_key("m", "h")} AND m.alias_name = 'champion' AND m.model_version >= h.model_version)"""
