"""Training job: produce one validated, versioned champion model per farm from forecasts and readings."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    create_map,
    explode,
    expr,
    lit,
    md5,
    when,
)

from fleetblend.clients import Client
from fleetblend.functions.times import resolve_run_time
from fleetblend.models.catalog import get_learners
from fleetblend.models.fleet import FitResults, fit_and_test
from fleetblend.models.studies import fleet_wide_blend, with_first_pooled_row
from fleetblend.operators.checks import READY, validate_model_metrics
from fleetblend.operators.farms import Assets, push_down_asset_filter, of_assets
from fleetblend.operators.monitoring import champion_accuracy
from fleetblend.operators.training_set import TrainingSet
from fleetblend.settings import LINEAR, Settings
from fleetblend.sources.schemas import BIGINT, MODEL_CANDIDATES, PARAMS, STRING, struct
from fleetblend.sources.scratch import materialize, materialize_and_count, scratch_scope
from fleetblend.sources.tables import AppendTable

_MODEL_KEY = ["asset_id", "model_type"]


def train(
    client: Client,
    model_type: str | Sequence[str] | None = None,
    assets: Assets = None,
    as_of: datetime | None = None,
    *,
    task: str | None = None,
    retry_rejected: bool = False,
) -> DataFrame:
    """Train one or more model types for the requested farms using a task's settings, and return the outcomes.

    Each farm's data is validated and split by day into training and test sets. A model whose metrics are
    within the quality limits is saved without refitting and promoted to champion, even if the previous
    champion was better. Otherwise the champion is unchanged, and ``status`` or ``message`` gives the reason.
    """
    client = client.for_task(task)
    model_type = model_type or client.settings.default_model_type
    model_types = list(
        client.model_type_ids(
            [model_type] if isinstance(model_type, str) else model_type
        )
    )
    model_keys = client.farms(assets).withColumn(
        "model_type", explode(lit(model_types))
    )
    return train_models(
        client,
        model_keys,
        model_types,
        resolve_run_time(as_of),
        retry_rejected,
        whole_fleet=assets is None,
    )


def retrain_degraded(
    client: Client, model_type: str | None = None, as_of: datetime | None = None
) -> DataFrame:
    """Train only the farms due for retraining. Each outcome's ``reason`` is ``no_champion`` or ``degraded``.

    Training changes which farms are due, so the list is persisted first and reused on restart.
    """
    model_type = model_type or client.settings.default_model_type
    as_of = resolve_run_time(as_of)
    due_table = AppendTable(
        client.spark,
        f"{client.task_home}/due_farms",
        struct(asset_id=BIGINT, reason=STRING),
    )
    training_id = _training_id(client, model_type, as_of)
    if not due_table.has(training_id):
        with scratch_scope(client.spark):
            due_table.replace(_find_farms_to_retrain(client, model_type), training_id)
    due_farms = due_table.written(training_id)
    return (
        train(client, model_type, due_farms, as_of)
        .drop("reason")
        .join(due_farms, "asset_id")
    )


def train_client_wide(client: Client, as_of: datetime | None = None) -> DataFrame:
    """Fit one linear blend across all ready farms and save it as the client-wide champion (null ``asset_id``).

    No holdout set or quality limits are used; the metrics are ``fit_rmse`` and ``n_rows``. Returns the
    stored version, or an empty DataFrame if no farm is ready.
    """
    as_of = resolve_run_time(as_of)
    run_id = _training_id(client, LINEAR, as_of)
    client.models.finish_last_save()
    if client.registry(LINEAR).versions.filter(col("run_id") == run_id).isEmpty():
        with scratch_scope(client.spark):
            training_set = TrainingSet.build(
                client.source, client.farms(), as_of, client.settings
            )
            if n_rows := training_set.ready_farms().agg(F.sum("n_rows")).first()[0]:
                run = {
                    "run_id": run_id,
                    "model_type": LINEAR,
                    "trained_at": as_of,
                    "asset_id": None,
                }
                run |= {
                    "mae": None,
                    "rmse": None,
                    "params": [],
                    "importances": [],
                    "trees": [],
                }
                columns = {
                    name: lit(value).cast(MODEL_CANDIDATES[name].dataType)
                    for name, value in run.items()
                }
                columns["metrics"] = expr(
                    f"map('fit_rmse', fit_rmse, 'n_rows', {n_rows:d}D)"
                )
                blend = materialize(
                    with_first_pooled_row(fleet_wide_blend(training_set), training_set)
                )
                client.models.save_fitted(
                    blend.filter("coefficients IS NOT NULL").withColumns(
                        columns | _owner_columns(client)
                    )
                )
    return client.registry(LINEAR).versions.filter(col("run_id") == run_id)


def train_pooled(
    client: Client, pooled_set: TrainingSet, model_types: Sequence[str], as_of: datetime
) -> DataFrame:
    """Fit each model type on a ``pooled`` set's training split and save it as champion with a null ``asset_id``.

    Metrics come from the test split, and no quality limits apply. Returns the stored versions, or no rows if no
    farm is ready. Model types already saved for the same time and settings are skipped.
    """
    get_learners(model_types, client.settings)
    as_of = resolve_run_time(as_of)
    run_ids = {
        model_type: f"pooled-{_training_id(client, model_type, as_of)}"
        for model_type in model_types
    }
    run_filter = col("run_id").isin(*run_ids.values())
    client.models.finish_last_save()
    saved = {
        name
        for (name,) in client.registry(*model_types)
        .versions.filter(run_filter)
        .select("model_type")
        .collect()
    }
    for model_type in (
        [] if pooled_set.ready_farms().isEmpty() else sorted(run_ids.keys() - saved)
    ):
        run = {
            "run_id": lit(run_ids[model_type]),
            "model_type": lit(model_type),
            "trained_at": lit(as_of),
        }
        with scratch_scope(client.spark):
            errors, *fitted_dfs = fit_and_test(pooled_set, [model_type])
            evaluated = materialize(
                pooled_set.farms.select("asset_id", "providers", "input_example")
                .join(errors.filter("message IS NULL").drop("label"), "asset_id")
                .withColumns(run | _owner_columns(client))
                .withColumn("params", _params([model_type], client.settings))
            )
            null_id = lit(None).cast(BIGINT)
            enriched_dfs = (
                df and df.join(evaluated, "asset_id").withColumn("asset_id", null_id)
                for df in fitted_dfs
            )
            client.models.save_fitted(*enriched_dfs)
    return client.registry(*model_types).versions.filter(run_filter)


def train_models(
    client: Client,
    model_keys: DataFrame,
    model_types: Sequence[str],
    as_of: datetime,
    retry_rejected: bool = False,
    whole_fleet: bool = False,
) -> DataFrame:
    """Train models for the distinct ``(asset_id, model_type)`` rows in ``model_keys``, reading the history once.

    The run id is derived from the model key, the run time and every setting that affects the outcome. A recorded
    run is retried only if its model raised an error or, with ``retry_rejected``, if it was not accepted
    (useful after a data fix). The model store deduplicates runs, so restarts are idempotent.
    """
    # Fail fast on invalid parameters, before reading the history.
    get_learners(model_types, client.settings)
    params = _params(model_types, client.settings).alias("params")
    is_first_run = client.training_outcomes.is_new()
    runs = model_keys.select(*_MODEL_KEY, params, _run_id(client, model_types, as_of))
    completed_filter = (
        "accepted" if retry_rejected else f"status != '{READY}' OR metrics IS NOT NULL"
    )
    completed = _read_outcomes_at(client, as_of).filter(completed_filter)
    with scratch_scope(client.spark):
        pending, n_pending = materialize_and_count(
            runs.join(completed, "run_id", "left_anti")
        )
        if n_pending:
            source = (
                client.source
                if whole_fleet and completed.isEmpty()
                else push_down_asset_filter(client.source, pending)
            )
            training_set = TrainingSet.build(source, pending, as_of, client.settings)
            _train_and_save(
                client,
                training_set,
                pending.withColumn("trained_at", lit(as_of)),
                model_types,
                as_of,
            )
        if not is_first_run:
            _restore_champions(
                client,
                completed.filter("accepted").join(runs, "run_id", "left_semi"),
                model_types,
                as_of,
            )
    outcomes = _read_outcomes_at(client, as_of)
    return outcomes if is_first_run else outcomes.join(runs, "run_id", "left_semi")


def _find_farms_to_retrain(client: Client, model_type: str) -> DataFrame:
    farms = client.farms()
    registry = client.registry(model_type)
    degraded = champion_accuracy(
        client.source, farms, registry, [model_type], client.settings
    ).filter("degraded")
    no_champion = farms.join(registry.resolve(), "asset_id", "left_anti").withColumn(
        "reason", lit("no_champion")
    )
    return no_champion.unionByName(
        degraded.selectExpr("asset_id", "'degraded' AS reason")
    )


def _read_outcomes_at(client: Client, as_of: datetime) -> DataFrame:
    return client.training_outcomes.read().filter(col("trained_at") == as_of)


def _training_id(client: Client, model_type: str, as_of: datetime) -> str:
    key_parts = (
        client.name,
        client.task,
        model_type,
        as_of.isoformat(),
        client.settings.training_terms(model_type),
    )
    return hashlib.sha256(repr(key_parts).encode()).hexdigest()[:32]


def _run_id(client: Client, model_types: Sequence[str], as_of: datetime) -> Column:
    pairs = (
        lit(text)
        for name in model_types
        for text in (name, _training_id(client, name, as_of))
    )
    training_id = create_map(*pairs).cast("map<string, string>")[col("model_type")]
    return md5(concat_ws(" ", training_id, "asset_id")).alias("run_id")


def _params(model_types: Sequence[str], settings: Settings) -> Column:
    """Return the parameter overrides for the row's model type, in the model store's format."""
    params = array().cast(PARAMS)
    for model_type in model_types:
        overrides = sorted(settings.model_params.get(model_type, {}).items())
        if overrides:
            entries = array(
                *(F.struct(lit(name), lit(str(value))) for name, value in overrides)
            )
            params = when(
                col("model_type") == model_type, entries.cast(PARAMS)
            ).otherwise(params)
    return params


def _owner_columns(client: Client) -> dict[str, Column]:
    """Return the metadata columns stored with every model of the client's task."""
    feature_names = lit(list(client.settings.features) or None).cast("array<string>")
    return {"client_name": lit(client.name), "feature_names": feature_names}


def _train_and_save(
    client: Client,
    training_set: TrainingSet,
    runs: DataFrame,
    model_types: Sequence[str],
    as_of: datetime,
) -> None:
    if len(model_types) == 1:
        fits = fit_and_test(training_set, model_types)
    else:
        farms_by_type = {
            model_type: runs.filter(col("model_type") == model_type)
            for model_type in model_types
        }
        fits = FitResults.union(
            fit_and_test(training_set.only(farms), [name])
            for name, farms in farms_by_type.items()
        )
    profiles = training_set.farms.select(
        "asset_id", "status", "n_rows", "providers", "input_example"
    )
    evaluated = runs.join(profiles, "asset_id").join(
        fits.errors.withColumnRenamed("label", "model_type"), _MODEL_KEY, "left"
    )
    outcome_columns = {
        "accepted": expr("passed AND metrics IS NOT NULL"),
        "message": expr(
            "IF(metrics IS NULL, message, concat(failed_metric, ' ', reason))"
        ),
        **{
            name: expr(f"IF(metrics IS NULL, NULL, {name})")
            for name in ("failed_metric", "reason")
        },
    }
    outcomes = materialize(
        validate_model_metrics(evaluated, client.settings.quality_limits).withColumns(
            outcome_columns
        )
    )
    accepted = outcomes.filter("accepted").withColumns(_owner_columns(client))

    def join_accepted(fitted_df: DataFrame) -> DataFrame:
        return fitted_df.withColumnRenamed("label", "model_type").join(
            accepted, _MODEL_KEY
        )

    client.models.save_fitted(
        join_accepted(fits.models), fits.parts and join_accepted(fits.parts)
    )
    versions = client.registry(*model_types).versions.filter(col("trained_at") == as_of)
    client.training_outcomes.upsert(
        outcomes.join(versions.select("run_id", "model_version"), "run_id", "left")
    )


def _restore_champions(
    client: Client, reruns: DataFrame, model_types: Sequence[str], as_of: datetime
) -> None:
    """Restore the champion alias to models in ``reruns`` that were superseded by a run with the same ``as_of``."""
    if not reruns.isEmpty():
        champions = of_assets(
            client.registry(*model_types).resolve().filter(col("trained_at") == as_of),
            reruns,
        )
        other_champions = champions.join(reruns, "run_id", "left_anti").select(
            *_MODEL_KEY, "client_name"
        )
        superseded = materialize(
            reruns.select(*_MODEL_KEY, "model_version").join(
                other_champions, _MODEL_KEY
            )
        )
        if not superseded.isEmpty():
            client.models.move_alias(superseded)
