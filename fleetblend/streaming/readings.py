"""Streaming jobs that consume power readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from fleetblend.clients import Client
from fleetblend.functions.times import (
    as_utc,
    build_day_range_filter,
    utc_day,
    utc_midnight,
)
from fleetblend.functions.values import round_metric
from fleetblend.models import linear
from fleetblend.operators import forecasts
from fleetblend.operators.checks import READY, violation_counts, training_status_column
from fleetblend.operators.forecasts import TARGET_KEY
from fleetblend.operators.readings import (
    is_power_in_range,
    drop_null_key_readings,
    normalize_readings,
    deduplicate_with_weights,
)
from fleetblend.operators.relational import union_all
from fleetblend.operators.training_set import (
    PAIR_COUNT_COLUMNS,
    feature_list,
    pair_counts,
    join_with_readings,
    build_sharded_model_rows,
    read_training_offers,
    with_issue_time,
)
from fleetblend.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    FORECAST_MAP,
    TIMESTAMP,
    struct,
)
from fleetblend.sources.scratch import materialize
from fleetblend.sources.tables import AppendTable
from fleetblend.streaming.base import StreamJob, accumulate, rows_of

_TARGET_SCHEMA = struct(asset_id=BIGINT, prediction_date=TIMESTAMP)
_BY_WEEK_AND_ASSET = ("prediction_date", "asset_id")


class ReadingChecks(StreamJob):
    """Counts invalid readings per asset and UTC day, to warn before training rejects a farm."""

    name = "reading_checks"
    inputs = ("farm_data_power_real",)

    _COUNTS = ("n_readings", "n_missing", "n_negative", "n_too_large")

    def __init__(self, client: Client):
        super().__init__(client)
        schema = struct(
            asset_id=BIGINT, midnight=TIMESTAMP, **dict.fromkeys(self._COUNTS, BIGINT)
        )
        self.counts = self.table(
            "daily_counts", schema, ["asset_id", "midnight"], "midnight"
        )

    def process(self, batch: DataFrame, label: str) -> None:
        by_asset_day = drop_null_key_readings(normalize_readings(batch)).groupBy(
            "asset_id", utc_midnight("prediction_date").alias("midnight")
        )
        batch_counts = by_asset_day.agg(
            expr("count(*) AS n_readings"),
            *violation_counts("power_real", self.settings),
        )
        accumulate(
            self.counts,
            batch_counts,
            lambda partials: _sum_by_key(partials, self.counts.key),
            label,
        )

    def report(self) -> DataFrame:
        """Return the accumulated daily counts, with ``passed`` set for days without violations."""
        passed = expr("n_missing + n_negative + n_too_large = 0 AS passed")
        return self.counts.read().select(
            "asset_id", utc_day("midnight").alias("utc_day"), *self._COUNTS, passed
        )


class ForecastErrors(StreamJob):
    """Tracks each provider's daily error over all forecasts joined to readings on the target key.

    Both sides are stored in append-only tables, with duplicates collapsed into counts. Each batch
    joins its forecasts to all readings, and its readings to the forecasts of earlier batches, so
    either side may arrive arbitrarily late.
    """

    name = "forecast_errors"
    inputs = ("power_forecast_data", "farm_data_power_real")

    def __init__(self, client: Client):
        super().__init__(client)
        self.forecasts, self.readings = (
            AppendTable(
                self.spark,
                f"{self.home}/{name}",
                schema,
                _BY_WEEK_AND_ASSET,
                rebalance=False,
            )
            for name, schema in (
                (
                    "seen_forecasts",
                    struct(
                        _TARGET_SCHEMA,
                        provider_id=BIGINT,
                        power_forecast=DOUBLE,
                        copies=BIGINT,
                    ),
                ),
                (
                    "seen_readings",
                    struct(_TARGET_SCHEMA, power_real=DOUBLE, weight=BIGINT),
                ),
            )
        )
        sums_schema = struct(
            provider_id=BIGINT,
            utc_day=DATE,
            n_pairs=BIGINT,
            absolute=DOUBLE,
            squared=DOUBLE,
        )
        self.sums = self.table(
            "daily_sums", sums_schema, ["provider_id", "utc_day"], "provider_id"
        )

    def process(self, batch: DataFrame, label: str) -> None:
        valid_forecasts = forecasts.drop_incomplete_forecasts(
            forecasts.normalize_forecasts(rows_of(batch, "power_forecast_data"))
        )
        valid_readings = drop_null_key_readings(
            normalize_readings(rows_of(batch, "farm_data_power_real"))
        ).filter(is_power_in_range(self.settings))
        n_partitions = self.tasks_for(batch)
        valid_forecasts, valid_readings = (
            df.repartition(n_partitions, *TARGET_KEY)
            for df in (valid_forecasts, valid_readings)
        )
        forecast_counts = valid_forecasts.groupBy(
            *TARGET_KEY, "provider_id", "power_forecast"
        ).agg(expr("count(*) AS copies"))
        new_forecasts = self.forecasts.append(forecast_counts, label)
        new_readings = self.readings.append(
            deduplicate_with_weights(valid_readings), label
        )

        join_inputs = [
            (new_forecasts, self.readings.read()),
            (new_readings, self.forecasts.read_before_last_commit()),
        ]
        pruned_inputs = (
            (
                new,
                stored.filter(build_day_range_filter(new, "prediction_date")).hint(
                    "merge"
                ),
            )
            for new, stored in join_inputs
        )
        pairs = union_all(
            new.repartition(n_partitions, *TARGET_KEY).join(stored, TARGET_KEY)
            for new, stored in pruned_inputs
        )
        batch_sums = pairs.groupBy(
            "provider_id", utc_day("prediction_date").alias("utc_day")
        ).agg(
            expr("sum(copies * weight) AS n_pairs"),
            expr("sum(copies * weight * abs(power_forecast - power_real)) AS absolute"),
            expr(
                "sum(copies * weight * pow(power_forecast - power_real, 2)) AS squared"
            ),
        )
        accumulate(
            self.sums,
            batch_sums,
            lambda partials: _sum_by_key(partials, self.sums.key),
            label,
        )

    def report(self) -> DataFrame:
        """Return the current MAE and RMSE per provider and UTC day."""
        return self.sums.read().selectExpr(
            "provider_id",
            "utc_day",
            "n_pairs",
            "absolute / n_pairs AS mae",
            "sqrt(squared / n_pairs) AS rmse",
        )


class LinearRefit(StreamJob):
    """Incrementally refits each ready farm's linear blend on all readings so far and upserts it into ``models``.

    Forecasts are snapshotted from the client's source on the job's first run. A farm's state holds
    its validation counts and a least-squares summary. New pairs are merged into that state, so
    earlier readings are never reread, even when the farm gains a provider.
    """

    inputs = ("farm_data_power_real",)

    def __init__(self, client: Client, as_of: datetime):
        self.as_of = as_utc(as_of)
        self.name = f"linear_refit_{self.as_of:%Y%m%dT%H%M%S}"
        super().__init__(client)
        offers_schema = struct(
            _TARGET_SCHEMA, available_date=TIMESTAMP, forecasts=FORECAST_MAP
        )
        counts_schema = struct(
            asset_id=BIGINT,
            **dict.fromkeys(PAIR_COUNT_COLUMNS, BIGINT),
            first_day=DATE,
            last_day=DATE,
        )
        state_schema = struct(counts_schema, linear.SOLUTION_SCHEMA)
        model_columns = (
            "asset_id",
            "n_rows",
            "providers",
            "intercept",
            "coefficients",
            "fit_rmse",
        )
        self.offers = AppendTable(
            self.spark,
            f"{self.home}/offers",
            offers_schema,
            _BY_WEEK_AND_ASSET,
            rebalance=False,
        )
        self.state = self.table("farm_state", state_schema, ["asset_id"], "asset_id")
        models_schema = struct(
            **{name: state_schema[name].dataType for name in model_columns}
        )
        self.models = self.table("models", models_schema, ["asset_id"], "asset_id")

    def relevant(self) -> Column:
        return col("read_at") > self.as_of - self.settings.training_interval

    def process(self, batch: DataFrame, label: str) -> None:
        if not self.state.has(label):
            self.state.upsert(
                self._advanced_state(self._new_pairs(normalize_readings(batch))), label
            )
        updated_farms = self.state.written(label).withColumn(
            "n_days", expr("IF(first_day < last_day, 2, 1)")
        )
        is_usable = (training_status_column(self.settings) == READY) & isnull("message")
        models = updated_farms.filter(is_usable).withColumn(
            "fit_rmse", round_metric("fit_rmse")
        )
        self.models.upsert(models, label, delete=updated_farms.filter(~is_usable))

    def _new_pairs(self, readings: DataFrame) -> DataFrame:
        if self.offers.is_new():
            self.offers.append(
                read_training_offers(
                    self.client.source, self.client.farms(), self.as_of, self.settings
                )
            )
        offers = self.offers.read().filter(
            build_day_range_filter(readings, "prediction_date")
        )
        return materialize(
            join_with_readings(offers, deduplicate_with_weights(readings))
        )

    def _advanced_state(self, pairs: DataFrame) -> DataFrame:
        day = utc_day("prediction_date")
        batch_stats = materialize(
            with_issue_time(pairs)
            .groupBy("asset_id")
            .agg(
                *pair_counts(self.settings),
                F.min(day).alias("first_day"),
                F.max(day).alias("last_day"),
                feature_list(self.settings).alias("providers"),
            )
        )
        stored_state = self.state.lookup(batch_stats)
        counts = (
            union_all([stored_state, batch_stats])
            .groupBy("asset_id")
            .agg(
                *(F.sum(name).alias(name) for name in PAIR_COUNT_COLUMNS),
                expr("min(first_day) AS first_day"),
                expr("max(last_day) AS last_day"),
            )
        )
        # A farm with an invalid pair can never be ready again, so its summary need not be updated.
        valid_farms = batch_stats.filter(
            "n_out_of_range + n_missing + n_infinite = 0"
        ).select("asset_id", "n_rows", "providers")
        model_rows = build_sharded_model_rows(pairs, valid_farms, self.settings)
        summaries = [
            linear.summarize_shards(model_rows),
            stored_state.filter("factor IS NOT NULL"),
        ]
        return counts.join(linear.solve(union_all(summaries)), "asset_id", "left")


def _sum_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    return df.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in key)
    )
