"""Build and validate the training data for all farms at once.

A *pair* is an offer joined to a reading at its exact target time. Duplicate readings collapse into
one pair with a ``weight``, which acts as a frequency weight in all statistics and model fits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    when,
)

from fleetblend.functions.features import (
    has_finite_inputs,
    model_inputs,
    provider_union,
)
from fleetblend.functions.times import utc_day
from fleetblend.operators.checks import READY, training_status_column
from fleetblend.operators.farms import of_assets
from fleetblend.operators.forecasts import (
    SERIES_ORDER,
    TARGET_KEY,
    build_offers,
    drop_incomplete_forecasts,
    read_forecast_history,
    list_providers,
)
from fleetblend.operators.lots import (
    LOT_KEY,
    LOT_BUCKET_COLUMNS,
    LotPartitioning,
    lots_of,
)
from fleetblend.operators.readings import (
    is_power_in_range,
    read_reading_history,
    deduplicate_with_weights,
)
from fleetblend.operators.relational import shard_count, assign_shard
from fleetblend.operators.split import mark_test_days
from fleetblend.settings import Settings
from fleetblend.sources.readers import Source
from fleetblend.sources.scratch import materialize

# These columns uniquely identify a pair within a farm.
PAIR_IDENTITY_COLUMNS = ["available_date", "prediction_date", "power_real"]
PAIR_COUNT_COLUMNS = ["n_rows", "n_out_of_range", "n_missing", "n_infinite"]

_FIT_STATS_COLUMNS = ["n_fit", "n_fit_pairs", "fit_mean", "fit_lowest", "fit_highest"]
_ROW_PROFILE_COLUMNS = [
    "asset_id",
    "providers",
    "test_days",
    "n_rows",
    "n_pairs",
    *_FIT_STATS_COLUMNS,
]


def read_training_offers(
    source: Source, farms: DataFrame, as_of: datetime, settings: Settings
) -> DataFrame:
    """Load the farms' offers for the training interval."""
    history = read_forecast_history(source, as_of, settings)
    return build_offers(history, list_providers(history), farms)


def join_with_readings(
    offers: DataFrame, readings: DataFrame, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Join offers to deduplicated, weighted readings on asset and target time, regardless of issue time."""
    return offers.join(readings, [*TARGET_KEY, *partition_columns])


def with_issue_time(offers: DataFrame) -> DataFrame:
    """Copy ``available_date`` to ``issued_at``, the column name used for the issue time during scoring."""
    return offers.withColumn("issued_at", col("available_date"))


def build_training_pairs(
    source: Source, farms: DataFrame, as_of: datetime, settings: Settings
) -> DataFrame:
    """Build the farms' pairs for the training interval. Readings are not validated at this stage."""
    readings = of_assets(
        deduplicate_with_weights(read_reading_history(source, as_of, settings)), farms
    )
    return join_with_readings(
        read_training_offers(source, farms, as_of, settings), readings
    )


def materialize_training_pairs(
    source: Source, farms: DataFrame, as_of: datetime, settings: Settings
) -> tuple[DataFrame, LotPartitioning]:
    """Materialize the same pairs as ``build_training_pairs``, bucketed by ``lot``, shuffling the history only once."""
    history = read_forecast_history(source, as_of, settings)
    readings = read_reading_history(source, as_of, settings)
    with lots_of(history, farms, settings.task_rows) as lots:
        offers = build_offers(
            lots.gather(drop_incomplete_forecasts(history), SERIES_ORDER),
            list_providers(history),
            within=LOT_BUCKET_COLUMNS,
        )
        readings = lots.of_assets(
            deduplicate_with_weights(
                lots.gather(readings, TARGET_KEY), LOT_BUCKET_COLUMNS
            )
        )
        return (
            lots.store(
                join_with_readings(offers, readings.hint("merge"), LOT_BUCKET_COLUMNS)
            ),
            lots,
        )


def pair_counts(settings: Settings) -> list[Column]:
    """Return the aggregate expressions for ``PAIR_COUNT_COLUMNS``. The counts are additive across sets of pairs."""
    conditions = [
        lit(True),
        ~is_power_in_range(settings),
        isnull("power_real"),
        ~has_finite_inputs(settings.features),
    ]
    weight = col("weight")
    return [
        F.sum(when(condition, weight).otherwise(0)).alias(name)
        for name, condition in zip(PAIR_COUNT_COLUMNS, conditions)
    ]


def build_signatures(pairs: DataFrame, settings: Settings) -> DataFrame:
    """Return each farm's sorted ``providers`` with a value in any pair, and its ``first_offer`` as an input example."""
    order_by = ", ".join(
        name
        for name in ("farm_id", "available_date", "prediction_date")
        if name in pairs.columns
    )
    signatures = pairs.groupBy("asset_id").agg(
        feature_list(settings).alias("providers"),
        expr(
            f"min_by(struct(available_date, prediction_date, forecasts), struct({order_by})) AS first_offer"
        ),
    )
    first_offers = with_issue_time(signatures.select("*", "first_offer.*"))
    return first_offers.select(
        *signatures.columns, model_inputs(settings.features).alias("input_example")
    )


def feature_list(settings: Settings) -> Column:
    """Aggregate pairs into a sorted provider list, or return the feature indices if custom features are configured."""
    if settings.features:
        return lit(list(range(len(settings.features)))).cast("array<bigint>")
    return provider_union("map_keys(forecasts)")


def build_day_profiles(pairs: DataFrame, settings: Settings) -> DataFrame:
    """Build one row per farm and UTC target day, with counts and the train/test assignment.

    The grouping has high cardinality, so it uses only scalar aggregates, which Spark computes without a sort.
    """
    daily_stats = (
        with_issue_time(pairs)
        .groupBy("asset_id", utc_day("prediction_date").alias("utc_day"))
        .agg(
            *pair_counts(settings),
            expr("count(*) AS n_pairs"),
            expr("sum(weight * power_real) AS total_power"),
            expr("min(power_real) AS lowest"),
            expr("max(power_real) AS highest"),
            expr("min(available_date) AS first_issue"),
        )
    )
    return mark_test_days(daily_stats, settings.test_share, settings.seed)


def build_farm_profiles(
    farms: DataFrame, day_profiles: DataFrame, settings: Settings
) -> DataFrame:
    """Build one row per farm with counts, ``status`` and test days, including farms with no data."""
    totals = day_profiles.groupBy("asset_id").agg(
        *(expr(f"sum({name}) AS {name}") for name in (*PAIR_COUNT_COLUMNS, "n_pairs")),
        expr("count(*) AS n_days"),
        expr("min(lowest) AS lowest"),
        expr("max(highest) AS highest"),
        expr("min(IF(is_test, NULL, lowest)) AS fit_lowest"),
        expr("max(IF(is_test, NULL, highest)) AS fit_highest"),
        expr("sum(IF(is_test, 0, n_pairs)) AS n_fit_pairs"),
        expr("sum(IF(is_test, n_rows, 0)) AS n_test"),
        expr(
            "sum(IF(is_test, 0, total_power)) / sum(IF(is_test, 0, n_rows)) AS fit_mean"
        ),
        expr("collect_list(IF(is_test, utc_day, NULL)) AS test_days"),
    )
    return (
        farms.join(totals, "asset_id", "left")
        .fillna(0, [*PAIR_COUNT_COLUMNS, "n_days", "n_test"])
        .withColumns(
            {
                "n_fit": expr("n_rows - n_test"),
                "status": training_status_column(settings),
            }
        )
    )


def build_model_rows(
    pairs: DataFrame, profiles: DataFrame, settings: Settings
) -> DataFrame:
    """Join pairs to their farm profiles, including ``n_rows`` and ``providers``, and add ``features``.

    ``shard`` splits a large farm into groups of roughly ``task_rows`` rows; most farms have a single shard.
    """
    shard = assign_shard(
        PAIR_IDENTITY_COLUMNS, shard_count("n_rows", settings.task_rows)
    )
    joined = with_issue_time(pairs.join(profiles, "asset_id"))
    return joined.withColumns(
        {"features": model_inputs(settings.features), "shard": shard}
    )


def build_sharded_model_rows(
    pairs: DataFrame, profiles: DataFrame, settings: Settings
) -> DataFrame:
    """Build the same rows as ``build_model_rows``, joining by shard so the join and the fit share one shuffle.

    Only the shard counts of multi-shard farms are broadcast: at most one per ``task_rows`` rows.
    Custom features do not depend on the profile, so they are computed first and shuffled instead of the raw forecasts.
    """
    n_shards = shard_count("n_rows", settings.task_rows)
    feature_columns = {"features": model_inputs(settings.features)}
    large_farms = profiles.filter(col("n_rows") > settings.task_rows).select(
        "asset_id", n_shards.alias("n_shards")
    )
    shard = assign_shard(PAIR_IDENTITY_COLUMNS, coalesce("n_shards", lit(1)))
    sharded_pairs = (
        with_issue_time(pairs)
        .join(broadcast(large_farms), "asset_id", "left")
        .withColumn("shard", shard)
    )
    shard_profiles = profiles.withColumn(
        "shard", explode(sequence(lit(0), n_shards - 1))
    )
    pre_join_columns, post_join_columns = (
        (feature_columns, {}) if settings.features else ({}, feature_columns)
    )
    joined = (
        sharded_pairs.drop("n_shards")
        .withColumns(pre_join_columns)
        .join(shard_profiles.hint("merge"), ["asset_id", "shard"])
    )
    return joined.withColumns(post_join_columns)


@dataclass(frozen=True)
class TrainingSet:
    """Farm profiles, signatures and pairs for one training job, materialized once for all downstream steps."""

    farms: DataFrame
    pairs: DataFrame
    settings: Settings
    identity: tuple[str, ...] = tuple(PAIR_IDENTITY_COLUMNS)
    in_lots: tuple[DataFrame, LotPartitioning] | None = None

    @classmethod
    def build(
        cls, source: Source, farms: DataFrame, as_of: datetime, settings: Settings
    ) -> TrainingSet:
        """Read, validate and split the farms' history. ``farms`` may contain duplicate ids."""
        pairs, lots = materialize_training_pairs(source, farms, as_of, settings)
        return replace(
            cls._of_stored(pairs.drop("lot"), farms, settings), in_lots=(pairs, lots)
        )

    @classmethod
    def _of_pairs(
        cls, pairs: DataFrame, farms: DataFrame, settings: Settings
    ) -> TrainingSet:
        return cls._of_stored(materialize(pairs), farms, settings)

    @classmethod
    def _of_stored(
        cls, pairs: DataFrame, farms: DataFrame, settings: Settings
    ) -> TrainingSet:
        profiles = build_farm_profiles(
            farms.select("asset_id").distinct(),
            build_day_profiles(pairs, settings),
            settings,
        )
        return cls(
            materialize(
                profiles.join(build_signatures(pairs, settings), "asset_id", "left")
            ),
            pairs,
            settings,
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The ``build_model_rows`` output for ready farms, with ``is_test`` and per-farm training split statistics."""
        return self.rows_with()

    def rows_with(self, *farm_tables: DataFrame) -> DataFrame:
        """Return ``rows`` joined to tables with one row per farm.

        The tables are joined to the profiles first, so the pairs are joined only once.
        """
        return _with_test_flag(
            build_model_rows(
                self.pairs, self._profiles_with(farm_tables), self.settings
            )
        )

    def sharded_rows(self) -> DataFrame:
        """Return ``rows`` partitioned for per-shard processing; see ``build_sharded_model_rows``."""
        return _with_test_flag(
            build_sharded_model_rows(
                self.pairs,
                self.ready_farms().select(*_ROW_PROFILE_COLUMNS),
                self.settings,
            )
        )

    def rows_in_place(self, *farm_tables: DataFrame) -> DataFrame:
        """Like ``rows_with``, but reuse stored lots as shards to avoid shuffling pairs. Use when any sharding works."""
        pairs, lots = self._pairs_in_lots
        joined = with_issue_time(
            pairs.join(
                lots.for_each(self._profiles_with(farm_tables)).hint("merge"), LOT_KEY
            )
        )
        joined = joined.withColumnRenamed("lot", "shard").withColumn(
            "features", model_inputs(self.settings.features)
        )
        return _with_test_flag(joined)

    def only(self, assets: DataFrame) -> TrainingSet:
        """Restrict the training set to the given assets."""
        return replace(self, farms=of_assets(self.farms, assets))

    def pooled(self) -> TrainingSet:
        """Pool all ready farms' pairs into one farm with a new train/test split. ``farm_id`` keeps the original id."""
        ready_pairs = of_assets(self.pairs, self.ready_farms()).withColumnRenamed(
            "asset_id", "farm_id"
        )
        synthetic_farm = self.farms.sparkSession.range(0, 1, numPartitions=1).toDF(
            "asset_id"
        )
        pooled = self._of_pairs(
            ready_pairs.withColumn("asset_id", lit(0).cast("long")),
            synthetic_farm,
            self.settings,
        )
        return replace(pooled, identity=(*self.identity, "farm_id"))

    def unsplit(self) -> TrainingSet:
        """Return the same training set with no days held out."""
        overrides = {
            "n_fit": "n_rows",
            "n_fit_pairs": "n_pairs",
            "fit_lowest": "lowest",
            "fit_highest": "highest",
        }
        overrides |= {
            "n_test": "0L",
            "fit_mean": "double(NULL)",
            "test_days": "CAST(array() AS array<date>)",
        }
        return replace(
            self,
            farms=self.farms.withColumns(
                {name: expr(value) for name, value in overrides.items()}
            ),
        )

    def ready_farms(self) -> DataFrame:
        """Return the profiles of farms that passed validation."""
        return _filter_ready(self.farms)

    def _profiles_with(self, farm_tables: Sequence[DataFrame]) -> DataFrame:
        profiles = self.ready_farms().select(*_ROW_PROFILE_COLUMNS)
        for table in farm_tables:
            profiles = profiles.join(table, "asset_id")
        return profiles

    @cached_property
    def _pairs_in_lots(self) -> tuple[DataFrame, LotPartitioning]:
        """The lot-partitioned pairs, computed lazily when ``in_lots`` is unset (e.g. for pooled sets)."""
        if self.in_lots is not None:
            return self.in_lots
        with lots_of(self.pairs, self.farms, self.settings.task_rows) as lots:
            return lots.store(lots.gather(self.pairs, TARGET_KEY)), lots


def _filter_ready(profiles: DataFrame) -> DataFrame:
    return profiles.filter(col("status") == READY)


def _with_test_flag(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "is_test", array_contains("test_days", utc_day("prediction_date"))
    ).drop("test_days")
