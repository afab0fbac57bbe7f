"""Power readings, used as training labels and as ground truth for forecast evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from fleetblend.functions.times import as_utc
from fleetblend.functions.values import nan_to_null
from fleetblend.operators.forecasts import TARGET_KEY
from fleetblend.settings import Settings
from fleetblend.sources.readers import Period, Source


def normalize_readings(raw_readings: DataFrame) -> DataFrame:
    """Rename the key columns to match the forecasts and convert NaN power values to null."""
    renamed = raw_readings.withColumnsRenamed(
        {"farm_id": "asset_id", "read_at": "prediction_date"}
    )
    return renamed.select(*TARGET_KEY, nan_to_null("power_real"))


def read_readings(source: Source, period: Period | None = None) -> DataFrame:
    """Load and normalize readings from the source."""
    return normalize_readings(source.read("farm_data_power_real", period))


def read_reading_history(
    source: Source, as_of: datetime, settings: Settings
) -> DataFrame:
    """Load all readings taken strictly after the start of the training interval, with no upper bound."""
    start_time = as_utc(as_of) - settings.training_interval
    return read_readings(source, Period("read_at", start_time)).filter(
        col("prediction_date") > start_time
    )


def drop_null_key_readings(readings: DataFrame) -> DataFrame:
    """Drop readings with a null asset id or timestamp."""
    return readings.filter("asset_id IS NOT NULL AND prediction_date IS NOT NULL")


def is_power_in_range(settings: Settings) -> Column:
    """Check whether ``power_real`` is within the configured range (inclusive). Null if the value is missing."""
    return col("power_real").between(settings.power_min, settings.power_max)


def deduplicate_with_weights(
    readings: DataFrame, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate readings and record each one's count as ``weight``, so duplicates do not fan out joins."""
    return readings.groupBy(*partition_columns, *TARGET_KEY, "power_real").agg(
        expr("count(*) AS weight")
    )


def compute_actuals(readings: DataFrame, settings: Settings) -> DataFrame:
    """Compute ``actual``, the mean of the in-range readings, per asset and exact timestamp."""
    valid_readings = drop_null_key_readings(readings).filter(
        is_power_in_range(settings)
    )
    return valid_readings.groupBy(*TARGET_KEY).agg(expr("avg(power_real) AS actual"))
