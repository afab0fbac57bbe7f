"""Parsing of forecasts delivered as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, struct, when

from fleetblend.functions.parsing import (
    parse_id,
    parse_number,
    parse_time,
    is_missing_value,
)

# Order matters: the first invalid field is the one reported.
_FIELD_PARSERS = {
    "asset_id": parse_id,
    "available_date": parse_time,
    "prediction_date": parse_time,
    "provider_id": parse_id,
    "forecast_value": parse_number,
}


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse deliveries into typed columns, with timestamps in UTC.

    Invalid rows report their first ``bad_field`` and keep their raw text in ``original``. An invalid
    field becomes null without affecting the others. Only ``forecast_value`` may be missing.
    """
    parsed = deliveries.select(
        "delivery_id",
        *(parser(name).alias(name) for name, parser in _FIELD_PARSERS.items()),
        struct(*_FIELD_PARSERS).alias("original"),
    )
    is_invalid = {name: isnull(name) for name in _FIELD_PARSERS}
    is_invalid["forecast_value"] &= ~is_missing_value("original.forecast_value")
    validated = parsed.withColumn(
        "bad_field", coalesce(*(when(cond, name) for name, cond in is_invalid.items()))
    )
    return validated.withColumn(
        "original", expr("IF(bad_field IS NULL, NULL, original)")
    )
