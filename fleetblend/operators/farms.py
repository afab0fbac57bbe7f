"""Selection and filtering of the assets that the service covers."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from fleetblend.settings import Settings
from fleetblend.sources.readers import AssetSelection, Source

# Requested assets: ids, a DataFrame with an ``asset_id`` column, or None for all farms.
Assets = Iterable[int] | DataFrame | None

MAX_LISTED_ASSETS = 50_000


def select_farms(
    source: Source, settings: Settings, requested: Assets = None
) -> DataFrame:
    """Return the ``asset_id`` of every asset whose type name exactly matches a configured farm type.

    Requested ids are deduplicated, ids that are not farms are ignored, and an empty request
    selects nothing.
    """
    farms = _with_farm_type(source, settings, "left_semi")
    if requested is None:
        return farms
    if not isinstance(requested, DataFrame):
        requested = source.spark.createDataFrame(
            pa.table({"asset_id": pa.array(requested, pa.int64())})
        )
    # Spark estimates a semi join's size from its left side, so the planner knows a small request gives a small result.
    return of_assets(requested.select(col("asset_id").cast("bigint")).distinct(), farms)


def push_down_asset_filter(source: Source, assets: DataFrame) -> Source:
    """Push an asset filter down to the source's scans: a list of ids, or covering ranges if there are too many.

    This avoids reading other assets' history, but results must still be filtered with ``of_assets``.
    """
    ids = assets.select("asset_id").distinct()
    collected_ids = ids.limit(MAX_LISTED_ASSETS + 1).toArrow()["asset_id"].to_pylist()
    if len(collected_ids) <= MAX_LISTED_ASSETS:
        return source.only(collected_ids)
    bounds = F.min("asset_id"), F.max("asset_id")
    min_id, max_id = ids.agg(*bounds).first()
    bucket = shiftright(
        "asset_id", ((max_id - min_id) // MAX_LISTED_ASSETS).bit_length()
    )
    return source.only(
        AssetSelection.covering(
            sorted(row[1:] for row in ids.groupBy(bucket).agg(*bounds).collect())
        )
    )


def get_farms_with_type(source: Source, settings: Settings) -> DataFrame:
    """Return every farm's ``asset_id`` and ``type_name``."""
    return _with_farm_type(source, settings, "inner")


def of_assets(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Filter to the rows whose ``asset_id`` is in ``assets``.

    Apply this right after aggregating a large table. If ``assets`` is small enough to broadcast,
    Spark pushes the filter down to the scan; otherwise, aggregating first avoids shuffling the raw rows.
    """
    return df.join(assets.select("asset_id"), "asset_id", "left_semi")


def _with_farm_type(source: Source, settings: Settings, how: str) -> DataFrame:
    asset_types = source.read("asset_type").selectExpr(
        "id AS asset_type_id", "name AS type_name"
    )
    farm_types = asset_types.filter(col("type_name").isin(*settings.farm_types))
    assets = source.read("asset").withColumnRenamed("id", "asset_id")
    return assets.join(farm_types, "asset_type_id", how).drop("asset_type_id")
