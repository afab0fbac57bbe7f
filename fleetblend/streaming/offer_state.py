"""Track a forecast horizon's current offers in keyed streaming state and emit only the changes.

Each asset's state holds the latest issue per provider and target, with the count and sum of its values.
State size is therefore bounded by the horizon, regardless of input volume. Each task pre-aggregates its
forecasts into the same form, which also limits the data shuffled for a skewed asset. The semantics match
``operators.forecasts.current_offers``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetblend.models.arrow import column
from fleetblend.operators.forecasts import drop_null_key_forecasts
from fleetblend.sources.schemas import BIGINT, BIGINTS, DOUBLES, struct

# Timestamps are in epoch microseconds.
_CELL_DTYPE = np.dtype(
    [
        *(
            (name, "<i8")
            for name in ("asset", "target", "provider", "issued", "n_values")
        ),
        ("total", "<f8"),
    ]
)
_SERIES_KEY = ("asset", "target", "provider")

# One row per asset: its changed targets, each with its offer's issue time and slice of ``providers`` and ``values``.
_CHANGES_SCHEMA = struct(
    asset_id=BIGINT,
    target=BIGINTS,
    issued=BIGINTS,
    first=BIGINTS,
    n_cells=BIGINTS,
    providers=BIGINTS,
    values=DOUBLES,
)

_CELLS_AT_ONCE = 1_000_000


def stream_changed_offers(forecasts_df: DataFrame) -> DataFrame:
    """Convert a stream of normalized forecasts to ``(asset_id, prediction_date, issued_at, forecasts)`` rows.

    Runs in update mode and emits a target only when its offer changes, so stale issues and duplicate values
    produce no output. ``issued_at`` is null if the target no longer has an offer.
    """
    cells_df = drop_null_key_forecasts(forecasts_df).selectExpr(
        "asset_id AS asset",
        "unix_micros(prediction_date) AS target",
        "provider_id AS provider",
        "unix_micros(available_date) AS issued",
        "bigint(power_forecast IS NOT NULL) AS n_values",
        "coalesce(power_forecast, 0D) AS total",
    )
    slice_expr = "slice({}, int(first + 1), int(n_cells))".format
    return (
        cells_df.mapInArrow(_reduce_partition, "asset_id long, cells binary")
        .groupBy("asset_id")
        .applyInPandasWithState(
            _update_state,
            _CHANGES_SCHEMA,
            "cells binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr(
            "asset_id",
            "providers",
            "values",
            "inline(arrays_zip(target, issued, first, n_cells))",
        )
        .selectExpr(
            "asset_id",
            "timestamp_micros(target) AS prediction_date",
            "IF(n_cells > 0, timestamp_micros(issued), NULL) AS issued_at",
            f"map_from_arrays({slice_expr('providers')}, {slice_expr('values')}) AS forecasts",
        )
    )


def _reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_by_asset(chunks: list[np.ndarray]) -> pa.RecordBatch:
        cells = _newest(np.concatenate(chunks))
        group_starts = _find_group_starts(cells, ["asset"])
        serialized_cells = [
            asset_cells.tobytes() for asset_cells in np.split(cells, group_starts[1:])
        ]
        return pa.record_batch(
            {"asset_id": cells["asset"][group_starts], "cells": serialized_cells}
        )

    buffer = []
    for batch in filter(len, batches):
        buffer.append(
            np.rec.fromarrays(
                [column(batch, name) for name in _CELL_DTYPE.names], _CELL_DTYPE
            )
        )
        if sum(map(len, buffer)) >= _CELLS_AT_ONCE:
            yield aggregate_by_asset(buffer)
            buffer = []
    if buffer:
        yield aggregate_by_asset(buffer)


def _update_state(
    key: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    old_cells = new_cells = np.frombuffer(
        state.get[0] if state.exists else b"", _CELL_DTYPE
    )
    for pdf in pdf_iter:
        new_cells = _newest(
            np.frombuffer(b"".join([new_cells.tobytes(), *pdf["cells"]]), _CELL_DTYPE)
        )
    state.update((new_cells.tobytes(),))

    offer_cells = _select_offered_cells(new_cells)
    byte_views = (
        cells.view(f"V{_CELL_DTYPE.itemsize}")
        for cells in (_select_offered_cells(old_cells), offer_cells)
    )
    changed_targets = np.unique(
        np.setxor1d(*byte_views, assume_unique=True).view(_CELL_DTYPE)["target"]
    )
    if len(changed_targets):
        starts, stops = (
            np.searchsorted(offer_cells["target"], changed_targets, side)
            for side in ("left", "right")
        )
        issue_times = np.append(offer_cells["issued"], 0)[starts]
        arrays = (
            changed_targets,
            issue_times,
            starts,
            stops - starts,
            offer_cells["provider"].copy(),
            offer_cells["total"].copy(),
        )
        yield pd.DataFrame(
            np.array([(key[0], *arrays)], object), columns=_CHANGES_SCHEMA.names
        )


def _newest(cells: np.ndarray) -> np.ndarray:
    """Return the latest issue per asset, target and provider, sorted by that key. Issue-time ties are summed."""
    cells = cells[
        np.lexsort([cells[name] for name in ("issued", *reversed(_SERIES_KEY))])
    ]
    group_starts = _find_group_starts(cells, [*_SERIES_KEY, "issued"])
    issues = cells[group_starts]
    for name in ("n_values", "total"):
        issues[name] = np.add.reduceat(cells[name], group_starts)
    return issues[
        np.append(_find_group_starts(issues, _SERIES_KEY)[1:], len(issues)) - 1
    ]


def _select_offered_cells(latest_cells: np.ndarray) -> np.ndarray:
    """Return one asset's cells from the latest non-null issue per target, each reduced to its mean value."""
    cells = latest_cells[latest_cells["n_values"] > 0]
    group_starts = _find_group_starts(cells, ["target"])
    latest_issue_times = np.maximum.reduceat(cells["issued"], group_starts).repeat(
        np.diff(group_starts, append=len(cells))
    )
    cells["total"] /= cells["n_values"]
    cells["n_values"] = 1
    return cells[cells["issued"] == latest_issue_times]


def _find_group_starts(cells: np.ndarray, key: Iterable[str]) -> np.ndarray:
    """Return the start index of each group of consecutive cells with the same key."""
    is_group_start = np.arange(len(cells)) == 0
    for name in key:
        is_group_start[1:] |= cells[name][1:] != cells[name][:-1]
    return np.flatnonzero(is_group_start)
