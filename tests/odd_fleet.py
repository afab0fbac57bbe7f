"""A small synthetic fleet for tests, in which every farm and many rows cover an edge case."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetblend.settings import BOOSTED, FOREST, LINEAR
from fleetblend.sources.schemas import TABLES

START = datetime(2024, 7, 1, tzinfo=UTC)
NAN, INF = math.nan, math.inf

PLAIN, COLLINEAR, OUT_OF_RANGE, MISSING_TARGET, SHORT, ONE_DAY, LARGE, INFINITE = range(
    1, 9
)
NO_DATA, NOISE, IDLE, JUST_ENOUGH = 9, 10, 11, -12
READY_FARMS = {PLAIN, COLLINEAR, LARGE, NOISE, IDLE, JUST_ENOUGH}
FARMS = READY_FARMS | {OUT_OF_RANGE, MISSING_TARGET, SHORT, ONE_DAY, INFINITE, NO_DATA}
SUBSTATION, UNLISTED = 20, 99


def at(days: float = 0, **kwargs: float) -> datetime:
    """Return a timestamp offset from the start of the default run."""
    return START + timedelta(days=days, **kwargs)


def to_arrow_table(schema: StructType, rows: list[tuple | dict]) -> pa.Table:
    """Build an Arrow table with the given schema from dicts or from tuples in column order."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType | str, rows: list[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from rows and a schema, given as a StructType or DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(schema, rows), schema)


def write_tables(output_dir: Path, **content: list[tuple | dict]) -> str:
    """Write every table as Parquet and return the directory. Tables not in ``content`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for table, schema in TABLES.items():
        pq.write_table(
            to_arrow_table(schema, content.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def tables(order_seed: int = 0) -> dict[str, list]:
    """Return the rows of every table, keyed by table name. The seed only affects row order."""
    forecasts, readings = _make_history()
    versions, aliases, candidates = _make_model_store()
    rows_by_table = {
        "asset": [(farm, (1, 2, 10)[farm % 3]) for farm in FARMS]
        + [(SUBSTATION, 3), (21, None), (22, 6), (23, 77)],
        "asset_type": [
            (1, "Wind farm"),
            (2, "Solar farm"),
            (3, None),
            (6, "wind farm"),
            (10, "Wind farm"),
        ],
        "ml_model_type": [
            (1, LINEAR),
            (9, BOOSTED),
            (2, BOOSTED),
            (3, FOREST),
            (4, "equal_blend"),
            (6, None),
        ],
        "power_forecast_data": forecasts + _make_horizon_forecasts(),
        "farm_data_power_real": readings,
        "forecast_delivery": _make_deliveries(),
        "prediction_data": _make_predictions(),
        "prediction_writes": _make_prediction_writes(),
        "model_versions": versions,
        "model_aliases": aliases,
        "model_candidates": candidates,
        "run_requests": _make_requests(),
    }
    for rows in rows_by_table.values():
        random.Random(order_seed).shuffle(rows)
    return rows_by_table


def _make_history() -> tuple[list[tuple], list[tuple]]:
    rng, forecasts, readings = random.Random(1), [], []

    def add_history(
        farm, n_days, slots_per_day, providers, lead_hours=(6, 30), missing_rate=0.0
    ):
        for day in range(n_days):
            for slot in range(slots_per_day):
                target = at(-9 * day - 2, minutes=15 * slot)
                true_power = round(rng.uniform(0, 5000), 1)
                measured_power = {NOISE: round(rng.uniform(0, 900_000)), IDLE: 0}.get(
                    farm, true_power
                )
                readings.append((farm, target, float(measured_power)))
                for lead, provider in (
                    (lead, provider) for lead in lead_hours for provider in providers
                ):
                    before_provider_start = provider == 104 and day > 3
                    if rng.random() >= missing_rate and not before_provider_start:
                        value = (
                            5000 - true_power if provider == 10 else true_power
                        ) + rng.gauss(0, 150 + 40 * (provider % 5))
                        issued = target - timedelta(
                            hours=lead + (farm == COLLINEAR and provider == 3)
                        )
                        forecasts.append(
                            (farm, issued, target, provider, round(value, 1))
                        )

    add_history(PLAIN, 15, 6, [1, 2, 10, 104], missing_rate=0.15)
    add_history(COLLINEAR, 10, 4, [1, 2, 3])
    add_history(LARGE, 30, 20, [1, 2, 5], missing_rate=0.1)
    add_history(SHORT, 11, 9, [1], lead_hours=[6])
    add_history(JUST_ENOUGH, 2, 50, [7], lead_hours=[6])
    add_history(ONE_DAY, 1, 60, [1, 2])
    for farm in (
        OUT_OF_RANGE,
        MISSING_TARGET,
        INFINITE,
        NOISE,
        IDLE,
        SUBSTATION,
        UNLISTED,
    ):
        add_history(farm, 10, 6, [1, 2])

    target = at(-2)
    issued = at(-2, hours=-6)
    cutoff = datetime(2023, 7, 1, tzinfo=UTC)
    after_cutoff = cutoff + timedelta(microseconds=1)
    readings += [row for row in readings if row[0] in (PLAIN, LARGE)][::7] * 2
    readings += [
        (PLAIN, target, 1234.5),
        (PLAIN, cutoff, -1.0),
        (PLAIN, after_cutoff, 40.0),
        (PLAIN, at(-1, seconds=30), -5.0),
        (PLAIN, None, 1e9),
        (None, target, NAN),
        (NOISE, target, 1_000_000.0),
        (OUT_OF_RANGE, target, 1_000_000.5),
        (OUT_OF_RANGE, at(-11), None),
        (MISSING_TARGET, target, NAN),
        (MISSING_TARGET, target, None),
        (SUBSTATION, datetime(1969, 12, 31, 23, 45, tzinfo=UTC), 3.0),
    ]
    forecasts += [row for row in forecasts if row[0] == PLAIN][::9]
    forecasts += [
        (PLAIN, issued, target, 1, 4_000_000.0),
        (PLAIN, issued, target, 2, NAN),
        (PLAIN, issued, target, 23, None),
        (PLAIN, issued, target, None, 5.0),
        (PLAIN, None, target, 1, 5.0),
        (PLAIN, issued, None, 1, -999.0),
        (None, issued, target, 1, 5.0),
        (PLAIN, at(-2, seconds=1), target, 2, 900.0),
        (PLAIN, cutoff, after_cutoff, 11, 30.0),
        (PLAIN, after_cutoff, after_cutoff, 1, 50.0),
        (PLAIN, after_cutoff, cutoff, 12, 50.0),
        (INFINITE, at(-2, hours=-1), target, 1, INF),
        (
            SUBSTATION,
            datetime(1969, 12, 31, 23, 50, tzinfo=UTC),
            datetime(1969, 12, 31, 23, 45, tzinfo=UTC),
            -4,
            1.0,
        ),
    ]
    return forecasts, readings


def _make_horizon_forecasts() -> list[tuple]:
    rng = random.Random(2)
    regular_forecasts = [
        (
            farm,
            at(hours=issue_hour),
            at(hours=target_hour),
            provider,
            round(rng.uniform(0, 5000), 1),
        )
        for farm in (PLAIN, COLLINEAR, LARGE, SHORT, NOISE, IDLE, SUBSTATION)
        for target_hour in range(7, 400, 23)
        for issue_hour in (-6, 4, 13)
        for provider in (1, 2, 5)
        if rng.random() < 0.8
    ]
    older_issue = at(hours=-8)
    newer_issue = at(hours=-4)
    return regular_forecasts + [
        (PLAIN, older_issue, at(), 1, 10.0),
        (PLAIN, older_issue, at(15), 1, 20.0),
        (PLAIN, older_issue, at(15, seconds=1), 1, 30.0),
        (PLAIN, older_issue, at(minutes=-15), 1, 40.0),
        (PLAIN, older_issue, at(minutes=5), 1, 50.0),
        (PLAIN, older_issue, at(minutes=15, seconds=30), 1, 60.0),
        # Ties on issue time are averaged, including duplicates, and a newer null overrides an older value.
        (PLAIN, older_issue, at(hours=1), 1, 10.0),
        *[
            (PLAIN, newer_issue, at(hours=1), 1, value)
            for value in (12.0, 12.0, 15.0, NAN)
        ],
        (PLAIN, older_issue, at(hours=1), 2, 20.0),
        (PLAIN, newer_issue, at(hours=1), 2, None),
        # Only the latest issue with a non-null value is used, regardless of provider.
        (PLAIN, newer_issue, at(hours=2), 1, 12.0),
        (PLAIN, older_issue, at(hours=2), 2, 20.0),
        (PLAIN, at(), at(hours=2), 5, None),
        # A target time whose only value is overridden by NaN, and one with a provider that no model was trained on.
        (PLAIN, older_issue, at(hours=3), 1, 10.0),
        (PLAIN, newer_issue, at(hours=3), 1, NAN),
        (PLAIN, newer_issue, at(hours=4), 23, 70.0),
        (PLAIN, at(), at(hours=4), None, 80.0),
        (PLAIN, None, at(hours=5), 1, 90.0),
    ]


def _make_stump(
    feature: int, threshold: float, left_value: float, right_value: float
) -> list[dict]:
    leaves = [
        {"feature": -1, "left_child": -1, "right_child": -1, "leaf_value": value}
        for value in (right_value, left_value)
    ]
    return [
        {"feature": feature, "threshold": threshold, "left_child": 2, "right_child": 1},
        *leaves,
    ]


def model(
    model_type,
    asset_id,
    version=None,
    *,
    run_id,
    client="tenant_a",
    days=-60.0,
    mae=100.0,
    rmse=150.0,
    **overrides,
):
    """Build a valid stored model record whose default features are providers 2 and 1, in that order."""
    trees = [
        _make_stump(0, 12.0, 100.0, 900.0),
        _make_stump(1, 2500.0, 1200.0, 3700.0),
        _make_stump(0, 0.0, 7.0, 7.0)[1:2],
    ]
    fitted_params = {
        "coefficients": [0.25, 0.5 + (version or 0) / 100],
        "importances": [],
        "trees": [],
    }
    if model_type != LINEAR:
        fitted_params = {"coefficients": [], "importances": [3.0, 5.0], "trees": trees}
    key = {
        "client_name": client,
        "model_type": model_type,
        "asset_id": asset_id,
        "model_version": version,
    }
    run_metadata = {
        "run_id": run_id,
        "trained_at": at(days),
        "params": [],
        "mae": mae,
        "rmse": rmse,
    }
    return (
        key
        | run_metadata
        | {"providers": [2, 1], "intercept": -30.0}
        | fitted_params
        | overrides
    )


def _make_model_store() -> tuple[list, list, list]:
    run_ids = map("run-{}".format, count())

    def make_version(*args, **kwargs):
        return model(*args, run_id=next(run_ids), **kwargs)

    versions = [
        make_version(LINEAR, PLAIN, 1, days=-100),
        make_version(LINEAR, PLAIN, 2, days=-48, rmse=170.0),
        make_version(LINEAR, PLAIN, 5, days=-21 + 1 / 48, rmse=NAN),
        make_version(LINEAR, PLAIN, 4, days=-12, providers=[10, 1]),
        make_version(LINEAR, COLLINEAR, 1, coefficients=[0.0, 0.0]),
        make_version(LINEAR, COLLINEAR, 9000, rmse=None),
        make_version(LINEAR, LARGE, 1, coefficients=[0.5, 0.5]),
        make_version(LINEAR, NOISE, 1),
        make_version(LINEAR, SHORT, 1, days=5),
        make_version(LINEAR, NO_DATA, 1),
        make_version(LINEAR, SUBSTATION, 1),
        make_version(LINEAR, None, 1),
        make_version(LINEAR, None, 2),
        make_version(LINEAR, IDLE, 7, client="tenant_b"),
        make_version(FOREST, PLAIN, 1),
        make_version(
            FOREST, PLAIN, 2, days=-30, providers=[104, 2], importances=[0.0, 0.0]
        ),
        make_version(FOREST, LARGE, 1, rmse=90.0),
        make_version(BOOSTED, PLAIN, 1),
        make_version(BOOSTED, NOISE, 1, rmse=10.0),
        make_version("retired_type", SHORT, 1, rmse=1.0),
        *(
            make_version(BOOSTED, None, version, rmse=rmse)
            for version, rmse in ((1, 7.0), (1, 5.0), (2, 6.0))
        ),
        *(make_version(BOOSTED, None, version, days=-70) for version in (1, 2)),
    ]
    champions = [
        (LINEAR, PLAIN, 5),
        (LINEAR, PLAIN, 2),
        (LINEAR, COLLINEAR, 1),
        (LINEAR, COLLINEAR, 9001),
    ]
    champions += [
        (LINEAR, asset, 1) for asset in (LARGE, NOISE, SHORT, NO_DATA, SUBSTATION, None)
    ]
    champions += [
        (FOREST, PLAIN, 1),
        (FOREST, LARGE, 1),
        (BOOSTED, PLAIN, 1),
        (BOOSTED, NOISE, 1),
    ]
    alias_updates = [
        ("tenant_a", model_type, asset, "champion", version)
        for model_type, asset, version in champions
    ] + [
        ("tenant_a", "retired_type", SHORT, "champion", 1),
        ("tenant_b", LINEAR, IDLE, "champion", 7),
        ("tenant_a", LINEAR, PLAIN, "Champion", 1),
        ("tenant_a", LINEAR, PLAIN, "challenger", 4),
        ("tenant_a", FOREST, PLAIN, "challenger", 2),
        ("tenant_a", LINEAR, LARGE, "challenger", 1),
        ("tenant_a", LINEAR, COLLINEAR, "challenger", 1),
        ("tenant_a", BOOSTED, None, "champion", 1),
    ]
    candidates = [
        model(LINEAR, PLAIN, run_id="run-0"),
        model(LINEAR, PLAIN, run_id="b", days=-1, mae=10_000.0, rmse=15_000.0),
        model(LINEAR, PLAIN, run_id="B", days=-1),
        model(LINEAR, PLAIN, run_id="z", days=-3),
        model(LINEAR, PLAIN, run_id="over", days=-2, mae=10_000.01),
        model(LINEAR, LARGE, run_id="nan", mae=NAN, rmse=1e6),
        model(LINEAR, None, run_id="fleet"),
        model(FOREST, SHORT, run_id="first"),
        model(BOOSTED, SHORT, run_id="null", rmse=None),
    ]
    return (
        versions,
        [(seq, *update) for seq, update in enumerate(alias_updates, 1)],
        candidates,
    )


def _make_predictions() -> list[tuple]:
    return [
        (PLAIN, 1, START, at(hours=1), -1.0, 0.0, 5.0),
        (PLAIN, 1, START, at(hours=3), NAN, NAN, None),
        (PLAIN, 1, at(hours=-6), at(hours=3), 3.0, 2.0, 4.0),
        (PLAIN, 2, at(hours=-6), at(hours=3), None, None, None),
        (PLAIN, 2, at(hours=-4), at(hours=1), 8.0, None, None),
        (PLAIN, 1, at(-4, seconds=1), at(-2), 1000.0, None, None),
        (PLAIN, 6, at(-2, seconds=1), at(-2), 1500.0, None, None),
        (LARGE, 1, at(-3), at(-2), NAN, None, None),
        (UNLISTED, 77, at(-3), at(-2), 5.0, None, None),
    ]


def _make_prediction_writes() -> list[tuple]:
    return [
        (9, PLAIN, 1, START, at(hours=1), 7.0, NAN, None),
        (2, PLAIN, 1, START, at(hours=1), 6.0, 1.0, 9.0),
        (3, PLAIN, 1, at(hours=-6), at(hours=3), 3.0, 2.0, 4.0),
        (4, LARGE, 3, START, at(1), 1.0, None, None),
        (5, LARGE, 3, START, at(1), NAN, 0.0, NAN),
        (6, LARGE, 3, START, at(2), None, None, None),
    ]


def _make_requests() -> list[tuple]:
    requests = [
        ("predict", None, None, None),
        ("predict", "", PLAIN, at(-3, minutes=7)),
        ("predict", LINEAR, PLAIN, at(-3, minutes=7)),
        ("predict", BOOSTED, PLAIN, at(-92)),
        ("predict", FOREST, LARGE, START),
        ("predict", FOREST, NOISE, START),
        ("predict", "equal_blend", PLAIN, None),
        ("predict", "random_forest ", None, None),
        ("predict", LINEAR, SUBSTATION, None),
        ("train", None, PLAIN, START),
        ("train", LINEAR, PLAIN, None),
        ("train", BOOSTED, COLLINEAR, None),
        ("train", FOREST, SHORT, None),
        ("train", LINEAR, UNLISTED, None),
        ("Train", "ridge", None, None),
    ]
    return [
        (request_id, at(hours=1, microseconds=700_000), *request)
        for request_id, request in enumerate(requests)
    ]


def _make_deliveries() -> list[tuple]:
    # Synthetic test data with deliberately malformed strings.
    valid_row = ("7", "2024-07-01 00:00:00", "2024-07-02T06:15:00Z", "3", "1.5")
    ids = [
        " 12.0 ",
        "007",
        "12.00",
        "-1",
        "+1",
        "1e3",
        "１２",
        "",
        None,
        "9223372036854775807",
        "9223372036854775808",
    ]
    ids += ["7\n", "\t7", "0" * 30 + "5"]
    times = [
        "2024-01-01T00:30:00+01:00",
        "2024-03-10 02:30:00",
        "2024-02-29 23:59:59.123456-08",
        "2024-07-01",
        None,
    ]
    times += [
        "2023-02-29 00:00:00",
        "2024-07-01 24:00:00",
        "2024-07-01 23:59:60",
        "2024-07-01 00:00:00.1234567",
    ]
    times += [
        f"2024-07-01 00:00:00{zone}"
        for zone in ("+18:00", "-18", "+18:01", "+0100", "+01:60", "z", " Z", ".")
    ]
    times += [
        "2024-07-01  00:00:00",
        "2024-7-1 00:00:00",
        "1582-10-10 12:00:00-00:30",
        "0000-01-01 00:00:00",
        "",
    ]
    values = [
        "",
        "  ",
        None,
        " nAn ",
        "-nan",
        "+1.",
        "-.5E-3",
        ".",
        "1e",
        "1e999",
        "Infinity",
        "1,5",
        "1d",
        "0x1p3",
    ]
    values += ["1.5\n", '"stop";\n' * 500, "9" * 400]
    variants = [(0, ids), (1, times), (2, times[:6]), (3, ids[:4]), (4, values)]
    rows = [valid_row, valid_row] + [
        (*valid_row[:i], text, *valid_row[i + 1 :])
        for i, texts in variants
        for text in texts
    ]
    return [
        (row_id, *row) for row_id, row in enumerate([*rows, ("1", "x", None, "y", "z")])
    ]
