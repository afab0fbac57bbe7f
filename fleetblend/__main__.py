"""CLI entry point for a scheduler or ``spark-submit``: ``python -m fleetblend {load,train,predict} ...``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

from dateutil.relativedelta import relativedelta
from pyspark.sql import DataFrame

from fleetblend.clients import DEFAULT_TASK, Client
from fleetblend.jobs.load import load_tables
from fleetblend.jobs.predict import predict
from fleetblend.jobs.train import train
from fleetblend.models.catalog import UnknownModelTypeError
from fleetblend.session import build_session
from fleetblend.settings import MetricBounds, Settings
from fleetblend.sources.readers import ParquetSource
from fleetblend.sources.schemas import SchemaError

# JSON deserializers for settings that are not plain numbers or strings.
_SETTING_PARSERS = {
    "training_interval": lambda units: relativedelta(**units),
    **dict.fromkeys(
        ["horizon", "train_every", "predict_every"], lambda units: timedelta(**units)
    ),
    **dict.fromkeys(["farm_types", "model_types"], tuple),
    "quality_limits": lambda limits: tuple(MetricBounds(**limit) for limit in limits),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job for one client and print a single-line JSON summary."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job == "load" and not args.tables:
        parser.error("load needs --tables")
    tasks = _read_tasks(args.tasks) if args.tasks else {DEFAULT_TASK: Settings()}
    task = args.task or next(iter(tasks))
    if task not in tasks:
        parser.error(f"the tasks are {sorted(tasks)}, not {task!r}")
    settings = tasks[task]
    if args.params:
        settings = settings.with_params(
            args.model or settings.default_model_type, **args.params
        )
    spark = build_session(f"fleetblend {args.job} {args.client}")
    source = ParquetSource(spark, args.tables) if args.tables else None
    try:
        summary = _run_command(
            Client(spark, args.client, args.root, {task: settings}, source=source), args
        )
    except (SchemaError, UnknownModelTypeError) as error:
        parser.error(str(error))
    print(json.dumps(dict(summary.collect()), sort_keys=True))


def _read_tasks(path: Path) -> dict[str, Settings]:
    return {
        task: Settings(
            **config
            | {
                key: parse(config[key])
                for key, parse in _SETTING_PARSERS.items()
                if key in config
            }
        )
        for task, config in json.loads(path.read_text()).items()
    }


def _run_command(client: Client, args: argparse.Namespace) -> DataFrame:
    if args.job == "load":
        return load_tables(client, client.source).groupBy("table_name").sum("n_rows")
    if args.job == "train":
        return train(client, args.model, args.assets, args.at).groupBy("status").count()
    return (
        predict(client, args.model, args.assets, args.at)
        .outcomes.groupBy("status")
        .count()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetblend", description="Blend power forecasts for a fleet of farms."
    )
    parser.add_argument("job", choices=["load", "train", "predict"])
    parser.add_argument("--client", required=True, help="the client's name")
    parser.add_argument(
        "--root",
        required=True,
        help="shared folder that holds a folder for each client",
    )
    parser.add_argument(
        "--tables", help="folder of Parquet source tables (default: the client's lake)"
    )
    parser.add_argument(
        "--tasks",
        type=Path,
        help="JSON file with each task's settings where they are not the default",
    )
    parser.add_argument("--task", help="one of those tasks (default: the first)")
    parser.add_argument(
        "--model",
        help=f"one of {', '.join(Settings().model_types)} (default: the first)",
    )
    parser.add_argument(
        "--params",
        type=json.loads,
        default={},
        help="parameter overrides for training, as JSON",
    )
    parser.add_argument(
        "--assets", type=int, nargs="+", help="asset ids (default: all farms)"
    )
    parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="time of the run, UTC unless stated (default: now)",
    )
    return parser


if __name__ == "__main__":
    main()
