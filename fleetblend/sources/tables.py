"""Versioned Parquet tables with atomic commits and immutable data files.

A *commit* writes new data folders, followed by a small manifest that lists the folders and files in the new
version. Reads simply scan those paths, so an interrupted write has no effect and a DataFrame stays pinned to
the snapshot it was created from. Each label is committed at most once, which makes retries idempotent. A table
supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lit, substring_index
from pyspark.sql.types import StructType

from fleetblend.functions.times import epoch_day
from fleetblend.operators.relational import join_null_safe
from fleetblend.sources.files import (
    COMPACT_WRITE_OPTIONS,
    list_folder,
    exists,
    write_text_atomically,
    read_text,
    get_folder_size,
    write_parquet,
)

MAX_SMALL_FOLDERS = 16
FILE_ROWS = 100_000

_SMALL_FOLDER_BYTES = 256 * 1024**2

# Parquet readers skip pages using min/max statistics, so keep pages small in history tables.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2_000}

# Maps each folder or file in a version (relative to the table root) to metadata specific to the table type.
_Folders = dict[str, Any]


def conform_to_schema(
    df: DataFrame, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Select and cast columns to match ``schema``. Only ``optional`` columns may be missing; they default to null."""
    missing_cols = set(optional) - set(df.columns)
    exprs = {
        name: "NULL" if name in missing_cols else f"`{name}`" for name in schema.names
    }
    return df.selectExpr(
        *(
            f"CAST({exprs[c.name]} AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(
        spark.range(0).select().limit(0), schema, optional=schema.names
    )


class _VersionedTable:
    """Base class that resolves, reads and commits table versions."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._newest_known = 0

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._scan(self._folders())

    def paths_in_use(self) -> list[str]:
        """Return the paths referenced by the current version.

        A retention policy may expire all other Parquet files once no reader or retry can need them.
        """
        return [f"{self.path}/{folder}" for folder in self._folders()]

    def last_label(self) -> str | None:
        """Return the label of the latest commit, or None if there are no commits."""
        return self._version(self._newest())["label"]

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._newest()

    def has(self, label: str) -> bool:
        """Return whether ``label`` has been committed."""
        return bool(self._committed(label))

    def written(self, label: str) -> DataFrame:
        """Return the input rows of the commit with the given label."""
        return self._scan(
            f"{attempt_dir}/rows" for attempt_dir in self._committed(label)
        )

    def _commit(
        self, label: str | None, write_fn: Callable[[str, _Folders], _Folders]
    ) -> DataFrame:
        """Commit a new version unless ``label`` is already committed, and return the commit's rows.

        ``write_fn`` takes a new attempt folder and the current manifest entries, and returns the updated entries.
        """
        label = label or uuid4().hex
        if not re.fullmatch(r"\w[\w.-]*", label):
            raise ValueError(
                f"a label consists of letters, digits, '_', '.' and '-', unlike {label!r}"
            )
        if self.has(label):
            return self.written(label)
        version = self._newest() + 1
        attempt_dir = f"data/{label}/{version}-{uuid4().hex}"
        manifest = {
            "label": label,
            "attempt": attempt_dir,
            "folders": write_fn(attempt_dir, self._version(version - 1)["folders"]),
        }
        write_text_atomically(
            self.spark, self._version_file(version), json.dumps(manifest)
        )
        return self._scan([f"{attempt_dir}/rows"])

    def _committed(self, label: str) -> list[str]:
        names = list_folder(self.spark, f"{self.path}/data/{label}")
        latest_version = self._newest()
        attempts = {
            f"data/{label}/{name}": int(name.partition("-")[0]) for name in names
        }
        return [
            path
            for path, n in attempts.items()
            if n <= latest_version and self._version(n)["attempt"] == path
        ]

    def _newest(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        step = 1
        while step:
            if exists(self.spark, self._version_file(self._newest_known + step)):
                self._newest_known, step = self._newest_known + step, 2 * step
            else:
                step //= 2
        return self._newest_known

    def _version(self, version: int) -> dict:
        if not version:
            return {"label": None, "folders": {}}
        return json.loads(read_text(self.spark, self._version_file(version)))

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version}.json"

    def _folders(self) -> _Folders:
        return self._version(self._newest())["folders"]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


class AppendTable(_VersionedTable):
    """An append-only table. Small folders are compacted once ``MAX_SMALL_FOLDERS`` have accumulated."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        cluster_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        """Pass a timestamp column and an asset column as ``cluster_by`` to cluster files by week, then by asset.

        Disable ``rebalance`` if the input is already evenly partitioned. Each task then sorts only its own
        partition, which avoids a shuffle, and readers skip other weeks at page level instead of file level.
        """
        super().__init__(spark, path, schema)
        self.cluster_by = cluster_by
        self.rebalance = rebalance

    def read_before_last_commit(self) -> DataFrame:
        """Read the table as of the previous version."""
        return self._scan(self._version(max(self._newest() - 1, 0))["folders"])

    def append(
        self, df: DataFrame, label: str | None = None, *, is_even: bool = False
    ) -> DataFrame:
        """Append ``df`` unless ``label`` is already committed, and return that commit's rows.

        Set ``is_even`` to skip the rebalance when ``df`` is already evenly partitioned.
        """
        return self._commit(
            label,
            lambda attempt_dir, entries: self._merge_small(entries, attempt_dir)
            | self._write(df, f"{attempt_dir}/rows", is_even),
        )

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as stored."""
        return self._commit(
            label, lambda attempt_dir, _: self._write(df, f"{attempt_dir}/rows")
        )

    def _merge_small(self, folders: _Folders, attempt_dir: str) -> _Folders:
        """Compact small folders if needed. ``folders`` maps each folder to whether it is known to be large."""
        candidates = [folder for folder, is_large in folders.items() if not is_large]
        if len(candidates) < MAX_SMALL_FOLDERS:
            return folders
        small_folders = [
            folder
            for folder in candidates
            if get_folder_size(self.spark, f"{self.path}/{folder}")
            < _SMALL_FOLDER_BYTES
        ]
        large_folders = {
            folder: True for folder in folders if folder not in small_folders
        }
        return large_folders | (
            self._write(self._scan(small_folders), f"{attempt_dir}/merged")
            if small_folders
            else {}
        )

    def _write(self, df: DataFrame, folder: str, is_even: bool = False) -> _Folders:
        df = conform_to_schema(df, self.schema)
        if self.cluster_by:
            time_col, asset_col = self.cluster_by
            with_week_df = df.withColumn("_week", floor(epoch_day(time_col) / 7))
            # Unlike repartition, the rebalance hint splits a skewed week across multiple tasks.
            with_week_df = (
                with_week_df.hint("rebalance", "_week")
                if self.rebalance and not is_even
                else with_week_df
            )
            df = with_week_df.sortWithinPartitions("_week", asset_col, time_col).drop(
                "_week"
            )
        write_parquet(
            df,
            f"{self.path}/{folder}",
            **COMPACT_WRITE_OPTIONS,
            **(_SMALL_PAGE_OPTIONS if self.cluster_by else {}),
        )
        return {folder: False}


class KeyedTable(_VersionedTable):
    """A table with one row per key, using null-safe key equality.

    Files hold at most ``FILE_ROWS`` rows, clustered by the key column ``order_by`` (a timestamp or ID) and then
    by asset. Upserts are copy-on-write: only files with a matching key are rewritten, so new keys cause no rewrites.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        order_by: str,
    ):
        super().__init__(spark, path, schema)
        self.key, self.order_by = list(key), order_by
        if order_by not in key:
            raise ValueError(
                f"a table can only be ordered by a key column, not by {order_by}"
            )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``keys_df``."""
        entries = self._folders()
        candidates = (
            _find_overlapping_folders(entries, keys_df.agg(*self._extent()).first())
            if len(entries) > 1
            else entries
        )
        return join_null_safe(
            self._scan(candidates), keys_df.select(*self.key), self.key, "left_semi"
        )

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as stored."""
        return self._commit(
            label, lambda attempt_dir, _: self._write(df, f"{attempt_dir}/rows")
        )

    def upsert(
        self,
        df: DataFrame,
        label: str | None = None,
        delete: DataFrame | None = None,
        *,
        is_even: bool = False,
    ) -> DataFrame:
        """Upsert whole rows from ``df`` and delete the keys in ``delete``, in a single commit.

        Keys must be unique across ``df`` and ``delete`` combined. Nothing is written if
        ``label`` is already committed. Returns that commit's rows as stored.
        Set ``is_even`` to skip the shuffle when ``df`` is already evenly partitioned and clustered by asset.
        """
        return self._commit(
            label,
            lambda attempt_dir, entries: self._merge(
                df, delete, entries, attempt_dir, is_even
            ),
        )

    def _merge(
        self,
        df: DataFrame,
        delete: DataFrame | None,
        entries: _Folders,
        attempt_dir: str,
        is_even: bool,
    ) -> _Folders:
        new_entries = self._write(df, f"{attempt_dir}/rows", is_even)
        changed_keys_df = self._scan(new_entries).select(*self.key)
        change_stats = new_entries.get(f"{attempt_dir}/rows")
        if entries and delete is not None:
            changed_keys_df = changed_keys_df.union(delete.select(*self.key))
            change_stats = changed_keys_df.agg(*self._extent()).first()
        small_paths = {
            path
            for path, stats in entries.items()
            if stats["n_rows"] < FILE_ROWS / MAX_SMALL_FOLDERS
        }
        paths_to_rewrite = (
            small_paths if len(small_paths) >= MAX_SMALL_FOLDERS else set()
        )
        if (
            candidates := change_stats
            and _find_overlapping_folders(entries, change_stats).keys()
            - paths_to_rewrite
        ):
            keys_df = self._scan(candidates).select(
                *self.key,
                substring_index("_metadata.file_path", "/", -5).alias("_file"),
            )
            keys_df = keys_df.filter(self._within(change_stats))
            matched_files_df = (
                join_null_safe(keys_df, changed_keys_df, self.key, "left_semi")
                .select("_file")
                .distinct()
            )
            paths_to_rewrite |= {
                unquote(file) for (file,) in matched_files_df.collect()
            }
        for folder in entries.keys() & {
            path.rpartition("/")[0] for path in paths_to_rewrite
        }:
            files = (
                f"{folder}/{name}"
                for name in list_folder(self.spark, f"{self.path}/{folder}")
            )
            entries |= dict.fromkeys(
                (file for file in files if file.endswith(".parquet")),
                entries.pop(folder),
            )
        if paths_to_rewrite:
            existing_df = self._scan(paths_to_rewrite)
            in_change_range = self._within(change_stats)
            unmatched_df = join_null_safe(
                existing_df.filter(in_change_range),
                changed_keys_df,
                self.key,
                "left_anti",
            )
            new_entries |= self._write(
                existing_df.filter(~in_change_range).unionByName(unmatched_df),
                f"{attempt_dir}/kept",
            )
        return {
            path: stats
            for path, stats in entries.items()
            if path not in paths_to_rewrite
        } | new_entries

    def _write(self, df: DataFrame, folder: str, is_even: bool = False) -> _Folders:
        """Write ``df`` and return a manifest entry with its ``_extent`` statistics, or no entry if it is empty."""
        cluster_cols = dict.fromkeys(
            [self.order_by, *{"asset_id"}.intersection(self.key)]
        )
        observation = Observation()
        df = conform_to_schema(df, self.schema)
        df = (
            df if is_even else df.hint("rebalance", *cluster_cols)
        ).sortWithinPartitions(*cluster_cols, *self.key)
        df = df.observe(observation, *self._extent())
        write_parquet(
            df,
            f"{self.path}/{folder}",
            maxRecordsPerFile=FILE_ROWS,
            **COMPACT_WRITE_OPTIONS,
        )
        return {folder: observation.get} if observation.get["n_rows"] else {}

    def _extent(self) -> list[Column]:
        return [
            expr("count(*) AS n_rows"),
            F.min(self._place()).alias("low"),
            F.max(self._place()).alias("high"),
        ]

    def _within(self, stats: Any) -> Column:
        """Return a filter for rows within the min/max bounds in ``stats``. Other rows cannot match a changed key."""
        return (
            self._place().between(stats["low"], stats["high"])
            if stats and stats["n_rows"]
            else lit(False)
        )

    def _place(self) -> Column:
        return expr(f"coalesce(bigint({self.order_by}), 0)")


def _find_overlapping_folders(entries: _Folders, key_stats: Any) -> _Folders:
    if not key_stats["n_rows"]:
        return {}
    return {
        path: stats
        for path, stats in entries.items()
        if stats["low"] <= key_stats["high"] and key_stats["low"] <= stats["high"]
    }
