"""Data sources for reading a client's input tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from copy import copy
from datetime import datetime
from itertools import batched, chain, pairwise
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fleetblend.functions.times import as_utc, from_utc_ntz
from fleetblend.sources.schemas import (
    ASSET_COLUMNS,
    TABLES,
    TIME_COLUMNS,
    require_columns,
)
from fleetblend.sources.tables import AppendTable

_MAX_ID_RANGES = 64


class Period(NamedTuple):
    """An inclusive time range on ``column`` from ``first`` to ``last``. Open-ended if ``last`` is None."""

    column: str
    first: datetime
    last: datetime | None = None

    def condition(self) -> Column:
        """Return the filter condition for this period."""
        time_col = col(self.column)
        return (
            time_col.between(as_utc(self.first), as_utc(self.last))
            if self.last
            else time_col >= as_utc(self.first)
        )


class AssetSelection(NamedTuple):
    """An asset filter: a few covering ID ``ranges``, plus the sorted ``ids`` unless there are too many to list."""

    ranges: Sequence[tuple[int, int]]
    ids: Sequence[int] | None = None

    @classmethod
    def of(cls, asset_ids: Iterable[int]) -> AssetSelection:
        """Build a selection that matches exactly the given asset IDs."""
        ids = sorted(set(asset_ids))
        return cls.covering(list(zip(ids, ids)))._replace(ids=ids)

    @classmethod
    def covering(cls, id_ranges: Sequence[tuple[int, int]]) -> AssetSelection:
        """Build a selection that covers the sorted ID ranges, excluding only the widest gaps between them."""
        gaps = [
            (last, first)
            for (_, last), (first, _) in pairwise(id_ranges)
            if first > last + 1
        ]
        widest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_ID_RANGES - 1]
        )
        return cls(
            list(
                batched(
                    [
                        id_ranges[0][0],
                        *chain.from_iterable(widest_gaps),
                        id_ranges[-1][1],
                    ],
                    2,
                )
            )
            if id_ranges
            else []
        )

    def condition(self, column: str) -> str:
        """Return the SQL predicate. Parquet skips pages per range, but uses only the min and max of a long IN list."""
        ranges_sql = " OR ".join(
            f"{column} >= {first:d} AND {column} <= {last:d}"
            for first, last in self.ranges
        )
        return (
            f"{id_in_predicate(column, self.ids)} AND ({ranges_sql})"
            if self.ids
            else f"({ranges_sql or '1 = 0'})"
        )


def id_in_predicate(column: str, ids: Iterable[int]) -> str:
    """Build a SQL ``IN`` predicate that matches ``column`` against the given IDs."""
    return f"{column} IN ({', '.join(f'{id_:d}' for id_ in ids)})"


class Source(ABC):
    """Base class for reading the tables in ``schemas.TABLES`` by name, with their declared schemas."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._assets: AssetSelection | None = None

    def only(self, assets: AssetSelection | Iterable[int]) -> Self:
        """Return a copy of this source that filters forecasts and readings to the given assets."""
        filtered_source = copy(self)
        filtered_source._assets = (
            assets if isinstance(assets, AssetSelection) else AssetSelection.of(assets)
        )
        return filtered_source

    def read(self, table: str, period: Period | None = None) -> DataFrame:
        """Read the table, optionally filtered to a period."""
        df = self._of_selected_assets(table, self._load(table, period))
        return df.filter(period.condition()) if period else df

    def validate(self, table: str) -> None:
        """Raise ``SchemaError`` if a declared column is missing or has the wrong type."""
        require_columns(table, self._stored_schema(table))

    @abstractmethod
    def _load(self, table: str, period: Period | None) -> DataFrame:
        """Load at least the rows in ``period``, a pushdown hint for sources that Spark cannot prune itself."""

    def _stored_schema(self, table: str) -> StructType:
        return self._load(table, None).schema

    def _of_selected_assets(self, table: str, df: DataFrame) -> DataFrame:
        has_asset_filter = self._assets is not None and table in ASSET_COLUMNS
        return (
            df.filter(self._assets.condition(ASSET_COLUMNS[table]))
            if has_asset_filter
            else df
        )


class ParquetSource(Source):
    """Reads each table from a ``<table>.parquet`` file or subfolder under a base folder."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder, self._validated = folder, set()

    def _load(self, table: str, period: Period | None) -> DataFrame:
        # Validate first: with an explicit schema, Spark would silently read missing columns as nulls.
        if table not in self._validated:
            self.validate(table)
            self._validated.add(table)
        return self.spark.read.schema(TABLES[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def _stored_schema(self, table: str) -> StructType:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet").schema


class CatalogSource(Source):
    """Reads tables from a database in the session catalog."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark)
        self.database = database

    def _load(self, table: str, period: Period | None) -> DataFrame:
        df = self.spark.table(f"{self.database}.{table}")
        require_columns(table, df.schema)
        ntz_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
        return df.withColumns({name: from_utc_ntz(name) for name in ntz_cols}).select(
            *TABLES[table].names
        )


class LakeSource(Source):
    """Reads the service's data lake copies of a client's tables, written by the load and ingest jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        cluster_cols = {
            table: (time_col, ASSET_COLUMNS.get(table, "asset_id"))
            for table, time_col in TIME_COLUMNS.items()
        }
        self._tables = {
            table: AppendTable(
                spark, f"{folder}/{table}", schema, cluster_cols.get(table, ())
            )
            for table, schema in TABLES.items()
        }

    def table(self, table: str) -> AppendTable:
        """Return the writable table with the given name."""
        return self._tables[table]

    def _load(self, table: str, period: Period | None) -> DataFrame:
        return self.table(table).read()


class CompositeSource(Source):
    """Reads the listed ``tables`` from a primary source, such as the lake, and all others from a default source."""

    def __init__(
        self, tables: Collection[str], primary_source: Source, default_source: Source
    ):
        super().__init__(default_source.spark)
        self.tables = tables
        self.own = primary_source
        self.rest = default_source

    def only(self, assets: AssetSelection | Iterable[int]) -> CompositeSource:
        primary_source = self.own.only(assets)
        return CompositeSource(
            self.tables, primary_source, self.rest.only(primary_source._assets)
        )

    def _load(self, table: str, period: Period | None) -> DataFrame:
        return (self.own if table in self.tables else self.rest).read(table, period)
