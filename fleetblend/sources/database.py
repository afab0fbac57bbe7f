"""JDBC source and sink for a client's relational database."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import timedelta
from itertools import accumulate, batched, pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, timestamp_micros
from pyspark.sql.types import StructType

from fleetblend.functions.times import to_utc_ntz
from fleetblend.functions.values import nan_to_null
from fleetblend.sources.readers import Period, Source, id_in_predicate
from fleetblend.sources.schemas import (
    ASSET_COLUMNS,
    BIGINT,
    DOUBLE,
    STRING,
    TABLES,
    TIME_COLUMNS,
    TIMESTAMP,
)
from fleetblend.sources.tables import AppendTable, conform_to_schema

_ROWS_PER_ROUND_TRIP = 10_000
_ALL_ROWS = "1 = 1"

# Some databases reject IN lists longer than this.
_IDS_PER_STATEMENT = 1_000


@dataclass(frozen=True)
class ConnectionConfig:
    """Connection settings for a client's database.

    ``tables`` maps logical table names to their names in the database, such as ``data_lake.asset``.
    ``zoned_times`` indicates that time columns are ``TIMESTAMP WITH TIME ZONE``. Otherwise they hold naive
    UTC and are transferred as numbers and strings, since JDBC would apply each machine's local time zone.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)
    zoned_times: bool = False
    max_connections: int = 8


class DatabaseSource(Source):
    """Reads large tables in parallel, partitioned by asset IDs and time range, and writes through staging tables."""

    def __init__(self, spark: SparkSession, connection: ConnectionConfig):
        super().__init__(spark)
        self.connection = connection
        self._options = {"url": connection.url, **connection.properties}
        self._sql_types = {
            BIGINT: "BIGINT",
            DOUBLE: "DOUBLE PRECISION",
            STRING: "VARCHAR(32000)",
            TIMESTAMP: (
                "TIMESTAMP WITH TIME ZONE" if connection.zoned_times else "TIMESTAMP"
            ),
        }

    def execute(self, *statements: str) -> None:
        """Run the statements in one transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.connection.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.connection.url, properties)
        ) as conn:
            conn.setAutoCommit(False)
            try:
                with closing(conn.createStatement()) as cursor:
                    for statement in statements:
                        cursor.execute(statement)
                conn.commit()
            except BaseException:
                conn.rollback()
                raise

    def create_table(self, table: str, key: Sequence[str] = ()) -> None:
        """Create a table declared in ``TABLES`` for a new client, with an optional primary key."""
        self._create(self._name_of(table), table, key)

    def insert(self, table: str, df: DataFrame) -> None:
        """Insert rows atomically, storing NaN as null. Unlike ``merge``, this does not deduplicate task retries."""
        with self._staged(table, df) as select_clause:
            self.execute(
                f"INSERT INTO {self._name_of(table)} ({', '.join(TABLES[table].names)}) SELECT {select_clause}"
            )

    def merge(self, table: str, df: DataFrame, key: Sequence[str]) -> None:
        """Atomically upsert rows, one per key.

        Executors write to a staging table in parallel, and the database merges it in one statement.
        NaN is stored as null.
        """
        columns = TABLES[table].names
        batch_table = _new_staging_table_name()
        merge_condition = " AND ".join(f"stored.{name} = batch.{name}" for name in key)
        assignments = ", ".join(
            f"{name} = batch.{name}" for name in columns if name not in key
        )
        values = ", ".join(f"batch.{name}" for name in columns)
        self._create(batch_table, table)
        with self._dropping(batch_table), self._staged(table, df) as select_clause:
            self.execute(
                # Deduplicate, since a task that loses its executor just after committing writes its rows again on retry.
                f"INSERT INTO {batch_table} SELECT DISTINCT {select_clause}",
                f"MERGE INTO {self._name_of(table)} stored USING {batch_table} batch ON {merge_condition}"
                f" WHEN MATCHED THEN UPDATE SET {assignments}"
                f" WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({values})",
            )

    def _load(self, table: str, period: Period | None) -> DataFrame:
        columns = list(TABLES[table].names)
        time_exprs = {}
        for time_col in self._zoneless(table):
            seconds = f"{{fn hour({time_col})}} * 3600 + {{fn minute({time_col})}} * 60 + {{fn second({time_col})}}"
            columns += [
                f"CAST({time_col} AS DATE) AS {time_col}_day",
                f"{seconds} AS {time_col}_seconds",
            ]
            micros = f"unix_date({time_col}_day) * 86400000000 + floor({time_col}_seconds * 1e6 + 0.5)"
            time_exprs[time_col] = timestamp_micros(F.expr(micros))
        from_clause = f"{self._name_of(table)} WHERE {_padded_period_predicate(period) if period else _ALL_ROWS}"
        query = f"(SELECT {', '.join(columns)} FROM {from_clause}) selected"
        predicates = self._partitions(table, from_clause)
        properties = {
            **self.connection.properties,
            "fetchsize": str(_ROWS_PER_ROUND_TRIP),
        }
        df = self.spark.read.jdbc(
            self.connection.url, query, predicates=predicates, properties=properties
        )
        df = df.coalesce(self.connection.max_connections)
        return conform_to_schema(
            df.toDF(*map(str.lower, df.columns)).withColumns(time_exprs), TABLES[table]
        )

    def _stored_schema(self, table: str) -> StructType:
        return self._reader(f"SELECT * FROM {self._name_of(table)}").load().schema

    def _reader(self, query: str) -> DataFrameReader:
        reader = self.spark.read.format("jdbc").option(
            "fetchsize", _ROWS_PER_ROUND_TRIP
        )
        return reader.options(**self._options, dbtable=f"({query}) selected")

    def _of_selected_assets(self, table: str, df: DataFrame) -> DataFrame:
        return df

    def _partitions(self, table: str, from_clause: str) -> list[str]:
        """Build predicates that partition the selected assets' rows across JDBC connections."""
        asset_predicates, assets, asset_col = (
            [_ALL_ROWS],
            self._assets,
            ASSET_COLUMNS.get(table),
        )
        if assets is not None and asset_col:
            in_predicates = [
                id_in_predicate(asset_col, ids)
                for ids in batched(assets.ids or (), _IDS_PER_STATEMENT)
            ]
            asset_predicates = in_predicates or [assets.condition(asset_col)]
        time_col = TIME_COLUMNS.get(table)
        n_ranges = self.connection.max_connections // len(asset_predicates)
        if time_col is None or n_ranges < 2:
            return asset_predicates
        ranges = {
            predicate: self._time_ranges(
                time_col, f"{from_clause} AND {predicate}", n_ranges
            )
            for predicate in asset_predicates
        }
        return [
            f"{predicate} AND {time_range}"
            for predicate in asset_predicates
            for time_range in ranges[predicate]
        ]

    def _time_ranges(self, time_col: str, from_clause: str, n_ranges: int) -> list[str]:
        """Build time range predicates balanced by hourly row counts. This also mitigates skew from a large farm."""
        hours_query = f"SELECT CAST({time_col} AS DATE) AS on_day, {{fn hour({time_col})}} AS in_hour FROM {from_clause}"
        counts_reader = self._reader(
            f"SELECT on_day, in_hour, COUNT(*) AS n FROM ({hours_query}) hours GROUP BY on_day, in_hour"
        )
        hour_start = "format_string('%s %02d:00:00', string(on_day), int(in_hour))"
        hourly_counts = sorted(
            counts_reader.load().dropna().selectExpr(hour_start, "bigint(n)").collect()
        )
        totals = list(accumulate((n for _, n in hourly_counts), initial=0))
        split_indices = {
            bisect_left(totals, totals[-1] * part / n_ranges)
            for part in range(1, n_ranges)
        } - {0, len(hourly_counts)}
        return self.periods(
            time_col, [hourly_counts[index][0] for index in sorted(split_indices)]
        )

    def periods(self, time_col: str, boundaries: Sequence[str]) -> list[str]:
        """Build predicates that split a time column at ascending UTC boundaries. Every row matches exactly one.

        Connections may use different time zones, so boundaries for a zoned column include an explicit offset.
        """
        if not boundaries:
            return [_ALL_ROWS]
        if self.connection.zoned_times:
            bounds = [
                f"CAST('{boundary}+00:00' AS {self._sql_types[TIMESTAMP]})"
                for boundary in boundaries
            ]
        else:
            bounds = [self._parsed(f"'{boundary}'") for boundary in boundaries]
        inner_ranges = (
            f"{time_col} >= {lower} AND {time_col} < {upper}"
            for lower, upper in pairwise(bounds)
        )
        return [
            f"({time_col} < {bounds[0]} OR {time_col} IS NULL)",
            *inner_ranges,
            f"{time_col} >= {bounds[-1]}",
        ]

    @contextmanager
    def _staged(self, table: str, df: DataFrame) -> Iterator[str]:
        """Write to a temporary staging table and yield a ``<columns> FROM <table>`` clause that casts to the target types."""
        select_exprs = []
        staged_cols = []
        naive_time_cols = self._zoneless(table)
        for column in TABLES[table]:
            name = column.name
            if name in naive_time_cols:
                staged_cols.append(
                    coalesce(to_utc_ntz(name).cast("string"), lit("")).alias(name)
                )
                select_exprs.append(self._parsed(f"""NULLIF("{name}", '')"""))
            else:
                staged_cols.append(
                    nan_to_null(name) if column.dataType == DOUBLE else name
                )
                select_exprs.append(
                    f'CAST("{name}" AS {self._sql_types[column.dataType]})'
                )
        staging_table = _new_staging_table_name()
        df = conform_to_schema(df, TABLES[table]).select(*staged_cols)
        options = {
            "dbtable": staging_table,
            "batchsize": _ROWS_PER_ROUND_TRIP,
            "numPartitions": self.connection.max_connections,
        }
        if naive_time_cols:
            options["createTableColumnTypes"] = ", ".join(
                f"{time_col} VARCHAR(32)" for time_col in naive_time_cols
            )
        df.limit(0).write.save(format="jdbc", **options, **self._options)
        with self._dropping(staging_table):
            df.write.save(format="jdbc", mode="append", **options, **self._options)
            yield f"{', '.join(select_exprs)} FROM {staging_table}"

    @contextmanager
    def _dropping(self, temp_table: str) -> Iterator[None]:
        try:
            yield
        finally:
            self.execute(f"DROP TABLE {temp_table}")

    def _create(self, name: str, template_table: str, key: Sequence[str] = ()) -> None:
        column_defs = [
            f"{column.name} {self._sql_types[column.dataType]}"
            for column in TABLES[template_table]
        ]
        constraints = [f"PRIMARY KEY ({', '.join(key)})"] if key else []
        self.execute(f"CREATE TABLE {name} ({', '.join(column_defs + constraints)})")

    def _name_of(self, table: str) -> str:
        return self.connection.tables.get(table, table)

    def _zoneless(self, table: str) -> list[str]:
        time_cols = [
            column.name for column in TABLES[table] if column.dataType == TIMESTAMP
        ]
        return [] if self.connection.zoned_times else time_cols

    def _parsed(self, expr: str) -> str:
        # Derby's CAST shifts times that fall in a DST gap in the JVM's time zone; TIMESTAMP() does not.
        if self.connection.url.startswith("jdbc:derby:"):
            return f"TIMESTAMP({expr})"
        return f"CAST({expr} AS TIMESTAMP)"


def _padded_period_predicate(period: Period) -> str:
    """Build a period predicate padded by a day to allow for any database time zone. Spark applies the exact filter."""
    padding = timedelta(days=1)
    bounds = {">=": period.first - padding} | (
        {"<=": period.last + padding} if period.last else {}
    )
    return " AND ".join(
        f"{period.column} {op} CAST('{bound:%F %T}' AS TIMESTAMP)"
        for op, bound in bounds.items()
    )


def _new_staging_table_name() -> str:
    return f"staging_{uuid4().hex}"


@dataclass(frozen=True)
class DatabaseTable:
    """A database table with a primary key, which the batch jobs can use in place of a ``KeyedTable``.

    The database does not track which rows came from which write, so each batch is also saved to the ``journal`` folder.
    """

    database: DatabaseSource
    table: str
    key: Sequence[str]
    journal: str

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self.database.read(self.table)

    def upsert(self, df: DataFrame, *, is_even: bool = False) -> DataFrame:
        """Atomically upsert whole rows and return them. Rows are never shuffled, regardless of ``is_even``."""
        batch = AppendTable(
            self.database.spark, self.journal, TABLES[self.table]
        ).replace(df)
        self.database.merge(self.table, batch, self.key)
        return batch
