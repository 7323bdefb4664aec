"""The warehouse: Parquet tables under one root directory, registered in Spark's catalog.

Tables change only through `INSERT` and `INSERT OVERWRITE`. For a partitioned table, Spark stages
the new partitions and commits them once every task has succeeded, so a failed job or a lost
executor leaves existing rows intact. Plain Parquet has no locking: use a single writer per table.
"""

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from threading import Lock
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger import schemas, storage
from airledger.operators.merging import upsert_rows

RAW, STAGING, ANALYTICS, LIVE = LAYERS = ("raw", "staging", "analytics", "live")

Partition = int | date


class Partitioning(NamedTuple):
    """A partition column, its SQL type, and the SQL expression for its value (never null)."""

    column: str
    sql_type: str
    value: str


# YYYYMM, e.g. 202403. Flights without a valid period go to partition 0, which no load overwrites.
BY_REPORTING_PERIOD = Partitioning(
    "period",
    "int",
    "if(year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12, year * 100 + month, 0)",
)
BY_FLIGHT_MONTH = Partitioning("month_start", "date", "trunc(fl_date, 'month')")
BY_MONTH_START = Partitioning("month_start", "date", "month_start")


def period(year: int, month: int) -> Partition:
    """Return the raw flights partition value (YYYYMM) for a reporting month."""
    if not 1 <= month <= 12:
        raise ValueError(f"there is no month {month}")
    return year * 100 + month


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and physical layout.

    `defaults` holds SQL expressions for columns that a write omits. `rebalance` shuffles rows into
    evenly sized files; disable it if each task already writes to only a few partitions.
    """

    layer: str
    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    rebalance: bool = True


FLIGHTS = TableSpec(
    RAW,
    "flights",
    schemas.FLIGHTS,
    partitioning=BY_REPORTING_PERIOD,
    sort_by=("fl_date",),
    defaults={"source_file": "NULL", "loaded_at": "current_timestamp()"},
    rebalance=False,
)
WEATHER_DAILY = TableSpec(
    RAW,
    "weather_daily",
    schemas.WEATHER_DAILY,
    key=schemas.WEATHER_KEY,
    partitioning=Partitioning("weather_year", "int", "year(weather_date)"),
    defaults={"loaded_at": "current_timestamp()"},
    rebalance=False,
)
# Partitioned for safety rather than size: it lets an upsert overwrite the rows that it reads.
AIRPORTS = TableSpec(
    RAW,
    "airports",
    schemas.AIRPORTS,
    key=("iata_code",),
    partitioning=Partitioning("code_bucket", "int", "pmod(hash(iata_code), 2)"),
    defaults={"is_hub": "true"},
    rebalance=False,
)
INGESTION_RUNS = TableSpec(
    RAW, "ingestion_runs", schemas.INGESTION_RUNS, key=("run_id",)
)
CARRIER_NAMES = TableSpec(RAW, "carrier_names", schemas.CARRIER_NAMES)
RAW_TABLES = (FLIGHTS, WEATHER_DAILY, AIRPORTS, INGESTION_RUNS, CARRIER_NAMES)


class Table:
    """A Parquet table in the warehouse. Use `Warehouse.table` to get an instance."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, name: str, location: str
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.name = name
        self.location = location
        self._partition_by = [spec.partitioning.column] if spec.partitioning else []
        self._data_columns = [
            name for name in spec.schema.names if name not in self._partition_by
        ]
        if not spark.catalog.tableExists(name):
            self._register()

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        if partitions is not None:
            df = df.filter(F.col(self.spec.partitioning.column).isin(*partitions))
        return df.selectExpr(*self.spec.schema.names)

    def partitions(self) -> set[Partition]:
        """Taken from the catalog, which lists them like period=202403. Some may be empty."""
        if not self.spec.partitioning:
            return set()
        parse = date.fromisoformat if self.spec.partitioning.sql_type == "date" else int
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {parse(row.partition.split("=")[1]) for row in partition_rows}

    def partition_value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return F.expr(self.spec.partitioning.value)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values of the rows in `df`."""
        return set(df.agg(F.collect_set(self.partition_value())).first()[0])

    def gather_statistics(self) -> None:
        """Record the table's size in the catalog, without which Spark would never broadcast it."""
        self.spark.sql(f"ANALYZE TABLE {self.name} COMPUTE STATISTICS NOSCAN")

    def append(self, df: DataFrame) -> int:
        """Append `df` and return the number of rows written. Key uniqueness is not enforced."""
        row_count, _ = self._write(df, overwrite=False)
        return row_count

    def replace_partitions(
        self, df: DataFrame, clear_partitions: Collection[Partition] = ()
    ) -> int:
        """Overwrite the partitions present in `df` and return the number of rows written.

        Partitions in `clear_partitions` are truncated if they receive no rows.
        """
        row_count, written_partitions = self._write(df, overwrite=True)
        for partition in set(clear_partitions) - written_partitions:
            self._clear(partition)
        return row_count

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        """Truncate the given partitions and drop them from the catalog."""
        for partition in partitions:
            self._clear(partition)
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {self._clause(partition)}"
            )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the whole table and return the number of rows written."""
        return self.replace_partitions(df, self.partitions())

    def upsert(
        self, changes_df: DataFrame, discard: Collection[Partition] = ()
    ) -> None:
        """Upsert `changes_df`, which must have unique keys, by rewriting the affected partitions.

        Existing rows in the `discard` partitions are dropped in the same write. `changes_df` is
        evaluated several times, so checkpoint or cache it if it is expensive to compute.
        """
        existing_df = self.read(self.partitions_of(changes_df) - set(discard))
        self.replace_partitions(
            upsert_rows(existing_df, changes_df, self.spec.key), discard
        )

    def _write(self, df: DataFrame, overwrite: bool) -> tuple[int, set[Partition]]:
        """Write `df` and return the row count and the partitions written.

        Both metrics are observed in the final stage, where Spark counts a retried task only once.
        """
        df = self._conformed(df)
        if self.spec.rebalance:
            df = df.hint("rebalance", *self._partition_by)
        observation = Observation()
        partition_aggs = (
            F.collect_set(name).alias("partitions") for name in self._partition_by
        )
        df = df.observe(observation, F.count("*").alias("rows"), *partition_aggs)
        if self.spec.sort_by:
            df = df.sortWithinPartitions(*self._partition_by, *self.spec.sort_by)
        df.write.insertInto(self.name, overwrite=overwrite)
        metrics = observation.get
        return metrics["rows"], set(metrics.get("partitions", ()))

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the stored schema. A null in a non-nullable column fails the write."""
        source_exprs = dict(self.spec.defaults) | {name: name for name in df.columns}
        select_exprs = []
        for column in self.spec.schema:
            name = column.name
            expr = f"CAST({source_exprs.get(name, name)} AS {column.dataType.simpleString()})"
            if not column.nullable:
                expr = (
                    f"coalesce({expr}, raise_error('{self.spec.name}.{name} is null'))"
                )
            select_exprs.append(f"{expr} AS {name}")
        partition_exprs = (
            f"{self.spec.partitioning.value} AS {name}" for name in self._partition_by
        )
        return df.selectExpr(*select_exprs).selectExpr(
            *self._data_columns, *partition_exprs
        )

    def _clause(self, partition: Partition) -> str:
        return f"PARTITION ({self.spec.partitioning.column} = '{partition}')"

    def _clear(self, partition: Partition) -> None:
        empty_query = (
            f"SELECT {', '.join('NULL' for _ in self._data_columns)} WHERE false"
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {self._clause(partition)} {empty_query}"
        )

    def _register(self) -> None:
        """Register the table in the catalog and recover partitions written by earlier sessions.

        Dynamic partition overwrite must be set as a table option. `insertInto` ignores it as a
        writer option, and would then truncate every partition absent from the written data.
        """
        location_exists = storage.exists(self.spark, self.location)
        storage.make_folder(self.spark, self.location)
        schema = self.spec.schema
        partitioning = self.spec.partitioning
        columns = (
            f"{name} {schema[name].dataType.simpleString()}"
            for name in self._data_columns
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(columns)}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') LOCATION {_quote_sql_string(self.location)} "
            + (
                f"PARTITIONED BY ({partitioning.column} {partitioning.sql_type})"
                if partitioning
                else ""
            )
        )
        if location_exists and partitioning:
            self.spark.catalog.recoverPartitions(self.name)


class Warehouse:
    """The namespaces `raw`, `staging`, `analytics` and `live` under `root`, created if absent.

    `prefix` is prepended to each namespace so that several warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        if prefix and not prefix.isidentifier():
            raise ValueError(f"the prefix {prefix!r} is not a plain name")
        self.spark = spark
        self.root = storage.qualify_path(spark, root)
        self.prefix = prefix
        self._registering = Lock()
        for layer in LAYERS:
            namespace = prefix + layer
            location = f"{self.root}/{layer}"
            if not spark.catalog.databaseExists(namespace):
                spark.sql(
                    f"CREATE DATABASE {namespace} LOCATION {_quote_sql_string(location)}"
                )
                continue
            existing_uri = unquote(spark.catalog.getDatabase(namespace).locationUri)
            if storage.qualify_path(spark, existing_uri) != location:
                raise ValueError(
                    f"the namespace {namespace} lies in {existing_uri}; use another prefix"
                )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse in shared storage."""
        return cls(
            spark,
            storage.new_temp_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex}_",
        )

    def full_name(self, layer: str, name: str) -> str:
        return f"{self.prefix}{layer}.{name}"

    def holds(self, layer: str, name: str) -> bool:
        """Return whether the table exists in storage, from this or an earlier session."""
        return storage.exists(self.spark, self._location(layer, name))

    def table(self, spec: TableSpec) -> Table:
        """Get or create the table described by `spec`."""
        table_id = spec.layer, spec.name
        with self._registering:
            return Table(
                self.spark, spec, self.full_name(*table_id), self._location(*table_id)
            )

    def raw_tables(self) -> dict[str, DataFrame]:
        """Read the models' raw source tables, creating any that are missing."""
        return {spec.name: self.table(spec).read() for spec in RAW_TABLES}

    def model_table(self, name: str, schema: StructType) -> Table:
        """Get or create an analytics table. The fact table and marts are partitioned by month."""
        layout = {}
        if "fl_date" in schema.names:
            layout = {
                "partitioning": BY_FLIGHT_MONTH,
                "sort_by": ("fl_date",),
                "rebalance": False,
            }
        elif "month_start" in schema.names:
            layout = {"partitioning": BY_MONTH_START}
        return self.table(TableSpec(ANALYTICS, name, schema, **layout))

    def published(self, name: str) -> DataFrame | None:
        """Read an analytics table, or return None if it is not in the catalog."""
        full_name = self.full_name(ANALYTICS, name)
        return (
            self.spark.table(full_name)
            if self.spark.catalog.tableExists(full_name)
            else None
        )

    def publish_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an analytics table, including its schema, and read it back."""
        existing_df = self.published(name)
        if existing_df is not None and _get_stored_columns(
            existing_df
        ) != _get_stored_columns(df):
            self.spark.sql(f"DROP TABLE {self.full_name(ANALYTICS, name)}")
        table = self.model_table(name, df.schema)
        table.replace(df)
        return table.read()

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a staging view and read it back."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.full_name(STAGING, name)} AS {query}"
        )
        return self.spark.table(self.full_name(STAGING, name))

    def _location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}.parquet"


def _get_stored_columns(model: DataFrame) -> list[tuple[str, str]]:
    """Return column names and types, excluding the month partition (stored in directory names)."""
    return model.drop(BY_MONTH_START.column).dtypes


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
