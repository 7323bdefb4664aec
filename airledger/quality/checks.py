"""Generic data quality checks. Each returns its violations, so an empty result means it passed."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.plans.staging import stg_airports, stg_flights, stg_ingestion_runs
from airledger.plans.star import FLIGHT_KEY, with_flight_key
from airledger.schemas import AUDIT_STATUSES, FLAG_COLUMNS
from airledger.sources.snapshot import read_table

# These columns are nullable in the raw table, but valid source data always populates them.
EXPECTED_COLUMNS = (
    "year",
    "month",
    "op_carrier_fl_num",
    "crs_dep_time",
    "distance",
    "source_file",
)


def any_null(columns: Collection[str]) -> Column:
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns) or "false")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `name` and `row_count` of each table."""
    counts = (
        df.agg(F.lit(name).alias("name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def find_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in `columns`, with that `column_name` prepended."""
    null_columns = F.array(*(F.when(F.isnull(name), name) for name in columns))
    violations = df.filter(any_null(columns)).select(
        F.explode(null_columns).alias("column_name"), "*"
    )
    return violations.filter("column_name IS NOT NULL")


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return duplicate keys with their `occurrences`. Keys containing a null are ignored."""
    return (
        df.filter(~any_null(key))
        .groupBy(*key)
        .agg(F.count("*").alias("occurrences"), *aggregates)
        .filter("occurrences > 1")
    )


def find_unaccepted_values(
    df: DataFrame, columns: Sequence[str], accepted: Collection
) -> DataFrame:
    """Return `column_name`, `value` and `occurrences` for non-null values not in `accepted`."""
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .filter(F.isnotnull("value") & ~F.col("value").isin(*accepted))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("occurrences"))
    )


def find_orphan_values(
    df: DataFrame, parents: Mapping[str, DataFrame], *aggregates: Column
) -> DataFrame:
    """Return `column_name`, `value` and `occurrences` for non-null foreign keys with no parent.

    `parents` maps each column to a single-column DataFrame of its parent keys. All columns are
    counted in one scan, and only their distinct values are joined.
    """
    labelled_keys = (keys.select(F.lit(name), "*") for name, keys in parents.items())
    parent_keys = reduce(DataFrame.union, labelled_keys).toDF("column_name", "value")
    id_columns = [name for name in df.columns if name not in parents]
    return (
        df.unpivot(id_columns, list(parents), "_column", "_value")
        .filter(F.isnotnull("_value"))
        .groupBy(F.col("_column").alias("column_name"), F.col("_value").alias("value"))
        .agg(F.count("*").alias("occurrences"), *aggregates)
        .join(parent_keys, ["column_name", "value"], "left_anti")
    )


def check_not_null(
    spark: SparkSession, snapshot: str, columns: Sequence[str] = EXPECTED_COLUMNS
) -> DataFrame:
    """Return raw flights with a null in a column that should always be populated."""
    return find_null_rows(read_table(spark, snapshot, "flights"), columns).select(
        "column_name",
        "fl_date",
        "op_unique_carrier",
        "op_carrier_fl_num",
        "origin",
        "dest",
    )


def check_unique(
    spark: SparkSession, snapshot: str, key: Sequence[str] = FLIGHT_KEY
) -> DataFrame:
    """Return duplicate flight keys and the number of distinct loads each appears in."""
    flights = with_flight_key(read_table(spark, snapshot, "flights"))
    return find_duplicate_keys(
        flights, key, F.count_distinct("loaded_at").alias("loads")
    )


def check_accepted_values(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return audit statuses other than ok and error, and flight flags other than 0 and 1."""
    statuses = find_unaccepted_values(
        stg_ingestion_runs(spark, snapshot), ["status"], AUDIT_STATUSES
    )
    flags = find_unaccepted_values(
        read_table(spark, snapshot, "flights"), FLAG_COLUMNS, (0.0, 1.0)
    )
    return (
        statuses.withColumnRenamed("value", "text_value")
        .unionByName(
            flags.withColumnRenamed("value", "number_value"), allowMissingColumns=True
        )
        .select("column_name", "text_value", "number_value", "occurrences")
    )


def check_relationships(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return carrier and airport codes missing from the lookups, with their flight date ranges."""
    carriers = read_table(spark, snapshot, "carrier_names").select("carrier_code")
    airports = stg_airports(spark, snapshot).select("iata_code")
    return find_orphan_values(
        stg_flights(spark, snapshot),
        {"op_unique_carrier": carriers, "origin": airports, "dest": airports},
        F.min("fl_date").alias("first_date"),
        F.max("fl_date").alias("last_date"),
    ).withColumnsRenamed({"value": "code", "occurrences": "flight_count"})
