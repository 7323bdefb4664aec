"""Data quality checks that the warehouse models must pass."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.errors import FailedChecksError
from airledger.plans.models import STAGES, Model
from airledger.quality.checks import (
    find_null_rows,
    find_orphan_values,
    find_duplicate_keys,
    find_unaccepted_values,
)
from airledger.schemas import AUDIT_STATUSES
from airledger.session import create_literal_df, run_concurrently
from airledger.sources.snapshot import read_table
from airledger.storage import checkpoint
from airledger.warehouse import RAW_TABLES


@dataclass(frozen=True)
class Checks:
    """A model's checks by type. `relationships` maps a column to its parent model and key."""

    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    accepted_values: Mapping[str, Collection] = field(default_factory=dict)
    relationships: Mapping[str, tuple[str, str]] = field(default_factory=dict)


CHECKS = {
    "stg_flights": Checks(not_null=("fl_date", "origin", "dest", "op_unique_carrier")),
    "stg_weather_daily": Checks(not_null=("airport_iata", "weather_date")),
    "stg_airports": Checks(not_null=("iata_code",), unique=("iata_code",)),
    "stg_ingestion_runs": Checks(
        not_null=("source_name", "status", "row_count"),
        accepted_values={"status": AUDIT_STATUSES},
    ),
    "dim_date": Checks(not_null=("date_day",), unique=("date_day",)),
    "dim_carrier": Checks(not_null=("carrier_code",), unique=("carrier_code",)),
    "dim_airport": Checks(not_null=("iata_code",), unique=("iata_code",)),
    "fct_flights": Checks(
        not_null=("fl_date", "carrier_code", "origin_airport", "dest_airport"),
        relationships={
            "carrier_code": ("dim_carrier", "carrier_code"),
            "origin_airport": ("dim_airport", "iata_code"),
            "dest_airport": ("dim_airport", "iata_code"),
        },
    ),
    "mart_carrier_reliability": Checks(
        not_null=("carrier_code", "month_start", "flight_count")
    ),
    "mart_airport_ops": Checks(not_null=("airport_iata", "month_start")),
    "mart_route_performance": Checks(not_null=("origin_airport", "dest_airport")),
    "mart_weather_impact": Checks(not_null=("weather_bucket",)),
}

_DIMENSIONS = ("dim_date", "dim_carrier", "dim_airport")
# All columns of the two flight-grain models that checks use, directly or via downstream models.
_CHECKED_COLUMNS = {
    "stg_flights": CHECKS["stg_flights"].not_null,
    "fct_flights": (*CHECKS["fct_flights"].not_null, "origin_weather_bucket"),
}
# Holds the number of source rows that a pre-aggregated row represents.
_WEIGHT_COLUMN = "row_weight"
_FAILURE_COUNTS_SCHEMA = (
    "model string, column_name string, check_name string, failures long"
)


def run_checks(
    relations: Mapping[str, DataFrame], checks: Mapping[str, Checks] = CHECKS
) -> DataFrame:
    """Return one row per model, column and check, with its `failures` and pass/fail `status`.

    `not_null` and `relationships` count rows; `unique` and `accepted_values` count distinct values.
    A relationship whose parent model is not in `relations` is skipped and reports no failures.
    """
    spark = next(iter(relations.values())).sparkSession
    zero_counts = [
        (model, column, check_name, 0)
        for model, model_checks in checks.items()
        for check_name, columns in vars(model_checks).items()
        for column in columns
    ]

    def build_queries(model: str) -> list[DataFrame]:
        return [
            failures.select(F.lit(model), "column_name", F.lit(check_name), "failures")
            for check_name, failures in _iter_check_failures(
                relations[model], checks[model], relations
            )
        ]

    # Planning this many small queries takes as long as running them, so plan them concurrently.
    queries = chain(
        *run_concurrently(spark, [partial(build_queries, model) for model in checks])
    )
    return (
        reduce(
            DataFrame.union,
            queries,
            create_literal_df(spark, zero_counts, _FAILURE_COUNTS_SCHEMA),
        )
        .groupBy("model", "column_name", "check_name")
        .agg(F.sum("failures").alias("failures"))
        .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
    )


def failed_checks(
    relations: Mapping[str, DataFrame], models: Iterable[str]
) -> dict[str, list[str]]:
    """Run the checks for `models` in one query and return the failure messages by model."""
    checks = {model: CHECKS[model] for model in models if model in CHECKS}
    return _collect_failures(run_checks(relations, checks)) if checks else {}


def require_passing(report: DataFrame) -> None:
    """Raise if any check in the `run_checks` report failed, so that publishing can be aborted."""
    if failures := _collect_failures(report):
        raise FailedChecksError(
            "; ".join(
                f"{model}: {', '.join(messages)}"
                for model, messages in failures.items()
            )
        )


def _collect_failures(report: DataFrame) -> dict[str, list[str]]:
    failures = defaultdict(list)
    for model, column, check_name, count, _ in sorted(
        report.filter("status = 'fail'").collect()
    ):
        failures[model].append(f"{column} fails {check_name} ({count})")
    return dict(failures)


def _iter_check_failures(
    df: DataFrame, checks: Checks, relations: Mapping[str, DataFrame]
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each check's name and a DataFrame containing `column_name` and `failures`."""
    single_failure_exprs = ("column_name", "1 AS failures")
    weight = _row_weight(df)
    if checks.not_null:
        yield "not_null", find_null_rows(df, checks.not_null).withColumn(
            "failures", weight
        )
    for name in checks.unique:
        duplicates = find_duplicate_keys(df, [name], F.lit(name).alias("column_name"))
        yield "unique", duplicates.selectExpr(*single_failure_exprs)
    for name, accepted in checks.accepted_values.items():
        yield "accepted_values", find_unaccepted_values(
            df, [name], accepted
        ).selectExpr(*single_failure_exprs)
    parents = {
        name: relations[model].select(key)
        for name, (model, key) in checks.relationships.items()
        if model in relations
    }
    if parents:
        yield "relationships", find_orphan_values(
            df, parents, F.sum(weight).alias("failures")
        )


def check_models(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the models from `raw_tables` and apply `run_checks`, without publishing them.

    Flights are scanned once and pre-aggregated into counts by the columns that the checks depend
    on. The models are then built from those counts.
    """
    relations, spark = dict(raw_tables), raw_tables["flights"].sparkSession

    def build_model(model: Model) -> DataFrame:
        df = model.define(relations)
        if model.name in _CHECKED_COLUMNS:
            return _aggregate_to_weighted_rows(df, _CHECKED_COLUMNS[model.name])
        return checkpoint(df) if model.name in _DIMENSIONS else df

    for stage in STAGES:
        tasks = {
            model.name: partial(build_model, model)
            for model in stage
            if model.name in CHECKS
        }
        relations |= zip(tasks, run_concurrently(spark, [*tasks.values()]))
    return run_checks(relations)


def _row_weight(df: DataFrame) -> Column:
    return F.col(_WEIGHT_COLUMN) if _WEIGHT_COLUMN in df.columns else F.lit(1)


def _aggregate_to_weighted_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one weighted row per combination of `columns`, with the other columns set to null."""
    counts = checkpoint(
        df.groupBy(*columns).agg(F.sum(_row_weight(df)).alias(_WEIGHT_COLUMN))
    )
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in df.drop(*counts.columns).dtypes
    )
    return counts.selectExpr("*", *null_exprs)


def quality_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report failure counts for all warehouse checks. Every check runs even if others fail."""
    return check_models(
        {spec.name: read_table(spark, snapshot, spec.name) for spec in RAW_TABLES}
    )
