"""Incremental model refresh after a restatement."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from airledger.functions.calendar import in_month, month_label, month_start
from airledger.jobs.build import (
    BuildResult,
    ModelResult,
    attach_models,
    build_models,
    publish_models,
)
from airledger.jobs.flights import restate_month
from airledger.plans import staging, star
from airledger.plans.marts import route_performance
from airledger.plans.models import MARTS, Model
from airledger.plans.staging import DEFAULT_THRESHOLDS, Thresholds
from airledger.session import create_literal_df
from airledger.sources.records import build_month_batch
from airledger.warehouse import (
    ANALYTICS,
    FLIGHTS,
    WEATHER_DAILY,
    TableSpec,
    Warehouse,
    period,
)

# The months whose flights have changed, but whose marts have not been refreshed yet.
STALE_MONTHS = TableSpec(
    ANALYTICS, "stale_months", StructType([StructField("month_start", DateType())])
)

FACT = "fct_flights"
CARRIER_MART = "mart_carrier_reliability"
ROUTE_MART = "mart_route_performance"

# Maps each month-partitioned model to its (date column, delay column).
_MONTHLY_MODEL_COLUMNS = {FACT: ("fl_date", "arr_delay")} | {
    mart.name: ("month_start", "avg_arr_delay_min") for mart in MARTS
}


@dataclass(frozen=True)
class RestatementResult:
    """The calendar `months` affected by a restatement, and the build result for all models."""

    months: Sequence[date]
    build: BuildResult

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return each model's row count and delay sum, overall and by month, and failed checks."""
        outcomes = [
            (
                result.model.name,
                "ALL",
                len(result.failed_checks) if result.is_built else None,
            )
            for result in self.build.results
        ]
        checks = create_literal_df(
            spark, outcomes, "model string, period string, failed_checks int"
        )
        totals = (
            reduce(
                DataFrame.union,
                (_compute_period_totals(r) for r in self.build.results if r.is_built),
            )
            .withColumn(
                "period", F.expr("explode(array_distinct(array(period, 'ALL')))")
            )
            .groupBy("model", "period")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("delay_sum").alias("delay_sum"),
            )
        )
        is_affected = F.col("period").isin(
            [month.isoformat()[:7] for month in self.months]
        )
        return totals.join(checks, ["model", "period"], "full").select(
            "model",
            "period",
            F.expr(
                "coalesce(row_count, if(failed_checks IS NULL, NULL, 0)) AS row_count"
            ),
            "delay_sum",
            F.when(F.col("period") != "ALL", is_affected).alias("refreshed"),
            "failed_checks",
        )


def restate_and_refresh(
    warehouse: Warehouse, records: DataFrame, year: int, month: int, now: datetime
) -> RestatementResult:
    """Restate a reporting month, then refresh and test the models for the affected months."""
    affected_months = _restate(warehouse, records, year, month, now)
    build = refresh_models(warehouse, affected_months)
    if all(
        result.is_built
        for result in build.results
        if result.model.name in _MONTHLY_MODEL_COLUMNS
    ):
        _clear_stale_months(warehouse)
    return RestatementResult(affected_months, build)


def refresh_models(
    warehouse: Warehouse,
    months: Collection[date],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> BuildResult:
    """Overwrite the fact and mart partitions for `months`, and rebuild the dimensions.

    Models are checked and skipped as in a full build. Dimension keys for the other months are
    derived from the marts, so only the checks scan all flights, and only their key columns. Falls
    back to a full build if the models have never been built.
    """
    if not all(warehouse.holds(ANALYTICS, name) for name in _MONTHLY_MODEL_COLUMNS):
        return build_models(warehouse, thresholds=thresholds)
    if any(warehouse.published(name) is None for name in _MONTHLY_MODEL_COLUMNS):
        attach_models(warehouse, thresholds)

    flights = staging.stage_flights(
        _filter_to_months(warehouse.table(FLIGHTS).read(), months), thresholds
    )
    raw_weather = warehouse.table(WEATHER_DAILY).read({month.year for month in months})
    weather = staging.stage_weather(
        _filter_to_months(raw_weather, months, "weather_date"), thresholds
    )
    other_month_keys = _keys_in_other_months(warehouse, months)

    def write_table(model: Model, relations: Mapping[str, DataFrame]) -> DataFrame:
        if model.name in other_month_keys:
            keys = other_month_keys[model.name]
            overrides = {
                "stg_flights": keys.union(star.to_legs(flights).select(keys.columns))
            }
            return warehouse.publish_table(
                model.name, model.define({**relations, **overrides})
            )
        if model.name == FACT:
            df = model.function(flights, weather)
        else:
            df = model.function(
                warehouse.model_table(FACT, relations[FACT].schema).read(months)
            )
        table = warehouse.model_table(model.name, df.schema)
        table.replace_partitions(df, months)
        return table.read()

    return publish_models(warehouse, write_table, thresholds)


def restate_route_mart(
    warehouse: Warehouse, records: DataFrame, year: int, month: int, now: datetime
) -> DataFrame:
    """Restate a month, and rebuild only the affected route mart partitions from the raw flights.

    Returns the full mart, with `refreshed` set to true for the rebuilt months.
    """
    affected_months = _restate(warehouse, records, year, month, now)
    flights = staging.stage_flights(
        _filter_to_months(warehouse.table(FLIGHTS).read(), affected_months)
    )
    routes = route_performance(star.to_legs(flights))
    mart = warehouse.model_table(ROUTE_MART, routes.schema)
    mart.replace_partitions(routes, affected_months)
    if not warehouse.holds(ANALYTICS, FACT):
        _clear_stale_months(warehouse)
    return mart.read().withColumn(
        "refreshed", F.col("month_start").isin(affected_months)
    )


def _restate(
    warehouse: Warehouse, records: DataFrame, year: int, month: int, now: datetime
) -> list[date]:
    """Restate a reporting month, and return the calendar months whose models are stale.

    A late-arriving record's reporting month differs from its flight month, so several months may
    be affected. They are persisted before the old rows are overwritten, because a rerun after a
    failure could no longer derive them.
    """
    existing_df = warehouse.table(FLIGHTS).read([period(year, month)])
    affected_df = existing_df.unionByName(build_month_batch(records, year, month, now))
    stale_months = warehouse.table(STALE_MONTHS)
    stale_months.append(affected_df.select(month_start()).distinct())
    restate_month(warehouse, records, year, month, now)
    return sorted(row.month_start for row in stale_months.read().distinct().collect())


def _clear_stale_months(warehouse: Warehouse) -> None:
    warehouse.table(STALE_MONTHS).replace(
        create_literal_df(warehouse.spark, [], STALE_MONTHS.schema)
    )


def _filter_to_months(
    rows: DataFrame, months: Collection[date], day: str = "fl_date"
) -> DataFrame:
    """Filter to rows dated in `months`, from any load. Files outside those dates are skipped."""
    return rows.filter(
        reduce(or_, (in_month(month, day) for month in months), F.lit(False))
    )


def _keys_in_other_months(
    warehouse: Warehouse, months: Collection[date]
) -> dict[str, DataFrame]:
    """Return the keys that each dimension must retain for flights outside `months`."""
    is_other_month = ~F.col("month_start").isin(*months)
    carriers = warehouse.published(CARRIER_MART).filter(is_other_month)
    boundary_months = carriers.agg(F.min("month_start"), F.max("month_start")).first()
    boundary_flights = warehouse.published(FACT).filter(
        F.col("month_start").isin(*boundary_months)
    )
    return {
        "dim_date": boundary_flights.select("fl_date"),
        "dim_carrier": carriers.select("carrier_code"),
        "dim_airport": warehouse.published(ROUTE_MART)
        .filter(is_other_month)
        .select(*star.ROUTE),
    }


def _compute_period_totals(result: ModelResult) -> DataFrame:
    date_col, delay_expr = _MONTHLY_MODEL_COLUMNS.get(
        result.model.name, (None, "double(NULL)")
    )
    label = month_label(date_col) if date_col else F.lit("ALL")
    return result.rows.groupBy(
        F.lit(result.model.name).alias("model"), label.alias("period")
    ).agg(F.count("*").alias("row_count"), F.sum(F.expr(delay_expr)).alias("delay_sum"))
