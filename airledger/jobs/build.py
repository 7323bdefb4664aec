"""Build and test the warehouse models from the raw tables."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airledger.errors import FailedChecksError
from airledger.plans.models import MODELS, STAGES, Model, define_models
from airledger.plans.staging import DEFAULT_THRESHOLDS, Thresholds, build_view_queries
from airledger.quality.checks import row_counts
from airledger.quality.model_checks import failed_checks
from airledger.session import create_literal_df, run_concurrently
from airledger.warehouse import CARRIER_NAMES, RAW_TABLES, WEATHER_DAILY, Warehouse

log = logging.getLogger(__name__)

_OUTCOMES_SCHEMA = (
    "model string, schema_name string, kind string, status string, failed_checks int"
)


@dataclass(frozen=True)
class ModelResult:
    """A model's published data and failed checks. `rows` is None if the model was skipped."""

    model: Model
    rows: DataFrame | None
    failed_checks: Sequence[str]

    @property
    def is_built(self) -> bool:
        return self.rows is not None


@dataclass(frozen=True)
class BuildResult:
    """Results for all models, in build order."""

    results: Sequence[ModelResult]

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per model with its `status`, `row_count` and `failed_checks` count."""
        outcomes = [
            (
                result.model.name,
                result.model.layer,
                result.model.kind,
                "built" if result.is_built else "skipped",
                len(result.failed_checks) if result.is_built else None,
            )
            for result in self.results
        ]
        built_models = {
            result.model.name: result.rows for result in self.results if result.is_built
        }
        return (
            create_literal_df(spark, outcomes, _OUTCOMES_SCHEMA)
            .join(
                row_counts(built_models).withColumnRenamed("name", "model"),
                "model",
                "left",
            )
            .select(
                "model", "schema_name", "kind", "status", "row_count", "failed_checks"
            )
        )

    def problems(self) -> list[str]:
        return [
            f"{result.model.name}: {', '.join(result.failed_checks) or 'skipped'}"
            for result in self.results
            if result.failed_checks or not result.is_built
        ]

    def require_sound(self) -> None:
        """Raise if a check failed or a model was skipped."""
        if problems := self.problems():
            raise FailedChecksError("; ".join(problems))


def build_models(
    warehouse: Warehouse,
    carrier_names: DataFrame | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> BuildResult:
    """Publish the staging views and fully refresh the dimensions, fact table and marts.

    If given, `carrier_names` overwrites the lookup table first. Marts read the stored fact table.
    """

    def replace_table(model: Model, relations: Mapping[str, DataFrame]) -> DataFrame:
        return warehouse.publish_table(model.name, model.define(relations))

    if carrier_names is not None:
        warehouse.table(CARRIER_NAMES).replace(carrier_names)
    return publish_models(warehouse, replace_table, thresholds)


def publish_models(
    warehouse: Warehouse,
    write_table: Callable[[Model, Mapping[str, DataFrame]], DataFrame],
    thresholds: Thresholds,
) -> BuildResult:
    """Publish the views, and call `write_table` to write each table and read it back.

    Models within a stage are published concurrently and then checked. If a model fails a check,
    its downstream models are skipped and keep their existing data.
    """
    warehouse.table(WEATHER_DAILY).gather_statistics()
    relations, view_queries = warehouse.raw_tables(), _view_queries(
        warehouse, thresholds
    )
    failures: dict[str, list[str]] = {}

    def publish(model: Model) -> DataFrame:
        if model.kind == "view":
            return warehouse.publish_view(model.name, view_queries[model.name])
        return write_table(model, relations)

    for stage in STAGES:
        valid_inputs = relations.keys() - failures.keys()
        tasks = {
            m.name: partial(publish, m)
            for m in stage
            if valid_inputs.issuperset(m.inputs)
        }
        relations |= zip(tasks, run_concurrently(warehouse.spark, [*tasks.values()]))
        failures |= failed_checks(relations, tasks.keys())

    result = BuildResult(
        [
            ModelResult(m, relations.get(m.name), failures.get(m.name, []))
            for m in MODELS
        ]
    )
    for problem in result.problems():
        log.warning(problem)
    return result


def attach_models(
    warehouse: Warehouse, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> None:
    """Register the raw tables, views and built tables in the catalog without writing data.

    A session without a metastore must call this before querying models built by another session.
    """
    empty_models = define_models(
        {name: df.limit(0) for name, df in warehouse.raw_tables().items()}
    )
    warehouse.table(WEATHER_DAILY).gather_statistics()
    view_queries = _view_queries(warehouse, thresholds)
    for model in MODELS:
        if warehouse.spark.catalog.tableExists(
            warehouse.full_name(model.layer, model.name)
        ):
            continue
        if model.kind == "view":
            warehouse.publish_view(model.name, view_queries[model.name])
        elif warehouse.holds(model.layer, model.name):
            warehouse.model_table(model.name, empty_models[model.name].schema)


def _view_queries(warehouse: Warehouse, thresholds: Thresholds) -> Mapping[str, str]:
    layers = {relation.name: relation.layer for relation in (*RAW_TABLES, *MODELS)}
    return build_view_queries(
        lambda name: warehouse.full_name(layers[name], name), thresholds
    )
