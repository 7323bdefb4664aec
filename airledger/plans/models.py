"""Registry of the thirteen warehouse models and their dependencies."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airledger.plans import marts, staging, star
from airledger.warehouse import ANALYTICS, STAGING


@dataclass(frozen=True)
class Model:
    """A staging view or an analytics table: `function` applied to raw tables or other models."""

    name: str
    layer: str
    function: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    @property
    def kind(self) -> str:
        return "view" if self.layer == STAGING else "table"

    def define(self, relations: Mapping[str, DataFrame]) -> DataFrame:
        return self.function(*(relations[name] for name in self.inputs))


MARTS = (
    Model(
        "mart_carrier_reliability",
        ANALYTICS,
        marts.carrier_reliability,
        ("fct_flights",),
    ),
    Model("mart_airport_ops", ANALYTICS, marts.airport_operations, ("fct_flights",)),
    Model(
        "mart_route_performance", ANALYTICS, marts.route_performance, ("fct_flights",)
    ),
    Model("mart_weather_impact", ANALYTICS, marts.weather_impact, ("fct_flights",)),
)

# Stages are in dependency order: a model's upstream models are all in earlier stages.
STAGES = (
    (
        Model("stg_flights", STAGING, staging.stage_flights, ("flights",)),
        Model("stg_weather_daily", STAGING, staging.stage_weather, ("weather_daily",)),
        Model("stg_airports", STAGING, staging.stage_airports, ("airports",)),
        Model("stg_ingestion_runs", STAGING, staging.stage_runs, ("ingestion_runs",)),
    ),
    (
        Model(
            "int_flights_enriched",
            STAGING,
            staging.attach_origin_weather,
            ("stg_flights", "stg_weather_daily"),
        ),
        Model("dim_date", ANALYTICS, star.date_dimension, ("stg_flights",)),
        Model(
            "dim_carrier",
            ANALYTICS,
            star.carrier_dimension,
            ("stg_flights", "carrier_names"),
        ),
        Model(
            "dim_airport",
            ANALYTICS,
            star.airport_dimension,
            ("stg_flights", "stg_airports"),
        ),
        Model(
            "fct_flights",
            ANALYTICS,
            star.flight_fact,
            ("stg_flights", "stg_weather_daily"),
        ),
    ),
    MARTS,
)
MODELS = tuple(model for stage in STAGES for model in stage)


def define_models(raw_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the raw tables and all models keyed by name, without publishing them."""
    relations = dict(raw_tables)
    for model in MODELS:
        relations[model.name] = model.define(relations)
    return relations
