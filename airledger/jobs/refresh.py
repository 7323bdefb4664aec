"""The end-to-end batch pipeline, from landing zone files to published marts."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from itertools import chain, repeat
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.errors import DataError
from airledger.jobs.build import BuildResult, build_models
from airledger.jobs.flights import YearLoad, load_flight_year
from airledger.jobs.validation import require_sources, source_coverage
from airledger.jobs.weather import reload_weather_year
from airledger.plans.models import MARTS
from airledger.quality.freshness import check_freshness, require_fresh
from airledger.session import create_literal_df
from airledger.sources.landing import Landing
from airledger.sources.weather import DeliveryResult
from airledger.warehouse import FLIGHTS, WEATHER_DAILY, Warehouse

log = logging.getLogger(__name__)

_STACKED_MARTS_SCHEMA = (
    "mart string, subject string, dest_airport string, month_start date, "
    "flight_count long, avg_arr_delay_min double, on_time_rate double"
)


@dataclass(frozen=True)
class RefreshResult:
    """The result of each stage of a pipeline run."""

    flights: YearLoad
    weather: DeliveryResult
    build: BuildResult


def refresh_warehouse(
    warehouse: Warehouse,
    landing: Landing,
    year: int,
    now: datetime,
    require_weather: bool = False,
    retries: int = 2,
    retry_delay: timedelta = timedelta(minutes=2),
) -> RefreshResult:
    """Validate the landed files, load flights and weather, check freshness and build the models.

    Raises without publishing if no month is ready or a source is stale. A rejected month or weather
    load is reported but does not stop the run. Every stage is safe to rerun, as is the pipeline as
    a whole, so failures other than data errors are retried. A retry of the flight load skips the
    months that are already complete.
    """
    run_stage = partial(with_retries, retries=retries, delay=retry_delay)
    run_stage(lambda: require_sources(source_coverage(landing, year, require_weather)))
    is_retry = chain([False], repeat(True))
    flights = run_stage(
        lambda: load_flight_year(warehouse, landing, year, now, resume=next(is_retry))
    )
    weather = run_stage(lambda: reload_weather_year(warehouse, landing, year, now))
    run_stage(lambda: require_fresh(raw_freshness(warehouse, now)))
    build = run_stage(lambda: build_models(warehouse, landing.carrier_names()))
    return RefreshResult(flights, weather, build)


def with_retries(action: Callable[[], Any], retries: int, delay: timedelta) -> Any:
    """Run `action`, retrying up to `retries` times on any error except `DataError`."""
    for _ in range(retries):
        try:
            return action()
        except DataError:
            raise
        except Exception:
            log.exception("a stage failed, and is tried again in %s", delay)
            time.sleep(delay.total_seconds())
    return action()


def raw_freshness(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Check the freshness of the raw flights and weather tables."""
    tables = {
        spec.name: warehouse.table(spec).read() for spec in (FLIGHTS, WEATHER_DAILY)
    }
    return check_freshness(tables, now)


def published_marts(warehouse: Warehouse) -> DataFrame:
    """Union the measures common to all marts. The result is empty before the first build.

    `subject` is a mart's first key column. `dest_airport` is an empty string except for routes.
    """
    union_df = create_literal_df(warehouse.spark, [], _STACKED_MARTS_SCHEMA)
    for model in MARTS:
        if (mart := warehouse.published(model.name)) is not None:
            label_cols = {"mart": F.lit(model.name), "subject": F.col(mart.columns[0])}
            if "dest_airport" not in mart.columns:
                label_cols["dest_airport"] = F.lit("")
            union_df = union_df.union(
                mart.withColumns(label_cols).select(*union_df.columns)
            )
    return union_df
