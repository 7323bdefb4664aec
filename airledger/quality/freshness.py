"""Source freshness checks for the raw tables."""

import logging
from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.errors import StaleSourceError
from airledger.sources.snapshot import REPORT_TIME, read_table

log = logging.getLogger(__name__)

WARN_AFTER = timedelta(hours=24)
ERROR_AFTER = timedelta(days=7)

_MICROSECOND = timedelta(microseconds=1)


def check_freshness(
    tables: Mapping[str, DataFrame],
    now: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return each table's latest `loaded_at`, age in hours and `status` (pass, warn or error).

    An age equal to a threshold does not breach it. An empty table is an error.
    """
    latest_loads = (
        df.agg(
            F.lit(name).alias("source_table"), F.max("loaded_at").alias("max_loaded_at")
        )
        for name, df in tables.items()
    )
    age_micros = F.unix_micros(F.lit(now)) - F.unix_micros("max_loaded_at")
    status = (
        F.when(
            age_micros.isNull() | (age_micros > error_after // _MICROSECOND), "error"
        )
        .when(age_micros > warn_after // _MICROSECOND, "warn")
        .otherwise("pass")
    )
    age_hours = age_micros / (timedelta(hours=1) // _MICROSECOND)
    return reduce(DataFrame.union, latest_loads).withColumns(
        {"age_hours": age_hours, "status": status}
    )


def require_fresh(report: DataFrame) -> None:
    """Raise if the `check_freshness` report contains an error. Warnings are only logged."""
    violations = report.filter("status != 'pass'").collect()
    for row in violations:
        log.warning("%s was last loaded at %s", row.source_table, row.max_loaded_at)
    if stale_tables := [
        row.source_table for row in violations if row.status == "error"
    ]:
        raise StaleSourceError(
            f"too old or empty to build on: {', '.join(stale_tables)}"
        )


def source_freshness(
    spark: SparkSession,
    snapshot: str,
    now: datetime = REPORT_TIME,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Report the freshness of the raw flight and weather tables."""
    tables = {
        name: read_table(spark, snapshot, name) for name in ("flights", "weather_daily")
    }
    return check_freshness(tables, now, warn_after, error_after)
