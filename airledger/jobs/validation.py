"""Landing zone validation that runs before any data is written."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.errors import MissingSourceError
from airledger.session import create_literal_df
from airledger.sources import archives
from airledger.sources.landing import Landing

MONTHS = range(1, 13)

_COVERAGE_SCHEMA = (
    "year int, month int, files long, ready_files long, "
    "ready boolean, weather_present boolean, passed boolean"
)


def source_coverage(
    landing: Landing, year: int, require_weather: bool = False
) -> DataFrame:
    """Return one row for each month of `year`, with its total and ready archive counts.

    `weather_present` and `passed` are the same in all rows. The year passes if any month is ready
    and, with `require_weather`, its weather file exists. That file's contents are not validated.
    """
    monthly_counts = (
        archives.build_manifest(landing.archives(year))
        .filter(F.col("year") == year)
        .groupBy("month")
        .agg(F.count("*"), F.count_if("ready"))
    )
    counts = dict.fromkeys(MONTHS, (0, 0))
    counts |= {
        month: (total, ready) for month, total, ready in monthly_counts.collect()
    }
    has_weather = landing.has_weather(year)
    passed = any(ready for _, ready in counts.values()) and (
        has_weather or not require_weather
    )
    rows = [
        (year, month, total, ready, ready > 0, has_weather, passed)
        for month, (total, ready) in counts.items()
    ]
    return create_literal_df(landing.spark, rows, _COVERAGE_SCHEMA)


def require_sources(coverage: DataFrame) -> None:
    """Raise `MissingSourceError` if the `source_coverage` check failed."""
    rows = coverage.collect()
    if not rows[0].passed:
        has_flights = any(row.ready for row in rows)
        missing_source = "weather file" if has_flights else "usable flight archive"
        raise MissingSourceError(f"no {missing_source} has landed for {rows[0].year}")
