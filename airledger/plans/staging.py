"""Staging models: the raw tables with normalized codes, defaults and derived flags.

Columns are defined as SQL expressions because each model is used in two ways: applied to a
DataFrame, and published as a persistent catalog view.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger import schemas
from airledger.functions.calendar import month_number
from airledger.operators.joins import left_join_lookup
from airledger.sources.snapshot import read_table

# Ordered by increasing severity.
WEATHER_BUCKETS = ("fair", "adverse", "severe")
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Thresholds:
    """The maximum on-time delay and the lower bounds of the weather buckets, all inclusive."""

    on_time_minutes: float = 15
    adverse_precip_mm: float = 1
    adverse_wind_kmh: float = 25
    severe_precip_mm: float = 10
    severe_wind_kmh: float = 40


DEFAULT_THRESHOLDS = Thresholds()

_FLIGHT_IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL" for name in schemas.required_columns(schemas.REPORTED_FLIGHT)
)
_RUN_IS_COMPLETE = "source_name IS NOT NULL AND status IS NOT NULL"
# Maps each weather join key to the corresponding flight column.
_WEATHER_JOIN_KEYS = {"airport_iata": "origin", "weather_date": "fl_date"}


def stage_flights(
    flights: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Drop flights with a null date or code, then apply `clean_flights`."""
    return clean_flights(flights.filter(_FLIGHT_IS_COMPLETE), thresholds)


def clean_flights(
    flights: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Normalize codes, default null flags to 0, add `is_on_time` and drop lineage columns.

    `is_on_time` is null if the flight was cancelled or its arrival delay is unknown.
    """
    return flights.selectExpr(*_flight_columns(thresholds))


def stage_weather(
    weather: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Normalize codes, default null precipitation and wind to 0, and add `weather_bucket`."""
    return weather.selectExpr(*_weather_columns(thresholds))


def stage_airports(airports: DataFrame) -> DataFrame:
    """Normalize airport codes. Rows that end up with the same code are not deduplicated."""
    return airports.selectExpr(*_airport_columns())


def stage_runs(runs: DataFrame) -> DataFrame:
    """Trim and lowercase the source and status, dropping audit records where either is null."""
    return runs.filter(_RUN_IS_COMPLETE).selectExpr(*_run_columns())


def attach_origin_weather(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join staged flights to staged weather on origin airport and date.

    Unmatched flights get the `unknown` bucket and null measures, whereas a weather row with no
    measures is `fair`. Extra flight columns come last. If the weather table is too large to
    broadcast, a single shuffle both performs the join and clusters the flights by month.
    """
    origin_weather = weather.withColumnsRenamed(_WEATHER_JOIN_KEYS)
    join_keys = [*_WEATHER_JOIN_KEYS.values()]
    salt_cols = ["dest", "op_carrier_fl_num", "arr_delay"]
    month = month_number("fl_date")
    day = F.unix_date("fl_date")
    joined = left_join_lookup(
        flights, origin_weather, join_keys, salt_cols, cluster_by=month, order_by=day
    )
    return joined.selectExpr(*_enriched_columns(), *get_extra_columns(flights))


def get_extra_columns(staged_flights: DataFrame) -> list[str]:
    """Return the columns that a caller has added to staged flights."""
    return staged_flights.drop(*schemas.FLIGHT_COLUMNS, "is_on_time").columns


def build_view_queries(
    resolve_name: Callable[[str], str], thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> dict[str, str]:
    """Return each view's SQL. `resolve_name` maps a raw table or model to its catalog name."""

    def build_select(columns: Sequence[str], source: str, clauses: str = "") -> str:
        return f"SELECT {', '.join(columns)} FROM {resolve_name(source)} {clauses}"

    join_condition = " AND ".join(
        f"{key} = {column}" for key, column in _WEATHER_JOIN_KEYS.items()
    )
    return {
        "stg_flights": build_select(
            _flight_columns(thresholds), "flights", f"WHERE {_FLIGHT_IS_COMPLETE}"
        ),
        "stg_weather_daily": build_select(
            _weather_columns(thresholds), "weather_daily"
        ),
        "stg_airports": build_select(_airport_columns(), "airports"),
        "stg_ingestion_runs": build_select(
            _run_columns(), "ingestion_runs", f"WHERE {_RUN_IS_COMPLETE}"
        ),
        "int_flights_enriched": build_select(
            _enriched_columns(),
            "stg_flights",
            f"LEFT JOIN {resolve_name('stg_weather_daily')} ON {join_condition}",
        ),
    }


def clean_code(column: str) -> str:
    """Return SQL that uppercases a code and trims spaces. Other whitespace is preserved."""
    return f"upper(trim({column}))"


def _build_select_list(names: Sequence[str], computed: Mapping[str, str]) -> list[str]:
    """Build a select list from `names`, overriding or appending the columns in `computed`."""
    expressions = {name: name for name in names} | dict(computed)
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def _flight_columns(thresholds: Thresholds) -> list[str]:
    computed = {name: clean_code(name) for name in schemas.CODE_COLUMNS}
    computed |= {name: f"coalesce({name}, 0D)" for name in schemas.FLAG_COLUMNS}
    is_on_time = f"int(arr_delay <= {float(thresholds.on_time_minutes)}D)"
    computed["is_on_time"] = f"if(cancelled = 1, NULL, {is_on_time})"
    return _build_select_list(schemas.FLIGHT_COLUMNS, computed)


def _weather_columns(thresholds: Thresholds) -> list[str]:
    precip = "coalesce(precip_mm, 0D)"
    wind = "coalesce(wind_max_kmh, 0D)"

    def build_condition(precip_mm: float, wind_kmh: float) -> str:
        return f"{precip} >= {float(precip_mm)}D OR {wind} >= {float(wind_kmh)}D"

    severe = build_condition(thresholds.severe_precip_mm, thresholds.severe_wind_kmh)
    adverse = build_condition(thresholds.adverse_precip_mm, thresholds.adverse_wind_kmh)
    bucket = f"CASE WHEN {severe} THEN 'severe' WHEN {adverse} THEN 'adverse' ELSE 'fair' END"
    return _build_select_list(
        schemas.WEATHER_KEY + schemas.WEATHER_MEASURES,
        {
            "airport_iata": clean_code("airport_iata"),
            "precip_mm": precip,
            "wind_max_kmh": wind,
            "weather_bucket": bucket,
        },
    )


def _airport_columns() -> list[str]:
    return _build_select_list(
        schemas.AIRPORTS.names, {"iata_code": clean_code("iata_code")}
    )


def _run_columns() -> list[str]:
    computed = {name: f"lower(trim({name}))" for name in ("source_name", "status")}
    return _build_select_list(schemas.INGESTION_RUNS.names, computed)


def _enriched_columns() -> list[str]:
    weather = {f"origin_{name}": name for name in schemas.WEATHER_MEASURES}
    weather["origin_weather_bucket"] = f"coalesce(weather_bucket, '{UNKNOWN}')"
    return _build_select_list([*schemas.FLIGHT_COLUMNS, "is_on_time"], weather)


def stg_flights(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return flights with normalized codes, defaulted flags and `is_on_time`."""
    return stage_flights(read_table(spark, snapshot, "flights"))


def stg_weather_daily(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return daily weather, with each airport-day classified as fair, adverse or severe."""
    return stage_weather(read_table(spark, snapshot, "weather_daily"))


def stg_airports(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the airport lookup table with normalized codes."""
    return stage_airports(read_table(spark, snapshot, "airports"))


def stg_ingestion_runs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the load audit log with normalized sources and statuses."""
    return stage_runs(read_table(spark, snapshot, "ingestion_runs"))


def int_flights_enriched(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return staged flights enriched with same-day origin weather."""
    return attach_origin_weather(
        stg_flights(spark, snapshot), stg_weather_daily(spark, snapshot)
    )
