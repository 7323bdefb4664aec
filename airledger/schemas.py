"""Schemas for the raw tables and their source data."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def text_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def required_columns(schema: StructType) -> list[str]:
    """Return the names of the non-nullable columns."""
    return [field.name for field in schema if not field.nullable]


# One flight leg as reported by the carrier. Clock times are local hhmm; durations are in minutes.
REPORTED_FLIGHT = StructType(
    [
        StructField("fl_date", DateType(), nullable=False),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("op_unique_carrier", StringType(), nullable=False),
        StructField("op_carrier_fl_num", StringType()),
        StructField("origin", StringType(), nullable=False),
        StructField("dest", StringType(), nullable=False),
        StructField("crs_dep_time", IntegerType()),
        StructField("dep_time", IntegerType()),
        StructField("dep_delay", DoubleType()),
        StructField("taxi_out", DoubleType()),
        StructField("taxi_in", DoubleType()),
        StructField("crs_arr_time", IntegerType()),
        StructField("arr_time", IntegerType()),
        StructField("arr_delay", DoubleType()),
        StructField("cancelled", DoubleType()),
        StructField("diverted", DoubleType()),
        StructField("crs_elapsed_time", DoubleType()),
        StructField("actual_elapsed_time", DoubleType()),
        StructField("air_time", DoubleType()),
        StructField("distance", DoubleType()),
        StructField("carrier_delay", DoubleType()),
        StructField("weather_delay", DoubleType()),
        StructField("nas_delay", DoubleType()),
        StructField("security_delay", DoubleType()),
        StructField("late_aircraft_delay", DoubleType()),
    ]
)
FLIGHT_COLUMNS = tuple(REPORTED_FLIGHT.names)
CODE_COLUMNS = ("op_unique_carrier", "origin", "dest")
FLAG_COLUMNS = ("cancelled", "diverted")
INTEGER_COLUMNS = tuple(
    field.name for field in REPORTED_FLIGHT if field.dataType == IntegerType()
)
MEASURE_COLUMNS = tuple(
    field.name for field in REPORTED_FLIGHT if field.dataType == DoubleType()
)
DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")

FLIGHTS = StructType(
    [
        *REPORTED_FLIGHT,
        StructField("source_file", StringType()),
        StructField("loaded_at", TimestampType(), nullable=False),
    ]
)

WEATHER_DAILY = StructType(
    [
        StructField("airport_iata", StringType(), nullable=False),
        StructField("weather_date", DateType(), nullable=False),
        StructField("temp_max_c", DoubleType()),
        StructField("temp_min_c", DoubleType()),
        StructField("precip_mm", DoubleType()),
        StructField("wind_max_kmh", DoubleType()),
        StructField("weather_code", IntegerType()),
        StructField("loaded_at", TimestampType(), nullable=False),
    ]
)
WEATHER_KEY = ("airport_iata", "weather_date")
WEATHER_MEASURES = (
    "temp_max_c",
    "temp_min_c",
    "precip_mm",
    "wind_max_kmh",
    "weather_code",
)

AIRPORT_DETAILS = StructType(
    [
        StructField("iata_code", StringType(), nullable=False),
        StructField("airport_name", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("latitude", DoubleType(), nullable=False),
        StructField("longitude", DoubleType(), nullable=False),
    ]
)
AIRPORTS = StructType(
    [*AIRPORT_DETAILS, StructField("is_hub", BooleanType(), nullable=False)]
)
HUB_LIST = StructType(
    [StructField("list_pos", LongType(), nullable=False), *AIRPORT_DETAILS]
)

CARRIER_NAMES = StructType(
    [
        StructField("carrier_code", StringType()),
        StructField("carrier_name", StringType()),
    ]
)

INGESTION_RUNS = StructType(
    [
        StructField("run_id", LongType(), nullable=False),
        StructField("source_name", StringType(), nullable=False),
        StructField("started_at", TimestampType(), nullable=False),
        StructField("finished_at", TimestampType()),
        StructField("status", StringType(), nullable=False),
        StructField("row_count", LongType()),
        StructField("notes", StringType()),
    ]
)
# Values of source_name and status in the audit table.
FLIGHT_SOURCE = "bts_flights"
WEATHER_SOURCE = "weather_daily"
AUDIT_STATUSES = ("ok", "error")

FLIGHT_RECORDS = StructType(
    [
        StructField("record_id", LongType(), nullable=False),
        StructField("source_file", StringType(), nullable=False),
        StructField("received_at", TimestampType(), nullable=False),
        *text_fields(*FLIGHT_COLUMNS),
    ]
)

DELIVERIES = StructType(
    [
        StructField("path", StringType(), nullable=False),
        StructField("landed_at", TimestampType(), nullable=False),
    ]
)
FLIGHT_ARCHIVES = StructType(
    [*DELIVERIES, StructField("content", BinaryType(), nullable=False)]
)
WEATHER_FILES = StructType(
    [*DELIVERIES, StructField("body", StringType(), nullable=False)]
)
