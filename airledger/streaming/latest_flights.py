"""Maintain the latest record per flight from a stream with duplicates and late corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from airledger.operators.merging import last_per_key
from airledger.plans.star import FLIGHT_KEY, SERVICE, with_flight_key
from airledger.schemas import FLIGHTS, text_fields
from airledger.streaming.sinks import BATCH_ID, FoldedTable, start_stream
from airledger.warehouse import BY_FLIGHT_MONTH, LIVE, TableSpec, Warehouse

# The latest load takes precedence. The other columns are only deterministic tie-breakers.
_VERSION_ORDER = ("loaded_at", "arr_delay", "dep_delay", "cancelled")

LATEST_FLIGHTS = TableSpec(
    LIVE,
    "latest_flights",
    StructType(
        [
            FLIGHTS["fl_date"],
            *text_fields(*SERVICE),
            *(
                FLIGHTS[name]
                for name in ("dep_delay", "arr_delay", "cancelled", "loaded_at")
            ),
            StructField("versions", LongType()),
            BATCH_ID,
        ]
    ),
    key=FLIGHT_KEY,
    partitioning=BY_FLIGHT_MONTH,
)


def start_latest_flights(
    warehouse: Warehouse, flights_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that tracks each flight's latest values and version count in `latest_flights`.

    A null flight number is replaced with an empty string in the key.
    """
    table = FoldedTable(warehouse, LATEST_FLIGHTS, _get_latest_versions)
    reports = (
        with_flight_key(flights_df)
        .fillna("", ["flight_number"])
        .select(*FLIGHT_KEY, *_VERSION_ORDER, F.lit(1).alias("versions"))
    )
    return start_stream(
        reports, warehouse, LATEST_FLIGHTS.name, table.add, trigger_interval
    )


def latest_flights(warehouse: Warehouse) -> DataFrame:
    return FoldedTable(warehouse, LATEST_FLIGHTS, _get_latest_versions).read()


def _get_latest_versions(reports: DataFrame) -> DataFrame:
    return last_per_key(reports, FLIGHT_KEY, _VERSION_ORDER, versions=F.sum("versions"))
