"""Small, representative extracts for smoke-testing loads in development warehouses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.calendar import month_start
from airledger.operators.sampling import stratified_sample
from airledger.plans.staging import clean_code
from airledger.plans.star import ROUTE, with_flight_key
from airledger.schemas import FLIGHT_COLUMNS
from airledger.sources.csv_files import write_csv
from airledger.sources.snapshot import read_table
from airledger.storage import checkpoint, new_temp_path


def write_sample(
    raw_flights: DataFrame, path: str, one_in_n: int = 100, seed: int = 0
) -> DataFrame:
    """Write a 1-in-N flight sample, stratified by carrier and month, and return the sampled rows.

    `path` must not already exist. The CSV extract contains the raw source columns without
    cleaning, in the format that a reset loads.
    """
    carrier = F.expr(clean_code("op_unique_carrier")).alias("carrier")
    flights = raw_flights.select(carrier, month_start(), *FLIGHT_COLUMNS)
    sampled = checkpoint(
        stratified_sample(flights, ["carrier", "month_start"], one_in_n, seed)
    )
    write_csv(sampled.select(*FLIGHT_COLUMNS), path)
    return with_flight_key(sampled).select(
        "carrier_code",
        "month_start",
        "sample_pos",
        "stratum_rows",
        "fl_date",
        "flight_number",
        *ROUTE,
        "arr_delay",
    )


def stratified_flight_sample(
    spark: SparkSession, snapshot: str, extract_path: str | None = None
) -> DataFrame:
    """Return a deterministic 1% sample covering every carrier and month, and write it as CSV."""
    extract_path = extract_path or new_temp_path(spark, "flight-sample")
    return write_sample(read_table(spark, snapshot, "flights"), extract_path)
