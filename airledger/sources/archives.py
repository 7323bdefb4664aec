"""Monthly flight archives: which can be loaded, how their columns map, and what they hold.

The functions take `files`, a DataFrame with each file's `path` and either its `content` or its
`address` and `size_bytes`. A ZIP member cannot be split, so one task unpacks it, once; archives
are unpacked side by side, and all later work is spread freely.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.joins import broadcast_if_small
from airledger.schemas import FLIGHT_COLUMNS
from airledger.sources import zipped_csv
from airledger.sources.records import (
    VALIDATED_COLUMNS,
    flight_fault,
    record_fault,
    cast_records,
)
from airledger.sources.snapshot import read_table
from airledger.storage import (
    checkpoint_counting,
    scratch_folder,
    materialize_and_count,
    write_through,
)

# Pickle by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(zipped_csv)

# An archive is named bts_ontime_YYYY_MM.zip. Anything under 1000 bytes is a failed download.
NAME_PREFIX = "bts_ontime_"
MIN_BYTES = 1000

# Header aliases the publisher has used for each column, in priority order.
ACCEPTED_HEADERS = {
    "fl_date": ("FlightDate", "FL_DATE"),
    "year": ("Year", "YEAR"),
    "month": ("Month", "MONTH"),
    "op_unique_carrier": ("Reporting_Airline", "OP_UNIQUE_CARRIER", "UniqueCarrier"),
    "op_carrier_fl_num": (
        "Flight_Number_Reporting_Airline",
        "OP_CARRIER_FL_NUM",
        "FlightNum",
    ),
    "origin": ("Origin", "ORIGIN"),
    "dest": ("Dest", "DEST"),
    "crs_dep_time": ("CRSDepTime", "CRS_DEP_TIME"),
    "dep_time": ("DepTime", "DEP_TIME"),
    "dep_delay": ("DepDelay", "DEP_DELAY"),
    "taxi_out": ("TaxiOut", "TAXI_OUT"),
    "taxi_in": ("TaxiIn", "TAXI_IN"),
    "crs_arr_time": ("CRSArrTime", "CRS_ARR_TIME"),
    "arr_time": ("ArrTime", "ARR_TIME"),
    "arr_delay": ("ArrDelay", "ARR_DELAY"),
    "cancelled": ("Cancelled", "CANCELLED"),
    "diverted": ("Diverted", "DIVERTED"),
    "crs_elapsed_time": ("CRSElapsedTime", "CRS_ELAPSED_TIME"),
    "actual_elapsed_time": ("ActualElapsedTime", "ACTUAL_ELAPSED_TIME"),
    "air_time": ("AirTime", "AIR_TIME"),
    "distance": ("Distance", "DISTANCE"),
    "carrier_delay": ("CarrierDelay", "CARRIER_DELAY"),
    "weather_delay": ("WeatherDelay", "WEATHER_DELAY"),
    "nas_delay": ("NASDelay", "NAS_DELAY"),
    "security_delay": ("SecurityDelay", "SECURITY_DELAY"),
    "late_aircraft_delay": ("LateAircraftDelay", "LATE_AIRCRAFT_DELAY"),
}

# A file with one of these errors is treated as not yet delivered, so it does not fail its month.
NOT_READY_FAULTS = ("bad_name", "too_small", "not_zip", "no_csv")

_NAME_PATTERN = rf"(?:\A|/){NAME_PREFIX}(\d{{4}})_(0[1-9]|1[0-2])\.zip\z"

# A month's archives are hashed across this many writers, and a large archive rolls over to the
# next writer at the record limit. AQE coalesces or splits the resulting partitions by size.
_WRITERS_PER_MONTH = 8
_RECORDS_PER_WRITER = 25_000


class UnpackResult(NamedTuple):
    """`verdicts` as in `validate_files`, the `faulty` file count, and valid files' raw `flights`."""

    verdicts: DataFrame
    faulty: int
    flights: DataFrame


def file_name(year: int, month: int) -> str:
    return f"{NAME_PREFIX}{year}_{month:02d}.zip"


def parse_period_from_path() -> tuple[Column, Column]:
    """Parse `year` and `month` from the file name; both are null for an invalid archive name."""
    year, month = (
        F.regexp_extract("path", _NAME_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return year.alias("year"), month.alias("month")


def build_manifest(files: DataFrame) -> DataFrame:
    """Return each file's period, size, `ready` flag, `reason` and first CSV member.

    The CSV content is not inspected, and corrupt files do not fail the job.
    """
    members_df = _prevalidate_files(files).mapInArrow(
        zipped_csv.list_members,
        "path string, size_bytes long, fault string, csv_member string",
    )
    return members_df.select(
        "path",
        *parse_period_from_path(),
        "size_bytes",
        F.isnull("fault").alias("ready"),
        F.coalesce("fault", F.lit("ok")).alias("reason"),
        "csv_member",
    )


def resolve_headers(files: DataFrame) -> DataFrame:
    """Map each flight column to its source header in each ready archive, or null if missing."""
    return _prevalidate_files(files).mapInArrow(
        partial(zipped_csv.match_headers, aliases=ACCEPTED_HEADERS),
        "path string, target_column string, source_header string, field_position int",
    )


def scan(files: DataFrame, report_path: str | None = None) -> DataFrame:
    """Return `path`, a 1-based `record_number` and the flight columns as raw strings.

    Headers are resolved per archive. An invalid archive yields no records; its `path`, `fault` and
    any `missing_columns` are written to the new directory `report_path`. An error may only surface
    at the end of an archive, so the records are first materialized in the shared directory.
    """
    error_filter = "record_number = 0 AND fault IS NOT NULL"
    rows, error_count = materialize_and_count(
        _unpack(files, FLIGHT_COLUMNS), "records", error_filter
    )
    errors_df = rows.filter(error_filter).select("path", "fault", "missing_columns")
    if report_path:
        errors_df.hint("rebalance").write.json(report_path)
    return _filter_valid_records(rows, errors_df, error_count).select(
        "path", "record_number", *FLIGHT_COLUMNS
    )


@contextmanager
def unpacked(files: DataFrame, loaded_at: datetime) -> Iterator[UnpackResult]:
    """Unpack and cast all records into a staging table, then validate the archives from it.

    This ensures the loaded data is exactly what was validated. Records are shuffled as strings to
    compact small archives into few files and to parallelize casting for large ones. Each file is
    clustered by month and day, so a load can skip other months and has little sorting to do.
    """
    first_writer = f"pmod(hash(path), {_WRITERS_PER_MONTH})"
    records = _unpack(files, FLIGHT_COLUMNS).selectExpr(
        "*",
        "substring_index(path, '/', -1) AS source_file",
        f"{first_writer} + record_number div {_RECORDS_PER_WRITER} AS writer",
    )
    typed_df = cast_records(
        records.hint("rebalance", "source_file", "writer"), loaded_at
    )
    # A single numeric key lets Spark use radix sort instead of comparing rows.
    sort_key = F.expr(
        "shiftleft(bigint(hash(source_file)), 31) + coalesce(unix_date(fl_date), 0)"
    )
    with scratch_folder(files.sparkSession, "archives") as folder:
        rows = write_through(
            typed_df.drop("writer").sortWithinPartitions(sort_key), f"{folder}/records"
        )
        results_df, error_count = checkpoint_counting(
            _aggregate_verdicts(rows, flight_fault(_record_period())),
            "fault IS NOT NULL",
        )
        flights = _filter_valid_records(
            rows, results_df.filter("fault IS NOT NULL"), error_count
        )
        yield UnpackResult(
            results_df,
            error_count,
            flights.drop("record_number", "fault", "missing_columns"),
        )


def validate_files(files: DataFrame) -> DataFrame:
    """Validate each file and return its period, `verdict`, `fault`, `detail` and `records` count.

    The verdict is `not_ready`, `rejected` or `accepted`. One invalid record rejects the archive.
    The unpacking tasks emit only the validated columns and, for a large archive, only the few
    records that contain a previously unseen value.
    """
    records = _unpack(files, VALIDATED_COLUMNS, thin_out=True)
    return _aggregate_verdicts(records, record_fault(_record_period()))


def _record_period() -> tuple[Column, Column]:
    """Like `parse_period_from_path`, but without a regex match per record.

    This is safe because only archives with a valid name yield records.
    """
    year = F.substring("path", -11, 4)
    month = F.substring("path", -6, 2)
    return year.try_cast("int"), month.try_cast("int")


def _aggregate_verdicts(rows: DataFrame, record_error: Column) -> DataFrame:
    record_number = F.col("record_number")
    error = F.when(record_number > 0, record_error).otherwise(F.col("fault"))
    detail = F.when(record_number > 0, F.format_string("record %d", record_number))
    error_struct = F.struct(
        record_number, "fault", F.coalesce("missing_columns", detail).alias("detail")
    )
    verdict = (
        F.when(F.isnull("first.fault"), "accepted")
        .when(F.col("first.fault").isin(*NOT_READY_FAULTS), "not_ready")
        .otherwise("rejected")
        .alias("verdict")
    )
    record_count = F.expr("if(first.record_number <=> 0, 0, last_number) AS records")
    return (
        rows.groupBy("path", error.alias("fault"), "missing_columns")
        .agg(
            F.min(record_number).alias("record_number"),
            F.max(record_number).alias("last_number"),
        )
        .groupBy("path")
        .agg(
            F.min(F.when(F.isnotnull("fault"), error_struct)).alias("first"),
            F.max("last_number").alias("last_number"),
        )
        .select(
            "path",
            *parse_period_from_path(),
            verdict,
            "first.fault",
            "first.detail",
            record_count,
        )
    )


def _filter_valid_records(
    rows: DataFrame, errors_df: DataFrame, count: int
) -> DataFrame:
    records = rows.filter("record_number > 0")
    invalid_paths = errors_df.select("path")
    return (
        records.join(broadcast_if_small(invalid_paths, count), "path", "left_anti")
        if count
        else records
    )


def _prevalidate_files(files: DataFrame) -> DataFrame:
    """Validate file names and sizes without unpacking, and set `source` for the files that pass."""
    if "content" in files.columns:
        size = F.length("content").cast("long")
        source = F.col("content")
    else:
        size = F.col("size_bytes")
        source = F.col("address")
    error = F.when(~F.col("path").rlike(_NAME_PATTERN), "bad_name").when(
        size < MIN_BYTES, "too_small"
    )
    validated_df = files.select("path", size, error, F.when(error.isNull(), source))
    return validated_df.toDF("path", "size_bytes", "fault", "source")


def _unpack(
    files: DataFrame, columns: Sequence[str], thin_out: bool = False
) -> DataFrame:
    unpack = partial(
        zipped_csv.unpack_records,
        aliases=ACCEPTED_HEADERS,
        columns=columns,
        thin_out=thin_out,
    )
    columns_ddl = "".join(f", {name} string" for name in columns)
    return _prevalidate_files(files).mapInArrow(
        unpack,
        f"path string, fault string, missing_columns string, record_number long{columns_ddl}",
    )


def resolve_column_aliases(spark: SparkSession, snapshot: str) -> DataFrame:
    """Map each archive's headers to the flight columns to detect schema drift."""
    return resolve_headers(read_table(spark, snapshot, "flight_archives"))


def archive_verdicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Dry-run the flight load, returning each archive's verdict, first error and error location."""
    return validate_files(read_table(spark, snapshot, "flight_archives"))
