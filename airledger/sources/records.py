"""Validate string-typed flight records and cast them to the raw table schema."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger import schemas
from airledger.functions import parsing
from airledger.sources.snapshot import REPORT_TIME, read_table

# The only columns that `record_fault` validates. Each is checked independently.
VALIDATED_COLUMNS = ("fl_date", *schemas.CODE_COLUMNS, "year", "month")

Period = tuple[Column | int, Column | int]


def cast_records(
    records: DataFrame, loaded_at: datetime, missing_code: str = parsing.MISSING_CODE
) -> DataFrame:
    """Cast the flight columns and add `loaded_at`, passing other columns through.

    Invalid values never raise. Numeric columns are parsed into a single array: with one column
    each, Spark would generate a method too large to JIT-compile, doubling the casting time.
    """
    numeric_columns = (*schemas.INTEGER_COLUMNS, *schemas.MEASURE_COLUMNS)
    parse_exprs = {
        "fl_date": parsing.parse_date(F.col("fl_date")),
        "op_carrier_fl_num": parsing.parse_text(F.col("op_carrier_fl_num")),
        **{
            name: parsing.parse_code(F.col(name), missing_code)
            for name in schemas.CODE_COLUMNS
        },
        "loaded_at": F.lit(loaded_at),
        "_numbers": parsing.parse_decimals([F.col(name) for name in numeric_columns]),
    }
    numeric_exprs = {
        name: F.expr(f"get(_numbers, {i})") for i, name in enumerate(numeric_columns)
    }
    numeric_exprs |= {
        name: parsing.round_to_int(numeric_exprs[name])
        for name in schemas.INTEGER_COLUMNS
    }
    numeric_exprs |= {
        name: parsing.finite_or_null(numeric_exprs[name])
        for name in schemas.MEASURE_COLUMNS
    }
    return records.withColumns(parse_exprs).withColumns(numeric_exprs).drop("_numbers")


def record_fault(period: Period | None = None) -> Column:
    """Return the validation error for a string-typed record, or null if it is valid.

    If `period` is given, the record must belong to that (year, month). A record from another
    period would not be overwritten by the next reload of its month, and would be duplicated.
    """
    typed_columns = {"fl_date": parsing.parse_date(F.col("fl_date"))}
    typed_columns |= {
        name: parsing.parse_code(F.col(name)) for name in schemas.CODE_COLUMNS
    }
    typed_columns |= {
        name: parsing.parse_integer(F.col(name)) for name in ("year", "month")
    }
    return _build_fault_column(typed_columns, period)


def flight_fault(period: Period | None = None) -> Column:
    """Like `record_fault`, but for a record that has already been cast."""
    return _build_fault_column(
        {name: F.col(name) for name in VALIDATED_COLUMNS}, period
    )


def _build_fault_column(
    typed_columns: Mapping[str, Column], period: Period | None
) -> Column:
    required_columns = ("fl_date", *schemas.CODE_COLUMNS)
    errors = [
        F.when(typed_columns[name].isNull(), f"invalid_{name}")
        for name in required_columns
    ]
    if period is not None:
        is_in_period = typed_columns["year"].eqNullSafe(period[0]) & typed_columns[
            "month"
        ].eqNullSafe(period[1])
        errors.append(F.when(~is_in_period, "other_period"))
    return F.coalesce(*errors)


def build_month_batch(
    records: DataFrame, year: int, month: int, loaded_at: datetime
) -> DataFrame:
    """Return the valid `records` for one month, cast to the raw flights schema."""
    valid_df = records.filter(record_fault((year, month)).isNull())
    return cast_records(valid_df, loaded_at).selectExpr(*schemas.FLIGHTS.names)


def type_flight_records(
    spark: SparkSession, snapshot: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Parse each source record's date and numbers, normalize its codes and set lineage columns."""
    typed_df = cast_records(read_table(spark, snapshot, "flight_records"), now)
    return typed_df.selectExpr("record_id", *schemas.FLIGHTS.names)
