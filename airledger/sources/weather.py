"""Parse weather files: JSON arrays with one block per airport and daily values in parallel arrays.

The functions take `files_df`, a DataFrame with `path`, `landed_at` and `body` columns. Each file
is accepted or rejected as a whole, and all parsing runs in the JVM.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.parsing import parse_iso_day
from airledger.operators.merging import last_per_key
from airledger.schemas import WEATHER_KEY
from airledger.sources.snapshot import read_table

# Maps each measure column to its source array in `daily`.
MEASURE_ARRAYS = {
    "temp_max_c": "temperature_2m_max",
    "temp_min_c": "temperature_2m_min",
    "precip_mm": "precipitation_sum",
    "wind_max_kmh": "wind_speed_10m_max",
    "weather_code": "weather_code",
}

# Sort order for deduplication: the last row per airport-day is the current revision.
REVISION_ORDER = ("landed_at", "path", "block_pos", "day_pos")

_DAILY = ", ".join(f"{array} array<double>" for array in MEASURE_ARRAYS.values())
_BLOCK_SCHEMA = (
    f"struct<airport_iata variant, daily struct<time array<string>, {_DAILY}>>"
)
_ENVELOPE_SCHEMA = f"bodies array<array<{_BLOCK_SCHEMA}>>, seal long, malformed string"
# Treat an empty `daily` or `time` as missing, whether it is an array, object or string.
_EMPTY_PART = r'("(?:daily|time)"\s*:\s*)(?:\[[ \t\r\n]*\]|\{[ \t\r\n]*\}|"")'
_STRICT_JSON = {
    "columnNameOfCorruptRecord": "malformed",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


class DeliveryResult(NamedTuple):
    """A year's `outcome` (loaded, rejected or missing) and its row count before deduplication."""

    outcome: str
    row_count: int = 0

    @property
    def is_accepted(self) -> bool:
        return self.outcome == "loaded"


def file_name(year: int) -> str:
    return f"hubs_daily_{year}.json"


def filter_by_year(files_df: DataFrame, year: int) -> DataFrame:
    """Select the files for `year` by file name. They may still contain dates from other years."""
    return files_df.filter(F.substring_index("path", "/", -1) == file_name(year))


def flatten(files_df: DataFrame) -> DataFrame:
    """Explode valid files into one row per block and day, with the `REVISION_ORDER` columns.

    The `time` array determines the row count: short or missing measure arrays produce nulls, and
    extra elements are ignored. Duplicate airport-days are preserved.
    """
    blocks_df = parse(files_df).select(
        "path",
        "landed_at",
        F.posexplode(F.when(F.isnull("fault"), F.col("blocks"))).alias(
            "block_pos", "block"
        ),
    )
    measure_cols = {
        name: F.get(f"block.daily.{array}", F.col("day_pos"))
        for name, array in MEASURE_ARRAYS.items()
    }
    measure_cols["weather_code"] = F.round(measure_cols["weather_code"]).try_cast("int")
    return blocks_df.select(
        "*", F.posexplode("block.daily.time").alias("day_pos", "day")
    ).select(
        "path",
        "landed_at",
        "block_pos",
        "day_pos",
        F.col("block.airport_iata").cast("string").alias("airport_iata"),
        F.col("day").cast("date").alias("weather_date"),
        *(column.alias(name) for name, column in measure_cols.items()),
    )


def get_latest_revisions(files_df: DataFrame) -> DataFrame:
    """Return the latest revision of each airport-day. Airport codes are not normalized."""
    return last_per_key(flatten(files_df), WEATHER_KEY, REVISION_ORDER)


def assess(files_df: DataFrame) -> DataFrame:
    """Return each file's `fault` (null if valid), `block_count` and `day_count`."""
    day_count = F.aggregate(
        "blocks",
        F.lit(0).cast("long"),
        lambda acc, block: acc + F.coalesce(F.array_size(block.daily.time), F.lit(0)),
    )
    is_valid = F.isnull("fault")
    return parse(files_df).select(
        "path",
        "fault",
        F.when(is_valid, F.array_size("blocks")).otherwise(0).alias("block_count"),
        F.when(is_valid, day_count).otherwise(0).alias("day_count"),
    )


def validate_year(files_df: DataFrame) -> DeliveryResult:
    """Check that a delivery can overwrite a year: it needs at least one file, and none invalid."""
    totals_df = assess(files_df).agg(F.count("*"), F.count("fault"), F.sum("day_count"))
    file_count, invalid_count, day_count = totals_df.first()
    if not file_count:
        return DeliveryResult("missing")
    return (
        DeliveryResult("rejected")
        if invalid_count
        else DeliveryResult("loaded", day_count)
    )


def scan(files_df: DataFrame, report_path: str) -> DataFrame:
    """Write a report of invalid files to the new directory `report_path`, and flatten the rest."""
    invalid_df = assess(files_df).filter("fault IS NOT NULL").select("path", "fault")
    invalid_df.hint("rebalance").write.json(report_path)
    return flatten(files_df).drop("landed_at")


def parse(files_df: DataFrame) -> DataFrame:
    """Parse each file into `blocks` and `fault`. Other functions accept the result as `files_df`.

    Spark would accept a single object as an array and ignore content after the first JSON value.
    Wrapping the body in an envelope flags both cases as malformed. The envelope must have exactly
    its own two keys and includes the body's hash, so a body cannot terminate it early.
    """
    if "blocks" in files_df.columns:
        return files_df
    body = F.regexp_replace("body", _EMPTY_PART, "$1null")
    body_hash = F.xxhash64("body")
    envelope_json = F.concat(
        F.lit('{"bodies":['), body, F.lit('],"seal":'), body_hash, F.lit("}")
    )
    is_valid_envelope = F.expr(
        "is_valid_utf8(body) AND size(json_object_keys(enveloped)) = 2"
    )
    parsed_json = F.from_json("enveloped", _ENVELOPE_SCHEMA, _STRICT_JSON).alias("json")
    # Use a generator expression so the JSON is parsed only once, regardless of downstream filters.
    parsed_cols = F.inline(
        F.array(
            F.struct(F.when(is_valid_envelope, body_hash).alias("seal"), parsed_json)
        )
    )
    is_well_formed = F.expr(
        "json.seal = seal AND json.malformed IS NULL AND size(json.bodies) = 1"
    )
    fault = (
        F.when(~is_well_formed.eqNullSafe(True) | F.isnull("blocks"), "malformed")
        .when(F.exists("blocks", _is_missing_airport_code), "no_airport_code")
        .when(F.exists("blocks", _has_bad_date), "bad_date")
    )
    return (
        files_df.withColumn("enveloped", envelope_json)
        .select("path", "landed_at", parsed_cols)
        .withColumn("blocks", F.get("json.bodies", 0))
        .select("path", "landed_at", "blocks", fault.alias("fault"))
    )


def _is_missing_airport_code(block: Column) -> Column:
    return ~F.schema_of_variant(block.airport_iata).eqNullSafe("STRING")


def _has_bad_date(block: Column) -> Column:
    return F.exists(block.daily.time, lambda day: parse_iso_day(day).isNull())


def weather_file_verdicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Dry-run the weather load and return each file's validation error or day count."""
    return assess(read_table(spark, snapshot, "weather_files"))
