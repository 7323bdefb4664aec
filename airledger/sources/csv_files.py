"""Read and write plain CSV files: manually maintained lookup tables and flight extracts.

Unquoted LF, CRLF and CR all terminate a record and may be mixed; quoted ones are preserved. A
quote opens a quoted field only at the start of a field, so `12"` is literal text. Each file is
parsed independently of the other files in its directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.errors import (
    MissingColumnError,
    MissingSourceError,
    UnreadableSourceError,
)
from airledger.operators.joins import materialize_lookup, broadcast_if_small
from airledger.schemas import FLIGHT_COLUMNS, text_fields
from airledger.storage import checkpoint, checkpoint_counting, materialize

# RFC 4180: quotes are escaped by doubling, and whitespace is significant.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_BALANCED_QUOTES = rf"\A{_FIELD}(?:[,\r\n]{_FIELD})*+\z"


def read_lookup(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a lookup table with exactly the columns of `schema`, failing on any malformed line.

    An unquoted empty field is null, and a quoted one is an empty string. Each file is read whole.
    """
    # Spark only distinguishes null from an empty string when nullValue is non-empty.
    options = _CSV_OPTIONS | {"mode": "FAILFAST", "nullValue": "\0"}
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.ltrim("value", F.lit("\ufeff")).alias("value"),
    )

    def raise_file_error(message: str) -> Column:
        return F.raise_error(F.concat("file", F.lit(f" {message}")))

    is_truncated = _ends_in_quotes(F.col("value"))
    raw_records = F.when(
        is_truncated, raise_file_error("ends inside a quoted field")
    ).otherwise(_split_records("value"))
    is_data_row = (
        F.when(F.col("number") > 0, True)
        .when(_parse_header("text") == F.lit(schema.names), False)
        .otherwise(raise_file_error(f"is not headed {','.join(schema.names)}"))
    )
    records = files.select(
        "file", F.posexplode(raw_records).alias("number", "text")
    ).filter(is_data_row)
    fields = F.from_csv("text", schema.toNullable().toDDL(), options)
    return records.select(F.inline(F.array(fields)))


def read_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Read the extracts under `path`, returning the flight columns as strings plus `source_file`.

    All files are validated first. Raises if there are no files, or if any file is not UTF-8, ends
    inside a quoted field or is missing a column.

    Spark applies one header to all files, silently misaligning files with a different column
    order. Fields are therefore read by position and mapped using each file's own header. Files
    are split across tasks at LFs, including LFs inside quoted fields.
    """
    lines = _read_lines(spark, path)
    multiline_records = None
    files, multiline_count = checkpoint_counting(_profile_files(lines), "is_wrapped")
    if multiline_count:
        multiline_files = broadcast_if_small(
            files.filter("is_wrapped"), multiline_count
        )
        multiline_records = materialize(
            _assemble_records(lines.join(multiline_files, "file", "left_semi")),
            "csv-records",
        )
        multiline_profiles = checkpoint(
            multiline_records.groupBy("file").agg(
                F.min_by("text", "place").alias("header"),
                F.min("place").alias("place"),
                F.bool_or("is_cut_off").alias("is_cut_off"),
            )
        )
        headers = broadcast_if_small(
            multiline_profiles.select("file", "place"), multiline_count
        )
        multiline_records = multiline_records.join(
            headers, ["file", "place"], "left_anti"
        )
        files = files.filter("NOT is_wrapped").unionByName(
            files.drop("header", "is_cut_off").join(
                multiline_profiles.drop("place"), "file"
            )
        )
    layouts, max_columns = _validate_layouts(files, path)

    schema = StructType(text_fields(*(f"field_{i}" for i in range(max_columns))))
    reader = spark.read.options(
        **_CSV_OPTIONS, header=True, recursiveFileLookup=True
    ).schema(schema)
    records = reader.csv(path).selectExpr(
        "_metadata.file_path AS file", "false AS is_wrapped", "*"
    )
    if multiline_count:
        parsed_fields = F.inline(
            F.array(F.from_csv("text", schema.toDDL(), _CSV_OPTIONS))
        )
        records = records.union(
            multiline_records.select("file", F.lit(True), parsed_fields)
        )
    select_exprs = (
        f"get(fields, get(places, {i})) AS {name}"
        for i, name in enumerate(FLIGHT_COLUMNS)
    )
    return (
        records.select("file", "is_wrapped", F.array(*schema.names).alias("fields"))
        .join(layouts, ["file", "is_wrapped"])
        .selectExpr(*select_exprs, "source_file")
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to the new directory `path` in the CSV dialect that the readers expect."""
    df.write.options(**_CSV_OPTIONS, header=True).csv(path)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read LF-delimited lines as `value`, with their `file` and position (`place`)."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "(_metadata.file_block_start AS block, monotonically_increasing_id() AS line) AS place",
        "value",
    )


def _ends_in_quotes(text: Column) -> Column:
    return text.contains('"') & ~text.rlike(_BALANCED_QUOTES)


def _split_records(text_col: str) -> Column:
    """Split complete lines into an array of records. The text must not end inside quotes."""
    return F.regexp_extract_all(text_col, F.lit(_RECORD), 0)


def _parse_header(header_col: str) -> Column:
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), F.lower(header_col)), F.lit(f",({_FIELD})")
    )
    return F.transform(fields, lambda name: F.btrim(name, F.lit('"')))


def _profile_files(lines: DataFrame) -> DataFrame:
    """Return each `file` with its first line as `header` and its `is_utf8` and `is_wrapped` flags.

    `is_wrapped` marks files that need multiline parsing, as some line is not exactly one record.
    """
    line = F.rtrim("value", F.lit("\r"))
    is_multiline = line.contains("\r") | _ends_in_quotes(line)
    # Headers contain underscores. Blank all other lines so partial aggregation collapses them.
    header_candidate = F.when(line.contains("_"), line).when(line != "", "")
    return (
        lines.groupBy("file", "place.block", header_candidate.alias("text"))
        .agg(
            F.min("place.line").alias("line"),
            F.bool_or(is_multiline).alias("is_wrapped"),
            F.every(F.is_valid_utf8("value")).alias("is_utf8"),
        )
        .groupBy("file")
        .agg(
            F.expr("nvl(min_by(text, nvl2(text, (block, line), NULL)), '') AS header"),
            F.bool_or("is_wrapped").alias("is_wrapped"),
            F.every("is_utf8").alias("is_utf8"),
            F.lit(False).alias("is_cut_off"),
        )
    )


def _propagate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute the running quote state over `window` for both possible initial states.

    On input, `from_outside` and `from_inside` indicate whether a row ends inside quotes when it
    starts outside or inside them. On output, they are relative to the start of the window instead.
    Each row preserves, toggles or sets the state, so the running state is the last value set with
    all subsequent toggles applied.
    """
    toggle_parity = (
        F.count_if(F.expr("from_outside AND NOT from_inside")).over(window) % 2 == 1
    )
    last_set = F.expr(
        "last(if(from_outside = from_inside, from_inside != flipped, NULL), true)"
    )
    return (
        df.withColumn("flipped", toggle_parity)
        .withColumn("last_set", last_set.over(window))
        .withColumn("from_outside", F.expr("nvl(last_set, false) != flipped"))
        .withColumn("from_inside", F.expr("nvl(last_set, true) != flipped"))
        .drop("flipped", "last_set")
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Return each file block's initial quote state (`starts_open`) and `first` record number."""
    file_window = Window.partitionBy("file").orderBy("block")
    blocks = lines.groupBy("file", "block").agg(
        F.max_by("from_outside", "line").alias("from_outside"),
        F.max_by("from_inside", "line").alias("from_inside"),
        F.expr("count_if(NOT from_outside) AS ends_from_outside"),
        F.expr("count_if(NOT from_inside) AS ends_from_inside"),
    )
    record_count = F.expr("if(starts_open, ends_from_inside, ends_from_outside)")
    return (
        _propagate_quote_state(blocks, file_window)
        .withColumn(
            "starts_open", F.lag("from_outside", default=False).over(file_window)
        )
        .select(
            "file",
            "block",
            "starts_open",
            (F.sum(record_count).over(file_window) - record_count).alias("first"),
        )
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Reassemble lines into CSV records with `file`, `place`, `text` and `is_cut_off` columns.

    Quote state is tracked independently per file block, for a start both inside and outside
    quotes. One summary row per block is then enough to resolve the actual initial state.
    """
    block_window = Window.partitionBy("file", "block").orderBy("line")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    line_states = (
        lines.select("file", "place.*", "value")
        .withColumn("from_outside", _ends_in_quotes(F.col("value")))
        .withColumn("from_inside", _ends_in_quotes(F.concat(F.lit('"'), "value")))
    )
    # Materialize because rereading the files could produce different block boundaries.
    running_states = materialize(
        _propagate_quote_state(line_states, block_window)
        .withColumn(
            "before_outside", F.count_if(~F.col("from_outside")).over(preceding_window)
        )
        .withColumn(
            "before_inside", F.count_if(~F.col("from_inside")).over(preceding_window)
        ),
        "csv-lines",
    )
    record_lines = F.sort_array(F.collect_list(F.struct("block", "line", "value")))[
        "value"
    ]
    raw_records = F.when(F.col("is_cut_off"), F.array("lines")).otherwise(
        _split_records("lines")
    )
    return (
        running_states.join(
            materialize_lookup(_compute_block_start_states(running_states)),
            ["file", "block"],
        )
        .withColumn("is_open", F.expr("if(starts_open, from_inside, from_outside)"))
        .withColumn(
            "number", F.expr("first + if(starts_open, before_inside, before_outside)")
        )
        .groupBy("file", "number")
        .agg(
            F.array_join(record_lines, "\n").alias("lines"),
            F.every("is_open").alias("is_cut_off"),
        )
        .select(
            "file",
            "number",
            "is_cut_off",
            F.posexplode(raw_records).alias("part", "text"),
        )
        .select("file", F.struct("number", "part").alias("place"), "text", "is_cut_off")
    )


def _validate_layouts(files: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Validate files and return their flight column positions (`places`) and max column count."""
    positions = F.transform(
        F.lit(list(FLIGHT_COLUMNS)),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    layouts = files.withColumn("names", _parse_header("header")).withColumn(
        "places", positions
    )
    file_count, max_columns, non_utf8_file, truncated_file, invalid_layout = (
        layouts.selectExpr(
            "count(*)",
            "max(size(names))",
            "min(if(is_utf8, NULL, file))",
            "min(if(is_cut_off, file, NULL))",
            "min(if(array_contains(places, -1), (file, places), NULL))",
        ).first()
    )
    if not file_count:
        raise MissingSourceError(f"no extract has landed in {path}")
    if non_utf8_file:
        raise UnreadableSourceError(f"{non_utf8_file} is not UTF-8")
    if truncated_file:
        raise UnreadableSourceError(f"{truncated_file} ends inside a quoted field")
    if invalid_layout:
        missing = (
            name
            for name, position in zip(FLIGHT_COLUMNS, invalid_layout.places)
            if position < 0
        )
        raise MissingColumnError(
            f"{invalid_layout.file} lacks the columns {', '.join(missing)}"
        )

    # Spark returns URL-encoded paths, but a plus sign is literal and must not decode to a space.
    name_expr = (
        "url_decode(replace(substring_index(file, '/', -1), '+', '%2B')) AS source_file"
    )
    return (
        broadcast_if_small(
            layouts.selectExpr("file", "is_wrapped", "places", name_expr), file_count
        ),
        max_columns,
    )
