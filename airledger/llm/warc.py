"""Read and write Zstandard-compressed web archives (`.warc.zst`).

Tasks stream archives directly to and from storage. A large archive is split into byte ranges that
are read in parallel, with each task loading the compression dictionary independently.
"""

import io
import math
import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airledger.llm.corpus import read_corpus, utf8_bytes
from airledger.llm.warc_format import (
    build_dictionary_frame,
    format_record,
    format_sha1_digest,
    read_archive,
)
from airledger.operators.joins import broadcast_or_salted_join, salted_join
from airledger.storage import (
    new_temp_path,
    qualify_path,
    materialize,
    materialize_and_count,
    write_through,
)
from airledger.task_storage import resolve_filesystem, is_task_accessible

ARCHIVE_BYTES = 256 << 20
MAX_RECORD_BYTES = 1 << 30
RANGE_BYTES = 64 << 20
# Custom WARC header field that stores the page ID.
PAGE_ID_FIELD = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")

_DICTIONARY_BYTES = 64 << 10
_BATCH_BYTES = 8 << 20
_RECORDS = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "fault": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

Batches = Iterator[pa.RecordBatch]


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` and `size_bytes` of every `.warc.zst` file under `folder`.

    If tasks cannot access the filesystem directly, Spark also loads each file's `content`.
    """
    options = {"pathGlobFilter": "*.warc.zst", "recursiveFileLookup": "true"}
    files = spark.read.format("binaryFile").options(**options).load(folder)
    content_cols = (
        [] if is_task_accessible(qualify_path(spark, folder)) else ["content"]
    )
    return files.selectExpr("path", "length AS size_bytes", *content_cols)


def read_archives(
    archives: DataFrame,
    max_record_bytes: int = MAX_RECORD_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read the `archives` returned by `list_archives` or `write_archives`, one row per record.

    The columns are `path`, `offset`, `frame_bytes`, `fault`, `fields` (all headers, keyed by
    lowercase name), `payload`, `record_type`, `record_id`, `target_uri` and `refers_to`. Corrupt
    data does not fail the job. It produces a row with only its location and a `fault` code:
    `bad_dictionary`, `bad_frame` (truncated, corrupt or not Zstandard), `too_large`, `bad_header`,
    `bad_length` (including multiple records in one frame) or `bad_digest`.

    Archives are split into ranges of `range_bytes`, which affects only performance. An archive
    whose `content` Spark has loaded is read whole, without repartitioning.
    """
    if "content" in archives.columns:
        ranges = archives.selectExpr(
            "path", "0 AS start", "bigint(NULL) AS end", "content"
        )
    else:
        ranges = _partition_byte_ranges(archives, range_bytes)
    records = ranges.mapInArrow(
        partial(_read_ranges, max_record_bytes=max_record_bytes),
        from_arrow_schema(_RECORDS),
    )
    return records.selectExpr(
        "*",
        "fields['warc-type'] AS record_type",
        "fields['warc-record-id'] AS record_id",
        "fields['warc-target-uri'] AS target_uri",
        "fields['warc-refers-to'] AS refers_to",
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an `original` struct with the `columns` of the response each revisit refers to.

    The struct is null if that response is missing. Non-revisit records use their own values.
    `records` is scanned several times, so materialize it first.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit).withColumn("original", F.struct(*columns))
    responses = originals.selectExpr(
        "record_id AS refers_to", "original"
    ).dropDuplicates(["refers_to"])
    revisits = records.where(is_revisit).drop("original")
    return originals.unionByName(
        salted_join(revisits, responses, ["refers_to"], "record_id")
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    crawled_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    dictionary_pages: int = 500,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to archives in a new `folder`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    ID becomes a response record and the rest become revisit records. A null `html` is treated as
    empty, a null or empty `url` becomes `about:blank`, null IDs sort first, duplicate rows produce
    duplicate records, and other columns are ignored. Pages are never split across records, and
    empty input produces no archives. The compression dictionary is trained on at most
    `dictionary_pages` pages, excluding empty and oversized ones.

    Returns the `path` and `size_bytes` of each archive, also saved as `manifest.parquet`. Use this
    manifest to find the archives: a failed task may leave orphan files, but never a manifest entry.
    """
    folder = qualify_path(pages.sparkSession, folder)
    if not is_task_accessible(folder):
        raise ValueError(f"tasks cannot write archives to {folder}")
    payloads = pages.select(
        "page_id",
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        utf8_bytes(F.col("html")).alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals, original_count = materialize_and_count(
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where("copies > 1"),
        "revisited-pages",
    )
    is_revisit = F.expr("original_id IS NOT NULL AND NOT original_id <=> page_id")
    records = broadcast_or_salted_join(
        payloads, originals, original_count, ["content"], "page_id"
    ).select(
        "page_id",
        "url",
        F.length("payload").alias("payload_bytes"),
        F.unhex(F.sha1("payload")).alias("sha1"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
        _record_id("page_id", crawled_at).alias("record_id"),
        F.when(is_revisit, _record_id("original_id", crawled_at)).alias("refers_to"),
    )
    write_partition = partial(
        _write_files,
        folder=folder,
        dictionary=_train_dictionary(payloads, dictionary_pages),
        date=f"{crawled_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes=archive_bytes,
    )
    manifest = records.mapInArrow(write_partition, "path string, size_bytes long")
    return write_through(manifest, f"{folder}/manifest.parquet")


def _record_id(page_id_col: str, crawled_at: datetime) -> Column:
    """Build a name-based UUID, so a revisit can reference a response that is not yet written."""
    digest = F.md5(
        F.concat_ws(" ", F.lit(crawled_at.isoformat()), F.hex("content"), page_id_col)
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(...).(...)(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _train_dictionary(payloads: DataFrame, pages: int) -> bytes:
    """Train a compression dictionary, empty if samples are too few. Affects only archive size."""
    candidates = payloads.select("payload").where(
        F.length("payload").between(1, _DICTIONARY_BYTES)
    )
    samples = [bytes(payload) for [payload] in candidates.take(pages)]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=512, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _format_page(page: dict, date: str) -> bytes:
    uri = _UNSAFE_IN_URI.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": page["refers_to"] and _REVISIT_PROFILE,
        "WARC-Payload-Digest": format_sha1_digest(page["sha1"]),
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(fields, _HTTP_HEAD % page["payload_bytes"] + page["payload"])


def _write_files(
    pages: Batches, folder: str, dictionary: bytes, date: str, archive_bytes: int
) -> Batches:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    encoder = zstandard.ZstdCompressor(dict_data=zstd_dict, write_checksum=True)
    frames = (
        encoder.compress(_format_page(page, date))
        for batch in pages
        for page in batch.to_pylist()
    )
    fs, fs_path = resolve_filesystem(folder)
    for frame in frames:
        filename = f"{uuid.uuid4().hex}.warc.zst"
        fs.create_dir(fs_path)
        with fs.open_output_stream(f"{fs_path}/{filename}", None, _BATCH_BYTES) as file:
            size = file.write(build_dictionary_frame(dictionary) if dictionary else b"")
            size += file.write(frame)
            while size < archive_bytes and (frame := next(frames, None)):
                size += file.write(frame)
        yield pa.record_batch({"path": [f"{folder}/{filename}"], "size_bytes": [size]})


def _partition_byte_ranges(archives: DataFrame, range_bytes: int) -> DataFrame:
    """Split archives into (`path`, `start`, `end`) byte ranges and repartition them across tasks.

    The last range of each archive is open-ended, so a null or stale size does not lose data.
    """
    starts = (
        f"explode(sequence(0L, greatest(size_bytes - 1, 0L), {range_bytes}L)) AS start"
    )
    end = F.col("start") + range_bytes
    ranges = archives.selectExpr("path", "size_bytes", starts).select(
        "path", "start", F.when(end < F.col("size_bytes"), end).alias("end")
    )
    range_count, total_bytes = archives.selectExpr(
        f"nvl(sum(ceil(size_bytes / {range_bytes})), 0)", "nvl(sum(size_bytes), 0)"
    ).first()
    cores = archives.sparkSession.sparkContext.defaultParallelism
    return ranges.repartition(
        max(min(range_count, 4 * cores), total_bytes // range_bytes, 1)
    )


def _read_ranges(ranges: Batches, max_record_bytes: int) -> Batches:
    for split in (split for batch in ranges for split in batch.to_pylist()):
        if split.get("content") is not None:
            stream = io.BytesIO(split["content"])
        else:
            fs, fs_path = resolve_filesystem(split["path"])
            stream = io.BufferedReader(fs.open_input_file(fs_path), _BATCH_BYTES)
        rows = []
        buffered_bytes = 0
        end = split["end"] or math.inf
        with stream:
            for record in read_archive(stream, max_record_bytes, split["start"], end):
                rows.append({"path": split["path"], **record})
                buffered_bytes += record["frame_bytes"] + len(
                    record.get("payload", b"")
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORDS)


def _hex_to_base32(hex_digest: Column) -> Column:
    """Convert 40 hex digits to RFC 4648 Base32, 40 bits at a time."""
    chunks = (
        F.lpad(F.conv(hex_digest.substr(i, 10), 16, 32), 8, "0")
        for i in range(1, 41, 10)
    )
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return F.translate(F.concat(*chunks), digits, alphabet)


def archived_pages(spark: SparkSession, corpus: str) -> DataFrame:
    """Archive all pages, then read the archives back and return each page's record metadata."""
    pages = read_corpus(spark, corpus, "pages")
    archives = write_archives(
        pages, new_temp_path(spark, "web-archives"), datetime.now(UTC)
    )
    error_expr = "raise_error(concat(path, ' cannot be read back: ', fault))"
    records = read_archives(archives).selectExpr(
        f"bigint(fields['{PAGE_ID_FIELD.lower()}']) AS page_id",
        f"if(fault IS NULL, record_type, {error_expr}) AS record_type",
        "record_id",
        "refers_to",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS sha1",
    )
    resolved = resolve_revisits(
        materialize(records, "records"), ["page_id", "payload_bytes", "sha1"]
    )
    return resolved.select(
        "page_id",
        "original.payload_bytes",
        _hex_to_base32(F.col("original.sha1")).alias("payload_digest"),
        "record_type",
        F.expr("if(record_type = 'revisit', original.page_id, NULL) AS refers_to"),
    )
