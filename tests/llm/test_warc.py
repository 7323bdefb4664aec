"""Tests for WARC archives. All pages are synthetic, and invalid archives are deliberately corrupted."""

import io
import struct
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airledger.llm import warc, warc_format
from airledger.portable_sql import portable_sql
from airledger.storage import materialize
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import prose, table, write_corpus

NOW = datetime(2025, 1, 21, tzinfo=UTC)
WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2025-01-21T00:00:00Z",
    "WARC-Target-URI": "http://example.com/",
}
ZSTD_DICTIONARY = zstandard.train_dictionary(
    2000, [prose(n).encode() for n in range(99)], k=64, d=8
)


def compress_record(record: bytes, **options) -> bytes:
    compressor = zstandard.ZstdCompressor(
        dict_data=ZSTD_DICTIONARY, write_checksum=True, **options
    )
    return compressor.compress(record)


def sound(payload: bytes, **options) -> bytes:
    return compress_record(warc_format.format_record(WARC_HEADERS, payload), **options)


def read_payloads_or_faults(
    *frames: bytes, head: bytes | None = None, limit: int = 1 << 24
) -> list:
    head = (
        warc_format.build_dictionary_frame(ZSTD_DICTIONARY.as_bytes())
        if head is None
        else head
    )
    records = warc_format.read_archive(io.BytesIO(head + b"".join(frames)), limit)
    return [record.get("fault") or record["payload"] for record in records]


def generate_incompressible_frames(count: int, size: int = 3000) -> bytes:
    """Return concatenated record frames with random, incompressible payloads."""
    return b"".join(sound(Random(n).randbytes(size)) for n in range(count))


def read_archive_splits(archive: bytes, split_bytes: int) -> list[list[dict]]:
    return [
        list(
            warc_format.read_archive(
                io.BytesIO(archive), 1 << 24, start, start + split_bytes
            )
        )
        for start in range(0, len(archive), split_bytes)
    ]


def test_round_trip_preserves_pages(spark, tmp_path):
    pages = [
        (n, f"http://example.com/{n}", f"<p>{prose(n % 40)}</p>") for n in range(60)
    ]
    pages += [
        (-1, "http://example.com/é", "\r\n\r\nWARC/1.1\r\n\0😀"),
        (70, "a:b", "long " * 10**6),
    ]
    archives_df = warc.write_archives(
        table(spark, "pages", pages), str(tmp_path / "a b"), NOW, archive_bytes=3000
    )
    listing_df = warc.list_archives(spark, str(tmp_path / "a b"))
    assert (
        collect_sorted_rows(listing_df) == collect_sorted_rows(archives_df)
        and archives_df.count() > 3
    )
    for file in (tmp_path / "a b").glob("*.warc.zst"):
        assert file.read_bytes().startswith(warc_format.DICTIONARY_MAGIC)

    records_df = warc.resolve_revisits(
        materialize(warc.read_archives(listing_df), "records")
    )
    assert_rows_equal(
        records_df.selectExpr("target_uri", "original.payload", "record_type", "fault"),
        [
            (url, html.encode(), "revisit" if 0 <= n < 20 else "response", None)
            for n, url, html in pages
        ],
    )
    path, offset, size = records_df.select("path", "offset", "frame_bytes").first()
    frame = Path(path.removeprefix("file:")).read_bytes()[offset : offset + size]
    assert zstandard.get_frame_parameters(frame).dict_id
    binary_df = spark.read.format("binaryFile").load(path)
    assert (
        warc.read_archives(binary_df).count()
        == records_df.filter(records_df.path == path).count()
    )


def test_handles_edge_case_pages_and_small_payloads(spark, tmp_path):
    pages = [
        (1, None, "ab"),
        (2, "", "ab"),
        (None, "a:\r\nb", "abc"),
        *[(4, "a:b", "abc")] * 2,
    ]
    archives_df = warc.write_archives(
        table(spark, "pages", pages), str(tmp_path / "a"), NOW, 3
    )
    records_df = warc.read_archives(archives_df)
    assert collect_sorted_rows(
        records_df.selectExpr("fields['warc-page-id']", "target_uri", "record_type")
    ) == [
        (None, "a:%0D%0Ab", "revisit"),
        ("1", "about:blank", "response"),
        ("2", "about:blank", "response"),
        *[("4", "a:b", "response")] * 2,
    ]


@pytest.mark.parametrize("count", [0, 30])
def test_archived_pages_match_reference_sql(spark, tmp_path, count):
    htmls = [None, "", "é", "same", "same"]
    pages = [(n, None, htmls[n % 5] if n % 3 else prose(n)) for n in range(count)]
    corpus = write_corpus(tmp_path, pages=pages)
    assert_matches_sql(
        warc.archived_pages(spark, corpus), portable_sql("archived_pages"), corpus
    )


def test_reads_frames_from_other_writers():
    dictionary_bytes = ZSTD_DICTIONARY.as_bytes()
    dictionary_frame = (
        warc_format.DICTIONARY_MAGIC
        + struct.pack("<I", len(dictionary_bytes))
        + dictionary_bytes
    )
    skippable_frame = b"\x50\x2a\x4d\x18" + struct.pack("<I", 2) + b"hi"
    folded_header_record = warc_format.format_record(
        WARC_HEADERS | {"Note": "two\r\n lines"}, b"c"
    )
    frames = [
        sound(b"a", write_content_size=False),
        skippable_frame,
        sound(bytes(10**6)),
        compress_record(folded_header_record),
    ]
    assert read_payloads_or_faults(*frames, head=dictionary_frame) == [
        b"a",
        bytes(10**6),
        b"c",
    ]
    assert read_payloads_or_faults(
        zstandard.compress(folded_header_record), sound(b"a"), head=b""
    ) == [b"c", "bad_frame"]


@pytest.mark.parametrize(
    ("old", "new", "fault"),
    [
        (b"WARC/1.1", b"WARC/7", "bad_header"),
        (b"WARC-Date", b"Date", "bad_header"),
        (b"2025-01-21T", b"noon", "bad_header"),
        (b"WARC-Target-URI:", b"No colon", "bad_header"),
        (b"Length: 7", b"Length: -7", "bad_header"),
        (b"Length: 7", b"Length: 7\r\nContent-Length: 7", "bad_header"),
        (b"Length: 7", b"Length: 6", "bad_length"),
        (b"Length: 7", b"Length: 99", "bad_length"),
        (b"payload\r\n\r\n", b"payload\r\n\r\nWARC/1.1\r\n\r\n", "bad_length"),
        (b"payload", b"PAYLOAD", "bad_digest"),
    ],
)
def test_invalid_record_is_reported_without_affecting_others(old, new, fault):
    invalid_frame = compress_record(
        warc_format.format_record(WARC_HEADERS, b"payload").replace(old, new)
    )
    assert read_payloads_or_faults(sound(b"a"), invalid_frame, sound(b"b")) == [
        b"a",
        fault,
        b"b",
    ]


def test_reader_recovers_after_corrupt_frames():
    frames = [
        b"junk" * 50_000,
        sound(b"a"),
        sound(bytes(9999)),
        sound(b"b"),
        sound(b"c")[:-5],
    ]
    assert read_payloads_or_faults(*frames, limit=5000) == [
        "bad_frame",
        b"a",
        "too_large",
        b"b",
        "bad_frame",
    ]
    truncated_frame = warc_format.build_dictionary_frame(ZSTD_DICTIONARY.as_bytes())[
        :100
    ]
    assert read_payloads_or_faults(head=truncated_frame) == ["bad_dictionary"]


@pytest.mark.parametrize("size", [7001, 50_000, 300_000])
@pytest.mark.parametrize(
    "middle", ["sound", "long", "damaged", "quoting", "other dictionary"]
)
def test_splits_yield_each_record_and_fault_exactly_once(middle, size):
    other_dictionary = zstandard.train_dictionary(
        1000, [prose(n).encode() for n in range(50)], k=64, d=8
    )
    compress_with_other_dictionary = zstandard.ZstdCompressor(
        dict_data=other_dictionary
    ).compress
    dictionary_frame = warc_format.build_dictionary_frame(ZSTD_DICTIONARY.as_bytes())
    middle_segments = {
        "sound": generate_incompressible_frames(50),
        "long": generate_incompressible_frames(2, 400_000),
        "damaged": generate_incompressible_frames(9)[:-7]
        + generate_incompressible_frames(9)
        + b"junk" * 50_000
        + compress_record(b"no record"),
        "quoting": sound(generate_incompressible_frames(20, 20_000)),
        "other dictionary": warc_format.build_dictionary_frame(
            other_dictionary.as_bytes()
        )
        + compress_with_other_dictionary(
            warc_format.format_record(WARC_HEADERS, Random(0).randbytes(3000))
        )
        * 99
        + dictionary_frame,
    }
    assert generate_incompressible_frames(1, 20_000) in middle_segments["quoting"]
    archive = (
        dictionary_frame
        + generate_incompressible_frames(150)
        + middle_segments[middle]
        + generate_incompressible_frames(150)
    )

    [all_records], splits = read_archive_splits(
        archive, len(archive)
    ), read_archive_splits(archive, size)
    assert [record for split in splits for record in split] == all_records
    assert any("fault" in record for record in all_records) == (middle == "damaged")
    assert max(map(len, splits)) < len(all_records) / 2


def test_split_can_start_at_any_byte_offset():
    archive = warc_format.build_dictionary_frame(
        ZSTD_DICTIONARY.as_bytes()
    ) + generate_incompressible_frames(3, 10)
    [all_records] = read_archive_splits(archive, len(archive))
    assert [split for split in read_archive_splits(archive, 1) if split] == [
        [record] for record in all_records
    ]


def test_large_archive_is_split_across_tasks(spark, tmp_path):
    dictionary_frame = warc_format.build_dictionary_frame(ZSTD_DICTIONARY.as_bytes())
    (tmp_path / "large.warc.zst").write_bytes(
        dictionary_frame + generate_incompressible_frames(600)
    )
    records_df = warc.read_archives(
        warc.list_archives(spark, str(tmp_path)), range_bytes=200_000
    )
    assert_rows_equal(
        records_df.select("payload"), [(Random(n).randbytes(3000),) for n in range(600)]
    )
    task_counts_df = (
        records_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(count for _, count in task_counts_df.collect()) < 200


@pytest.mark.parametrize("size", [None, 100, 10**6])
def test_reads_all_records_when_listed_size_is_null_or_wrong(spark, tmp_path, size):
    dictionary_frame = warc_format.build_dictionary_frame(ZSTD_DICTIONARY.as_bytes())
    (tmp_path / "a.warc.zst").write_bytes(
        dictionary_frame + generate_incompressible_frames(100)
    )
    listing_df = warc.list_archives(spark, str(tmp_path))
    listing_df = listing_df.withColumn("size_bytes", F.lit(size).cast("long"))
    assert warc.read_archives(listing_df, range_bytes=100_000).count() == 100


@given(
    st.dictionaries(st.integers(0, 10**4), st.integers(1, 255), min_size=1, max_size=3)
)
@settings(max_examples=500, deadline=None, database=None)
def test_corruption_never_yields_incorrect_payload(bit_flips):
    corrupt_frame = bytearray(sound(prose(1).encode()))
    for offset, mask in bit_flips.items():
        corrupt_frame[offset % len(corrupt_frame)] ^= mask
    first, *middle, last = read_payloads_or_faults(
        sound(b"a"), corrupt_frame, sound(b"b")
    )
    assert (first, last) == (b"a", b"b")
    assert middle and all(isinstance(x, str) or x == prose(1).encode() for x in middle)
