"""Reading flight archives. The broken archives are damaged on purpose."""

import csv
import io
import zipfile
from contextlib import nullcontext
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger import task_storage
from airledger.schemas import FLIGHT_COLUMNS
from airledger.sources import archives, zipped_csv
from airledger.sources.snapshot import read_table
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.made_up import (
    archive,
    archive_path,
    make_archive_csv,
    make_raw_record,
    table,
    make_zip_archive,
)
from tests.plain_python import Archive, has_unclosed_quote, read_table_rows


def make_archives_df(spark, contents: dict[str, bytes]):
    rows = [
        {"path": archive_path(3, delivery), "content": data}
        for delivery, data in contents.items()
    ]
    return table(spark, "flight_archives", rows)


def collect_by_delivery(df, *columns) -> dict:
    return {
        path.split("/")[0]: tuple(values)
        for path, *values in collect_sorted_rows(df, "path", *columns)
    }


def unpack(source: bytes | str) -> list[dict]:
    file = {"path": ["p"], "source": [source], "fault": pa.nulls(1, pa.string())}
    aliases = {"x": ["X"], "z": ["Z"]}
    batches = zipped_csv.unpack_records([pa.record_batch(file)], aliases, ["z", "x"])
    *records, status_row = (row for batch in batches for row in batch.to_pylist())
    records = (
        []
        if status_row["fault"]
        else sorted(records, key=lambda row: row["record_number"])
    )
    return [status_row, *records]


@pytest.mark.parametrize("data", ["typical_snapshot", "awkward_snapshot"])
def test_readers_match_reference_implementation(spark, request, data):
    snapshot = request.getfixturevalue(data)
    files_df = read_table(spark, snapshot, "flight_archives")
    reference_archives = [
        Archive(**file) for file in read_table_rows(snapshot, "flight_archives")
    ]

    expected_manifest = [
        (a.path, *a.period, a.size, a.ready, a.reason, a.member)
        for a in reference_archives
    ]
    assert_rows_equal(archives.build_manifest(files_df), expected_manifest)
    expected_records = [
        (a.path, n, *r.values())
        for a in reference_archives
        for n, r in enumerate(a.records or [], 1)
    ]
    assert_rows_equal(archives.scan(files_df), expected_records)
    column_indices = [
        (a, name, a.place(name))
        for a in reference_archives
        if a.ready
        for name in FLIGHT_COLUMNS
    ]
    expected_headers = [
        (
            (a.path, name, None, None)
            if index is None
            else (a.path, name, a.header[index], index + 1)
        )
        for a, name, index in column_indices
    ]
    assert_rows_equal(
        archives.resolve_column_aliases(spark, snapshot), expected_headers
    )
    validation_df = archives.archive_verdicts(spark, snapshot).select(
        "path", "verdict", "records"
    )
    assert_rows_equal(
        validation_df,
        [(a.path, a.verdict(), len(a.records or [])) for a in reference_archives],
    )


def test_reads_first_csv_member_in_archive_order(spark):
    members = {
        "read.me": "",
        "z/FIRST.CSV": make_archive_csv([make_raw_record()]),
        "a.csv": "other",
    }
    files_df = make_archives_df(spark, {"a": make_zip_archive(members)})
    assert collect_sorted_rows(
        archives.build_manifest(files_df), "reason", "csv_member"
    ) == [("ok", "z/FIRST.CSV")]
    assert collect_sorted_rows(archives.scan(files_df), "record_number", "origin") == [
        (1, "AAA")
    ]


def test_reports_all_skipped_files(spark, tmp_path):
    valid_zip = make_zip_archive(
        {"a.csv": make_archive_csv([make_raw_record()] * 3)}, zipfile.ZIP_STORED
    )
    large_zip = make_zip_archive(
        {"a.csv": make_archive_csv([make_raw_record()] * 99_999) + "END"},
        zipfile.ZIP_STORED,
    )
    files_df = make_archives_df(
        spark,
        {
            "sound": valid_zip,
            "flipped late": large_zip.replace(b"END", b"AND"),
            "unclosed": make_zip_archive(
                {
                    "a.csv": make_archive_csv([make_raw_record()] * 9).replace(
                        "500", '"5', 1
                    )
                }
            ),
            "tiny": valid_zip[:999],
            "cut": valid_zip[:300] + bytes(1000),
            "flipped": valid_zip.replace(b"BBB", b"BBC"),
            "latin": make_zip_archive(
                {
                    "a.csv": make_archive_csv([make_raw_record(dest="É")]).encode(
                        "latin-1"
                    )
                }
            ),
            "narrow": archive([make_raw_record()], columns=FLIGHT_COLUMNS[:-2]),
        },
    )
    records_df = archives.scan(files_df, str(tmp_path / "report"))
    assert collect_sorted_rows(records_df.groupBy("path").count()) == [
        (archive_path(3, "sound"), 3)
    ]
    assert collect_by_delivery(
        spark.read.json(str(tmp_path / "report")), "fault", "missing_columns"
    ) == {
        "tiny": ("too_small", None),
        "cut": ("not_zip", None),
        "flipped": ("unreadable", None),
        "flipped late": ("unreadable", None),
        "unclosed": ("unreadable", None),
        "latin": ("unreadable", None),
        "narrow": ("missing_columns", "security_delay, late_aircraft_delay"),
    }


def test_validation_reports_first_invalid_record(spark):
    records = [
        make_raw_record(),
        make_raw_record(month="4"),
        make_raw_record(fl_date=""),
        make_raw_record(month="5"),
    ]
    validation_df = archives.validate_files(
        make_archives_df(spark, {"faulty": archive(records), "header": archive([])})
    )
    assert collect_by_delivery(
        validation_df, "verdict", "fault", "detail", "records"
    ) == {
        "faulty": ("rejected", "other_period", "record 2", 4),
        "header": ("accepted", None, None, 0),
    }


def test_detects_single_invalid_record_among_duplicates(spark):
    valid_csv = make_archive_csv([make_raw_record()] * 500)
    contents = {
        "joined": make_zip_archive({"a.csv": valid_csv + valid_csv}),
        "blank": archive(
            [make_raw_record()] * 300
            + [make_raw_record(dest=" ")]
            + [make_raw_record()] * 300
        ),
    }
    assert collect_by_delivery(
        archives.validate_files(make_archives_df(spark, contents)),
        "fault",
        "detail",
        "records",
    ) == {
        "joined": ("invalid_fl_date", "record 501", 1001),
        "blank": ("invalid_dest", "record 301", 601),
    }


@pytest.mark.parametrize(
    ("header", "place"),
    [
        (["FL_DATE", "FlightDate"], 1),
        (["FL_DATE", "flightdate"], 1),
        (["flightdate", "FlightDate", "FlightDate"], 1),
        (["flightdate", "FLIGHTDATE"], 1),
        ([" FlightDate"], None),
    ],
)
def test_header_priority(header, place):
    assert zipped_csv.find_column(header, archives.ACCEPTED_HEADERS["fl_date"]) == place


def test_storage_error_is_not_treated_as_corruption():
    file = mock.Mock(
        **{"size.return_value": 5000, "tell.return_value": 0, "seek.return_value": 0}
    )
    file.read.side_effect = OSError("connection reset")
    filesystem = mock.Mock(**{"open_input_file.return_value": nullcontext(file)})
    with mock.patch.object(task_storage, "FileSystem") as filesystem_cls:
        filesystem_cls.from_uri.return_value = filesystem, "bucket/a b.zip"
        with pytest.raises(zipped_csv.StorageError):
            unpack("s3a://bucket/a b.zip")
    filesystem_cls.from_uri.assert_called_once_with("s3://bucket/a%20b.zip")


CSV_FIELD_STRATEGY = st.text(st.sampled_from('ab é,"\r\n'), max_size=5) | st.just(
    "long " * 40
)


@given(
    rows=st.lists(st.lists(CSV_FIELD_STRATEGY, max_size=5), max_size=40),
    line_end=st.sampled_from(["\n", "\r\n"]),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    lead=st.sampled_from(["", "\ufeff", "\ufeff\n\n"]),
    block_bytes=st.sampled_from([64, 512, zipped_csv.BLOCK_BYTES]),
)
@settings(max_examples=400, deadline=None, database=None)
def test_round_trip_preserves_arbitrary_records(
    rows, line_end, quoting, lead, block_bytes
):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(
        [["X", "Y", "Z"], *rows]
    )
    with mock.patch.object(zipped_csv, "BLOCK_BYTES", block_bytes):
        _, *records = unpack(make_zip_archive({"a.csv": lead + buffer.getvalue()}))
    padded_rows = [[*row, "", ""] for row in rows if row]
    expected = [
        (number, row[0] or None, row[2] or None)
        for number, row in enumerate(padded_rows, 1)
    ]
    assert [(row["record_number"], row["x"], row["z"]) for row in records] == expected


@given(text=st.text('a,"\r\n', max_size=150), block_bytes=st.sampled_from([48, 4096]))
@settings(max_examples=600, deadline=None, database=None)
def test_csv_is_unreadable_iff_quote_is_unclosed(text, block_bytes):
    with mock.patch.object(zipped_csv, "BLOCK_BYTES", block_bytes):
        status_row, *_ = unpack(make_zip_archive({"a.csv": "X,Z\n" + text}))
    assert status_row["fault"] == ("unreadable" if has_unclosed_quote(text) else None)


def test_member_is_decompressed_once():
    text = "X,Z\n" + "1,2\n" * 500_000
    decompressed_sizes = []
    original_update_crc = zipfile.ZipExtFile._update_crc

    def record_block_size(member, block):
        decompressed_sizes.append(len(block))
        original_update_crc(member, block)

    with mock.patch.object(zipfile.ZipExtFile, "_update_crc", record_block_size):
        assert len(unpack(make_zip_archive({"a.csv": text}))) == 500_001
    assert len(text) <= sum(decompressed_sizes) < 1.01 * len(text)


def test_preserves_quoted_line_breaks_across_block_boundaries():
    for padding in range(20):
        text = f"X,Z\r\n{'a' * padding},b\r\n" + '"c\r\nd","\r\r\n"\r\n' * 10
        with mock.patch.object(zipped_csv, "BLOCK_BYTES", 64):
            _, _, *records = unpack(make_zip_archive({"a.csv": text}))
        assert [(row["x"], row["z"]) for row in records] == [("c\r\nd", "\r\r\n")] * 10


@given(
    compression=st.sampled_from(
        [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
    ),
    damage=st.dictionaries(
        st.integers(0, 200), st.integers(0, 255), min_size=1, max_size=4
    ),
)
@settings(max_examples=1500, deadline=None, database=None)
def test_corrupt_archive_yields_all_records_or_none(
    tmp_path_factory, compression, damage
):
    content = bytearray(
        make_zip_archive({"a.csv": "X,Z\n" + "1,2\n" * 20}, compression)
    )
    for offset, byte in damage.items():
        content[offset] = byte
    zip_path = tmp_path_factory.getbasetemp() / "damaged.zip"
    zip_path.write_bytes(content)
    status_row, *records = unpack(bytes(content))
    assert unpack(f"file:{zip_path}") == [status_row, *records]
    expected = [] if status_row["fault"] else [("1", "2")] * 20
    assert [(row["x"], row["z"]) for row in records] == expected


def test_small_archives_are_coalesced_into_bounded_batches():
    files = {
        "path": [str(number) for number in range(40)],
        "source": [archive([make_raw_record()] * 3)] * 40,
        "fault": pa.nulls(40, pa.string()),
    }

    def get_batch_sizes() -> list[int]:
        input_batches = [pa.record_batch(files)]
        batches = zipped_csv.unpack_records(
            input_batches, archives.ACCEPTED_HEADERS, FLIGHT_COLUMNS
        )
        return [len(batch) for batch in batches]

    assert get_batch_sizes() == [160]
    with mock.patch.object(zipped_csv, "BLOCK_BYTES", 4096):
        sizes = get_batch_sizes()
    assert sum(sizes) == 160 and max(sizes) < 40
