import csv
import io
import random
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airledger.errors import ConstraintError, MissingSourceError, UnreadableSourceError
from airledger.jobs.validation import require_sources, source_coverage
from airledger.schemas import FLIGHT_COLUMNS
from airledger.session import overridden
from airledger.sources.archives import scan
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.made_up import (
    EARLIER,
    NOW,
    archive_path,
    make_csv_text,
    write_landing_file,
    write_landing_archive,
    make_raw_record,
)
from tests.plain_python import has_unclosed_quote


@pytest.mark.parametrize("through_spark", [False, True])
def test_file_listing_is_recursive_and_includes_empty_files(landing, through_spark):
    landing = replace(landing, through_spark=through_spark)
    files = {
        "top.zip": b"1",
        "a b/100%+é/deep.zip": b"22",
        "a b/100%+é/empty #1?.zip": b"",
    }
    for path, content in files.items():
        write_landing_file(landing, f"flights/{path}", content)
    write_landing_file(landing, "flights/.upload.zip", b"333")
    assert (
        dict(collect_sorted_rows(landing.files("flights"), "path", "content")) == files
    )
    write_landing_file(landing, "flights/a b/_partial/hidden.zip", b"")
    sizes = {path: len(content) for path, content in files.items()}
    assert dict(collect_sorted_rows(landing.archives(), "path", "size_bytes")) == sizes


@pytest.mark.parametrize("through_spark", [False, True])
def test_archives_are_read_from_storage_or_through_spark(landing, through_spark):
    write_landing_archive(landing, 3, [make_raw_record()], "a b/100%+é #1?")
    files_df = replace(landing, through_spark=through_spark).archives()
    assert ("content" in files_df.columns) == through_spark
    assert collect_sorted_rows(scan(files_df), "record_number", "origin") == [
        (1, "AAA")
    ]


def test_delivery_log_overrides_modification_times(landing):
    write_landing_file(landing, "weather/logged.json", "[]", at=NOW)
    write_landing_file(landing, "weather/unlogged.json", "[]", at=NOW)
    delivery_log = pa.table({"path": ["logged.json"], "landed_at": [EARLIER]})
    pq.write_table(delivery_log, landing.path("weather_deliveries.parquet"))
    landed_at_by_path = dict(
        collect_sorted_rows(landing.weather_files(), "path", "landed_at")
    )
    assert landed_at_by_path == {"logged.json": EARLIER, "unlogged.json": NOW}


def test_lookup_preserves_quotes_whitespace_and_empty_strings(landing):
    write_landing_file(
        landing,
        "carrier_names.csv",
        'carrier_code,carrier_name\nA," x, ""é"" "\nB,\nC,""\n, y\n',
    )
    expected = [(None, " y"), ("A", ' x, "é" '), ("B", None), ("C", "")]
    assert collect_sorted_rows(landing.carrier_names()) == expected


def test_lookup_supports_mixed_line_endings(landing):
    write_landing_file(
        landing,
        "carrier_names.csv",
        'carrier_code,carrier_name\nA,One\r\n\r\nB,"x\r\ny"\r\nC,z',
    )
    assert collect_sorted_rows(landing.carrier_names()) == [
        ("A", "One"),
        ("B", "x\r\ny"),
        ("C", "z"),
    ]


@pytest.mark.parametrize(
    ("text", "fault"),
    [
        ('carrier_code,carrier_name\nA,"One\nB,Two\n', "ends inside a quoted field"),
        ("carrier_name,carrier_code\nOne,A\n", "is not headed"),
        ("carrier_code,carrier_name\nA,One,more\n", "MALFORMED"),
    ],
)
def test_malformed_lookup_raises_on_read(landing, text, fault):
    write_landing_file(landing, "carrier_names.csv", text)
    with pytest.raises(Exception, match=fault):
        landing.carrier_names().collect()


def test_missing_lookup_raises(landing):
    with pytest.raises(MissingSourceError, match="hub_list.csv"):
        landing.hub_list()


def test_extracts_are_read_by_column_name(landing):
    write_landing_file(
        landing,
        "extracts/a+b c.csv",
        make_csv_text([make_raw_record(origin=" a\nb ")], ["x", *FLIGHT_COLUMNS]),
    )
    write_landing_file(
        landing,
        "extracts/old/d.csv",
        make_csv_text([make_raw_record()], FLIGHT_COLUMNS[::-1]),
    )
    assert collect_sorted_rows(landing.extracts(), "source_file", "origin", "dest") == [
        ("a+b c.csv", " a\nb ", "BBB"),
        ("d.csv", "AAA", "BBB"),
    ]


@pytest.mark.parametrize(
    ("origin", "is_split"), [('say "A", or B', True), ("A\nB", False)]
)
def test_large_extract_is_split_unless_it_has_multiline_fields(
    landing, origin, is_split
):
    write_landing_file(
        landing,
        "extracts/a.csv",
        "\ufeff\n" + make_csv_text([make_raw_record(origin=origin)] * 300),
    )
    with overridden(landing.spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        records_df = landing.extracts()
        assert (
            records_df.select(F.spark_partition_id()).distinct().count() > 1
        ) == is_split
        assert collect_sorted_rows(records_df.groupBy("origin").count()) == [
            (origin, 300)
        ]


def test_extract_with_quoted_fields_spanning_blocks_is_split_across_partitions(landing):
    origins = [f'{n}\n"",\r\n' * (n % 4) + "end" for n in range(300)]
    origins[150] = "longer than a block\n" * 500
    csv_text = make_csv_text([make_raw_record(origin=origin) for origin in origins])
    write_landing_file(landing, "extracts/a.csv", "\n" * 3000 + csv_text)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(landing.spark, small_partition_conf):
        records_df = landing.extracts().select(
            "origin", F.spark_partition_id().alias("task")
        )
        assert sorted(row.origin for row in records_df.collect()) == sorted(origins)
        assert (
            max(count for _, count in records_df.groupBy("task").count().collect())
            < 150
        )


def test_extract_parsing_is_independent_of_line_endings_and_other_files(landing):
    lines = (
        make_csv_text([make_raw_record(distance="X")] * 1000)
        .replace("X", '12"')
        .splitlines()
    )
    write_landing_file(
        landing,
        "extracts/a.csv",
        "".join(line + ["\r\n", "\n"][i % 2] for i, line in enumerate(lines)),
    )
    write_landing_file(
        landing, "extracts/b.csv", make_csv_text([make_raw_record(origin="A\r\nB")])
    )
    with overridden(landing.spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        records_df = landing.extracts().withColumn("task", F.spark_partition_id())
        grouped = records_df.groupBy(
            "source_file", "origin", "distance", "late_aircraft_delay"
        )
        assert collect_sorted_rows(
            grouped.agg(F.count("*"), F.count_distinct("task") > 1)
        ) == [
            ("a.csv", "AAA", '12"', None, 1000, True),
            ("b.csv", "A\r\nB", "500.0", None, 1, False),
        ]


def test_randomized_extracts_round_trip_with_minimal_or_full_quoting(landing):
    rng, expected = random.Random(3), []
    for file_index in range(30):
        buffer = io.StringIO(make_csv_text([]))
        buffer.seek(0, io.SEEK_END)
        for _ in range(12):
            fields = [
                "".join(rng.choices('ab ,"\r\n', k=rng.randrange(4))) for _ in range(3)
            ]
            line_ending = rng.choice(["\n", "\r\n", "\r", "\r\n\r\n"])
            csv.writer(
                buffer, lineterminator=line_ending, quoting=file_index % 2
            ).writerow(fields)
            expected.append((f"{file_index}.csv", *(field or None for field in fields)))
        assert not has_unclosed_quote(buffer.getvalue())
        write_landing_file(landing, f"extracts/{file_index}.csv", buffer.getvalue())
    assert_rows_equal(
        landing.extracts().select("source_file", *FLIGHT_COLUMNS[:3]), expected
    )


@pytest.mark.parametrize(
    ("content", "fault"),
    [
        (
            make_csv_text([make_raw_record()] * 50).replace("500.0", '"12', 1),
            "b.csv ends inside a quoted field",
        ),
        (
            make_csv_text([make_raw_record(dest="É")]).encode("latin-1"),
            "b.csv is not UTF-8",
        ),
        ("", "b.csv is empty"),
    ],
    ids=["unclosed", "latin", "empty"],
)
def test_one_unreadable_extract_fails_entire_batch(landing, content, fault):
    write_landing_file(landing, "extracts/a.csv", make_csv_text([make_raw_record()]))
    write_landing_file(landing, "extracts/b.csv", content)
    with pytest.raises(UnreadableSourceError, match=fault):
        landing.extracts()


def test_empty_extracts_directory_raises_but_header_only_file_is_valid(landing):
    landing.prepare()
    with pytest.raises(MissingSourceError, match="no extract has landed"):
        landing.extracts()
    write_landing_file(landing, "extracts/a.csv", make_csv_text([]))
    assert landing.extracts().isEmpty()


def test_extract_with_missing_column_raises(landing):
    write_landing_file(
        landing,
        "extracts/a.csv",
        make_csv_text([make_raw_record()], FLIGHT_COLUMNS[1:]),
    )
    with pytest.raises(ConstraintError, match="fl_date"):
        landing.extracts()


def test_coverage_counts_files_per_month(landing):
    write_landing_archive(landing, 3, [])
    write_landing_file(landing, f"flights/{archive_path(3, 'b')}", b"")
    write_landing_file(landing, f"flights/{archive_path(4)}", b"short")
    write_landing_file(landing, f"flights/{archive_path(5, year=2023)}", b"other year")
    coverage_df = source_coverage(landing, 2024)
    assert coverage_df.count() == 12
    assert collect_sorted_rows(coverage_df.filter("files > 0")) == [
        (2024, 3, 2, 1, True, False, True),
        (2024, 4, 1, 0, False, False, True),
    ]
    require_sources(coverage_df)


def test_validation_requires_flight_archive_and_optionally_weather(landing):
    with pytest.raises(MissingSourceError, match="flight archive"):
        require_sources(source_coverage(landing, 2024))
    write_landing_archive(landing, 3, [])
    with pytest.raises(MissingSourceError, match="weather"):
        require_sources(source_coverage(landing, 2024, require_weather=True))
    write_landing_file(landing, "weather/a/hubs_daily_2024.json", "")
    require_sources(source_coverage(landing, 2024, require_weather=True))
