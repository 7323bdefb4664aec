"""End-to-end CLI tests. Each command runs against a fresh catalog namespace."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airledger.cli import main
from airledger.sources import seeds
from tests import made_up
from tests.comparing import collect_sorted_rows
from tests.made_up import (
    make_csv_text,
    write_landing_file,
    write_landing_archive,
    write_landing_lookups,
    make_raw_record,
    make_weather_json,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a command on the test warehouse and return its exit code and stdout with spaces removed."""

    def run_command(*args: str) -> tuple[int, str]:
        prefix = f"cli_{uuid.uuid4().hex}_"
        warehouse_args = [
            "--warehouse",
            str(tmp_path / "warehouse"),
            "--prefix",
            prefix,
        ]
        exit_code = main(
            [arg.replace("PREFIX_", prefix) for arg in args] + warehouse_args
        )
        return exit_code, capsys.readouterr().out.replace(" ", "")

    return run_command


def test_data_errors_return_exit_code_one(landing, run):
    landing_args = ["--landing", landing.root]
    write_landing_lookups(landing)
    write_landing_archive(landing, 3, [make_raw_record()])
    write_landing_archive(landing, 4, [make_raw_record()])
    write_landing_file(
        landing, "extracts/bad.csv", make_csv_text([make_raw_record(fl_date="never")])
    )

    assert run("load-flights", *landing_args, "--year", "2024", "--months", "3")[0] == 0
    assert (
        run("load-flights", *landing_args, "--year", "2024", "--month-by-month")[0] == 1
    )
    assert (
        "|other_period|" in run("sql", "SELECT fault FROM PREFIX_raw.rejected_files")[1]
    )
    assert run("load-weather", *landing_args, "--year", "2024")[0] == 1
    assert run("insert", *landing_args)[0] == 1
    assert run("freshness")[0] == 1


def test_previews_read_landing_directory_without_writing(
    landing, run, tmp_path, capsys
):
    preview_args = ["--landing", landing.root, "--year", "2024"]
    write_landing_archive(landing, 4, [make_raw_record()])
    write_landing_file(
        landing,
        "weather/hubs_daily_2024.json",
        make_weather_json(("AAA", {"2024-03-05": 12})),
    )
    write_landing_file(
        landing, "extracts/a.csv", make_csv_text([make_raw_record(distance="1,204")])
    )

    assert main(["preview-flights", *preview_args]) == 0
    assert "|rejected|other_period|record 1|" in capsys.readouterr().out
    assert "|AAA|unknown|severe|1|" in run("preview-weather", *preview_args)[1]
    _, output = run("preview-restatement", *preview_args, "--month", "3")
    assert "|a.csv|distance|1|1|1,204|" in output and "|added|1|" in output
    assert not list((tmp_path / "warehouse").rglob("part-*"))


def test_restored_snapshot_can_be_checked_without_build(run, awkward_snapshot):
    assert run("restore", "--snapshot", awkward_snapshot)[0] == 0
    exit_code, output = run("check")
    assert exit_code == 1 and "|stg_airports|iata_code|unique|1|fail|" in output


def test_streams_process_available_data_and_terminate(spark, landing, run, tmp_path):
    write_landing_archive(landing, 3, [make_raw_record()])
    write_landing_file(
        landing, "weather/any.json", make_weather_json(("AAA", {"2024-03-05": 12}))
    )
    feeds = {
        "flights": made_up.make_flight(dep_delay=30.0),
        "weather_daily": made_up.make_weather_day(),
    }
    for name, row in feeds.items():
        pq.write_to_dataset(made_up.make_arrow_table(name, [row]), tmp_path / name)
    flights_path, weather_path = (str(tmp_path / name) for name in feeds)

    assert run("follow-landing", "--landing", landing.root)[0] == 0
    assert (
        run("follow-feeds", "--flights", flights_path, "--weather", weather_path)[0]
        == 0
    )

    populated_tables = {
        file.parents[1].stem for file in tmp_path.glob("warehouse/live/*/*/part-*")
    }
    assert len(populated_tables) == 7 and not spark.streams.active


def test_report_applies_only_supported_options(spark, typical_snapshot, tmp_path):
    args = [
        "panel_busiest_routes",
        "--snapshot",
        typical_snapshot,
        "--count",
        "3",
        "--year",
        "1",
    ]
    assert main(["report", *args, "--output", str(tmp_path / "top")]) == 0
    assert pq.read_table(tmp_path / "top")["position"].to_pylist() == [1, 2, 3]


def test_prepare_landing_seeds_only_missing_lookups(landing):
    write_landing_file(
        landing, "carrier_names.csv", "carrier_code,carrier_name\nC1,First Air\n"
    )
    landing.prepare()
    assert [hub[1:] for hub in collect_sorted_rows(landing.hub_list())] == list(
        seeds.US_HUBS
    )
    assert collect_sorted_rows(landing.carrier_names()) == [("C1", "First Air")]
    assert Path(landing.path("flights")).is_dir()
