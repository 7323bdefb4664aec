"""Test weather file parsing. The malformed payloads are synthetic."""

import json
from datetime import date

import pytest

from airledger.sources import weather
from airledger.sources.snapshot import read_table
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.made_up import NOW, table
from tests.plain_python import get_latest_weather, read_table_rows, parse_weather_days


def make_weather_files_df(spark, bodies):
    return table(
        spark,
        "weather_files",
        [{"path": body, "landed_at": NOW, "body": body} for body in bodies],
    )


def block(**daily) -> str:
    return json.dumps([{"airport_iata": "AAA", "daily": daily}])


@pytest.mark.parametrize("data", ["typical_snapshot", "awkward_snapshot"])
def test_readers_match_python_reference(spark, request, data):
    snapshot = request.getfixturevalue(data)
    files_df = read_table(spark, snapshot, "weather_files")
    file_rows = read_table_rows(snapshot, "weather_files")
    days_by_path = {
        file["path"]: parse_weather_days(file["body"]) for file in file_rows
    }

    expected = [
        (path, *day) for path, days in days_by_path.items() for day in days or []
    ]
    assert_rows_equal(weather.flatten(files_df).drop("landed_at"), expected)
    latest_df = weather.get_latest_revisions(files_df)
    assert_rows_equal(
        latest_df.select(
            "airport_iata", "weather_date", *weather.MEASURE_ARRAYS, "path"
        ),
        [key + values for key, values in get_latest_weather(file_rows).items()],
    )
    validation_df = weather.weather_file_verdicts(spark, snapshot)
    assert_rows_equal(
        validation_df.selectExpr("path", "isnull(fault)", "day_count"),
        [
            (path, days is not None, len(days or []))
            for path, days in days_by_path.items()
        ],
    )


def test_scan_reports_failure_reason_for_unreadable_files(spark, tmp_path):
    one_day = ["2024-03-05"]
    valid_bodies = [
        "[]",
        ' [{"airport_iata": ""}]\n',
        block(),
        block(time=None),
        block(time=[]),
    ]
    valid_bodies += [block(time={}), '[{"airport_iata": "A", "daily" : [ ]}]']
    bodies_by_fault = {
        "malformed": [
            "",
            "null",
            "[1]",
            "[] []",
            "[], []",
            block(time=one_day) + '],"x":[1',
            '[]],"bodies":[' + block(time=one_day),
            block(time=one_day) + '],"closed":true}',
            block(time=one_day)[:-1],
            block(time=one_day)[1:-1],
            block(time=one_day).replace('"', "'"),
            block(time=one_day, precipitation_sum=["1"]),
            block(time=one_day, precipitation_sum=[True]),
            block(time=one_day, precipitation_sum=[float("nan")]),
        ],
        "no_airport_code": [
            "[{}]",
            "[null]",
            '[{"airport_iata": 7}]',
            '[{"Airport_iata": "A"}]',
        ],
        "bad_date": [
            block(time=[*one_day, day])
            for day in ("2024-02-30", "2024-3-5", None, 2024)
        ],
    }
    expected = {
        body: fault for fault, bodies in bodies_by_fault.items() for body in bodies
    }
    weather_df = weather.scan(
        make_weather_files_df(spark, [*valid_bodies, *expected]),
        str(tmp_path / "report"),
    )
    assert weather_df.isEmpty()
    assert (
        dict(
            collect_sorted_rows(
                spark.read.json(str(tmp_path / "report")), "path", "fault"
            )
        )
        == expected
    )


def test_row_count_depends_only_on_time_array_length(spark):
    body = block(
        time=["2024-03-05", "2024-03-05"],
        temperature_2m_max=[1, 2, 3],
        temperature_2m_min=[None, -1.5],
        precipitation_sum=[4],
        wind_speed_10m_max=None,
        weather_code=[61.0, 2.5],
    )
    assert collect_sorted_rows(
        weather.flatten(make_weather_files_df(spark, [body])).drop("path", "landed_at")
    ) == [
        (0, 0, "AAA", date(2024, 3, 5), 1.0, None, 4.0, None, 61),
        (0, 1, "AAA", date(2024, 3, 5), 2.0, -1.5, None, None, 3),
    ]
