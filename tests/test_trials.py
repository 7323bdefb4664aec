"""Test dry runs and previews that cannot be expressed in SQL against a pure-Python reference."""

import shutil
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from airledger.jobs import trials
from airledger.portable_sql import portable_sql
from airledger.quality.previews import weather_after_reload, weather_reload_diff
from tests import expected_loads
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)
from tests.made_up import NOW, table, make_weather_json, make_weather_day
from tests.plain_python import get_latest_weather, read_table_rows, parse_weather_days


@pytest.fixture(params=["typical", "awkward"])
def snapshot(request) -> str:
    return request.getfixturevalue(f"{request.param}_snapshot")


def test_weather_upsert_reports_merge_action_per_row(spark, snapshot):
    existing_weather = expected_loads.read_stored_weather(snapshot)
    expected = {key: (*values, "kept") for key, values in existing_weather.items()}
    for key, values in get_latest_weather(
        read_table_rows(snapshot, "weather_files")
    ).items():
        expected[key] = (
            *values[:-1],
            NOW,
            "updated" if key in existing_weather else "inserted",
        )
    assert_rows_equal(
        trials.upsert_weather(spark, snapshot),
        expected_loads.flatten_keyed_rows(expected),
    )


def test_appends_audit_row_for_each_accepted_load(spark, snapshot):
    existing_runs = [
        tuple(run.values()) for run in read_table_rows(snapshot, "ingestion_runs")
    ]
    batches = expected_loads.get_monthly_batches(snapshot).items()
    loads = [
        ("bts_flights", len(rows), f"2024-{month:02d}")
        for month, rows in batches
        if rows is not None
    ]
    if files := expected_loads.get_accepted_weather_files(snapshot):
        loads.append(
            (
                "weather_daily",
                sum(len(parse_weather_days(f["body"])) for f in files),
                "2024",
            )
        )
    loads_with_ids = enumerate(loads, max(run[0] for run in existing_runs) + 1)
    new_runs = [
        (run_id, source, NOW, NOW, "ok", *rest)
        for run_id, (source, *rest) in loads_with_ids
    ]
    assert_rows_equal(trials.append_audit(spark, snapshot), existing_runs + new_runs)


def test_weather_reload_diff_lists_days_that_change_bucket(spark, snapshot):
    def get_max_severities(weather_days: dict) -> dict:
        max_severities = defaultdict(int)
        for (code, day), (_, _, rain, wind, *_) in weather_days.items():
            thresholds_met = [
                (rain or 0) >= mm or (wind or 0) >= kmh
                for mm, kmh in [(1, 25), (10, 40)]
            ]
            key = code.strip(" ").upper(), day
            max_severities[key] = max(max_severities[key], 1 + sum(thresholds_met))
        return max_severities

    before = get_max_severities(expected_loads.read_stored_weather(snapshot))
    after = get_max_severities(expected_loads.get_expected_weather(snapshot))
    flights = read_table_rows(snapshot, "flights")
    departures = Counter(
        (f["origin"].strip(" ").upper(), f["fl_date"]) for f in flights
    )
    buckets = ["unknown", "fair", "adverse", "severe"]
    transitions = defaultdict(list)
    for code, day in before.keys() | after.keys():
        if before[code, day] != after[code, day]:
            transitions[
                code, buckets[before[code, day]], buckets[after[code, day]]
            ].append(day)
    expected = [
        (
            *transition,
            len(days),
            min(days),
            max(days),
            sum(departures[transition[0], day] for day in days),
        )
        for transition, days in transitions.items()
    ]
    assert expected
    assert_rows_equal(weather_reload_diff(spark, snapshot), expected)


def test_rejected_reload_leaves_weather_unchanged(spark):
    existing_df = table(spark, "weather_daily", [make_weather_day()])
    bodies = [make_weather_json(("AAA", {"2024-03-05": 20})), "[{"]
    files_df = table(
        spark, "weather_files", [{"path": body, "body": body} for body in bodies]
    )
    assert collect_sorted_rows(
        weather_after_reload(existing_df, files_df, 2024)
    ) == collect_sorted_rows(existing_df)


def test_republish_matches_full_rebuild_from_restated_flights(
    spark, awkward_snapshot, tmp_path
):
    restated_snapshot = shutil.copytree(awkward_snapshot, tmp_path / "restated")
    flights = run_sql(portable_sql("replace_month"), awkward_snapshot)
    pq.write_table(flights, restated_snapshot / "flights.parquet")
    actual_df = trials.restate_and_republish(spark, awkward_snapshot).cache()

    # Published marts count fact table rows, where duplicate weather rows fan out a flight.
    fact_sql = f"(SELECT *, strftime(fl_date, '%Y-%m') AS label FROM ({portable_sql('fct_flights')}))"
    group_by_sql = f"SELECT label, avg(arr_delay) FILTER (cancelled = 0) AS delay FROM {fact_sql} GROUP BY"
    delay_queries = {
        "fct_flights": f"SELECT label, arr_delay AS delay FROM {fact_sql}",
        "mart_carrier_reliability": f"{group_by_sql} label, carrier_code",
        "mart_airport_ops": f"{group_by_sql} label, origin_airport",
        "mart_route_performance": f"{group_by_sql} label, origin_airport, dest_airport",
        "mart_weather_impact": f"{group_by_sql} label, origin_weather_bucket",
    }
    for model, subquery in delay_queries.items():
        expected_sql = f"""SELECT coalesce(label, 'ALL') AS period, count(*) AS row_count,
            sum(delay) AS delay_sum FROM ({subquery}) GROUP BY ROLLUP (label)"""
        model_df = actual_df.filter(actual_df.model == model).select(
            "period", "row_count", "delay_sum"
        )
        assert_matches_sql(model_df, expected_sql, str(restated_snapshot))
