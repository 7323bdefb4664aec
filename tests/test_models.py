"""Tests for model business rules and data quality checks, using hand-computed expected values."""

from datetime import date, timedelta

import pytest

from airledger.errors import FailedChecksError, StaleSourceError
from airledger.plans import marts, star
from airledger.plans.staging import stage_flights
from airledger.quality.freshness import check_freshness, require_fresh
from airledger.quality.model_checks import Checks, require_passing, run_checks
from airledger.session import create_literal_df
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.made_up import (
    NOW,
    make_flight,
    make_legs_df,
    make_staged_weather_df,
    table,
    make_weather_day,
)

MARCH = date(2024, 3, 1)


def test_fifteen_minute_delay_counts_as_on_time(spark):
    flights = [make_flight(arr_delay=delay) for delay in (None, 15.0, 15.5)] + [
        make_flight(cancelled=1.0)
    ]
    actual = collect_sorted_rows(
        make_legs_df(spark, flights), "arr_delay", "is_on_time"
    )
    assert actual == [(None, None), (0.0, None), (15.0, 1), (15.5, 0)]


def test_precipitation_or_wind_alone_determines_weather_bucket(spark):
    cases_by_bucket = {
        "fair": [(None, None), (0.9, 24.9)],
        "adverse": [(1.0, 0.0), (None, 25.0), (9.9, 39.9)],
        "severe": [(10.0, None), (0.0, 40.0)],
    }
    weather_rows = [
        make_weather_day(bucket, precip_mm=precip, wind_max_kmh=wind)
        for bucket, cases in cases_by_bucket.items()
        for precip, wind in cases
    ]
    actual = collect_sorted_rows(
        make_staged_weather_df(spark, weather_rows), "airport_iata", "weather_bucket"
    )
    assert len(actual) == 7 and all(code.lower() == bucket for code, bucket in actual)


def test_null_weather_readings_are_fair_and_missing_row_is_unknown(spark):
    flights = [make_flight(arr_delay=20.0), make_flight(origin="BBB")]
    weather_df = make_staged_weather_df(spark, [make_weather_day(" aaa")])
    fact_df = star.flight_fact(
        stage_flights(table(spark, "flights", flights)), weather_df
    )
    expected = [
        ("fair", MARCH, 1, 20.0, 0.0, 0.0, None, 0.0, 0.0),
        ("unknown", MARCH, 1, 0.0, 0.0, 1.0, None, None, None),
    ]
    assert collect_sorted_rows(marts.weather_impact(fact_df)) == expected
    assert (
        collect_sorted_rows(
            marts.weather_impact_from_days(make_legs_df(spark, flights), weather_df)
        )
        == expected
    )


def test_averages_include_only_operated_flights(spark):
    flights = [
        make_flight(dep_delay=-4.0, arr_delay=-6.0, cancelled=None, month=7),
        make_flight(dep_delay=10.0, arr_delay=30.0),
        make_flight(dep_delay=60.0, arr_delay=None, diverted=1.0),
        make_flight(dep_delay=500.0, arr_delay=500.0, cancelled=1.0),
        make_flight(dep_delay=900.0, arr_delay=900.0, cancelled=2.0),
    ]
    operations_df = marts.airport_operations(make_legs_df(spark, flights))
    assert_rows_equal(operations_df, [("AAA", MARCH, 5, 1, 0.2, 22.0, 12.0, 0.5)])


def test_fully_cancelled_route_has_distance_and_null_rates(spark):
    routes_df = marts.route_performance(
        make_legs_df(spark, [make_flight(cancelled=1.0)])
    )
    assert collect_sorted_rows(routes_df) == [
        ("AAA", "BBB", MARCH, 1, None, None, 500.0)
    ]


def test_date_dimension_fills_gaps_and_starts_week_on_sunday(spark):
    dates_df = star.date_dimension(
        make_legs_df(
            spark, [make_flight(date(2024, 2, 28)), make_flight(date(2024, 3, 3))]
        )
    )
    assert [
        (day.day, weekday, label)
        for day, _, _, weekday, label in collect_sorted_rows(dates_df)
    ] == [
        (28, 3, "2024-02"),
        (29, 4, "2024-02"),
        (1, 5, "2024-03"),
        (2, 6, "2024-03"),
        (3, 0, "2024-03"),
    ]


def test_freshness_threshold_is_not_breached_at_exact_boundary(spark):
    day = timedelta(days=1)
    week = timedelta(days=7)
    microsecond = timedelta(microseconds=1)
    ages_by_table = {
        "a": [-day],
        "b": [day],
        "c": [day + microsecond],
        "d": [week],
        "e": [week + microsecond],
    }
    tables = {
        name: table(
            spark, "flights", [make_flight(loaded_at=NOW - age) for age in row_ages]
        )
        for name, row_ages in (ages_by_table | {"f": []}).items()
    }
    report_df = check_freshness(tables, NOW)
    assert [row[-1] for row in collect_sorted_rows(report_df)] == ["pass"] * 2 + [
        "warn"
    ] * 2 + ["error"] * 2
    require_fresh(report_df.filter("source_table <= 'd'"))
    with pytest.raises(StaleSourceError, match="e, f"):
        require_fresh(report_df)


def test_each_check_type_reports_exact_failure_count(spark):
    codes = ["A", "A", "A", "B", "X", "X", "", None, None]
    relations = {
        "child": create_literal_df(spark, [[code] for code in codes], "code string"),
        "parent": create_literal_df(spark, [["A"], ["A"], ["B"], [None]], "key string"),
    }
    checks = Checks(
        ("code",), ("code",), {"code": ["A", "B", ""]}, {"code": ("parent", "key")}
    )
    report_df = run_checks(relations, {"child": checks})
    assert collect_sorted_rows(report_df, "check_name", "failures") == [
        ("accepted_values", 1),
        ("not_null", 2),
        ("relationships", 3),
        ("unique", 2),
    ]
    with pytest.raises(
        FailedChecksError, match=r"child: code fails accepted_values \(1\)"
    ):
        require_passing(report_df)
