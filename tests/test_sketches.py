"""Test the approximate reports and stratified sample against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from airledger.analytics import sketches
from airledger.analytics.samples import stratified_flight_sample
from airledger.plans.star import FLIGHT_KEY, ROUTE, read_legs
from airledger.schemas import FLIGHT_COLUMNS, REPORTED_FLIGHT
from airledger.sources.csv_files import read_lookup
from airledger.sources.snapshot import read_table
from tests.comparing import (
    assert_rows_equal,
    count_row_occurrences,
    collect_sorted_rows,
)


@pytest.fixture(params=["large", "awkward"])
def snapshot(request) -> str:
    return request.getfixturevalue(f"{request.param}_snapshot")


def test_quantiles_are_within_rank_error_bounds(spark, snapshot):
    arrived_df = read_legs(spark, snapshot).filter(
        "cancelled = 0 AND arr_delay IS NOT NULL"
    )
    delays = defaultdict(list)
    for delay, origin, day in collect_sorted_rows(
        arrived_df, "arr_delay", "origin_airport", "fl_date"
    ):
        for period in (f"{day:%Y-%m}", "ALL"):
            delays[origin, period].append(delay)

    actual = collect_sorted_rows(sketches.approx_delay_quantiles(spark, snapshot))
    assert [row[:2] for row in actual] == sorted(delays)
    for origin, period, count, *estimates in actual:
        sorted_delays = delays[origin, period]
        assert count == len(sorted_delays) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                bisect_right(sorted_delays, estimate) >= (quantile - 0.002) * count - 1
            )
            assert (
                bisect_left(sorted_delays, estimate) <= (quantile + 0.002) * count + 1
            )


def test_distinct_services_are_estimated_from_persisted_sketches(
    spark, snapshot, tmp_path
):
    flights_df = read_legs(spark, snapshot).filter("flight_number IS NOT NULL")
    service_counts = defaultdict(Counter)
    for day, carrier, *service in collect_sorted_rows(flights_df, *FLIGHT_KEY):
        for period in (f"{day:%Y-%m}", f"{day:%Y}", "ALL"):
            service_counts[carrier, period][tuple(service)] += 1

    sketch_path = str(tmp_path / "sketches")
    estimates_df = sketches.approx_distinct_services(spark, snapshot, sketch_path)
    assert all(sketch_path in file for file in estimates_df.inputFiles())
    actual = collect_sorted_rows(estimates_df)
    assert [row[:2] for row in actual] == sorted(service_counts)
    for carrier, period, flight_count, estimate in actual:
        exact_counts = service_counts[carrier, period]
        assert flight_count == exact_counts.total()
        assert estimate == pytest.approx(len(exact_counts), rel=0.03, abs=1)


def test_heavy_hitter_routes_match_exact_counts(spark, snapshot):
    route_counts = count_row_occurrences(read_legs(spark, snapshot), *ROUTE)
    total = route_counts.total()
    expected = [
        (*route, count, total)
        for route, count in route_counts.items()
        if count * 500 >= total
    ]
    assert collect_sorted_rows(
        sketches.approx_busiest_routes(spark, snapshot)
    ) == sorted(expected)


def test_heavy_hitter_at_exact_threshold_is_detected_among_rare_routes(spark):
    flights_df = spark.range(100_000).selectExpr(
        "if(id < 200, 'ON', if(id < 399, 'UNDER', string(id))) AS origin_airport",
        "'X' AS dest_airport",
    )
    assert collect_sorted_rows(sketches.heavy_routes(flights_df.repartition(7))) == [
        ("ON", "X", 200, 100_000)
    ]


def test_sample_covers_every_stratum_and_is_subset_of_source(spark, snapshot, tmp_path):
    sample_df = stratified_flight_sample(spark, snapshot, str(tmp_path / "extract"))
    strata_df = read_legs(spark, snapshot).selectExpr(
        "carrier_code", "trunc(fl_date, 'month')"
    )
    stratum_sizes = count_row_occurrences(strata_df, "*")
    expected = [
        (*stratum, size, -(-size // 100)) for stratum, size in stratum_sizes.items()
    ]
    assert_rows_equal(
        sample_df.groupBy("carrier_code", "month_start", "stratum_rows").count(),
        expected,
    )

    extract_counts = count_row_occurrences(
        read_lookup(spark, str(tmp_path / "extract"), REPORTED_FLIGHT), "*"
    )
    assert extract_counts.total() == sample_df.count()
    assert extract_counts <= count_row_occurrences(
        read_table(spark, snapshot, "flights"), *FLIGHT_COLUMNS
    )


def test_sample_is_representative(spark, large_snapshot):
    sample_df = stratified_flight_sample(spark, large_snapshot)
    for feature_expr in ("origin_airport", "arr_delay > 15"):
        sample_counts = Counter(collect_sorted_rows(sample_df.selectExpr(feature_expr)))
        population_counts = Counter(
            collect_sorted_rows(
                read_legs(spark, large_snapshot).selectExpr(feature_expr)
            )
        )
        for value, count in population_counts.items():
            assert sample_counts[value] / sample_counts.total() == pytest.approx(
                count / population_counts.total(), abs=0.03
            )
