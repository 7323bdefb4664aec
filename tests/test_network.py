from datetime import date, datetime
from itertools import pairwise
from unittest import mock

import pytest
from pyspark.sql import functions as F

from airledger.network.journeys import shortest_routes, earliest_arrivals
from airledger.network.structure import carrier_networks, rank_airports
from airledger.operators import graph, joins
from airledger.session import overridden
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.made_up import make_flight, make_legs_df


@pytest.fixture(params=["broadcast", "shuffled"], autouse=True)
def join_strategy(request, spark, monkeypatch):
    conf_overrides = {}
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", -1)
        conf_overrides["spark.sql.autoBroadcastJoinThreshold"] = "-1"
    with overridden(spark, conf_overrides):
        yield


def test_pagerank_redistributes_dangling_node_score(spark):
    routes = ["AB", "AB", "AC", "BA", "DA", "AA"]
    scores = dict.fromkeys("ABCD", 1 / 4)
    for _ in range(20):
        contributions = {
            "A": scores["B"] + scores["D"],
            "B": scores["A"] * 2 / 3,
            "C": scores["A"] / 3,
        }
        scores = {
            node: 0.15 / 4 + 0.85 * (contributions.get(node, 0) + scores["C"] / 4)
            for node in scores
        }
    ranked_df = rank_airports(
        make_legs_df(
            spark, [make_flight(origin=origin, dest=dest) for origin, dest in routes]
        )
    )
    assert_rows_equal(ranked_df, scores.items())


def test_carrier_networks_connect_long_chains_per_carrier(spark):
    chain = [f"C{i * 5 % 41:02d}" for i in range(1, 41)]
    flights = [
        make_flight(origin=origin, dest=dest) for origin, dest in pairwise(chain)
    ]
    flights += [
        make_flight(origin="Z", dest="Z"),
        make_flight(origin="Z", dest="C01", cancelled=1.0),
        make_flight(origin="Z", dest="C02", op_unique_carrier="C2"),
    ]
    expected = [("C1", code, "C01", 40) for code in chain] + [("C1", "Z", "Z", 1)]
    expected += [("C2", "C02", "C02", 2), ("C2", "Z", "C02", 2)]
    assert_rows_equal(carrier_networks(make_legs_df(spark, flights)), expected)


def test_connected_components_converges_quickly_on_long_chains(spark):
    edges_df = (
        spark.range(3000)
        .filter("id != 999")
        .selectExpr("id AS source", "id + 1 AS target")
    )
    with mock.patch.object(
        graph, "write_through", wraps=graph.write_through
    ) as write_through_spy:
        components_df = graph.connected_components(edges_df)
    component_stats_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert collect_sorted_rows(component_stats_df.drop("component")) == [
        (0, 999, 1000),
        (1000, 3000, 2001),
    ]
    assert write_through_spy.call_count < 25


def test_shortest_routes_minimizes_legs_and_distance_independently(spark):
    route_distances = [
        ("AD", 900),
        ("AD", 800),
        ("AB", 100),
        ("BC", 100),
        ("CD", 100),
        ("EA", 5),
        ("AF", 0),
    ]
    legs_df = make_legs_df(
        spark,
        [
            make_flight(origin=origin, dest=dest, distance=miles)
            for (origin, dest), miles in route_distances
        ],
    )
    assert collect_sorted_rows(shortest_routes(legs_df)) == [
        ("A", 0, 0.0),
        ("B", 1, 100.0),
        ("C", 2, 200.0),
        ("D", 1, 300.0),
        ("E", None, None),
    ]
    assert collect_sorted_rows(shortest_routes(legs_df, start="C").dropna()) == [
        ("C", 0, 0.0),
        ("D", 1, 100.0),
    ]


def test_earliest_arrivals_requires_minimum_connection_time_and_same_month_legs(spark):
    month_end = date(2024, 3, 31)
    next_month_start = date(2024, 4, 1)
    schedule = [
        (month_end, "AB", 800, 900),
        (month_end, "AC", 2300, 100),
        (month_end, "BC", 944, 1000),
        (month_end, "BC", 945, 1100),
        (month_end, "CD", 2400, 30),
        (month_end, "CA", 1200, 1300),
        (next_month_start, "DE", 900, 1000),
    ]
    flights = [
        make_flight(
            day, origin=origin, dest=dest, crs_dep_time=dep_time, crs_arr_time=arr_time
        )
        for day, (origin, dest), dep_time, arr_time in schedule
    ]
    assert collect_sorted_rows(
        earliest_arrivals(make_legs_df(spark, flights), start="A").drop("month_start")
    ) == [
        ("B", datetime(2024, 3, 31, 9)),
        ("C", datetime(2024, 3, 31, 11)),
        ("D", datetime(2024, 4, 1, 0, 30)),
    ]
