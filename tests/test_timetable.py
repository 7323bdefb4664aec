"""Test pairwise flight analyses against brute-force results using non-default time windows."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from airledger.analytics.timetable import congestion, count_connections
from tests.comparing import assert_rows_equal
from tests.made_up import make_flight, make_legs_df


@pytest.fixture(scope="module")
def flights() -> list[dict]:
    """Generate four days of flights across a month boundary, in 15-minute steps to hit window bounds."""
    rng = random.Random(5)
    hhmm_times = [
        hour * 100 + minute for hour in range(24) for minute in (0, 15, 30, 45)
    ] + [2400]
    random_flights = [
        make_flight(
            date(2024, 3, 30) + timedelta(days=rng.randrange(4)),
            origin=rng.choice("AB"),
            dest=rng.choice("AB"),
            crs_dep_time=rng.choice(hhmm_times),
            crs_arr_time=rng.choice(hhmm_times),
            arr_delay=rng.choice([None, -30.0, 0.0, 14.5, 15.0, 15.5, 120.0, 5000.0]),
            cancelled=rng.choice([0.0, 0.0, 0.0, 1.0]),
        )
        for _ in range(300)
    ]
    return random_flights + random_flights[:1] * 150


def get_departure_minutes(leg: dict) -> int:
    hours, minutes = divmod(leg["crs_dep_time"], 100)
    return (leg["fl_date"].toordinal() * 24 + hours) * 60 + minutes


def get_arrival_minutes(leg: dict) -> int:
    is_overnight = leg["crs_arr_time"] < leg["crs_dep_time"]
    return (
        get_departure_minutes(leg | {"crs_dep_time": leg["crs_arr_time"]})
        + is_overnight * 24 * 60
    )


@pytest.mark.parametrize("within", [0, 2000])
def test_nearby_departures(spark, flights, within):
    departures = [
        (leg["origin"], get_departure_minutes(leg))
        for leg in flights
        if not leg["cancelled"]
    ]
    congestion_counts = Counter(
        (
            origin,
            sum(
                other_origin == origin and abs(time - other_time) <= within
                for other_origin, other_time in departures
            )
            - 1,
        )
        for origin, time in departures
    )
    actual_df = congestion(make_legs_df(spark, flights), within)
    expected = [(*key, count) for key, count in congestion_counts.items()]
    assert_rows_equal(
        actual_df.select("airport_iata", "nearby_departures", "flight_count"), expected
    )


@pytest.mark.parametrize(
    ("shortest", "longest", "transfer"), [(15, 15, 30), (30, 3000, 45)]
)
def test_offered_and_missed_connections(spark, flights, shortest, longest, transfer):
    offered, missed = Counter(), Counter()
    for inbound in flights:
        key = (
            inbound["dest"],
            inbound["op_unique_carrier"],
            inbound["fl_date"].replace(day=1),
        )
        arrival_minutes = get_arrival_minutes(inbound)
        delay = inbound["arr_delay"] or 0
        for outbound in flights:
            layover = get_departure_minutes(outbound) - arrival_minutes
            if outbound["origin"] == inbound["dest"] and shortest <= layover <= longest:
                offered[key] += 1
                missed[key] += inbound["cancelled"] == 1 or layover - delay < transfer
    actual_df = count_connections(
        make_legs_df(spark, flights), shortest, longest, transfer
    )
    assert_rows_equal(
        actual_df, [(*key, count, missed[key]) for key, count in offered.items()]
    )
