"""Test rebooking wait times when the flight count exceeds the per-task limit."""

from airledger.analytics import rebooking
from airledger.storage import checkpoint_counting
from tests.comparing import assert_rows_equal
from tests.made_up import make_flight, make_legs_df


def test_partition_count_scales_with_flight_count(spark, monkeypatch):
    partition_counts = []

    def checkpoint_spy(df):
        checkpointed_df, row_count = checkpoint_counting(df)
        partition_counts.append(checkpointed_df.rdd.getNumPartitions())
        return checkpointed_df, row_count

    monkeypatch.setattr(rebooking, "checkpoint_counting", checkpoint_spy)
    monkeypatch.setattr(rebooking, "FLIGHTS_PER_TASK", 6, raising=False)
    schedule = [("BB", 800, 1.0), ("BB", 800, 1.0), ("BB", 800, 0.0)]
    schedule += [("CC", 830, 0.0), ("AA", 830, 0.0), ("BB", 1000, 0.0)]
    route_count = 3 * spark.sparkContext.defaultParallelism
    flights = [
        make_flight(
            dest=f"D{route}",
            op_unique_carrier=carrier,
            crs_dep_time=dep_time,
            cancelled=cancelled,
        )
        for route in range(route_count)
        for carrier, dep_time, cancelled in schedule
    ]
    waits_df = rebooking.find_next_flights(make_legs_df(spark, flights))
    expected = [(30, "AA", 120)] * 2 * route_count
    assert_rows_equal(
        waits_df.select("wait_min", "next_carrier", "own_wait_min"), expected
    )
    assert partition_counts == [route_count]
