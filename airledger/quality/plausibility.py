"""Detect flight records that satisfy every constraint but are internally inconsistent."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions import measures
from airledger.functions.calendar import is_clock_time, month_start
from airledger.plans.star import read_legs
from airledger.schemas import DELAY_CAUSES

# Durations are reported in whole minutes, so their sums may be off by one.
_TOLERANCE_MINUTES = 1


def flight_rules() -> dict[str, Column]:
    """Return rule predicates by name: true for a violation, null where the rule does not apply."""

    def exceeds_tolerance(left: str, right: str) -> Column:
        return F.expr(f"abs(({left}) - ({right})) > {_TOLERANCE_MINUTES}")

    time_columns = ("crs_dep_time", "dep_time", "crs_arr_time", "arr_time")
    cause_sum = " + ".join(f"{cause}_delay" for cause in DELAY_CAUSES)
    is_completed = measures.is_flown() & (F.col("diverted") == 0)
    return {
        "invalid_clock": F.greatest(*(~is_clock_time(name) for name in time_columns)),
        "filed_under_other_month": F.expr(
            "year != year(fl_date) OR month != month(fl_date)"
        ),
        "goes_nowhere": F.expr("origin_airport = dest_airport OR distance <= 0"),
        "cancelled_with_arrival": F.when(
            measures.is_cancelled(), F.isnotnull("arr_delay")
        ),
        "completed_without_arrival": F.when(is_completed, F.isnull("arr_delay")),
        "causes_do_not_add_up": exceeds_tolerance(cause_sum, "arr_delay"),
        "phases_do_not_add_up": exceeds_tolerance(
            "taxi_out + air_time + taxi_in", "actual_elapsed_time"
        ),
        "delays_contradict_duration": exceeds_tolerance(
            "arr_delay - dep_delay", "actual_elapsed_time - crs_elapsed_time"
        ),
    }


def count_violations(legs: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per carrier, month and violated rule, computed in a single aggregation."""
    rule_counts = (
        F.struct(
            F.lit(name).alias("rule"),
            F.count(is_violated).alias("tested_flights"),
            F.count_if(is_violated).alias("violations"),
        )
        for name, is_violated in rules.items()
    )
    return (
        legs.groupBy("carrier_code", month_start())
        .agg(F.array(*rule_counts).alias("tallies"))
        .select("carrier_code", "month_start", F.inline("tallies"))
        .filter("violations > 0")
        .withColumn("violation_rate", F.col("violations") / F.col("tested_flights"))
    )


def flight_plausibility_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report monthly rule violations per carrier, to identify carriers that need follow-up."""
    return count_violations(read_legs(spark, snapshot), flight_rules())
