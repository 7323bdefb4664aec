"""Reliability of carriers, airports and scheduled services over time.

Every analysis pre-aggregates flights to one row per key and day or month. Window partition size is
therefore bounded by the date range, regardless of how many flights a key has.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from airledger.functions import measures
from airledger.functions.calendar import month_label, month_number, month_start
from airledger.operators.joins import materialize_lookup
from airledger.operators.ranking import consecutive_group_id
from airledger.plans.staging import UNKNOWN, stg_airports
from airledger.plans.star import SERVICE, aggregate_by_origin_day, read_legs
from airledger.schemas import DELAY_CAUSES
from airledger.storage import checkpoint

ALL = "ALL"


def reliability_cube_by_state(legs: DataFrame, staged_airports: DataFrame) -> DataFrame:
    """Build a reliability cube over carrier, origin state and month, including all subtotals.

    Rolled-up dimensions are labelled `ALL`. `grouping_level` is a bitmask of those dimensions:
    4 for carrier, 2 for state and 1 for month. Subtotals are weighted by flight, not by group.
    """
    states = staged_airports.groupBy(F.col("iata_code").alias("origin_airport")).agg(
        F.min("state").alias("state")
    )
    dimensions = ("carrier_code", "origin_state", "year_month")
    return (
        legs.groupBy("carrier_code", "origin_airport", month_start())
        .agg(
            measures.flight_count(),
            measures.cancelled_flights(),
            *measures.partial_average_aggs("arr_delay"),
            *measures.partial_average_aggs("is_on_time"),
        )
        .join(states, "origin_airport", "left")
        .withColumn("origin_state", F.coalesce("state", F.lit(UNKNOWN)))
        .withColumn("year_month", month_label("month_start"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            measures.total("flight_count"),
            (F.sum("cancelled_flights") / F.sum("flight_count")).alias("cancel_rate"),
            measures.merge_partial_averages("arr_delay").alias("avg_arr_delay_min"),
            measures.merge_partial_averages("is_on_time").alias("on_time_rate"),
        )
        .fillna(ALL, dimensions)
        .select(
            "grouping_level",
            *dimensions,
            "flight_count",
            "cancel_rate",
            "avg_arr_delay_min",
            "on_time_rate",
        )
    )


def rank_carriers(legs: DataFrame) -> DataFrame:
    """Rank carriers by monthly on-time rate, with previous-month and previous-year values.

    Ties share a rank. Lags use calendar months, so a lag to a month without a rate returns null.
    """

    def lag_by_months(column: str, months: int) -> Column:
        carrier_window = Window.partitionBy("carrier_code").orderBy("month_number")
        return F.first(column).over(carrier_window.rangeBetween(-months, -months))

    rank_window = Window.partitionBy("month_start").orderBy(F.desc("on_time_rate"))
    return (
        legs.filter(measures.has_arrived())
        .groupBy("carrier_code", month_start())
        .agg(measures.on_time_rate())
        .withColumn("on_time_rank", F.rank().over(rank_window))
        .withColumn("month_number", month_number("month_start"))
        .withColumns(
            {
                "previous_rank": lag_by_months("on_time_rank", 1),
                "previous_month_rate": lag_by_months("on_time_rate", 1),
                "previous_year_rate": lag_by_months("on_time_rate", 12),
            }
        )
        .drop("month_number")
    )


def rolling_reliability(legs: DataFrame) -> DataFrame:
    """Compute rolling rates over 7 and 28 calendar days for each origin and day with flights."""

    def rolling_sum(column: str, days: int) -> Column:
        return F.sum(column).over(_airport_day_window(1 - days, 0))

    def rolling_on_time_rate(days: int) -> Column:
        return F.try_divide(
            rolling_sum("is_on_time_sum", days), rolling_sum("is_on_time_count", days)
        )

    daily = aggregate_by_origin_day(
        legs,
        measures.flight_count(),
        measures.cancelled_flights(),
        *measures.partial_average_aggs("is_on_time"),
    )
    return _with_day_number(daily).select(
        "airport_iata",
        "fl_date",
        "flight_count",
        rolling_sum("flight_count", 7).alias("flights_7d"),
        (rolling_sum("cancelled_flights", 7) / rolling_sum("flight_count", 7)).alias(
            "cancel_rate_7d"
        ),
        rolling_on_time_rate(7).alias("on_time_rate_7d"),
        rolling_on_time_rate(28).alias("on_time_rate_28d"),
    )


def detect_anomalous_days(
    legs: DataFrame,
    baseline_days: int = 28,
    min_baseline_flights: int = 10,
    min_disrupted: int = 2,
    z_threshold: int = 3,
) -> DataFrame:
    """Find days when an origin had far more late or cancelled flights than its rolling baseline.

    `baseline_rate` is the disruption rate over the preceding `baseline_days`. `score` is the
    binomial z-score against that rate, and must be strictly greater than `z_threshold`.
    """
    baseline_window = _airport_day_window(-baseline_days, -1)
    daily = aggregate_by_origin_day(
        legs, measures.flight_count(), measures.disrupted_flights()
    )
    with_baseline = _with_day_number(daily).withColumns(
        {
            "past_flights": F.sum("flight_count").over(baseline_window),
            "past_disrupted": F.sum("disrupted_flights").over(baseline_window),
        }
    )
    # Compare using exact integer arithmetic, since rounding could push a score equal to the
    # threshold above it. A square that overflows the decimal type is far above the threshold.
    flights, disrupted, past_flights, past_disrupted = (
        F.col(name).cast("decimal(18, 0)")
        for name in (
            "flight_count",
            "disrupted_flights",
            "past_flights",
            "past_disrupted",
        )
    )
    excess = disrupted * past_flights - flights * past_disrupted
    variance = flights * past_disrupted * (past_flights - past_disrupted)
    exceeds_threshold = F.coalesce(
        F.try_multiply(excess, excess) > variance * z_threshold**2, F.lit(True)
    )
    return (
        with_baseline.filter(
            (disrupted >= min_disrupted) & (past_flights >= min_baseline_flights)
        )
        .filter((variance > 0) & (excess > 0) & exceeds_threshold)
        .select(
            *daily.columns,
            (F.col("past_disrupted") / F.col("past_flights")).alias("baseline_rate"),
            (excess.cast("double") / F.sqrt(variance)).alias("score"),
        )
    )


def split_delay_by_cause(legs: DataFrame) -> DataFrame:
    """Aggregate flown flights' positive delay minutes into five cause rows per carrier-month."""

    def aggregate_cause(cause: str) -> Column:
        minutes = F.when(F.col(f"{cause}_delay") > 0, F.col(f"{cause}_delay"))
        return F.struct(
            F.lit(cause).alias("cause"),
            F.count(minutes).alias("affected_flights"),
            F.coalesce(F.sum(minutes), F.lit(0.0)).alias("delay_minutes"),
        ).alias(cause)

    total_minutes = reduce(
        add, (F.col(f"{cause}.delay_minutes") for cause in DELAY_CAUSES)
    )
    return (
        legs.filter(measures.is_flown())
        .groupBy("carrier_code", month_start())
        .agg(*map(aggregate_cause, DELAY_CAUSES))
        .withColumn("all_minutes", total_minutes)
        .select(
            "carrier_code",
            "month_start",
            "all_minutes",
            F.inline(F.array(*DELAY_CAUSES)),
        )
        .withColumn("minutes_share", F.try_divide("delay_minutes", "all_minutes"))
        .drop("all_minutes")
    )


def find_chronic_disruption_streaks(legs: DataFrame, min_flights: int = 4) -> DataFrame:
    """Find streaks of consecutive months in which over half of a service's flights were disrupted.

    A month with fewer than `min_flights` flights is too small a sample and ends the streak.
    """
    return (
        legs.filter(F.col("flight_number").isNotNull())
        .groupBy(*SERVICE, month_start())
        .agg(measures.flight_count(), measures.disrupted_flights())
        .filter(F.col("flight_count") >= min_flights)
        .filter("2 * disrupted_flights > flight_count")
        .withColumn("run", consecutive_group_id(SERVICE, month_number("month_start")))
        .groupBy(*SERVICE, "run")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            measures.total("flight_count"),
            measures.total("disrupted_flights"),
        )
        .drop("run")
    )


def _with_day_number(daily: DataFrame) -> DataFrame:
    """Add `day_number` as a shared ordering column, so Spark computes all windows with one sort."""
    return daily.withColumn("day_number", F.unix_date("fl_date"))


def _airport_day_window(start: int, end: int) -> WindowSpec:
    return (
        Window.partitionBy("airport_iata")
        .orderBy("day_number")
        .rangeBetween(start, end)
    )


def decompose_on_time_changes(legs: DataFrame) -> DataFrame:
    """Decompose each carrier's month-over-month change in on-time rate by origin.

    `rate_effect` is the origin's change in rate, weighted by its average share of arrived flights.
    `mix_effect` is its change in share, weighted by its average rate. An origin served in only one
    of the two months has only a mix effect. The effects sum to the carrier's total change.
    """
    origin_stats = checkpoint(
        legs.filter(measures.has_arrived())
        .groupBy(
            "carrier_code", month_start(), F.col("origin_airport").alias("airport_iata")
        )
        .agg(F.count("*").alias("flights"), F.avg("is_on_time").alias("rate"))
    )
    join_keys = ["carrier_code", "month_start"]
    carrier_totals = origin_stats.groupBy(join_keys).agg(F.sum("flights").alias("size"))

    def lag_one_month(df: DataFrame) -> DataFrame:
        rename_map = {name: f"earlier_{name}" for name in ("flights", "rate", "size")}
        shifted = df.withColumn("month_start", F.add_months("month_start", 1))
        return shifted.withColumnsRenamed(rename_map)

    w0 = F.expr("earlier_flights / earlier_size")
    w1 = F.expr("flights / size")
    r0 = F.coalesce("earlier_rate", "rate")
    r1 = F.coalesce("rate", "earlier_rate")
    return (
        origin_stats.join(
            lag_one_month(origin_stats), [*join_keys, "airport_iata"], "full"
        )
        .join(
            materialize_lookup(
                carrier_totals.join(lag_one_month(carrier_totals), join_keys)
            ),
            join_keys,
        )
        .fillna(0, ["earlier_flights", "flights"])
        .select(
            *join_keys,
            "airport_iata",
            F.col("earlier_flights").alias("previous_flights"),
            F.col("flights").alias("flight_count"),
            ((r1 - r0) * (w0 + w1) / 2).alias("rate_effect"),
            ((w1 - w0) * (r0 + r1) / 2).alias("mix_effect"),
        )
    )


def reliability_cube(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return reliability by carrier, origin state and month, with all subtotals for drill-down."""
    return reliability_cube_by_state(
        read_legs(spark, snapshot), stg_airports(spark, snapshot)
    )


def carrier_monthly_ranking(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rank carriers by monthly on-time rate, with previous-month and previous-year values."""
    return rank_carriers(read_legs(spark, snapshot))


def airport_rolling_reliability(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each origin's rolling 7-day cancellation rate and 7- and 28-day on-time rates."""
    return rolling_reliability(read_legs(spark, snapshot))


def airport_day_anomalies(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find days when an origin had far more disrupted flights than its rolling baseline."""
    return detect_anomalous_days(read_legs(spark, snapshot))


def delay_cause_breakdown(spark: SparkSession, snapshot: str) -> DataFrame:
    """Break down each carrier's monthly delay minutes by the five reported causes."""
    return split_delay_by_cause(read_legs(spark, snapshot))


def chronically_late_flights(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find services with mostly late or cancelled flights, and each streak's length in months."""
    return find_chronic_disruption_streaks(read_legs(spark, snapshot))


def on_time_change_drivers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Attribute each carrier's monthly on-time rate change to rate and mix effects by origin."""
    return decompose_on_time_changes(read_legs(spark, snapshot))
