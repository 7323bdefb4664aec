"""Flight status predicates (flown, late, cancelled) and the measures built on them.

These apply to staged flights. `cancelled` is numeric: a value other than 0 or 1 counts as neither
flown nor cancelled. Aggregates are aliased to their standard output names and ignore nulls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_flown() -> Column:
    return F.col("cancelled") == 0


def is_cancelled() -> Column:
    return F.col("cancelled") == 1


def has_arrived() -> Column:
    """Match flown flights with a non-null arrival delay, whose on-time status is known."""
    return is_flown() & F.col("arr_delay").isNotNull()


def is_late() -> Column:
    return is_flown() & (F.col("is_on_time") == 0)


def flight_count() -> Column:
    return F.count("*").alias("flight_count")


def cancelled_flights() -> Column:
    return F.count_if(is_cancelled()).alias("cancelled_flights")


def arrived_flights() -> Column:
    return F.count_if(has_arrived()).alias("arrived_flights")


def late_flights() -> Column:
    return F.count_if(is_late()).alias("late_flights")


def disrupted_flights() -> Column:
    """Count flights that were cancelled or arrived late."""
    return F.count_if(is_cancelled() | is_late()).alias("disrupted_flights")


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows that meet `condition`, ignoring rows where it is null."""
    return F.avg(condition.cast("double"))


def cancel_rate() -> Column:
    return fraction_where(is_cancelled()).alias("cancel_rate")


def flown_average(column: str) -> Column:
    """Average `column` over flown flights only, since cancelled flights can still have delays."""
    return F.avg(F.when(is_flown(), F.col(column)))


def average_minutes(column: str) -> Column:
    """Average a duration over flown flights, aliased as `avg_<column>_min`."""
    return flown_average(column).alias(f"avg_{column}_min")


def on_time_rate() -> Column:
    return flown_average("is_on_time").alias("on_time_rate")


def partial_average_aggs(column: str) -> list[Column]:
    """Return the sum and count for `flown_average`. Unlike an average, these can be rolled up."""
    value = F.when(is_flown(), F.col(column))
    return [
        F.sum(value).alias(f"{column}_sum"),
        F.count(value).alias(f"{column}_count"),
    ]


def merge_partial_averages(column: str) -> Column:
    """Merge the output of `partial_average_aggs` into an average weighted by flight count."""
    return F.try_divide(F.sum(f"{column}_sum"), F.sum(f"{column}_count"))


def total(column: str) -> Column:
    """Sum a count column, keeping its name and returning 0 if there are no values."""
    return F.coalesce(F.sum(column), F.lit(0)).alias(column)
