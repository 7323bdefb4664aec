"""Reconcile stored flight row counts against the ingestion audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.merging import last_per_key
from airledger.plans.staging import stg_ingestion_runs
from airledger.schemas import FLIGHT_SOURCE
from airledger.sources.snapshot import read_table


def audited_months(staged_runs: DataFrame) -> DataFrame:
    """Return successful flight loads with YYYY-MM `notes`, parsed into `year` and `month`."""
    return (
        staged_runs.filter(
            (F.col("source_name") == FLIGHT_SOURCE) & (F.col("status") == "ok")
        )
        .filter(F.col("notes").rlike(r"\A\d{4}-\d\d\z"))
        .withColumn("year", F.substring("notes", 1, 4).try_cast("int"))
        .withColumn("month", F.substring("notes", 6, 2).try_cast("int"))
    )


def reconcile_row_counts(raw_flights: DataFrame, staged_runs: DataFrame) -> DataFrame:
    """Compare each reporting month's stored row count with the count logged by its latest load."""
    period_keys = ["year", "month"]
    latest_runs = last_per_key(
        audited_months(staged_runs), period_keys, ["finished_at", "run_id"]
    )
    stored_counts = raw_flights.dropna(subset=period_keys).groupBy(period_keys).count()
    result = (
        F.when(F.isnull("audited_rows"), "unaudited")
        .when(F.col("audited_rows") == F.col("stored_rows"), "match")
        .otherwise("mismatch")
    )
    return (
        latest_runs.join(stored_counts, period_keys, "full")
        .selectExpr(
            *period_keys,
            "run_id",
            "row_count AS audited_rows",
            "nvl(count, 0) AS stored_rows"
        )
        .withColumn("result", result)
    )


def reconcile_audit_counts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reconcile each month's stored flight count against its latest successful audit record."""
    return reconcile_row_counts(
        read_table(spark, snapshot, "flights"), stg_ingestion_runs(spark, snapshot)
    )
