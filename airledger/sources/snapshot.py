"""Read snapshots: directories with one Parquet export, `<table>.parquet`, per table.

Every report runs directly against a snapshot, and a warehouse's `raw` directory is also a valid
snapshot. In addition to the raw tables, an exported snapshot may contain pending deliveries.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airledger import schemas

# Default as-of time and reporting period. These are fixed so that reports on the same snapshot
# are reproducible.
REPORT_TIME = datetime(2025, 1, 21, tzinfo=UTC)
REPORT_YEAR = 2024
RESTATED_MONTH = 11

TABLE_SCHEMAS = {
    "flights": schemas.FLIGHTS,
    "weather_daily": schemas.WEATHER_DAILY,
    "airports": schemas.AIRPORTS,
    "ingestion_runs": schemas.INGESTION_RUNS,
    "carrier_names": schemas.CARRIER_NAMES,
    "hub_list": schemas.HUB_LIST,
    "flight_records": schemas.FLIGHT_RECORDS,
    "flight_archives": schemas.FLIGHT_ARCHIVES,
    "weather_files": schemas.WEATHER_FILES,
}


def read_table(spark: SparkSession, snapshot: str, table_name: str) -> DataFrame:
    """Read a table from the snapshot using its declared schema."""
    schema = TABLE_SCHEMAS[table_name]
    return (
        spark.read.schema(schema)
        .parquet(f"{snapshot}/{table_name}.parquet")
        .selectExpr(*schema.names)
    )
