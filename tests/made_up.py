"""Builders for small test inputs. All flights, airports, carriers and files are synthetic."""

import csv
import io
import json
import os
import zipfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from airledger.plans.staging import stage_flights, stage_weather
from airledger.plans.star import to_legs
from airledger.schemas import FLIGHT_COLUMNS, HUB_LIST
from airledger.sources.archives import ACCEPTED_HEADERS
from airledger.sources.snapshot import TABLE_SCHEMAS

NOW = datetime(2025, 1, 21, tzinfo=UTC)
EARLIER = NOW - timedelta(hours=12)
DEFAULT_DATE = date(2024, 3, 5)


def make_flight(fl_date: date = DEFAULT_DATE, **overrides) -> dict:
    return {
        "fl_date": fl_date,
        "year": fl_date.year,
        "month": fl_date.month,
        "op_unique_carrier": "C1",
        "op_carrier_fl_num": "10",
        "origin": "AAA",
        "dest": "BBB",
        "crs_dep_time": 900,
        "crs_arr_time": 1100,
        "dep_delay": 0.0,
        "arr_delay": 0.0,
        "taxi_out": 10.0,
        "cancelled": 0.0,
        "diverted": 0.0,
        "distance": 500.0,
        "source_file": "stored.zip",
        "loaded_at": EARLIER,
    } | overrides


def make_raw_record(day: date = DEFAULT_DATE, **overrides) -> dict:
    """Build a raw flight record with the flight fields as unparsed strings."""
    raw_fields = {
        name: str(value)
        for name, value in make_flight(day).items()
        if name in FLIGHT_COLUMNS
    }
    return (
        raw_fields
        | {"record_id": 1, "source_file": "extract.csv", "received_at": EARLIER}
        | overrides
    )


def make_weather_day(
    airport: str = "AAA", day: date = DEFAULT_DATE, **measures
) -> dict:
    return {
        "airport_iata": airport,
        "weather_date": day,
        "loaded_at": EARLIER,
    } | measures


def make_airport(code: str, **overrides) -> dict:
    """Build a row for the airports table or the hub list."""
    location = {"airport_name": f"{code} Field", "latitude": 40.0, "longitude": -100.0}
    return {"list_pos": 1, "iata_code": code, "is_hub": True} | location | overrides


def make_ingestion_run(run_id: int, **overrides) -> dict:
    timestamps = {"started_at": EARLIER, "finished_at": EARLIER}
    load_metadata = {
        "source_name": "bts_flights",
        "status": "ok",
        "row_count": 1,
        "notes": "2024-03",
    }
    return {"run_id": run_id} | timestamps | load_metadata | overrides


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name].toNullable()))


def table(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), TABLE_SCHEMAS[name].toNullable()
    )


def make_legs_df(spark, flights: list[dict]) -> DataFrame:
    return to_legs(stage_flights(table(spark, "flights", flights)))


def make_staged_weather_df(spark, weather_rows: list[dict]) -> DataFrame:
    return stage_weather(table(spark, "weather_daily", weather_rows))


def write_snapshot(folder: Path, **tables: list[dict]) -> str:
    """Write a snapshot with the given rows, leaving all other tables empty, and return its path."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_csv_text(rows: list[dict], columns=FLIGHT_COLUMNS, headers=None) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerow(headers or columns)
    writer.writerows([row.get(name) for name in columns] for row in rows)
    return buffer.getvalue()


def make_archive_csv(
    records: list[dict], columns=FLIGHT_COLUMNS, spelling: int = 0
) -> str:
    return make_csv_text(
        records, columns, [ACCEPTED_HEADERS[name][spelling] for name in columns]
    )


def make_zip_archive(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive, padded with a comment to pass the minimum download size check."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        zip_file.comment = b"." * 1000
        for name, content in members.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def archive(records: list[dict], **layout) -> bytes:
    return make_zip_archive({"flights.csv": make_archive_csv(records, **layout)})


def archive_path(month: int, drop: str = "a", year: int = 2024) -> str:
    return f"{drop}/bts_ontime_{year}_{month:02d}.zip"


def make_weather_json(*blocks: tuple[str, dict[str, float | None]]) -> str:
    """Build weather JSON from (airport code, precipitation by date) pairs."""
    daily = (
        {"time": [*precipitation], "precipitation_sum": [*precipitation.values()]}
        for _, precipitation in blocks
    )
    return json.dumps(
        [{"airport_iata": code, "daily": next(daily)} for code, _ in blocks]
    )


def write_landing_file(
    landing, path: str, content: str | bytes, at: datetime | None = None
) -> None:
    target = Path(landing.path(path))
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(content.encode() if isinstance(content, str) else content)
    if at:
        os.utime(target, (at.timestamp(), at.timestamp()))


def write_landing_archive(
    landing, month: int, records: list[dict], drop: str = "a", **layout
) -> None:
    write_landing_file(
        landing, f"flights/{archive_path(month, drop)}", archive(records, **layout)
    )


def write_landing_lookups(landing) -> None:
    write_landing_file(
        landing, "hub_list.csv", make_csv_text([make_airport("AAA")], HUB_LIST.names)
    )
    write_landing_file(
        landing, "carrier_names.csv", "carrier_code,carrier_name\nC1,First Air\n"
    )


def list_data_files(warehouse_table) -> set[str]:
    """Return the relative paths of the table's Parquet files. File names are unique per write."""
    root = Path(warehouse_table.location.removeprefix("file:"))
    return {str(path.relative_to(root)) for path in root.rglob("part-*.parquet")}
