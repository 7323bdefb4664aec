"""Expected results of the 2024 loads for a snapshot, computed row by row in plain Python."""

from tests.made_up import NOW
from tests.plain_python import (
    Archive,
    get_latest_weather,
    read_table_rows,
    parse_weather_days,
)


def read_archives(snapshot: str) -> list[Archive]:
    return [Archive(**file) for file in read_table_rows(snapshot, "flight_archives")]


def get_monthly_batches(snapshot: str) -> dict[int, list[dict] | None]:
    """Map each delivered month to its raw rows, or to None if the month is rejected."""
    ready_archives = [archive for archive in read_archives(snapshot) if archive.ready]
    batches = {}
    for month in range(1, 13):
        if archives := [
            archive for archive in ready_archives if archive.period == (2024, month)
        ]:
            rows = [
                flight | {"source_file": archive.name, "loaded_at": NOW}
                for archive in archives
                for flight in archive.flights()
            ]
            batches[month] = (
                rows if all(a.verdict() == "accepted" for a in archives) else None
            )
    return batches


def get_expected_flights(snapshot: str) -> list[dict]:
    loaded = {
        (2024, m): rows
        for m, rows in get_monthly_batches(snapshot).items()
        if rows is not None
    }
    unchanged = [
        f
        for f in read_table_rows(snapshot, "flights")
        if (f["year"], f["month"]) not in loaded
    ]
    return unchanged + [flight for rows in loaded.values() for flight in rows]


def get_weather_files_for_year(snapshot: str) -> list[dict]:
    files = read_table_rows(snapshot, "weather_files")
    return [
        file for file in files if file["path"].split("/")[-1] == "hubs_daily_2024.json"
    ]


def get_accepted_weather_files(snapshot: str) -> list[dict]:
    files = get_weather_files_for_year(snapshot)
    return (
        files
        if all(parse_weather_days(file["body"]) is not None for file in files)
        else []
    )


def read_stored_weather(snapshot: str) -> dict[tuple, tuple]:
    """Return the weather measures and load time, keyed by (airport, date)."""
    rows = [
        tuple(record.values()) for record in read_table_rows(snapshot, "weather_daily")
    ]
    return {row[:2]: row[2:] for row in rows}


def get_expected_weather(snapshot: str) -> dict[tuple, tuple]:
    weather = read_stored_weather(snapshot)
    if files := get_accepted_weather_files(snapshot):
        weather = {
            key: values for key, values in weather.items() if key[1].year != 2024
        }
        weather |= {
            key: (*values[:-1], NOW)
            for key, values in get_latest_weather(files).items()
        }
    return weather


def flatten_keyed_rows(rows_by_key: dict[tuple, tuple]) -> list[tuple]:
    return [key + values for key, values in rows_by_key.items()]
