"""Row-by-row Python reference implementation of landing file parsing, to verify the Spark readers."""

import csv
import io
import json
import math
import re
import zipfile
from datetime import date, datetime

import pyarrow.parquet as pq

from airledger.schemas import CODE_COLUMNS, REPORTED_FLIGHT
from airledger.sources.archives import ACCEPTED_HEADERS
from airledger.sources.weather import MEASURE_ARRAYS

DATE_FORMATS = ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y", "%m/%d/%Y %I:%M:%S %p")


def read_table_rows(snapshot: str, name: str) -> list[dict]:
    return pq.read_table(f"{snapshot}/{name}.parquet").to_pylist()


def has_unclosed_quote(text: str) -> bool:
    state = "start"
    for char in text:
        if state == "quoted":
            state = "start" if char == '"' else state
        elif char in ",\r\n":
            state = "start"
        else:
            state = "quoted" if (state, char) == ("start", '"') else "plain"
    return state == "quoted"


class Archive:
    def __init__(self, path: str, content: bytes, **_) -> None:
        self.path = path
        self.name = path.split("/")[-1]
        self.size = len(content)
        name_match = re.fullmatch(
            r"bts_ontime_([0-9]{4})_(0[1-9]|1[012])\.zip", self.name
        )
        self.period = (
            (int(name_match[1]), int(name_match[2])) if name_match else (None, None)
        )
        self.member = None
        self.records = None
        self.header = []
        self.reason = "bad_name" if not name_match else self._open(content)
        self.ready = self.reason == "ok"

    def place(self, column: str) -> int | None:
        for alias in ACCEPTED_HEADERS[column]:
            exact_matches = [
                index for index, name in enumerate(self.header) if name == alias
            ]
            case_insensitive_matches = [
                index
                for index, name in enumerate(self.header)
                if name.lower() == alias.lower()
            ]
            if case_insensitive_matches:
                return (
                    exact_matches[0] if exact_matches else case_insensitive_matches[-1]
                )
        return None

    def flights(self) -> list[dict]:
        return [parse_record(record) for record in self.records or []]

    def verdict(self) -> str:
        if not self.ready:
            return "not_ready"
        is_valid = self.records is not None and all(
            (flight["year"], flight["month"]) == self.period
            and all(flight[name] for name in ("fl_date", *CODE_COLUMNS))
            for flight in self.flights()
        )
        return "accepted" if is_valid else "rejected"

    def _open(self, content: bytes) -> str:
        if self.size < 1000:
            return "too_small"
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            return "not_zip"
        self.member = next(
            (n for n in zip_file.namelist() if n.lower().endswith(".csv")), None
        )
        if self.member is None:
            return "no_csv"
        text = zip_file.read(self.member).decode("utf-8-sig", errors="replace")
        self.header, *rows = list(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        ) or [[]]
        column_indices = {column: self.place(column) for column in ACCEPTED_HEADERS}
        if (
            None not in column_indices.values()
            and "\ufffd" not in text
            and not has_unclosed_quote(text)
        ):
            padded_rows = (row + [""] * len(self.header) for row in rows)
            self.records = [
                {name: row[index] or None for name, index in column_indices.items()}
                for row in padded_rows
            ]
        return "ok"


def parse_record(record: dict) -> dict:
    return {
        field.name: _parse_field(field, record[field.name]) for field in REPORTED_FLIGHT
    }


def _parse_field(field, text: str | None):
    type_name = field.dataType.typeName()
    if field.name in CODE_COLUMNS:
        return (text or "NAN").strip().upper() or None
    if not text or type_name == "string":
        return text or None
    if type_name == "date":
        return next(
            filter(
                None,
                (
                    _parse_date(text.strip(" "), date_format)
                    for date_format in DATE_FORMATS
                ),
            ),
            None,
        )
    try:
        number = float(text) if set(text) <= set("0123456789+-.eE ") else math.inf
    except ValueError:
        return None
    if not math.isfinite(number):
        return None
    if type_name == "double":
        return number
    return round(number) if -(2**31) <= round(number) < 2**31 else None


def _parse_date(text: str, date_format: str) -> date | None:
    try:
        return datetime.strptime(text, date_format).date()
    except ValueError:
        return None


def parse_weather_days(body: str) -> list[tuple] | None:
    """Return (block position, day position, airport, date, *measures) rows, or None if malformed."""
    rows = []
    try:
        blocks = json.loads(body)
        if not isinstance(blocks, list):
            return None
        for block_pos, block in enumerate(blocks):
            code, daily = block["airport_iata"], block.get("daily") or {}
            arrays = [
                dict(enumerate(daily.get(name) or []))
                for name in MEASURE_ARRAYS.values()
            ]
            for day_pos, day in enumerate(daily.get("time") or []):
                *measures, weather_code = (array.get(day_pos) for array in arrays)
                weather_code = (
                    None
                    if weather_code is None
                    else int(weather_code + math.copysign(0.5, weather_code))
                )
                rows.append(
                    (
                        block_pos,
                        day_pos,
                        code,
                        date.fromisoformat(day),
                        *measures,
                        weather_code,
                    )
                )
    except (KeyError, ValueError):
        return None
    return rows


def get_latest_weather(files: list[dict]) -> dict[tuple, tuple]:
    """Map each (airport, date) to its latest measures, followed by their source file path."""
    latest = {}
    for file in sorted(files, key=lambda file: (file["landed_at"], file["path"])):
        for _, _, code, day, *measures in parse_weather_days(file["body"]) or []:
            latest[code, day] = (*measures, file["path"])
    return latest
