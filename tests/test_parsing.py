"""Tests for the lenient parsers, using synthetic malformed values to cover edge cases."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from airledger.functions import parsing
from airledger.functions.calendar import minute_of_day
from airledger.session import create_literal_df, overridden
from airledger.sources.records import record_fault, cast_records
from tests.made_up import NOW, make_raw_record, table

NOVEMBER_5 = date(2024, 11, 5)
INVALID_INPUTS = [
    None,
    "",
    " ",
    "1d",
    "1f",
    "NaN",
    "inf",
    "1,204",
    "0x1F",
    "0x1p3",
    "١٢",
    "5\n",
    "\t5",
]
INVALID_INPUTS += ["--", ".", "1e", "e5", "1 2", "- 3", "1.2.3", "1e1.5"]

CASES = {
    parsing.parse_double: {
        "15": 15.0,
        " -3 ": -3.0,
        "+16": 16.0,
        ".5": 0.5,
        "15.": 15.0,
        "1.2E3": 1200.0,
        "1e-999": 0.0,
        **dict.fromkeys(
            [*INVALID_INPUTS, "1e999", "-1e999", "9" * 400, "9" * 100_000 + "x"]
        ),
    },
    parsing.parse_integer: {
        "851.0": 851,
        "0851": 851,
        "850.5": 850,
        "851.5": 852,
        "-2.5": -2,
        "2147483647.4": 2147483647,
        "-2147483648": -2147483648,
        **dict.fromkeys([*INVALID_INPUTS, "2147483647.5", "-2147483649", "1e999"]),
    },
    parsing.parse_date: {
        **dict.fromkeys(
            ["2024-11-05", " 2024-11-05 23:59:59 ", "11/5/2024", "11/05/2024"],
            NOVEMBER_5,
        ),
        **dict.fromkeys(["11/5/2024 12:00:00 AM", "11/5/2024 1:30:00 PM"], NOVEMBER_5),
        "2/29/2024": date(2024, 2, 29),
        "2024-03-10 02:30:00": date(2024, 3, 10),
        **dict.fromkeys(
            [None, "", "2024", "2024-11-5", "2023-02-29", "13/45/2024", "11/5/24"]
        ),
        **dict.fromkeys(
            ["2024-11-05 24:00:00", "2024-11-05T00:00:00", "11/5/2024 13:00:00 PM"]
        ),
    },
    parsing.parse_code: {
        " aaa\t": "AAA",
        "\u00a0é1\u2003": "É1",
        "a b": "A B",
        "NA": "NA",
        None: "NAN",
        "": "NAN",
        " \t\u00a0": None,
    },
    parsing.parse_text: {"12.0": "12.0", " ": " ", "": None, None: None},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", CASES, ids=lambda parse: parse.__name__)
def test_parsers(spark, parse, ansi):
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = create_literal_df(
            spark, [[text] for text in CASES[parse]], "text string"
        ).repartition(2)
        assert (
            dict(input_df.select("text", parse(F.col("text"))).collect())
            == CASES[parse]
        )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_cast_is_unaffected_by_malformed_values_in_other_columns(spark, ansi):
    double_cases = CASES[parsing.parse_double]
    raw_records = [
        make_raw_record(arr_delay=text, taxi_in=taxi_in)
        for taxi_in in ("7", "1d")
        for text in double_cases
    ]
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        typed_rows = cast_records(
            table(spark, "flight_records", raw_records).coalesce(1), NOW
        ).collect()
    expected = [
        (arr_delay, taxi_in)
        for taxi_in in (7.0, None)
        for arr_delay in double_cases.values()
    ]
    assert [(row.arr_delay, row.taxi_in) for row in typed_rows] == expected


def test_minute_of_day_converts_hhmm_values(spark):
    minutes_by_hhmm = {
        0: 0,
        5: 5,
        959: 599,
        2400: 1440,
        **dict.fromkeys([None, -5, 60, 1275, 2401]),
    }
    times_df = create_literal_df(
        spark, [[hhmm] for hhmm in minutes_by_hhmm], "clock int"
    )
    assert (
        dict(times_df.select("clock", minute_of_day("clock")).collect())
        == minutes_by_hhmm
    )


def test_record_fault_returns_rejection_reason(spark):
    cases = [
        (make_raw_record(dest=None, arr_delay="junk"), None),
        (make_raw_record(fl_date="soon"), "invalid_fl_date"),
        (make_raw_record(origin=" "), "invalid_origin"),
        (make_raw_record(month="4"), "other_period"),
        (make_raw_record(year=None), "other_period"),
    ]
    records_df = table(spark, "flight_records", [record for record, _ in cases])
    actual = records_df.select(record_fault((2024, 3))).collect()
    assert [row[0] for row in actual] == [reason for _, reason in cases]
