"""Lenient parsers for raw string columns. Invalid values become null instead of raising.

Spark's casts accept values that are invalid in a flight report (`1d`, `NaN`, a bare year as a
date), so each cast is guarded by a regex. Results are the same with and without ANSI mode.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_CODE = "NAN"

_NUMBER_CHARACTERS = r"\A[-+.0-9eE ]++\z"
_YEAR = r"(?!0000)\d{4}"
_ISO_DAY = rf"{_YEAR}-\d\d-\d\d"
_ISO_DATE = rf"\A *+{_ISO_DAY}(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *+\z"
_US_DATE = rf"\A *+(\d\d?)/(\d\d?)/({_YEAR})(?: (?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M)? *+\z"

# Code points with the Unicode White_Space property.
_WHITE_SPACE = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


def parse_text(text: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.when(text != "", text)


def parse_code(text: Column, missing: str = MISSING_CODE) -> Column:
    """Trim Unicode whitespace from a carrier or airport code and convert it to upper case.

    A null or empty code becomes `missing`, so the flight is still counted. A whitespace-only code
    is treated as malformed and becomes null.
    """
    trimmed = F.btrim(text, F.lit("".join(map(chr, _WHITE_SPACE))))
    return F.when(text != "", F.upper(parse_text(trimmed))).otherwise(missing)


def parse_double(text: Column) -> Column:
    """Parse a finite number such as `-3`, `.5`, `15.` or `1.2e3`, allowing surrounding spaces."""
    return finite_or_null(_try_parse_decimal(text))


def parse_decimals(columns: Sequence[Column]) -> Column:
    """Parse columns into an array of doubles like `parse_double`, but overflow to infinity.

    One regex match validates all columns at once, falling back to per-value matching if it fails.
    """
    doubles = F.array(*(parse_text(text).try_cast("double") for text in columns))
    has_valid_chars = F.concat_ws("", *columns).rlike(_NUMBER_CHARACTERS)
    return F.when(has_valid_chars, doubles).otherwise(
        F.transform(F.array(*columns), _try_parse_decimal)
    )


def finite_or_null(number: Column) -> Column:
    return F.when(F.abs(number) < math.inf, number)


def parse_integer(text: Column) -> Column:
    """Parse a number and apply `round_to_int`, so `851.0` and `0851` both become 851."""
    return round_to_int(parse_double(text))


def round_to_int(number: Column) -> Column:
    """Round a double half to even and cast it to int, returning null on 32-bit overflow."""
    return F.rint(number).try_cast("int")


def parse_date(text: Column) -> Column:
    """Parse a valid date formatted as `2024-11-05` or `11/5/2024`, with an optional time."""
    return (
        F.when(text.rlike(_ISO_DATE), F.substring(F.ltrim(text), 1, 10))
        .when(text.rlike(_US_DATE), F.regexp_replace(text, _US_DATE, "$3-$1-$2"))
        .try_cast("date")
    )


def parse_iso_day(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format, e.g. `2024-11-05`."""
    return F.when(text.rlike(rf"\A{_ISO_DAY}\z"), text).try_cast("date")


def _try_parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER_CHARACTERS), text.try_cast("double"))
