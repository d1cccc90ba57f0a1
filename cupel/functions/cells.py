"""Parsers for manually entered CSV cells. Spaces are trimmed and malformed values never raise."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    replace,
    substring_index,
    trim,
    when,
)

from cupel.functions.text import is_blank, is_full_match

# Accepted cell formats. Timestamps are month/day/year hour:minute, on a 24-hour clock.
AMOUNT_PATTERN = r"-?[0-9]{1,9}(\.[0-9]+)?"
INTEGER = r"-?[0-9]{1,18}"
DECIMAL_PATTERN = rf"{INTEGER}\.[0-9]+"
TIMESTAMP_PATTERN = r"[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} [0-9]{1,2}:[0-9]{2}"

CELL_TYPES = ("missing", "integer", "decimal", "time", "other")


def parse_amount(cell: Column | str) -> Column:
    """Parse a quantity or price as a double, returning null if it is malformed."""
    text = trim(cell)
    return when(is_full_match(text, AMOUNT_PATTERN), text.try_cast("double"))


def is_positive_amount(cell: Column | str) -> Column:
    """Check whether the cell is a positive quantity or price. Never returns null."""
    return coalesce(parse_amount(cell) > 0, lit(False))


def integer_part(cell: Column | str) -> Column:
    """Return the part of an amount before the decimal point as an int."""
    return substring_index(trim(cell), ".", 1).try_cast("int")


def as_time(cell: Column | str) -> Column:
    """Parse the cell as ``timestamp_ntz``, returning null for an invalid format, date or time."""
    text = trim(cell)
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    year = substring_index(text, "/", -1).substr(1, 4)
    time = substring_index(text, " ", -1)
    normalized = concat(year, lit("-"), month_and_day, lit(" "), time)
    return when(
        is_full_match(text, TIMESTAMP_PATTERN), normalized.try_cast("timestamp_ntz")
    )


def cell_kind(cell: Column | str) -> Column:
    """Classify the cell as one of ``CELL_TYPES``."""
    text = trim(cell)
    return (
        when(is_blank(cell), "missing")
        # Numbers and timestamps start with "-" or a digit, so words can skip the regex checks.
        .when(text >= ":", "other")
        .when(is_full_match(text, INTEGER), "integer")
        .when(is_full_match(text, DECIMAL_PATTERN), "decimal")
        .when(as_time(cell).isNotNull(), "time")
        .otherwise("other")
    )
