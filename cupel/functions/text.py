"""String predicates and formatting helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    collate,
    greatest,
    length,
    lit,
    lower,
    rpad,
    trim,
    upper,
)

# Enough optional decimal places to represent the smallest double.
_PLAIN_NUMBER_FORMAT = "0." + "#" * 340


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. ``^...$`` would accept a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column | str) -> Column:
    """Check whether the string is null, empty or all spaces. Never returns null."""
    return coalesce(trim(text) == "", lit(True))


def upper_case(text: Column | str) -> Column:
    """Convert to uppercase with full Unicode case mapping, regardless of executor locale."""
    return upper(collate(text, "UNICODE")).cast("string")


def lower_case(text: Column | str) -> Column:
    """Convert to lowercase with full Unicode case mapping, regardless of executor locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def pad_right(text: Column | str, width: int) -> Column:
    """Right-pad with spaces to ``width`` characters without truncating longer strings."""
    return rpad(text, greatest(length(text), lit(width)), " ")


def plain_number(number: Column) -> Column:
    """Format a double in shortest decimal form: no exponent, trailing ``.0`` or negative zero."""
    return call_function("format_number", number + 0.0, lit(_PLAIN_NUMBER_FORMAT))
