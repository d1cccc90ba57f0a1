"""Kelvin to Celsius conversions."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit

ZERO_CELSIUS_K = Decimal("273.15")


def kelvin_to_celsius(kelvin: Column) -> Column:
    """Convert Kelvin to Celsius without rounding."""
    return kelvin - float(ZERO_CELSIUS_K)


def celsius_rounded(kelvin: Column) -> Column:
    """Convert to Celsius with one decimal place, rounding half away from zero."""
    return coalesce(
        _exact_celsius_tenths(kelvin).cast("double"), kelvin_to_celsius(kelvin)
    )


def celsius_text(kelvin: Column) -> Column:
    """Format ``celsius_rounded`` as a string with exactly one decimal place."""
    overflow_fallback = call_function(
        "format_number", kelvin_to_celsius(kelvin), lit("0.0")
    )
    return coalesce(_exact_celsius_tenths(kelvin).cast("string"), overflow_fallback)


def _exact_celsius_tenths(kelvin: Column) -> Column:
    """Convert in decimal so 273.1 - 273.15 is exactly -0.05. Null beyond 20 integer digits."""
    return F.round(kelvin.try_cast("decimal(37,17)") - ZERO_CELSIUS_K, 1)
