"""Data quality rules for weather readings."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from cupel.quality import BusinessRule, NotNull, Range, RuleSet

# A poll covers only a few cities, so a single invalid reading fails the whole poll.
THRESHOLD = 0.0

# Quality gate rules, using the agreed names and limits (in kelvin, percent and m/s).
_COMPLETENESS_RULES = [
    NotNull("missing_city", "city", nor_empty=True),
    NotNull("missing_temp_k", "temp_k"),
    NotNull("missing_humidity", "humidity"),
    NotNull("missing_wind_speed", "wind_speed"),
    NotNull("missing_weather", "weather"),
]
_RANGE_RULES = [
    Range("range_temp_k", "temp_k", 180, 340),
    Range("range_humidity", "humidity", 0, 100),
    Range("range_wind_speed", "wind_speed", 0, 113),
]
_EMPTY_RESPONSE_RULES = [BusinessRule("empty_response", "temp_k = 0 AND humidity = 0")]

GATE_RULES = RuleSet([*_COMPLETENESS_RULES, *_RANGE_RULES, *_EMPTY_RESPONSE_RULES])


def rejection_reason() -> Column:
    """Return the highest-priority rejection reason for a decoded message, or null if valid."""
    return (
        when(col("malformed"), "malformed")
        .when(RuleSet(_COMPLETENESS_RULES).any_broken(), "missing_field")
        .when(RuleSet(_EMPTY_RESPONSE_RULES).any_broken(), "empty_response")
        .when(RuleSet(_RANGE_RULES).any_broken(), "out_of_range")
    )
