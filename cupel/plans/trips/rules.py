"""Data quality rules for taxi trips."""

from pyspark.sql import DataFrame

from cupel.quality import BusinessRule, Format, NotNull, Range, Referential, RuleSet

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

THRESHOLD = 0.05
MAX_SPEED_MPH = 120
CARD_PAYMENT = 1

# Exact interval arithmetic is expensive, so short-circuit on epoch seconds for shorter trips.
_MAX_MINUTES = 300
_EXCEEDS_MAX_DURATION = (
    f"unix_timestamp({DROPOFF}) - unix_timestamp({PICKUP}) > 60 * ({_MAX_MINUTES} - 1)"
    f" AND {DROPOFF} - {PICKUP} > INTERVAL {_MAX_MINUTES} MINUTES"
)

# Quality gate rules, using the agreed names and limits.
GATE_RULES = RuleSet(
    [
        Range("negative_total_amount", "total_amount", above=0),
        Range("zero_trip_distance", "trip_distance", above=0),
        Range("invalid_passenger_count", "passenger_count", above=0),
        BusinessRule("negative_trip_duration", f"{DROPOFF} <= {PICKUP}"),
        NotNull("null_pickup_datetime", PICKUP),
        NotNull("null_dropoff_datetime", DROPOFF),
        BusinessRule("extreme_trip_duration", _EXCEEDS_MAX_DURATION),
        Range("extreme_fare", "fare_amount", high=500),
    ]
)

# Some meters report zero distance for flat-fare trips.
ALLOW_ZERO_DISTANCE_RULES = GATE_RULES.replacing(
    Range("zero_trip_distance", "trip_distance", low=0)
)

TIP_RULES = RuleSet(
    [
        BusinessRule("tip_missing_or_negative", "tip_amount IS NULL OR tip_amount < 0"),
        BusinessRule("tip_over_half_fare", "tip_amount > fare_amount / 2"),
    ]
)


def build_extended_rules(zones: DataFrame) -> RuleSet:
    """Build audit-only rules for faulty meters or feeds; they don't exclude trips from silver."""
    speed_mph = f"try_divide(trip_distance * 3600, bigint({DROPOFF} - {PICKUP}))"
    # The tolerance prevents floating-point error from failing a speed exactly at the limit.
    exceeds_max_speed = (
        f"{DROPOFF} > {PICKUP} AND {speed_mph} > {MAX_SPEED_MPH} + 1e-10"
    )
    return RuleSet(
        [
            BusinessRule("impossible_speed", exceeds_max_speed),
            BusinessRule(
                "tip_without_card", f"tip_amount > 0 AND payment_type <> {CARD_PAYMENT}"
            ),
            Format("invalid_store_and_fwd_flag", "store_and_fwd_flag", "[YN]"),
            Referential("unknown_pickup_zone", "pickup_zone_id", zones, "zone_id"),
            Referential("unknown_dropoff_zone", "dropoff_zone_id", zones, "zone_id"),
        ]
    )
