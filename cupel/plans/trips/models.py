"""Fare prediction and anomaly detection models for taxi trips."""

from pyspark.sql import DataFrame

from cupel.models.anomalies import PeerAnomalyDetector, Signal
from cupel.models.regression import GroupedRegression
from cupel.plans.trips.rules import DROPOFF, PICKUP, MAX_SPEED_MPH
from cupel.plans.trips.transforms import ROUTE_COLUMNS

_IS_PLAUSIBLE_SPEED = f"trip_distance <= trip_duration_min / 60 * {MAX_SPEED_MPH}"

# Metered fares depend on distance and duration. If the distance is implausible, duration is used
# as a proxy for it. Per-route effects capture flat fares.
FARE_MODEL = GroupedRegression(
    label="fare_amount",
    measures=[
        "trip_duration_min",
        f"if({_IS_PLAUSIBLE_SPEED}, trip_distance, 0)",
        f"if({_IS_PLAUSIBLE_SPEED}, 0, trip_duration_min)",
        f"if({_IS_PLAUSIBLE_SPEED}, 0, 1)",
    ],
    groups={"hour": ["hour_of_day"], "route": ROUTE_COLUMNS},
)

_DURATION_MINUTES = f"bigint({DROPOFF} - {PICKUP}) / 60"
_DISTANCE_BUCKET = "floor(8 * ln(trip_distance))"
_FARE_BUCKET = "floor(8 * ln(fare_amount))"
_ROUTE_HASH = "xxhash64(pickup_zone_id, 0, dropoff_zone_id)"

# Distance is scored within fare buckets and vice versa, because outliers bucketed by their own
# value would only be compared with other outliers.
ANOMALY_MODEL = PeerAnomalyDetector(
    {
        "distance_for_route": Signal("trip_distance", _ROUTE_HASH, 0.15),
        "distance_for_fare": Signal("trip_distance", _FARE_BUCKET, 0.15),
        "duration_for_distance": Signal(_DURATION_MINUTES, _DISTANCE_BUCKET, 0.15),
        "fare_for_distance": Signal("fare_amount", _DISTANCE_BUCKET, 0.15),
        "tip_for_fare": Signal("try_divide(tip_amount, fare_amount)", "payment_type"),
        "tolls_for_zone": Signal("tolls_amount", "pickup_zone_id", 1.0),
        "total_for_parts": Signal(
            "total_amount - fare_amount - tip_amount - tolls_amount", least_spread=0.25
        ),
    }
)


def filter_priced_trips(silver: DataFrame) -> DataFrame:
    """Return the valid trips with a non-null distance and a positive fare."""
    return silver.filter("trip_distance IS NOT NULL AND fare_amount > 0")


def expected_fares(trips: DataFrame, model_folder: str) -> DataFrame:
    """Return each trip's timestamps, distance and fare with the saved model's predicted fare."""
    return FARE_MODEL.score(trips, model_folder, "estimate").selectExpr(
        PICKUP,
        DROPOFF,
        "trip_distance",
        "fare_amount",
        "greatest(estimate, 0) AS predicted_fare",
    )
