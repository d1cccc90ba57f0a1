"""Transformations for the silver trips table and its downstream aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, dayofweek, hour

from cupel.functions.times import minutes_between
from cupel.operators.clipping import clip_outliers
from cupel.operators.filters import top_rows
from cupel.operators.frequent import frequent_keys
from cupel.operators.joins import lookup
from cupel.operators.windows import quantiles, running_sum
from cupel.plans.trips.rules import DROPOFF, PICKUP
from cupel.quality import FAILED_RULES

ROUTE_COLUMNS = ("pickup_zone_id", "dropoff_zone_id")


def with_time_features(trips: DataFrame) -> DataFrame:
    """Add the duration in minutes, pickup hour and pickup day of week (1 = Sunday)."""
    return trips.withColumns(
        {
            "trip_duration_min": minutes_between(PICKUP, DROPOFF),
            "hour_of_day": hour(PICKUP),
            "day_of_week": dayofweek(PICKUP),
        }
    )


def with_district(
    df: DataFrame, zones: DataFrame, zone_col: str, output_col: str
) -> DataFrame:
    """Add the zone's district as ``output_col``, or null if the zone is missing or unknown."""
    districts = zones.select(
        col("zone_id").alias(zone_col), col("district").alias(output_col)
    )
    return lookup(df, districts, [zone_col])


def hourly_revenue(silver: DataFrame) -> DataFrame:
    """Aggregate revenue and trip count by hour of day, sorted by hour."""
    return (
        silver.groupBy("hour_of_day")
        .agg(
            F.sum("total_amount").alias("total_revenue"),
            F.count("*").alias("trip_count"),
        )
        .orderBy("hour_of_day")
    )


def weekday_distance_tip(silver: DataFrame) -> DataFrame:
    """Compute average distance and tip by day of week, sorted by day."""
    return (
        silver.groupBy("day_of_week")
        .agg(
            avg("trip_distance").alias("avg_distance"),
            avg("tip_amount").alias("avg_tip"),
        )
        .orderBy("day_of_week")
    )


def most_expensive(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return the top trips by total amount, breaking ties on the other columns left to right."""
    return top_rows(silver, "total_amount", count)


def aggregate_district_flows(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue and average duration by pickup and dropoff district.

    Trips are pre-aggregated by route, so zones are looked up once per route instead of per trip.
    """
    routes = silver.groupBy(*ROUTE_COLUMNS).agg(
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("trip_duration_min").alias("minutes"),
    )
    for prefix in ("pickup", "dropoff"):
        routes = with_district(routes, zones, f"{prefix}_zone_id", f"{prefix}_district")
    return routes.groupBy("pickup_district", "dropoff_district").agg(
        F.sum("trips").alias("trip_count"),
        F.sum("revenue").alias("total_revenue"),
        (F.sum("minutes") / F.sum("trips")).alias("avg_duration_min"),
    )


def compute_zone_running_revenue(trips: DataFrame) -> DataFrame:
    """Compute cumulative revenue for each pickup zone, ordered by pickup time."""
    amounts = trips.select("pickup_zone_id", PICKUP, "total_amount").dropna(
        subset="total_amount"
    )
    return running_sum(
        amounts,
        ["pickup_zone_id"],
        [PICKUP, "total_amount"],
        "total_amount",
        "running_revenue",
    )


def compute_fare_quantiles(silver: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 total amount by hour of day."""
    by_hour = quantiles(
        silver, ["hour_of_day"], "total_amount", {"p50": 50, "p90": 90, "p99": 99}
    )
    return by_hour.withColumnRenamed("value_count", "trip_count")


def find_frequent_routes(trips: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return routes whose fraction of the trips with both zone IDs is at least ``min_support``.

    Route cardinality is low enough for exact counts in each task, so no sketch is needed.
    """
    return frequent_keys(
        trips.dropna(subset=ROUTE_COLUMNS), ROUTE_COLUMNS, min_support, "approx_trips"
    )


def compute_fare_limits(trips: DataFrame) -> DataFrame:
    """Compute the range of positive fares for each pickup zone after sigma clipping outliers."""
    clipped = clip_outliers(
        trips.filter("fare_amount > 0"), "pickup_zone_id", "fare_amount"
    )
    return clipped.selectExpr(
        "pickup_zone_id",
        "value_count AS fare_count",
        "kept_count",
        "passes AS rounds",
        "mean AS mean_fare",
        "lowest AS lower_limit",
        "highest AS upper_limit",
    )


def aggregate_by_failed_rules(quarantined: DataFrame) -> DataFrame:
    """Aggregate quarantined trip count and revenue for each combination of failed rules."""
    return quarantined.groupBy(FAILED_RULES).agg(
        F.count("*").alias("trip_count"),
        F.sum("total_amount").alias("held_back_revenue"),
    )
