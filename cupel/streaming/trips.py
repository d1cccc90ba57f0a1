"""Streaming jobs for taxi trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cupel.functions.times import start_of_hour
from cupel.plans.trips.rules import GATE_RULES, PICKUP
from cupel.plans.trips.transforms import with_district
from cupel.sources.versioned import VersionedTable
from cupel.streaming.runner import AVAILABLE_NOW, Pace, run_streams
from cupel.streaming.sinks import write_versioned_batches


def maintain_district_hourly_totals(
    trips_df: DataFrame, zones_df: DataFrame, folder: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain the count and revenue of valid trips per pickup district and hour.

    The state holds one row per district and hour. A watermark would bound it further, but a single
    taxi meter with a clock years ahead would then cause all other trips to be dropped as late.
    """
    hourly_df = (
        with_district(
            GATE_RULES.passed(trips_df), zones_df, "pickup_zone_id", "district"
        )
        .groupBy("district", start_of_hour(PICKUP).alias("pickup_hour"))
        .agg(
            count("*").alias("trip_count"), F.sum("total_amount").alias("total_revenue")
        )
    )
    spark = trips_df.sparkSession
    table = VersionedTable(
        spark, f"{folder}/hours", ["district", "pickup_hour"], hourly_df.schema
    )
    run_streams(
        spark, folder, {"hours": write_versioned_batches(hourly_df, table)}, pace
    )
    return table.read()
