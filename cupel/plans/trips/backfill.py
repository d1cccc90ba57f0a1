"""Incremental loading of late-arriving files into a silver table partitioned by pickup date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by, to_date

from cupel.plans.trips.rules import GATE_RULES, PICKUP
from cupel.plans.trips.transforms import with_time_features
from cupel.sources.tables import overwrite_partitions
from cupel.sources.versioned import VersionedTable

_SUMMARY_SCHEMA = """
    pickup_date date, trip_count bigint, total_revenue double, added_trips bigint, last_load int
"""


def load_trips(trips: DataFrame, folder: str, load_no: int) -> DataFrame:
    """Add one load's valid trips, refresh the affected dates and return the daily summary.

    Load numbers increase from 1. Each load writes its own subpartition under each date, so earlier
    trips are never read or rewritten. Loads are idempotent: retrying a failed load overwrites its
    partial output, and rerunning a committed load is a no-op. The summary holds each date's
    ``trip_count`` and ``total_revenue``, the ``last_load`` that updated it and that load's
    ``added_trips``.
    """
    spark = trips.sparkSession
    summary = VersionedTable(
        spark, f"{folder}/daily_summary", ["pickup_date"], _SUMMARY_SCHEMA
    )
    if summary.lacks(load_no):
        new_trips = with_time_features(GATE_RULES.passed(trips)).withColumns(
            {"pickup_date": to_date(PICKUP), "load_no": lit(load_no)}
        )
        overwrite_partitions(new_trips, f"{folder}/silver", ["pickup_date", "load_no"])
        daily_totals = new_trips.groupBy("pickup_date").agg(
            count("*").alias("trip_count"),
            F.sum("total_amount").alias("total_revenue"),
            count("*").alias("added_trips"),
            lit(load_no).alias("last_load"),
        )
        merge_aggs = [
            F.sum("trip_count").alias("trip_count"),
            F.sum("total_revenue").alias("total_revenue"),
            max_by("added_trips", "last_load").alias("added_trips"),
            F.max("last_load").alias("last_load"),
        ]
        summary.accumulate(load_no, daily_totals, merge_aggs)
    return summary.read()
