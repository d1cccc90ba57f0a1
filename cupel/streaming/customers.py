"""Streaming upserts of customer updates."""

from pyspark.sql import DataFrame

from cupel.operators.merge import filter_newer_changes
from cupel.plans.customers.merging import (
    KEY_COLUMNS,
    UPDATE_ORDER,
    get_rejected_updates,
    get_latest_updates,
)
from cupel.sources.tables import computed_once
from cupel.sources.versioned import VersionedTable
from cupel.streaming.runner import AVAILABLE_NOW, Pace, run_streams
from cupel.streaming.sinks import write_versioned_batches


def upsert_customer_stream(
    updates: DataFrame, customers: DataFrame, folder: str, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert possibly out-of-order updates into a table initialized from ``customers``.

    Each row tracks the last update applied and is replaced only by a newer one. Updates
    without a customer go to the ``rejected`` side table.
    """
    table = VersionedTable(updates.sparkSession, f"{folder}/customers", KEY_COLUMNS)
    table.create(
        customers.selectExpr("*", "int(NULL) AS batch_no", "bigint(NULL) AS update_id")
    )

    def upsert_batch(version: int, batch_df: DataFrame) -> None:
        with computed_once(get_latest_updates(batch_df)) as latest_df:
            changes = filter_newer_changes(
                latest_df, table.matching(latest_df), KEY_COLUMNS, UPDATE_ORDER
            )
            table.commit(version, changes, {"rejected": get_rejected_updates(batch_df)})

    writer = write_versioned_batches(updates, table, upsert_batch)
    run_streams(updates.sparkSession, folder, {"customers": writer}, trigger)
    return table.read().selectExpr(*customers.columns, "update_id AS last_update_id")
