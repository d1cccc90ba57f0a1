"""Incremental daily loads of the orders table, with corrections upserted by ``order_id``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, to_date

from cupel.errors import UsageError
from cupel.operators.dedup import last_per_key
from cupel.operators.merge import checksum
from cupel.plans.orders.transforms import (
    ARRIVAL_ORDER,
    IS_SALE,
    ORDER_COLUMNS,
    decode_lines,
    with_total_amount,
)
from cupel.sources import schemas
from cupel.sources.tables import computed_once
from cupel.sources.versioned import VERSION_COLUMN, VersionedTable

_SCHEMA = f"{schemas.ORDER_JSON}, total_amount double, first_load date, last_load date"
_IS_VALID = f"coalesce(order_id <> '', false) AND {IS_SALE}"
_DATE_KEY = "year(arrived_at) * 10000 + month(arrived_at) * 100 + day(arrived_at)"


def open_orders_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the orders table, which has one version (yyyymmdd) per committed day."""
    return VersionedTable(spark, path, ["order_id"], _SCHEMA)


def merge_new_days(table: VersionedTable, feed: DataFrame) -> list[date]:
    """Merge the feed's days after the last committed day, in order, and return their dates.

    Each day is one commit containing only that day's lines. A committed day may be redelivered
    with identical lines. Any other late-arriving data raises ``UsageError`` before any merge.
    """
    feed_checksums = dict(
        feed.groupBy(expr(_DATE_KEY)).agg(checksum(*ARRIVAL_ORDER)).collect()
    )
    committed_checksums = {
        n: table.entry(n)["checksum"] for n in table.versions if n in feed_checksums
    }
    pending_versions = sorted(
        version
        for version, day_checksum in feed_checksums.items()
        if committed_checksums.get(version) != day_checksum
    )
    if not pending_versions:
        return []
    first_day = _version_to_date(pending_versions[0])
    if pending_versions[0] <= max(table.versions, default=0):
        raise UsageError(
            f"lines of {first_day} come too late; deliver them under a later day"
        )
    feed = feed.filter(col("arrived_at") >= lit(first_day).cast("timestamp_ntz"))
    decoded_lines = decode_lines(feed).selectExpr(
        *ORDER_COLUMNS,
        *ARRIVAL_ORDER,
        "file_name",
        f"if({_IS_VALID}, NULL, raw_line) AS raw_line",
        f"{_DATE_KEY} AS {VERSION_COLUMN}",
    )
    with computed_once(decoded_lines) as lines:
        table.commit_each(
            {
                n: {
                    "day": _version_to_date(n).isoformat(),
                    "checksum": feed_checksums[n],
                }
                for n in pending_versions
            },
            _get_daily_changes(
                table,
                lines.filter(_IS_VALID).select(
                    *ORDER_COLUMNS, *ARRIVAL_ORDER, VERSION_COLUMN
                ),
            ),
            {"unusable": lines.filter(f"NOT ({_IS_VALID})").drop(*ORDER_COLUMNS)},
        )
    return [_version_to_date(version) for version in pending_versions]


def read_rejected_lines(table: VersionedTable) -> DataFrame:
    """Read the raw lines rejected as invalid across all committed days."""
    return table.side_table("unusable", schemas.ORDER_FEED)


def _get_daily_changes(table: VersionedTable, valid_lines: DataFrame) -> DataFrame:
    """Return the latest line per order and day, with its total and load dates.

    Deduplicating first limits each order's window partition to one row per day.
    """
    existing_orders = table.matching(valid_lines.select("order_id").distinct()).select(
        "order_id", "first_load"
    )
    min_load_date = F.min("last_load").over(Window.partitionBy("order_id"))
    return (
        with_total_amount(
            last_per_key(valid_lines, ["order_id", VERSION_COLUMN], ARRIVAL_ORDER)
        )
        .join(existing_orders, "order_id", "left")
        .withColumn("last_load", to_date("arrived_at"))
        .withColumn("first_load", coalesce("first_load", min_load_date))
    )


def _version_to_date(version: int) -> date:
    return date.fromisoformat(f"{version:08d}")
