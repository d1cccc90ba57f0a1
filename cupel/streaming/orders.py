"""Streaming jobs for order lines. Each input stream must have a ``raw_line`` column."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from cupel.plans.orders.transforms import (
    IS_SALE,
    ORDER_COLUMNS,
    decode_lines,
    with_total_amount,
)
from cupel.sources.tables import read_or_empty, with_ingested_at
from cupel.streaming.runner import AVAILABLE_NOW, Pace, run_streams
from cupel.streaming.sinks import ReplacedTable


def ingest_orders(
    lines: DataFrame,
    folder: str,
    trigger: Pace = AVAILABLE_NOW,
    labels: Mapping[str, int | str] | None = None,
) -> DataFrame:
    """Append each non-blank line exactly once, with its total, ingestion time and run ``labels``."""
    orders = with_ingested_at(
        with_total_amount(decode_lines(lines).select(*ORDER_COLUMNS))
    ).withColumns({name: lit(value) for name, value in (labels or {}).items()})
    table_path = f"{folder}/orders"
    writer = orders.writeStream.format("parquet").option("path", table_path)
    run_streams(lines.sparkSession, folder, {"orders": writer}, trigger)
    return read_or_empty(lines.sparkSession, table_path, orders.schema)


def build_revenue_report(orders: DataFrame) -> DataFrame:
    """Return line count and revenue by country, sorted by descending revenue."""
    return (
        orders.groupBy("country")
        .agg(
            count("*").alias("line_count"), F.sum("total_amount").alias("total_revenue")
        )
        .orderBy(desc("total_revenue"), "country")
    )


def product_totals(spark: SparkSession, folder: str) -> ReplacedTable:
    """Return the table that ``stream_product_totals`` maintains under ``folder``."""
    schema_ddl = "product string, line_count bigint, units bigint, total_revenue double"
    return ReplacedTable(spark, f"{folder}/product_totals", schema_ddl)


def stream_product_totals(
    lines: DataFrame, folder: str, trigger: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Aggregate units and revenue per product, overwriting the table after each micro-batch."""
    totals = (
        with_total_amount(decode_lines(lines).filter(IS_SALE))
        .groupBy("product")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("total_amount").alias("total_revenue"),
        )
    )
    table = product_totals(lines.sparkSession, folder)
    writer = totals.writeStream.outputMode("complete").foreachBatch(table.replace)
    run_streams(lines.sparkSession, folder, {"product_totals": writer}, trigger)
    return table.read()
