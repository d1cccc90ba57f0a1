"""Streaming bronze, deduplicated silver and daily gold revenue tables for order lines.

This stream does not use Spark's state store. A narrow table tracks each order's earliest arrival,
so duplicates are detected however late they arrive. Batches can be processed in any order, so
their size can be bounded: a line earlier than the tracked one replaces it in all three tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, struct, when

from cupel.operators.dedup import first_per_key
from cupel.operators.joins import join_on
from cupel.plans.layers import Transform
from cupel.plans.orders.transforms import ARRIVAL_ORDER, IS_SALE, to_bronze
from cupel.session import run_concurrently
from cupel.sources import schemas
from cupel.sources.json_lines import stream_lines_with_arrival, with_line_ids
from cupel.sources.tables import computed_once, with_ingested_at
from cupel.sources.versioned import TOMBSTONE_COLUMN, VersionedTable
from cupel.streaming.runner import AVAILABLE_NOW, Pace, run_streams
from cupel.streaming.sinks import append_batch, write_versioned_batches

_KEY_COLUMNS = ["order_id"]
_GOLD_KEY_COLUMNS = ["arrival_date", "country"]
_FIRST_LINE_SCHEMA = (
    "order_id string, arrived_at timestamp_ntz, country string, total_amount double"
)
_SILVER_SCHEMA = f"{schemas.ORDER_JSON}, total_amount double, arrived_at timestamp_ntz"
_GOLD_SCHEMA = (
    "arrival_date date, country string, order_count bigint, total_revenue double"
)


class OrderLayers:
    """The medallion tables and deduplication state in a stream's output directory."""

    def __init__(self, spark: SparkSession, folder: str, line_id_type: str = "bigint"):
        self.bronze_path = f"{folder}/bronze"
        self.first_lines = VersionedTable(
            spark,
            f"{folder}/first_lines",
            _KEY_COLUMNS,
            f"{_FIRST_LINE_SCHEMA}, line_id {line_id_type}",
        )
        self.silver = VersionedTable(
            spark, f"{folder}/silver", _KEY_COLUMNS, _SILVER_SCHEMA
        )
        self.gold = VersionedTable(
            spark, f"{folder}/gold/daily_revenue", _GOLD_KEY_COLUMNS, _GOLD_SCHEMA
        )

    def add(self, version: int, batch_df: DataFrame) -> None:
        """Write a batch, committing ``first_lines`` last so a replay computes the same changes."""
        [lines] = append_batch({self.bronze_path: batch_df}, version - 1)
        with computed_once(self._new_firsts(lines)) as earliest_df:
            orders = earliest_df.filter(
                "total_amount IS NOT NULL OR was.total_amount IS NOT NULL"
            )
            changes = orders.withColumn(TOMBSTONE_COLUMN, isnull("total_amount"))
            sum_exprs = [
                F.sum(name).alias(name) for name in ("order_count", "total_revenue")
            ]
            daily_deltas = (
                _compute_revenue_deltas(earliest_df)
                .groupBy(_GOLD_KEY_COLUMNS)
                .agg(*sum_exprs)
            )
            tombstone_expr = (F.sum("order_count") == 0).alias(TOMBSTONE_COLUMN)
            writes = [
                lambda: self.silver.commit(version, changes),
                lambda: self.gold.accumulate(
                    version, daily_deltas, [*sum_exprs, tombstone_expr]
                ),
            ]
            run_concurrently(batch_df.sparkSession, writes)
            self.first_lines.commit(version, earliest_df)

    def _new_firsts(self, lines: DataFrame) -> DataFrame:
        """Return each order's new earliest line, with the line it replaces in ``was``.

        ``total_amount`` is null unless the line is a sale.
        """
        total_amount = when(expr(IS_SALE), expr("quantity * price"))
        existing_df = self.first_lines.read().selectExpr(
            *_KEY_COLUMNS, "struct(*) AS was"
        )
        arrival = struct(*ARRIVAL_ORDER)
        existing_arrival = struct(*(f"was.{name}" for name in ARRIVAL_ORDER))
        return (
            join_on(
                first_per_key(lines, _KEY_COLUMNS, ARRIVAL_ORDER),
                existing_df,
                _KEY_COLUMNS,
                "left",
                null_safe=True,
            )
            .filter(isnull("was") | (arrival < existing_arrival))
            .withColumn("total_amount", total_amount)
        )


def stream_order_layers(
    feed: DataFrame, folder: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Ingest a stream of ``raw_line``, ``arrived_at`` and ``line_id``; return the gold table."""
    return _run_layers_stream(feed, folder, pace, lambda batch_df: batch_df)


def stream_order_layers_from_files(
    spark: SparkSession, source: str, folder: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Ingest JSON Lines files, ordering lines as the batch job does; return the gold table."""
    return _run_layers_stream(
        stream_lines_with_arrival(spark, source), folder, pace, with_line_ids
    )


def _run_layers_stream(
    feed: DataFrame, folder: str, pace: Pace, assign_line_ids: Transform
) -> DataFrame:
    layers = OrderLayers(
        feed.sparkSession, folder, feed.schema["line_id"].dataType.simpleString()
    )

    def process_batch(version: int, batch_df: DataFrame) -> None:
        layers.add(version, assign_line_ids(batch_df))

    writer = write_versioned_batches(
        with_ingested_at(to_bronze(feed)), layers.first_lines, process_batch
    )
    run_streams(feed.sparkSession, folder, {"layers": writer}, pace)
    return layers.gold.read()


def _compute_revenue_deltas(earliest_df: DataFrame) -> DataFrame:
    def to_signed_deltas(lines: DataFrame, sign: int) -> DataFrame:
        return lines.dropna(subset="total_amount").selectExpr(
            "to_date(arrived_at) AS arrival_date",
            "country",
            f"{sign} AS order_count",
            f"{sign} * total_amount AS total_revenue",
        )

    return to_signed_deltas(earliest_df, 1).union(
        to_signed_deltas(earliest_df.select("was.*"), -1)
    )
