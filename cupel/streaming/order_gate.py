"""A quality gate for the order stream that quarantines bad files without blocking the rest."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.joins import lookup
from cupel.plans.orders.transforms import (
    IS_SALE,
    ORDER_COLUMNS,
    decode_lines,
    with_total_amount,
)
from cupel.quality import AuditLog, BusinessRule, Gate, RuleSet
from cupel.sources.tables import INGESTED_AT, read_or_empty, with_ingested_at
from cupel.streaming.runner import AVAILABLE_NOW, Pace, run_streams
from cupel.streaming.sinks import append_batch

log = logging.getLogger(__name__)

THRESHOLD = 0.05
RULES = RuleSet([BusinessRule("not_a_sale", f"NOT {IS_SALE}")])

_FILE_KEY_COLUMNS = ["file_name"]


@dataclass(frozen=True)
class GatedOrders:
    """The ``bronze``, ``audit``, ``silver`` and ``held`` tables in a stream's output directory."""

    spark: SparkSession
    folder: str
    threshold: float = THRESHOLD

    def follow(self, lines: DataFrame, trigger: Pace = AVAILABLE_NOW) -> None:
        """Ingest a stream of ``file_name`` and ``raw_line``. A file must not span micro-batches."""
        decoded_df = decode_lines(lines).select(
            *_FILE_KEY_COLUMNS, *ORDER_COLUMNS, "raw_line"
        )
        writer = with_ingested_at(decoded_df).writeStream.foreachBatch(self._store)
        run_streams(self.spark, self.folder, {"gate": writer}, trigger)

    def report(self) -> DataFrame:
        """Return each file's total and invalid line counts, quarantine status and silver totals."""
        audit_df = self._table(
            "audit",
            "total_rows bigint, bad_row_count bigint, bad_row_pct double, stopped boolean",
        ).withColumnsRenamed({"total_rows": "line_count", "stopped": "held"})
        silver_totals = (
            self._table("silver", "total_amount double")
            .groupBy(_FILE_KEY_COLUMNS)
            .agg(
                F.count("*").alias("silver_lines"),
                F.sum("total_amount").alias("silver_revenue"),
            )
        )
        return audit_df.join(silver_totals, _FILE_KEY_COLUMNS, "left").fillna(0)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        [bronze_df] = append_batch({f"{self.folder}/bronze": batch_df}, batch_id)
        gate = Gate(RULES, self.threshold, AuditLog(self.spark, f"{self.folder}/audit"))
        failed_files = (
            gate.record(bronze_df, f"batch-{batch_id}", _FILE_KEY_COLUMNS)
            .filter("stopped")
            .select(_FILE_KEY_COLUMNS)
        )
        if count := failed_files.count():
            log.warning("held back %d files; see %s", count, gate.audit_log.path)
        valid_df = with_total_amount(
            RULES.passed(lookup(bronze_df, failed_files, _FILE_KEY_COLUMNS, "anti"))
        )
        tables = {
            f"{self.folder}/silver": valid_df.select(
                *_FILE_KEY_COLUMNS, *ORDER_COLUMNS, "total_amount", INGESTED_AT
            ),
            f"{self.folder}/held": lookup(
                bronze_df, failed_files, _FILE_KEY_COLUMNS, "semi"
            ),
        }
        append_batch(tables, batch_id)

    def _table(self, name: str, columns: str) -> DataFrame:
        return read_or_empty(
            self.spark, f"{self.folder}/{name}", f"file_name string, {columns}"
        )
