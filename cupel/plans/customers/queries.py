"""Queries over the ``shop_customers`` and ``customer_updates`` tables."""

from collections.abc import Mapping
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.plans.customers.merging import CustomerTable, classify_deletion_outcomes
from cupel.quality import REPORT_COLUMNS, AuditLog
from cupel.quality.config import run_configured_check
from cupel.sources.folders import resolve_output_folder
from cupel.sources.tables import read_input

UPDATE_CHECK_CONFIG = {
    "table": "customer_updates",
    "threshold": 0.05,
    "rules": [
        {"kind": "not_null", "name": "not_null", "column": "customer_id"},
        {"kind": "range", "name": "range", "column": "tier", "low": 0, "high": 2},
        {
            "kind": "uniqueness",
            "name": "uniqueness",
            "columns": ["batch_no", "customer_id"],
        },
        {
            "kind": "referential",
            "name": "referential",
            "column": "customer_id",
            "lookup": "shop_customers",
            "lookup_column": "customer_id",
        },
        {
            "kind": "business_logic",
            "name": "business_logic",
            "bad_when": "tier > 0 AND name IS NULL",
        },
        {
            "kind": "format",
            "name": "format",
            "column": "name",
            "pattern": "(?s)[^ ](.*[^ ])?",
        },
    ],
}


def customers_merge_upsert(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the updates into the customer table batch by batch and return its latest snapshot."""
    return _build_merged_table(spark, sf_dir, root).read()


def customers_as_of_version(
    spark: SparkSession, sf_dir: str, root: str | None = None, version: int = 3
) -> DataFrame:
    """Read the merged customer table as of an earlier version (time travel)."""
    return _build_merged_table(spark, sf_dir, root).read(version).drop("last_batch")


def customers_table_history(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Return the customer table's history with inserted, updated and rejected row counts."""
    return _build_merged_table(spark, sf_dir, root).history().drop("committed_at")


def customers_version_diff(
    spark: SparkSession,
    sf_dir: str,
    root: str | None = None,
    old: int = 2,
    new: int | None = None,
) -> DataFrame:
    """Return customers inserted or updated between two versions. ``new`` defaults to the latest."""
    return _build_merged_table(spark, sf_dir, root).changes(old, new)


def customers_state_timeline(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Return each customer's name and tier history, with validity ranges as version numbers."""
    return _build_merged_table(spark, sf_dir, root).timeline()


def customers_restore_version(
    spark: SparkSession, sf_dir: str, version: int = 3, bad_batch: int = 4
) -> DataFrame:
    """Simulate rolling back a bad merge.

    Return snapshots from before the restore, after it, and after replaying the later batches.
    """
    table = _build_merged_table(spark, sf_dir, None)
    stage_versions = {"before": table.versions[-1], "restored": table.restore(version)}
    table.merge(
        _read_updates(spark, sf_dir).filter(col("batch_no") > bad_batch), redo=True
    )
    stage_versions["current"] = table.versions[-1]
    snapshots = (
        table.read(version_no).selectExpr(
            f"'{stage}' AS stage",
            "customer_id",
            f"{version_no} AS version_no",
            "name",
            "tier",
        )
        for stage, version_no in stage_versions.items()
    )
    return reduce(DataFrame.union, snapshots)


def customers_delete_inactive(
    spark: SparkSession, sf_dir: str, after_batch: int = 3
) -> DataFrame:
    """Simulate deleting customers with no orders between merges; return each customer's outcome."""
    table = _load_customer_table(spark, sf_dir, None)
    updates = _read_updates(spark, sf_dir)
    table.merge(updates.filter(col("batch_no") <= after_batch))
    delete_version = table.delete_unless_in(read_input(spark, sf_dir, "shop_orders"))
    table.merge(updates.filter(col("batch_no") > after_batch))
    return classify_deletion_outcomes(table, delete_version)


def configured_quality_gate(
    spark: SparkSession,
    sf_dir: str,
    root: str | None = None,
    config: Mapping[str, Any] = UPDATE_CHECK_CONFIG,
) -> DataFrame:
    """Run the configured data quality rules on a table (``customer_updates`` by default)."""
    audit_log = AuditLog(
        spark, resolve_output_folder(spark, root, f"{config['table']}_audit")
    )
    check_results = run_configured_check(
        config, partial(read_input, spark, sf_dir), audit_log
    )
    return check_results.select(*REPORT_COLUMNS)


def _read_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "customer_updates")


def _load_customer_table(
    spark: SparkSession, sf_dir: str, root: str | None
) -> CustomerTable:
    table = CustomerTable(spark, resolve_output_folder(spark, root, "customers"))
    table.load(read_input(spark, sf_dir, "shop_customers"))
    return table


def _build_merged_table(
    spark: SparkSession, sf_dir: str, root: str | None
) -> CustomerTable:
    table = _load_customer_table(spark, sf_dir, root)
    table.merge(_read_updates(spark, sf_dir))
    return table
