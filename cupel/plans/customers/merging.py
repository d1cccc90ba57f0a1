"""Upsert customer updates into a versioned table and record the history of each merge.

Each update is a full customer record, so nulls overwrite existing values. Updates are deduplicated
by highest ``batch_no``, then ``update_id``. Updates with a null ``customer_id`` are rejected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    struct,
)

from cupel.errors import UsageError
from cupel.operators.dedup import last_per_key
from cupel.operators.merge import checksum, table_diff, timeline, upsert
from cupel.session import run_concurrently
from cupel.sources import schemas
from cupel.sources.tables import computed_once
from cupel.sources.versioned import (
    TOMBSTONE_COLUMN,
    VERSION_COLUMN,
    HistoryEntry,
    VersionedTable,
)

KEY_COLUMNS = ("customer_id",)
UPDATE_ORDER = ("batch_no", "update_id")

_ATTRIBUTE_COLUMNS = ("name", "tier")
_ROW_COUNT_COLUMNS = (
    "source_rows",
    "rejected_rows",
    "inserted_rows",
    "updated_rows",
    "table_rows",
)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each customer."""
    return last_per_key(updates.dropna(subset=KEY_COLUMNS), KEY_COLUMNS, UPDATE_ORDER)


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the updates with a null ``customer_id``."""
    return updates.filter(isnull("customer_id"))


def apply_updates(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert all updates into ``customers`` in one step, without writing the result."""
    return upsert(
        customers, get_latest_updates(updates).select(customers.columns), KEY_COLUMNS
    )


class CustomerTable(VersionedTable):
    """Versioned customer table. Version 0 is the initial load.

    Batch n is committed as version n, or as the next available version if a restore or delete has
    already used that number.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, KEY_COLUMNS)

    def load(self, customers: DataFrame) -> None:
        """Write the initial snapshot if the table does not exist yet."""
        if not self.versions:
            row_count = customers.count()
            entry = _build_history_entry(
                "WRITE",
                source_rows=row_count,
                inserted_rows=row_count,
                table_rows=row_count,
            )
            self.create(customers.withColumn("last_batch", lit(0)), entry)

    def merge(self, updates: DataFrame, *, redo: bool = False) -> None:
        """Merge new batches into the table in order, with one commit per batch.

        A previously merged batch is skipped if its checksum matches, and raises ``UsageError``
        otherwise. Batches rolled back by a restore are reapplied only if ``redo`` is set.
        """
        merged_checksums, active_checksums = self._batches()
        processed_checksums = active_checksums if redo else merged_checksums
        pending_updates = updates.filter(
            ~col("batch_no").isin(list(processed_checksums))
        )
        batch_stats, insert_counts = self._count_batches(updates, pending_updates)
        entries = {}
        version = self.versions[-1]
        table_rows = insert_counts.get(0, 0)
        for (
            batch_no,
            batch_checksum,
            source_rows,
            rejected_rows,
            customer_count,
        ) in sorted(batch_stats):
            if processed_checksums.get(batch_no) == batch_checksum:
                continue
            if batch_no <= max(processed_checksums, default=0):
                raise UsageError(
                    f"updates of batch {batch_no} come too late; give them a new one"
                )
            version = max(batch_no, version + 1)
            inserted_rows = insert_counts.get(batch_no, 0)
            table_rows += inserted_rows
            entries[version] = _build_history_entry(
                "MERGE",
                batch_no=batch_no,
                checksum=batch_checksum,
                source_rows=source_rows,
                rejected_rows=rejected_rows,
                inserted_rows=inserted_rows,
                updated_rows=customer_count - inserted_rows,
                table_rows=table_rows,
            )
        if entries:
            batch_version_pairs = ", ".join(
                f"{entry['batch_no']}, {n}" for n, entry in entries.items()
            )
            versioned_updates = pending_updates.withColumn(
                VERSION_COLUMN, expr(f"map({batch_version_pairs})[batch_no]")
            )
            latest_updates = last_per_key(
                versioned_updates.dropna(subset=KEY_COLUMNS),
                [VERSION_COLUMN, *KEY_COLUMNS],
                ["update_id"],
            )
            changes = latest_updates.withColumnRenamed("batch_no", "last_batch")
            self.commit_each(
                entries, changes, {"rejected": get_rejected_updates(versioned_updates)}
            )

    def restore(self, version: int) -> int:
        """Restore an earlier version as a new commit and return the new version number."""
        table_rows = self.read(version).count()
        entry = _build_history_entry(
            "RESTORE", restored_version=version, table_rows=table_rows
        )
        self.commit(self.versions[-1] + 1, self.undoing(version), entry=entry)
        return self.versions[-1]

    def delete_unless_in(self, reference_df: DataFrame) -> int:
        """Delete customers with no matching key in ``reference_df`` and return the new version."""
        unmatched_df = self.read().join(
            reference_df.select(*KEY_COLUMNS).distinct(), list(KEY_COLUMNS), "anti"
        )
        with computed_once(unmatched_df) as deletes_df:
            latest_version = self.versions[-1]
            deleted_rows = deletes_df.count()
            table_rows = self.entry(latest_version)["table_rows"] - deleted_rows
            entry = _build_history_entry(
                "DELETE", deleted_rows=deleted_rows, table_rows=table_rows
            )
            self.commit(
                latest_version + 1,
                deletes_df.withColumn(TOMBSTONE_COLUMN, lit(True)),
                entry=entry,
            )
        return latest_version + 1

    def history(self, *, detailed: bool = False) -> DataFrame:
        """Return one row per version with its operation, row counts and commit time.

        ``detailed`` adds the ``batch_no``, ``restored_version`` and ``deleted_rows`` columns.
        """
        metric_columns = (
            _ROW_COUNT_COLUMNS
            + ("batch_no", "restored_version", "deleted_rows") * detailed
        )
        entries = self.commits(
            "operation string", *(f"{name} bigint" for name in metric_columns)
        )
        return entries.withColumnRenamed(VERSION_COLUMN, "version_no")

    def rejected(self) -> DataFrame:
        """Return the updates rejected during merges."""
        return self.side_table("rejected", schemas.CUSTOMER_UPDATES)

    def changes(self, old_version: int, new_version: int | None = None) -> DataFrame:
        """Return the row-level diff between two versions. ``new_version`` defaults to the latest."""
        return table_diff(
            self.read(old_version).drop("last_batch"),
            self.read(new_version).drop("last_batch"),
            KEY_COLUMNS,
        )

    def timeline(self) -> DataFrame:
        """Return each customer's SCD Type 2 history, with validity ranges as version numbers."""
        initial_snapshot = self.read(0).withColumns(
            {TOMBSTONE_COLUMN: lit(False), VERSION_COLUMN: lit(0)}
        )
        states = initial_snapshot.unionByName(self.change_log())
        versioned_states = states.select(
            *KEY_COLUMNS,
            *_ATTRIBUTE_COLUMNS,
            TOMBSTONE_COLUMN,
            col(VERSION_COLUMN).cast("int"),
        )
        return (
            timeline(versioned_states, KEY_COLUMNS, VERSION_COLUMN)
            .filter(f"NOT {TOMBSTONE_COLUMN}")
            .drop(TOMBSTONE_COLUMN)
        )

    def _batches(self) -> tuple[dict[int, int], dict[int, int]]:
        """Return checksums by batch number for all merged batches and for those not rolled back."""
        merged_checksums = {}
        active_checksums = {}
        max_active_version = max(self.versions, default=0)
        for version in reversed(self.versions):
            entry = self.entry(version)
            checksum_by_batch = (
                {entry["batch_no"]: entry["checksum"]} if "batch_no" in entry else {}
            )
            merged_checksums = checksum_by_batch | merged_checksums
            if version <= max_active_version:
                active_checksums |= checksum_by_batch
                max_active_version = entry.get("restored_version", max_active_version)
        return merged_checksums, active_checksums

    def _count_batches(
        self, updates: DataFrame, pending_updates: DataFrame
    ) -> tuple[list, dict[int, int]]:
        """Return each batch's checksum and row counts, and the number of new customers per batch.

        Only the table's key column is read, and only one row per batch is collected.
        """
        batch_stats_df = updates.groupBy("batch_no").agg(
            checksum(*updates.columns),
            count("*"),
            count_if(isnull(*KEY_COLUMNS)),
            count_distinct(*KEY_COLUMNS),
        )
        insert_counts_df = (
            self.read()
            .select(*KEY_COLUMNS, lit(0).alias("batch_no"))
            .unionByName(
                pending_updates.dropna(subset=KEY_COLUMNS).select(
                    *KEY_COLUMNS, "batch_no"
                )
            )
            .groupBy(*KEY_COLUMNS)
            .agg(F.min("batch_no").alias("batch_no"))
            .groupBy("batch_no")
            .count()
        )
        batch_stats, insert_counts = run_concurrently(
            self.spark, [batch_stats_df.collect, insert_counts_df.collect]
        )
        return batch_stats, dict(insert_counts)


def classify_deletion_outcomes(table: CustomerTable, delete_version: int) -> DataFrame:
    """Classify each customer as kept, deleted, returned (reinserted) or new since a delete."""

    def select_state(df: DataFrame, side: str) -> DataFrame:
        return df.select(*KEY_COLUMNS, struct(*_ATTRIBUTE_COLUMNS).alias(side))

    tombstones = (
        table.change_log()
        .filter(col(VERSION_COLUMN) == delete_version)
        .select(*KEY_COLUMNS, TOMBSTONE_COLUMN)
    )
    outcome_expr = f"""
        CASE WHEN old IS NULL THEN 'new' WHEN new IS NULL THEN 'deleted'
             WHEN {TOMBSTONE_COLUMN} THEN 'returned' ELSE 'kept' END AS outcome
    """
    attribute_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for side in ("old", "new")
        for name in _ATTRIBUTE_COLUMNS
    ]
    return (
        select_state(table.read(delete_version - 1), "old")
        .join(tombstones, list(KEY_COLUMNS), "left")
        .join(select_state(table.read(), "new"), list(KEY_COLUMNS), "full")
        .selectExpr(*KEY_COLUMNS, outcome_expr, *attribute_exprs)
    )


def _build_history_entry(operation: str, **metrics: int) -> HistoryEntry:
    return {"operation": operation, **dict.fromkeys(_ROW_COUNT_COLUMNS, 0), **metrics}
