"""A keyed Parquet table with versioned upserts and time travel.

Directory layout::

    snapshots/version=0/ID/        full snapshot of the table at a version
    rows/write=ID/version=3/       rows changed by a version
    rejected/write=ID/version=3/   a side table of that version
    commits/3.json                 write ID and history entry; marks the version as committed
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import DateType, IntegralType, StructType

from cupel.errors import MissingInputError, UsageError
from cupel.operators.dedup import last_per_key, assert_unique_keys
from cupel.operators.joins import join_on
from cupel.session import run_concurrently
from cupel.sources import folders
from cupel.sources.tables import (
    to_struct_type,
    computed_once,
    create_empty_dataframe,
    is_write_complete,
    write_table,
)

VERSION_COLUMN = "version"
# A change row with this column set to true deletes its key.
TOMBSTONE_COLUMN = "_removed"

HistoryEntry = Mapping[str, int | str]
SideTables = Mapping[str, DataFrame]


class VersionedTable:
    """A table with one row per key, stored as a change log in plain Parquet directories.

    Each version stores only its changed rows, so write cost scales with the batch size rather
    than the table size. A full snapshot is written after ``snapshot_every`` versions to bound
    read amplification. Committed data is never overwritten, so a failed write leaves the
    previous version readable. If two writers run concurrently, the second to commit fails.

    A table with a declared ``schema`` starts empty; otherwise, initialize it with ``create``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        snapshot_every: int = 24,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._declared_schema = schema
        commit_files = folders.list_names(spark, f"{path}/commits")
        versions = (int(name.removesuffix(".json")) for name in commit_files)
        # History entries by version, loaded lazily.
        self._entries: dict[int, HistoryEntry | None] = dict.fromkeys(versions)

    @property
    def versions(self) -> list[int]:
        """The committed versions, oldest first."""
        return sorted(self._entries)

    def entry(self, version: int) -> HistoryEntry:
        """Return the history entry of a committed version."""
        if self._entries[version] is None:
            commit_json = folders.read_file(self.spark, self._commit(version))
            self._entries[version] = json.loads(commit_json)
        return self._entries[version]

    @cached_property
    def schema(self) -> StructType:
        """The table schema, either declared or inferred from the stored files."""
        if self._declared_schema is not None:
            return to_struct_type(self._declared_schema).toNullable()
        snapshot_path, delta_versions = self._chain(None)
        paths = (
            [snapshot_path] if snapshot_path else self._folders("rows", delta_versions)
        )
        if not paths:
            raise MissingInputError(f"no versioned table at {self.path}")
        return self.spark.read.parquet(paths[0]).drop(TOMBSTONE_COLUMN).schema

    def create(self, df: DataFrame, entry: HistoryEntry | None = None) -> None:
        """Write ``df`` as version 0 if the table does not exist."""
        if not self.versions:
            write_id = str(uuid.uuid4())
            self._declared_schema = write_table(
                df, self._snapshot_folder(0, write_id)
            ).schema
            self._record(0, write_id, entry or {})

    def lacks(self, version: int) -> bool:
        """Return whether a version is uncommitted. Raise if a new version is out of order."""
        if version in self._entries:
            return False
        latest = max(self._entries, default=0)
        if version <= latest:
            raise UsageError(
                f"version {version} comes too late: {self.path} is at {latest}"
            )
        return True

    def commit(
        self,
        version: int,
        changes: DataFrame,
        side_tables: SideTables | None = None,
        entry: HistoryEntry | None = None,
    ) -> None:
        """Upsert ``changes``, unless this version is already committed.

        Duplicate keys fail the commit. ``side_tables``, such as rejected rows, are written in the
        same commit.
        """

        def with_version(df: DataFrame) -> DataFrame:
            return df.withColumn(VERSION_COLUMN, lit(version))

        side_dfs = {name: with_version(df) for name, df in (side_tables or {}).items()}
        self.commit_each(
            {version: entry or {}},
            with_version(assert_unique_keys(changes, self.keys)),
            side_dfs,
        )

    def commit_each(
        self,
        entries: Mapping[int, HistoryEntry],
        changes: DataFrame,
        side_tables: SideTables,
    ) -> None:
        """Commit the versions in ``entries`` in order, skipping those already committed.

        Every row must have a ``version``, and keys must be unique within a version. Up to
        ``snapshot_every`` versions are written in one pass, so a failure while processing a
        backlog loses at most that many.
        """
        versions = [version for version in sorted(entries) if self.lacks(version)]
        if not versions:
            return
        if TOMBSTONE_COLUMN not in changes.columns:
            changes = changes.withColumn(TOMBSTONE_COLUMN, lit(False))
        changes = changes.select(self._change_schema.names).to(self._change_schema)

        for start in range(0, len(versions), self.snapshot_every):
            chunk = versions[start : start + self.snapshot_every]
            write_id = self._write({**side_tables, "rows": changes}, chunk)
            for version in chunk:
                self._record(version, write_id, entries[version])

        _, delta_versions = self._chain(None)
        if len(delta_versions) >= self.snapshot_every:
            write_table(self.read(), self._snapshot_folder(versions[-1]))

    def accumulate(
        self, version: int, metrics: DataFrame, agg_exprs: Sequence[Column]
    ) -> None:
        """Merge a batch's metrics with the stored ones by key using ``agg_exprs``, then commit."""
        if not self.versions:
            self.commit(version, metrics)
        elif self.lacks(version):
            with computed_once(metrics) as batch_df:
                combined_df = batch_df.unionByName(self.matching(batch_df))
                self.commit(version, combined_df.groupBy(self.keys).agg(*agg_exprs))

    def undoing(self, as_of: int) -> DataFrame:
        """Return the changes that roll back to ``as_of``, covering only keys changed since then."""
        target_df = self.read(as_of).withColumn(TOMBSTONE_COLUMN, lit(False))
        later_versions = [version for version in self.versions if version > as_of]
        changed_keys = (
            self._parts("rows", later_versions, self._change_schema)
            .select(self.keys)
            .distinct()
        )
        return join_on(
            changed_keys, target_df, self.keys, "left", null_safe=True
        ).fillna({TOMBSTONE_COLUMN: True})

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version ``as_of``, or at the latest version by default."""
        return self._read(as_of, lit(True))

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in the batch.

        The batch's min/max range for each date or integer key is pushed down to the scan, so
        with a time-based key, a batch of recent rows skips historical data.
        """
        range_filter = lit(True)
        for key in self.keys:
            if isinstance(self.schema[key].dataType, DateType | IntegralType):
                low, high = batch_df.select(F.min(key), F.max(key)).first()
                range_filter &= isnull(key) | col(key).between(lit(low), lit(high))
        pruned_df = self._read(None, range_filter)
        return join_on(
            pruned_df, batch_df.select(self.keys), self.keys, "semi", null_safe=True
        )

    def change_log(self) -> DataFrame:
        """Return all changes after version 0, with ``_removed`` and ``version`` columns."""
        return self._parts("rows", self.versions, self._change_schema)

    def side_table(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the named side table across all committed versions, with a ``version`` column."""
        return self._parts(
            name,
            self.versions,
            to_struct_type(schema).toNullable().add(VERSION_COLUMN, "long"),
        )

    def commits(self, *fields: str) -> DataFrame:
        """Return the commit history: ``version``, the given DDL ``fields`` and ``committed_at``."""
        if not self.versions:
            raise MissingInputError(f"no versioned table at {self.path}")
        schema_ddl = ", ".join(
            [f"{VERSION_COLUMN} int", *fields, "committed_at timestamp"]
        )
        return self.spark.read.schema(schema_ddl).json(f"{self.path}/commits")

    @property
    def _change_schema(self) -> StructType:
        return (
            self.schema.toNullable()
            .add(TOMBSTONE_COLUMN, "boolean")
            .add(VERSION_COLUMN, "long")
        )

    def _read(self, as_of: int | None, key_filter: Column) -> DataFrame:
        """Merge the base snapshot with the latest subsequent change for each key."""
        snapshot_path, delta_versions = self._chain(as_of)
        if snapshot_path is None:
            base_df = create_empty_dataframe(self.spark, self.schema)
        else:
            base_df = (
                self.spark.read.schema(self.schema)
                .parquet(snapshot_path)
                .filter(key_filter)
            )
        if not delta_versions:
            return base_df
        changes = self._parts("rows", delta_versions, self._change_schema).filter(
            key_filter
        )
        latest_df = (
            changes
            if len(delta_versions) == 1
            else last_per_key(changes, self.keys, [VERSION_COLUMN])
        )
        unchanged_df = join_on(
            base_df, changes.select(self.keys), self.keys, "anti", null_safe=True
        )
        return unchanged_df.union(
            latest_df.filter(f"NOT {TOMBSTONE_COLUMN}").select(self.schema.names)
        )

    def _chain(self, as_of: int | None) -> tuple[str | None, list[int]]:
        """Return the latest complete snapshot's path and the versions after it, up to ``as_of``."""
        if as_of is not None and as_of < 0:
            raise UsageError(f"a version can't be negative: {as_of}")
        visible_versions = [
            version for version in self.versions if as_of is None or version <= as_of
        ]
        snapshot_dirs = set(folders.list_names(self.spark, f"{self.path}/snapshots"))
        for version in reversed(visible_versions):
            if f"{VERSION_COLUMN}={version}" in snapshot_dirs:
                snapshot_path = self._snapshot_folder(version)
                if is_write_complete(self.spark, snapshot_path):
                    return snapshot_path, [v for v in visible_versions if v > version]
        return None, visible_versions

    def _snapshot_folder(self, version: int, write_id: str | None = None) -> str:
        return f"{self.path}/snapshots/{VERSION_COLUMN}={version}/{write_id or self._write_id(version)}"

    def _write_id(self, version: int) -> str:
        return self.entry(version)["write"]

    def _folders(self, name: str, versions: Sequence[int]) -> list[str]:
        """Return a table's partition paths for these versions. Empty versions have no partition."""
        paths = (
            f"{self.path}/{name}/write={self._write_id(v)}/{VERSION_COLUMN}={v}"
            for v in versions
        )
        return [path for path in paths if folders.exists(self.spark, path)]

    def _parts(
        self, name: str, versions: Sequence[int], schema: StructType
    ) -> DataFrame:
        paths = self._folders(name, versions)
        if not paths:
            return create_empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{name}"
        )
        return reader.parquet(*paths).drop("write")

    def _write(self, tables: SideTables, versions: Sequence[int]) -> str:
        write_id = str(uuid.uuid4())

        def write_partitions(name: str) -> None:
            df = tables[name].filter(col(VERSION_COLUMN).isin(versions))
            df.write.parquet(
                f"{self.path}/{name}/write={write_id}", partitionBy=VERSION_COLUMN
            )

        run_concurrently(
            self.spark, [partial(write_partitions, name) for name in tables]
        )
        return write_id

    def _record(self, version: int, write_id: str, entry: HistoryEntry) -> None:
        if folders.count_matches(self.spark, f"{self.path}/commits/*.json") > len(
            self._entries
        ):
            raise FileExistsError(f"another writer has committed to {self.path}")
        commit_metadata = {
            "write": write_id,
            "committed_at": datetime.now(UTC).isoformat(),
        }
        record = {VERSION_COLUMN: version, **entry, **commit_metadata}
        folders.create_file(self.spark, self._commit(version), json.dumps(record))
        self._entries[version] = record

    def _commit(self, version: int) -> str:
        return f"{self.path}/commits/{version}.json"
