"""A date-partitioned streaming table with small-file compaction.

Directory layout::

    batches/7.json                  manifest for batch 7; marks the batch as committed
    compactions/2025-02-10/0.json   manifest for that date's compacted data up to a given batch
    data/                           data directories referenced by the manifests

Nothing is overwritten. A failed write has no manifest, so readers never see it.
"""

import json
import logging
import math
from collections import defaultdict
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from cupel.errors import LostCheckpointError, UsageError
from cupel.session import run_concurrently
from cupel.sources import folders
from cupel.sources.tables import create_empty_dataframe, create_dataframe

log = logging.getLogger(__name__)

TARGET_BYTES = 128 * 2**20

_NULL_DATE_PARTITION = "none"


class _Part(NamedTuple):
    """A directory of one date's rows from one batch or, once compacted, all batches up to it."""

    day: str
    batch_id: int
    folder: str
    files: int
    size: int


class DatePartitionedTable:
    """A single-writer table. Compact only between micro-batches or while the stream is stopped.

    Compaction deletes replaced files only if this instance wrote them. Those left by an earlier
    process are never read again, and their paths are logged for manual cleanup.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, date_column: str
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.date_column = date_column
        self._own = folders.ManagedFolders(spark, f"{path}/data")
        self._notes: dict[str, list[_Part]] = {}

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless it is a replay of the last committed batch."""
        if folders.exists(self.spark, self._note_path("batches", batch_id + 1)):
            raise LostCheckpointError(self.path)
        if folders.exists(self.spark, self._note_path("batches", batch_id)):
            return
        write_dir = self._own.make()
        day = coalesce(col(self.date_column).cast("string"), lit(_NULL_DATE_PARTITION))
        df.withColumn("day", day).write.parquet(
            self._data(write_dir), "append", partitionBy="day"
        )
        parts = [
            self._measure(
                folder.removeprefix("day="), batch_id, f"{write_dir}/{folder}"
            )
            for folder in folders.list_names(self.spark, self._data(write_dir))
        ]
        folders.create_file(
            self.spark, self._note_path("batches", batch_id), json.dumps(parts)
        )

    def compact(self, target_bytes: int = TARGET_BYTES) -> list[str]:
        """Compact partitions with more files than ``target_bytes`` requires; return their dates."""
        if target_bytes < 1:
            raise UsageError(f"files can't be made {target_bytes} bytes large")
        rewrites = {}
        for day, parts in self._current().items():
            num_files = math.ceil(sum(part.size for part in parts) / target_bytes)
            if sum(part.files for part in parts) > num_files:
                rewrites[day] = partial(self._rewrite, day, parts, num_files)
        run_concurrently(self.spark, rewrites.values())
        return sorted(rewrites)

    def read(self) -> DataFrame:
        """Return every appended row exactly once."""
        paths = [
            self._data(part.folder)
            for parts in self._current().values()
            for part in parts
        ]
        if not paths:
            return create_empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def file_report(self) -> DataFrame:
        """Return ``appended_files``, ``appended_bytes`` and the current ``file_count`` per date."""
        current_parts = self._current()
        rows = [
            (
                None if day == _NULL_DATE_PARTITION else date.fromisoformat(day),
                sum(part.files for part in parts),
                sum(part.size for part in parts),
                sum(self._measure(*part[:3]).files for part in current_parts[day]),
            )
            for day, parts in self._appended().items()
        ]
        stats_ddl = "appended_files bigint, appended_bytes bigint, file_count bigint"
        return create_dataframe(
            self.spark, rows, f"{self.date_column} date, {stats_ddl}"
        )

    def _rewrite(self, day: str, parts: list[_Part], num_files: int) -> None:
        """Coalesce a partition's small files to roughly the target size, without a shuffle."""
        write_dir = self._own.make()
        manifest_dir = f"compactions/{day}"
        df = self.spark.read.schema(self.schema).parquet(
            *(self._data(p.folder) for p in parts)
        )
        df.coalesce(num_files).write.parquet(self._data(f"{write_dir}/day={day}"))
        compacted = self._measure(day, parts[-1].batch_id, f"{write_dir}/day={day}")
        manifest_path = self._note_path(manifest_dir, len(self._numbers(manifest_dir)))
        folders.create_file(self.spark, manifest_path, json.dumps([compacted]))
        for part in parts:
            if not self._own.discard(part.folder):
                log.warning(
                    "%s is no longer read and can be removed", self._data(part.folder)
                )

    def _appended(self) -> dict[str, list[_Part]]:
        parts_by_day = defaultdict(list)
        for batch_id in self._numbers("batches"):
            for part in self._note("batches", batch_id):
                parts_by_day[part.day].append(part)
        return parts_by_day

    def _current(self) -> dict[str, list[_Part]]:
        parts_by_day = self._appended()
        for day, parts in parts_by_day.items():
            if compaction_ids := self._numbers(f"compactions/{day}"):
                [compacted] = self._note(f"compactions/{day}", compaction_ids[-1])
                parts_by_day[day] = [
                    compacted,
                    *(part for part in parts if part.batch_id > compacted.batch_id),
                ]
        return parts_by_day

    def _numbers(self, manifest_dir: str) -> list[int]:
        names = folders.list_names(self.spark, f"{self.path}/{manifest_dir}")
        return sorted(int(name.removesuffix(".json")) for name in names)

    def _note(self, manifest_dir: str, manifest_id: int) -> list[_Part]:
        path = self._note_path(manifest_dir, manifest_id)
        if path not in self._notes:
            manifest = json.loads(folders.read_file(self.spark, path))
            self._notes[path] = [_Part(*part) for part in manifest]
        return self._notes[path]

    def _note_path(self, manifest_dir: str, manifest_id: int) -> str:
        return f"{self.path}/{manifest_dir}/{manifest_id}.json"

    def _measure(self, day: str, batch_id: int, folder: str) -> _Part:
        sizes = folders.list_file_sizes(self.spark, self._data(folder))
        return _Part(day, batch_id, folder, len(sizes), sum(sizes))

    def _data(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"
