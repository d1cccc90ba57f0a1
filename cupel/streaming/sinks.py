"""Idempotent micro-batch sinks: replaying a batch does not create duplicates.

Only the last batch is ever replayed. An earlier batch ID means the checkpoint was lost, and
continuing would silently duplicate or drop rows, so every sink raises ``LostCheckpointError``.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cupel.errors import LostCheckpointError
from cupel.session import run_concurrently
from cupel.sources import folders
from cupel.sources.tables import (
    append_part,
    create_empty_dataframe,
    part_path,
    read_table,
    write_table,
)
from cupel.sources.versioned import VersionedTable

_NUM_SLOTS = 3


def append_batch(tables: Mapping[str, DataFrame], batch_id: int) -> list[DataFrame]:
    """Append each DataFrame to its table path as partition ``batch_id=n`` and read it back."""
    spark = next(iter(tables.values())).sparkSession
    for path in tables:
        if folders.exists(spark, part_path(path, "batch_id", batch_id + 1)):
            raise LostCheckpointError(path)
    append = partial(append_part, label="batch_id", value=batch_id)
    return run_concurrently(
        spark, [partial(append, df, path) for path, df in tables.items()]
    )


def write_versioned_batches(
    stream_df: DataFrame,
    table: VersionedTable,
    commit: Callable[[int, DataFrame], None] | None = None,
) -> DataStreamWriter:
    """Commit batch n as table version n + 1, directly or via ``commit(version, batch_df)``.

    A replayed batch whose version already exists is recomputed to restore the streaming state,
    but nothing is written.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if table.lacks(version):
            (commit or table.commit)(version, batch_df)
        elif version == table.versions[-1]:
            batch_df.write.format("noop").mode("append").save()
        else:
            raise LostCheckpointError(table.path)

    return stream_df.writeStream.outputMode("update").foreachBatch(write_batch)


@dataclass(frozen=True)
class ReplacedTable:
    """A table that is fully overwritten by each batch and stays readable during writes.

    Batches rotate through a few slot directories. Each writes a ``_batch_id`` marker file after
    its data, and readers use the slot with the highest batch ID.
    """

    spark: SparkSession
    path: str
    schema: StructType | str

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Publish a batch. If the write fails, the previous batch remains current."""
        if max(self._published(), default=0) > batch_id:
            raise LostCheckpointError(self.path)
        slot_path = part_path(self.path, "slot", batch_id % _NUM_SLOTS)
        write_table(df, slot_path)
        folders.create_file(self.spark, f"{slot_path}/_batch_id", str(batch_id))

    def read(self) -> DataFrame:
        """Return the latest published batch, or an empty DataFrame if there is none."""
        published = self._published()
        if not published:
            return create_empty_dataframe(self.spark, self.schema)
        return read_table(self.spark, published[max(published)], self.schema)

    def _published(self) -> dict[int, str]:
        slot_paths = (part_path(self.path, "slot", slot) for slot in range(_NUM_SLOTS))
        return {
            int(folders.read_file(self.spark, f"{slot_path}/_batch_id")): slot_path
            for slot_path in slot_paths
            if folders.exists(self.spark, f"{slot_path}/_batch_id")
        }
