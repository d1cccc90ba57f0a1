"""Size estimates for broadcast, materialization and repartitioning decisions."""

from pyspark.sql import DataFrame

from cupel.sources.tables import materialize

# Spark's minimum file split size is 4 MiB, so a scan below this gets at most two tasks.
_SMALL_SCAN_BYTES = 8 * 2**20
_MIN_TASK_BYTES = 128 * 2**10


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, based on input file sizes. Filters don't reduce it."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_for_stats(rows: DataFrame) -> DataFrame:
    """Materialize a selective result to get its actual size, unless it is already broadcastable."""
    return rows if fits_broadcast(rows) else materialize(rows)


def spread(rows: DataFrame, sized_like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan that is too small to be split across all cores, before expensive parsing.

    Larger inputs are returned unchanged, without a shuffle. A stream has no size estimate, so
    pass a batch DataFrame over the same files as ``sized_like``.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(rows if sized_like is None else sized_like)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        rows.repartition(num_partitions)
        if size_bytes < _SMALL_SCAN_BYTES and num_partitions > 2
        else rows
    )
