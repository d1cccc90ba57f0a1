"""SparkSession setup, library configuration and concurrent execution of actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Keys at or below this row count are never treated as hot keys.
HOT_KEY_MIN_ROWS = "spark.cupel.hotKey.minRows"
# Maximum input file bytes per streaming micro-batch.
STREAM_BATCH_BYTES = "spark.cupel.stream.batchBytes"

_SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "cupel",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession tuned for these jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_CONFIG, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to the number of cores in local mode."""
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_hot_key_min_rows(spark: SparkSession) -> int:
    """Return the row count at or below which splitting a key is not worth the overhead."""
    return int(spark.conf.get(HOT_KEY_MIN_ROWS, "50000"))


def get_stream_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, defaulting to 256 MiB per core."""
    default_bytes = spark.sparkContext.defaultParallelism * 256 * 2**20
    return int(spark.conf.get(STREAM_BATCH_BYTES, str(default_bytes)))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a few independent Spark actions concurrently to make use of idle cores.

    Waits for all actions to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
