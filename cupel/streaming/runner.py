"""Start, await and stop streaming queries."""

import threading
import time
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cupel.errors import UsageError
from cupel.session import SHUFFLE_PARTITIONS, get_shuffle_partitions

# State grows with key cardinality, so use RocksDB to keep it on executor disk instead of the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Start queries one at a time so none unsets session config that another is still copying.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """A stream's trigger interval (``every``) and run time (``duration``), both in seconds.

    Without ``every``, the stream processes all available input and stops. With ``every`` but no
    ``duration``, it runs indefinitely.
    """

    every: float | None = None
    duration: float | None = None

    def __post_init__(self):
        if self.every is None and self.duration is not None:
            raise UsageError(
                "only a stream that runs every so many seconds can have a duration"
            )


AVAILABLE_NOW = Pace()


def run_streams(
    spark: SparkSession,
    folder: str,
    writers: Mapping[str, DataStreamWriter],
    pace: Pace,
) -> None:
    """Run named streams, each with a checkpoint under ``folder``, and raise the first failure.

    With the available-now trigger, queries run sequentially, so one can read an earlier one's
    output. All queries are stopped on exit.
    """
    trigger_kwargs = (
        {"availableNow": True}
        if pace.every is None
        else {"processingTime": f"{round(pace.every * 1000)} milliseconds"}
    )
    defaults = {
        **_STATE_STORE_DEFAULTS,
        SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark)),
    }
    with ExitStack() as stack:
        active_queries = []
        for name, writer in writers.items():
            with _START_LOCK, _temporary_conf_defaults(spark, defaults):
                query = writer.trigger(**trigger_kwargs).start(
                    checkpointLocation=f"{folder}/checkpoints/{name}"
                )
            stack.callback(query.stop)
            if pace.every is None:
                query.awaitTermination()
            else:
                active_queries.append(query)
        start_time = time.monotonic()
        while active_queries and (
            pace.duration is None or time.monotonic() - start_time < pace.duration
        ):
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys; a query copies them at startup."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
