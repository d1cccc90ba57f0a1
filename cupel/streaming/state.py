"""Stateful tracking of the keys already seen in a stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

IS_NEW = "is_new"


def aggregate_with_new_key_flag(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """In update mode, emit one row per key in the batch, with ``is_new`` and running aggregates.

    Unlike ``dropDuplicates``, an aggregation combines a key's duplicates before the shuffle and
    lets the caller choose which one to keep. A key is new if all its rows have the same batch
    timestamp. Spark checkpoints that timestamp, so a replay gives the same result.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias(IS_NEW), *aggregates)
    )
