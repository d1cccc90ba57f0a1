"""Read and write JSON Lines files in landing folders.

Lines are read as raw text so that every line can be accounted for, and are then parsed
by ``cupel.operators.decoding`` with a declared schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    regexp_substr,
    replace,
    struct,
    substring_index,
    to_date,
    unhex,
    url_decode,
)

from cupel.errors import MissingInputError
from cupel.functions.times import SECONDS_PER_DAY
from cupel.operators.sizing import estimated_bytes
from cupel.session import get_shuffle_partitions
from cupel.sources import folders
from cupel.sources.file_streams import stream_folder

_DATE_PARTITION = "arrival_date"
_SLICE_PARTITION = "arrival_slice"
_FILE_NAME_PARTITION = "original_name"
_SLICE_BYTES = 128 * 2**20


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's lines as ``arrived_at``, ``line_id`` and ``raw_line``.

    Arrival time comes from the ``arrival_date=`` partition if the folder is partitioned by date,
    otherwise from the file's modification time. ``line_id`` breaks ties in arrival time: by
    file name (``batch_9`` before ``batch_10``), then by position in the file.
    """
    if not folders.exists(spark, folder):
        raise MissingInputError(f"no JSON-lines files at {folder}")
    return with_line_ids(_with_arrival(spark.read.text(folder)))


def stream_lines_with_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines with the same columns as ``read_lines``.

    Streams can't generate row IDs, so pass each micro-batch to ``with_line_ids``.
    """
    return _with_arrival(stream_folder(spark, folder, "value string", "text"))


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Populate the position field of ``line_id``. Rows must still be in their read order."""
    position = monotonically_increasing_id()
    return lines.withColumn("line_id", col("line_id").withField("place", position))


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each line of the folder's existing and new files as ``raw_line``."""
    return stream_folder(spark, folder, "value string", "text").selectExpr(
        "value AS raw_line"
    )


def stream_lines_with_file_name(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines like ``stream_lines``, adding ``file_name``. Files never span micro-batches."""
    partition_segment = regexp_substr(
        "_metadata.file_path", lit(f"/{_FILE_NAME_PARTITION}=x[0-9A-F]*(?=/)")
    )
    original_name = unhex(substring_index(partition_segment, "=x", -1)).cast("string")
    current_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return stream_folder(spark, folder, "value string", "text").select(
        coalesce(original_name, current_name).alias("file_name"),
        col("value").alias("raw_line"),
    )


def replay_files(feed_df: DataFrame, folder: str) -> None:
    """Replay an archived feed into a landing folder, writing one file per ``file_name``.

    Spark chooses the output file names, so the original name is hex-encoded in the partition path.
    """
    (
        feed_df.select(
            concat(lit("x"), F.hex("file_name")).alias(_FILE_NAME_PARTITION), "raw_line"
        )
        .repartition(get_shuffle_partitions(feed_df.sparkSession), _FILE_NAME_PARTITION)
        .write.mode("append")
        .partitionBy(_FILE_NAME_PARTITION)
        .text(folder)
    )


def append_lines(lines: DataFrame, folder: str) -> None:
    """Append the ``raw_line`` values to a landing folder as new files, in no particular order."""
    lines.select("raw_line").write.mode("append").text(folder)


def replay_feed(feed_df: DataFrame, folder: str) -> None:
    """Replay an archived feed into an empty landing folder, preserving order for ``read_lines``.

    Each day is partitioned into time slices of one file each, with more slices for larger feeds.
    The slice number orders the files, so lines only need to be sorted within each file.
    """
    slices_per_day = estimated_bytes(feed_df) // _SLICE_BYTES + 1
    arrival_date = to_date("arrived_at")
    second_of_day = (col("arrived_at") - arrival_date.cast("timestamp_ntz")).cast(
        "bigint"
    )
    partition_columns = {
        _DATE_PARTITION: arrival_date,
        _SLICE_PARTITION: floor(second_of_day * slices_per_day / SECONDS_PER_DAY),
    }
    (
        feed_df.withColumns(partition_columns)
        .repartition(get_shuffle_partitions(feed_df.sparkSession), *partition_columns)
        .sortWithinPartitions(*partition_columns, "arrived_at", "line_id")
        .select(*partition_columns, "raw_line")
        .write.mode("append")
        .partitionBy(*partition_columns)
        .text(folder)
    )


def _with_arrival(files: DataFrame) -> DataFrame:
    arrival_column = (
        _DATE_PARTITION
        if _DATE_PARTITION in files.columns
        else "_metadata.file_modification_time"
    )
    file_name = col("_metadata.file_name")
    name_sort_keys = [
        length(file_name).alias("name_length"),
        file_name.alias("file_name"),
    ]
    return files.select(
        col(arrival_column).cast("timestamp_ntz").alias("arrived_at"),
        struct(
            *(
                [_SLICE_PARTITION]
                if _SLICE_PARTITION in files.columns
                else name_sort_keys
            ),
            col("_metadata.file_block_start").alias("block_start"),
            lit(0).cast("bigint").alias("place"),
        ).alias("line_id"),
        col("value").alias("raw_line"),
    )
