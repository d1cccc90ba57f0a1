"""File sources for Structured Streaming."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.errors import MissingInputError
from cupel.session import get_stream_batch_bytes
from cupel.sources import folders, schemas
from cupel.sources.tables import input_path


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new files from a folder, or stream a single file.

    A backlog is processed in micro-batches of bounded size. Files written at the same time have
    no guaranteed order.
    """
    if not folders.exists(spark, path):
        raise MissingInputError(f"nothing to watch at {path}")
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", get_stream_batch_bytes(spark))
    if folders.is_file(spark, path):
        # File streams require a folder or a glob, so use a glob that matches only this file.
        folder, file_name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{file_name}}}")
    return reader.load(path)


def stream_input(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Stream a raw input table directly from its source path."""
    path = input_path(sf_dir, name)
    return stream_folder(spark, path, schemas.INPUT_TABLES[name])
