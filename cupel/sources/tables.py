"""Read, overwrite and append to Parquet tables, and create DataFrames from in-memory rows."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.errors import MissingInputError
from cupel.session import run_concurrently
from cupel.sources import folders, schemas

INGESTED_AT = "ingested_at"


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def input_path(sf_dir: str, name: str) -> str:
    """Return the path of the raw input table ``name``."""
    return f"{sf_dir}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read an externally produced Parquet file or folder."""
    if not folders.exists(spark, path):
        raise MissingInputError(f"no Parquet files at {path}")
    return spark.read.load(path, "parquet", schema)


def read_input(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a raw input table with its declared schema."""
    return read_parquet(spark, input_path(sf_dir, name), schemas.INPUT_TABLES[name])


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. Integers are accepted in double columns."""
    struct = to_struct_type(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    if not records:
        return create_empty_dataframe(spark, struct)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in to_struct_type(schema)
    ]
    return spark.range(1).select(columns).limit(0)


def with_ingested_at(rows: DataFrame) -> DataFrame:
    """Add an ingestion timestamp that is the same for all rows in a run or micro-batch."""
    return rows.withColumn(INGESTED_AT, current_timestamp())


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path has the ``_SUCCESS`` marker of a completed ``write_table``."""
    return folders.exists(spark, f"{path}/_SUCCESS")


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table written by ``write_table``, raising if it is missing or partially written."""
    if not is_write_complete(spark, path):
        raise MissingInputError(f"no completely written table at {path}")
    return spark.read.load(path, "parquet", schema)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a streaming sink table, returning an empty DataFrame before the first micro-batch."""
    if not folders.exists(spark, path):
        return create_empty_dataframe(spark, schema)
    struct = to_struct_type(schema)
    return spark.read.schema(struct).parquet(path).select(struct.names)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back.

    ``partition_by`` writes one folder per value. Rows are rebalanced first, so a small partition
    gets one file instead of one per task, and a large partition is split across many tasks.
    """
    _overwrite(rows, path, partition_by, "static")
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(rows.columns) if partition_by else stored_df


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _overwrite(rows, path, partition_by, "dynamic")


def write_tables(tables_by_path: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Overwrite several tables concurrently and read them back."""
    spark = next(iter(tables_by_path.values())).sparkSession
    return run_concurrently(
        spark, [partial(write_table, df, path) for path, df in tables_by_path.items()]
    )


def publish(
    rows: DataFrame, root: str | None, name: str, *partition_by: str
) -> DataFrame:
    """Overwrite the table ``name`` under ``root``, or in a scratch folder, and read it back."""
    return write_table(
        rows, folders.resolve_output_folder(rows.sparkSession, root, name), partition_by
    )


def append_part(rows: DataFrame, path: str, label: str, value: str | int) -> DataFrame:
    """Append rows to a table as the partition ``label=value`` and read them back.

    Writing the same value again overwrites only that partition, so retries are idempotent.
    """
    return write_table(rows, part_path(path, label, value))


def part_path(path: str, label: str, value: str | int) -> str:
    """Return the partition path that ``append_part`` writes to."""
    return f"{path}/{label}={quote(str(value), safe='')}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows in the shared folder to truncate lineage and survive executor loss."""
    return publish(rows, None, "rows")


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize rows and delete them on exit, so long-running streams don't accumulate files."""
    with folders.temporary_folder(rows.sparkSession) as folder:
        yield write_table(rows, f"{folder}/rows")


@contextmanager
def latest_only() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` variant for loops: each call deletes the previous call's table."""
    with ExitStack() as stack:

        def checkpoint(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(computed_once(rows))

        yield checkpoint


def new_run_id() -> str:
    """Generate a unique run ID."""
    return f"run-{uuid.uuid4().hex}"


def _overwrite(
    rows: DataFrame, path: str, partition_by: Sequence[str], mode: str
) -> None:
    rebalanced_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    (
        rebalanced_df.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(path, partitionBy=list(partition_by))
    )
