"""Read and write web archives (``.warc.zst``), streaming each file in a single task.

Tasks access files through PyArrow, so folders must be on a shared mount, HDFS, S3 or GCS.
"""

import io
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    regexp_extract,
    sha2,
    unhex,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema

from cupel.errors import MissingInputError
from cupel.llm.warc_format import (
    format_record,
    read_archive,
    sha1_base32,
    start_archive,
)
from cupel.operators.joins import lookup
from cupel.sources import folders
from cupel.sources.tables import to_struct_type, materialize

ARCHIVE_BYTES = 256 * 2**20
MAX_RECORD_BYTES = 2**30

_RECORDS_SCHEMA = (
    "path string, offset bigint, length bigint, record_type string, record_id string, "
    "target_uri string, date timestamp, refers_to string, http_status int, "
    "payload_bytes bigint, payload_digest string, error string"
)
_ARCHIVES_SCHEMA = "path string, records bigint, bytes bigint"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_TRAINING_BYTES = 2**20
_BATCH_BYTES = 8 * 2**20
_BUFFER_BYTES = 2**20
_ROW_BYTES = 2**10


def read_archives(
    spark: SparkSession,
    folder: str,
    *,
    payloads: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the ``.warc.zst`` files under a folder into a DataFrame with one row per record.

    ``path``, ``offset`` and ``length`` locate the record's frame. ``record_type``, ``record_id``,
    ``target_uri``, ``date``, ``refers_to`` and ``http_status`` come from its headers.
    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload, even for
    revisit records, which store none. If ``payloads`` is true, a ``payload`` column is appended.

    Bad records are never dropped silently: a frame that is truncated, corrupt, larger than
    ``max_record_bytes``, or has an invalid header, length or digest yields a row with ``error``
    set. An empty folder or file yields no rows.
    """
    if not folders.exists(spark, folder):
        raise MissingInputError(f"no archives at {folder}")
    schema = to_struct_type(_RECORDS_SCHEMA + (", payload binary" if payloads else ""))
    arrow_schema = to_arrow_schema(schema)

    def iter_records(paths: Iterable[str]) -> Iterator[dict]:
        for path in paths:
            file_system, fs_path = _resolve_filesystem(path)
            with io.BufferedReader(
                file_system.open_input_file(fs_path), _BUFFER_BYTES
            ) as stream:
                for record in read_archive(stream, max_record_bytes):
                    yield record | {"path": path}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = iter_records(
            path for batch in batches for path in batch["path"].to_pylist()
        )
        while rows := _take_batch(
            records, _BATCH_BYTES, lambda r: _ROW_BYTES + len(r.get("payload", ""))
        ):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Spark lists the files and partitions them by size; selecting only the path doesn't open them.
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    return files_df.select("path").mapInArrow(read_partition, schema)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    *,
    fetched_at: Column | None = None,
    revisit_from_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Append archives to a folder, with one record per row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the smallest id
    becomes a response record and the others become revisit records. Returns each new file's
    ``path``, ``records`` and ``bytes``. File writes are atomic, and a retried task rewrites the
    same files.

    Null html becomes an empty payload, a missing url defaults to ``about:blank``, and a missing
    ``fetched_at`` to the current time. Rows tied for the smallest id are all responses, as are
    rows with a null id, which can't be referenced. Other columns are ignored, and empty input
    writes no files.
    """
    spark = pages_df.sparkSession
    crawl = uuid.uuid4().hex
    now = lit(datetime.now(UTC))
    fetch_time = (
        now if fetched_at is None else coalesce(fetched_at.cast("timestamp"), now)
    )
    captures_df = pages_df.select(
        col("page_id").cast("bigint"),
        col("url").cast("binary"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
        unix_seconds(fetch_time).alias("fetched"),
    ).withColumn("content", unhex(sha2("payload", 256)))

    digests_df = materialize(
        captures_df.where(length("payload") >= revisit_from_bytes).select(
            "content", "page_id"
        )
    )
    duplicates_df = materialize(
        digests_df.groupBy("content")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .where("first_id < last_id")
        .drop("last_id")
    )
    folders.make_folder(spark, folder)
    write_partition = partial(
        _write, folders.qualify_path(spark, folder), crawl, archive_bytes
    )
    return materialize(
        lookup(captures_df, duplicates_df, ["content"], key_source=digests_df)
        .withColumn("original", expr("if(first_id < page_id, first_id, NULL)"))
        .sortWithinPartitions("page_id", "content", "url", "fetched")
        .select("page_id", "url", "payload", "fetched", "original")
        .mapInArrow(write_partition, _ARCHIVES_SCHEMA)
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a ``write_archives`` record id; return null for any other id."""
    return regexp_extract(record_id, r"^urn:cupel:\w+:page:(-?\d+)$", 1).try_cast(
        "bigint"
    )


def _write(
    folder: str, crawl: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, output_dir = _resolve_filesystem(folder)
    task_context = TaskContext.get()
    records = (
        _record(crawl, **page) for batch in batches for page in batch.to_pylist()
    )
    for file_index in count():
        training_records = _take_batch(
            records, min(_TRAINING_BYTES, archive_bytes), len
        )
        if not training_records:
            return
        file_name = (
            f"{crawl}-{task_context.partitionId():05d}-{file_index:04d}.warc.zst"
        )
        temp_path = posixpath.join(
            output_dir, f"_{file_name}.{task_context.taskAttemptId()}"
        )
        with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            compressor = start_archive(stream, training_records)
            for record_count, record in enumerate(
                chain(training_records, records), start=1
            ):
                stream.write(compressor.compress(record))
                if (
                    record_count >= len(training_records)
                    and stream.tell() >= archive_bytes
                ):
                    break
            size = stream.tell()
        file_system.move(temp_path, posixpath.join(output_dir, file_name))
        yield pa.record_batch(
            {
                "path": [f"{folder}/{file_name}"],
                "records": [record_count],
                "bytes": [size],
            }
        )


def _record(
    crawl: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    fetched: int,
    original: int | None,
) -> bytes:
    def make_record_id(page: int | None) -> str:
        return (
            f"<{uuid.uuid4().urn}>"
            if page is None
            else f"<urn:cupel:{crawl}:page:{page}>"
        )

    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": datetime.fromtimestamp(fetched, UTC)
        .isoformat()
        .replace("+00:00", "Z"),
        "WARC-Target-URI": quote(url or b"about:blank", safe="%:/?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if original is None:
        return format_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
    }
    return format_record(headers | revisit_headers, http_headers)


def _take_batch(items: Iterator, limit: int, size_fn: Callable[..., int]) -> list:
    """Consume items until their total size reaches ``limit``, including the one that reaches it."""
    batch = []
    for item in items:
        batch.append(item)
        limit -= size_fn(item)
        if limit <= 0:
            break
    return batch


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a fully qualified Hadoop path to a PyArrow filesystem and path.

    Hadoop paths are not URL-encoded and may use the ``s3a`` or ``s3n`` scheme for S3.
    """
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))
