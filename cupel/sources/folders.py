"""File and folder utilities for any Hadoop-compatible file system: local, HDFS or object store."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache

from pyspark.sql import SparkSession

from cupel.session import is_local


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or folder matches the path or glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) or bool(fs.globStatus(hadoop_path))


def count_matches(spark: SparkSession, glob: str) -> int:
    """Count the files and folders that match a glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, glob)
    return len(fs.globStatus(hadoop_path) or ())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the non-hidden names directly inside a folder, or return [] if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return [name for name in names if not name.startswith(("_", "."))]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the size in bytes of each non-hidden file directly inside a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path)
    return [
        entry.getLen() for entry in entries if entry.getPath().getName()[0] not in "_."
    ]


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file without overwriting an existing one."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    # HDFS rejects a rename onto an existing file, but the local file system would overwrite it.
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise (FileExistsError if fs.exists(hadoop_path) else OSError)(
            f"can't create {path}"
        )


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def first_line(spark: SparkSession, path: str) -> str:
    """Read the first non-empty line of a possibly compressed text file, up to its line feed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    with closing(fs.open(hadoop_path)) as raw_stream:
        stream, buffer = (
            codec.createInputStream(raw_stream) if codec else raw_stream
        ), b""
        while b"\n" not in buffer and (chunk := stream.readNBytes(4096)):
            buffer = (buffer + chunk).lstrip(b"\r\n")
    return buffer.partition(b"\n")[0].decode("utf-8-sig", "replace")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder, named by ``spark.checkpoint.dir``, that every executor can reach.

    Only a local session may leave it unset, and is then given a temporary one.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_folder()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    folder = _create_unique_folder(spark)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a subfolder of the shared folder and delete it when the context exits."""
    folder = _create_unique_folder(spark)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def resolve_output_folder(spark: SparkSession, root: str | None, name: str) -> str:
    """Return the path of ``name`` under ``root``, which defaults to a new scratch folder."""
    return f"{root or create_scratch_folder(spark)}/{name}"


class ManagedFolders:
    """Creates unique folders under a parent and restricts deletion to their contents."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._parent = parent
        self._made = set()

    def make(self) -> str:
        """Create a folder and return its name."""
        name = uuid.uuid4().hex
        make_folder(self._spark, f"{self._parent}/{name}")
        self._made.add(name)
        return name

    def discard(self, relative_path: str) -> bool:
        """Delete ``<name>/<child>`` if this instance created ``<name>``. Return True if deleted."""
        name, _, child = relative_path.partition("/")
        if name not in self._made or child not in list_names(
            self._spark, f"{self._parent}/{name}"
        ):
            return False
        fs, hadoop_path = _resolve_hadoop_path(
            self._spark, f"{self._parent}/{relative_path}"
        )
        return fs.delete(hadoop_path, True)


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="cupel-")


def _create_unique_folder(spark: SparkSession) -> str:
    folder = f"{get_shared_folder(spark).rstrip('/')}/cupel-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    return folder
