"""Binary file I/O from Spark tasks, on any file system that Arrow supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tallyguard.errors import JobError
from tallyguard.sources import files


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves the same way on every node."""
    return files.resolve_hadoop_path(spark, path)[1].toUri().toASCIIString()


def make_empty_folder(spark: SparkSession, path: str) -> str:
    """Create a task output directory and return its URI. An existing directory must be empty."""
    if files.list_visible_names(spark, path):
        raise JobError(f"Refusing to write into {path}, which is not empty")
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return resolve_uri(spark, path)


def partition_file_name(extension: str) -> str:
    """Return this task's file name, which is stable across retries and sorts by partition id."""
    return f"part-{TaskContext.get().partitionId():010d}.{extension}"


@contextmanager
def atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file, then rename it, so a failed task exposes no partial output."""
    fs, path = FileSystem.from_uri(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
    with fs.open_output_stream(temp_path) as stream:
        yield stream
    fs.move(temp_path, path)


def open_for_seeking(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)
