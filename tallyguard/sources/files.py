"""Helpers for metadata files and directory listings, using Spark's Hadoop file system."""

import json
import os
import re
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.errors import JobError, MissingInputError


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and the fully qualified path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(path))
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``."""
    return "/".join([os.fspath(folder).rstrip("/"), *names])


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``MissingInputError`` mentioning ``description`` if ``path`` does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise MissingInputError(f"The {description} is missing: {path}")


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate in the JVM; fetching thousands of entries one by one over Py4J takes seconds.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.collection.mutable.ArraySeq.make(paths).mkString("\n")
    names = (path.rpartition("/")[2] for path in listing.splitlines())
    return sorted(name for name in names if not name.startswith("."))


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def require_safe_to_overwrite(
    spark: SparkSession, path: str, allowed_pattern: str
) -> None:
    """Raise if ``path`` contains anything but previous output, so a typo cannot delete other data.

    ``allowed_pattern`` is a regex for the expected entries, excluding marker files.
    """
    for name in list_visible_names(spark, path):
        if not name.startswith("_") and not re.fullmatch(allowed_pattern, name):
            raise JobError(f"Refusing to replace {path}, which holds {name}")


def get_directory_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path of a directory, or of a file's parent, without scheme or host."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    folder = (
        hadoop_path
        if fs.getFileStatus(hadoop_path).isDirectory()
        else hadoop_path.getParent()
    )
    return folder.toUri().getPath().rstrip("/")


def compute_listing_digest(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of all data files under ``path``."""
    listing = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    combined_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    file_count, digest = listing.agg(F.count("*"), F.hex(combined_hash)).first()
    return f"{file_count}-{digest}"


def read_latest_marker(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the JSON marker whose name sorts last in ``folder``; return ``{}`` if there is none."""
    names = list_visible_names(spark, folder)
    if not names:
        return {}
    fs, marker_path = resolve_hadoop_path(spark, join_path(folder, names[-1]))
    with closing(fs.open(marker_path)) as stream:
        return json.loads(stream.readAllBytes())


def publish_note(
    spark: SparkSession, folder: str, name: str, metadata: dict[str, Any]
) -> None:
    """Atomically write a small JSON file to ``folder``, so readers never see a partial file."""
    fs, target_path = resolve_hadoop_path(spark, join_path(folder, name))
    _, temp_path = resolve_hadoop_path(spark, join_path(folder, f".{name}"))
    with closing(fs.create(temp_path, True)) as stream:
        stream.write(json.dumps(metadata).encode())
    if not fs.rename(temp_path, target_path):
        raise OSError(f"Could not publish {join_path(folder, name)}")
