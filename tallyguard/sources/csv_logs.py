"""Read CSV payment logs as a DataFrame of numbered lines."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.errors import MissingInputError
from tallyguard.sources import files
from tallyguard.sources.scratch import ScratchSpace
from tallyguard.sources.tables import read_table

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def read_log_lines(spark: SparkSession, path: str, scratch: ScratchSpace) -> DataFrame:
    """Read raw logs as ``file_name, line_no, line_text``.

    ``path`` is a CSV file or a directory of CSV files. A path ending in ``.parquet`` is read as
    a log archive that already has one row per line.
    """
    if path.rstrip("/").endswith(".parquet"):
        return read_table(spark, path, schemas.LOG_LINES_SCHEMA, "log archive")
    files.require_exists(spark, path, "CSV log")
    return read_csv_lines(spark, path, [path], scratch)


def read_csv_lines(
    spark: SparkSession, base_path: str, paths: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Read ``paths`` with 1-based line numbers and file names relative to ``base_path``.

    Large files are read in parallel blocks. Each line number is the position within its block plus
    the line count of the file's preceding blocks, so no file has to go through a single task.
    """
    escaped_paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths]
    text_df = spark.read.text(escaped_paths, lineSep="\n", recursiveFileLookup=True)
    if not files.count_input_files(text_df):
        raise MissingInputError(f"There is no CSV log in {base_path}")
    # Positions depend on how Spark splits the files, so materialize them to keep them stable.
    lines_df = scratch.keep(
        text_df.select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    block_offsets_df = (
        lines_df.groupBy("file_path", "block")
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            "file_path",
            "block",
            _relative_path(
                F.col("file_path"), files.get_directory_path(spark, base_path)
            ).alias("file_name"),
            (cumulative_lines - F.col("last_position")).alias("shift"),
        )
    )
    return lines_df.join(scratch.keep(block_offsets_df), ["file_path", "block"]).select(
        "file_name", (F.col("position") + F.col("shift")).alias("line_no"), "line_text"
    )


def _relative_path(uri: Column, base_dir: str) -> Column:
    encoded_path = F.regexp_replace(uri, r"\A[^/]*:(//[^/]*)?", "")
    # A plus sign is literal in a path; escape it so url_decode does not turn it into a space.
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(base_dir) + 2))
