"""Per-document token counts from flat, unindexed token files.

Each file is a sequence of fixed-width ids, with a separator id ending each document. Files are
split into blocks, and each block is searched for separators in one vectorised comparison. A prefix
scan over per-block summaries then gives each block the number of preceding documents and the end
offset of the last one. Documents can thus span any number of blocks, and many tasks can read one
large file in parallel.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.llm.binary_files import open_for_seeking
from tallyguard.llm.tasks import Batches, Columns, map_partitions
from tallyguard.operators.ordering import SLICE, forward_fill, with_cumulative_counts
from tallyguard.session import get_shuffle_partitions
from tallyguard.sources import files
from tallyguard.sources.scratch import materialize, scratch_space

_BLOCKS_PER_SLICE = 4096
_SCAN_SCHEMA = (
    "file string, block long, ends array<long>, n_ends long, last_end long, cut_at long"
)


def _list_blocks(spark: SparkSession, path: str, block_bytes: int) -> DataFrame:
    """Return one ``file, length, block`` row per block, without reading file contents."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    last_block = F.floor((F.col("length") - 1) / block_bytes)
    return (
        files_df.filter(F.col("length") > 0)
        .select(F.col("_metadata.file_path").alias("file"), "length")
        .withColumn("block", F.explode(F.sequence(F.lit(0), last_block)))
        .repartition(get_shuffle_partitions(spark), "file", "block")
    )


def _scan_document_ends(
    blocks: DataFrame, separator: int, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Find the exclusive document end offsets in each block. EOF also ends a document."""

    def scan_blocks(batches: Batches) -> Iterator[Columns]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            total_tokens, trailing_bytes = divmod(row["length"], dtype.itemsize)
            if trailing_bytes:
                raise ValueError(
                    f"{row['file']} does not hold whole {dtype.itemsize}-byte ids"
                )
            block_start = row["block"] * block_tokens
            with open_for_seeking(row["file"]) as file:
                size = min(block_tokens, total_tokens - block_start) * dtype.itemsize
                ids = np.frombuffer(
                    file.read_at(size, block_start * dtype.itemsize), dtype
                )
            is_end = ids == separator
            is_unterminated = block_start + len(ids) == total_tokens and not is_end[-1]
            is_end[-1] |= is_unterminated
            ends = block_start + 1 + np.flatnonzero(is_end)
            yield {
                "file": [row["file"]],
                "block": [row["block"]],
                "ends": pa.ListArray.from_arrays([0, len(ends)], ends),
                "n_ends": [len(ends)],
                "last_end": [ends[-1] if len(ends) else None],
                "cut_at": [total_tokens if is_unterminated else None],
            }

    return map_partitions(blocks, scan_blocks, _SCAN_SCHEMA)


def _prefix_scan(scanned_df: DataFrame) -> DataFrame:
    """Return the prior document count and last end offset for each block after a file's first."""
    slice_column = {SLICE: F.floor(F.col("block") / _BLOCKS_PER_SLICE)}
    summaries = scanned_df.select("file", "block", "n_ends", "last_end").withColumns(
        slice_column
    )
    cumulative_df = with_cumulative_counts(
        summaries, ["block"], ["n_ends"], group_by=["file"]
    )
    filled_df = forward_fill(summaries, ["block"], "last_end", group_by=["file"])
    return (
        cumulative_df.select("file", "block", F.col("n_ends_so_far").alias("before"))
        .join(filled_df.drop("n_ends"), ["file", "block"])
        .withColumn("block", F.col("block") + 1)
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    *,
    dtype: str = "<u2",
    block_tokens: int = 4 << 20,
) -> DataFrame:
    """Return ``file, position, start, n_tokens, terminated`` per document in a file or folder.

    ``position`` is the document's 0-based index in its file and ``start`` is the offset of its
    first token. ``n_tokens`` excludes the separator, so consecutive separators produce an empty
    document. Tokens after a file's last separator form a document that is not ``terminated``. Empty
    files and folders produce no rows, and a file that ends partway through an id raises an error.

    Args:
        dtype: The numpy dtype of a token id, including its byte order.
        block_tokens: The number of ids scanned per block. Does not affect the result.
    """
    files.require_exists(spark, path, "folder of token files")
    id_dtype = np.dtype(dtype)
    blocks = _list_blocks(spark, path, block_tokens * id_dtype.itemsize)
    with scratch_space(spark, "token-counts") as scratch:
        scanned_df = scratch.keep(
            _scan_document_ends(blocks, separator, id_dtype, block_tokens)
        )
        prefix_df = _prefix_scan(scanned_df)
        joined_df = scanned_df.drop("last_end").join(
            prefix_df, ["file", "block"], "left"
        )
        joined_df = joined_df.fillna(0, ["before", "last_end"])
        starts = F.slice(F.concat(F.array("last_end"), "ends"), 1, F.size("ends"))
        spans = F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))
        start = F.col("span.start")
        end = F.col("span.end")
        documents = joined_df.select(
            "file", "before", "cut_at", F.posexplode(spans).alias("place", "span")
        ).withColumn("terminated", ~end.eqNullSafe(F.col("cut_at")))
        counts = documents.select(
            "file",
            (F.col("before") + F.col("place")).alias("position"),
            start.alias("start"),
            (end - start - F.col("terminated").cast("long")).alias("n_tokens"),
            "terminated",
        )
        return materialize(counts, "token-counts")
