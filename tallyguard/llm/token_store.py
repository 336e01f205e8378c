"""Storage for a tokenized corpus, using directly addressable codes (DAC) for random access.

A store is a folder of ``.dac`` files, whose names and contents are ordered by ``doc_id``, and a
Parquet index, ``segments``. Each file is a sequence of segments. A segment starts with a header
that lists each document's id and token count (two little-endian i64) and a byte set to 1 if the id
is null. The tokens follow as one sequence encoded by :mod:`tallyguard.llm.dac`. The index records
each segment's location and starting token offset. It is written last, so a partially written store
cannot be opened.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.llm import arrays, binary_files, dac
from tallyguard.llm.tasks import Batches, Columns, map_partitions, rebatch_by_text_size
from tallyguard.llm.tokenizing import TextEncoder
from tallyguard.llm.words import select_texts
from tallyguard.operators.lookup import lookup_join
from tallyguard.operators.ordering import SLICE, with_cumulative_counts
from tallyguard.session import get_shuffle_partitions
from tallyguard.sources import files
from tallyguard.sources.scratch import scratch_space

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("no_id", "?")])
_SEGMENT_SCHEMA = "file string, documents_at long, code_at long, n_tokens long"
_PAGE_BITS = 20


def write_token_store(
    documents: DataFrame,
    encoder: TextEncoder,
    store_dir: str,
    segment_bytes: int = 8 << 20,
) -> None:
    """Tokenize all texts and write them to a new store.

    A null or empty text encodes to just the end id. Documents are never split across segments.
    Rows with duplicate ids are all written, ordered by text hash, and rows with null ids come
    last. Empty input produces an empty store.

    Args:
        segment_bytes: The approximate bytes of text a task encodes at a time, as one segment.
    """
    spark = documents.sparkSession
    store_uri = binary_files.make_empty_folder(spark, store_dir)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        file_name = binary_files.partition_file_name("dac")
        with binary_files.atomic_write(files.join_path(store_uri, file_name)) as stream:
            for batch in rebatch_by_text_size(batches, segment_bytes):
                ids, counts = broadcast_encoder.value.encode(batch["text"])
                fields = batch["doc_id"].fill_null(0), counts, batch["doc_id"].is_null()
                header = np.rec.fromarrays(fields, _DOCUMENT_DTYPE)
                offset = stream.tell()
                stream.write(header.tobytes() + dac.encode(ids))
                yield {
                    "file": [file_name],
                    "documents_at": [offset],
                    "code_at": [offset + header.nbytes],
                    "n_tokens": [len(ids)],
                }

    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    sorted_df = (
        select_texts(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("text", F.make_valid_utf8("text"))
    )
    with scratch_space(spark, "token-segments") as scratch:
        written_df = scratch.keep(
            map_partitions(sorted_df, write_partition, _SEGMENT_SCHEMA)
        ).withColumn(SLICE, F.col("file"))
        cumulative_df = with_cumulative_counts(
            written_df, ["documents_at"], ["n_tokens"]
        )
        offsets_df = cumulative_df.withColumn(
            "start", F.col("n_tokens_so_far") - F.col("n_tokens")
        )
        segments = offsets_df.drop("n_tokens_so_far", "n_tokens_total")
        segments.write.parquet(files.join_path(store_dir, "segments"))


def _read_segment_index(spark: SparkSession, store_dir: str) -> DataFrame:
    index_path = files.join_path(store_dir, "segments")
    files.require_exists(
        spark,
        files.join_path(index_path, "_SUCCESS"),
        "token store's table of segments",
    )
    file_uri = F.concat(
        F.lit(files.join_path(binary_files.resolve_uri(spark, store_dir), "")), "file"
    )
    return (
        spark.read.schema(f"{_SEGMENT_SCHEMA}, start long")
        .parquet(index_path)
        .withColumn("file", file_uri)
    )


def _decode_segments(batches: Batches) -> Iterator[Columns]:
    for segment in (row for batch in batches for row in batch.to_pylist()):
        with binary_files.open_for_seeking(segment["file"]) as file:
            header_size = segment["code_at"] - segment["documents_at"]
            header = np.frombuffer(
                file.read_at(header_size, segment["documents_at"]), _DOCUMENT_DTYPE
            )
            ids = dac.DacReader(file, segment["code_at"]).read_all()
        offsets = arrays.lengths_to_offsets(header["n_tokens"])
        yield {
            "doc_id": pa.array(header["doc_id"].copy(), mask=header["no_id"].copy()),
            "start": segment["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": arrays.to_binary_array(ids.astype("<u4", copy=False), offsets),
        }


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read each document as ``doc_id, start, n_tokens, ids``, with ids as little-endian u32 bytes."""
    segments = _read_segment_index(spark, store_dir).repartition(
        get_shuffle_partitions(spark), "file", "code_at"
    )
    return map_partitions(
        segments, _decode_segments, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_tokens_at_positions(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        by_segment = pa.table(batch).group_by(["file", "code_at", "start"])
        for segment in by_segment.aggregate([("position", "list")]).to_pylist():
            positions = segment["position_list"]
            with binary_files.open_for_seeking(segment["file"]) as file:
                reader = dac.DacReader(file, segment["code_at"])
                ids = [reader[position - segment["start"]] for position in positions]
            yield {"position": positions, "token_id": ids}


def lookup_tokens(positions: DataFrame, store_dir: str) -> DataFrame:
    """Return ``position, token_id`` per row by random access, dropping out-of-range positions."""
    start = F.col("start")
    position = F.col("position")
    last_position = start + F.col("n_tokens") - 1
    pages = F.sequence(
        F.shiftright(start, _PAGE_BITS), F.shiftright(last_position, _PAGE_BITS)
    )
    page_index = (
        _read_segment_index(positions.sparkSession, store_dir)
        .select(F.explode(pages).alias("page"), F.struct("*").alias("segment"))
        .groupBy("page")
        .agg(F.collect_list("segment").alias("segments"))
    )
    paged_df = positions.select(position.cast("long")).withColumn(
        "page", F.shiftright(position, _PAGE_BITS)
    )
    matched_df = (
        lookup_join(paged_df, page_index, "page", salt_by="position", how="inner")
        .select("position", F.inline("segments"))
        .filter(position.between(start, last_position))
    )
    return map_partitions(
        matched_df, _read_tokens_at_positions, "position long, token_id long"
    )
