"""Splitting a corpus into shards of equal byte size using histogram sort.

Each pass counts the exact bytes and rows between candidate key boundaries, over a narrow table of
keys. Ranges that contain an unresolved shard boundary, or are too large for one task, are refined
with more probes. The documents are then shuffled once. The counts also give each range's offset in
its shard, so many tasks can number a shard's rows in parallel.

See Solomonik and Kalé, "Highly scalable parallel sorting" (2010).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.llm.arrays import lengths_to_offsets
from tallyguard.llm.words import text_or_empty
from tallyguard.session import get_shuffle_partitions
from tallyguard.sources.scratch import materialize, scratch_space

# A key is a hash of the text followed by a hash of the id. Its 52 bits fit exactly in a double.
_TEXT_BITS, _ID_BITS = 32, 20
_PROBES_PER_RANGE = 32
_RANGES_PER_TASK = 8
# A key isolated in its own range is salted if it has more rows than this.
_ROWS_PER_KEY = 100


@dataclass(frozen=True)
class _Histogram:
    """Non-empty key ranges in sorted order. Edge ``i`` is the lower edge of range ``i``."""

    lowest: np.ndarray
    highest: np.ndarray
    bytes_below: np.ndarray
    rows_below: np.ndarray
    largest_row: int

    def ideal_cuts(self, num_shards: int) -> np.ndarray:
        return self.bytes_below[-1] / num_shards * np.arange(1, num_shards)

    def edges_between_texts(self) -> np.ndarray:
        text_differs = self.highest[:-1] >> _ID_BITS != self.lowest[1:] >> _ID_BITS
        return np.flatnonzero(np.concatenate(([True], text_differs, [True])))

    def crowded_keys(self) -> list[int]:
        is_skewed = (self.lowest == self.highest) & (
            np.diff(self.rows_below) > _ROWS_PER_KEY
        )
        return self.lowest[is_skewed].tolist()

    def nearest(
        self, targets: np.ndarray, edges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the edge nearest to each target byte offset, and its distance in bytes."""
        offsets = self.bytes_below[edges]
        indices = np.searchsorted((offsets[:-1] + offsets[1:]) / 2, targets)
        return edges[indices], np.abs(offsets[indices] - targets)


def _sort_key(seed: int) -> Column:
    text_hash, id_hash = (
        F.xxhash64(F.lit(seed), column) for column in (text_or_empty(), "doc_id")
    )
    high_bits = F.shiftleft(F.shiftrightunsigned(text_hash, 64 - _TEXT_BITS), _ID_BITS)
    return high_bits + F.shiftrightunsigned(id_hash, 64 - _ID_BITS)


def _salt_skewed_keys(keyed_df: DataFrame, skewed_keys: list[int]) -> DataFrame:
    """Salt skewed keys to spread their rows over all keys with the same text hash.

    These rows differ only by position, so the salt is nondeterministic. They are materialized so
    that a retried task sees the same keys that were counted.
    """
    key = F.col("key")
    salt = F.shiftrightunsigned(
        F.xxhash64(F.monotonically_increasing_id()), 64 - _ID_BITS
    )
    salted_df = keyed_df.filter(key.isin(skewed_keys)).withColumn(
        "key", key.bitwiseXOR(salt)
    )
    return keyed_df.filter(~key.isin(skewed_keys)).union(
        materialize(salted_df, "repeated-rows")
    )


def _candidate_boundaries(min_key: int, max_key: int, count: int) -> np.ndarray:
    """Return evenly spaced boundaries, splitting duplicate texts only in single-text ranges."""
    shift = _ID_BITS if min_key >> _ID_BITS != max_key >> _ID_BITS else 0
    return (
        np.linspace((min_key >> shift) + 1, max_key >> shift, count).astype(np.int64)
        << shift
    )


def _with_range(keyed_df: DataFrame, boundaries: np.ndarray) -> DataFrame:
    """Add ``range``, the number of sorted boundaries less than or equal to the key."""
    splits = [-math.inf, -1.0, *boundaries.astype(float).tolist(), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="key", outputCol="range"
    ).transform(keyed_df)
    return bucketed_df.withColumn("range", F.col("range").cast("long") - 1)


def _build_histogram(keys: DataFrame, probes: np.ndarray) -> _Histogram:
    aggregates = F.min("key"), F.max("key"), F.sum("size"), F.count("*"), F.max("size")
    stats = _with_range(keys, probes).groupBy("range").agg(*aggregates).collect()
    _, min_keys, max_keys, sizes, counts, max_sizes = (
        np.array(sorted(stats), np.int64).reshape(-1, 6).T
    )
    return _Histogram(
        min_keys,
        max_keys,
        lengths_to_offsets(sizes),
        lengths_to_offsets(counts),
        max_sizes.max(initial=0),
    )


def _find_splitters(
    keys: DataFrame, num_shards: int, tolerance: float, copy_tolerance: float
) -> tuple[_Histogram, np.ndarray]:
    """Return the final histogram and the starting edge of each shard after the first."""
    num_tasks = get_shuffle_partitions(keys.sparkSession)
    last_key = (1 << _TEXT_BITS + _ID_BITS) - 1
    probes = _candidate_boundaries(
        0, last_key, _RANGES_PER_TASK * (num_tasks + num_shards)
    )
    while True:
        histogram = _build_histogram(keys, probes)
        total_bytes = histogram.bytes_below[-1]
        targets = histogram.ideal_cuts(num_shards)
        if not total_bytes:
            return histogram, np.zeros(num_shards - 1, np.int64)
        nearest_edge, nearest_error = histogram.nearest(
            targets, np.arange(len(histogram.bytes_below))
        )
        text_edge, text_error = histogram.nearest(
            targets, histogram.edges_between_texts()
        )
        use_text_edge = text_error <= max(
            copy_tolerance * total_bytes / num_shards, histogram.largest_row / 2
        )

        target_range = np.searchsorted(histogram.bytes_below, targets, "right") - 1
        is_single_text = (
            histogram.lowest >> _ID_BITS == histogram.highest >> _ID_BITS
        )[target_range]
        in_tolerance = (
            np.where(use_text_edge, text_error, nearest_error)
            <= tolerance * total_bytes / num_shards
        )
        needs_split = np.diff(histogram.bytes_below) > total_bytes / num_tasks / 2
        needs_split[target_range[~in_tolerance & ~(use_text_edge & is_single_text)]] = (
            True
        )
        needs_split &= histogram.lowest < histogram.highest
        if not needs_split.any():
            return histogram, np.sort(np.where(use_text_edge, text_edge, nearest_edge))
        refined_probes = [
            _candidate_boundaries(min_key, max_key, _PROBES_PER_RANGE)
            for min_key, max_key in zip(
                histogram.lowest[needs_split], histogram.highest[needs_split]
            )
        ]
        probes = np.unique(np.concatenate([histogram.lowest, *refined_probes]))


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    *,
    tolerance: float = 0.001,
    copy_tolerance: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row, replacing any columns with those names.

    ``size`` is the text's UTF-8 byte length plus 1, so null and empty texts have size 1. ``slot``
    is the 0-based index within a shard, in a seeded random order independent of partitioning.
    Documents are never split, so some shards stay empty if there are too few. Rows with the same
    id and text get adjacent slots, unless there are enough of them to require salting.
    A null id is treated like any other id. Empty input returns no rows.

    Args:
        tolerance: Maximum deviation of a boundary from its target offset, as a fraction of the
            shard size, unless a document spans that offset.
        copy_tolerance: Maximum deviation allowed to keep duplicate texts in one shard. Half the
            longest document is always allowed. Larger groups of duplicates are split.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    spark = documents.sparkSession
    keyed_df = documents.drop("size", "shard", "slot").select(
        F.struct("*").alias("row"),
        _sort_key(seed).alias("key"),
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
    )
    with scratch_space(spark, "shard-keys") as scratch:

        def compute_splits(df: DataFrame) -> tuple[_Histogram, np.ndarray]:
            keys = scratch.keep(df.select("key", "size"))
            return _find_splitters(keys, num_shards, tolerance, copy_tolerance)

        histogram, splitters = compute_splits(keyed_df)
        if skewed_keys := histogram.crowded_keys():
            keyed_df = _salt_skewed_keys(keyed_df, skewed_keys)
            histogram, splitters = compute_splits(keyed_df)

    ranges = np.arange(len(histogram.lowest))
    shard = np.searchsorted(splitters, ranges, "right").astype(np.int32)
    first_slot = (
        histogram.rows_below[ranges]
        - histogram.rows_below[np.append(0, splitters)[shard]]
    )
    # One row per probe, so the size depends on the number of shards and shuffle partitions.
    range_lookup = spark.createDataFrame(
        pa.table({"range": ranges, "shard": shard, "first": first_slot})
    )
    range_window = Window.partitionBy("range").orderBy("key", "row.doc_id")
    return (
        _with_range(keyed_df, histogram.lowest[1:])
        .withColumn("place", F.row_number().over(range_window))
        .join(F.broadcast(range_lookup), "range")
        .select(
            "row.*",
            "size",
            "shard",
            (F.col("first") + F.col("place") - 1).alias("slot"),
        )
    )
