"""Many-to-one joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
That excludes the most common join here, between rows and their own per-sender aggregate.
"""

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.session import get_shuffle_partitions

# Minimum number of occurrences in the planning sample for a key to be considered hot.
_HOT_KEY_MIN_SAMPLE_COUNT = 50
# Number of salt buckets for each half of a shuffle partition that a hot key would fill.
_SALT_FACTOR = 4


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def sample_for_planning(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Sample about 100 rows per shuffle partition. Used to plan partitioning, never for results."""
    sample_size = (
        _HOT_KEY_MIN_SAMPLE_COUNT * 2 * get_shuffle_partitions(rows.sparkSession)
    )
    return rows.sample(
        sample_size
        / max(rows.count() if row_count is None else row_count, sample_size),
        seed=0,
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], sample: DataFrame | None = None
) -> dict[int, int]:
    """Return salt counts by key hash for keys that would fill at least half a shuffle partition.

    The salt count is proportional to the key's share of the rows, rounded up to a power of two, so
    there are at most about 2 hot keys and 16 salts per partition. Pass ``sample`` to reuse an
    existing :func:`sample_for_planning` result.
    """
    sample = sample_for_planning(rows.select(*keys)) if sample is None else sample
    hot_key_counts = (
        sample.groupBy(F.xxhash64(*keys))
        .count()
        .filter(F.col("count") >= _HOT_KEY_MIN_SAMPLE_COUNT)
    )
    return {
        key_hash: 2
        ** math.ceil(math.log2(_SALT_FACTOR * count / _HOT_KEY_MIN_SAMPLE_COUNT))
        for key_hash, count in sorted(hot_key_counts.collect())
    }


def is_hot_key(keys: Sequence[str], hot_keys: Collection[int]) -> Column:
    """Return whether a row's key hash is among those found by :func:`find_hot_keys`."""
    return F.xxhash64(*keys).isin(*hot_keys) if hot_keys else F.lit(False)


def _salt_count(keys: Sequence[str], hot_keys: Mapping[int, int]) -> Column:
    cases = (
        F.when(
            is_hot_key(
                keys,
                [key_hash for key_hash in hot_keys if hot_keys[key_hash] == num_salts],
            ),
            num_salts,
        )
        for num_salts in sorted(set(hot_keys.values()))
    )
    return F.coalesce(*cases, F.lit(1))


class KeyDistribution:
    """Lazily computed, cached hot-key statistics for a DataFrame.

    Passing a materialized :func:`sample_for_planning` result avoids scanning the DataFrame.
    """

    def __init__(self, rows: DataFrame, sample: DataFrame | None = None) -> None:
        self.rows = rows
        self._sample = sample
        self._hot: dict[tuple[str, ...], dict[int, int]] = {}

    def hot(self, *keys: str) -> dict[int, int]:
        """Return the cached result of :func:`find_hot_keys` for these key columns."""
        if self._sample is None:
            self._sample = sample_for_planning(self.rows)
        if keys not in self._hot:
            self._hot[keys] = find_hot_keys(self.rows, keys, self._sample)
        return self._hot[keys]


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    *,
    salt_by: str,
    how: str = "left",
    null_safe: bool = False,
    spread: KeyDistribution | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must have at most one row per join key.

    A small lookup table is broadcast. If ``rows`` is small instead, it is broadcast, or its keys
    are, to filter the lookup table before the shuffle. Otherwise each hot key is salted in
    proportion to its row count, and its lookup row is replicated for every salt.

    Args:
        on: Join key columns, with the same names and types on both sides.
        salt_by: A column that varies between rows with the same key. Unlike a random salt, a
            deterministic one sends a row to the same partition when a lost task is retried.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        null_safe: Whether a null key matches a null key.
        spread: The key distribution of ``rows`` before upstream joins, to avoid recomputing them.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup_keys = [f"_table_{key}" for key in keys]
    lookup_df = lookup_df.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    join_conditions = [
        (
            F.col(key).eqNullSafe(F.col(lookup_key))
            if null_safe
            else F.col(key) == F.col(lookup_key)
        )
        for key, lookup_key in zip(keys, lookup_keys)
    ]
    spread = spread or KeyDistribution(rows)
    if fits_broadcast(lookup_df):
        lookup_df = F.broadcast(lookup_df)
    elif how == "inner" and fits_broadcast(rows):
        rows = F.broadcast(rows)
    elif fits_broadcast(spread.rows):
        lookup_df = lookup_df.join(
            F.broadcast(spread.rows.select(*keys)), join_conditions, "left_semi"
        )
    elif hot_keys := spread.hot(*keys):
        all_salts = F.sequence(F.lit(0), _salt_count(lookup_keys, hot_keys) - 1)
        rows = rows.withColumn(
            "_salt", F.pmod(F.hash(salt_by), _salt_count(keys, hot_keys))
        )
        lookup_df = lookup_df.withColumn("_table_salt", F.explode(all_salts))
        join_conditions.append(F.col("_salt") == F.col("_table_salt"))
    return rows.join(lookup_df, join_conditions, how).drop(
        *lookup_keys, "_salt", "_table_salt"
    )


def lookup_join_columns(
    rows: DataFrame,
    lookup_df: DataFrame,
    column_mapping: Mapping[str, str],
    block_col: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Look up several columns in one large (string key, value) table, shuffling ``rows`` once.

    The rows are partitioned by ``block_col`` and keep that partitioning. Each block receives one
    copy of every lookup entry it needs, even for hot keys. Matching is null-safe, and an unmatched
    key yields null.

    Args:
        column_mapping: Maps each key column of ``rows`` to the name of the value column to add.
        block_col: An integer block id column, with about one block per shuffle partition.
        keys_from: The same rows before upstream joins, to avoid recomputing those joins.
    """
    key_col, value_col = lookup_df.columns
    # Unlike a join on <=>, a join on these two columns reuses the groupBy's partitioning.
    null_safe_key = [
        F.coalesce(key_col, F.lit("")).alias("_key"),
        F.isnotnull(key_col).alias("_has_key"),
    ]
    blocks_by_key = (
        (rows if keys_from is None else keys_from)
        .select(block_col, F.explode(F.array(*column_mapping)).alias(key_col))
        .groupBy(*null_safe_key)
        .agg(F.collect_set(block_col).alias("_blocks"))
    )
    matched = blocks_by_key.join(
        lookup_df.select(*null_safe_key, F.col(value_col).alias("_value")),
        ["_key", "_has_key"],
    )
    original_key = F.when(F.col("_has_key"), F.col("_key"))
    lookup_entries = matched.filter(F.col("_value").isNotNull()).select(
        F.explode("_blocks").alias(block_col),
        "_value",
        *(original_key.alias(column) for column in column_mapping),
    )
    combined = rows.unionByName(lookup_entries, allowMissingColumns=True)
    combined = combined.repartitionById(
        get_shuffle_partitions(rows.sparkSession), block_col
    )
    for input_col, output_col in column_mapping.items():
        combined = combined.withColumn(
            output_col, F.min("_value").over(Window.partitionBy(input_col, block_col))
        )
    return combined.filter(F.col("_value").isNull()).drop("_value")
