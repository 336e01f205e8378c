"""Test that the skew-safe join matches a plain join and spreads hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from tallyguard.operators.lookup import find_hot_keys, is_hot_key, lookup_join
from tests.comparison import assert_same_rows
from tests.conftest import BROADCAST_THRESHOLD_KEY


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the keys are 7, a third null and the rest distinct."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(6000).withColumn("key", key)


@pytest.fixture
def table(spark):
    key = F.when(F.col("id") > 0, F.col("id")).alias("key")
    return spark.range(0, 70_000, 7).select(
        key, F.col("id").cast("string").alias("value")
    )


@pytest.mark.parametrize(
    "threshold", ["10m", "150k", "-1"], ids=["table", "rows", "neither"]
)
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_matches_plain_join_across_broadcast_thresholds(
    spark, rows, table, threshold, how, null_safe
):
    right_df = table.withColumnRenamed("key", "other")
    join_condition = (
        rows.key.eqNullSafe(right_df.other) if null_safe else rows.key == right_df.other
    )
    expected = rows.join(right_df, join_condition, how).drop("other").collect()
    spark.conf.set(BROADCAST_THRESHOLD_KEY, threshold)
    try:
        joined = lookup_join(
            rows, table, "key", salt_by="id", how=how, null_safe=null_safe
        )
        assert_same_rows(joined.collect(), expected)
    finally:
        spark.conf.unset(BROADCAST_THRESHOLD_KEY)


def test_hot_keys_include_null(rows):
    hot_key_df = rows.filter(is_hot_key(["key"], find_hot_keys(rows, ["key"])))
    assert {row.key for row in hot_key_df.collect()} == {7, None}


def test_salt_count_scales_with_key_frequency(spark):
    key = F.when(F.col("id") < 500, 1).when(F.col("id") < 560, 2).otherwise(F.col("id"))
    assert sorted(
        find_hot_keys(spark.range(800).select(key.alias("key")), ["key"]).values()
    ) == [8, 64]


def test_salted_join_balances_partitions(spark, rows, table, no_broadcast):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = lookup_join(rows, table, "key", salt_by="id")
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)
