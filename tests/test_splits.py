"""Test that stratified splits and folds are exact, unbiased and reproducible."""

from collections import Counter
from statistics import mean

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyguard.errors import UnusableInputError
from tallyguard.ml import splits


def labelled(spark, row_count, fraud_count):
    is_fraud = (F.col("id") < fraud_count).cast("int").alias("isfraud")
    return spark.range(row_count).select(F.col("id").alias("transaction_id"), is_fraud)


@given(st.integers(0, 10**13), st.integers(1, 10**13))
def test_quotas_use_largest_remainder_method(legit_count, fraud_count):
    total = legit_count + fraud_count
    train_size = 4 * total // 5
    (legit_quota, legit_remainder), (fraud_quota, fraud_remainder) = (
        divmod(train_size * size, total) for size in (legit_count, fraud_count)
    )
    if legit_quota + fraud_quota < train_size and legit_remainder >= fraud_remainder:
        legit_quota += 1
    assert splits.training_quotas((legit_count, fraud_count)) == (
        legit_quota,
        train_size - legit_quota,
    )


def test_split_has_exact_class_counts_and_no_id_bias(spark):
    rows = splits.stratified_split(labelled(spark, 10_000, 172)).collect()
    assert Counter((row.split, row.isfraud) for row in rows) == {
        ("train", 0): 7862,
        ("train", 1): 138,
        ("test", 0): 1966,
        ("test", 1): 34,
    }
    assert 4800 < mean(row.transaction_id for row in rows if row.split == "test") < 5200


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = labelled(spark, 500, 50)
    baseline = sorted(splits.stratified_split(df).collect())
    assert sorted(splits.stratified_split(df.repartition(3)).collect()) == baseline
    assert sorted(splits.stratified_split(df, seed=1).collect()) != baseline


def test_split_raises_on_single_row_class(spark):
    with pytest.raises(UnusableInputError, match="at least 2"):
        splits.stratified_split(labelled(spark, 50, 1))


def test_folds_divide_each_class_evenly(spark):
    rows = splits.stratified_folds(labelled(spark, 1011, 11), 3).collect()
    sizes = Counter((row.isfraud, row.fold) for row in rows)
    assert sorted(sizes.values()) == [3, 4, 4, 333, 333, 334]


def test_class_weights_balance_classes(spark):
    df = labelled(spark, 100, 8)
    weighted = splits.with_class_weight(df, splits.class_sizes(df))
    assert sorted(weighted.groupBy("isfraud").sum("weight").collect()) == [
        (0, 92.0),
        (1, 92.0),
    ]
