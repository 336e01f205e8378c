"""Deterministic, exactly stratified splits of labelled data.

Split boundaries are found by ranking each class on a seeded hash of ``transaction_id``. Rows are
then assigned by comparing their hash with those boundaries, which needs no shuffle or sort.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.errors import UnusableInputError
from tallyguard.functions.records import explode_records, make_struct
from tallyguard.operators.ordering import slice_by_hash
from tallyguard.operators.quantiles import get_values_at_ranks

SEED = 42
TEST_FRACTION = Fraction(1, 5)


def filter_valid_labels(payments: DataFrame) -> DataFrame:
    """Keep rows labelled 0 or 1, treating a null label as 0."""
    return payments.fillna(0, "isfraud").filter(F.col("isfraud").isin(0, 1))


def count_classes() -> Column:
    """Return an aggregate expression for the array of safe and fraud row counts."""
    return F.array(*(F.count_if(F.col("isfraud") == label) for label in (0, 1)))


def class_sizes(labelled: DataFrame) -> tuple[int, int]:
    """Return the safe and fraud row counts."""
    return tuple(labelled.agg(count_classes()).first()[0])


def require_both_classes(sizes: Sequence[int], min_rows: int) -> None:
    """Raise ``UnusableInputError`` if either class has fewer than ``min_rows`` rows."""
    if min(sizes) < min_rows:
        raise UnusableInputError(
            f"Each class needs at least {min_rows} rows; found {sizes[0]} safe and {sizes[1]} fraud"
        )


def training_quotas(
    sizes: Sequence[int], test_fraction: Fraction = TEST_FRACTION
) -> tuple[int, int]:
    """Allocate training rows to the classes by the largest remainder method; ties go to class 0."""
    total = sum(sizes)
    if not total:
        return 0, 0
    train_size = total - math.ceil(total * test_fraction)
    safe_quota = math.floor(Fraction(train_size * sizes[0], total) + Fraction(1, 2))
    return safe_quota, train_size - safe_quota


def imbalance_ratio(sizes: Sequence[int]) -> float | None:
    """Return the safe-to-fraud ratio used to balance class weights, or None without fraud rows."""
    safe_count, fraud_count = sizes
    return safe_count / fraud_count if fraud_count else None


def with_class_weight(labelled: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Add ``weight``: 1 for safe rows and the imbalance ratio for fraud rows."""
    fraud_weight = F.lit(imbalance_ratio(sizes)).cast("double")
    return labelled.withColumn(
        "weight", F.when(F.col("isfraud") == 1, fraud_weight).otherwise(1.0)
    )


def class_weights(
    labelled: DataFrame, test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Return the total, train and test row counts and the training weight for each class."""
    sizes = class_sizes(labelled)
    quotas = training_quotas(sizes, test_fraction)
    rows = (
        make_struct(
            isfraud=label,
            class_rows=F.lit(size).cast("long"),
            train_rows=F.lit(quota).cast("long"),
            test_rows=F.lit(size - quota).cast("long"),
        )
        for label, (size, quota) in enumerate(zip(sizes, quotas))
    )
    return with_class_weight(
        labelled.sparkSession.range(1).select(explode_records(rows)), quotas
    )


def stratified_split(
    labelled: DataFrame,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
    sizes: Sequence[int] | None = None,
) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``), preserving class proportions in both sets.

    Pass a precomputed :func:`class_sizes` result as ``sizes`` to avoid recounting.
    """
    sizes = sizes or class_sizes(labelled)
    require_both_classes(sizes, 2)
    end_ranks = {
        label: [quota]
        for label, quota in enumerate(training_quotas(sizes, test_fraction))
    }
    split_index = _split_index(labelled, end_ranks, seed)
    return labelled.withColumn(
        "split", F.when(split_index == 0, "train").otherwise("test")
    )


def stratified_folds(
    labelled: DataFrame, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within each class, fold sizes differ by at most one row."""
    sizes = class_sizes(labelled)
    require_both_classes(sizes, num_folds)
    end_ranks = {
        c: [size * fold // num_folds for fold in range(1, num_folds)]
        for c, size in enumerate(sizes)
    }
    return labelled.withColumn("fold", _split_index(labelled, end_ranks, seed))


def _split_index(
    labelled: DataFrame, end_ranks: Mapping[int, Sequence[int]], seed: int
) -> Column:
    """Return each row's split index, given the per-class end ranks of all splits but the last."""
    # Distinct 64-bit ids have distinct hashes, so there are no ties to break.
    row_hash = F.xxhash64(F.lit(seed), "transaction_id")
    label = F.col("isfraud")
    sliced = slice_by_hash(labelled.select(label, row_hash.alias("draw")), "draw")
    ranks = [
        F.when(label == 0, safe).otherwise(fraud)
        for safe, fraud in zip(end_ranks[0], end_ranks[1])
    ]
    boundary_rows = get_values_at_ranks(
        sliced, "draw", lambda _: ranks, ["isfraud"]
    ).collect()
    boundary_hashes = {
        (row["isfraud"], row["place_no"]): row["draw"] for row in boundary_rows
    }
    split_index = F.lit(0)
    for class_label, class_end_ranks in end_ranks.items():
        for index, end_rank in enumerate(class_end_ranks):
            exceeds_boundary = (
                row_hash > boundary_hashes[class_label, index]
                if end_rank
                else F.lit(True)
            )
            split_index += ((label == class_label) & exceeds_boundary).cast("int")
    return split_index
