"""Row numbering, cumulative sums and forward fill over groups too large for one task.

A window function processes an entire group in one task. To avoid that, a ``slice_by_*`` function
first splits the sort order into contiguous ranges (slices). Each slice is windowed independently
and adjusted with aggregates of the preceding slices. Results are exact for any slice boundaries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyguard.operators.lookup import sample_for_planning
from tallyguard.session import get_shuffle_partitions
from tallyguard.sources.scratch import ScratchSpace

SLICE = "_slice"

_SAMPLES_PER_SLICE = 12
_SLICES_PER_PARTITION = 8


def _get_slice_count(df: DataFrame) -> int:
    return _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


def slice_by_value(
    df: DataFrame, column: str, sample: DataFrame | None = None
) -> DataFrame:
    """Assign slices using sampled quantiles of a numeric column, which must have no missing values."""
    # Adding zero normalizes -0.0 to 0.0. Spark treats them as equal, but a binary search does not.
    value = F.col(column) + 0.0
    normalized = df.withColumn("_value", value)
    sample = sample_for_planning(df.select(column)) if sample is None else sample
    sorted_values = F.sort_array(F.collect_list(value))
    boundaries = sample.agg(
        F.filter(sorted_values, lambda _, index: index % _SAMPLES_PER_SLICE == 0)
    )
    splits = sorted({-math.inf, 0.0, *boundaries.first()[0], math.inf})
    sliced = Bucketizer(splits=splits, inputCol="_value", outputCol=SLICE).transform(
        normalized
    )
    return sliced.withColumn(SLICE, F.col(SLICE).cast("int")).drop("_value")


def coalesce_slices(sliced: DataFrame) -> DataFrame:
    """Merge adjacent slices, leaving about one per shuffle partition."""
    return sliced.withColumn(
        SLICE, F.floor(F.col(SLICE) / _SLICES_PER_PARTITION).cast("int")
    )


def slice_by_hash(df: DataFrame, column: str) -> DataFrame:
    """Assign slices using the leading bits of a 64-bit hash column, without scanning the data."""
    num_bits = (_get_slice_count(df) - 1).bit_length()
    return df.withColumn(SLICE, F.shiftright(column, 64 - num_bits))


def slice_by_range(df: DataFrame, column: str, scratch: ScratchSpace) -> DataFrame:
    """Assign slices by range partitioning on a column of any sortable type.

    Spark resamples the range bounds on each evaluation, so the result is materialized.
    """
    repartitioned = df.repartitionByRange(column)
    return scratch.keep(repartitioned.withColumn(SLICE, F.spark_partition_id()))


def compute_slice_sums(
    sliced: DataFrame, values: Mapping[str, Column], group_by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``values`` for each slice of each group.

    Each value ``x`` yields ``x_inside`` (this slice), ``x_before`` (earlier slices) and ``x_total``.
    """
    group_window = Window.partitionBy(*group_by)
    sums = sliced.groupBy(*group_by, SLICE).agg(
        *(F.sum(value).alias(f"{name}_inside") for name, value in values.items())
    )
    derived_cols = {}
    for name in values:
        slice_sum = F.col(f"{name}_inside")
        derived_cols[f"{name}_before"] = (
            F.sum(slice_sum).over(group_window.orderBy(SLICE)) - slice_sum
        )
        derived_cols[f"{name}_total"] = F.sum(slice_sum).over(group_window)
    return sums.withColumns(derived_cols)


def _with_slice_sums(
    sliced: DataFrame, sums: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    # Ungrouped sums are safe to broadcast: one row per slice, a count fixed by the session config.
    return sliced.join(sums if group_by else F.broadcast(sums), [*group_by, SLICE])


def _cumulative_slice_window(
    group_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    window = Window.partitionBy(*group_by, SLICE).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_row_number(
    sliced: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    *,
    start: int = 0,
    group_by: Sequence[str] = (),
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers per group, beginning at ``start``.

    Pass ``counted``, the same rows before any expensive joins, to compute slice sizes more cheaply.
    """
    sums = compute_slice_sums(
        sliced if counted is None else counted, {"_rows": F.lit(1)}, group_by
    )
    slice_row_number = F.row_number().over(_cumulative_slice_window(group_by, order_by))
    numbered = _with_slice_sums(sliced, sums, group_by).withColumn(
        output_col, F.col("_rows_before") + slice_row_number + (start - 1)
    )
    return numbered.drop(SLICE, "_rows_inside", "_rows_before", "_rows_total")


def with_cumulative_counts(
    sliced: DataFrame,
    order_by: Sequence[Column | str],
    count_cols: Sequence[str],
    *,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """For each count column ``x``, add ``x_so_far`` (inclusive cumulative sum) and ``x_total``."""
    sums = compute_slice_sums(
        sliced, {name: F.col(name) for name in count_cols}, group_by
    )
    window = _cumulative_slice_window(group_by, order_by)
    cumulative_cols = {
        f"{c}_so_far": F.col(f"{c}_before") + F.sum(c).over(window) for c in count_cols
    }
    temp_cols = (
        f"{name}_{suffix}" for name in count_cols for suffix in ("inside", "before")
    )
    return (
        _with_slice_sums(sliced, sums, group_by)
        .withColumns(cumulative_cols)
        .drop(SLICE, *temp_cols)
    )


def forward_fill(
    sliced: DataFrame, order_by: Sequence[str], column: str, *, group_by: Sequence[str]
) -> DataFrame:
    """Replace each null in ``column`` with the last preceding non-null value in its group.

    Groups small enough for one task may use a null slice to skip the per-slice aggregation.
    """
    preceding_window = Window.partitionBy(*group_by).orderBy(SLICE)
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    last_value = F.max_by(
        column, F.when(F.col(column).isNotNull(), F.struct(*order_by))
    )
    prior_values = (
        sliced.filter(F.col(SLICE).isNotNull())
        .groupBy(*group_by, SLICE)
        .agg(last_value.alias("_carried"))
        .withColumn(
            "_carried", F.last("_carried", ignorenulls=True).over(preceding_window)
        )
    )
    last_in_slice = F.last(column, ignorenulls=True).over(
        _cumulative_slice_window(group_by, order_by)
    )
    filled = sliced.join(prior_values, [*group_by, SLICE], "left").withColumn(
        column, F.coalesce(last_in_slice, "_carried")
    )
    return filled.drop(SLICE, "_carried")


def get_top_n_rows(
    df: DataFrame,
    count: int,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``count`` rows per group, with a 0-based ``list_position``.

    Spark applies the limit within each task before the shuffle. For grouped queries, this holds
    only for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (default 1,000).
    """
    if not group_by:
        df = df.orderBy(*order_by).limit(count)
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_rows = df.withColumn("list_position", row_number).filter(
        F.col("list_position") <= count
    )
    return top_rows.withColumn("list_position", F.col("list_position") - 1)
