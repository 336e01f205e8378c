"""Exact order statistics for a few very large groups, without a full sort of each group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.operators.ordering import SLICE, slice_by_value, compute_slice_sums


def get_values_at_ranks(
    sliced_df: DataFrame,
    column: str,
    ranks_fn: Callable[[Column], Sequence[Column]],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the values at the given ranks in each group, ordered by ``column``.

    A first pass counts the rows per slice. Only slices that contain a target rank are then
    shuffled, with duplicate values aggregated into counts.

    Args:
        sliced_df: Rows sliced by ``column``.
        ranks_fn: Maps a group's size to the 1-based target ranks.
        group_by: Non-null grouping columns of bounded cardinality.

    Returns:
        The group columns, ``group_size``, ``place_no`` (an index into the ranks) and ``column``.
        Out-of-range ranks produce no row.
    """
    keys = [*group_by, SLICE]
    offset = F.col("rows_before")
    slice_size = F.col("rows_inside")
    rank = F.col("place")
    slice_counts = compute_slice_sums(
        sliced_df, {"rows": F.lit(1)}, group_by
    ).withColumn("places", F.array(*ranks_fn(F.col("rows_total"))))
    # Small enough to broadcast: at most one row per group and rank.
    target_slices = slice_counts.filter(
        F.exists("places", lambda r: (r > offset) & (r <= offset + slice_size))
    )
    max_rank = offset + F.sum("count").over(Window.partitionBy(*keys).orderBy(column))
    return (
        sliced_df.join(F.broadcast(target_slices), keys)
        .groupBy(*keys, "rows_before", "rows_total", "places", column)
        .count()
        .withColumn("last_place", max_rank)
        .select("*", F.posexplode("places").alias("place_no", "place"))
        .filter(
            (rank > F.col("last_place") - F.col("count"))
            & (rank <= F.col("last_place"))
        )
        .select(*group_by, F.col("rows_total").alias("group_size"), "place_no", column)
    )


def compute_exact_medians(
    df: DataFrame, column: str, group_by: Sequence[str]
) -> DataFrame:
    """Compute the exact ``median`` and ``group_size`` for a bounded number of groups of any size."""
    middle_values = get_values_at_ranks(
        slice_by_value(df.select(*group_by, column), column),
        column,
        lambda size: [F.floor((size + 1) / 2), F.floor(size / 2) + 1],
        group_by,
    )
    return middle_values.groupBy(*group_by, "group_size").agg(
        F.avg(column).alias("median")
    )
