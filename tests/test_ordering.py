"""Test distributed row numbers, cumulative counts and order statistics against local references."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.operators import ordering, quantiles
from tallyguard.sources.scratch import scratch_space
from tests.sample_data import make_df

ROW_SCHEMA = schemas.struct(id=schemas.LONG, group=schemas.STRING, value=schemas.DOUBLE)


@pytest.fixture(scope="module")
def values():
    """Return rows with sparse IDs, some beyond double precision; about a third share one value."""
    rng = random.Random(1)
    ids = [
        *range(-500, 500),
        *range(2**62, 2**62 + 50),
        *rng.sample(range(10**6, 10**12), 2000),
    ]

    def sample_value():
        return rng.choice(
            [5.0, rng.gauss(0, 100), rng.choice([0.0, -0.0, rng.random()])]
        )

    return [(i, rng.choice("aab"), sample_value()) for i in rng.sample(ids, len(ids))]


@pytest.fixture
def rows(spark, values):
    return make_df(spark, ROW_SCHEMA, values)


def test_slice_sizes_are_bounded(rows):
    sizes = (
        ordering.slice_by_value(rows, "id").groupBy(ordering.SLICE).count().collect()
    )
    assert max(row["count"] for row in sizes) < rows.count() / 20


def test_row_numbers_are_contiguous_and_ordered(rows, values):
    numbered = ordering.with_row_number(
        ordering.slice_by_value(rows, "id"), ["id"], "n", start=2**40
    )
    assert numbered.columns == [*ROW_SCHEMA.names, "n"]
    expected = list(enumerate(sorted(row[0] for row in values), 2**40))
    assert sorted((row.n, row.id) for row in numbered.collect()) == expected


def test_row_numbers_with_string_sort_key(spark, rows, values):
    text_df = rows.select(F.col("id").cast("string").alias("text"))
    with scratch_space(spark, "test") as scratch:
        sliced = ordering.slice_by_range(text_df, "text", scratch)
        actual = ordering.with_row_number(sliced, ["text"], "n").orderBy("n").collect()
    assert [row.text for row in actual] == sorted(str(row[0]) for row in values)


def test_cumulative_counts_within_groups(rows, values):
    sliced = ordering.slice_by_value(rows.withColumn("k", F.abs("id") % 5), "id")
    counts_df = ordering.with_cumulative_counts(
        sliced, ["id"], ["k"], group_by=["group"]
    )
    actual = counts_df.filter("group = 'a'").orderBy("id").collect()
    expected = list(
        accumulate(abs(i) % 5 for i, group, _ in sorted(values) if group == "a")
    )
    assert [row.k_so_far for row in actual] == expected
    assert {row.k_total for row in actual} == {expected[-1]}


def test_forward_fill_crosses_slice_boundaries(rows, values):
    sparse_df = rows.withColumn("mark", F.when(F.col("id") % 211 == 0, F.col("id")))
    sliced = ordering.slice_by_value(sparse_df, "id")
    sliced = sliced.withColumn(
        ordering.SLICE, F.when(F.col("group") == "a", F.col(ordering.SLICE))
    )
    actual = ordering.forward_fill(sliced, ["id"], "mark", group_by=["group"]).collect()
    last_by_group, expected = {}, {}
    for i, group, _ in sorted(values):
        expected[i] = last_by_group[group] = (
            i if i % 211 == 0 else last_by_group.get(group)
        )
    assert {row.id: row.mark for row in actual} == expected


def test_values_at_ranks(rows, values):
    ranks = [0, 1, 700, 1500, 2200, len(values), len(values) + 1]
    sliced = ordering.slice_by_value(rows, "value")
    actual = quantiles.get_values_at_ranks(
        sliced, "value", lambda _: [F.lit(rank) for rank in ranks]
    )
    sorted_values = sorted(row[2] for row in values)
    expected = {
        i: sorted_values[rank - 1]
        for i, rank in enumerate(ranks)
        if 1 <= rank <= len(values)
    }
    assert {row.place_no: row.value for row in actual.collect()} == expected


def test_exact_medians(rows, values):
    jittered_df = rows.withColumn("value", F.col("value") + F.abs("id") % 97)
    actual = quantiles.compute_exact_medians(jittered_df, "value", ["group"]).collect()
    assert {row.group: row.median for row in actual} == {
        name: statistics.median(
            v + abs(i) % 97 for i, group, v in values if group == name
        )
        for name in "ab"
    }
