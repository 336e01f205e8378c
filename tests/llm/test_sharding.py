"""Test that shards cover every document, have contiguous slots and are balanced by size."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyguard.llm.queries import document_shards
from tallyguard.llm.sharding import assign_shards
from tests.llm.corpus import documents


def get_shard_sizes(rows):
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_assigns_each_document_exactly_once(spark, corpus_dir, corpus_rows):
    rows = document_shards(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(corpus_rows)
    for row in rows:
        text_bytes = (corpus_rows[row.doc_id]["text"] or "").encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
    sizes = get_shard_sizes(rows)
    assert set(sizes) <= set(range(8))
    assert max(sizes.values()) <= sizes.total() / 8 + max(row.size for row in rows)
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {r.text_crc32 for r in rows}
    )


def test_balances_skewed_text_in_one_shuffle(spark):
    text = F.when(F.col("id") % 3 == 0, "copy " * 10).otherwise(
        F.repeat(F.col("id"), 8)
    )
    corpus_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    sharded_df = assign_shards(corpus_df, 7)
    assert (
        sharded_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hash")
        == 1
    )
    rows = sharded_df.collect()
    sizes = get_shard_sizes(rows)
    assert list(sizes.values()) == pytest.approx([sizes.total() / 7] * 7, rel=0.011)
    assert sorted(assign_shards(corpus_df.repartition(3), 7).collect()) == sorted(rows)


def test_balances_skew_from_duplicate_rows(spark):
    doc_id = F.when(F.col("id") % 3 > 0, F.col("id"))
    text = F.coalesce(F.repeat(doc_id, 8), F.lit("copy " * 10))
    rows = assign_shards(
        spark.range(30_000).select(doc_id.alias("doc_id"), text.alias("text")), 7
    )
    rows = rows.collect()
    sizes = get_shard_sizes(rows)
    assert len(rows) == 30_000 and sum(row.doc_id is None for row in rows) == 10_000
    assert list(sizes.values()) == pytest.approx([sizes.total() / 7] * 7, rel=0.021)


@pytest.mark.parametrize("shards", [1, 20])
def test_preserves_duplicate_rows_and_extra_columns(spark, shards):
    corpus_df = documents(spark, ["a", "a", "a", None, "b"], doc_id=[1, 1, 1, 2, None])
    rows = assign_shards(corpus_df, shards).collect()
    assert get_shard_sizes(rows).total() == 9
    assert {(row.row, row.key, row.range) for row in rows} == {("row", "key", "range")}


def test_empty_corpus(spark, empty_corpus_dir):
    assert document_shards(spark, empty_corpus_dir).collect() == []
