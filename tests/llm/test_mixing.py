"""Test source mix targets against exact fractions and samples against inclusion probabilities."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tallyguard.llm.mixing import MixConfig, apply_mix, plan_mix
from tallyguard.llm.queries import TRAINING_MIX, read_documents, source_mix
from tests.llm.corpus import documents, tokenize


def compute_expected_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((3, 1, 2)))
    )
    targets, remaining = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        allocations = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in weights if allocations[name] > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            remaining -= targets[name]
            del weights[name]


def test_each_source_is_within_half_a_document_of_target(
    spark, corpus_dir, corpus_rows, no_broadcast
):
    rows = source_mix(spark, corpus_dir).collect()
    by_source = defaultdict(list)
    assert sorted(row.doc_id for row in rows) == list(corpus_rows)
    for row in rows:
        assert row.size == len(tokenize(corpus_rows[row.doc_id]["text"]))
        assert row.copies in (0, 1, 2) and row.taken == row.copies * row.size
        by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in by_source.items()
    }
    for name, target in compute_expected_targets(sizes).items():
        source_rows = by_source[name]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[name],
            pytest.approx(float(target)),
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_samples_documents_in_proportion_to_priority(spark):
    corpus_df = spark.range(9000).select(
        F.col("id").alias("doc_id"),
        F.lit("a b").alias("text"),
        F.lit("web").alias("source"),
    )
    config = MixConfig([1], total_share=1.25, priority=F.col("doc_id") % 3 + 1)
    rows = sorted(plan_mix(corpus_df, config).collect())
    assert sum(row.copies for row in rows) == 11_250
    for remainder, probability in enumerate((0.125, 0.25, 0.375)):
        assert rows[remainder].inclusion == pytest.approx(probability)
        num_sampled = sum(row.copies - 1 for row in rows[remainder::3])
        assert num_sampled / 3000 == pytest.approx(probability, abs=0.025)
    assert sorted(plan_mix(corpus_df.repartition(5), config).collect()) == rows


def test_mix_with_weights_table_preserves_duplicates_and_extra_columns(spark):
    corpus_df = documents(
        spark,
        ["a", "a", "b c", "d e", None],
        doc_id=[1, 1, 2, None, 4],
        source=[*"xxy", None, "z"],
    )
    weights_df = spark.createDataFrame(
        [("x", 1), (None, 1), ("z", 1)], "source string, weight int"
    )
    mixed_df = apply_mix(corpus_df, MixConfig(weights_df, total_share=5))
    assert mixed_df.columns == corpus_df.columns
    assert sorted(row.text for row in mixed_df.collect()) == ["a"] * 4 + ["d e"] * 2


def test_mix_matches_plan_without_shuffling_text(spark, corpus_dir):
    planned_copies = Counter(
        dict(source_mix(spark, corpus_dir).select("doc_id", "copies").collect())
    )
    mixed_df = apply_mix(read_documents(spark, corpus_dir), TRAINING_MIX)
    physical_plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange hash" not in physical_plan
        and physical_plan.count("regexp_extract_all") == 1
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies


def test_samples_null_id_rows_individually(spark, no_broadcast):
    corpus_df = documents(spark, [f"word{n}" for n in range(200)], doc_id=[None] * 200)
    rows = apply_mix(corpus_df, MixConfig([1], total_share=0.25)).collect()
    assert len(rows) == len({row.text for row in rows}) == 50


def test_empty_corpus(spark, empty_corpus_dir):
    assert source_mix(spark, empty_corpus_dir).collect() == []
