"""Test the quality ledger against reference SQL, sample labels and recomputed ablations."""

import pytest

from tallyguard.llm import quality
from tallyguard.llm.queries import (
    QUALITY_VERDICTS_SQL,
    quality_verdicts,
    read_documents,
)
from tests.comparison import assert_matches_sql
from tests.llm.corpus import documents
from tests.sample_data import read_rows


@pytest.mark.parametrize("folder", ["corpus_dir", "empty_corpus_dir"])
def test_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        quality_verdicts(spark, data_dir), QUALITY_VERDICTS_SQL, data_dir
    )


def test_filters_low_quality_and_toxic_documents(spark, medium_dir):
    kept_by_id = {
        row.doc_id: row.kept for row in quality_verdicts(spark, medium_dir).collect()
    }
    labels = read_rows(medium_dir, "labels")

    def retention_rate(quality_label, toxic_label):
        ids = [
            row["doc_id"]
            for row in labels
            if (row["quality"], row["toxic"]) == (quality_label, toxic_label)
        ]
        return sum(kept_by_id[doc_id] for doc_id in ids) / len(ids)

    assert (
        retention_rate(1, 0) > 0.95
        and retention_rate(0, 0) < 0.05
        and retention_rate(1, 1) < 0.3
    )


def test_handles_overlapping_repetitions_and_duplicate_rows(spark, tmp_path):
    corpus_df = documents(
        spark, ["x a a a a a a y", "x a a a a a a y", None], doc_id=[1, 1, None]
    )
    plan = (
        quality.compute_quality_metrics(corpus_df.repartition(2))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Python" not in plan and "Arrow" not in plan
    rows = quality.write_ledger(corpus_df, str(tmp_path / "ledger")).collect()
    actual = sorted((row.n_repeat_words, row.failure_bits) for row in rows)
    assert actual == [(0, 1), (6, 19), (6, 19)]


def test_ablation_matches_policy_with_rule_disabled(spark, corpus_dir, tmp_path):
    ledger_df = quality.write_ledger(
        read_documents(spark, corpus_dir), str(tmp_path / "ledger")
    )
    entries = ledger_df.collect()
    ablations = quality.compute_rule_ablations(ledger_df).collect()
    assert len(ablations) == sum(mask.bit_count() for mask in quality.POLICIES.values())
    for row in ablations:
        policy_mask, rule = quality.POLICIES[row.policy], quality.Rule[row.rule.upper()]
        baseline, ablated = (
            [entry.n_words for entry in entries if not entry.failure_bits & mask]
            for mask in (policy_mask, policy_mask ^ rule)
        )
        failure_count = sum(bool(entry.failure_bits & rule) for entry in entries)
        assert row[2:] == (
            len(baseline),
            failure_count,
            len(ablated) - len(baseline),
            sum(ablated) - sum(baseline),
        )
