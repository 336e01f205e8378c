"""Test physical plan properties that affect scalability."""

import re
from types import SimpleNamespace

import pytest

from tallyguard.errors import JobError
from tallyguard.operators import features, patterns, star, stats
from tallyguard.queries import (
    dashboard,
    inputs,
    investigation,
    models,
    quality,
    requests,
)
from tallyguard.queries import features as feature_queries
from tallyguard.sources.scratch import get_checkpoint_dir


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def log(spark, small_dir):
    return inputs.payment_log(spark, small_dir)


@pytest.mark.parametrize(
    "query",
    [
        dashboard.account_flows,
        dashboard.daily_review_queue,
        feature_queries.point_in_time_features,
        feature_queries.sender_history,
        feature_queries.sender_velocity,
        investigation.transfer_cash_out_pairs,
        investigation.unusual_payments,
        models.model_input_matrix,
        quality.double_posted_payments,
        requests.request_features,
        requests.validate_requests,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, small_dir, no_broadcast, query
):
    plan = get_physical_plan(query(spark, small_dir))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_stats_use_single_scan_with_column_pruning(log):
    plan = get_physical_plan(
        stats.build_stats_document(stats.aggregate_type_totals(log))
    )
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<tx_type:string,amount:double,isfraud:int>"
    ]


def test_large_profiles_are_not_broadcast(log, no_broadcast):
    assert "Broadcast" not in get_physical_plan(features.build_log_features(log))


def test_first_transactions_use_predicate_pushdown(log):
    plan = get_physical_plan(star.get_first_transactions(log, 100))
    assert "LessThanOrEqual(row_id" in plan and "Exchange" not in plan


def test_stratified_split_has_no_shuffle(spark, small_dir):
    assert "Exchange" not in get_physical_plan(
        models.stratified_split(spark, small_dir)
    )


def test_daily_limit_applies_before_shuffle(spark, small_dir):
    plan = get_physical_plan(dashboard.daily_review_queue(spark, small_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_equal_amount_cash_outs_trigger_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    legs = session.range(0, 50_000, numPartitions=8).selectExpr(
        "id AS row_id",
        "1L AS step",
        "id = 0 AS is_transfer",
        "'C1' AS account_id",
        "sign(id + 1) AS amount",
    )
    pairs = patterns.match_exact_cash_outs(legs, legs)
    assert len(pairs.collect()) == 49_999
    assert "skew=true" in get_physical_plan(pairs)


def test_local_mode_sets_default_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local", getCheckpointDir=str, setCheckpointDir=checkpoint_dirs.append
    )
    assert [
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    ] == checkpoint_dirs


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
