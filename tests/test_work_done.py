"""Test I/O and shuffle volume, which drive job cost on a large cluster."""

import re
from itertools import combinations

import pytest

from tallyguard import schemas
from tallyguard.operators import features, history, listings, rollups
from tallyguard.queries import inputs
from tallyguard.queries.features import DEFAULT_SENDER
from tallyguard.sources import tables
from tallyguard.sources.warehouse import read_warehouse
from tallyguard.streaming import requests
from tests.conftest import BROADCAST_THRESHOLD_KEY
from tests.events import (
    get_physical_plans,
    capture_spark_events,
    get_shuffle_records_by_task,
    sum_metric_by_stage,
)
from tests.sample_data import make_payment, write_rows

NUM_BATCHES = 20


@pytest.fixture
def narrow(spark):
    """Return a session with a single state partition so that multi-batch tests run quickly."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


@pytest.fixture
def large_accounts(spark, no_broadcast):
    """Allow broadcasting the time dimension of :func:`make_high_cardinality_log`, but not its accounts."""
    spark.conf.set(BROADCAST_THRESHOLD_KEY, "10k")


def make_high_cardinality_log():
    return [
        make_payment(n, f"C{n}" if n % 3 else None, f"C{n // 2}") for n in range(6000)
    ]


def test_account_flows_shuffle_one_row_per_pair_and_per_account(spark, tmp_path):
    accounts = [f"C{n}" for n in range(60)]
    log = [make_payment(n, *pair) for n, pair in enumerate(combinations(accounts, 2))]
    log_df = tables.read_log(
        spark, write_rows(tmp_path / "log", schemas.LOG_SCHEMA, log)
    )
    with capture_spark_events(spark, tmp_path / "events") as events:
        flows = rollups.aggregate_account_flows(log_df).collect()
    assert [row.partner_count for row in flows] == [len(accounts) - 1] * len(accounts)
    shuffle_records = sum_metric_by_stage(events, "shuffle.write.recordsWritten")
    assert sum(shuffle_records.values()) <= len(log) + len(accounts)


def capture_velocity_events(spark, base_dir, log):
    log_df = tables.read_log(
        spark, write_rows(base_dir / "log", schemas.LOG_SCHEMA, log)
    )
    with capture_spark_events(spark, base_dir / "events") as events:
        velocity_rows = history.compute_sender_velocity(log_df).collect()
    assert len(velocity_rows) == len({(row["nameorig"], row["step"]) for row in log})
    return events


def test_velocity_shuffles_unskewed_payments_once(spark, tmp_path):
    log = [
        make_payment(n, f"C{n % 500}", f"M{n % 70}", step=n % 97) for n in range(6000)
    ]
    shuffle_records = sum_metric_by_stage(
        capture_velocity_events(spark, tmp_path, log), "shuffle.write.recordsWritten"
    )
    assert sum(shuffle_records.values()) < 1.2 * len(log)


@pytest.mark.parametrize("receivers", [1, 3000])
def test_velocity_distributes_skewed_sender_hour_across_tasks(
    spark, tmp_path, receivers
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    hot_key_rows = [make_payment(n, "hot", f"M{n % receivers}") for n in range(3000)]
    other_rows = [
        make_payment(n, f"C{n}", "M1", step=n % 97) for n in range(3000, 6000)
    ]
    events = capture_velocity_events(session, tmp_path, hot_key_rows + other_rows)
    assert max(get_shuffle_records_by_task(events)) < len(hot_key_rows) / 3


def count_amount_shuffles(events):
    return sum(
        len(re.findall(r"\) Exchange\nInput .*\bamount#", plan))
        for plan in get_physical_plans(events)
    )


@pytest.mark.parametrize(
    ("listing", "arguments", "column"),
    [
        (features.get_sender_history, [DEFAULT_SENDER], "sender_account_key"),
        (listings.get_recent_transactions, [20, 400], "transaction_id"),
    ],
)
def test_lookups_push_filters_down_to_fact_scan(
    spark, small_dir, tmp_path, listing, arguments, column
):
    warehouse = read_warehouse(spark, small_dir)
    with capture_spark_events(spark, tmp_path / "events") as events:
        assert listing(warehouse.facts, warehouse.accounts, *arguments).collect()
    scans = re.findall(
        r"stored_facts.parquet\]\n(.*)", "\n".join(get_physical_plans(events))
    )
    assert scans and all(f"GreaterThanOrEqual({column}" in scan for scan in scans)


def test_write_features_limits_rows_per_file(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FEATURE_ROWS_PER_FILE", 100)
    features_df = features.build_log_features(inputs.payment_log(spark, small_dir))
    tables.write_features(features_df, str(tmp_path))
    assert len(list(tmp_path.glob("*.csv"))) >= features_df.count() / 100
