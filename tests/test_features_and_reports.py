"""Test features, statistics, listings and metrics against hand-calculated values."""

import json
import math

import pytest

from tallyguard import schemas
from tallyguard.errors import MissingInputError
from tallyguard.operators import evaluation, features, history, listings, rollups
from tallyguard.plans import reports
from tests.comparison import assert_same_rows
from tests.sample_data import make_df, make_payment, make_example_log, write_rows


def test_sender_features_for_example_log(spark):
    features_df = features.build_log_features(
        make_df(spark, schemas.LOG_SCHEMA, make_example_log())
    )
    assert features_df.orderBy("transaction_id").select(
        *schemas.SENDER_FEATURES
    ).collect() == [
        (3, 39.0, 0.25),
        (1, 199.0, 0.995),
        (1, 199.0, 0.995),
        (3, 39.0, 0.5),
        (3, 39.0, 2.175),
        (1, 0.0, 0.0),
        (2, 99.0, 0.49),
        (2, 99.0, 1.49),
    ]


def test_fills_nulls_after_computing_features(spark):
    log = [
        make_payment(0, "C1", "M", amount=9.0),
        make_payment(1, "C1", "M", amount=None),
        make_payment(2, "C2", "M", amount=None, tx_type=None, isfraud=None),
        make_payment(3, None, "M", amount=5.0),
        make_payment(4, "C3", "M", amount=-1.0),
    ]
    assert sorted(
        features.build_log_features(make_df(spark, schemas.LOG_SCHEMA, log)).collect()
    ) == [
        (0, "C1", 9.0, "TRANSFER", 2, 9.0, 0.9, 0),
        (1, "C1", 0.0, "TRANSFER", 2, 9.0, 0.0, 0),
        (2, "C2", 0.0, "0", 1, 0.0, 0.0, 0),
        (3, "0", 5.0, "TRANSFER", 0, 0.0, 0.0, 0),
        (4, "C3", -1.0, "TRANSFER", 1, -1.0, 0.0, 0),
    ]


def test_point_in_time_features_do_not_leak_future_payments(spark):
    log_df = make_df(spark, schemas.LOG_SCHEMA, make_example_log())
    assert_same_rows(
        history.build_point_in_time_features(log_df).filter("step <= 24").collect(),
        history.build_point_in_time_features(log_df.filter("step <= 24")).collect(),
    )


def test_publishes_stats_as_single_nested_json_document(spark, tmp_path):
    log_path = write_rows(tmp_path / "log", schemas.LOG_SCHEMA, make_example_log())
    stats_dir = tmp_path / "stats"
    with pytest.raises(MissingInputError, match="statistics document"):
        reports.load_dashboard_metrics(spark, str(stats_dir))
    for _ in range(2):
        reports.publish_stats(spark, log_path, str(stats_dir))
    (json_path,) = stats_dir.glob("*.json")
    assert json.loads(json_path.read_text()) == {
        "kpis": {
            "total_transactions": 8,
            "total_volume": 713,
            "total_fraud": 2,
            "fraud_rate": 25,
        },
        "charts": {
            "type_chart": {
                "labels": ["PAYMENT", "CASH_OUT", "CASH_IN", "DEBIT", "TRANSFER"],
                "data": [3, 2, 1, 1, 1],
            },
            "fraud_chart": {
                "labels": ["Safe Transactions", "Fraud Transactions"],
                "data": [6, 2],
            },
        },
    }


@pytest.mark.parametrize(
    "amounts, shown",
    [
        ([0.246, 2.246], 2),
        ([-2.5], -2),
        ([0.004] * 125, 1),
        ([5e13, *[0.01] * 1000, 5e13], 100_000_000_000_010),
    ],
)
def test_total_volume_sums_exactly_and_rounds_half_ceiling(
    spark, tmp_path, amounts, shown
):
    log = [
        make_payment(row_id, "C1", "M", amount=amount)
        for row_id, amount in enumerate(amounts)
    ]
    log_path = write_rows(tmp_path / "log", schemas.LOG_SCHEMA, log)
    reports.publish_stats(spark, log_path, f"{tmp_path}/stats")
    metrics_df = reports.load_dashboard_metrics(spark, f"{tmp_path}/stats")
    assert metrics_df.filter("caption = 'total_volume'").first().figure == shown


def test_recent_transactions_skip_orphaned_facts(spark, no_broadcast):
    facts = [
        (transaction_id, 0, 0 if transaction_id < 5 else 99, 0)
        for transaction_id in range(200)
    ]
    accounts_df = make_df(spark, schemas.DIM_ACCOUNT_SCHEMA, [(0, "C1")])
    recent_df = listings.get_recent_transactions(
        make_df(spark, schemas.FACT_TRANSACTION_SCHEMA, facts), accounts_df, count=3
    )
    assert sorted(
        recent_df.select("list_position", "transaction_id").collect()
    ) == list(enumerate([4, 3, 2]))


def test_classification_report(spark):
    pairs = [(0, 0.5)] * 5 + [(0, 0.9)] * 2 + [(1, 0.1)] + [(1, 0.6)] * 2
    scored_df = make_df(
        spark, schemas.struct(isfraud=schemas.INT, risk_score=schemas.DOUBLE), pairs
    )
    expected = {
        "Not Fraud (0)": (0.8333, 0.7143, 0.7692, 7),
        "Fraud (1)": (0.5, 0.6667, 0.5714, 3),
        "accuracy": (None, None, 0.7, 10),
        "macro avg": (0.6667, 0.6905, 0.6703, 10),
        "weighted avg": (0.7333, 0.7, 0.7099, 10),
    }
    actual = {
        row[0]: row[1:]
        for row in evaluation.build_classification_report(scored_df).collect()
    }
    assert actual == {
        name: pytest.approx(row, abs=5e-5) for name, row in expected.items()
    }


def test_account_flows_handle_duplicates_nulls_and_self_payments(spark):
    log = [
        *[make_payment(0, "A", "B", amount=0.1, step=5, isfraud=1)] * 3,
        make_payment(1, "B", "A", amount=math.nan, step=-1),
        *[make_payment(2, "A", "A", amount=2.0, step=None, isfraud=1)] * 2,
        *[make_payment(3, "A", None, amount=None, step=9, isfraud=None)] * 2,
        make_payment(4, "", "A", amount=math.inf, isfraud=2),
        make_payment(5, None, "a", amount=-7.5, step=None, isfraud=1),
        make_payment(6, None, None),
    ]
    assert sorted(
        rollups.aggregate_account_flows(
            make_df(spark, schemas.LOG_SCHEMA, log)
        ).collect()
    ) == [
        ("", 1, 0.0, 0, 0.0, 1, 0, 1, 1),
        ("A", 7, 4.3, 4, 4.0, 2, 5, -1, 9),
        ("B", 1, 0.0, 3, 0.3, 1, 3, -1, 5),
        ("a", 0, 0.0, 1, -7.5, 0, 1, None, None),
    ]


@pytest.mark.parametrize("copies", [1, 2, 50], ids=["single", "repeated", "hot"])
def test_sender_velocity_handles_window_boundaries_and_nulls(spark, copies):
    payments = [
        ("C", "A", -1, 1.25),
        ("C", "A", 22, math.nan),
        ("C", None, 22, 2.0),
        ("C", "", 23, None),
        ("C", "A", 46, -4.0),
        ("C", "A", 47, math.inf),
        ("C", None, 71, 8.0),
        ("C", "B", None, 16.0),
        (None, "A", 22, 32.0),
        ("", None, 22, None),
    ]
    log = [
        make_payment(0, *ids, step=step, amount=amount)
        for *ids, step, amount in payments
    ] * copies
    assert sorted(
        history.compute_sender_velocity(
            make_df(spark, schemas.LOG_SCHEMA, log)
        ).collect()
    ) == [
        ("", 22, copies, 0.0, 0, None),
        ("C", -1, copies, 1.25 * copies, 1, None),
        ("C", 22, 3 * copies, 3.25 * copies, 1, 23),
        ("C", 23, 3 * copies, 2.0 * copies, 2, 1),
        ("C", 46, 2 * copies, -4.0 * copies, 2, 23),
        ("C", 47, 2 * copies, -4.0 * copies, 1, 1),
        ("C", 71, copies, 8.0 * copies, 0, 24),
    ]
