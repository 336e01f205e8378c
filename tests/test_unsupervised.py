"""Test calibration, segmentation and anomaly scoring against reference computations."""

import math

import numpy as np
import pytest

from tallyguard import schemas
from tallyguard.ml import anomaly
from tallyguard.queries.evaluation import SCORE_TALLY_SQL, calibrate_risk_scores
from tallyguard.queries.investigation import (
    SENDER_SEGMENT_FEATURES_SQL,
    sender_segments,
    unlabelled_anomaly_scores,
)
from tests.comparison import compute_roc_auc, run_sql
from tests.sample_data import make_df, make_payment, read_rows, write_data_dir


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_calibration_matches_pool_adjacent_violators(spark, data_dir):
    pools = []
    for score, fraud_count, count in sorted(run_sql(SCORE_TALLY_SQL, data_dir)[1]):
        pool = [[score], fraud_count, count]
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = [left + right for left, right in zip(pools.pop(), pool)]
        pools.append(pool)
    expected = {
        score: fraud_count / count
        for scores, fraud_count, count in pools
        for score in scores
    }
    rows = calibrate_risk_scores(spark, data_dir).collect()
    assert len(rows) == sum(count for _, _, count in pools)
    assert all(
        row.calibrated_risk == pytest.approx(expected[row.risk_score]) for row in rows
    )


def test_senders_are_assigned_to_nearest_centroid(spark, medium_dir):
    _, feature_rows = run_sql(SENDER_SEGMENT_FEATURES_SQL, medium_dir)
    segment_by_sender = dict(
        sender_segments(spark, medium_dir).select("sender_id", "segment").collect()
    )
    segments = np.array([segment_by_sender.pop(row[0]) for row in feature_rows])
    assert not segment_by_sender and set(segments) == set(range(5))
    points = np.array([row[1:] for row in feature_rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    assert ((points - centroids[segments]) ** 2).sum() < 0.5 * (points**2).sum()


@pytest.mark.parametrize("senders", [0, 1, 3])
def test_senders_with_identical_features_share_a_segment(spark, tmp_path, senders):
    log = [make_payment(n, f"C{n}", "M") for n in range(senders)]
    rows = sender_segments(
        spark, write_data_dir(tmp_path, {"payment_log": log})
    ).collect()
    assert [row.segment for row in rows] == [0] * senders


def test_flags_top_one_percent_of_anomaly_scores(spark, data_dir):
    rows = unlabelled_anomaly_scores(spark, data_dir).collect()
    assert len(rows) == len(read_rows(data_dir, "payment_log"))
    assert all(math.isfinite(row.anomaly_score) for row in rows)
    rows.sort(key=lambda row: (-row.anomaly_score, row.row_id))
    flagged_count = math.ceil(len(rows) / 100)
    assert [row.is_anomaly for row in rows] == [
        rank < flagged_count for rank in range(len(rows))
    ]


def test_anomaly_scores_detect_fraud_without_labels(spark, medium_dir, tmp_path):
    log = read_rows(medium_dir, "payment_log")
    unlabelled_dir = write_data_dir(
        tmp_path, {"payment_log": [{**row, "isfraud": None} for row in log]}
    )
    scores = dict(
        unlabelled_anomaly_scores(spark, unlabelled_dir).drop("is_anomaly").collect()
    )
    assert (
        compute_roc_auc((row["isfraud"], scores[row["row_id"]]) for row in log) > 0.85
    )


@pytest.mark.parametrize("size, flagged", [(0, []), (301, [0, 1, 2, 200])])
def test_anomaly_flags_break_ties_by_lowest_id(spark, size, flagged):
    schema = schemas.struct(transaction_id=schemas.LONG, anomaly_score=schemas.DOUBLE)
    scores = make_df(
        spark, schema, [(n, 9.0 if n == 200 else 1.0) for n in range(size)]
    )
    rows = anomaly.flag_top_anomalies(scores).filter("is_anomaly").collect()
    assert sorted(row.transaction_id for row in rows) == flagged
