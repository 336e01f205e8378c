"""Test model training, scoring and explanations using held-out data and brute-force checks."""

import math
from collections import Counter, defaultdict
from itertools import product
from operator import add
from statistics import mean

import pytest

from tallyguard import schemas
from tallyguard.errors import MissingInputError
from tallyguard.functions.money import amount_vs_avg
from tallyguard.ml.scoring import AMOUNT_MULTIPLIERS, risk_limits, score_requests
from tallyguard.ml.splits import filter_valid_labels
from tallyguard.operators.features import build_log_features, build_profiles_from_log
from tallyguard.operators.requests import parse_requests
from tallyguard.plans import scoring, training
from tallyguard.plans.refresh import Outputs
from tallyguard.queries import inputs, models
from tallyguard.queries.requests import REQUEST_FEATURES_SQL
from tallyguard.sources import files
from tallyguard.sources.scratch import get_checkpoint_dir
from tallyguard.sources.tables import write_features, write_table
from tallyguard.streaming.requests import score_stream
from tests.comparison import compute_roc_auc
from tests.sample_data import make_df, make_payment, make_request, make_example_log

PREDICTORS_SCHEMA = schemas.struct(
    **{c: schemas.FEATURES_SCHEMA[c].dataType for c in schemas.PREDICTORS}
)


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return Outputs.under(str(tmp_path_factory.mktemp("training")))


@pytest.fixture(scope="module")
def run(spark, large_dir, out):
    """Run the training job with its full default settings."""
    write_features(
        build_log_features(inputs.payment_log(spark, large_dir)), out.features
    )
    return training.train_model(spark, out.features, out.model, out.model_report)


def test_held_out_metrics_meet_thresholds_and_match_report(spark, run, out):
    held_out = run.held_out().collect()
    assert len(held_out) == math.ceil(run.scored.count() / 5)
    assert all(row.is_fraud == (0.5 < row.risk_score <= 1) for row in held_out)
    assert compute_roc_auc((row.isfraud, row.risk_score) for row in held_out) > 0.95
    confusion_matrix = Counter((row.isfraud, row.is_fraud) for row in held_out)
    report = {
        row.class_name: row for row in spark.read.json(out.model_report).collect()
    }
    for label, min_recall in enumerate((0.97, 0.8)):
        row = report[schemas.CLASS_NAMES[label]]
        assert (row.predicted_safe, row.predicted_fraud) == (
            confusion_matrix[label, 0],
            confusion_matrix[label, 1],
        )
        assert (
            row.class_recall
            == confusion_matrix[label, label] / row.support
            > min_recall
        )


def test_default_ensemble_hyperparameters(run):
    ensemble = run.model.stages[-1]
    assert (
        len(ensemble.treeWeights),
        ensemble.getMaxDepth(),
        ensemble.getStepSize(),
    ) == (100, 6, 0.3)


def test_scores_edge_cases_and_returns_errors_for_invalid_requests(spark, run):
    rows = [
        make_request(0, type="TRANSFER", amount=900_000),
        make_request(1, type="transfer", amount="9e5", receiver_id="other"),
        make_request(2, type="WIRE", amount=-1, sender_id="new"),
        make_request(3, amount=1.7e308),
        make_request(4, amount="abc"),
    ]
    parsed_df = parse_requests(make_df(spark, schemas.REQUESTS_SCHEMA, rows * 2))
    profiles_df = build_profiles_from_log(
        make_df(spark, schemas.LOG_SCHEMA, make_example_log())
    )
    *valid_rows, invalid_row = (
        score_requests(parsed_df, profiles_df, run.model)
        .orderBy("request_id")
        .collect()
    )
    assert [row.error for row in valid_rows] == [None] * 4
    assert all(0 <= row.risk_score <= 1 for row in valid_rows)
    assert valid_rows[0].risk_score == valid_rows[1].risk_score
    assert invalid_row == (4, *[None] * 9, "amount is not a finite number")


def test_training_and_scoring_raise_on_missing_inputs(
    spark, run, out, medium_dir, tmp_path
):
    missing_path = str(tmp_path / "none")
    requests_path = inputs.get_table_path(medium_dir, "score_requests")
    with pytest.raises(MissingInputError, match="feature table"):
        training.train_model(spark, missing_path, missing_path, missing_path)
    with pytest.raises(MissingInputError, match="fraud model"):
        scoring.score_request_table(
            spark, requests_path, missing_path, missing_path, missing_path
        )
    with pytest.raises(MissingInputError, match="profile"):
        scoring.score_request_table(
            spark, requests_path, missing_path, out.model, missing_path
        )


def make_near_threshold_features(spark):
    """Build features with fraudulent amounts just below 10,000 and legitimate amounts just above."""
    rows = [(n, "C", 9900.0 + n, "TRANSFER", 1, 0.0, 0.0, 1) for n in range(97)]
    rows += [
        (100 + n, "C", 10_050.0 + n / 10, "TRANSFER", 1, 0.0, 0.0, 0)
        for n in range(4000)
    ]
    return make_df(spark, schemas.FEATURES_SCHEMA, rows)


def test_tuning_evaluates_param_grid_and_cleans_up_feature_checkpoints(
    spark, medium_dir
):
    existing_checkpoints = set(
        files.list_visible_names(spark, get_checkpoint_dir(spark))
    )
    trials = sorted(models.tune_fraud_model(spark, medium_dir).collect())
    assert [row[:2] for row in trials] == [(3, 10), (3, 30), (6, 10), (6, 30)]
    (best,) = (row for row in trials if row.is_best)
    assert best.mean_roc_area == max(row.mean_roc_area for row in trials) >= 0.85
    new_checkpoints = (
        set(files.list_visible_names(spark, get_checkpoint_dir(spark)))
        - existing_checkpoints
    )
    summaries = {"ranking-metrics", "tuned-model", "tuning-trials"}
    assert {name.rpartition("-")[0] for name in new_checkpoints} == summaries


def test_risk_limits_match_scores_of_equivalent_requests(spark, run):
    log = [
        make_payment(1, "C1", "M", amount=9000.0),
        make_payment(2, "C2", "M", amount=None),
    ]
    profiles_df = build_profiles_from_log(make_df(spark, schemas.LOG_SCHEMA, log))
    base_amounts = {"C1": 9000, "C2": 1}
    scenarios = product(base_amounts, schemas.PAYMENT_TYPES, AMOUNT_MULTIPLIERS)
    requests = [
        make_request(
            n, sender_id=sender, type=tx_type, amount=base_amounts[sender] * multiplier
        )
        for n, (sender, tx_type, multiplier) in enumerate(scenarios)
    ]
    parsed_df = parse_requests(make_df(spark, schemas.REQUESTS_SCHEMA, requests))
    responses_by_key = defaultdict(list)
    for response in sorted(score_requests(parsed_df, profiles_df, run.model).collect()):
        responses_by_key[response.sender_id, response.tx_type].append(response)
    limits = risk_limits(profiles_df, run.model).collect()
    assert len(limits) == 10 and any(row.limit_multiple for row in limits)
    for row in limits:
        responses = responses_by_key[row.sender_id, row.tx_type]
        assert row.risk_scores == [response.risk_score for response in responses]
        assert row.limit_amount == next(
            (response.amount for response in responses if response.is_fraud), None
        )
