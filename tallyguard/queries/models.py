"""Queries for training data preparation, fraud classifier training and scoring."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.ml import classifier, encoding, explain, splits, validation
from tallyguard.operators import evaluation, features, requests
from tallyguard.plans import scoring, training
from tallyguard.plans.refresh import Outputs
from tallyguard.queries import inputs
from tallyguard.queries import sql_parts as sql
from tallyguard.sources.models import save_model
from tallyguard.sources.scratch import materialize, make_unique_path, scratch_space
from tallyguard.sources.tables import write_features, write_table
from tallyguard.sources.warehouse import read_warehouse


def _load_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_log_features(inputs.payment_log(spark, data_dir))


def _select_with_row_id(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(F.col("transaction_id").alias("row_id"), *columns)


def _train_log_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    with scratch_space(spark, "labelled-features") as scratch:
        return training.train_and_evaluate(
            _load_log_features(spark, data_dir), scratch=scratch
        ).model


def _save_warehouse_model(spark: SparkSession, data_dir: str) -> str:
    warehouse_tables = read_warehouse(spark, data_dir)
    model_path = make_unique_path(spark, "model")
    training.train_final_model(
        features.build_features(warehouse_tables.facts, warehouse_tables.accounts),
        model_path,
    )
    return model_path


def _store_replies(
    spark: SparkSession, data_dir: str, responses_path: str
) -> DataFrame:
    outputs = prepare_scoring(spark, data_dir)
    source_path = inputs.get_table_path(data_dir, "score_requests")
    return scoring.score_request_table(
        spark, source_path, outputs.profiles, outputs.model, responses_path
    )


def prepare_scoring(spark: SparkSession, data_dir: str) -> Outputs:
    """Build and save the scoring artifacts from the log: sender profiles and a trained model."""
    outputs = Outputs.under(make_unique_path(spark, "scoring"))
    write_table(
        features.build_profiles_from_log(inputs.payment_log(spark, data_dir)),
        outputs.profiles,
    )
    save_model(_train_log_model(spark, data_dir), outputs.model)
    return outputs


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign payments to an 80/20 train/test split with exact stratification by class."""
    labelled_df = splits.filter_valid_labels(
        features.rename_log_id_columns(inputs.payment_log(spark, data_dir))
    )
    return _select_with_row_id(splits.stratified_split(labelled_df), "isfraud", "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test row counts and the balancing weight for each class."""
    return splits.class_weights(
        splits.filter_valid_labels(inputs.payment_log(spark, data_dir))
    )


CLASS_WEIGHTS_SQL = """
WITH classes AS (
    SELECT label, count(row_id) AS class_rows, greatest(sum(count(row_id)) OVER (), 1) AS n
    FROM (VALUES (0), (1)) labels(label) LEFT JOIN payment_log ON coalesce(isfraud, 0) = label
    GROUP BY label
), shares AS (
    SELECT *, 4 * n // 5 AS wanted, wanted * class_rows // n AS whole,
        wanted * class_rows % n AS remainder
    FROM classes
), quotas AS (
    SELECT *, whole + (
        row_number() OVER (ORDER BY remainder DESC, label) <= wanted - sum(whole) OVER ()
    )::INTEGER AS quota
    FROM shares
)
SELECT label AS isfraud, class_rows, quota::BIGINT AS train_rows,
    class_rows - train_rows AS test_rows,
    CASE label WHEN 0 THEN 1 ELSE (wanted - quota) / nullif(quota, 0) END AS weight
FROM quotas
"""


def model_input_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode log payments as feature vectors, fitting the type encoder on the stored facts."""
    types_df = features.fill_missing(
        inputs.stored_facts(spark, data_dir).select("tx_type")
    )
    matrix = encoding.input_matrix(
        encoding.fit_encoder(types_df), _load_log_features(spark, data_dir)
    )
    return _select_with_row_id(matrix, "type_slot", "inputs")


MODEL_INPUT_MATRIX_SQL = f"""
WITH {sql.LOG_FEATURES_CTE}, learned AS (
    SELECT coalesce(list_sort(list(DISTINCT coalesce(tx_type, '0'))), []) AS categories
    FROM stored_facts
)
SELECT row_id, (list_position(categories, tx_type) - 1)::INTEGER AS type_slot,
    [(category = tx_type)::DOUBLE FOR category IN categories]
        || [amount, sender_tx_count, sender_avg_amount, amount_vs_avg] AS inputs
FROM log_features, learned
"""


def train_fraud_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log's features, train and save the classifier on them, and score every row."""
    outputs = Outputs.under(output_dir or make_unique_path(spark, "training"))
    write_features(_load_log_features(spark, data_dir), outputs.features)
    run = training.train_model(
        spark, outputs.features, outputs.model, outputs.model_report
    )
    return _select_with_row_id(run.scored, "isfraud", "split", "risk_score", "is_fraud")


def evaluate_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on the log and report per-class metrics on the test set."""
    with scratch_space(spark, "labelled-features") as scratch:
        run = training.train_and_evaluate(
            _load_log_features(spark, data_dir), scratch=scratch
        )
        return materialize(
            evaluation.per_class_report(run.held_out()), "class-outcomes"
        )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on the log and return its feature importances."""
    return classifier.feature_importance(spark, _train_log_model(spark, data_dir))


def tune_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and learning rate by cross-validation and save the best model."""
    return training.tune_model(
        _load_log_features(spark, data_dir), make_unique_path(spark, "tuned-model")
    )


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the log's earlier hours and score its later ones."""
    scored_df = validation.out_of_time_backtest(inputs.payment_log(spark, data_dir))
    return scored_df.withColumnRenamed("transaction_id", "row_id")


def score_new_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full warehouse and score the log with the saved model."""
    model_path = _save_warehouse_model(spark, data_dir)
    log_path = inputs.get_table_path(data_dir, "payment_log")
    return scoring.score_log(
        spark, log_path, model_path, make_unique_path(spark, "scores")
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a champion on the warehouse and promote a log-trained challenger if it is better."""
    log_path = inputs.get_table_path(data_dir, "payment_log")
    return training.retrain_and_promote(
        spark, log_path, _save_warehouse_model(spark, data_dir)
    )


def score_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a risk score or an error for every request and return the stored responses."""
    responses = _store_replies(spark, data_dir, make_unique_path(spark, "replies"))
    return responses.drop("known_sender", *requests.REQUEST_FIELDS)


def request_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk percentage and verdict displayed for each stored response."""
    responses_path = make_unique_path(spark, "replies")
    _store_replies(spark, data_dir, responses_path)
    return scoring.publish_verdicts(
        spark, responses_path, make_unique_path(spark, "verdicts")
    )


def sender_risk_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's amount limit per payment type, relative to their mean amount."""
    outputs = prepare_scoring(spark, data_dir)
    return scoring.store_risk_limits(
        spark, outputs.profiles, outputs.model, make_unique_path(spark, "limits")
    )


def explain_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature contributions to the risk score of each request flagged as fraud."""
    log_df = inputs.payment_log(spark, data_dir)
    with scratch_space(spark, "explaining") as scratch:
        run = training.train_and_evaluate(
            features.build_log_features(log_df), scratch=scratch
        )
        requests_df = inputs.score_requests(spark, data_dir)
        features_df = requests.build_request_features(
            requests_df, features.build_profiles_from_log(log_df), scratch
        )
        flagged_df = classifier.predict(run.model, features_df).filter(
            F.col("is_fraud") == 1
        )
        baseline = explain.typical_safe_payment(run.rows)
        return explain.explain_scores(
            materialize(flagged_df, "flagged-requests"), run.model, baseline
        )
