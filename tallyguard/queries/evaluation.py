"""Queries that evaluate the stored risk scores against the stored labels."""

from pyspark.sql import DataFrame, SparkSession

from tallyguard.operators import evaluation
from tallyguard.plans import training
from tallyguard.queries import inputs
from tallyguard.queries import sql_parts as sql
from tallyguard.sources.scratch import make_unique_path


def _load_scored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = inputs.past_scores(spark, data_dir)
    return evaluation.scored_facts(scores, inputs.stored_facts(spark, data_dir))


def risk_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored score to the prediction, percentage and verdict shown to analysts."""
    return evaluation.risk_verdicts(inputs.past_scores(spark, data_dir))


RISK_VERDICTS_SQL = """
WITH scores AS (
    SELECT DISTINCT transaction_id,
        CASE WHEN risk_score BETWEEN 0 AND 1 THEN risk_score END AS score
    FROM past_scores
)
SELECT transaction_id, (score > 0.5)::INTEGER AS is_fraud,
    (round(score::VARCHAR::DECIMAL(30, 24), 4) * 100)::DECIMAL(5, 2)::DOUBLE AS risk_percent,
    CASE is_fraud WHEN 1 THEN 'danger' WHEN 0 THEN 'safe' ELSE 'error' END AS verdict
FROM scores
"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2x2 confusion matrix of stored predictions against true labels."""
    return evaluation.confusion_matrix(_load_scored_facts(spark, data_dir))


CONFUSION_COUNTS_SQL = f"""
WITH {sql.SCORED_FACTS_CTE}
SELECT actual, predicted, count(transaction_id) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
LEFT JOIN scored_facts ON isfraud = actual AND (risk_score > 0.5)::INTEGER = predicted
GROUP BY actual, predicted
"""


def class_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1, support, accuracy and averages for the stored predictions."""
    return evaluation.build_classification_report(_load_scored_facts(spark, data_dir))


CLASS_METRICS_REPORT_SQL = f"""
WITH classes AS (
    SELECT row_name, sum(n) FILTER (actual = label AND predicted = label) AS hits,
        sum(n) FILTER (actual = label)::BIGINT AS support,
        coalesce(hits / nullif(sum(n) FILTER (predicted = label), 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM (VALUES (0, 'Not Fraud (0)'), (1, 'Fraud (1)')) names(label, row_name),
        ({CONFUSION_COUNTS_SQL})
    GROUP BY row_name
), shares AS (
    SELECT *, greatest(sum(support) OVER (), 1) AS pairs, support / pairs AS share FROM classes
)
SELECT row_name, p AS class_precision, r AS class_recall, f1, support FROM shares
UNION ALL SELECT 'accuracy', NULL, NULL, sum(hits) / max(pairs), sum(support)::BIGINT FROM shares
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM shares
UNION ALL
SELECT 'weighted avg', sum(p * share), sum(r * share), sum(f1 * share), sum(support)::BIGINT
FROM shares
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert counts, precision, recall and detected fraud volume at each score threshold."""
    return evaluation.sweep_thresholds(_load_scored_facts(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH {sql.SCORED_FACTS_CTE}
SELECT pct::INTEGER AS threshold_pct,
    {sql.count("risk_score > pct / 100 AND isfraud = 1")} AS true_alerts,
    {sql.count("risk_score > pct / 100 AND isfraud = 0")} AS false_alerts,
    {sql.count("isfraud = 1")} - true_alerts AS missed_frauds,
    coalesce(true_alerts / nullif(true_alerts + false_alerts, 0), 0) AS alert_precision,
    coalesce(true_alerts / nullif(true_alerts + missed_frauds, 0), 0) AS fraud_recall,
    {sql.total(where="risk_score > pct / 100 AND isfraud = 1")} AS caught_volume
FROM range(101) thresholds(pct) LEFT JOIN scored_facts ON true GROUP BY pct
"""


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC, average precision and log loss of the stored scores."""
    return evaluation.compute_ranking_metrics(_load_scored_facts(spark, data_dir))


RANKING_METRICS_SQL = f"""
WITH {sql.SCORED_FACTS_CTE}, ranked AS (
    SELECT *, avg(isfraud) OVER (ORDER BY risk_score DESC) AS fraud_share,
        sum(1 - isfraud) OVER (ORDER BY risk_score)
            - sum(1 - isfraud) OVER (PARTITION BY risk_score) / 2 AS beaten
    FROM scored_facts
)
SELECT count(*) AS n, {sql.count("isfraud = 1")} AS fraud_count,
    sum(beaten * isfraud) / nullif(fraud_count * (n - fraud_count), 0) AS roc_area,
    avg(fraud_share) FILTER (isfraud = 1) AS average_precision,
    avg(-ln(greatest(CASE isfraud WHEN 1 THEN risk_score ELSE 1 - risk_score END, 1e-15)))
        AS log_loss
FROM ranked
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted risk with the observed fraud rate across ten bins of stored scores."""
    return evaluation.compute_calibration_curve(_load_scored_facts(spark, data_dir))


SCORE_CALIBRATION_SQL = f"""
WITH {sql.SCORED_FACTS_CTE}
SELECT band::INTEGER AS band, count(isfraud) AS n, {sql.count("isfraud = 1")} AS fraud_count,
    avg(risk_score) AS mean_risk, avg(isfraud) AS fraud_share
FROM range(10) bands(band) LEFT JOIN scored_facts ON band = least(floor(risk_score * 10), 9)
GROUP BY band
"""


def model_errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors in the stored predictions by payment type and sender history bucket."""
    facts = inputs.stored_facts(spark, data_dir)
    scored = evaluation.scored_facts(inputs.past_scores(spark, data_dir), facts)
    return evaluation.count_errors_by_segment(scored, facts)


MODEL_ERRORS_BY_SEGMENT_SQL = f"""
WITH {sql.SCORED_FACTS_CTE}
SELECT tx_type, history, count(*) AS n,
    {sql.count("risk_score > 0.5 AND isfraud = 1")} AS true_alerts,
    {sql.count("risk_score > 0.5 AND isfraud = 0")} AS false_alerts,
    {sql.count("risk_score <= 0.5 AND isfraud = 1")} AS missed_frauds,
    {sql.total(where="risk_score <= 0.5 AND isfraud = 1")} AS missed_volume
FROM scored_facts JOIN (
    SELECT sender_account_key, {sql.HISTORY_BUCKET} AS history FROM stored_facts GROUP BY 1
) USING (sender_account_key)
GROUP BY tx_type, history
"""


def calibrate_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an isotonic calibration model on the stored scores, and apply it to them."""
    scored = _load_scored_facts(spark, data_dir)
    return training.calibrate_scores(scored, make_unique_path(spark, "calibration"))


SCORE_TALLY_SQL = f"""
WITH {sql.SCORED_FACTS_CTE}
SELECT risk_score, sum(isfraud) AS frauds, count(*) AS payments FROM scored_facts GROUP BY 1
"""
