"""Evaluate risk scores against ground-truth labels.

``scored`` always has one row per payment, with ``isfraud`` 0 or 1 and a valid ``risk_score``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.functions.labels import (
    history_band,
    is_valid_score,
    is_labelled_fraud,
    predicted_class,
    risk_percent,
)
from tallyguard.functions.money import money_sum
from tallyguard.functions.numbers import ratio_or_zero, sum_or_zero
from tallyguard.functions.records import explode_records, make_struct
from tallyguard.operators.ordering import with_cumulative_counts, slice_by_value
from tallyguard.sources.scratch import materialize, scratch_space

_CLASSES = (0, 1)
_METRICS = ("class_precision", "class_recall", "f1")

# Probabilities are clipped to this minimum so log loss stays finite for confidently wrong predictions.
_MIN_PROBABILITY = 1e-15


def get_valid_scores(scores: DataFrame) -> DataFrame:
    """Drop rows where scoring failed and deduplicate by ``transaction_id``."""
    return scores.filter(is_valid_score("risk_score")).dropDuplicates(
        ["transaction_id"]
    )


def scored_facts(scores: DataFrame, facts: DataFrame) -> DataFrame:
    """Inner join labelled facts to their valid stored scores."""
    labelled = facts.filter(F.col("isfraud").isin(*_CLASSES))
    return labelled.join(get_valid_scores(scores), "transaction_id")


def risk_verdicts(scores: DataFrame) -> DataFrame:
    """Map each stored score to a prediction, a percentage and ``danger``, ``safe`` or ``error``."""
    score = F.when(is_valid_score("risk_score"), F.col("risk_score"))
    is_fraud = predicted_class(score)
    verdict = (
        F.when(is_fraud == 1, "danger").when(is_fraud == 0, "safe").otherwise("error")
    )
    return scores.dropDuplicates(["transaction_id"]).select(
        "transaction_id",
        is_fraud.alias("is_fraud"),
        risk_percent(score).alias("risk_percent"),
        verdict.alias("verdict"),
    )


def _confusion_cell(actual: int, predicted: int) -> Column:
    return F.col(f"is_{actual}_said_{predicted}")


def _confusion_counts(scored: DataFrame) -> DataFrame:
    """Return the four confusion matrix counts as a single row."""
    actual = F.col("isfraud")
    predicted = predicted_class("risk_score")
    cells = (
        F.count_if((actual == a) & (predicted == p)).alias(f"is_{a}_said_{p}")
        for a in _CLASSES
        for p in _CLASSES
    )
    return scored.agg(*cells)


def _class_metrics(label: int) -> dict[str, Column]:
    true_positives = _confusion_cell(label, label)
    support = true_positives + _confusion_cell(label, 1 - label)
    predicted_positives = true_positives + _confusion_cell(1 - label, label)
    return {
        "class_precision": ratio_or_zero(true_positives, predicted_positives),
        "class_recall": ratio_or_zero(true_positives, support),
        "f1": ratio_or_zero(2 * true_positives, predicted_positives + support),
        "support": support,
    }


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Return the count ``n`` for each ``actual`` and ``predicted`` class pair; always four rows."""
    cells = (
        make_struct(actual=a, predicted=p, n=_confusion_cell(a, p))
        for a in _CLASSES
        for p in _CLASSES
    )
    return _confusion_counts(scored).select(explode_records(cells))


def per_class_report(scored: DataFrame) -> DataFrame:
    """Return support, prediction counts, precision, recall and F1 for each class."""
    rows = (
        make_struct(
            class_name=name,
            predicted_safe=_confusion_cell(label, 0),
            predicted_fraud=_confusion_cell(label, 1),
            **_class_metrics(label),
        )
        for label, name in enumerate(schemas.CLASS_NAMES)
    )
    report = _confusion_counts(scored).select(explode_records(rows))
    return report.select(
        "class_name", "support", "predicted_safe", "predicted_fraud", *_METRICS
    )


def build_classification_report(scored: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages.

    Undefined ratios (0/0) are reported as 0.
    """
    safe, fraud = map(_class_metrics, _CLASSES)
    total = safe["support"] + fraud["support"]
    accuracy = ratio_or_zero(_confusion_cell(0, 0) + _confusion_cell(1, 1), total)
    macro = {name: (safe[name] + fraud[name]) / 2 for name in _METRICS}
    weighted = {
        name: ratio_or_zero(
            safe[name] * safe["support"] + fraud[name] * fraud["support"], total
        )
        for name in _METRICS
    }
    rows = {
        schemas.CLASS_NAMES[0]: safe,
        schemas.CLASS_NAMES[1]: fraud,
        "accuracy": {**dict.fromkeys(_METRICS), "f1": accuracy, "support": total},
        "macro avg": {**macro, "support": total},
        "weighted avg": {**weighted, "support": total},
    }
    records = (make_struct(row_name=name, **metrics) for name, metrics in rows.items())
    return _confusion_counts(scored).select(explode_records(records))


def sweep_thresholds(scored: DataFrame) -> DataFrame:
    """Compute alerts, precision, recall and detected fraud volume at thresholds from 0 to 100 percent.

    Each payment is counted once, at the highest threshold it exceeds. A cumulative sum then runs
    over the 101 thresholds in descending order.
    """
    score = F.col("risk_score")
    is_fraud = is_labelled_fraud()
    rounded_pct = F.rint(score * 100)
    max_threshold = (
        F.when(score > rounded_pct / 100, rounded_pct)
        .otherwise(rounded_pct - 1)
        .cast("int")
    )
    threshold_totals = scored.groupBy(max_threshold.alias("threshold_pct")).agg(
        F.count_if(is_fraud).alias("frauds"),
        F.count_if(~is_fraud).alias("others"),
        money_sum(F.when(is_fraud, F.col("amount"))).alias("volume"),
    )
    # Threshold -1 holds scores of 0, which never alert but still count towards missed frauds.
    thresholds = scored.sparkSession.range(-1, 101, numPartitions=1)
    thresholds = thresholds.select(F.col("id").cast("int").alias("threshold_pct"))
    desc_window = Window.orderBy(F.desc("threshold_pct"))
    true_positives = F.sum("frauds").over(desc_window)
    false_positives = F.sum("others").over(desc_window)
    total_frauds = F.sum("frauds").over(Window.partitionBy())
    return (
        thresholds.join(threshold_totals, "threshold_pct", "left")
        .fillna(0)
        .select(
            "threshold_pct",
            true_positives.alias("true_alerts"),
            false_positives.alias("false_alerts"),
            (total_frauds - true_positives).alias("missed_frauds"),
            ratio_or_zero(true_positives, true_positives + false_positives).alias(
                "alert_precision"
            ),
            ratio_or_zero(true_positives, total_frauds).alias("fraud_recall"),
            money_sum("volume", over=desc_window).alias("caught_volume"),
        )
        .filter(F.col("threshold_pct") >= 0)
    )


def count_by_score(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count ``payments`` and ``frauds`` for each distinct score."""
    return scored.groupBy(*group_by, "risk_score").agg(
        F.count("*").alias("payments"), F.count_if(is_labelled_fraud()).alias("frauds")
    )


def compute_ranking_metrics(
    scored: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact ROC AUC, average precision and log loss without binning the scores.

    A metric is null if a class it requires is absent.
    """
    with scratch_space(scored.sparkSession, "score-tally") as scratch:
        score_counts = scratch.keep(count_by_score(scored, group_by))
        return materialize(
            _compute_metrics_from_counts(score_counts, group_by), "ranking-metrics"
        )


def _compute_metrics_from_counts(
    score_counts: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    ranked = with_cumulative_counts(
        slice_by_value(score_counts, "risk_score"),
        ["risk_score"],
        ["payments", "frauds"],
        group_by=group_by,
    )
    score = F.col("risk_score")
    payments = F.col("payments")
    positives = F.col("frauds")
    negatives = payments - positives
    negatives_below = F.col("payments_so_far") - F.col("frauds_so_far") - negatives / 2
    precision = (F.col("frauds_total") - F.col("frauds_so_far") + positives) / (
        F.col("payments_total") - F.col("payments_so_far") + payments
    )
    loss = positives * _negative_log_likelihood(
        score
    ) + negatives * _negative_log_likelihood(1 - score)
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return ranked.groupBy(*group_by).agg(
        sum_or_zero(payments).alias("n"),
        sum_or_zero(positives).alias("fraud_count"),
        F.try_divide(F.sum(positives * negatives_below), total_pairs).alias("roc_area"),
        F.try_divide(F.sum(positives * precision), F.sum(positives)).alias(
            "average_precision"
        ),
        F.try_divide(F.sum(loss), F.sum(payments)).alias("log_loss"),
    )


def _negative_log_likelihood(probability: Column) -> Column:
    return -F.log(F.greatest(probability, F.lit(_MIN_PROBABILITY)))


def compute_calibration_curve(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare mean predicted risk with the observed fraud rate in equal-width bins, including empty ones."""
    bin_index = F.least(F.floor(F.col("risk_score") * num_bins), F.lit(num_bins - 1))
    bin_stats = scored.groupBy(bin_index.alias("id")).agg(
        F.count("*").alias("n"),
        F.count_if(is_labelled_fraud()).alias("fraud_count"),
        F.avg("risk_score").alias("mean_risk"),
        F.avg("isfraud").alias("fraud_share"),
    )
    all_bins = scored.sparkSession.range(0, num_bins, numPartitions=1).join(
        bin_stats, "id", "left"
    )
    curve = all_bins.select(
        F.col("id").cast("int").alias("band"), *bin_stats.columns[1:]
    )
    return curve.fillna(0, ["n", "fraud_count"])


def count_errors_by_segment(scored: DataFrame, facts: DataFrame) -> DataFrame:
    """Count true positives, false positives and false negatives by payment type and history band.

    The history band is based on the sender's row count in ``facts``.
    """
    is_alert = predicted_class("risk_score") == 1
    is_fraud = is_labelled_fraud()
    conditions = {
        "n": F.lit(True),
        "true_alerts": is_alert & is_fraud,
        "false_alerts": is_alert & ~is_fraud,
        "missed_frauds": ~is_alert & is_fraud,
    }
    by_sender = scored.groupBy("sender_account_key", "tx_type").agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
        money_sum(F.when(conditions["missed_frauds"], F.col("amount"))).alias(
            "missed_volume"
        ),
    )
    history_bands = facts.groupBy("sender_account_key").agg(
        history_band(F.count("*")).alias("history")
    )
    return (
        by_sender.join(history_bands, "sender_account_key")
        .groupBy("tx_type", "history")
        .agg(
            *(F.sum(name).alias(name) for name in conditions),
            money_sum("missed_volume").alias("missed_volume"),
        )
    )
