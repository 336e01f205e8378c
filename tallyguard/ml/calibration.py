"""Calibrating inflated risk scores to observed fraud probabilities."""

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.records import explode_records, make_struct
from tallyguard.operators.evaluation import count_by_score
from tallyguard.sources.scratch import scratch_space


def fit_calibration(scored_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression of the fraud labels on the risk scores.

    Payments are first aggregated by score, so each distinct score becomes one weighted point.
    The model adds ``calibrated_risk`` to any DataFrame with a ``risk_score`` column.
    """
    regression = IsotonicRegression(
        featuresCol="risk_score",
        labelCol="fraud_share",
        weightCol="payments",
        predictionCol="calibrated_risk",
    )
    with scratch_space(scored_df.sparkSession, "calibration") as scratch:
        score_counts, num_scores = scratch.keep_measured(
            count_by_score(scored_df), F.count("*")
        )
        if not num_scores:
            # Fall back to the identity mapping when there is no training data.
            endpoints = (
                make_struct(risk_score=score, frauds=score, payments=1)
                for score in (0.0, 1.0)
            )
            score_counts = scored_df.sparkSession.range(1).select(
                explode_records(endpoints)
            )
        return regression.fit(
            score_counts.withColumn("fraud_share", F.col("frauds") / F.col("payments"))
        )
