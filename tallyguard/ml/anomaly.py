"""Unsupervised anomaly scoring for payments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.operators.lookup import lookup_join
from tallyguard.operators.ordering import slice_by_value
from tallyguard.operators.quantiles import get_values_at_ranks
from tallyguard.sources.scratch import materialize, scratch_space

# Minimum standard deviation of a log-scaled predictor. Keeps scores finite at zero variance.
_MIN_STDDEV = 0.1


def _log_scale(name: str) -> Column:
    return F.signum(name) * F.log1p(F.abs(name))


def _compute_stats_by_type(features: DataFrame) -> DataFrame:
    """Compute each type's ``rarity`` and the mean and stddev of its log-scaled predictors."""
    aggregates = []
    for name in schemas.NUMERIC_PREDICTORS:
        stddev = F.greatest(F.stddev_pop(_log_scale(name)), F.lit(_MIN_STDDEV))
        aggregates += [
            F.avg(_log_scale(name)).alias(f"{name}_mean"),
            stddev.alias(f"{name}_spread"),
        ]
    type_stats = features.groupBy("tx_type").agg(
        F.count("*").alias("payments"), *aggregates
    )
    total_payments = F.sum("payments").over(Window.partitionBy())
    return type_stats.withColumn("rarity", F.log(total_payments / F.col("payments")))


def anomaly_scores(features: DataFrame) -> DataFrame:
    """Compute an ``anomaly_score`` per ``transaction_id``, higher for more unusual payments.

    The score is based on the negative log-likelihood under a simple model: the rarity of the
    payment's type, plus half the sum of squared per-type z-scores of its four numeric predictors.
    """
    z_scores = (
        (_log_scale(name) - F.col(f"{name}_mean")) / F.col(f"{name}_spread")
        for name in schemas.NUMERIC_PREDICTORS
    )
    score = sum((z_score**2 / 2 for z_score in z_scores), F.col("rarity"))
    with scratch_space(features.sparkSession, "anomaly") as scratch:
        predictors = scratch.keep(
            features.select("transaction_id", *schemas.PREDICTORS)
        )
        type_stats = scratch.keep(_compute_stats_by_type(predictors))
        joined_df = lookup_join(
            predictors, type_stats, "tx_type", salt_by="transaction_id"
        )
        scores = joined_df.select("transaction_id", score.alias("anomaly_score"))
        return materialize(scores, "anomaly-scores")


def flag_top_anomalies(scores: DataFrame, percent: int = 1) -> DataFrame:
    """Set ``is_anomaly`` for exactly the top ``percent``, rounded up, breaking ties by lowest id.

    The cutoff score and cutoff id are looked up by rank to avoid a global sort.
    """
    score = F.col("anomaly_score")
    transaction_id = F.col("transaction_id")

    def get_top_count(size: Column) -> Column:
        return F.ceil(size * percent / 100)

    sliced_df = slice_by_value(scores, "anomaly_score")
    cutoff_df = get_values_at_ranks(
        sliced_df, "anomaly_score", lambda size: [size - get_top_count(size) + 1]
    )
    cutoff_score, top_count = cutoff_df.agg(
        F.max(score), F.max(get_top_count(F.col("group_size")))
    ).first()
    if cutoff_score is None:
        return scores.withColumn("is_anomaly", F.lit(False))
    remaining_count = top_count - scores.filter(score > cutoff_score).count()
    tied_df = slice_by_value(scores.filter(score == cutoff_score), "transaction_id")
    cutoff_row = get_values_at_ranks(
        tied_df, "transaction_id", lambda _: [F.lit(remaining_count)]
    ).first()
    is_selected_tie = (score == cutoff_score) & (
        transaction_id <= cutoff_row["transaction_id"]
    )
    return scores.withColumn("is_anomaly", (score > cutoff_score) | is_selected_tie)
