"""Score requests with the fraud classifier."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.functions.labels import risk_percent
from tallyguard.functions.money import amount_vs_avg
from tallyguard.ml.classifier import predict
from tallyguard.ml.leaf_tables import thresholds
from tallyguard.operators.features import STRING_FILL_VALUE
from tallyguard.operators.lookup import lookup_join
from tallyguard.operators.requests import enrich_requests, is_valid

RESPONSE_SCHEMA = schemas.struct(
    request_id=schemas.LONG,
    sender_id=schemas.STRING,
    tx_type=schemas.STRING,
    amount=schemas.DOUBLE,
    known_sender=schemas.BOOL,
    sender_tx_count=schemas.LONG,
    sender_avg_amount=schemas.DOUBLE,
    amount_vs_avg=schemas.DOUBLE,
    risk_score=schemas.DOUBLE,
    is_fraud=schemas.INT,
    error=schemas.STRING,
)

# Multipliers applied to a sender's average amount when searching for a risk limit.
AMOUNT_MULTIPLIERS = (1, 2, 5, 10, 20, 50, 100)

_PROFILE_COLUMNS = ("sender_tx_count", "sender_avg_amount")

# Error messages returned to the caller, keyed by the field that failed validation.
_ERROR_MESSAGES = {
    "body": "the body is not one JSON object",
    "sender_id": "sender_id is missing",
    "receiver_id": "receiver_id is missing",
    "amount": "amount is not a finite number",
    "type": "type is not a string",
}


def score_requests(
    requests: DataFrame, profiles: DataFrame, model: PipelineModel
) -> DataFrame:
    """Return one response per parsed request: its features and risk score, or only an ``error``.

    Invalid requests are scored with placeholder values, so all requests are handled in one pass.
    """
    enriched = enrich_requests(requests.drop("failed_body"), profiles)
    scored = predict(model, enriched.fillna(0).fillna(STRING_FILL_VALUE, "tx_type"))
    error_map = F.create_map(
        *(F.lit(text) for pair in _ERROR_MESSAGES.items() for text in pair)
    )
    result_cols = (
        F.when(is_valid(), F.col(name)).alias(name)
        for name in RESPONSE_SCHEMA.names[1:-1]
    )
    return scored.select(
        "request_id", *result_cols, error_map[F.col("failed_field")].alias("error")
    )


def response_verdicts(responses: DataFrame) -> DataFrame:
    """Format responses with a risk percentage and a ``safe``, ``danger`` or ``error`` verdict."""
    is_error = F.col("error").isNotNull()
    verdict = (
        F.when(is_error, "error")
        .when(F.col("is_fraud") == 1, "danger")
        .otherwise("safe")
    )
    return responses.select(
        "request_id",
        is_error.alias("is_error"),
        "sender_id",
        "tx_type",
        "amount",
        "risk_score",
        risk_percent("risk_score").alias("risk_percent"),
        verdict.alias("verdict"),
    )


def risk_limits(profiles: DataFrame, model: PipelineModel) -> DataFrame:
    """Find the lowest candidate amount predicted as fraud for each sender and payment type.

    Candidates are :data:`AMOUNT_MULTIPLIERS` times ``max(sender_avg_amount, 1)``. Risk may not be
    monotonic in the amount, so every candidate is scored. The limit is null if none is flagged.

    Senders in the same bins for every tree split are scored once as a group, so the model's
    thresholds bound the number of rows scored.
    """
    senders = _with_threshold_bins(profiles, model)
    bin_profiles = senders.groupBy("cell").agg(
        *(F.min(name).alias(name) for name in _PROFILE_COLUMNS)
    )
    multiplier = F.col("multiple")
    candidates = (
        bin_profiles.repartition(
            profiles.sparkSession.sparkContext.defaultParallelism, "cell"
        )
        .withColumn("tx_type", F.explode(F.lit(list(schemas.PAYMENT_TYPES))))
        .withColumn("multiple", F.explode(F.lit(list(AMOUNT_MULTIPLIERS))))
        .withColumns(_trial_features(multiplier))
    )
    score_aggs = (
        F.max(F.when(multiplier == m, F.col("risk_score"))) for m in AMOUNT_MULTIPLIERS
    )
    result_cols = ["risk_scores", "limit_multiple"]
    limits = (
        predict(model, candidates)
        .groupBy("cell", "tx_type")
        .agg(
            F.array(*score_aggs).alias("risk_scores"),
            F.min(F.when(F.col("is_fraud") == 1, multiplier)).alias("limit_multiple"),
        )
        .groupBy("cell")
        .agg(F.collect_list(F.struct("tx_type", *result_cols)).alias("limits"))
    )
    return (
        lookup_join(senders, limits, "cell", salt_by="sender_id", how="inner")
        .select("*", F.inline("limits"))
        .select("sender_id", "tx_type", *_PROFILE_COLUMNS, *result_cols)
        .withColumn("limit_amount", _trial_features(F.col("limit_multiple"))["amount"])
    )


def _trial_features(multiplier: Column | int) -> dict[str, Column]:
    amount = multiplier * F.greatest("sender_avg_amount", F.lit(1.0))
    return {
        "amount": amount,
        "amount_vs_avg": amount_vs_avg(amount, "sender_avg_amount"),
    }


def _with_threshold_bins(profiles: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``cell``, a key built by binning each candidate's features at the model's split thresholds."""
    features = [(name, F.col(name)) for name in _PROFILE_COLUMNS]
    features += [
        feature for m in AMOUNT_MULTIPLIERS for feature in _trial_features(m).items()
    ]
    # Tree splits are upper-inclusive but buckets are lower-inclusive, so negate values and thresholds.
    negated_cols = {
        f"_number_{index}": 0.0 - value for index, (_, value) in enumerate(features)
    }
    splits = {
        name: sorted(
            {
                -math.inf,
                0.0,
                *(0.0 - threshold for threshold in feature_thresholds),
                math.inf,
            }
        )
        for name, feature_thresholds in thresholds(model.stages[-1]).items()
    }
    bucket_cols = [f"{name}_bucket" for name in negated_cols]
    bucketed = Bucketizer(
        splitsArray=[splits[name] for name, _ in features],
        inputCols=list(negated_cols),
        outputCols=bucket_cols,
        handleInvalid="keep",
    ).transform(profiles.withColumns(negated_cols))
    bin_key = F.concat_ws(" ", *(F.col(name).cast("int") for name in bucket_cols))
    return bucketed.select("sender_id", *_PROFILE_COLUMNS, bin_key.alias("cell"))
