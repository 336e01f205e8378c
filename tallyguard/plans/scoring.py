"""Jobs that parse and score request tables, publish verdicts and batch-score payment logs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.errors import JobError
from tallyguard.ml.classifier import predict
from tallyguard.ml.scoring import (
    RESPONSE_SCHEMA,
    response_verdicts,
    risk_limits,
    score_requests,
)
from tallyguard.operators.features import build_log_features
from tallyguard.operators.requests import is_valid, parse_requests
from tallyguard.session import run_concurrently
from tallyguard.sources import files
from tallyguard.sources.models import load_model
from tallyguard.sources.scratch import scratch_space
from tallyguard.sources.stream_table import StreamTable
from tallyguard.sources.tables import (
    write_json_records,
    read_log,
    read_profiles,
    read_json_records,
    read_requests,
    write_table,
)


def ingest_requests(
    spark: SparkSession, requests_path: str, parsed_path: str, quarantine_path: str
) -> DataFrame:
    """Write every request as a typed row, and also quarantine invalid ones with their bodies."""
    with scratch_space(spark, "requests") as scratch:
        parsed = scratch.keep(parse_requests(read_requests(spark, requests_path)))
        invalid = parsed.filter(~is_valid()).select(
            "request_id",
            "received_at",
            "failed_field",
            F.col("failed_body").alias("body"),
        )
        written, _ = run_concurrently(
            spark,
            partial(write_table, parsed.drop("failed_body"), parsed_path),
            partial(write_table, invalid, quarantine_path),
        )
    return written


def score_request_table(
    spark: SparkSession,
    requests_path: str,
    profiles_path: str,
    model_path: str,
    responses_path: str,
) -> DataFrame:
    """Score requests and write the responses as JSON; invalid requests get an error response."""
    model = load_model(spark, model_path)
    profiles = read_profiles(spark, profiles_path)
    parsed = parse_requests(read_requests(spark, requests_path)).drop("failed_body")
    with scratch_space(spark, "scoring") as scratch:
        return write_json_records(
            score_requests(scratch.keep(parsed), profiles, model), responses_path
        )


def publish_verdicts(
    spark: SparkSession, responses_path: str, verdicts_path: str
) -> DataFrame:
    """Write a verdict for each batch or streaming response, without rescoring."""
    if (
        files.resolve_hadoop_path(spark, responses_path)[1]
        == files.resolve_hadoop_path(spark, verdicts_path)[1]
    ):
        raise JobError(
            f"Refusing to replace the replies at {responses_path} with their verdicts"
        )
    stream_table = StreamTable(spark, responses_path, "replies", RESPONSE_SCHEMA)
    if stream_table.batch_count():
        return write_json_records(response_verdicts(stream_table.read()), verdicts_path)
    responses = read_json_records(
        spark, responses_path, RESPONSE_SCHEMA, "table of replies"
    )
    return write_json_records(response_verdicts(responses), verdicts_path)


def store_risk_limits(
    spark: SparkSession, profiles_path: str, model_path: str, limits_path: str
) -> DataFrame:
    """Overwrite the risk limits: how much each sender can pay before the model predicts fraud."""
    model = load_model(spark, model_path)
    profiles = read_profiles(spark, profiles_path)
    return write_table(risk_limits(profiles, model), limits_path)


def score_log(
    spark: SparkSession, log_path: str, model_path: str, scores_path: str
) -> DataFrame:
    """Score every payment in a log using sender features from that log, and write the scores."""
    model = load_model(spark, model_path)
    scored = predict(model, build_log_features(read_log(spark, log_path)))
    row_id = F.col("transaction_id").alias("row_id")
    scores = scored.select(row_id, *schemas.SENDER_FEATURES, "risk_score", "is_fraud")
    return write_table(scores, scores_path)
