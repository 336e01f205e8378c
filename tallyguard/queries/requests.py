"""Scoring request queries that do not require a model."""

from pyspark.sql import DataFrame, SparkSession

from tallyguard import schemas
from tallyguard.operators import features, requests
from tallyguard.plans import scoring
from tallyguard.queries import inputs
from tallyguard.queries import sql_parts as sql
from tallyguard.sources.scratch import make_unique_path


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each request's four parsed fields, or its failed field, and return the stored table."""
    source_path = inputs.get_table_path(data_dir, "score_requests")
    parsed_path = make_unique_path(spark, "requests")
    quarantine_path = make_unique_path(spark, "bad-requests")
    return scoring.ingest_requests(
        spark, source_path, parsed_path, quarantine_path
    ).drop("received_at")


PARSE_REQUESTS_SQL = f"""
WITH {sql.PARSED_REQUESTS_CTE} SELECT * EXCLUDE (received_at) FROM parsed_requests
"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the form validation rules that each request violates."""
    return requests.validate_requests(inputs.score_requests(spark, data_dir))


VALIDATE_REQUESTS_SQL = f"""
WITH {sql.REQUEST_FIELDS_CTE}
SELECT request_id, coalesce(sender_id, '') = '' AS bad_sender,
    coalesce(receiver_id, '') = '' AS bad_receiver,
    (tx_type IN {sql.PAYMENT_TYPES}) IS NOT TRUE AS bad_type,
    (amount >= 0 AND TRY_CAST(amount_text AS DECIMAL(38, 20)) % 0.01 = 0) IS NOT TRUE AS bad_amount
FROM request_fields
"""


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five model features for each valid request, using sender profiles from the log."""
    profiles = features.build_profiles_from_log(inputs.payment_log(spark, data_dir))
    enriched_df = requests.build_request_features(
        inputs.score_requests(spark, data_dir), profiles
    )
    return enriched_df.select(
        "request_id", "sender_id", "known_sender", *schemas.PREDICTORS
    )


REQUEST_FEATURES_SQL = f"""
WITH {sql.PARSED_REQUESTS_CTE}, {sql.LOG_PROFILES_CTE}
SELECT request_id, sender_id, p.sender_tx_count IS NOT NULL AS known_sender, tx_type, amount,
    coalesce(p.sender_tx_count, 1) AS sender_tx_count,
    coalesce(p.sender_avg_amount, amount) AS sender_avg_amount,
    {sql.ratio("amount", "coalesce(p.sender_avg_amount, amount)")} AS amount_vs_avg
FROM parsed_requests LEFT JOIN log_profiles p USING (sender_id) WHERE failed_field IS NULL
"""


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of invalid requests and requests from senders absent from the log."""
    parsed_df = requests.parse_requests(inputs.score_requests(spark, data_dir))
    profiles = features.build_profiles_from_log(inputs.payment_log(spark, data_dir))
    return requests.build_cold_start_report(parsed_df, profiles)


COLD_START_REPORT_SQL = f"""
WITH {sql.PARSED_REQUESTS_CTE}, {sql.LOG_PROFILES_CTE}
SELECT received_at::DATE AS request_date, count(*) AS request_count,
    count(failed_field) AS invalid_count, count(sender_tx_count) AS known_count,
    request_count - invalid_count - known_count AS unknown_count,
    count(DISTINCT sender_id) FILTER (sender_tx_count IS NULL) AS unknown_senders
FROM parsed_requests LEFT JOIN log_profiles USING (sender_id) GROUP BY 1
"""
