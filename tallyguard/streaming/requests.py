"""Streaming jobs on raw scoring requests. Redelivered requests are deduplicated."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyguard import schemas
from tallyguard.functions.money import money_sum
from tallyguard.ml.scoring import RESPONSE_SCHEMA, score_requests
from tallyguard.operators import bursts
from tallyguard.operators.requests import (
    find_amount_alerts,
    enrich_requests,
    is_valid,
    parse_requests,
)
from tallyguard.sources.load_table import get_latest_records
from tallyguard.sources.models import load_model
from tallyguard.sources.scratch import materialize
from tallyguard.sources.stream_table import StreamTable
from tallyguard.sources.tables import read_profiles
from tallyguard.streaming.runner import for_each_batch

# Output table schemas, keyed by table name.
_SCHEMAS = {
    "replies": RESPONSE_SCHEMA,
    "features": schemas.struct(
        request_id=schemas.LONG,
        run_no=schemas.INT,
        sender_tx_count=schemas.LONG,
        sender_avg_amount=schemas.DOUBLE,
        amount_vs_avg=schemas.DOUBLE,
    ),
    "alerts": schemas.struct(
        request_id=schemas.LONG,
        received_at=schemas.TIMESTAMP_NTZ,
        sender_id=schemas.STRING,
        amount=schemas.DOUBLE,
        sender_avg_amount=schemas.DOUBLE,
        amount_vs_avg=schemas.DOUBLE,
    ),
    "windows": schemas.struct(
        window_start=schemas.TIMESTAMP_NTZ,
        request_count=schemas.LONG,
        invalid_count=schemas.LONG,
        requested_volume=schemas.DOUBLE,
    ),
    "bursts": schemas.struct(
        sender_id=schemas.STRING,
        first_at=schemas.TIMESTAMP_NTZ,
        last_at=schemas.TIMESTAMP_NTZ,
        request_count=schemas.LONG,
        max_amount=schemas.DOUBLE,
    ),
}
_MERGE_FUNCTIONS = {
    "windows": partial(get_latest_records, keys=["window_start"]),
    "bursts": bursts.merge_sessions,
}


def _table(spark: SparkSession, output_dir: str, name: str) -> StreamTable:
    return StreamTable(
        spark, output_dir, name, _SCHEMAS[name], _MERGE_FUNCTIONS.get(name)
    )


def _snapshot_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot the profiles to shared storage so they can be rebuilt while a stream runs."""
    return materialize(read_profiles(spark, path), "profile-snapshot")


def _start_request_stream(
    requests_df: DataFrame,
    output_dir: str,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch of new, parsed requests and append to the table."""
    table = _table(requests_df.sparkSession, output_dir, table_name)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        table.append(transform(batch_df), load_id)

    return for_each_batch(
        parse_requests(requests_df).drop("failed_body"),
        output_dir,
        write_batch,
        trigger_interval,
    )


def score_stream(
    requests_df: DataFrame,
    profiles_path: str,
    model_path: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score each request. The model and profiles are loaded once; restart to reload them."""
    spark = requests_df.sparkSession
    model = load_model(spark, model_path)
    profiles_df = _snapshot_profiles(spark, profiles_path)
    return _start_request_stream(
        requests_df,
        output_dir,
        "replies",
        lambda df: score_requests(df, profiles_df, model),
        trigger_interval,
    )


def read_replies(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all responses written by :func:`score_stream`."""
    return _table(spark, output_dir, "replies").read()


def log_request_features(
    requests_df: DataFrame,
    profiles_path: str,
    run_no: int,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Log each request's sender features, tagged with the ``run_no`` of the profiles used."""
    profiles_df = _snapshot_profiles(requests_df.sparkSession, profiles_path)

    def add_features(batch_df: DataFrame) -> DataFrame:
        return enrich_requests(batch_df, profiles_df).withColumn(
            "run_no", F.lit(run_no)
        )

    return _start_request_stream(
        requests_df, output_dir, "features", add_features, trigger_interval
    )


def read_request_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the features written by :func:`log_request_features` across all runs."""
    return _table(spark, output_dir, "features").read()


def alert_on_amounts(
    requests_df: DataFrame,
    profiles_path: str,
    output_dir: str,
    trigger_interval: str | None = None,
    threshold: float = 10.0,
) -> StreamingQuery:
    """Alert when a known sender's ``amount_vs_avg`` exceeds ``threshold``."""
    profiles_df = _snapshot_profiles(requests_df.sparkSession, profiles_path)
    return _start_request_stream(
        requests_df,
        output_dir,
        "alerts",
        lambda df: find_amount_alerts(df, profiles_df, threshold),
        trigger_interval,
    )


def read_amount_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all alerts written by :func:`alert_on_amounts`."""
    return _table(spark, output_dir, "alerts").read()


def track_request_metrics(
    requests_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Aggregate request count, invalid count and amount over 1-hour windows sliding by 15 minutes."""
    metrics_df = (
        parse_requests(requests_df)
        .groupBy(F.window("received_at", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(~is_valid()).alias("invalid_count"),
            money_sum("amount").alias("requested_volume"),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    table = _table(requests_df.sparkSession, output_dir, "windows")
    return for_each_batch(
        metrics_df, output_dir, table.append, trigger_interval, "update"
    )


def read_load(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest metrics for each window written by :func:`track_request_metrics`."""
    return _table(spark, output_dir, "windows").read()


def track_bursts(
    requests_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Sessionize requests by sender to detect bursts, including those still in progress.

    Each micro-batch writes only its own sessions and reads no prior state. Adjacent sessions
    are merged on compaction or read, so a late request can still merge two bursts.
    """
    return _start_request_stream(
        requests_df, output_dir, "bursts", bursts.sessionize_requests, trigger_interval
    )


def read_bursts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the bursts detected so far by :func:`track_bursts`."""
    sessions_df = _table(spark, output_dir, "bursts").read()
    return sessions_df.filter(F.col("request_count") >= bursts.MIN_BURST_REQUESTS)
