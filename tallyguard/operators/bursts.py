"""Sessionize each sender's requests for burst detection.

A session is a row ``sender_id, first_at, last_at, request_count, max_amount`` summarising requests
with no gap longer than :data:`MAX_SESSION_GAP`. Merging sessions built from disjoint sets of
requests is associative and commutative. A burst is a session with enough requests.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyguard.operators.requests import is_valid

MAX_SESSION_GAP = timedelta(minutes=10)
MIN_BURST_REQUESTS = 5


def sessionize_requests(requests: DataFrame) -> DataFrame:
    """Group valid parsed requests into sessions per sender."""
    single_request_sessions = requests.filter(is_valid()).select(
        "sender_id",
        F.col("received_at").alias("first_at"),
        F.col("received_at").alias("last_at"),
        F.lit(1).alias("request_count"),
        F.col("amount").alias("max_amount"),
    )
    return merge_sessions(single_request_sessions)


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each sender's sessions that overlap or are at most :data:`MAX_SESSION_GAP` apart.

    Sessions that start in the same time bucket of that length always merge. They are pre-aggregated,
    so the window function sees at most one row per bucket, regardless of a sender's request volume.
    """
    time_bucket = F.window("first_at", f"{MAX_SESSION_GAP.seconds} seconds")
    window = Window.partitionBy("sender_id").orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_sessions = (
        _aggregate_sessions(sessions.groupBy("sender_id", time_bucket))
        .withColumn(
            "starts_run", F.col("first_at") > previous_end + F.lit(MAX_SESSION_GAP)
        )
        .withColumn("run_no", F.count_if("starts_run").over(window))
    )
    return _aggregate_sessions(numbered_sessions.groupBy("sender_id", "run_no")).drop(
        "run_no"
    )


def _aggregate_sessions(grouped_sessions: GroupedData) -> DataFrame:
    return grouped_sessions.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("request_count").alias("request_count"),
        F.max("max_amount").alias("max_amount"),
    )
