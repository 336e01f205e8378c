"""Parse, validate and enrich raw JSON scoring requests to produce model inputs.

Rows that share a ``request_id`` are redeliveries of the same request. Parsing and validation
deduplicate on that id and support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.functions.json_body import (
    form_object,
    json_string,
    json_text,
    read_envelope,
    read_form,
    request_object,
)
from tallyguard.functions.labels import normalize_type
from tallyguard.functions.money import amount_vs_avg
from tallyguard.functions.numbers import is_whole_cents, parse_amount, sum_or_zero
from tallyguard.operators.lookup import lookup_join
from tallyguard.sources.scratch import ScratchSpace, make_unique_path

REQUEST_FIELDS = ("sender_id", "receiver_id", "amount", "tx_type")


def is_valid() -> Column:
    """Return a predicate that is true for parsed requests that can be scored."""
    return F.col("failed_field").isNull()


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id`` without shuffling all duplicates of a request to one task.

    Spark pre-aggregates duplicates within each partition in batch queries, but not in streaming
    ones. Streams get an extra stateful deduplication, with at most one state entry per input row.
    """
    if requests.isStreaming:
        with_partition_id = requests.withColumn("origin", F.spark_partition_id())
        requests = with_partition_id.dropDuplicates(["request_id", "origin"]).drop(
            "origin"
        )
    return requests.dropDuplicates(["request_id"])


def extract_body_fields(requests: DataFrame) -> DataFrame:
    """Extract the body fields of every input row. Missing or invalid fields become null."""
    body = F.col("body")
    form = F.col("form")
    request = F.col("request")
    envelope_request = request_object(F.col("envelope"), body)
    return (
        requests.withColumn("form", read_form(body))
        .withColumn("envelope", F.when(form.isNull(), read_envelope(body)))
        .withColumn(
            "request",
            F.when(form.isNull(), envelope_request).otherwise(form_object(form)),
        )
        .select(
            *schemas.REQUESTS_SCHEMA.names,
            request.isNotNull().alias("is_object"),
            json_text(request["sender_id"]).alias("sender_id"),
            json_text(request["receiver_id"]).alias("receiver_id"),
            json_text(request["amount"]).alias("amount_text"),
            normalize_type(json_string(request["type"])).alias("tx_type"),
        )
        .withColumn("amount", parse_amount("amount_text"))
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Extract the four required fields of each request.

    For an invalid request, all four are null, ``failed_field`` names the first invalid field and
    ``failed_body`` holds the raw body. Unknown types, empty ids and negative amounts are accepted.
    """
    failed_field = (
        F.when(~F.col("is_object"), "body")
        .when(F.isnull("sender_id"), "sender_id")
        .when(F.isnull("receiver_id"), "receiver_id")
        .when(F.isnull("amount"), "amount")
        .when(F.isnull("tx_type"), "type")
    )
    validated = extract_body_fields(requests).withColumn("failed_field", failed_field)
    parsed_requests = validated.select(
        "request_id",
        "received_at",
        *(F.when(is_valid(), F.col(name)).alias(name) for name in REQUEST_FIELDS),
        "failed_field",
        F.when(~is_valid(), F.col("body")).alias("failed_body"),
    )
    return _deduplicate_requests(parsed_requests)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Flag each request's violations of the entry form rules, without dropping invalid requests.

    Both ids must be non-empty, the type must be a supported payment type, and the amount must be
    a non-negative multiple of 0.01.
    """
    rules = {
        "bad_sender": F.col("sender_id") != "",
        "bad_receiver": F.col("receiver_id") != "",
        "bad_type": F.col("tx_type").isin(*schemas.PAYMENT_TYPES),
        "bad_amount": (F.col("amount") >= 0) & is_whole_cents("amount_text"),
    }
    flags = (
        (~condition.eqNullSafe(True)).alias(name) for name, condition in rules.items()
    )
    return _deduplicate_requests(
        extract_body_fields(requests).select("request_id", *flags)
    )


def enrich_requests(parsed_requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``known_sender`` and the three sender features to a batch of parsed requests.

    A request never counts towards a stored profile. Unknown senders default to a history of just
    the current payment. All four columns are null for invalid requests.
    """
    sender_stats = profiles.select("sender_id", "sender_tx_count", "sender_avg_amount")
    enriched = lookup_join(
        parsed_requests, sender_stats, "sender_id", salt_by="request_id"
    ).withColumns(
        {
            "known_sender": F.when(is_valid(), F.col("sender_tx_count").isNotNull()),
            "sender_tx_count": F.when(
                is_valid(), F.coalesce("sender_tx_count", F.lit(1))
            ),
            "sender_avg_amount": F.coalesce("sender_avg_amount", "amount"),
        }
    )
    ratio = amount_vs_avg("amount", "sender_avg_amount")
    return enriched.withColumn("amount_vs_avg", F.when(is_valid(), ratio))


def build_request_features(
    requests: DataFrame, profiles: DataFrame, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Parse a batch of raw requests and enrich the valid ones with sender features.

    The result reads a materialized copy, which shares the lifetime of ``scratch`` if provided.
    """
    # Join planning inspects the sender ids, so materialize first to avoid re-parsing every body.
    scratch = scratch or ScratchSpace(
        make_unique_path(requests.sparkSession, "valid-requests")
    )
    return enrich_requests(
        scratch.keep(parse_requests(requests).filter(is_valid())), profiles
    )


def find_amount_alerts(
    parsed_requests: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Return requests from known senders where ``amount_vs_avg`` exceeds ``threshold``."""
    enriched = enrich_requests(parsed_requests, profiles)
    return enriched.filter(F.col("known_sender") & (F.col("amount_vs_avg") > threshold))


def build_cold_start_report(
    parsed_requests: DataFrame, known_senders: DataFrame
) -> DataFrame:
    """Count the requests per day that are invalid, match a profile or use default features.

    ``known_senders`` must contain exactly one row per ``sender_id`` that has a profile.
    """
    daily_counts = parsed_requests.groupBy(
        F.to_date("received_at").alias("request_date"), "sender_id"
    ).count()
    sender_flags = known_senders.select("sender_id", F.lit(True).alias("known"))
    joined = daily_counts.join(sender_flags, "sender_id", "left")
    is_invalid = F.isnull("sender_id")
    is_known = F.isnotnull("known")
    is_unknown = ~is_invalid & ~is_known
    return joined.groupBy("request_date").agg(
        F.sum("count").alias("request_count"),
        sum_or_zero(F.when(is_invalid, F.col("count"))).alias("invalid_count"),
        sum_or_zero(F.when(is_known, F.col("count"))).alias("known_count"),
        sum_or_zero(F.when(is_unknown, F.col("count"))).alias("unknown_count"),
        F.count_if(is_unknown).alias("unknown_senders"),
    )
