"""Warehouse listings for analysts and investigators.

Listings include only facts whose sender and receiver both exist in the account dimension.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.hours import day_index
from tallyguard.functions.labels import fraud_label, is_labelled_fraud
from tallyguard.functions.money import money_sum, round_to_cents
from tallyguard.functions.numbers import finite_or_null
from tallyguard.operators.evaluation import get_valid_scores
from tallyguard.operators.features import (
    STRING_FILL_VALUE,
    aggregate_warehouse_sender_totals,
)
from tallyguard.operators.lookup import fits_broadcast
from tallyguard.operators.ordering import get_top_n_rows
from tallyguard.operators.star import denormalize, with_hour
from tallyguard.sources.scratch import ScratchSpace, materialize, make_unique_path
from tallyguard.sources.warehouse import StarSchema

# Extra candidates to fetch for a top-N query, in case some are orphaned facts.
_CANDIDATE_BUFFER_SIZE = 100

# Lookback sizes, in ids per requested row, to try for the latest facts before a full scan.
_LOOKBACKS = (100, 100_000, 100_000_000)


def _get_top_facts_with_ids(
    facts: DataFrame,
    accounts: DataFrame,
    count: int,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``count`` facts per group, with their account ids and ``list_position``.

    If the account join would need a shuffle, only the top candidates are joined. Falls back to
    joining all facts if too many candidates are orphans.
    """
    if not fits_broadcast(accounts):
        top_facts = get_top_n_rows(
            facts, count + _CANDIDATE_BUFFER_SIZE, order_by, group_by
        )
        candidates = materialize(top_facts, "shortlist")
        orphans = candidates.join(
            denormalize(candidates, accounts), "transaction_id", "left_anti"
        )
        if (
            orphans.groupBy(*group_by)
            .count()
            .filter(F.col("count") > _CANDIDATE_BUFFER_SIZE)
            .isEmpty()
        ):
            facts = candidates
    return get_top_n_rows(denormalize(facts, accounts), count, order_by, group_by)


def _get_latest_facts(
    facts: DataFrame, accounts: DataFrame, count: int, next_id: int
) -> DataFrame:
    """Return the latest ``count`` facts. Facts are clustered by id, so range scans skip most data."""
    latest_first = [F.desc("transaction_id")]
    for lookback in _LOOKBACKS:
        recent_facts = facts.filter(
            F.col("transaction_id") >= max(next_id - count * lookback, -(2**63))
        )
        scratch = ScratchSpace(make_unique_path(facts.sparkSession, "latest-facts"))
        top_facts = _get_top_facts_with_ids(recent_facts, accounts, count, latest_first)
        materialized, row_count = scratch.keep_measured(top_facts, F.count("*"))
        if row_count == count:
            return materialized
    return _get_top_facts_with_ids(facts, accounts, count, latest_first)


def get_recent_transactions(
    facts: DataFrame, accounts: DataFrame, count: int = 20, next_id: int | None = None
) -> DataFrame:
    """Return the ``count`` most recently loaded facts with account ids, regardless of event time.

    Pass ``next_id``, the upper bound of the fact ids, to avoid a scan for the maximum id.
    """
    if next_id is None:
        next_id = facts.agg(F.max("transaction_id")).first()[0] or 0
    return _get_latest_facts(facts, accounts, count, next_id).select(
        "transaction_id",
        "list_position",
        "tx_type",
        finite_or_null("amount").alias("amount"),
        "sender_id",
        "receiver_id",
        "isfraud",
        fraud_label().alias("fraud_label"),
    )


def get_first_senders(
    facts: DataFrame, accounts: DataFrame, count: int = 1000
) -> DataFrame:
    """The first ``count`` senders in order of appearance, named as in the feature table."""
    senders = (
        aggregate_warehouse_sender_totals(facts, accounts)
        .fillna(STRING_FILL_VALUE, "sender_id")
        # Fetch one extra row, since a filled null id may collide with the real id '0'.
        .orderBy("first_transaction_id")
        .limit(count + 1)
        .groupBy("sender_id")
        .agg(F.min("first_transaction_id").alias("first_transaction_id"))
    )
    ranked = get_top_n_rows(senders, count, ["first_transaction_id"])
    return ranked.select("list_position", "sender_id", "first_transaction_id")


def with_display_columns(payments: DataFrame) -> DataFrame:
    """Add the display columns ``amount_rounded`` and ``fraud_label``."""
    return payments.withColumns(
        {"amount_rounded": round_to_cents("amount"), "fraud_label": fraud_label()}
    )


def build_transaction_records(star: StarSchema) -> DataFrame:
    """Denormalize the entire stored warehouse into flat, human-readable records."""
    denormalized = with_hour(
        denormalize(star.facts, star.accounts, in_place=True), star.hours
    )
    return with_display_columns(denormalized).select(
        "transaction_id",
        "step",
        "hour_of_day",
        "tx_type",
        "amount_rounded",
        "sender_id",
        "receiver_id",
        "fraud_label",
    )


def get_top_fraud_receivers(
    facts: DataFrame, accounts: DataFrame, count: int = 100
) -> DataFrame:
    """Return the top ``count`` receivers by fraud volume, breaking ties by id.

    Ranking uses only the fraudulent facts. The top receivers are then joined back to the fact
    table to count all the transactions they received.
    """
    fraud_facts = denormalize(facts.filter(is_labelled_fraud()), accounts)
    receiver_totals = (
        fraud_facts.filter(F.col("receiver_id").isNotNull())
        .groupBy("receiver_id")
        .agg(
            round_to_cents(money_sum("amount")).alias("fraud_volume"),
            F.count("*").alias("fraud_count"),
            F.count_distinct("sender_id").alias("victim_count"),
        )
    )
    ranked = get_top_n_rows(
        receiver_totals, count, [F.desc("fraud_volume"), "receiver_id"]
    )
    with_keys = accounts.join(
        F.broadcast(ranked), F.col("account_id") == F.col("receiver_id")
    )
    with_keys = with_keys.select(
        F.col("account_key").alias("receiver_account_key"), *ranked.columns
    )
    top_receivers = materialize(with_keys, "top-receivers")
    counts_by_sender = (
        facts.join(top_receivers, "receiver_account_key", "left_semi")
        .groupBy(
            "receiver_account_key", F.col("sender_account_key").alias("account_key")
        )
        .count()
        .join(accounts, "account_key", "left_semi")
    )
    return (
        counts_by_sender.join(top_receivers, "receiver_account_key")
        .groupBy(
            "receiver_id",
            "list_position",
            "fraud_volume",
            "fraud_count",
            "victim_count",
        )
        .agg(F.sum("count").alias("tx_count"))
    )


def build_daily_review_queue(
    star: StarSchema, scores: DataFrame, per_day: int = 20
) -> DataFrame:
    """Return each day's top ``per_day`` payments by risk score, breaking ties by lowest id."""
    facts_with_day = with_hour(star.facts, star.hours).withColumn(
        "day_no", day_index("step")
    )
    scored = facts_with_day.dropna(subset="day_no").join(
        get_valid_scores(scores), "transaction_id"
    )
    riskiest_first = [F.desc("risk_score"), "transaction_id"]
    return _get_top_facts_with_ids(
        scored, star.accounts, per_day, riskiest_first, ["day_no"]
    ).select(
        "day_no",
        "list_position",
        "transaction_id",
        "risk_score",
        finite_or_null("amount").alias("amount"),
        "sender_id",
        "receiver_id",
    )
