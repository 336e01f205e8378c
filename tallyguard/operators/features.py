"""Sender profiles and the feature table that training and scoring read.

A payment's features cover all of its sender's payments, itself and later ones included. For
features that see no future, use :mod:`tallyguard.operators.history`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.functions.money import amount_vs_avg, money_sum
from tallyguard.functions.numbers import finite_or_null, ratio_or_zero
from tallyguard.operators.lookup import KeyDistribution, lookup_join
from tallyguard.operators.star import with_account_id
from tallyguard.sources.scratch import ScratchSpace, make_unique_path

# What a missing sender id or payment type becomes in the feature table.
STRING_FILL_VALUE = "0"


def rename_log_id_columns(log: DataFrame) -> DataFrame:
    """A raw log under the warehouse's names for ids."""
    return log.withColumnsRenamed(
        {"row_id": "transaction_id", "nameorig": "sender_id", "namedest": "receiver_id"}
    )


def payment_total_aggs() -> list[Column]:
    """Aggregates over payments that give a profile and can be added up further."""
    return [
        F.count("*").alias("sender_tx_count"),
        F.count(finite_or_null("amount")).alias("amount_count"),
        money_sum("amount").alias("amount_sum"),
    ]


def merge_total_aggs() -> list[Column]:
    """Aggregates that add up rows of :func:`payment_totals`."""
    return [
        F.sum("sender_tx_count").alias("sender_tx_count"),
        F.sum("amount_count").alias("amount_count"),
        money_sum("amount_sum").alias("amount_sum"),
    ]


def average_amount() -> Column:
    """``sender_avg_amount`` from totals: the mean finite amount, 0 if there is none."""
    return ratio_or_zero("amount_sum", "amount_count").alias("sender_avg_amount")


def aggregate_sender_totals(payments: DataFrame) -> DataFrame:
    """The totals and ``first_transaction_id`` of each non-null ``sender_id``."""
    first_id = F.min("transaction_id").alias("first_transaction_id")
    named = payments.filter(F.col("sender_id").isNotNull())
    return named.groupBy("sender_id").agg(*payment_total_aggs(), first_id)


def aggregate_warehouse_sender_totals(
    facts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Like :func:`sender_totals` for facts with two known accounts, with a row for a null id.

    Facts are totalled by key first, so only one row per sender is joined to get its id.
    """
    by_key = (
        with_account_id(facts, accounts, "receiver")
        .groupBy(F.col("sender_account_key").alias("account_key"))
        .agg(
            *payment_total_aggs(), F.min("transaction_id").alias("first_transaction_id")
        )
    )
    return (
        by_key.join(accounts, "account_key")
        .groupBy(F.col("account_id").alias("sender_id"))
        .agg(
            *merge_total_aggs(),
            F.min("first_transaction_id").alias("first_transaction_id")
        )
    )


def build_sender_profiles(totals: DataFrame) -> DataFrame:
    """The lookup table that scoring uses, from totals. A missing id has no profile."""
    named = totals.filter(F.col("sender_id").isNotNull())
    return named.select("*", average_amount()).select(*schemas.PROFILES_SCHEMA.names)


def build_profiles_from_log(log: DataFrame) -> DataFrame:
    """One profile for each sender in a raw log."""
    return build_sender_profiles(aggregate_sender_totals(rename_log_id_columns(log)))


def build_profiles_from_warehouse(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """One profile for each sender in the warehouse."""
    return build_sender_profiles(aggregate_warehouse_sender_totals(facts, accounts))


def extract_profiles_from_features(features: DataFrame) -> DataFrame:
    """The profiles that a stored feature table holds, taken from each sender's first row."""
    named = features.filter(F.col("sender_tx_count") > 0)
    return named.groupBy("sender_id").agg(
        F.min_by("sender_tx_count", "transaction_id").alias("sender_tx_count"),
        F.min_by("sender_avg_amount", "transaction_id").alias("sender_avg_amount"),
        F.min("transaction_id").alias("first_transaction_id"),
    )


def with_sender_profile(payments: DataFrame) -> DataFrame:
    """Add ``sender_tx_count`` and ``sender_avg_amount``, which are null for a null sender."""
    profiles = build_sender_profiles(aggregate_sender_totals(payments)).drop(
        "first_transaction_id"
    )
    return lookup_join(payments, profiles, "sender_id", salt_by="transaction_id")


def fill_missing(rows: DataFrame) -> DataFrame:
    """Replace every null, NaN or infinite number by 0, and every null text by ``'0'``."""
    doubles = {
        name: finite_or_null(name) for name, kind in rows.dtypes if kind == "double"
    }
    return rows.withColumns(doubles).fillna(0).fillna(STRING_FILL_VALUE)


def project_features(profiled: DataFrame) -> DataFrame:
    """Finish the feature table. Gaps are filled last, so a missing amount never lowers a mean."""
    rated = profiled.withColumn(
        "amount_vs_avg", amount_vs_avg("amount", "sender_avg_amount")
    )
    return fill_missing(rated.select(*schemas.FEATURES_SCHEMA.names))


def build_log_features(log: DataFrame) -> DataFrame:
    """The feature table of a raw log, with each ``row_id`` as ``transaction_id``."""
    return project_features(with_sender_profile(rename_log_id_columns(log)))


def build_features(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """The feature table of the warehouse: one row for each fact with two known accounts."""
    senders = accounts.select(
        F.col("account_key").alias("sender_account_key"),
        F.col("account_id").alias("sender_id"),
    )
    profiles = build_profiles_from_warehouse(facts, accounts)
    # Id and profile reach the facts together, which saves one shuffle of the facts.
    senders = lookup_join(senders, profiles, "sender_id", salt_by="sender_account_key")
    spread = KeyDistribution(facts)
    profiled = lookup_join(
        with_account_id(facts, accounts, "receiver", spread),
        senders,
        "sender_account_key",
        salt_by="transaction_id",
        how="inner",
        spread=spread,
    )
    return project_features(profiled)


def get_sender_history(
    facts: DataFrame, accounts: DataFrame, sender_id: str
) -> DataFrame:
    """The feature rows of one sender, computed from that sender's facts alone."""
    # Once stored, the sender's dimension row is known to be small, and no fact is shuffled for it.
    stored = ScratchSpace(make_unique_path(facts.sparkSession, "sender-history"))
    sender, key_range = stored.keep_measured(
        accounts.filter(F.col("account_id") == sender_id),
        F.array(F.min("account_key"), F.max("account_key")),
    )
    near = facts.filter(F.col("sender_account_key").between(*key_range))
    narrow = near.drop("time_key", *schemas.BALANCE_COLUMNS)
    own_facts = stored.keep(with_account_id(narrow, sender, "sender"))
    payments = with_account_id(own_facts, accounts, "receiver")
    return project_features(with_sender_profile(payments)).drop("sender_id")
