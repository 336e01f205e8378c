"""Rule-based detection of suspicious payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.functions.hours import HOURS_PER_DAY, day_index
from tallyguard.functions.labels import is_labelled_fraud
from tallyguard.functions.numbers import finite_or_null
from tallyguard.operators.lookup import find_hot_keys, is_hot_key
from tallyguard.operators.ordering import SLICE, forward_fill, slice_by_value
from tallyguard.operators.quantiles import compute_exact_medians


def find_unusual_payments(
    log: DataFrame, ratio_threshold: float = 10.0, min_payments: int = 5
) -> DataFrame:
    """Return payments where ``amount / (sender's exact median + 1)`` exceeds ``ratio_threshold``.

    Considers only non-negative amounts, and only senders with at least ``min_payments`` of them.
    Medians use a window function, except for hot senders too large for one task, which are sliced.
    """
    payments = log.filter(
        F.col("nameorig").isNotNull() & (finite_or_null("amount") >= 0)
    ).select("row_id", F.col("nameorig").alias("sender_id"), "amount", "isfraud")
    hot_keys = find_hot_keys(payments, ["sender_id"])
    sender_window = Window.partitionBy("sender_id")
    with_stats = payments.filter(~is_hot_key(["sender_id"], hot_keys)).withColumns(
        {
            "group_size": F.count("*").over(sender_window),
            "median": F.median("amount").over(sender_window),
        }
    )
    if hot_keys:
        hot_payments = payments.filter(is_hot_key(["sender_id"], hot_keys))
        medians = compute_exact_medians(hot_payments, "amount", ["sender_id"])
        with_stats = with_stats.unionByName(
            hot_payments.join(F.broadcast(medians), "sender_id")
        )
    ratio = F.col("amount") / (F.col("median") + 1)
    return with_stats.filter(
        (F.col("group_size") >= min_payments) & (ratio > ratio_threshold)
    ).select(
        "row_id",
        "sender_id",
        "amount",
        F.col("median").alias("sender_median"),
        ratio.alias("amount_vs_median"),
        "isfraud",
    )


def extract_cash_out_legs(log: DataFrame) -> DataFrame:
    """Return transfers and withdrawals, keyed by the intermediary ``account_id``."""
    is_transfer = F.col("tx_type") == "TRANSFER"
    legs = log.filter(F.col("tx_type").isin("TRANSFER", "CASH_OUT")).select(
        "row_id",
        "step",
        is_transfer.alias("is_transfer"),
        F.when(is_transfer, F.col("namedest"))
        .otherwise(F.col("nameorig"))
        .alias("account_id"),
        finite_or_null("amount").alias("amount"),
        is_labelled_fraud().cast("int").alias("fraud"),
    )
    return legs.filter(F.col("account_id").isNotNull() & F.col("step").isNotNull())


def match_transfers_to_cash_outs(log: DataFrame) -> DataFrame:
    """Match each withdrawal to the latest transfer into its account at most 24 hours earlier.

    This as-of join sorts an account's transfers and withdrawals together and forward-fills the
    latest transfer, so it never generates candidate pairs. Hot accounts are sliced by hour and
    ``row_id``.
    """
    legs = extract_cash_out_legs(log)
    is_hot = is_hot_key(["account_id"], find_hot_keys(legs, ["account_id"]))
    sliced_legs = slice_by_value(legs, "row_id").withColumns(
        {
            SLICE: F.when(is_hot, F.struct("step", SLICE)),
            "transfer": F.when(
                F.col("is_transfer"), F.struct("row_id", "step", "amount", "fraud")
            ),
        }
    )
    filled = forward_fill(
        sliced_legs, ["step", "row_id"], "transfer", group_by=["account_id"]
    )
    hours_between = F.col("step") - F.col("transfer.step")
    return filled.filter(
        ~F.col("is_transfer") & (hours_between <= HOURS_PER_DAY)
    ).select(
        F.col("row_id").alias("cash_out_row_id"),
        F.col("transfer.row_id").alias("transfer_row_id"),
        "account_id",
        hours_between.alias("hours_between"),
        F.coalesce(F.col("amount") == F.col("transfer.amount"), F.lit(False)).alias(
            "same_amount"
        ),
        (F.col("fraud") + F.col("transfer.fraud")).alias("fraud_legs"),
    )


def match_exact_cash_outs(
    transfer_legs: DataFrame, withdrawal_legs: DataFrame, num_salts: int = 1
) -> DataFrame:
    """Match transfers to withdrawals of the same amount from the same account within 24 hours.

    The join key includes the day, so only legs from the same or adjacent days are compared. In
    batch queries, adaptive query execution handles skewed keys. Streaming lacks it, so each side is
    salted into ``num_salts`` buckets and each pair of buckets is joined in its own task.
    """

    def add_salt_columns(
        legs: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        all_salts = F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        row_salt = F.pmod(F.hash("row_id"), F.lit(num_salts))
        return legs.withColumn(salt_col, row_salt).withColumn(other_salt_col, all_salts)

    day = day_index("step")
    salt_cols = ["transfer_part", "withdrawal_part"]
    transfers = add_salt_columns(
        transfer_legs.filter(F.col("is_transfer")), *salt_cols
    ).select(
        "account_id",
        "amount",
        *salt_cols,
        F.explode(F.array(day, day + 1)).alias("day_no"),
        F.col("row_id").alias("transfer_row_id"),
        F.col("step").alias("transfer_step"),
    )
    withdrawals = add_salt_columns(
        withdrawal_legs.filter(~F.col("is_transfer")), *reversed(salt_cols)
    )
    join_keys = ["account_id", "amount", "day_no", *salt_cols]
    pairs = (
        withdrawals.withColumn("day_no", day)
        .join(transfers, join_keys)
        .select(
            "transfer_row_id",
            F.col("row_id").alias("cash_out_row_id"),
            "account_id",
            "amount",
            (F.col("step") - F.col("transfer_step")).alias("hours_between"),
        )
    )
    return pairs.filter(F.col("hours_between").between(0, HOURS_PER_DAY))
