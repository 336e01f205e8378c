"""Build an SCD Type 2 history of account balances from the balances reported on payments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.functions.numbers import finite_or_null
from tallyguard.functions.records import explode_records, make_struct
from tallyguard.operators.star import with_hour
from tallyguard.sources.warehouse import StarSchema


def _reported_balance(role: str, old_balance_col: str, new_balance_col: str) -> Column:
    """Build the sender's or receiver's balance record. If both balances are 0, none was reported."""
    is_unreported = F.col(old_balance_col).eqNullSafe(0) & F.col(
        new_balance_col
    ).eqNullSafe(0)
    balance = F.when(~is_unreported, finite_or_null(new_balance_col))
    is_receiver = role == "receiver"
    report = make_struct(
        transaction_id=F.col("transaction_id"), receives=is_receiver, balance=balance
    )
    return make_struct(account_key=F.col(f"{role}_account_key"), report=report)


def balance_history(star: StarSchema) -> DataFrame:
    """Return each account's closing ``balance`` with its validity interval ``[from_step, to_step)``.

    An hour's closing balance is the one reported with the highest ``transaction_id``; for a
    self-transfer, the receiver side takes precedence. A new interval starts when the balance
    changes, and the latest is open-ended. Records are first reduced to one per account and hour,
    so the number of hours bounds the join and window input for a hot account.
    """
    balance_records = [
        _reported_balance("sender", "oldbalanceorg", "newbalanceorig"),
        _reported_balance("receiver", "oldbalancedest", "newbalancedest"),
    ]
    latest_report = F.max("report").alias("report")
    closing_balances = (
        with_hour(star.facts, star.hours)
        .select(F.col("step").alias("from_step"), explode_records(balance_records))
        .filter(F.col("from_step").isNotNull() & F.col("report.balance").isNotNull())
        .groupBy("account_key", "from_step")
        .agg(latest_report)
        .join(star.accounts.dropna(subset="account_id"), "account_key")
        .groupBy("account_id", "from_step")
        .agg(latest_report)
    )
    window = Window.partitionBy("account_id").orderBy("from_step")
    balance = F.col("report.balance")
    changes = closing_balances.withColumn(
        "changed", ~balance.eqNullSafe(F.lag(balance).over(window))
    )
    return changes.filter("changed").select(
        "account_id",
        "from_step",
        F.lead("from_step").over(window).alias("to_step"),
        "report.balance",
        "report.transaction_id",
    )
