"""Data quality checks for the raw log and the stored warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.functions.hours import hour_of_day
from tallyguard.functions.money import round_to_cents
from tallyguard.functions.numbers import finite_or_null, sum_or_zero
from tallyguard.functions.records import explode_records, make_struct
from tallyguard.operators.lookup import lookup_join
from tallyguard.operators.ordering import with_row_number, slice_by_value
from tallyguard.sources.scratch import materialize
from tallyguard.sources.warehouse import StarSchema

# A customer (C) or merchant (M) id.
_ACCOUNT_ID_PATTERN = r"\A[CM][0-9]+\z"


def _is_valid_value(name: str) -> Column:
    value = F.col(name)
    if name in schemas.MONEY_COLUMNS:
        return F.coalesce(finite_or_null(value) >= 0, F.lit(False))
    if name == "step":
        return value >= 0
    if name == "tx_type":
        return value.isin(*schemas.PAYMENT_TYPES)
    if name == "isfraud":
        return value.isin(0, 1)
    return value.rlike(_ACCOUNT_ID_PATTERN)


def _typed_value_struct(name: str) -> Column:
    """Wrap a log value in a struct, using the field that matches its type to avoid lossy casts."""
    value = F.col(name)
    data_type = schemas.LOG_SCHEMA[name].dataType
    field = {schemas.STRING: "text", schemas.DOUBLE: "real"}.get(data_type, "whole")
    is_present = (
        value.isNotNull() & ~F.isnan(value) if field == "real" else value.isNotNull()
    )
    fields = {"text": None, "real": None, "whole": None, field: value}
    return make_struct(
        column_name=name, valid=F.when(is_present, _is_valid_value(name)), **fields
    )


def profile_log_quality(log: DataFrame) -> DataFrame:
    """Return exact counts of missing, distinct and invalid values for each log column."""
    columns = list(schemas.CSV_COLUMN_NAMES)
    unpivoted = log.select(explode_records(map(_typed_value_struct, columns)))
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    # Placeholder rows keep every column in the profile even when the log is empty.
    placeholders = log.sparkSession.range(1).select(
        explode_records(make_struct(column_name=c) for c in columns)
    )
    row_count = F.col("count")
    is_valid = F.col("valid")
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(F.when(is_valid.isNull(), row_count)).alias("missing_count"),
            F.count(is_valid).alias("distinct_count"),
            sum_or_zero(F.when(~is_valid, row_count)).alias("invalid_count"),
        )
    )


def find_duplicate_payments(log: DataFrame) -> DataFrame:
    """Return rows that duplicate an earlier row in every column except ``row_id``.

    Each duplicate has the ``first_row_id`` of its payment, a 1-based ``repeat_no``, and the
    ``group_size``, which includes the first occurrence.
    """
    columns = list(schemas.CSV_COLUMN_NAMES)
    payment = F.struct(*columns)
    hashed = log.select(
        "row_id", payment.alias("payment"), F.xxhash64(*columns).alias("hash")
    )
    # Prefilter on duplicate hashes so that only a few candidate rows need a full comparison.
    duplicate_hashes = (
        hashed.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    candidates = lookup_join(
        hashed,
        materialize(duplicate_hashes, "shared-hashes"),
        "hash",
        salt_by="row_id",
        how="left_semi",
    ).drop("hash")
    candidates = materialize(candidates, "suspected-repeats")
    group_stats = candidates.groupBy("payment").agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("group_size")
    )
    with_stats = lookup_join(
        slice_by_value(candidates, "row_id"), group_stats, "payment", salt_by="row_id"
    )
    duplicates = with_stats.filter(F.col("row_id") != F.col("first_row_id"))
    numbered = with_row_number(
        duplicates, ["row_id"], "repeat_no", start=1, group_by=["first_row_id"]
    )
    return numbered.select("row_id", "first_row_id", "repeat_no", "group_size")


def reconcile_balances(log: DataFrame) -> DataFrame:
    """Return each payment side whose balance change does not match the amount, with the ``gap``.

    Money flows from sender to receiver, except in a ``CASH_IN``. A side whose old and new balances
    are both zero is treated as unreported.
    """
    amount = finite_or_null("amount")
    receiver_delta = F.when(F.col("tx_type") == "CASH_IN", -amount).otherwise(amount)

    def reconcile_side(
        name: str, account_col: str, old_col: str, new_col: str, expected_delta: Column
    ) -> Column:
        is_reported = (F.col(old_col) != 0) | (F.col(new_col) != 0)
        discrepancy = F.when(
            is_reported,
            finite_or_null(new_col) - finite_or_null(old_col) - expected_delta,
        )
        return make_struct(side=name, account_id=F.col(account_col), gap=discrepancy)

    sides = [
        reconcile_side(
            "sender", "nameorig", "oldbalanceorg", "newbalanceorig", -receiver_delta
        ),
        reconcile_side(
            "receiver", "namedest", "oldbalancedest", "newbalancedest", receiver_delta
        ),
    ]
    tolerance = 0.005
    discrepancies = log.select("row_id", explode_records(sides)).filter(
        F.abs("gap") >= tolerance
    )
    return discrepancies.withColumn("gap", round_to_cents("gap"))


def audit_warehouse_integrity(star: StarSchema) -> DataFrame:
    """Count orphaned foreign keys, unused dimension rows, missing ids and incorrect hours of day.

    Facts are pre-aggregated to a count per key before they are joined to a dimension.
    """
    roles = [
        make_struct(account_key=F.col("sender_account_key"), sent=1, received=0),
        make_struct(account_key=F.col("receiver_account_key"), sent=0, received=1),
    ]
    counts_by_account = (
        star.facts.select(explode_records(roles))
        .groupBy("account_key")
        .agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    )
    counts_by_hour = star.facts.groupBy("time_key").agg(F.count("*").alias("facts"))
    accounts = star.accounts.withColumn("stored", F.lit(1)).join(
        counts_by_account, "account_key", "full"
    )
    hours = star.hours.withColumn("stored", F.lit(1)).join(
        counts_by_hour, "time_key", "full"
    )
    is_orphan = F.isnull("stored")
    account_checks = _run_checks(
        accounts,
        unknown_sender_key=("sent", is_orphan),
        unknown_receiver_key=("received", is_orphan),
        unused_account=("stored", F.isnull("sent")),
        missing_account_id=("stored", F.isnull("account_id")),
    )
    hour_checks = _run_checks(
        hours,
        unknown_time_key=("facts", is_orphan),
        unused_hour=("stored", F.isnull("facts")),
        wrong_hour_of_day=(
            "stored",
            ~F.col("hour_of_day").eqNullSafe(hour_of_day("step")),
        ),
    )
    return account_checks.unionByName(hour_checks)


def _run_checks(keys: DataFrame, **checks: tuple[str, Column]) -> DataFrame:
    """Count checked and failed rows for each (per-key row count column, failure condition) pair."""
    results = (
        make_struct(
            check_name=name,
            rows_checked=sum_or_zero(count_col),
            rows_failed=sum_or_zero(F.when(failure_condition, F.col(count_col))),
        )
        for name, (count_col, failure_condition) in checks.items()
    )
    return keys.agg(F.array(*results).alias("outcomes")).select(F.inline("outcomes"))
