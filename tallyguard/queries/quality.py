"""Data quality queries that validate the log and the warehouse before downstream processing."""

from pyspark.sql import DataFrame, SparkSession

from tallyguard import schemas
from tallyguard.operators import quality
from tallyguard.queries import inputs
from tallyguard.queries import sql_parts as sql
from tallyguard.sources.warehouse import read_warehouse


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouse rows that fail each of the seven integrity checks."""
    return quality.audit_warehouse_integrity(read_warehouse(spark, data_dir))


WAREHOUSE_INTEGRITY_AUDIT_SQL = f"""
SELECT 'unknown_time_key' AS check_name, count(*) AS rows_checked,
    {sql.count("time_key NOT IN (SELECT time_key FROM stored_hours)")} AS rows_failed
FROM stored_facts
UNION ALL SELECT 'unknown_sender_key', count(*),
    {sql.count("sender_account_key NOT IN (SELECT account_key FROM stored_accounts)")}
FROM stored_facts
UNION ALL SELECT 'unknown_receiver_key', count(*),
    {sql.count("receiver_account_key NOT IN (SELECT account_key FROM stored_accounts)")}
FROM stored_facts
UNION ALL SELECT 'unused_account', count(*), count(*) FILTER (account_key NOT IN (
    SELECT unnest([sender_account_key, receiver_account_key]) FROM stored_facts
)) FROM stored_accounts
UNION ALL SELECT 'missing_account_id', count(*), count(*) - count(account_id) FROM stored_accounts
UNION ALL SELECT 'unused_hour', count(*),
    {sql.count("time_key NOT IN (SELECT time_key FROM stored_facts)")}
FROM stored_hours
UNION ALL SELECT 'wrong_hour_of_day', count(*),
    {sql.count(f"hour_of_day IS DISTINCT FROM {sql.HOUR_OF_DAY}")}
FROM stored_hours
"""


def log_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, distinct and invalid values in each column of the log."""
    return quality.profile_log_quality(inputs.payment_log(spark, data_dir))


# Column name -> (value expression with NaN converted to null, validation rule for that value).
_COLUMN_RULES = {
    "step": ("step", "value >= 0"),
    "tx_type": ("tx_type", f"value IN {sql.PAYMENT_TYPES}"),
    "isfraud": ("isfraud", "value IN (0, 1)"),
    **{
        c: (c, "regexp_full_match(value, '[CM][0-9]+')")
        for c in ("nameorig", "namedest")
    },
    **{
        c: (f"CASE WHEN NOT isnan({c}) THEN {c} END", "isfinite(value) AND value >= 0")
        for c in schemas.MONEY_COLUMNS
    },
}

LOG_QUALITY_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(value) AS missing_count,
        count(DISTINCT value) AS distinct_count, {sql.count(f"NOT ({rule})")} AS invalid_count
    FROM (SELECT {value} AS value FROM payment_log)
    """ for name, (value, rule) in _COLUMN_RULES.items())


def double_posted_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log rows that duplicate an earlier payment."""
    return quality.find_duplicate_payments(inputs.payment_log(spark, data_dir))


DOUBLE_POSTED_PAYMENTS_SQL = f"""
SELECT row_id, min(row_id) OVER payment AS first_row_id,
    row_number() OVER (payment ORDER BY row_id) - 1 AS repeat_no,
    count(*) OVER payment AS group_size
FROM payment_log WINDOW payment AS (PARTITION BY {", ".join(schemas.CSV_COLUMN_NAMES)})
QUALIFY repeat_no > 0
"""


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sender and receiver balance changes that do not match the payment amount."""
    return quality.reconcile_balances(inputs.payment_log(spark, data_dir))


BALANCE_RECONCILIATION_SQL = """
WITH moves AS (
    SELECT *, CASE WHEN tx_type = 'CASH_IN' THEN -amount ELSE amount END AS moved FROM payment_log
), sides(row_id, side, account_id, before, after, expected) AS (
    SELECT row_id, 'sender', nameorig, oldbalanceorg, newbalanceorig, -moved FROM moves
    UNION ALL SELECT row_id, 'receiver', namedest, oldbalancedest, newbalancedest, moved FROM moves
)
SELECT row_id, side, account_id, round(after - before - expected, 2) AS gap
FROM sides WHERE (before <> 0 OR after <> 0) AND isfinite(gap) AND gap <> 0
"""
