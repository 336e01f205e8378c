"""Queries that build the star schema and incrementally update it and its aggregates.

Account surrogate keys are assigned arbitrarily, so the SQL queries here omit them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.functions.numbers import finite_or_null
from tallyguard.operators import star
from tallyguard.plans import running_totals, warehouse
from tallyguard.queries import inputs
from tallyguard.queries import sql_parts as sql
from tallyguard.sources.scratch import make_unique_path
from tallyguard.sources.warehouse import (
    Warehouse,
    get_account_table,
    read_warehouse,
    write_warehouse,
)

# The number of log rows in a development warehouse.
SAMPLE_ROW_COUNT = 100_000


def read_denormalized_facts(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Read all warehouse facts, joined to their time attributes and account ids."""
    accounts, hours, facts = read_warehouse(spark, warehouse_path)
    # Join the time dimension last, so the account joins run directly on the fact table scan.
    with_account_ids = star.denormalize(
        facts, accounts, keep_orphans=True, in_place=True
    )
    denormalized = star.with_hour(with_account_ids, hours)
    return denormalized.select(
        *facts.columns, "step", "hour_of_day", "sender_id", "receiver_id"
    )


def account_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account in the log with a dense surrogate key and sender/receiver flags."""
    return star.build_dim_account(inputs.payment_log(spark, data_dir))


ACCOUNT_ROLES_SQL = """
SELECT account_id, bool_or(sends) AS is_sender, bool_or(NOT sends) AS is_receiver
FROM (
    SELECT nameorig AS account_id, true AS sends FROM payment_log
    UNION ALL SELECT namedest, false FROM payment_log
)
GROUP BY account_id
"""


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour in the log, keyed in order of first appearance."""
    return star.dim_time(inputs.payment_log(spark, data_dir))


TIME_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY min(row_id)) - 1 AS time_key, step,
    {sql.HOUR_OF_DAY} AS hour_of_day, min(row_id) AS first_row_id
FROM payment_log GROUP BY step
"""


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log into a star schema and return the denormalized facts."""
    path = make_unique_path(spark, "warehouse")
    warehouse.build_warehouse(
        spark, inputs.get_table_path(data_dir, "payment_log"), path
    )
    return read_denormalized_facts(spark, path)


LOADED_FACTS_SQL = f"""
SELECT row_number() OVER (ORDER BY row_id) - 1 AS transaction_id, time_key, tx_type,
    {", ".join(f"{sql.finite(name)} AS {name}" for name in schemas.MONEY_COLUMNS)},
    isfraud, l.step, hour_of_day, nameorig AS sender_id, namedest AS receiver_id
FROM payment_log l JOIN ({TIME_DIMENSION_SQL}) t ON l.step IS NOT DISTINCT FROM t.step
"""


def build_sample_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`build_warehouse`, but load only the log's first rows, for development."""
    path = make_unique_path(spark, "sample-warehouse")
    warehouse.build_warehouse(
        spark, inputs.get_table_path(data_dir, "payment_log"), path, SAMPLE_ROW_COUNT
    )
    return read_denormalized_facts(spark, path).drop(
        "hour_of_day", *schemas.BALANCE_COLUMNS
    )


SAMPLED_FACTS_SQL = f"""
SELECT transaction_id, time_key, tx_type, amount, isfraud, step, sender_id, receiver_id
FROM ({LOADED_FACTS_SQL}) WHERE transaction_id < {SAMPLE_ROW_COUNT}
"""


def append_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log to a copy of the stored warehouse and return existing and new facts."""
    path = make_unique_path(spark, "warehouse")
    write_warehouse(read_warehouse(spark, data_dir), path)
    first_new_id = Warehouse(spark, path).facts.next_key("transaction_id")
    warehouse.append_log(spark, inputs.get_table_path(data_dir, "payment_log"), path)
    return read_denormalized_facts(spark, path).select(
        "transaction_id",
        (F.col("transaction_id") >= first_new_id).alias("is_new"),
        "time_key",
        "sender_account_key",
        "receiver_account_key",
        "step",
        "sender_id",
        "receiver_id",
        "tx_type",
        finite_or_null("amount").alias("amount"),
        "isfraud",
    )


APPENDED_FACTS_SQL = f"""
SELECT transaction_id, false AS is_new, step, s.account_id AS sender_id,
    r.account_id AS receiver_id, tx_type, {sql.AMOUNT} AS amount, isfraud
FROM stored_facts LEFT JOIN stored_hours USING (time_key)
LEFT JOIN stored_accounts s ON s.account_key = sender_account_key
LEFT JOIN stored_accounts r ON r.account_key = receiver_account_key
UNION ALL
SELECT row_number() OVER (ORDER BY row_id)
        + (SELECT coalesce(max(transaction_id), -1) FROM stored_facts),
    true, step, nameorig, namedest, tx_type, {sql.AMOUNT}, isfraud
FROM payment_log
"""


def merge_account_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log's accounts into a copy of the dimension and return each account's status."""
    path = make_unique_path(spark, "accounts")
    get_account_table(spark, path).replace(
        inputs.stored_accounts(spark, data_dir), "import"
    )
    return warehouse.merge_accounts(
        spark, inputs.get_table_path(data_dir, "payment_log"), path
    )


ACCOUNT_MERGE_STATUS_SQL = """
SELECT account_id, min(account_key) AS stored_key,
    CASE WHEN stored_key IS NULL THEN 'inserted' WHEN count(*) > count(account_key) THEN 'matched'
        ELSE 'untouched' END AS status
FROM (
    SELECT account_id, account_key FROM stored_accounts
    UNION ALL SELECT unnest([nameorig, namedest]), NULL FROM payment_log
)
GROUP BY account_id
"""

_MERGE_STATUS = """CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
    ELSE 'untouched' END"""


def upsert_sender_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sender profiles from the warehouse, then upsert them from the log."""
    path = make_unique_path(spark, "sender-totals")
    star_schema = read_warehouse(spark, data_dir)
    running_totals.store_sender_totals(star_schema.facts, star_schema.accounts, path)
    log_path = inputs.get_table_path(data_dir, "payment_log")
    return running_totals.upsert_sender_profiles(spark, log_path, path)


UPSERT_SENDER_PROFILES_SQL = f"""
WITH {sql.NAMED_FACTS_CTE}
SELECT sender_id, {_MERGE_STATUS} AS status, count(*) AS sender_tx_count,
    count({sql.AMOUNT}) AS amount_count, {sql.MEAN_AMOUNT} AS sender_avg_amount
FROM (
    SELECT sender_id, amount, false AS is_new FROM named_facts
    UNION ALL SELECT nameorig, amount, true FROM payment_log
)
WHERE sender_id IS NOT NULL GROUP BY sender_id
"""


def merge_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse's totals by hour and type, then merge the log into them."""
    path = make_unique_path(spark, "hourly-totals")
    star_schema = read_warehouse(spark, data_dir)
    running_totals.store_hourly_totals(star_schema.facts, star_schema.hours, path)
    log_path = inputs.get_table_path(data_dir, "payment_log")
    return running_totals.merge_hourly_totals(spark, log_path, path)


MERGE_HOURLY_TOTALS_SQL = f"""
SELECT step, tx_type, {_MERGE_STATUS} AS status, count(*) AS tx_count, {sql.total()} AS volume,
    {sql.count("isfraud = 1")} AS fraud_count
FROM (
    SELECT step, tx_type, amount, isfraud, false AS is_new
    FROM stored_facts LEFT JOIN stored_hours USING (time_key)
    UNION ALL SELECT step, tx_type, amount, isfraud, true FROM payment_log
)
GROUP BY step, tx_type
"""


def account_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each account's balance history as validity intervals (SCD Type 2)."""
    return warehouse.store_balance_history(
        spark, data_dir, make_unique_path(spark, "balances")
    )


ACCOUNT_BALANCE_HISTORY_SQL = """
WITH sides AS (
    SELECT transaction_id, time_key, 0 AS side, sender_account_key AS account_key,
        oldbalanceorg AS earlier, newbalanceorig AS balance
    FROM stored_facts
    UNION ALL
    SELECT transaction_id, time_key, 1, receiver_account_key, oldbalancedest, newbalancedest
    FROM stored_facts
), closing AS (
    SELECT account_id, step AS from_step, balance, transaction_id
    FROM sides JOIN stored_hours USING (time_key) JOIN stored_accounts USING (account_key)
    WHERE step IS NOT NULL AND account_id IS NOT NULL AND isfinite(balance)
        AND (earlier = 0 AND balance = 0) IS NOT TRUE
    QUALIFY row_number()
        OVER (PARTITION BY account_id, step ORDER BY transaction_id DESC, side DESC) = 1
), changes AS (
    SELECT * FROM closing
    QUALIFY balance IS DISTINCT FROM lag(balance) OVER (PARTITION BY account_id ORDER BY from_step)
)
SELECT *, lead(from_step) OVER (PARTITION BY account_id ORDER BY from_step) AS to_step FROM changes
"""
