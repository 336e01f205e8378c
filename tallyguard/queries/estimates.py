"""Approximate queries computed from bounded-size sketches of the log."""

from pyspark.sql import DataFrame, SparkSession

from tallyguard.operators import sketches
from tallyguard.plans import reports
from tallyguard.queries import inputs
from tallyguard.sources.scratch import make_unique_path


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches, and use them to estimate daily, weekly and total active accounts."""
    path = make_unique_path(spark, "daily-sketches")
    reports.store_daily_sketches(
        spark, inputs.get_table_path(data_dir, "payment_log"), path
    )
    return reports.report_active_accounts(spark, path)


EXACT_ACTIVE_ACCOUNTS_SQL = """
SELECT grain, floor(step / hours)::BIGINT AS period_no, count(*) AS tx_count,
    count(DISTINCT nameorig) AS senders, count(DISTINCT namedest) AS receivers,
    list_unique(list(nameorig) || list(namedest)) AS accounts
FROM payment_log, (VALUES ('day', 24), ('week', 168), ('total', 'inf'::DOUBLE)) grains(grain, hours)
WHERE step IS NOT NULL GROUP BY 1, 2
"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven amount percentiles for each payment type and class."""
    return sketches.estimate_amount_quantiles(inputs.payment_log(spark, data_dir))


SORTED_AMOUNTS_SQL = """
SELECT tx_type, isfraud, list(amount ORDER BY amount) AS amounts
FROM payment_log WHERE isfinite(amount) GROUP BY tx_type, isfraud
"""


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with at least 0.5% of transactions as sender or as receiver."""
    return sketches.find_heavy_hitters(inputs.payment_log(spark, data_dir))


APPROX_HEAVY_ACCOUNTS_SQL = """
SELECT side, account_id, (sum(count(*)) OVER (PARTITION BY side))::BIGINT AS side_rows,
    count(*) AS tx_estimate
FROM (
    SELECT 'sender' AS side, nameorig AS account_id FROM payment_log
    UNION ALL SELECT 'receiver', namedest FROM payment_log
)
WHERE account_id IS NOT NULL GROUP BY side, account_id QUALIFY tx_estimate * 200 >= side_rows
"""
