"""Queries for the dashboard and analyst reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyguard.operators import listings, rollups, stats
from tallyguard.plans import reports
from tallyguard.queries import inputs
from tallyguard.queries import sql_parts as sql
from tallyguard.sources.scratch import make_unique_path
from tallyguard.sources.warehouse import read_warehouse


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the statistics document of the whole log, and return it as one flat row."""
    log_path = inputs.get_table_path(data_dir, "payment_log")
    return stats.flatten_stats(
        reports.publish_stats(spark, log_path, make_unique_path(spark, "stats"))
    )


GLOBAL_STATS_SQL = f"""
WITH types AS (
    SELECT tx_type, count(*) AS n FROM payment_log WHERE tx_type IS NOT NULL GROUP BY tx_type
)
SELECT count(*) AS total_transactions, {sql.total()} AS total_volume,
    coalesce(sum(isfraud), 0)::BIGINT AS total_fraud,
    total_fraud / nullif(total_transactions, 0) * 100 AS fraud_rate,
    (SELECT coalesce(list(tx_type ORDER BY n DESC, tx_type), []) FROM types) AS type_labels,
    (SELECT coalesce(list(n ORDER BY n DESC), []) FROM types) AS type_data,
    ['Safe Transactions', 'Fraud Transactions'] AS fraud_labels,
    [{sql.count("isfraud = 0")}, {sql.count("isfraud = 1")}] AS fraud_data
FROM payment_log
"""


def dashboard_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the statistics document, and derive from it every figure that the dashboard shows."""
    path = make_unique_path(spark, "stats")
    reports.publish_stats(spark, inputs.get_table_path(data_dir, "payment_log"), path)
    return reports.load_dashboard_metrics(spark, path)


DASHBOARD_FIGURES_SQL = f"""
WITH stats AS ({GLOBAL_STATS_SQL}), panels AS (
    SELECT 'kpis' AS panel,
        ['total_transactions', 'total_volume', 'total_fraud', 'fraud_rate'] AS captions,
        [
            total_transactions,
            floor(total_volume + 0.5),
            total_fraud,
            (2000000 * total_fraud + total_transactions) // nullif(2 * total_transactions, 0) / 1e4
        ] AS figures
    FROM stats
    UNION ALL SELECT 'type_chart', type_labels, type_data FROM stats
    UNION ALL SELECT 'fraud_chart', fraud_labels, fraud_data FROM stats
)
SELECT panel, (generate_subscripts(captions, 1) - 1)::INTEGER AS list_position,
    unnest(captions) AS caption, unnest(figures) AS figure
FROM panels
"""


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 20 latest warehouse transactions as JSON records, and return them."""
    return reports.publish_recent(spark, data_dir, make_unique_path(spark, "recent"))


RECENT_TRANSACTIONS_SQL = f"""
WITH {sql.NAMED_FACTS_CTE}
SELECT transaction_id,
    (row_number() OVER (ORDER BY transaction_id DESC) - 1)::INTEGER AS list_position,
    tx_type, {sql.AMOUNT} AS amount, sender_id, receiver_id, isfraud,
    CASE WHEN isfraud = 1 THEN 'Yes' ELSE 'No' END AS fraud_label
FROM named_facts QUALIFY list_position < 20
"""


def sender_pick_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 senders in the warehouse as selectable options for a risk check."""
    warehouse = read_warehouse(spark, data_dir)
    return listings.get_first_senders(warehouse.facts, warehouse.accounts)


SENDER_PICK_LIST_SQL = f"""
WITH {sql.NAMED_FACTS_CTE}
SELECT (row_number() OVER (ORDER BY min(transaction_id)) - 1)::INTEGER AS list_position,
    coalesce(sender_id, '0') AS sender_id, min(transaction_id) AS first_transaction_id
FROM named_facts GROUP BY 2 QUALIFY list_position < 1000
"""


def export_transaction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse as flat JSON records, then read them back."""
    return reports.export_warehouse(spark, data_dir, make_unique_path(spark, "export"))


EXPORT_TRANSACTION_RECORDS_SQL = f"""
WITH {sql.NAMED_FACTS_CTE}
SELECT transaction_id, step, hour_of_day, tx_type, round({sql.AMOUNT}, 2) AS amount_rounded,
    sender_id, receiver_id, CASE WHEN isfraud = 1 THEN 'Yes' ELSE 'No' END AS fraud_label
FROM named_facts LEFT JOIN stored_hours USING (time_key)
"""


def fraud_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate warehouse volume and fraud by payment type and hour of day, with all subtotals."""
    warehouse = read_warehouse(spark, data_dir)
    return rollups.build_fraud_cube(warehouse.facts, warehouse.hours)


FRAUD_CUBE_SQL = f"""
SELECT ['type_hour', 'type', 'hour', 'total'][grouping(tx_type, hour_of_day) + 1] AS grain,
    tx_type, hour_of_day, count(*) AS tx_count, {sql.total()} AS volume,
    {sql.count("isfraud = 1")} AS fraud_count, {sql.total(where="isfraud = 1")} AS fraud_volume,
    fraud_count / tx_count * 100 AS fraud_rate
FROM stored_facts LEFT JOIN stored_hours USING (time_key)
GROUP BY CUBE (tx_type, hour_of_day) HAVING count(*) > 0
"""


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs from the log, including new senders and a rolling 7-day fraud rate."""
    return rollups.compute_daily_fraud_trend(inputs.payment_log(spark, data_dir))


DAILY_FRAUD_TREND_SQL = f"""
WITH dated AS (
    SELECT *, {sql.DAY_NO} AS day_no, min(day_no) OVER (PARTITION BY nameorig) AS first_day
    FROM payment_log WHERE step IS NOT NULL
), days AS (
    SELECT day_no, count(*) AS tx_count, {sql.total()} AS volume,
        {sql.count("isfraud = 1")} AS fraud_count,
        count(DISTINCT nameorig) FILTER (day_no = first_day) AS new_senders
    FROM dated GROUP BY day_no
)
SELECT *, fraud_count / tx_count * 100 AS fraud_rate,
    sum(fraud_count) OVER week / sum(tx_count) OVER week * 100 AS week_fraud_rate
FROM days WINDOW week AS (ORDER BY day_no RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the log by account: inflows, outflows, counterparties, fraud and active period."""
    return rollups.aggregate_account_flows(inputs.payment_log(spark, data_dir))


ACCOUNT_FLOWS_SQL = f"""
SELECT account_id,
    {sql.count("nameorig = account_id")} AS sent_count,
    {sql.total(where="nameorig = account_id")} AS sent_amount,
    {sql.count("namedest = account_id")} AS received_count,
    {sql.total(where="namedest = account_id")} AS received_amount,
    count(DISTINCT coalesce(nullif(nameorig, account_id), nullif(namedest, account_id)))
        AS partner_count,
    {sql.count("isfraud = 1")} AS fraud_count, min(step) AS first_step, max(step) AS last_step
FROM (SELECT *, unnest(list_distinct([nameorig, namedest])) AS account_id FROM payment_log)
WHERE account_id IS NOT NULL GROUP BY account_id
"""


def top_fraud_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 warehouse accounts by fraud volume received."""
    warehouse = read_warehouse(spark, data_dir)
    return listings.get_top_fraud_receivers(warehouse.facts, warehouse.accounts)


TOP_FRAUD_RECEIVERS_SQL = f"""
WITH {sql.NAMED_FACTS_CTE}, receivers AS (
    SELECT receiver_id, round({sql.total(where="isfraud = 1")}, 2) AS fraud_volume,
        {sql.count("isfraud = 1")} AS fraud_count,
        count(DISTINCT sender_id) FILTER (isfraud = 1) AS victim_count, count(*) AS tx_count
    FROM named_facts WHERE receiver_id IS NOT NULL GROUP BY receiver_id HAVING fraud_count > 0
)
SELECT *,
    (row_number() OVER (ORDER BY fraud_volume DESC, receiver_id) - 1)::INTEGER AS list_position
FROM receivers QUALIFY list_position < 100
"""


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-risk warehouse payments per day for investigators to review."""
    scores = inputs.past_scores(spark, data_dir)
    return listings.build_daily_review_queue(read_warehouse(spark, data_dir), scores)


DAILY_REVIEW_QUEUE_SQL = f"""
WITH {sql.NAMED_FACTS_CTE}
SELECT {sql.DAY_NO} AS day_no,
    (row_number() OVER (PARTITION BY day_no ORDER BY risk_score DESC, transaction_id) - 1)::INTEGER
        AS list_position,
    transaction_id, risk_score, {sql.AMOUNT} AS amount, sender_id, receiver_id
FROM named_facts JOIN stored_hours USING (time_key)
JOIN (SELECT DISTINCT * FROM past_scores) USING (transaction_id)
WHERE step IS NOT NULL AND risk_score BETWEEN 0 AND 1 QUALIFY list_position < 20
"""
