"""Fraud investigation queries: anomaly detection, fund tracing and payment graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from tallyguard import schemas
from tallyguard.graph import communities, pagerank, rings, tracing
from tallyguard.ml import anomaly, segments
from tallyguard.operators import features, patterns
from tallyguard.queries import inputs
from tallyguard.queries import sql_parts as sql


def unusual_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that exceed ten times the sender's median amount."""
    return patterns.find_unusual_payments(inputs.payment_log(spark, data_dir))


UNUSUAL_PAYMENTS_SQL = """
SELECT row_id, nameorig AS sender_id, amount, median(amount) OVER sender AS sender_median,
    amount / (sender_median + 1) AS amount_vs_median, isfraud
FROM payment_log WHERE nameorig IS NOT NULL AND isfinite(amount) AND amount >= 0
WINDOW sender AS (PARTITION BY nameorig)
QUALIFY count(*) OVER sender >= 5 AND amount_vs_median > 10
"""


def transfer_cash_out_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cash-out to the latest transfer into its account in the preceding 24 hours."""
    return patterns.match_transfers_to_cash_outs(inputs.payment_log(spark, data_dir))


TRANSFER_CASH_OUT_PAIRS_SQL = """
SELECT c.row_id AS cash_out_row_id, t.row_id AS transfer_row_id, c.nameorig AS account_id,
    c.step - t.step AS hours_between,
    (isfinite(c.amount) AND c.amount = t.amount) IS TRUE AS same_amount,
    ((c.isfraud = 1) IS TRUE)::INTEGER + ((t.isfraud = 1) IS TRUE)::INTEGER AS fraud_legs
FROM payment_log c JOIN payment_log t ON t.namedest = c.nameorig
WHERE c.tx_type = 'CASH_OUT' AND t.tx_type = 'TRANSFER'
    AND (c.step - t.step BETWEEN 1 AND 24 OR c.step = t.step AND t.row_id < c.row_id)
QUALIFY row_number() OVER (PARTITION BY c.row_id ORDER BY t.step DESC, t.row_id DESC) = 1
"""


def account_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each account in the payment graph."""
    return pagerank.account_pagerank(inputs.payment_log(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by fraudulent payments into connected components, one per case."""
    return rings.fraud_rings(inputs.payment_log(spark, data_dir))


FRAUD_RINGS_SQL = f"""
WITH RECURSIVE frauds AS (
    SELECT * FROM payment_log WHERE isfraud = 1 AND nameorig IS NOT NULL AND namedest IS NOT NULL
), links(one, other) AS (
    SELECT nameorig, namedest FROM frauds UNION SELECT namedest, nameorig FROM frauds
), connected(account_id, member) AS (
    SELECT one, one FROM links
    UNION SELECT account_id, other FROM connected JOIN links ON one = member
), members AS (
    SELECT account_id, min(member) AS ring_id, count(*) AS ring_size FROM connected GROUP BY 1
)
SELECT * FROM members JOIN (
    SELECT ring_id, count(*) AS ring_payments, {sql.total()} AS ring_volume
    FROM frauds JOIN members ON account_id = nameorig GROUP BY ring_id
) USING (ring_id)
"""


def trace_stolen_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all accounts reachable from fraudulent transfers, with the earliest arrival step."""
    return tracing.trace_stolen_funds(inputs.payment_log(spark, data_dir))


TRACE_STOLEN_FUNDS_SQL = """
WITH RECURSIVE transfers AS (
    SELECT * FROM payment_log
    WHERE tx_type = 'TRANSFER' AND step IS NOT NULL AND namedest IS NOT NULL
), arrivals(account_id, arrived, is_direct) AS (
    SELECT namedest, step, true FROM transfers WHERE isfraud = 1
    UNION
    SELECT namedest, step, false
    FROM arrivals JOIN transfers ON nameorig = account_id AND step >= arrived
)
SELECT account_id, min(arrived) AS reached_step, bool_or(is_direct) AS is_direct
FROM arrivals GROUP BY account_id
"""


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's community in the payment graph and that community's fraud rate."""
    return communities.account_communities(inputs.payment_log(spark, data_dir))


def sender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into five segments by payment count, mean amount and type distribution."""
    return segments.sender_segments(inputs.payment_log(spark, data_dir))


SENDER_SEGMENT_FEATURES_SQL = f"""
SELECT nameorig, ln(count(*)), ln(1 + greatest({sql.MEAN_AMOUNT}, 0)),
    {", ".join(f"count(*) FILTER (tx_type = '{t}') / count(*)" for t in schemas.PAYMENT_TYPES)}
FROM payment_log WHERE nameorig IS NOT NULL GROUP BY nameorig
"""


def unlabelled_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each payment and flag the top 1%."""
    scores = anomaly.anomaly_scores(
        features.build_log_features(inputs.payment_log(spark, data_dir))
    )
    return anomaly.flag_top_anomalies(scores).withColumnRenamed(
        "transaction_id", "row_id"
    )
