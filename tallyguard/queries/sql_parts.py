"""Expressions and CTEs shared by the SQL query definitions."""


def finite(value: str) -> str:
    """Return SQL that converts NaN and infinite values to null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def total(amount: str = "amount", where: str = "true") -> str:
    """Return SQL for the exact sum of finite amounts in matching rows, or 0 if there are none."""
    decimal_amount = (
        f"CASE WHEN isfinite({amount}) AND {where} THEN {amount} END::DECIMAL(18, 4)"
    )
    return f"coalesce(sum({decimal_amount}), 0)::DOUBLE"


def count(where: str) -> str:
    """Return SQL that counts the rows matching ``where``."""
    return f"count(*) FILTER ({where})"


def ratio(amount: str, average: str) -> str:
    """Return SQL for ``amount / (average + 1)``, defaulting to 0 when undefined."""
    return f"coalesce(({finite(amount)}) / nullif({average} + 1, 0), 0)"


AMOUNT = finite("amount")
MEAN_AMOUNT = f"coalesce({total()} / nullif(count({AMOUNT}), 0), 0)"
HOUR_OF_DAY = "(step % 24 + 24) % 24"
DAY_NO = "floor(step / 24)::BIGINT"
PAYMENT_TYPES = "('CASH_OUT', 'TRANSFER', 'PAYMENT', 'CASH_IN', 'DEBIT')"
HISTORY_BUCKET = "CASE WHEN count(*) >= 10 THEN 'many' WHEN count(*) >= 2 THEN 'few' ELSE 'single' END"

NAMED_FACTS_CTE = """named_facts AS (
    SELECT f.*, s.account_id AS sender_id, r.account_id AS receiver_id
    FROM stored_facts f
    JOIN stored_accounts s ON s.account_key = f.sender_account_key
    JOIN stored_accounts r ON r.account_key = f.receiver_account_key
)"""

FACT_PROFILES_CTE = f"""{NAMED_FACTS_CTE}, fact_profiles AS (
    SELECT sender_id, count(*) AS sender_tx_count, {MEAN_AMOUNT} AS sender_avg_amount,
        min(transaction_id) AS first_transaction_id
    FROM named_facts WHERE sender_id IS NOT NULL GROUP BY sender_id
)"""

LOG_PROFILES_CTE = f"""log_profiles AS (
    SELECT nameorig AS sender_id, count(*) AS sender_tx_count, {MEAN_AMOUNT} AS sender_avg_amount
    FROM payment_log WHERE nameorig IS NOT NULL GROUP BY nameorig
)"""

LOG_FEATURES_CTE = f"""{LOG_PROFILES_CTE}, log_features AS (
    SELECT row_id, nameorig, coalesce(tx_type, '0') AS tx_type, coalesce({AMOUNT}, 0) AS amount,
        coalesce(sender_tx_count, 0) AS sender_tx_count,
        coalesce(sender_avg_amount, 0) AS sender_avg_amount,
        {ratio("l.amount", "p.sender_avg_amount")} AS amount_vs_avg,
        coalesce(isfraud, 0) AS isfraud
    FROM payment_log l LEFT JOIN log_profiles p ON sender_id = nameorig
)"""

SCORED_FACTS_CTE = """scored_facts AS (
    SELECT * FROM (SELECT DISTINCT * FROM past_scores) JOIN stored_facts USING (transaction_id)
    WHERE isfraud IN (0, 1) AND risk_score BETWEEN 0 AND 1
)"""

DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

REQUEST_FIELDS_CTE = f"""request_objects AS (
    SELECT DISTINCT request_id, received_at,
        CASE WHEN NOT json_valid(body) THEN NULL
            WHEN json_type(body) = 'OBJECT' THEN body END AS doc
    FROM score_requests
), request_fields AS (
    SELECT request_id, received_at, doc, doc ->> '$.sender_id' AS sender_id,
        doc ->> '$.receiver_id' AS receiver_id, doc ->> '$.amount' AS amount_text,
        CASE WHEN regexp_full_match(amount_text, {DECIMAL_PATTERN})
            THEN {finite("TRY_CAST(amount_text AS DOUBLE)")} END AS amount,
        CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN upper(doc ->> '$.type') END AS tx_type
    FROM request_objects
)"""

PARSED_REQUESTS_CTE = f"""{REQUEST_FIELDS_CTE}, parsed_requests AS (
    SELECT request_id, received_at,
        CASE WHEN doc IS NULL THEN 'body' WHEN sender_id IS NULL THEN 'sender_id'
            WHEN receiver_id IS NULL THEN 'receiver_id' WHEN amount IS NULL THEN 'amount'
            WHEN tx_type IS NULL THEN 'type' END AS failed_field,
        CASE WHEN failed_field IS NULL THEN sender_id END AS sender_id,
        CASE WHEN failed_field IS NULL THEN receiver_id END AS receiver_id,
        CASE WHEN failed_field IS NULL THEN amount END AS amount,
        CASE WHEN failed_field IS NULL THEN tx_type END AS tx_type
    FROM request_fields
)"""
