"""Individual pipeline steps, for inspecting intermediate results without running a full job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.functions import hours
from tallyguard.ml import classifier, splits
from tallyguard.operators import features, listings, requests, star, stats
from tallyguard.plans import reports
from tallyguard.queries import inputs
from tallyguard.queries import sql_parts as sql
from tallyguard.queries.dashboard import DASHBOARD_FIGURES_SQL, GLOBAL_STATS_SQL
from tallyguard.queries.features import build_feature_table
from tallyguard.queries.models import CLASS_WEIGHTS_SQL
from tallyguard.queries.warehouse import SAMPLE_ROW_COUNT, TIME_DIMENSION_SQL
from tallyguard.sources import tables, warehouse
from tallyguard.sources.scratch import make_unique_path

# Warehouse loading


def head_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of the log, used to build a development warehouse."""
    return star.get_first_transactions(
        inputs.payment_log(spark, data_dir), SAMPLE_ROW_COUNT
    )


HEAD_TRANSACTIONS_SQL = (
    f"SELECT * FROM payment_log ORDER BY row_id LIMIT {SAMPLE_ROW_COUNT}"
)


def distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct senders and distinct receivers in the log, tagged by role."""
    log_df = inputs.payment_log(spark, data_dir)
    senders, receivers = (
        star.get_distinct_accounts(log_df, role).withColumn("side", F.lit(role))
        for role in star.ROLE_COLUMNS
    )
    return senders.union(receivers)


DISTINCT_ACCOUNTS_SQL = """
SELECT nameorig AS account_id, 'sender' AS side FROM payment_log
UNION SELECT namedest, 'receiver' FROM payment_log
"""


def all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distinct account IDs in the log, regardless of role."""
    return star.get_all_accounts(inputs.payment_log(spark, data_dir)).select(
        "account_id"
    )


ALL_ACCOUNTS_SQL = (
    "SELECT DISTINCT unnest([nameorig, namedest]) AS account_id FROM payment_log"
)


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the hour of day for each payment."""
    hour = hours.hour_of_day("step").alias("hour_of_day")
    return inputs.payment_log(spark, data_dir).select("row_id", "step", hour)


HOUR_OF_DAY_SQL = (
    f"SELECT row_id, step, {sql.HOUR_OF_DAY} AS hour_of_day FROM payment_log"
)


def distinct_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct step (hour) in the log with the row ID of its first occurrence."""
    return star.get_distinct_steps(inputs.payment_log(spark, data_dir))


DISTINCT_STEPS_SQL = f"SELECT * EXCLUDE (time_key) FROM ({TIME_DIMENSION_SQL})"


def transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive warehouse transaction IDs to the log rows."""
    return star.assign_transaction_ids(
        inputs.payment_log(spark, data_dir).select("row_id")
    )


TRANSACTION_IDS_SQL = """
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS transaction_id FROM payment_log
"""


def attach_time_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each payment's time key in a time dimension built from the log."""
    log_df = inputs.payment_log(spark, data_dir).select("row_id", "step")
    return star.attach_time_key(log_df, star.dim_time(log_df))


ATTACH_TIME_KEY_SQL = f"""
SELECT row_id, l.step, time_key
FROM payment_log l JOIN ({TIME_DIMENSION_SQL}) t ON l.step IS NOT DISTINCT FROM t.step
"""


def _with_stored_key(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    log_df = inputs.payment_log(spark, data_dir).select(
        "row_id", star.ROLE_COLUMNS[role]
    )
    dim_account = inputs.stored_accounts(spark, data_dir)
    log_accounts = star.get_distinct_accounts(log_df, role)
    account_keys = star.get_existing_keys(
        dim_account, log_accounts, "account_id", "account_key"
    )
    return star.attach_account_key(log_df, account_keys, role)


def attach_sender_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each payment's sender key in the stored account dimension (null if new)."""
    return _with_stored_key(spark, data_dir, "sender")


ATTACH_SENDER_KEY_SQL = """
SELECT row_id, nameorig, min(account_key) AS sender_account_key
FROM payment_log LEFT JOIN stored_accounts ON account_id IS NOT DISTINCT FROM nameorig GROUP BY 1, 2
"""


def attach_receiver_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each payment's receiver key in the stored account dimension (null if new)."""
    return _with_stored_key(spark, data_dir, "receiver")


ATTACH_RECEIVER_KEY_SQL = """
SELECT row_id, namedest, min(account_key) AS receiver_account_key
FROM payment_log LEFT JOIN stored_accounts ON account_id IS NOT DISTINCT FROM namedest GROUP BY 1, 2
"""


def write_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored tables to a new warehouse and read back its fact table."""
    path = make_unique_path(spark, "warehouse")
    warehouse.write_warehouse(warehouse.read_warehouse(spark, data_dir), path)
    return warehouse.read_warehouse(spark, path).facts


WRITE_WAREHOUSE_SQL = "SELECT * FROM stored_facts"


def read_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each warehouse table, querying it by name in SQL."""
    count_queries = (
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
        for name in warehouse.TABLE_NAMES
    )
    return reports.query_warehouse(spark, data_dir, " UNION ALL ".join(count_queries))


READ_WAREHOUSE_SQL = """
SELECT 'dim_account' AS table_name, count(*) AS row_count FROM stored_accounts
UNION ALL SELECT 'dim_time', count(*) FROM stored_hours
UNION ALL SELECT 'fact_transaction', count(*) FROM stored_facts
"""


def denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored facts to the account dimension to add sender and receiver IDs."""
    warehouse_tables = warehouse.read_warehouse(spark, data_dir)
    return star.denormalize(
        warehouse_tables.facts, warehouse_tables.accounts, in_place=True
    )


DENORMALIZE_SQL = f"WITH {sql.NAMED_FACTS_CTE} SELECT * FROM named_facts"

# Feature engineering


def sender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments per sender in the log."""
    profiles = features.build_profiles_from_log(inputs.payment_log(spark, data_dir))
    return profiles.select("sender_id", "sender_tx_count")


SENDER_COUNTS_SQL = (
    f"WITH {sql.LOG_PROFILES_CTE} SELECT sender_id, sender_tx_count FROM log_profiles"
)


def sender_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean payment amount per sender in the log."""
    profiles = features.build_profiles_from_log(inputs.payment_log(spark, data_dir))
    return profiles.select("sender_id", "sender_avg_amount")


SENDER_AVERAGES_SQL = f"""
WITH {sql.LOG_PROFILES_CTE} SELECT sender_id, sender_avg_amount FROM log_profiles
"""


def _load_payments_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_sender_profile(
        features.rename_log_id_columns(inputs.payment_log(spark, data_dir))
    )


def with_sender_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the sender's payment count to each payment (null if the sender is missing)."""
    return _load_payments_with_profiles(spark, data_dir).select(
        "transaction_id", "sender_tx_count"
    )


WITH_SENDER_COUNT_SQL = f"""
WITH {sql.LOG_PROFILES_CTE}
SELECT row_id AS transaction_id, sender_tx_count
FROM payment_log LEFT JOIN log_profiles ON sender_id = nameorig
"""


def with_sender_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the sender's mean amount to each payment (null if the sender is missing)."""
    return _load_payments_with_profiles(spark, data_dir).select(
        "transaction_id", "sender_avg_amount"
    )


WITH_SENDER_AVERAGE_SQL = f"""
WITH {sql.LOG_PROFILES_CTE}
SELECT row_id AS transaction_id, sender_avg_amount
FROM payment_log LEFT JOIN log_profiles ON sender_id = nameorig
"""


def amount_vs_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's amount relative to the sender's mean amount."""
    features_df = features.build_log_features(inputs.payment_log(spark, data_dir))
    return features_df.select("transaction_id", "amount_vs_avg")


AMOUNT_VS_AVG_SQL = f"""
WITH {sql.LOG_FEATURES_CTE} SELECT row_id AS transaction_id, amount_vs_avg FROM log_features
"""


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with every missing value filled in as the feature table fills it."""
    return features.fill_missing(inputs.payment_log(spark, data_dir))


FILL_MISSING_SQL = f"""
SELECT row_id, coalesce(step, 0) AS step, coalesce(isfraud, 0) AS isfraud,
    {", ".join(f"coalesce({c}, '0') AS {c}" for c in ("tx_type", "nameorig", "namedest"))},
    {", ".join(f"coalesce({sql.finite(c)}, 0) AS {c}" for c in schemas.MONEY_COLUMNS)}
FROM payment_log
"""


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's feature table after it was written as CSV and read back."""
    path = make_unique_path(spark, "features")
    tables.write_features(
        features.build_log_features(inputs.payment_log(spark, data_dir)), path
    )
    return tables.read_features(spark, path)


READ_FEATURES_SQL = f"""
WITH {sql.LOG_FEATURES_CTE}
SELECT row_id AS transaction_id, coalesce(nameorig, '0') AS sender_id, * EXCLUDE (row_id, nameorig)
FROM log_features
"""

# Training data preparation


def project_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the columns used for training: the five features and the label."""
    features_df = features.build_log_features(inputs.payment_log(spark, data_dir))
    return classifier.project_model_inputs(features_df)


PROJECT_MODEL_INPUTS_SQL = f"""
WITH {sql.LOG_FEATURES_CTE} SELECT * EXCLUDE (row_id, nameorig) FROM log_features
"""


def imbalance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of legitimate to fraudulent payments in the training split."""
    weights = splits.class_weights(
        splits.filter_valid_labels(inputs.payment_log(spark, data_dir))
    )
    return weights.filter(F.col("isfraud") == 1).select(
        F.col("weight").alias("imbalance_ratio")
    )


IMBALANCE_RATIO_SQL = f"""
SELECT weight AS imbalance_ratio FROM ({CLASS_WEIGHTS_SQL}) WHERE isfraud = 1
"""


def with_class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the class weight to each payment in the training split."""
    labelled_df = splits.filter_valid_labels(
        features.rename_log_id_columns(inputs.payment_log(spark, data_dir))
    )
    train_df = splits.stratified_split(labelled_df).filter(F.col("split") == "train")
    weighted_df = splits.with_class_weight(train_df, splits.class_sizes(train_df))
    return weighted_df.select("transaction_id", "isfraud", "weight")


# Request parsing and enrichment


def normalize_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's payment type in upper case, even if other fields are invalid."""
    fields = requests.extract_body_fields(inputs.score_requests(spark, data_dir))
    return fields.select("request_id", "tx_type").distinct()


NORMALIZE_TYPE_SQL = (
    f"WITH {sql.REQUEST_FIELDS_CTE} SELECT request_id, tx_type FROM request_fields"
)


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's amount as a number, even if other fields are invalid."""
    fields = requests.extract_body_fields(inputs.score_requests(spark, data_dir))
    return fields.select("request_id", "amount").distinct()


PARSE_AMOUNT_SQL = (
    f"WITH {sql.REQUEST_FIELDS_CTE} SELECT request_id, amount FROM request_fields"
)


def enrich_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's sender features, looked up in the warehouse's stored feature table."""
    profiles = features.extract_profiles_from_features(
        build_feature_table(spark, data_dir)
    )
    enriched_df = requests.build_request_features(
        inputs.score_requests(spark, data_dir), profiles
    )
    return enriched_df.select("request_id", "sender_tx_count", "sender_avg_amount")


ENRICH_REQUESTS_SQL = f"""
WITH {sql.PARSED_REQUESTS_CTE}, {sql.FACT_PROFILES_CTE}
SELECT request_id, coalesce(sender_tx_count, 1) AS sender_tx_count,
    coalesce(sender_avg_amount, amount) AS sender_avg_amount
FROM parsed_requests LEFT JOIN fact_profiles USING (sender_id) WHERE failed_field IS NULL
"""

# Log summary statistics


def _get_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.aggregate_type_totals(inputs.payment_log(spark, data_dir))


def stats_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics document in its nested form."""
    return stats.build_stats_document(_get_type_totals(spark, data_dir))


def total_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments in the log."""
    return stats.compute_kpis(_get_type_totals(spark, data_dir)).select(
        "total_transactions"
    )


TOTAL_TRANSACTIONS_SQL = "SELECT count(*) AS total_transactions FROM payment_log"


def total_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the payment amounts in the log."""
    return stats.compute_kpis(_get_type_totals(spark, data_dir)).select("total_volume")


TOTAL_VOLUME_SQL = f"SELECT {sql.total()} AS total_volume FROM payment_log"


def total_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments labelled as fraud."""
    return stats.compute_kpis(_get_type_totals(spark, data_dir)).select("total_fraud")


TOTAL_FRAUD_SQL = f"SELECT total_fraud FROM ({GLOBAL_STATS_SQL})"


def fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of payments labelled as fraud."""
    return stats.compute_kpis(_get_type_totals(spark, data_dir)).select("fraud_rate")


FRAUD_RATE_SQL = f"SELECT fraud_rate FROM ({GLOBAL_STATS_SQL})"


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPIs in a single row, rounded for display."""
    return stats.build_kpi_report(stats_document(spark, data_dir))


KPI_REPORT_SQL = f"""
SELECT shown[1]::BIGINT AS total_transactions, shown[2] AS total_volume,
    shown[3]::BIGINT AS total_fraud, shown[4] AS fraud_rate
FROM (
    SELECT list(figure ORDER BY list_position) AS shown
    FROM ({DASHBOARD_FIGURES_SQL}) WHERE panel = 'kpis'
)
"""


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments of each type."""
    return stats.count_by_type(_get_type_totals(spark, data_dir))


TYPE_COUNTS_SQL = """
SELECT tx_type, count(*) AS n FROM payment_log WHERE tx_type IS NOT NULL GROUP BY tx_type
"""


def ranked_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment types by descending frequency."""
    return stats.rank_types(_get_type_totals(spark, data_dir))


RANKED_TYPES_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, tx_type) - 1)::INTEGER AS list_position, *
FROM ({TYPE_COUNTS_SQL})
"""


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment type chart's labels and counts as parallel arrays."""
    return stats_document(spark, data_dir).select("charts.type_chart.*")


CHART_SERIES_SQL = (
    f"SELECT type_labels AS labels, type_data AS data FROM ({GLOBAL_STATS_SQL})"
)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legitimate and fraudulent payments."""
    return stats.count_by_class(_get_type_totals(spark, data_dir))


CLASS_COUNTS_SQL = f"""
SELECT unnest(fraud_labels) AS label, unnest(fraud_data) AS n FROM ({GLOBAL_STATS_SQL})
"""


def transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each payment's amount and fraud label for display."""
    display_df = listings.with_display_columns(inputs.payment_log(spark, data_dir))
    return display_df.select("row_id", "amount_rounded", "fraud_label")


TRANSACTION_REPORT_SQL = f"""
SELECT row_id, round({sql.AMOUNT}, 2) AS amount_rounded,
    CASE WHEN isfraud = 1 THEN 'Yes' ELSE 'No' END AS fraud_label
FROM payment_log
"""
