"""Queries that build and analyse sender features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.operators import feature_analysis, features, history
from tallyguard.plans import features as jobs
from tallyguard.queries import inputs
from tallyguard.queries import sql_parts as sql
from tallyguard.sources.scratch import make_unique_path
from tallyguard.sources.warehouse import read_warehouse

# Sender used by sender_history when no sender ID is specified.
DEFAULT_SENDER = "C7305118264"


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse's feature table as CSV, and return it as read back."""
    return jobs.build_feature_table(
        spark, data_dir, make_unique_path(spark, "features")
    )


BUILD_FEATURE_TABLE_SQL = f"""
WITH {sql.FACT_PROFILES_CTE}
SELECT transaction_id, coalesce(sender_id, '0') AS sender_id, coalesce({sql.AMOUNT}, 0) AS amount,
    coalesce(tx_type, '0') AS tx_type, coalesce(sender_tx_count, 0) AS sender_tx_count,
    coalesce(sender_avg_amount, 0) AS sender_avg_amount,
    {sql.ratio("f.amount", "p.sender_avg_amount")} AS amount_vs_avg, coalesce(isfraud, 0) AS isfraud
FROM named_facts f LEFT JOIN fact_profiles p USING (sender_id)
"""


def sender_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile of each sender in the warehouse, and return the stored table."""
    return jobs.build_profile_table(
        spark, data_dir, make_unique_path(spark, "profiles")
    )


SENDER_PROFILES_SQL = f"WITH {sql.FACT_PROFILES_CTE} SELECT * FROM fact_profiles"


def sender_history(
    spark: SparkSession, data_dir: str, sender_id: str = DEFAULT_SENDER
) -> DataFrame:
    """Return all feature rows for a sender under investigation."""
    warehouse = read_warehouse(spark, data_dir)
    return features.get_sender_history(warehouse.facts, warehouse.accounts, sender_id)


SENDER_HISTORY_SQL = f"""
SELECT * EXCLUDE (sender_id) FROM ({BUILD_FEATURE_TABLE_SQL}) WHERE sender_id = '{DEFAULT_SENDER}'
"""


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time sender features for each payment, using only earlier hours."""
    features_df = history.build_point_in_time_features(
        inputs.payment_log(spark, data_dir)
    )
    row_id = F.col("transaction_id").alias("row_id")
    return features_df.select(row_id, "has_history", *schemas.SENDER_FEATURES)


POINT_IN_TIME_FEATURES_SQL = f"""
WITH looking_back AS (
    SELECT row_id, coalesce({sql.AMOUNT}, 0) AS own, count(*) OVER earlier AS payments,
        (sum(({sql.AMOUNT})::DECIMAL(18, 4)) OVER earlier)::DOUBLE
            / count({sql.AMOUNT}) OVER earlier AS mean
    FROM payment_log WHERE nameorig IS NOT NULL AND step IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY nameorig ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT row_id, payments > 0 AS has_history, greatest(payments, 1) AS sender_tx_count,
    CASE WHEN has_history THEN coalesce(mean, 0) ELSE own END AS sender_avg_amount,
    {sql.ratio("own", "sender_avg_amount")} AS amount_vs_avg
FROM looking_back
"""


def sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour count, volume and distinct receivers per sender and active hour."""
    return history.compute_sender_velocity(inputs.payment_log(spark, data_dir))


SENDER_VELOCITY_SQL = f"""
WITH trailing_days AS (
    SELECT DISTINCT nameorig AS sender_id, step, count(*) OVER day AS count_24h,
        round(coalesce(sum(({sql.AMOUNT})::DECIMAL(18, 4)) OVER day, 0), 2)::DOUBLE AS volume_24h,
        count(DISTINCT namedest) OVER day AS receivers_24h
    FROM payment_log WHERE nameorig IS NOT NULL AND step IS NOT NULL
    WINDOW day AS (PARTITION BY nameorig ORDER BY step RANGE BETWEEN 23 PRECEDING AND CURRENT ROW)
)
SELECT *, step - lag(step) OVER (PARTITION BY sender_id ORDER BY step) AS hours_since_previous
FROM trailing_days
"""


def fraud_by_ratio_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rate and lift by sender history bucket and amount-to-average ratio band."""
    log = inputs.payment_log(spark, data_dir)
    return feature_analysis.compute_fraud_by_ratio_band(
        features.build_log_features(log)
    )


FRAUD_BY_RATIO_BAND_SQL = f"""
WITH {sql.LOG_FEATURES_CTE}, bands AS (
    SELECT history,
        len([b FOR b IN [0.5, 1, 2, 5, 10] IF amount_vs_avg >= b])::INTEGER AS ratio_band,
        count(*) AS tx_count, {sql.count("isfraud = 1")} AS fraud_count
    FROM log_features
    JOIN (SELECT nameorig, {sql.HISTORY_BUCKET} AS history FROM payment_log GROUP BY 1) USING (nameorig)
    GROUP BY 1, 2
)
SELECT *, fraud_count / tx_count * 100 AS fraud_rate,
    fraud_rate / nullif(sum(fraud_count) OVER () / sum(tx_count) OVER () * 100, 0) AS lift
FROM bands
"""


def feature_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the four numeric features for each class (fraud and safe)."""
    log = inputs.payment_log(spark, data_dir)
    return feature_analysis.summarise_features_by_class(
        features.build_log_features(log)
    )


FEATURE_SUMMARY_BY_CLASS_SQL = f"""
WITH {sql.LOG_FEATURES_CTE}
SELECT feature_name, isfraud, count(*) AS n, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, min(value) AS min_value, median(value) AS median_value,
    max(value) AS max_value
FROM (
    UNPIVOT log_features ON amount, sender_tx_count, sender_avg_amount, amount_vs_avg
    INTO NAME feature_name VALUE value
)
WHERE isfraud IN (0, 1) GROUP BY feature_name, isfraud
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the log's payment types and amounts relative to the stored facts."""
    baseline = inputs.stored_facts(spark, data_dir)
    current = inputs.payment_log(spark, data_dir)
    return feature_analysis.compute_feature_drift(baseline, current)


FEATURE_DRIFT_SQL = f"""
WITH deciles AS (
    SELECT [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT list(amount ORDER BY amount) AS sorted FROM stored_facts WHERE isfinite(amount))
), payments AS (
    SELECT tx_type, amount, false AS is_new FROM stored_facts
    UNION ALL SELECT tx_type, amount, true FROM payment_log
), buckets AS (
    SELECT feature_name, bucket_name, {sql.count("NOT is_new")} AS old_count,
        {sql.count("is_new")} AS new_count
    FROM (
        SELECT 'tx_type' AS feature_name, tx_type AS bucket_name, is_new FROM payments
        UNION ALL
        SELECT 'amount',
            CASE WHEN isfinite(amount) THEN len([e FOR e IN edges IF e < amount])::VARCHAR END,
            is_new
        FROM payments, deciles
    )
    GROUP BY feature_name, bucket_name
), shares AS (
    SELECT *, greatest(old_count / nullif(sum(old_count) OVER feature, 0), 0.0001) AS a,
        greatest(new_count / nullif(sum(new_count) OVER feature, 0), 0.0001) AS b
    FROM buckets WINDOW feature AS (PARTITION BY feature_name)
)
SELECT * EXCLUDE (a, b), (b - a) * ln(b / a) AS drift FROM shares
"""
