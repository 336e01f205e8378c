"""Time-based features of sender behaviour.

Payments are first aggregated to one row per sender and hour. This bounds each sender's window
partition by the number of hours in the log, regardless of how many payments the sender makes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.functions.hours import HOURS_PER_DAY
from tallyguard.functions.money import amount_vs_avg, money_sum, round_to_cents
from tallyguard.functions.numbers import finite_or_null, ratio_or_zero
from tallyguard.functions.records import explode_records, make_struct, union_all
from tallyguard.operators.features import rename_log_id_columns, payment_total_aggs
from tallyguard.operators.lookup import (
    find_hot_keys,
    is_hot_key,
    lookup_join,
    sample_for_planning,
)
from tallyguard.session import get_shuffle_partitions

# Several senders just below the hot-key threshold can land in the same task. Oversampling by this
# factor lowers the threshold from half of a shuffle partition to an eighth.
_SAMPLE_DENSITY = 4


def _filter_payments_with_sender_and_step(log: DataFrame) -> DataFrame:
    return rename_log_id_columns(log).filter(
        F.col("sender_id").isNotNull() & F.col("step").isNotNull()
    )


def build_point_in_time_features(log: DataFrame) -> DataFrame:
    """Build point-in-time scoring features for each payment that has a sender and a step.

    Features use only the sender's payments from earlier hours. If there are none, ``has_history``
    is false and the scoring defaults for a new sender apply. A missing amount is treated as 0.
    """
    payments = _filter_payments_with_sender_and_step(log)
    history_window = Window.partitionBy("sender_id").orderBy("step")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_avg = ratio_or_zero(
        money_sum("amount_sum", over=history_window),
        F.sum("amount_count").over(history_window),
    )
    sender_history = (
        payments.groupBy("sender_id", "step")
        .agg(*payment_total_aggs())
        .select(
            "sender_id",
            "step",
            F.sum("sender_tx_count").over(history_window).alias("earlier_count"),
            prior_avg.alias("earlier_average"),
        )
    )
    has_history = F.col("earlier_count").isNotNull()
    amount = F.coalesce(finite_or_null("amount"), F.lit(0.0))
    features = lookup_join(
        payments, sender_history, ["sender_id", "step"], salt_by="transaction_id"
    ).select(
        "transaction_id",
        "step",
        "tx_type",
        amount.alias("amount"),
        "isfraud",
        has_history.alias("has_history"),
        F.coalesce("earlier_count", F.lit(1)).alias("sender_tx_count"),
        F.when(has_history, F.col("earlier_average"))
        .otherwise(amount)
        .alias("sender_avg_amount"),
    )
    return features.withColumn(
        "amount_vs_avg", amount_vs_avg("amount", "sender_avg_amount")
    )


def compute_sender_velocity(log: DataFrame) -> DataFrame:
    """Compute rolling 24-hour metrics and hours since last activity, per sender and active hour.

    Payments from non-hot senders are shuffled once, by sender. A hot sender would overload a single
    task, so its payments stay distributed until they are aggregated to one row per hour.
    """
    payments = _filter_payments_with_sender_and_step(log).select(
        "sender_id", "receiver_id", "step", "amount"
    )
    sample = sample_for_planning(payments, log.count() // _SAMPLE_DENSITY)
    is_hot = is_hot_key(["sender_id"], find_hot_keys(payments, ["sender_id"], sample))
    hourly_dfs = _aggregate_hourly_unskewed(
        payments.filter(~is_hot)
    ), _aggregate_hourly_skewed(payments.filter(is_hot))
    return union_all(map(_compute_rolling_24h_metrics, hourly_dfs))


def _with_session_boundaries(payments: DataFrame) -> DataFrame:
    """Flag session starts and ends per sender and receiver, splitting on gaps of 24 hours or more."""
    step = F.col("step")
    has_receiver = F.isnotnull("receiver_id").cast("int")
    pair_window = Window.partitionBy("sender_id", "receiver_id").orderBy(step)
    has_prev_in_session = step < F.lag(step).over(pair_window) + HOURS_PER_DAY
    has_next_in_session = F.lead(step).over(pair_window) < step + HOURS_PER_DAY
    return payments.withColumns(
        {
            "run_starts": F.when(has_prev_in_session, 0).otherwise(has_receiver),
            "run_ends": F.when(has_next_in_session, 0).otherwise(has_receiver),
        }
    )


def _aggregate_hourly_unskewed(payments: DataFrame) -> DataFrame:
    """Compute ``payments``, ``volume`` and ``receivers_24h`` per sender and active hour.

    A receiver is counted while its session is open and for 24 hours after the session ends.
    """
    # Each task buffers its rows in two sorts at once, so halve the usual partition size.
    repartitioned = payments.repartition(
        2 * get_shuffle_partitions(payments.sparkSession), "sender_id"
    )
    # A window shares its sort with the sender window below; a groupBy would add two hash tables.
    hour_window = Window.partitionBy("sender_id", "step").orderBy("step")
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hourly_totals = _with_session_boundaries(repartitioned).select(
        "sender_id",
        "step",
        F.count("*").over(full_hour_window).alias("payments"),
        money_sum("amount", over=full_hour_window).alias("volume"),
        F.sum("run_starts").over(full_hour_window).alias("run_starts"),
        F.sum("run_ends").over(full_hour_window).alias("run_ends"),
        F.row_number().over(hour_window).alias("place"),
    )
    sender_window = Window.partitionBy("sender_id").orderBy("step")
    open_sessions = F.sum(F.col("run_starts") - F.col("run_ends")).over(sender_window)
    recently_closed = F.sum("run_ends").over(
        sender_window.rangeBetween(1 - HOURS_PER_DAY, 0)
    )
    return hourly_totals.filter(F.col("place") == 1).withColumn(
        "receivers_24h", open_sessions + recently_closed
    )


def _aggregate_hourly_skewed(payments: DataFrame) -> DataFrame:
    """Compute the hourly aggregates without shuffling all of a sender's payments to one task.

    Distinct receivers are counted with a running sum of deltas instead of sets. A receiver adds 1
    in an hour in which it is paid, and subtracts 1 after 24 hours or at its next payment if sooner.
    """
    step = F.col("step")
    next_step = F.lead(step).over(
        Window.partitionBy("sender_id", "receiver_id").orderBy(step)
    )
    hourly_pairs = (
        payments.groupBy("sender_id", "receiver_id", "step")
        .agg(F.count("*").alias("payments"), money_sum("amount").alias("volume"))
        .withColumn("leaves_at", F.least(step + HOURS_PER_DAY, next_step))
    )
    has_receiver = F.isnotnull("receiver_id").cast("int")
    entry_event = make_struct(
        step=step,
        payments=F.col("payments"),
        volume=F.col("volume"),
        change=has_receiver,
    )
    expiry_event = make_struct(
        step=F.col("leaves_at"), payments=0, volume=0.0, change=-has_receiver
    )
    sender_window = Window.partitionBy("sender_id").orderBy(step)
    return (
        hourly_pairs.select("sender_id", explode_records([entry_event, expiry_event]))
        .groupBy("sender_id", "step")
        .agg(
            F.sum("payments").alias("payments"),
            money_sum("volume").alias("volume"),
            F.sum("change").alias("change"),
        )
        .withColumn("receivers_24h", F.sum("change").over(sender_window))
        .filter(F.col("payments") > 0)
    )


def _compute_rolling_24h_metrics(hourly_totals: DataFrame) -> DataFrame:
    step = F.col("step")
    sender_window = Window.partitionBy("sender_id").orderBy(step)
    window_24h = sender_window.rangeBetween(1 - HOURS_PER_DAY, 0)
    return hourly_totals.select(
        "sender_id",
        "step",
        F.sum("payments").over(window_24h).alias("count_24h"),
        money_sum("volume", over=window_24h).alias("volume_24h"),
        "receivers_24h",
        (step - F.lag(step).over(sender_window)).alias("hours_since_previous"),
    ).withColumn("volume_24h", round_to_cents("volume_24h"))
