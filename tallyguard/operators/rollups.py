"""Volume and fraud rollups by hour, day, payment type and account."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.functions.hours import DAYS_PER_WEEK, day_index
from tallyguard.functions.labels import is_labelled_fraud
from tallyguard.functions.money import money_sum
from tallyguard.functions.numbers import percentage, sum_or_zero
from tallyguard.functions.records import explode_records, make_struct, union_all
from tallyguard.operators.star import with_hour


def traffic_aggs() -> list[Column]:
    """Return the ``tx_count``, ``volume`` and ``fraud_count`` aggregate expressions."""
    return [
        F.count("*").alias("tx_count"),
        money_sum("amount").alias("volume"),
        F.count_if(is_labelled_fraud()).alias("fraud_count"),
    ]


def merge_traffic_aggs() -> list[Column]:
    """Return expressions that roll up :func:`traffic_aggs` results to a coarser grain."""
    return [
        F.sum("tx_count").alias("tx_count"),
        money_sum("volume").alias("volume"),
        F.sum("fraud_count").alias("fraud_count"),
    ]


def fraud_rate() -> Column:
    """Compute ``fraud_rate`` as a percentage from the :func:`traffic_aggs` columns."""
    return percentage("fraud_count", "tx_count").alias("fraud_rate")


def aggregate_hourly_totals(payments: DataFrame) -> DataFrame:
    """Aggregate traffic metrics by ``step`` and ``tx_type``. Null keys form their own groups."""
    return payments.groupBy("step", "tx_type").agg(*traffic_aggs())


def build_fraud_cube(facts: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Cube traffic metrics by payment type and hour of day, labelling each level in ``grain``.

    The facts are pre-aggregated at the finest grain, so the cube only expands the aggregated rows.
    """
    fraud_volume = money_sum(F.when(is_labelled_fraud(), F.col("amount"))).alias(
        "fraud_volume"
    )
    base_totals = (
        with_hour(facts, dim_time)
        .groupBy("tx_type", "hour_of_day")
        .agg(*traffic_aggs(), fraud_volume)
    )
    grains = F.array(*map(F.lit, ("type_hour", "type", "hour", "total")))
    cube = base_totals.cube("tx_type", "hour_of_day").agg(
        F.get(grains, F.grouping_id().cast("int")).alias("grain"),
        *merge_traffic_aggs(),
        money_sum("fraud_volume").alias("fraud_volume"),
    )
    return cube.select("grain", *base_totals.columns, fraud_rate())


def compute_daily_fraud_trend(log: DataFrame) -> DataFrame:
    """Compute daily traffic metrics, the trailing seven-day fraud rate and new sender counts."""
    dated_log = log.filter(F.col("step").isNotNull()).withColumn(
        "day_no", day_index("step")
    )
    new_sender_counts = (
        dated_log.filter(F.col("nameorig").isNotNull())
        .groupBy("nameorig")
        .agg(F.min("day_no").alias("day_no"))
        .groupBy("day_no")
        .count()
    )
    # An unpartitioned window is safe here: there is only one row per day.
    week_window = Window.orderBy("day_no").rangeBetween(1 - DAYS_PER_WEEK, 0)
    week_rate = percentage(
        F.sum("fraud_count").over(week_window), F.sum("tx_count").over(week_window)
    )
    daily_totals = dated_log.groupBy("day_no").agg(*traffic_aggs())
    return daily_totals.join(new_sender_counts, "day_no", "left").select(
        *daily_totals.columns,
        fraud_rate(),
        week_rate.alias("week_fraud_rate"),
        F.coalesce("count", F.lit(0)).alias("new_senders"),
    )


def _count_repeat_pair_payments(log: DataFrame) -> DataFrame:
    """Count each unordered pair's payments after the first, as ``repeats`` for both accounts."""
    sender = F.col("nameorig")
    receiver = F.col("namedest")
    return (
        log.filter(sender != receiver)
        .groupBy(
            F.least(sender, receiver).alias("low"),
            F.greatest(sender, receiver).alias("high"),
        )
        .agg((F.count("*") - 1).alias("repeats"))
        .filter(F.col("repeats") > 0)
        .select(F.explode(F.array("low", "high")).alias("account_id"), "repeats")
    )


def aggregate_account_flows(log: DataFrame) -> DataFrame:
    """Aggregate sent and received totals, counterparties, fraud and active period per account.

    Map-side aggregation reduces each task's payments to one row per account, even for hot keys.
    The distinct counterparty count is the number of payments with other accounts minus repeat
    payments within a pair, so pairs are shuffled only to be counted.
    """
    sender = F.col("nameorig")
    receiver = F.col("namedest")
    is_sent = F.col("sent")
    role_records = explode_records(
        [
            make_struct(account_id=sender, partner=receiver, sent=True),
            make_struct(account_id=receiver, partner=sender, sent=False),
        ]
    )
    is_other_account = ~F.col("partner").eqNullSafe(F.col("account_id"))
    non_self_count = F.count_if(F.col("partner") != F.col("account_id"))
    payments = log.select(role_records, "amount", "step", "isfraud").filter(
        F.col("account_id").isNotNull()
    )
    return (
        union_all([payments, _count_repeat_pair_payments(log)])
        .groupBy("account_id")
        .agg(
            F.count_if(is_sent).alias("sent_count"),
            money_sum(F.when(is_sent, F.col("amount"))).alias("sent_amount"),
            F.count_if(~is_sent).alias("received_count"),
            money_sum(F.when(~is_sent, F.col("amount"))).alias("received_amount"),
            (non_self_count - sum_or_zero("repeats")).alias("partner_count"),
            F.count_if(is_labelled_fraud() & (is_sent | is_other_account)).alias(
                "fraud_count"
            ),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
        )
    )
