"""Approximate aggregations using sketches whose size does not grow with the log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tallyguard import schemas
from tallyguard.functions.hours import day_index, week_index
from tallyguard.functions.numbers import finite_or_null
from tallyguard.functions.records import explode_records, make_struct
from tallyguard.operators.star import ROLE_COLUMNS

# 2^14 HyperLogLog registers: 16 KiB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14

DAILY_SKETCHES_SCHEMA = schemas.struct(
    day_no=schemas.LONG,
    tx_count=schemas.LONG,
    senders=BinaryType(),
    receivers=BinaryType(),
)

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def build_daily_account_sketches(log: DataFrame) -> DataFrame:
    """Compute each day's ``tx_count`` and mergeable HLL sketches of ``senders`` and ``receivers``."""

    def build_sketch(column: str) -> Column:
        # Hash the ids first, because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _REGISTER_BITS
        )

    return (
        log.filter(F.col("step").isNotNull())
        .groupBy(day_index("step").alias("day_no"))
        .agg(
            F.count("*").alias("tx_count"),
            build_sketch("nameorig").alias("senders"),
            build_sketch("namedest").alias("receivers"),
        )
    )


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct senders, receivers and accounts per day, per week and in ``total``."""
    periods = [
        make_struct(grain="day", period_no=F.col("day_no")),
        make_struct(grain="week", period_no=week_index("day_no")),
        make_struct(grain="total", period_no=0),
    ]
    sender_sketch = F.hll_union_agg("senders")
    receiver_sketch = F.hll_union_agg("receivers")
    return (
        sketches.select(explode_records(periods), "tx_count", "senders", "receivers")
        .groupBy("grain", "period_no")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            F.hll_sketch_estimate(sender_sketch).alias("senders"),
            F.hll_sketch_estimate(receiver_sketch).alias("receivers"),
            F.hll_sketch_estimate(F.hll_union(sender_sketch, receiver_sketch)).alias(
                "accounts"
            ),
        )
    )


def estimate_amount_quantiles(log: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate percentiles of the finite amounts for each payment type and label.

    Each estimate is an actual amount from the group, with a rank error of at most ``n / accuracy``.
    """
    fractions = [pct / 100 for pct in PERCENTILES]
    group_quantiles = (
        log.filter(finite_or_null("amount").isNotNull())
        .groupBy("tx_type", "isfraud")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("amount", fractions, accuracy).alias("amounts"),
        )
    )
    percentile_records = (
        make_struct(pct=pct, n=F.col("n"), amount=F.col("amounts")[index])
        for index, pct in enumerate(PERCENTILES)
    )
    return group_quantiles.select(
        "tx_type", "isfraud", explode_records(percentile_records)
    )


def find_heavy_hitters(log: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find accounts that send or receive at least ``min_share`` of the payments.

    A frequent-items sketch yields a few hundred candidates with no false negatives. A second pass
    counts only those candidates, giving exact counts without a counter for every account.
    """
    senders, receivers = (
        _find_heavy_hitters_for_role(log, role, min_share) for role in ROLE_COLUMNS
    )
    return senders.unionByName(receivers)


def _find_heavy_hitters_for_role(
    log: DataFrame, role: str, min_share: float
) -> DataFrame:
    account_ids = log.select(F.col(ROLE_COLUMNS[role]).alias("account_id")).dropna()
    # The sketch holds at most 2 / min_share ids.
    frequent_items = account_ids.freqItems(["account_id"], min_share / 2)
    candidates = frequent_items.select(
        F.explode("account_id_freqItems").alias("candidate")
    )
    counts = (
        account_ids.join(
            F.broadcast(candidates), F.col("account_id") == F.col("candidate"), "left"
        )
        .groupBy("candidate")
        .count()
        .select(
            F.lit(role).alias("side"),
            F.col("candidate").alias("account_id"),
            F.sum("count").over(Window.partitionBy()).alias("side_rows"),
            F.col("count").alias("tx_estimate"),
        )
    )
    is_heavy_hitter = F.col("tx_estimate") / F.col("side_rows") >= min_share
    return counts.filter(F.col("account_id").isNotNull() & is_heavy_hitter)
