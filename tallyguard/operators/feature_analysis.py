"""Analyse features for class separation and drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.functions.labels import history_band, is_labelled_fraud
from tallyguard.functions.numbers import finite_or_null, percentage, ratio_or_zero
from tallyguard.functions.records import explode_records, make_struct
from tallyguard.operators.ordering import slice_by_value
from tallyguard.operators.quantiles import compute_exact_medians, get_values_at_ranks
from tallyguard.operators.rollups import fraud_rate
from tallyguard.sources.scratch import materialize, scratch_space

# Lower bounds of amount_vs_avg for ratio bands 1 to 5.
RATIO_BOUNDS = (0.5, 1.0, 2.0, 5.0, 10.0)

# Bucket shares are clipped to this minimum so drift stays finite for empty buckets.
_MIN_BUCKET_SHARE = 0.0001


def _count_true_conditions(conditions: list[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), F.lit(0))


def compute_fraud_by_ratio_band(features: DataFrame) -> DataFrame:
    """Compute fraud rate and ``lift`` by sender history band and amount-to-average ratio band."""
    band = _count_true_conditions(
        [F.col("amount_vs_avg") >= bound for bound in RATIO_BOUNDS]
    )
    band_counts = (
        features.filter(F.col("sender_tx_count") > 0)
        .groupBy(
            history_band("sender_tx_count").alias("history"), band.alias("ratio_band")
        )
        .agg(
            F.count("*").alias("tx_count"),
            F.count_if(is_labelled_fraud()).alias("fraud_count"),
        )
    )
    # The unpartitioned window only processes one row per band, 18 at most.
    global_window = Window.partitionBy()
    base_rate = percentage(
        F.sum("fraud_count").over(global_window), F.sum("tx_count").over(global_window)
    )
    return band_counts.select("*", fraud_rate()).withColumn(
        "lift", F.try_divide("fraud_rate", base_rate)
    )


def summarise_features_by_class(features: DataFrame) -> DataFrame:
    """Compute mean, standard deviation, min, max and exact median per numeric predictor and class."""
    labelled = features.filter(F.col("isfraud").isin(0, 1))
    with scratch_space(features.sparkSession, "predictors") as scratch:
        predictors = scratch.keep(
            labelled.select("isfraud", *schemas.NUMERIC_PREDICTORS)
        )
        return materialize(_compute_summary_stats(predictors), "predictor-summary")


def _compute_summary_stats(predictors: DataFrame) -> DataFrame:
    unpivoted = predictors.unpivot(
        "isfraud", list(schemas.NUMERIC_PREDICTORS), "feature_name", "value"
    )
    group_by = ["feature_name", "isfraud"]
    stats = unpivoted.groupBy(*group_by).agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    medians = compute_exact_medians(unpivoted, "value", group_by).withColumnRenamed(
        "median", "median_value"
    )
    return stats.join(medians, group_by).select(
        *group_by,
        "n",
        "mean_value",
        "std_value",
        "min_value",
        "median_value",
        "max_value",
    )


def compute_amount_deciles(payments: DataFrame) -> list[float]:
    """Return the nine exact deciles of the finite amounts, or an empty list if there are none."""
    amounts = payments.select(finite_or_null("amount").alias("amount")).dropna()
    deciles = get_values_at_ranks(
        slice_by_value(amounts, "amount"),
        "amount",
        lambda row_count: [F.ceil(row_count * decile / 10) for decile in range(1, 10)],
    )
    return sorted(row["amount"] for row in deciles.collect())


def compute_feature_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Measure drift between two periods by payment type and by the baseline's amount deciles.

    Summing ``drift`` over a feature's buckets gives its population stability index (PSI).
    """
    amount = finite_or_null("amount")
    decile = _count_true_conditions(
        [amount > edge for edge in compute_amount_deciles(baseline)]
    )

    def count_by_bucket(payments: DataFrame, period: str) -> DataFrame:
        bucket = F.when(amount.isNotNull(), decile).alias("decile")
        return payments.groupBy("tx_type", bucket).agg(
            F.count("*").alias(f"{period}_count")
        )

    def clipped_share(count_col: str) -> Column:
        share = ratio_or_zero(
            count_col, F.sum(count_col).over(Window.partitionBy("feature_name"))
        )
        return F.greatest(share, F.lit(_MIN_BUCKET_SHARE))

    features = [
        make_struct(feature_name="tx_type", bucket_name=F.col("tx_type")),
        make_struct(feature_name="amount", bucket_name=F.col("decile").cast("string")),
    ]
    bucket_counts = (
        count_by_bucket(baseline, "old")
        .unionByName(count_by_bucket(current, "new"), allowMissingColumns=True)
        .fillna(0, ["old_count", "new_count"])
        .select(explode_records(features), "old_count", "new_count")
        .groupBy("feature_name", "bucket_name")
        .agg(
            F.sum("old_count").alias("old_count"), F.sum("new_count").alias("new_count")
        )
    )
    old_share = clipped_share("old_count")
    new_share = clipped_share("new_count")
    return bucket_counts.withColumn(
        "drift", (new_share - old_share) * F.log(new_share / old_share)
    )
