"""Segment senders by behaviour using k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.ml.splits import SEED
from tallyguard.operators.features import (
    rename_log_id_columns,
    average_amount,
    payment_total_aggs,
)
from tallyguard.session import run_concurrently
from tallyguard.sources.scratch import materialize

_TYPE_SHARES = {
    f"{tx_type.lower()}_share": tx_type for tx_type in schemas.PAYMENT_TYPES
}
SEGMENT_FEATURES = ("log_tx_count", "log_avg_amount", *_TYPE_SHARES)


def build_sender_features(log: DataFrame) -> DataFrame:
    """Build per-sender features from transaction count, average amount and payment type shares."""
    share_aggs = (
        F.avg(F.col("tx_type").eqNullSafe(tx_type).cast("int")).alias(name)
        for name, tx_type in _TYPE_SHARES.items()
    )
    return (
        rename_log_id_columns(log)
        .filter(F.col("sender_id").isNotNull())
        .groupBy("sender_id")
        .agg(*payment_total_aggs(), *share_aggs)
        .select("sender_id", "sender_tx_count", average_amount(), *_TYPE_SHARES)
        .withColumn("log_tx_count", F.log("sender_tx_count"))
        .withColumn(
            "log_avg_amount", F.log1p(F.greatest("sender_avg_amount", F.lit(0.0)))
        )
    )


def sender_segments(
    log: DataFrame, num_segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Assign each sender a ``segment`` by clustering standardised features; labels are not used.

    K-means can converge to a poor local optimum, so it is fitted with ``num_runs`` different seeds
    and the model with the lowest training cost is used.
    """
    senders = materialize(build_sender_features(log), "sender-traits")
    profile_cols = ["sender_id", "sender_tx_count", "sender_avg_amount"]
    has_variance = F.greatest(*(F.min(name) < F.max(name) for name in SEGMENT_FEATURES))
    if not senders.agg(has_variance).first()[0]:
        # MLlib's k-means fails with fewer than two distinct points.
        return senders.select(*profile_cols, F.lit(0).alias("segment"))
    vectors = VectorAssembler(
        inputCols=list(SEGMENT_FEATURES), outputCol="traits"
    ).transform(senders)
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True).fit(
        vectors
    )
    scaled = scaler.transform(vectors)
    estimators = (
        KMeans(
            k=num_segments,
            seed=SEED + run,
            maxIter=100,
            tol=0.005,
            predictionCol="segment",
        )
        for run in range(num_runs)
    )
    models = run_concurrently(
        log.sparkSession, *(partial(kmeans.fit, scaled) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*profile_cols, "segment")
