"""Estimate classifier performance with cross-validation and out-of-time backtesting."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.functions.records import union_all
from tallyguard.ml.classifier import (
    DEFAULT_BOOSTING,
    BoostingSettings,
    predict,
    train_classifier,
    train_classifiers,
)
from tallyguard.ml.splits import filter_valid_labels, stratified_folds
from tallyguard.operators.evaluation import compute_ranking_metrics
from tallyguard.operators.features import STRING_FILL_VALUE
from tallyguard.operators.history import build_point_in_time_features
from tallyguard.session import run_concurrently
from tallyguard.sources.scratch import materialize, scratch_space

# Default hyperparameter grid, simplest first. Small ensembles are enough to rank the candidates.
PARAM_GRID = tuple(
    replace(DEFAULT_BOOSTING, trees=20, depth=depth, learning_rate=rate)
    for depth, rate in product((3, 6), (0.1, 0.3))
)

# Above this, one fold saturates the cores. Folds then run sequentially, since each fit caches rows.
_SATURATION_ROWS_PER_CORE = 50_000


def cross_validate(
    labelled: DataFrame,
    candidates: Sequence[BoostingSettings] = PARAM_GRID,
    num_folds: int = 3,
) -> DataFrame:
    """Compute each candidate's mean held-out ROC AUC on the same stratified folds.

    Every fit learns its own type categories and class weights. ``candidate_no`` is an index into
    ``candidates``, and ``is_best`` marks the highest AUC, with ties going to the earlier candidate.
    """
    with_folds = stratified_folds(labelled, num_folds)

    def score_fold(fold: int) -> DataFrame:
        models = train_classifiers(with_folds.filter(F.col("fold") != fold), candidates)
        held_out = with_folds.filter(F.col("fold") == fold)
        score_cols = [f"_score_{index}" for index in range(len(models))]
        for name, model in zip(score_cols, models):
            held_out = predict(model, held_out).withColumnRenamed("risk_score", name)
        scores = F.posexplode(F.array(*score_cols)).alias("candidate_no", "risk_score")
        return held_out.select("fold", "isfraud", scores)

    spark = labelled.sparkSession
    fold_tasks = [partial(score_fold, fold) for fold in range(num_folds)]
    if (
        labelled.count()
        > _SATURATION_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    ):
        all_scores = union_all([task() for task in fold_tasks])
    else:
        all_scores = union_all(run_concurrently(spark, *fold_tasks))
    candidate_no = F.col("candidate_no")
    summary = (
        compute_ranking_metrics(all_scores, ["candidate_no", "fold"])
        .groupBy(candidate_no)
        .agg(
            F.sum("n").alias("rows_scored"),
            F.sum("fraud_count").alias("frauds_scored"),
            F.avg("roc_area").alias("mean_roc_area"),
        )
    )
    rank = F.row_number().over(Window.orderBy(F.desc("mean_roc_area"), candidate_no))
    return summary.select(
        candidate_no,
        F.lit([c.depth for c in candidates])[candidate_no].alias("tree_depth"),
        F.lit([round(c.learning_rate * 100) for c in candidates])[candidate_no].alias(
            "rate_pct"
        ),
        *summary.columns[1:],
        (rank == 1).alias("is_best"),
    )


def cutoff_step(df: DataFrame, percent: int) -> int | None:
    """Return the earliest step at which the cumulative row count reaches ``percent`` of the total."""
    # The unpartitioned windows only process one row per hour.
    cumulative_count = F.sum("count").over(Window.orderBy("step"))
    reached_cutoff = (
        cumulative_count * 100 >= F.sum("count").over(Window.partitionBy()) * percent
    )
    hourly_counts = df.groupBy("step").count().withColumn("reached", reached_cutoff)
    return hourly_counts.filter("reached").agg(F.min("step")).first()[0]


def out_of_time_backtest(
    log: DataFrame,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    training_percent: int = 80,
) -> DataFrame:
    """Train on earlier hours and score later ones, using point-in-time features to avoid leakage."""
    with scratch_space(log.sparkSession, "backtest") as scratch:
        features = build_point_in_time_features(log).fillna(
            STRING_FILL_VALUE, "tx_type"
        )
        labelled = scratch.keep(filter_valid_labels(features))
        cutoff = F.lit(cutoff_step(labelled, training_percent)).cast("long")
        model = train_classifier(labelled.filter(F.col("step") <= cutoff), settings)
        predictions = predict(model, labelled.filter(F.col("step") > cutoff)).select(
            "transaction_id",
            cutoff.alias("cutoff_step"),
            "isfraud",
            "risk_score",
            "is_fraud",
        )
        return materialize(predictions, "backtest-scores")
