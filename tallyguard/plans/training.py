"""Jobs that train, tune, promote and calibrate the fraud classifier."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.ml.calibration import fit_calibration
from tallyguard.ml.classifier import (
    DEFAULT_BOOSTING,
    BoostingSettings,
    predict,
    train_classifier,
)
from tallyguard.ml.splits import (
    count_classes,
    filter_valid_labels,
    stratified_split,
    training_quotas,
)
from tallyguard.ml.validation import PARAM_GRID, cross_validate
from tallyguard.operators.evaluation import per_class_report, compute_ranking_metrics
from tallyguard.operators.features import build_log_features
from tallyguard.sources.models import (
    load_calibration,
    load_model,
    record_decision,
    save_model,
)
from tallyguard.sources.scratch import (
    ScratchSpace,
    materialize,
    make_unique_path,
    scratch_space,
)
from tallyguard.sources.tables import write_json_records, read_features, read_log


class TrainingRun(NamedTuple):
    """A fitted classifier, the labelled rows with their ``split``, and training class counts."""

    model: PipelineModel
    rows: DataFrame
    train_sizes: tuple[int, int]

    @property
    def scored(self) -> DataFrame:
        """All rows with the ``risk_score`` and ``is_fraud`` prediction columns added."""
        return predict(self.model, self.rows)

    def held_out(self) -> DataFrame:
        """Return the scored rows of the test split."""
        return self.scored.filter(F.col("split") == "test")

    def report(self) -> DataFrame:
        """Return per-class ``train_rows`` and test confusion counts, precision, recall and F1."""
        safe_count, fraud_count = self.train_sizes
        is_safe = F.col("class_name") == schemas.CLASS_NAMES[0]
        train_rows = F.when(is_safe, safe_count).otherwise(fraud_count).cast("long")
        return per_class_report(self.held_out()).withColumn("train_rows", train_rows)


def train_and_evaluate(
    features: DataFrame,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    scratch: ScratchSpace | None = None,
) -> TrainingRun:
    """Fit on a stratified 80% training split, and score all labelled rows.

    The returned rows are materialized, and share the lifetime of ``scratch`` if it is provided.
    """
    scratch = scratch or ScratchSpace(
        make_unique_path(features.sparkSession, "labelled-features")
    )
    valid_rows = filter_valid_labels(features).drop("sender_id")
    labelled, class_counts = scratch.keep_measured(valid_rows, count_classes())
    split_df = stratified_split(labelled, seed=settings.seed, sizes=class_counts)
    train_sizes = training_quotas(class_counts)
    model = train_classifier(
        split_df.filter(F.col("split") == "train"), settings, train_sizes
    )
    return TrainingRun(model, split_df, train_sizes)


def train_model(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    report_path: str,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    scratch: ScratchSpace | None = None,
) -> TrainingRun:
    """Train on the stored feature table, and replace the saved model and its JSON report.

    Report and scores come from the model as loaded again, which is the one that scoring will use.
    """
    fitted = train_and_evaluate(read_features(spark, features_path), settings, scratch)
    save_model(fitted.model, model_path)
    run = fitted._replace(model=load_model(spark, model_path))
    write_json_records(run.report(), report_path)
    return run


def refresh_model(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    report_path: str,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> None:
    """Save the model and report via :func:`train_model`, then delete the temporary features."""
    with scratch_space(spark, "labelled-features") as scratch:
        train_model(spark, features_path, model_path, report_path, settings, scratch)


def _with_score(df: DataFrame, model: PipelineModel, score_col: str) -> DataFrame:
    return (
        predict(model, df).withColumnRenamed("risk_score", score_col).drop("is_fraud")
    )


def retrain_and_promote(
    spark: SparkSession,
    log_path: str,
    model_path: str,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train a candidate on a new log, and promote it only if it outperforms the serving model.

    The models are compared by exact ROC AUC on the same test split. The AUCs and the promotion
    decision are saved with the model. Returns them alongside each labelled row's scores from both
    models and from the model that is serving after the decision.
    """
    current_model = load_model(spark, model_path)
    features = build_log_features(read_log(spark, log_path))
    with scratch_space(spark, "retraining") as scratch:
        run = train_and_evaluate(features, settings, scratch)
        predictions = _with_score(
            _with_score(run.rows, current_model, "current"), run.model, "candidate"
        )
        scored = scratch.keep(predictions)
        model_names = ["current", "candidate"]
        test_df = scored.filter(F.col("split") == "test")
        test_scores = test_df.unpivot("isfraud", model_names, "model", "risk_score")
        auc_by_model = dict(
            compute_ranking_metrics(test_scores, ["model"])
            .select("model", "roc_area")
            .collect()
        )
        promoted = (
            None not in auc_by_model.values()
            and auc_by_model["candidate"] > auc_by_model["current"]
        )
        metrics = {
            f"{model_name}_roc_area": auc_by_model[model_name]
            for model_name in model_names
        }
        record_decision(spark, model_path, metrics, run.model if promoted else None)
        report = _with_score(
            scored, load_model(spark, model_path), "serving_score"
        ).select(
            F.col("transaction_id").alias("row_id"),
            "isfraud",
            "split",
            *(
                F.col(model_name).alias(f"{model_name}_score")
                for model_name in model_names
            ),
            "serving_score",
            *(F.lit(auc).cast("double").alias(name) for name, auc in metrics.items()),
            F.lit(promoted).alias("promoted"),
        )
        return materialize(report, "retraining-scores")


def train_final_model(
    features: DataFrame, model_path: str, settings: BoostingSettings = DEFAULT_BOOSTING
) -> None:
    """Fit on all labelled rows, with no test split, and overwrite the saved model."""
    with scratch_space(features.sparkSession, "labelled-features") as scratch:
        valid_rows = filter_valid_labels(features).drop("sender_id")
        labelled, class_counts = scratch.keep_measured(valid_rows, count_classes())
        save_model(train_classifier(labelled, settings, class_counts), model_path)


def tune_model(
    features: DataFrame,
    model_path: str,
    param_grid: Sequence[BoostingSettings] = PARAM_GRID,
) -> DataFrame:
    """Cross-validate the grid, refit and save the best model on all rows, and return the trials."""
    with scratch_space(features.sparkSession, "tuning") as scratch:
        labelled = scratch.keep(filter_valid_labels(features).drop("sender_id"))
        trials = materialize(cross_validate(labelled, param_grid), "tuning-trials")
        best_index = trials.filter("is_best").first()["candidate_no"]
        save_model(train_classifier(labelled, param_grid[best_index]), model_path)
    return trials.drop("candidate_no")


def calibrate_scores(scored: DataFrame, calibration_path: str) -> DataFrame:
    """Fit and save a calibration model, then reload it and return the calibrated scores."""
    save_model(fit_calibration(scored), calibration_path)
    calibrator = load_calibration(scored.sparkSession, calibration_path)
    return calibrator.transform(scored.select("transaction_id", "risk_score"))
