"""Model persistence and versioning.

A classifier's directory may also contain later ``versions`` and their promotion ``decisions``. The
latest decision identifies the active version. It is written last and atomically, so readers always
load a complete model, even if a promotion was interrupted.
"""

import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from tallyguard.sources import files


def save_model(model: MLWritable, path: str) -> None:
    """Overwrite the model at ``path``. A classifier is saved together with its encoder."""
    allowed_pattern = "metadata|stages|data|versions|decisions"
    files.require_safe_to_overwrite(SparkSession.active(), path, allowed_pattern)
    model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the active version of the fraud classifier at ``path``."""
    files.require_exists(spark, path, "fraud model")
    version = read_latest_decision(spark, path).get("version")
    return PipelineModel.load(
        files.join_path(path, "versions", version) if version else path
    )


def read_latest_decision(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return the latest decision written by :func:`record_decision`, or ``{}`` if there is none."""
    return files.read_latest_marker(spark, files.join_path(path, "decisions"))


def record_decision(
    spark: SparkSession,
    path: str,
    metrics: Mapping[str, Any],
    promoted_model: PipelineModel | None,
) -> None:
    """Record model comparison metrics and, if given, make ``promoted_model`` the active version."""
    version = read_latest_decision(spark, path).get("version")
    folder = files.join_path(path, "decisions")
    if promoted_model:
        version = uuid.uuid4().hex
        promoted_model.save(files.join_path(path, "versions", version))
    decision = {**metrics, "promoted": promoted_model is not None, "version": version}
    files.publish_note(
        spark, folder, f"{len(files.list_visible_names(spark, folder)):010d}", decision
    )


def load_calibration(spark: SparkSession, path: str) -> IsotonicRegressionModel:
    """Load the calibration model that maps risk scores to fraud probabilities."""
    files.require_exists(spark, path, "score calibration")
    return IsotonicRegressionModel.load(path)
