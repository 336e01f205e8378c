"""Batch job that rebuilds all outputs from raw CSV logs and can resume an interrupted run."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.functions.money import money_sum
from tallyguard.functions.numbers import sum_or_zero
from tallyguard.functions.records import union_all
from tallyguard.ml.classifier import DEFAULT_BOOSTING, BoostingSettings
from tallyguard.plans.features import build_feature_table, build_profile_table
from tallyguard.plans.ingest import ingest_logs
from tallyguard.plans.reports import publish_stats
from tallyguard.plans.training import refresh_model
from tallyguard.plans.warehouse import build_warehouse
from tallyguard.sources import files
from tallyguard.sources.tables import read_features, read_json_records, read_stats
from tallyguard.sources.warehouse import read_warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outputs:
    """Output paths of a full refresh."""

    log: str
    quarantine: str
    warehouse: str
    features: str
    profiles: str
    model: str
    model_report: str
    stats: str
    progress: str

    @classmethod
    def under(cls, base_dir: str) -> "Outputs":
        """Build the output paths under ``base_dir``, each named after its field."""
        return cls(*(files.join_path(base_dir, field.name) for field in fields(cls)))


def full_refresh(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    sample_size: int | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Run all stages in order, each reading persisted upstream output, and summarise the results.

    A stage is marked complete only after its last write. A restart with the same files and
    settings skips completed stages and overwrites any partial output of the interrupted stage.
    ``sample_size`` limits the warehouse, features and model; statistics cover the whole log.
    """
    files.require_exists(spark, csv_path, "CSV log")
    paths = Outputs.under(output_dir)
    stages: dict[str, Callable[[], object]] = {
        "ingest": partial(ingest_logs, spark, csv_path, paths.log, paths.quarantine),
        "warehouse": partial(
            build_warehouse, spark, paths.log, paths.warehouse, sample_size
        ),
        "features": partial(
            build_feature_table, spark, paths.warehouse, paths.features
        ),
        "profiles": partial(
            build_profile_table, spark, paths.warehouse, paths.profiles
        ),
        "model": partial(
            refresh_model,
            spark,
            paths.features,
            paths.model,
            paths.model_report,
            settings,
        ),
        "stats": partial(publish_stats, spark, paths.log, paths.stats),
    }
    input_digest = files.compute_listing_digest(spark, csv_path)
    run_config = {"input": input_digest, "sample_size": sample_size, **asdict(settings)}
    progress = files.read_latest_marker(spark, paths.progress)
    completed_stages = progress["finished"] if progress.get("run") == run_config else []

    def save_progress() -> None:
        marker_name = f"{len(files.list_visible_names(spark, paths.progress)):010d}"
        files.publish_note(
            spark,
            paths.progress,
            marker_name,
            {"run": run_config, "finished": completed_stages},
        )

    # Save before writing any output, so a stale marker cannot mark overwritten output as complete.
    save_progress()
    for name, stage in stages.items():
        if name in completed_stages:
            logger.info("Skipping finished stage %s", name)
            continue
        logger.info("Running stage %s", name)
        stage()
        completed_stages.append(name)
        save_progress()
    return describe_outputs(spark, paths)


def describe_outputs(spark: SparkSession, paths: Outputs) -> DataFrame:
    """Compute row counts and control totals by reading back the written outputs."""
    warehouse = read_warehouse(spark, paths.warehouse)
    row_count = F.count("*").alias("row_count")
    control_totals = [
        money_sum("amount").alias("amount_total"),
        sum_or_zero("isfraud").alias("fraud_total"),
    ]
    report_schema = schemas.struct(train_rows=schemas.LONG, support=schemas.LONG)
    report = read_json_records(spark, paths.model_report, report_schema, "model report")
    summaries = {
        "fact_transaction": warehouse.facts.agg(row_count, *control_totals),
        "dim_account": warehouse.accounts.agg(row_count),
        "dim_time": warehouse.hours.agg(row_count),
        "features": read_features(spark, paths.features).agg(
            row_count, *control_totals
        ),
        "train_rows": report.agg(F.sum("train_rows").alias("row_count")),
        "test_rows": report.agg(F.sum("support").alias("row_count")),
        "stats": read_stats(spark, paths.stats).select(
            F.col("kpis.total_transactions").alias("row_count"),
            F.col("kpis.total_volume").alias("amount_total"),
            F.col("kpis.total_fraud").alias("fraud_total"),
        ),
    }
    named_summaries = (
        df.select(F.lit(name).alias("output_name"), "*")
        for name, df in summaries.items()
    )
    return union_all(named_summaries)
