"""Run the payment jobs from the command line."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyguard import schemas
from tallyguard.errors import JobError
from tallyguard.ml.classifier import DEFAULT_BOOSTING, BoostingSettings
from tallyguard.plans import (
    features,
    ingest,
    refresh,
    reports,
    scoring,
    training,
    warehouse,
)
from tallyguard.session import build_session
from tallyguard.sources.models import read_latest_decision
from tallyguard.sources.tables import write_table
from tallyguard.streaming import log_files, payments, requests
from tallyguard.streaming.runner import watch_folder

Job = Callable[[SparkSession, argparse.Namespace], object]

# Maximum number of rows a command prints. Full results are written to its output paths.
_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyguard").setLevel(logging.INFO)
    try:
        result = args.job(SparkSession.getActiveSession() or build_session(), args)
    except JobError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, dict):
        print(json.dumps(result))
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``job`` to its handler."""
    parser = argparse.ArgumentParser(prog="tallyguard", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        usage: str, summary: str, job: Job, *parents: argparse.ArgumentParser
    ) -> None:
        name, *positionals = usage.split()
        command = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        command.set_defaults(job=job)
        for positional in positionals:
            command.add_argument(positional)

    _add_batch_commands(add)
    _add_report_commands(add)
    _add_stream_commands(add)
    return parser


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _add_batch_commands(add: Callable[..., None]) -> None:
    sampling = argparse.ArgumentParser(add_help=False)
    sampling.add_argument(
        "--sample-size", type=int, help="load only this many rows from the start"
    )
    boosting = argparse.ArgumentParser(add_help=False)
    boosting.add_argument("--trees", type=int, default=DEFAULT_BOOSTING.trees)
    boosting.add_argument("--depth", type=int, default=DEFAULT_BOOSTING.depth)
    boosting.add_argument(
        "--learning-rate", type=float, default=DEFAULT_BOOSTING.learning_rate
    )
    boosting.add_argument(
        "--rows-per-class",
        type=int,
        default=DEFAULT_BOOSTING.rows_per_class,
        help="fit on a draw of about this many rows of each class; 0 for all",
    )

    def settings(args: argparse.Namespace) -> BoostingSettings:
        row_limit = args.rows_per_class or None
        return BoostingSettings(
            args.trees, args.depth, args.learning_rate, rows_per_class=row_limit
        )

    def train(spark: SparkSession, args: argparse.Namespace) -> None:
        training.refresh_model(
            spark, args.features, args.model, args.report, settings(args)
        )
        _show(spark.read.json(args.report))

    def retrain(spark: SparkSession, args: argparse.Namespace) -> dict:
        training.retrain_and_promote(spark, args.log, args.model, settings(args))
        return read_latest_decision(spark, args.model)

    add(
        "refresh csv output",
        "Run every job from raw CSV logs, resuming a stopped run.",
        lambda s, a: _show(
            refresh.full_refresh(s, a.csv, a.output, a.sample_size, settings(a))
        ),
        sampling,
        boosting,
    )
    add(
        "ingest csv log quarantine",
        "Load CSV logs into a typed table, setting bad lines aside.",
        lambda s, a: ingest.ingest_logs(s, a.csv, a.log, a.quarantine),
    )
    add(
        "warehouse log warehouse",
        "Build the star schema from a typed log.",
        lambda s, a: warehouse.build_warehouse(s, a.log, a.warehouse, a.sample_size),
        sampling,
    )
    add(
        "csv-warehouse csv warehouse quarantine",
        "Build the star schema straight from CSV logs, setting bad lines aside.",
        lambda s, a: warehouse.build_warehouse_from_csv(
            s, a.csv, a.warehouse, a.quarantine, a.sample_size
        ),
        sampling,
    )
    add(
        "append log warehouse",
        "Add a typed log to the warehouse, once.",
        lambda s, a: warehouse.append_log(s, a.log, a.warehouse),
    )
    add(
        "features warehouse features",
        "Write the feature table.",
        lambda s, a: features.build_feature_table(s, a.warehouse, a.features),
    )
    add(
        "profiles warehouse profiles",
        "Write the sender profiles that scoring looks up.",
        lambda s, a: features.build_profile_table(s, a.warehouse, a.profiles),
    )
    add(
        "train features model report",
        "Train, evaluate and save the classifier.",
        train,
        boosting,
    )
    add(
        "retrain log model",
        "Train on a new log, and replace the serving model only with a better one.",
        retrain,
        boosting,
    )
    add(
        "limits profiles model limits",
        "Write how much each sender can pay before the model says danger.",
        lambda s, a: scoring.store_risk_limits(s, a.profiles, a.model, a.limits),
    )
    add(
        "score requests profiles model replies",
        "Answer a table of requests.",
        lambda s, a: scoring.score_request_table(
            s, a.requests, a.profiles, a.model, a.replies
        ),
    )
    add(
        "score-log log model scores",
        "Score every payment of a typed log.",
        lambda s, a: scoring.score_log(s, a.log, a.model, a.scores),
    )


def _add_report_commands(add: Callable[..., None]) -> None:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", help="write the whole result there, as Parquet")

    def sql(spark: SparkSession, args: argparse.Namespace) -> None:
        result = reports.query_warehouse(spark, args.warehouse, args.statement)
        _show(write_table(result, args.output) if args.output else result)

    add(
        "stats log stats",
        "Write the statistics document.",
        lambda s, a: reports.publish_stats(s, a.log, a.stats),
    )
    add(
        "csv-stats csv stats",
        "Write the statistics document straight from CSV logs.",
        lambda s, a: reports.publish_csv_stats(s, a.csv, a.stats),
    )
    add(
        "dashboard stats",
        "Print the dashboard's figures.",
        lambda s, a: _show(reports.load_dashboard_metrics(s, a.stats)),
    )
    add(
        "recent warehouse records",
        "Write and print the latest transactions.",
        lambda s, a: _show(reports.publish_recent(s, a.warehouse, a.records)),
    )
    add(
        "export warehouse records",
        "Write all transactions as JSON records.",
        lambda s, a: reports.export_warehouse(s, a.warehouse, a.records),
    )
    add(
        "senders warehouse records",
        "Write and print the first senders, as choices for a risk check.",
        lambda s, a: _show(reports.publish_senders(s, a.warehouse, a.records)),
    )
    add(
        "sender warehouse records sender_id",
        "Write and print the feature rows of one sender.",
        lambda s, a: _show(
            reports.publish_sender_history(s, a.warehouse, a.records, a.sender_id)
        ),
    )
    add(
        "balances warehouse history",
        "Write each account's balance history.",
        lambda s, a: warehouse.store_balance_history(s, a.warehouse, a.history),
    )
    add(
        "verdicts replies verdicts",
        "Write and print the percentage and verdict of stored batch or stream replies.",
        lambda s, a: _show(scoring.publish_verdicts(s, a.replies, a.verdicts)),
    )
    add(
        "sql warehouse statement",
        "Query dim_account, dim_time and fact_transaction.",
        sql,
        output,
    )


def _add_stream_commands(add: Callable[..., None]) -> None:
    trigger = argparse.ArgumentParser(add_help=False)
    trigger.add_argument(
        "--interval", help="keep running, with a batch every e.g. '10 seconds'"
    )
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument("--format", choices=["parquet", "json"], default="parquet")

    def load_payments(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
        log = watch_folder(spark, args.inbox, schemas.LOG_SCHEMA, args.format)
        return payments.feed_warehouse(log, args.warehouse, args.interval)

    def score(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
        stream = watch_folder(spark, args.inbox, schemas.REQUESTS_SCHEMA, args.format)
        return requests.score_stream(
            stream, args.profiles, args.model, args.output, args.interval
        )

    add(
        "stream-ingest inbox output",
        "Load each CSV log that arrives in a folder.",
        lambda s, a: log_files.ingest_log_stream(s, a.inbox, a.output, a.interval),
        trigger,
    )
    add(
        "stream-warehouse inbox warehouse",
        "Load new payments.",
        load_payments,
        trigger,
        source,
    )
    add(
        "stream-score inbox profiles model output",
        "Score new requests.",
        score,
        trigger,
        source,
    )
