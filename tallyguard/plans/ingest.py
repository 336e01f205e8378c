"""Batch job that ingests CSV payment logs into a typed table and quarantines invalid lines."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyguard.functions.records import union_all
from tallyguard.operators.log_parsing import (
    get_accepted_rows,
    parse_and_validate_lines,
    rejected_lines,
)
from tallyguard.session import run_concurrently
from tallyguard.sources.csv_logs import read_log_lines
from tallyguard.sources.scratch import make_unique_path, scratch_space
from tallyguard.sources.tables import write_table


class IngestResult(NamedTuple):
    """The two output tables of an ingestion run. Every data line is in exactly one of them."""

    log: DataFrame
    quarantine: DataFrame


def ingest_logs(
    spark: SparkSession, csv_path: str, log_path: str, quarantine_path: str
) -> IngestResult:
    """Overwrite the typed log and the quarantine table with the contents of ``csv_path``."""
    with scratch_space(spark, "ingest") as scratch:
        parsed_lines = scratch.keep(
            parse_and_validate_lines(read_log_lines(spark, csv_path, scratch), scratch)
        )
        output_tables = run_concurrently(
            spark,
            lambda: write_table(get_accepted_rows(parsed_lines, scratch), log_path),
            partial(write_table, rejected_lines(parsed_lines), quarantine_path),
        )
    return IngestResult(*output_tables)


def validate_logs(
    spark: SparkSession, csv_path: str, quarantine_path: str
) -> DataFrame:
    """Validate CSV logs without ingesting them, overwriting only the quarantine table."""
    with scratch_space(spark, "screen") as scratch:
        parsed_lines = parse_and_validate_lines(
            read_log_lines(spark, csv_path, scratch), scratch
        )
        return write_table(rejected_lines(scratch.keep(parsed_lines)), quarantine_path)


def read_transactions(spark: SparkSession, csv_path: str) -> DataFrame:
    """Ingest CSV logs to scratch paths and return every data line, accepted or rejected.

    Accepted lines have a ``row_id`` and the log columns. Rejected lines have nulls in those
    columns and populate ``reason``, ``bad_column`` and ``line_text`` instead.
    """
    scratch_paths = make_unique_path(spark, "transactions"), make_unique_path(
        spark, "rejected-lines"
    )
    return union_all(ingest_logs(spark, csv_path, *scratch_paths))
