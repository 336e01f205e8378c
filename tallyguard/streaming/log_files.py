"""Streaming job: ingest each new CSV log in a directory exactly once."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyguard import schemas
from tallyguard.operators import log_parsing
from tallyguard.session import run_concurrently
from tallyguard.sources import files
from tallyguard.sources.csv_logs import read_csv_lines
from tallyguard.sources.scratch import scratch_space
from tallyguard.sources.stream_table import StreamTable
from tallyguard.streaming.runner import FILES_PER_BATCH, for_each_batch

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

_LOAD_REPORT_SCHEMA = schemas.struct(
    file_name=schemas.STRING,
    accepted_lines=schemas.LONG,
    rejected_lines=schemas.LONG,
    volume=schemas.DOUBLE,
    fraud_count=schemas.LONG,
    first_step=schemas.LONG,
    last_step=schemas.LONG,
)


class LogTables(NamedTuple):
    """Output tables for accepted rows, rejected lines and the per-file load report."""

    log: StreamTable
    quarantine: StreamTable
    report: StreamTable


def get_log_tables(spark: SparkSession, output_dir: str) -> LogTables:
    """Return the tables that :func:`ingest_log_stream` writes to ``output_dir``."""
    return LogTables(
        StreamTable(spark, output_dir, "log", schemas.INGESTED_LOG_SCHEMA),
        StreamTable(spark, output_dir, "quarantine", schemas.QUARANTINED_LINES_SCHEMA),
        StreamTable(spark, output_dir, "report", _LOAD_REPORT_SCHEMA),
    )


def ingest_log_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    trigger_interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Ingest CSV files from ``input_dir``. Files must be complete before they are moved there.

    The stream contains only the paths of new files, at most ``files_per_batch`` per micro-batch.
    Their lines are then read in parallel blocks and validated exactly as in the batch load.
    """
    files.require_exists(spark, input_dir, "watched folder")
    tables = get_log_tables(spark, output_dir)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        paths = [row["path"] for row in batch_df.collect()]
        if not paths:
            return
        with scratch_space(spark, "arrivals") as scratch:
            lines_df = read_csv_lines(spark, input_dir, paths, scratch)
            parsed_df = scratch.keep(
                log_parsing.parse_and_validate_lines(lines_df, scratch)
            )

            def write_accepted() -> None:
                first_id = tables.log.row_count()
                tables.log.append(
                    log_parsing.get_accepted_rows(parsed_df, scratch, first_id), load_id
                )

            def write_rejected() -> None:
                tables.quarantine.append(log_parsing.rejected_lines(parsed_df), load_id)

            run_concurrently(spark, write_accepted, write_rejected)
            tables.report.append(
                log_parsing.build_load_report(lines_df, parsed_df), load_id
            )

    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.load(
        input_dir, maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return for_each_batch(
        files_df.select("path"), output_dir, write_batch, trigger_interval
    )
