"""Parse CSV log lines into typed payments and rejected lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.functions import csv_fields
from tallyguard.functions.labels import is_labelled_fraud
from tallyguard.functions.money import money_sum
from tallyguard.functions.numbers import parse_amount, parse_integer
from tallyguard.operators.lookup import lookup_join
from tallyguard.operators.ordering import with_cumulative_counts, slice_by_range
from tallyguard.sources.scratch import ScratchSpace

_NUMERIC_COLUMNS = ("step", *schemas.MONEY_COLUMNS, "isfraud")
_LINES_PER_CHUNK = 100_000


def parse_and_validate_lines(lines: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Parse and validate each data line using its file's header, skipping headers and blank lines.

    An accepted line has the log columns populated and a null ``reason``. A rejected line keeps
    its ``line_text`` and gets the first reason that applies: ``bad_header``, ``bad_quote``,
    ``field_count``, or ``bad_number`` with the offending column in ``bad_column``.
    """
    first_line = F.min(F.struct("line_no", "line_text")).alias("first")
    header_lines = (
        lines.groupBy("file_name").agg(first_line).select("file_name", "first.*")
    )
    headers = scratch.keep(_parse_headers(header_lines))
    text = csv_fields.strip_carriage_return(F.col("line_text"))
    tokenized = (
        lookup_join(lines, headers, "file_name", salt_by="line_no")
        .filter((F.col("line_no") != F.col("header_no")) & (F.trim(text) != ""))
        .withColumn("text", text)
        .withColumn("fields", csv_fields.split_fields(F.col("text")))
    )
    columns = list(schemas.CSV_COLUMN_NAMES)
    parsed_lines = (
        tokenized.withColumns(
            {f"{c}_text": _get_field(index) for index, c in enumerate(columns)}
        )
        .withColumns({c: _parse_value(c) for c in columns})
        .withColumn(
            "bad_column",
            F.coalesce(*(_name_if_unparseable(c) for c in _NUMERIC_COLUMNS)),
        )
        .withColumn("reason", _rejection_reason())
    )
    is_accepted = F.col("reason").isNull()
    return parsed_lines.select(
        "file_name",
        "line_no",
        *(F.when(is_accepted, F.col(name)).alias(name) for name in columns),
        "reason",
        F.when(F.col("reason") == "bad_number", F.col("bad_column")).alias(
            "bad_column"
        ),
        F.when(~is_accepted, F.col("line_text")).alias("line_text"),
    )


def get_accepted_rows(
    parsed_lines: DataFrame, scratch: ScratchSpace, first_id: int = 0
) -> DataFrame:
    """Return accepted lines with a sequential ``row_id`` from ``first_id``, by file name and line.

    Files are split into chunks by line number. To avoid a global sort, cumulative chunk sizes give
    each chunk's offset, and lines are numbered within their chunk.
    """
    chunk_key = F.struct(
        "file_name", F.floor(F.col("line_no") / _LINES_PER_CHUNK).alias("number")
    )
    chunked = parsed_lines.filter(F.col("reason").isNull()).withColumn(
        "piece", chunk_key
    )
    chunk_sizes = slice_by_range(chunked.groupBy("piece").count(), "piece", scratch)
    chunk_offsets = with_cumulative_counts(chunk_sizes, ["piece"], ["count"]).select(
        "piece", (F.col("count_so_far") - F.col("count") + first_id).alias("start")
    )
    index_in_chunk = (
        F.row_number().over(Window.partitionBy("piece").orderBy("line_no")) - 1
    )
    numbered = chunked.join(chunk_offsets, "piece").withColumn(
        "row_id", F.col("start") + index_in_chunk
    )
    return numbered.select(*schemas.INGESTED_LOG_SCHEMA.names)


def rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their reasons, so the supplier can resubmit them."""
    return parsed_lines.filter(F.col("reason").isNotNull()).select(
        *schemas.QUARANTINED_LINES_SCHEMA.names
    )


def build_load_report(lines: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Summarise accepted and rejected lines per file, including files with no data lines."""
    file_stats = parsed_lines.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted_lines"),
        F.count("reason").alias("rejected_lines"),
        money_sum("amount").alias("volume"),
        F.count_if(is_labelled_fraud()).alias("fraud_count"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )
    report = lines.select("file_name").distinct().join(file_stats, "file_name", "left")
    return report.fillna(
        0, ["accepted_lines", "rejected_lines", "volume", "fraud_count"]
    )


def build_delivery_report(report: DataFrame, delivery_key: Column) -> DataFrame:
    """Roll up :func:`build_load_report` output by ``delivery_key``, for multi-file logs."""
    return report.groupBy(delivery_key.alias("file_name")).agg(
        F.sum("accepted_lines").alias("accepted_lines"),
        F.sum("rejected_lines").alias("rejected_lines"),
        money_sum("volume").alias("volume"),
        F.sum("fraud_count").alias("fraud_count"),
        F.min("first_step").alias("first_step"),
        F.max("last_step").alias("last_step"),
    )


def _parse_headers(headers: DataFrame) -> DataFrame:
    """Parse headers. ``places`` holds each required column's 1-based position, or 0 if absent."""
    text = csv_fields.strip_byte_order_mark(
        csv_fields.strip_carriage_return(F.col("line_text"))
    )
    positions = (
        F.array_position("names", name).cast("int")
        for name in schemas.CSV_COLUMN_NAMES.values()
    )
    return headers.withColumn("names", csv_fields.split_fields(text)).select(
        "file_name",
        F.col("line_no").alias("header_no"),
        F.array_size("names").alias("width"),
        F.array(*positions).alias("places"),
    )


def _get_field(index: int) -> Column:
    return F.get("fields", F.col("places")[index] - 1)


def _is_present(name: str) -> Column:
    return ~F.col(f"{name}_text").isin("", "NaN")


def _parse_value(name: str) -> Column:
    text = F.col(f"{name}_text")
    data_type = schemas.LOG_SCHEMA[name].dataType
    if name in schemas.MONEY_COLUMNS:
        return parse_amount(text)
    if name in _NUMERIC_COLUMNS:
        return parse_integer(text, data_type)
    return F.when(_is_present(name), text)


def _name_if_unparseable(name: str) -> Column:
    return F.when(
        F.col(name).isNull() & _is_present(name), schemas.CSV_COLUMN_NAMES[name]
    )


def _rejection_reason() -> Column:
    return (
        F.when(F.coalesce(F.array_min("places"), F.lit(0)) == 0, "bad_header")
        .when(F.col("fields").isNull(), "bad_quote")
        .when(F.array_size("fields") != F.col("width"), "field_count")
        .when(F.col("bad_column").isNotNull(), "bad_number")
    )
