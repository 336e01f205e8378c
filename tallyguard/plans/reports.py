"""Batch jobs that publish the dashboard's statistics and listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.operators import features, listings, log_parsing, sketches, stats
from tallyguard.sources.csv_logs import read_log_lines
from tallyguard.sources.scratch import scratch_space
from tallyguard.sources.tables import (
    write_json_records,
    read_log,
    read_stats,
    read_table,
    write_stats,
    write_table,
)
from tallyguard.sources.warehouse import Warehouse, read_warehouse, register_views


def publish_stats(spark: SparkSession, log_path: str, stats_path: str) -> DataFrame:
    """Summarise a whole log into the statistics document, and return it as stored."""
    write_stats(
        stats.build_stats_document(
            stats.aggregate_type_totals(read_log(spark, log_path))
        ),
        stats_path,
    )
    return read_stats(spark, stats_path)


def publish_csv_stats(
    spark: SparkSession, csv_path: str, stats_path: str
) -> dict[str, int]:
    """Write the statistics document straight from raw CSV logs, and report the rejected lines."""
    with scratch_space(spark, "csv-stats") as scratch:
        parsed_lines = log_parsing.parse_and_validate_lines(
            read_log_lines(spark, csv_path, scratch), scratch
        )
        lines, rejected_count = scratch.keep_measured(
            parsed_lines.select("tx_type", "amount", "isfraud", "reason"),
            F.count("reason"),
        )
        totals = stats.aggregate_type_totals(lines.filter(F.col("reason").isNull()))
        write_stats(stats.build_stats_document(totals), stats_path)
    return {"rejected_lines": rejected_count}


def load_dashboard_metrics(spark: SparkSession, stats_path: str) -> DataFrame:
    """Load the dashboard metrics using only the stored statistics document."""
    return stats.build_dashboard_metrics(read_stats(spark, stats_path))


def publish_recent(
    spark: SparkSession, warehouse_path: str, records_path: str, limit: int = 20
) -> DataFrame:
    """Write the latest transactions as JSON and return the written records."""
    register_views(read_warehouse(spark, warehouse_path))
    facts = spark.table("fact_transaction")
    dim_account = spark.table("dim_account")
    # A plain snapshot has no metadata recording its maximum id.
    next_id = Warehouse(spark, warehouse_path).facts.next_key("transaction_id") or None
    recent_transactions = listings.get_recent_transactions(
        facts, dim_account, limit, next_id
    )
    return write_json_records(recent_transactions, records_path)


def publish_senders(
    spark: SparkSession, warehouse_path: str, records_path: str, limit: int = 1000
) -> DataFrame:
    """Write the senders available for a risk check as JSON and return the written records."""
    warehouse = read_warehouse(spark, warehouse_path)
    return write_json_records(
        listings.get_first_senders(warehouse.facts, warehouse.accounts, limit),
        records_path,
    )


def publish_sender_history(
    spark: SparkSession, warehouse_path: str, records_path: str, sender_id: str
) -> DataFrame:
    """Write all feature rows for one sender as JSON and return the written records."""
    warehouse = read_warehouse(spark, warehouse_path)
    history = features.get_sender_history(
        warehouse.facts, warehouse.accounts, sender_id
    )
    return write_json_records(history, records_path)


def export_warehouse(
    spark: SparkSession, warehouse_path: str, records_path: str
) -> DataFrame:
    """Export all transactions as flat JSON and return the written records."""
    records = listings.build_transaction_records(read_warehouse(spark, warehouse_path))
    return write_json_records(records, records_path)


def store_daily_sketches(
    spark: SparkSession, log_path: str, sketches_path: str
) -> None:
    """Overwrite the daily HLL sketches of senders and receivers."""
    write_table(
        sketches.build_daily_account_sketches(read_log(spark, log_path)), sketches_path
    )


def report_active_accounts(spark: SparkSession, sketches_path: str) -> DataFrame:
    """Estimate active accounts per day, per week and overall using only the stored sketches."""
    daily_sketches = read_table(
        spark, sketches_path, sketches.DAILY_SKETCHES_SCHEMA, "table of daily summaries"
    )
    return sketches.estimate_active_accounts(daily_sketches)


def query_warehouse(
    spark: SparkSession, warehouse_path: str, statement: str
) -> DataFrame:
    """Run SQL over ``dim_account``, ``dim_time`` and ``fact_transaction``."""
    register_views(read_warehouse(spark, warehouse_path))
    return spark.sql(statement)
