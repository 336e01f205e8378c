"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallyguard import schemas
from tallyguard.sources import files
from tallyguard.sources.tables import read_log, read_requests, read_table


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table in the data directory."""
    return files.join_path(data_dir, f"{table_name}.parquet")


def payment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed log of new payments."""
    return read_log(spark, get_table_path(data_dir, "payment_log"))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw scoring requests, which may include duplicate deliveries."""
    return read_requests(spark, get_table_path(data_dir, "score_requests"))


def stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table from a previous warehouse load."""
    return read_table(
        spark,
        get_table_path(data_dir, "stored_facts"),
        schemas.FACT_TRANSACTION_SCHEMA,
        "fact table",
    )


def stored_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the account dimension for the stored facts."""
    path = get_table_path(data_dir, "stored_accounts")
    return read_table(spark, path, schemas.DIM_ACCOUNT_SCHEMA, "account dimension")


def stored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the time dimension for the stored facts."""
    return read_table(
        spark,
        get_table_path(data_dir, "stored_hours"),
        schemas.DIM_TIME_SCHEMA,
        "time dimension",
    )


def past_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the risk scores that a previous model assigned to the stored facts."""
    return read_table(
        spark,
        get_table_path(data_dir, "past_scores"),
        schemas.SCORES_SCHEMA,
        "score table",
    )
