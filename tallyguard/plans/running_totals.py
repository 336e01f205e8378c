"""Jobs that incrementally update sender profiles and hourly totals from new logs.

Both tables hold sums and counts. A merge adds a log's totals to the matching stored rows and writes
only the affected rows, so it never reads historical payments, and its result equals a full rebuild.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard import schemas
from tallyguard.operators import features, rollups
from tallyguard.operators.star import compute_log_fingerprint, with_hour
from tallyguard.sources.load_table import LOAD_NO, IncrementalTable
from tallyguard.sources.scratch import scratch_space
from tallyguard.sources.tables import read_log

_WAREHOUSE_SOURCE = "warehouse"

_SENDER_TOTALS_SCHEMA = schemas.struct(
    sender_id=schemas.STRING,
    was_stored=schemas.BOOL,
    sender_tx_count=schemas.LONG,
    amount_count=schemas.LONG,
    amount_sum=schemas.DOUBLE,
)

_HOURLY_TOTALS_SCHEMA = schemas.struct(
    step=schemas.LONG,
    tx_type=schemas.STRING,
    was_stored=schemas.BOOL,
    tx_count=schemas.LONG,
    volume=schemas.DOUBLE,
    fraud_count=schemas.LONG,
)


def store_sender_totals(facts: DataFrame, accounts: DataFrame, path: str) -> None:
    """Overwrite the table at ``path`` with per-sender totals from the warehouse."""
    totals = features.aggregate_warehouse_sender_totals(facts, accounts).dropna(
        subset="sender_id"
    )
    _initialize_table(
        IncrementalTable(facts.sparkSession, path, _SENDER_TOTALS_SCHEMA), totals
    )


def upsert_sender_profiles(spark: SparkSession, log_path: str, path: str) -> DataFrame:
    """Idempotently merge a log into the sender totals and return all profiles with a ``status``."""
    log = read_log(spark, log_path)
    merged = _merge(
        IncrementalTable(spark, path, _SENDER_TOTALS_SCHEMA),
        features.aggregate_sender_totals(features.rename_log_id_columns(log)),
        ["sender_id"],
        features.merge_total_aggs(),
        compute_log_fingerprint(log),
    )
    return merged.select("*", features.average_amount()).drop("amount_sum")


def store_hourly_totals(facts: DataFrame, dim_time: DataFrame, path: str) -> None:
    """Overwrite the table at ``path`` with hourly totals from the warehouse fact table."""
    totals = rollups.aggregate_hourly_totals(with_hour(facts, dim_time))
    _initialize_table(
        IncrementalTable(facts.sparkSession, path, _HOURLY_TOTALS_SCHEMA), totals
    )


def merge_hourly_totals(spark: SparkSession, log_path: str, path: str) -> DataFrame:
    """Idempotently merge a log into the totals by hour and type; return them with a ``status``."""
    log = read_log(spark, log_path)
    return _merge(
        IncrementalTable(spark, path, _HOURLY_TOTALS_SCHEMA),
        rollups.aggregate_hourly_totals(log),
        ["step", "tx_type"],
        rollups.merge_traffic_aggs(),
        compute_log_fingerprint(log),
    )


def _initialize_table(table: IncrementalTable, totals: DataFrame) -> None:
    table.replace(totals.withColumn("was_stored", F.lit(False)), _WAREHOUSE_SOURCE)


def _merge(
    table: IncrementalTable,
    updates: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    load_id: str,
) -> DataFrame:
    """Upsert totals; ``status`` is ``inserted``, ``updated`` or ``untouched`` for this load."""
    if load_id not in table.load_ids():
        with scratch_space(table.spark, "merge") as scratch:
            updates = scratch.keep(updates)
            existing = table.latest(*keys, among=updates.select(*keys))
            combined = updates.unionByName(existing, allowMissingColumns=True)
            was_stored = (F.count(LOAD_NO) > 0).alias("was_stored")
            table.append(combined.groupBy(*keys).agg(was_stored, *agg_exprs), load_id)
    status = (
        F.when(table.is_before(load_id), "untouched")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    merged = table.latest(*keys, as_of=load_id).withColumn("was_stored", status)
    return merged.withColumnRenamed("was_stored", "status").drop(LOAD_NO)
