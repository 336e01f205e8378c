"""Storage for the star schema: an account dimension, a time dimension and a fact table."""

import uuid
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyguard import schemas
from tallyguard.errors import JobError, MissingInputError
from tallyguard.session import run_concurrently
from tallyguard.sources import files
from tallyguard.sources.load_table import LOAD_NO, IncrementalTable
from tallyguard.sources.stream_table import StreamTable, is_stream_output
from tallyguard.sources.tables import read_table

# Directory and view names of the three tables, in StarSchema field order.
TABLE_NAMES = ("dim_account", "dim_time", "fact_transaction")

# The same tables as a plain Parquet snapshot, the format exported by external systems.
SNAPSHOT_TABLES = {
    "stored_accounts.parquet": schemas.DIM_ACCOUNT_SCHEMA,
    "stored_hours.parquet": schemas.DIM_TIME_SCHEMA,
    "stored_facts.parquet": schemas.FACT_TRANSACTION_SCHEMA,
}

_ACCOUNT_KEYS = ("sender_account_key", "receiver_account_key")


class StarSchema(NamedTuple):
    """The dimension and fact tables of the warehouse."""

    accounts: DataFrame
    hours: DataFrame
    facts: DataFrame


def get_account_table(spark: SparkSession, path: str) -> IncrementalTable:
    """Return the account dimension table at ``path``."""
    return IncrementalTable(spark, path, schemas.DIM_ACCOUNT_SCHEMA, ["account_key"])


class Warehouse:
    """A warehouse in the directory ``path``, which need not exist yet.

    Every load writes both dimensions before its facts to preserve referential integrity.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        accounts, hours, facts = TABLE_NAMES
        self.spark = spark
        self.path = path
        self.accounts = self._table(accounts, schemas.DIM_ACCOUNT_SCHEMA, "account_key")
        self.hours = self._table(hours, schemas.DIM_TIME_SCHEMA, "time_key")
        self.facts = self._table(
            facts,
            schemas.FACT_TRANSACTION_SCHEMA,
            "transaction_id",
            "time_key",
            *_ACCOUNT_KEYS,
        )

    def require_whole(self) -> None:
        """Raise unless fact loads exist and each is also committed in both dimensions."""
        fact_load_ids = set(self.facts.load_ids())
        if not fact_load_ids:
            raise MissingInputError(f"The warehouse is missing: {self.path}")
        if not fact_load_ids <= set(self.accounts.load_ids()) & set(
            self.hours.load_ids()
        ):
            raise MissingInputError(
                f"A rebuild of the warehouse did not finish: {self.path}"
            )

    def row_counts(self) -> dict[str, int]:
        """Return row counts by table name."""
        tables = (self.accounts, self.hours, self.facts)
        return {name: table.row_count() for name, table in zip(TABLE_NAMES, tables)}

    def next_account_key(self) -> int:
        """Return the next unused account key, skipping keys referenced only by orphaned facts."""
        return max(
            self.accounts.next_key("account_key"), self.facts.next_key(*_ACCOUNT_KEYS)
        )

    def next_time_key(self) -> int:
        """Return the next unused time key, skipping keys referenced only by orphaned facts."""
        return max(self.hours.next_key("time_key"), self.facts.next_key("time_key"))

    def _table(
        self, name: str, schema: StructType, *tracked: str
    ) -> IncrementalTable | StreamTable:
        return IncrementalTable(
            self.spark, files.join_path(self.path, name), schema, tracked
        )


class StreamingWarehouse(Warehouse):
    """A warehouse written by a single stream. Its tables are compacted, and it is never rebuilt."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if not set(files.list_visible_names(spark, path)).isdisjoint(
            [*TABLE_NAMES, *SNAPSHOT_TABLES]
        ):
            raise JobError(
                f"A stream cannot share {path} with a warehouse that was loaded whole"
            )
        super().__init__(spark, path)

    def require_whole(self) -> None:
        """Raise unless at least one batch has been committed."""
        if not self.facts.batch_count():
            raise MissingInputError(f"The warehouse is missing: {self.path}")

    def _table(self, name: str, schema: StructType, *tracked: str) -> StreamTable:
        return StreamTable(self.spark, self.path, name, schema, tracked=tracked)


def write_warehouse(star_schema: StarSchema, path: str) -> dict[str, int]:
    """Overwrite the warehouse at ``path`` with the given tables and return their row counts."""
    warehouse = Warehouse(star_schema.facts.sparkSession, path)
    # Use a unique load id so facts from an earlier import are never attributed to this one.
    load_id = f"import-{uuid.uuid4().hex}"
    run_concurrently(
        warehouse.spark,
        partial(warehouse.accounts.replace, star_schema.accounts, load_id),
        partial(warehouse.hours.replace, star_schema.hours, load_id),
    )
    warehouse.facts.replace(star_schema.facts, load_id)
    return warehouse.row_counts()


def read_warehouse(spark: SparkSession, path: str) -> StarSchema:
    """Read the warehouse or snapshot at ``path``, raising if it is missing or partially rebuilt."""
    names = set(files.list_visible_names(spark, path))
    if names.isdisjoint(TABLE_NAMES) and not names.isdisjoint(SNAPSHOT_TABLES):
        read_actions = (
            partial(
                read_table,
                spark,
                files.join_path(path, name),
                schema,
                "warehouse table",
            )
            for name, schema in SNAPSHOT_TABLES.items()
        )
        return StarSchema(*run_concurrently(spark, *read_actions))
    is_streaming = names.isdisjoint(TABLE_NAMES) and is_stream_output(names)
    warehouse = (
        StreamingWarehouse(spark, path) if is_streaming else Warehouse(spark, path)
    )
    warehouse.require_whole()
    # List the facts first, so a concurrently committed load can only add dimension rows.
    facts = warehouse.facts.read()
    tables = (warehouse.accounts.read(), warehouse.hours.read(), facts)
    return StarSchema(*(table.drop(LOAD_NO) for table in tables))


def register_views(star_schema: StarSchema) -> None:
    """Register the tables as temporary views under the names in ``TABLE_NAMES``."""
    for name, table in zip(TABLE_NAMES, star_schema):
        table.createOrReplaceTempView(name)
