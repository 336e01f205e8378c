"""An incremental Parquet table with atomic, exactly-once loads.

::

    table/load_no=0/part-*.parquet
    table/load_no=1/part-*.parquet
    table/_loads/0000000001-<load id>     commit marker; readers ignore the load until it exists

The marker is written last. An interrupted load has none, so the next load reuses its number and
overwrites its partition. A table supports only one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyguard import schemas
from tallyguard.sources import files

LOAD_NO = "load_no"


def get_latest_records(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the record with the highest ``load_no`` for each key."""
    agg_exprs = (
        F.max_by(name, LOAD_NO).alias(name) for name in rows.columns if name not in keys
    )
    return rows.groupBy(*keys).agg(*agg_exprs).select(*rows.columns)


@dataclass(frozen=True)
class IncrementalTable:
    """A Parquet table at ``path``, partitioned by load.

    Each commit marker records the cumulative row count and the high-water marks of the ``tracked``
    columns, so a load can assign new keys without scanning the table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    tracked: Sequence[str] = ()

    def load_ids(self) -> list[str]:
        """Return the ids of committed loads; a load's number is its index in this list."""
        return [unquote(marker.split("-", 1)[1]) for marker in self._markers()]

    def is_before(self, load_id: str) -> Column:
        """Return a predicate for rows loaded before the committed load ``load_id``."""
        return F.col(LOAD_NO) < self.load_ids().index(load_id)

    def row_count(self) -> int:
        """Return the number of rows in committed loads."""
        return self._last_note().get("rows", 0)

    def next_key(self, *columns: str) -> int:
        """Return the maximum across the tracked ``columns`` plus one, or 0 for an empty table."""
        max_values = self._last_note().get("highest", {})
        return max(
            (max_values[name] + 1 for name in columns if name in max_values), default=0
        )

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read committed rows with their ``load_no``, optionally up to and including ``as_of``."""
        schema = StructType([*self.schema, *schemas.struct(load_no=schemas.INT)])
        load_count = (
            len(self._markers()) if as_of is None else self.load_ids().index(as_of) + 1
        )
        if not load_count:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_columns).filter(F.lit(False))
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .filter(F.col(LOAD_NO) < load_count)
        )

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows of a single committed load."""
        partition_path = files.join_path(
            self.path, f"{LOAD_NO}={self.load_ids().index(load_id)}"
        )
        return self.spark.read.schema(self.schema).parquet(partition_path)

    def latest(
        self, *keys: str, as_of: str | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest record for each key, treating loads as upserts.

        If ``among``, a DataFrame of key columns, is given, only matching rows are read and shuffled.
        """
        rows = self.read(as_of)
        if among is not None:
            key = F.struct(*among.columns)
            rows = rows.join(
                among.select(key.alias("_key")), key == F.col("_key"), "left_semi"
            )
        return get_latest_records(rows, keys)

    def replace(self, rows: DataFrame, load_id: str) -> None:
        """Overwrite the table with ``rows`` as its only load."""
        files.require_safe_to_overwrite(self.spark, self.path, rf"{LOAD_NO}=\d+")
        observed_df, observation = self._measured(rows)
        writer = observed_df.withColumn(LOAD_NO, F.lit(0)).write.partitionBy(LOAD_NO)
        writer.option("partitionOverwriteMode", "static").parquet(
            self.path, mode="overwrite"
        )
        self._mark(0, load_id, {}, observation.get)

    def append(self, rows: DataFrame, load_id: str) -> None:
        """Append ``rows`` as one load, or do nothing if ``load_id`` is already committed."""
        committed_ids = self.load_ids()
        if load_id in committed_ids:
            return
        observed_df, observation = self._measured(rows)
        partition_path = files.join_path(self.path, f"{LOAD_NO}={len(committed_ids)}")
        observed_df.write.parquet(partition_path, mode="overwrite")
        self._mark(len(committed_ids), load_id, self._last_note(), observation.get)

    @property
    def _marker_folder(self) -> str:
        return files.join_path(self.path, "_loads")

    def _markers(self) -> list[str]:
        return files.list_visible_names(self.spark, self._marker_folder)

    def _last_note(self) -> dict[str, Any]:
        return files.read_latest_marker(self.spark, self._marker_folder)

    def _measured(self, rows: DataFrame) -> tuple[DataFrame, Observation]:
        observation = Observation()
        metrics = [
            F.count("*").alias("rows"),
            *(F.max(c).alias(c) for c in self.tracked),
        ]
        return (
            rows.select(*self.schema.names).observe(observation, *metrics),
            observation,
        )

    def _mark(
        self, load_no: int, load_id: str, prev_metadata: dict, metrics: dict
    ) -> None:
        max_values = dict(prev_metadata.get("highest", {}))
        for name in self.tracked:
            if metrics[name] is not None:
                max_values[name] = max(
                    metrics[name], max_values.get(name, metrics[name])
                )
        metadata = {
            "rows": prev_metadata.get("rows", 0) + metrics["rows"],
            "highest": max_values,
        }
        name = f"{load_no:010d}-{quote(load_id, safe='')}"
        files.publish_note(self.spark, self._marker_folder, name, metadata)
