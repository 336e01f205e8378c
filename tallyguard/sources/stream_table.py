"""A streaming sink, compacted so a long-running query does not leave a partition per batch to list.

Each micro-batch is appended as a load to a small staging table (``open-N``). When full, that table
is rewritten as one load of the compacted table (``sealed``) and a new staging table is started, so
each row is rewritten once. Older staging tables are never read again and can be expired.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyguard.sources import files
from tallyguard.sources.load_table import LOAD_NO, IncrementalTable

BATCHES_PER_SEAL = 500


def is_stream_output(names: Collection[str]) -> bool:
    """Return whether a directory with these entries contains streaming output tables."""
    return "sealed" in names or "open-0" in names


@dataclass(frozen=True)
class StreamTable:
    """The table ``name`` in a stream's output ``folder``.

    ``merge`` reduces rows to their current state, using ``load_no`` to determine recency. It is
    applied on compaction and on read. The high-water marks of the ``tracked`` columns are
    available without a scan.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame] | None = None
    tracked: Sequence[str] = ()

    def append(self, rows: DataFrame, load_id: str) -> None:
        """Append a micro-batch, unless it is a replay of the last one."""
        compacted, staging, compaction_count = self._parts()
        batch_ids = staging.load_ids()
        if len(batch_ids) >= BATCHES_PER_SEAL and load_id not in batch_ids:
            compacted.append(self._merged(staging.read()), f"seal-{compaction_count}")
            staging = self._parts()[1]
        staging.append(rows, load_id)

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        compacted, staging, compaction_count = self._parts()
        staged_df = staging.read().withColumn(
            LOAD_NO, F.col(LOAD_NO) + compaction_count
        )
        return self._merged(
            compacted.read()
            .filter(F.col(LOAD_NO) < compaction_count)
            .unionByName(staged_df)
        )

    def load_ids(self) -> list[str]:
        """Return the batch ids since the last compaction, including any that may be replayed."""
        return self._parts()[1].load_ids()

    def read_load(self, load_id: str) -> DataFrame:
        """Read a single batch committed since the last compaction."""
        return self._parts()[1].read_load(load_id)

    def next_key(self, *columns: str) -> int:
        """Return the maximum across the tracked ``columns`` plus one, or 0 for an empty table."""
        compacted, staging, _ = self._parts()
        return max(compacted.next_key(*columns), staging.next_key(*columns))

    def row_count(self) -> int:
        """Return the number of stored rows without scanning them."""
        compacted, staging, _ = self._parts()
        return compacted.row_count() + staging.row_count()

    def batch_count(self) -> int:
        """Return the number of committed batches."""
        _, staging, compaction_count = self._parts()
        return compaction_count * BATCHES_PER_SEAL + len(staging.load_ids())

    def _parts(self) -> tuple[IncrementalTable, IncrementalTable, int]:
        compacted = self._table("sealed")
        compaction_count = len(compacted.load_ids())
        return compacted, self._table(f"open-{compaction_count}"), compaction_count

    def _table(self, subdir: str) -> IncrementalTable:
        path = files.join_path(self.folder, subdir, self.name)
        return IncrementalTable(self.spark, path, self.schema, self.tracked)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return (self.merge(rows) if self.merge else rows).select(*self.schema.names)
