"""Block-partitioned integer tables with batched message passing for iterative algorithms.

Shuffle overhead is per row, so rows with the same destination block are packed into a message, a
single Spark row. Within a task, a table is a matrix of shape ``(num_columns, num_rows)``.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "table": pa.string(),
        "width": pa.int32(),
        "rows": pa.binary(),
        "figure": pa.float64(),
    }
)
_ROWS_PER_MESSAGE = 32_768

Tables = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Blocks:
    """Modulo partitioner that assigns integer keys to ``count`` blocks."""

    count: int

    def send(
        self, table: str, keys: np.ndarray | int, *columns: np.ndarray
    ) -> Iterator[dict]:
        """Yield messages that route each row to the block for its key. Runs inside a task."""
        matrix = np.array(columns, dtype=np.int64)
        block_ids = np.broadcast_to(keys % self.count, matrix.shape[1])
        order = np.argsort(
            block_ids.astype(np.min_scalar_type(self.count)), kind="stable"
        )
        for indices in np.split(order, run_starts(block_ids[order])[1:]):
            for start in range(0, len(indices), _ROWS_PER_MESSAGE):
                payload = _to_bytes(
                    matrix.take(indices[start : start + _ROWS_PER_MESSAGE], axis=1)
                )
                block = int(block_ids[indices[0]])
                yield {
                    "block": block,
                    "table": table,
                    "width": len(matrix),
                    "rows": payload,
                }

    def pack(self, df: DataFrame, table: str, key_col: str, *columns: str) -> DataFrame:
        """Pack ``columns`` of a DataFrame into messages, using ``key_col`` as the partition key."""

        def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                messages = self.send(
                    table, *(column.to_numpy() for column in batch.columns)
                )
                yield pa.RecordBatch.from_pylist(list(messages), _MESSAGE_SCHEMA)

        keyed_df = df.select(F.col(key_col).alias("_to"), *columns)
        return keyed_df.mapInArrow(pack_batches, from_arrow_schema(_MESSAGE_SCHEMA))

    def deliver(
        self,
        messages: DataFrame,
        handler: Callable[["Blocks", int, Tables], Iterable[dict]],
    ) -> DataFrame:
        """Call ``handler`` with each block's id and tables, and return the messages it emits.

        A handler may also emit a metric as ``{"figure": x}`` for the caller to sum.
        """

        def process_block(incoming: pa.Table) -> pa.Table:
            chunks = defaultdict(list)
            for message in incoming.to_pylist():
                chunks[message["table"]].append(
                    _from_bytes(message["rows"], message["width"])
                )
            tables = {name: np.hstack(chunks.pop(name)) for name in list(chunks)}
            outgoing = handler(self, incoming["block"][0].as_py(), tables)
            return pa.Table.from_pylist(list(outgoing), _MESSAGE_SCHEMA)

        by_block = messages.repartitionById(self.count, "block").groupBy("block")
        return by_block.applyInArrow(process_block, from_arrow_schema(_MESSAGE_SCHEMA))


def filter_messages(messages: DataFrame, *tables: str) -> DataFrame:
    """Return the messages that belong to the given tables."""
    return messages.where(F.col("table").isin(*tables))


def unpack(messages: DataFrame, *columns: str) -> DataFrame:
    """Deserialize one table's messages into DataFrame rows."""

    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["rows"]:
                yield pa.record_batch(
                    list(_from_bytes(data.as_py(), len(columns))), list(columns)
                )

    schema = ", ".join(f"`{name}` long" for name in columns)
    return messages.select("rows").mapInArrow(unpack_batches, schema)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of values for each key."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(values[order], starts)


def _to_bytes(matrix: np.ndarray) -> bytes:
    # Group bytes by significance (byte shuffle) so that leading zeros compress well.
    return matrix.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_bytes(payload: bytes, width: int) -> np.ndarray:
    byte_planes = np.frombuffer(payload, np.uint8).reshape(8, -1)
    return np.stack(byte_planes, axis=1).view(np.int64).reshape(width, -1)
