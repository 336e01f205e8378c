"""Running numpy code inside Spark tasks, on batches of bounded size."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyguard.llm import arrays
from tallyguard.sources import files
from tallyguard.sources.scratch import make_unique_path

Batches = Iterable[pa.RecordBatch]
Columns = dict[str, object]

BATCH_BYTES = 2 << 20

_ARCHIVE = "tallyguard-tasks.zip"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Arrays are summed in chunks of this many values, from this many tasks at a time: 16 MB in total.
_SLAB, _FAN_IN = 8192, 256


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, unless it is already shipped as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        path.endswith(_ARCHIVE) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    fs, archive_path = files.resolve_hadoop_path(
        spark, files.join_path(make_unique_path(spark, "library"), _ARCHIVE)
    )
    with closing(fs.create(archive_path)) as stream:
        stream.write(buffer.getvalue())
    sc.addPyFile(archive_path.toString())


def rebatch_by_text_size(
    batches: Batches, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup batches so each holds at most ``max_bytes`` of ``text`` plus one document."""
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        # Add a per-row overhead, since even an empty text takes memory to process.
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 64
        while len(batch):
            num_rows = int(np.searchsorted(np.cumsum(sizes), remaining_bytes)) + 1
            pending.append(batch[:num_rows])
            remaining_bytes -= sizes[:num_rows].sum()
            batch, sizes = batch[num_rows:], sizes[num_rows:]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], max_bytes
    if pending:
        yield pa.concat_batches(pending)


def map_partitions(
    rows: DataFrame, task: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``task`` on each partition's Arrow batches. It must yield dicts of columns by name.

    The Arrow batch size is set to :data:`BATCH_BYTES` unless the session already configures it.
    Spark's default would hold about 64 MB of text off-heap, several times over per task.
    """
    spark = rows.sparkSession
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in task(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_text_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of about ``max_bytes`` of text, without splitting documents."""
    return map_partitions(
        rows,
        lambda batches: map(func, rebatch_by_text_size(batches, max_bytes)),
        schema,
    )


def _sum_chunks(chunks: pa.Table) -> pa.Table:
    data, _ = arrays.get_binary_buffers(
        chunks.sort_by("task")["values"].combine_chunks()
    )
    total = data.view(np.float64).reshape(len(chunks), -1).sum(0)
    columns = chunks["slab"][:1], chunks["parent"][:1], pa.array([total.tobytes()])
    return pa.table(columns, names=["slab", "task", "values"])


def sum_over_partitions(
    rows: DataFrame, task: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Return the element-wise sum of the arrays that ``task`` computes for each partition.

    Executors tree-reduce the arrays chunk by chunk in a fixed order. Only the sum is collected.
    """
    total = np.zeros(math.prod(shape))
    schema = "slab long, task long, values binary"
    offsets = np.append(np.arange(0, len(total), _SLAB), len(total))

    def compute_chunks(batches: Batches) -> Iterator[Columns]:
        values = task(batches)
        if values.any():
            yield {
                "slab": offsets[:-1],
                "task": np.full(len(offsets) - 1, TaskContext.get().partitionId()),
                "values": arrays.to_binary_array(
                    values.astype(np.float64).ravel(), offsets
                ),
            }

    chunks = map_partitions(rows, compute_chunks, schema)
    num_tasks = rows.rdd.getNumPartitions()
    while num_tasks > 1:
        with_parent = chunks.withColumn("parent", F.floor(F.col("task") / _FAN_IN))
        chunks = with_parent.groupBy("slab", "parent").applyInArrow(_sum_chunks, schema)
        num_tasks = math.ceil(num_tasks / _FAN_IN)
    for start, _, values in chunks.collect():
        total[start : start + _SLAB] = np.frombuffer(values)
    return total.reshape(shape)
