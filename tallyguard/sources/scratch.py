"""Intermediate tables materialized to shared storage, where they survive executor loss.

A materialized table also has a known size, so Spark can tell whether it is safe to broadcast.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyguard.errors import JobError
from tallyguard.session import is_local
from tallyguard.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise JobError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyguard-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return files.join_path(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files are retained for later readers."""
    return _write_and_reload(df, make_unique_path(df.sparkSession, prefix))


def _write_and_reload(df: DataFrame, new_path: str) -> DataFrame:
    df.write.parquet(new_path)
    return df.sparkSession.read.schema(df.schema).parquet(new_path)


@dataclass(frozen=True)
class ScratchSpace:
    """A directory for temporary tables scoped to a single job."""

    folder: str

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and truncate its lineage."""
        return _write_and_reload(df, files.join_path(self.folder, uuid.uuid4().hex))

    def keep_measured(self, df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
        """Like :meth:`keep`, but also compute ``agg_expr`` in the same pass."""
        observation = Observation()
        materialized_df = self.keep(df.observe(observation, agg_expr.alias("value")))
        return materialized_df, observation.get["value"]


@contextmanager
def scratch_space(spark: SparkSession, prefix: str) -> Iterator[ScratchSpace]:
    """Yield a new scratch space and delete its directory on exit."""
    scratch_dir = make_unique_path(spark, prefix)
    try:
        yield ScratchSpace(scratch_dir)
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)
