"""Scratch space in the shared checkpoint directory for intermediate tables and ad-hoc outputs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from firmlake.session import is_local_mode, scoped_settings
from firmlake.sources import filesystem
from firmlake.sources.tables import WriteResult, write_with_metrics

STAGING_SETTINGS = {
    # Without this, shuffle files stay on the executors until garbage collection triggers cleanup.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and the Python worker hold several off-heap copies of each Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "9m",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmlake-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class StagedTable(WriteResult):
    """An intermediate table materialized by `stage` in its own directory."""

    def exists(self) -> bool:
        """Return whether the table still exists; a cluster may clear its checkpoint directory."""
        return filesystem.exists(self.source.sparkSession, self.path)

    def discard(self) -> None:
        """Delete the table's files immediately. It must not be read afterwards."""
        fs, hadoop_path = filesystem.hadoop_path(self.source.sparkSession, self.path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def stage(df: DataFrame, **metrics: Column) -> StagedTable:
    """Materialize `df` in the checkpoint directory, where it stays until the application exits.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins
    accurate size statistics. Upstream shuffle files are cleaned up, as they are no longer needed.
    `metrics` are aggregates to observe in the same pass.
    """
    path = new_staging_path(df.sparkSession, "staged")
    with scoped_settings(df.sparkSession, STAGING_SETTINGS):
        row_count, metric_values = write_with_metrics(
            df, lambda observed: observed.write.parquet(path), **metrics
        )
    fs, hadoop_path = filesystem.hadoop_path(df.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return StagedTable(df, path, row_count, metric_values)


def discard(*tables: StagedTable) -> None:
    """Delete staged tables that are no longer needed."""
    for table in tables:
        table.discard()


@contextmanager
def measured(df: DataFrame) -> Iterator[DataFrame]:
    """Stage `df`, which must have a flat schema, for the duration of the `with` block.

    Adds a broadcast hint if its measured size is within the auto-broadcast join threshold.
    """
    string_sizes = [
        f"zeroifnull(octet_length({name}))"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([f"{16 * len(df.columns)}L", *string_sizes])
    staged = stage(df, size=expr(f"zeroifnull(sum({row_bytes}))"))
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    try:
        yield (
            broadcast(staged.frame)
            if staged.metrics["size"] <= threshold
            else staged.frame
        )
    finally:
        staged.discard()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
