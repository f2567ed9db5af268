"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from passbook.session import changed_settings
from passbook.sources import files
from passbook.sources.tables import write_new_table

# Thread-local Spark property holding the directory of the innermost :func:`temporary_scratch` block.
_BLOCK_FOLDER = "passbook.scratch"


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    # A local temp directory is only shared in local mode, where all tasks run in the same JVM.
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="passbook-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's shared scratch directory."""
    app_dir = f"{_get_shared_root(spark)}/passbook/{spark.sparkContext.applicationId}"
    return f"{spark.sparkContext.getLocalProperty(_BLOCK_FOLDER) or app_dir}/{_generate_unique_name(purpose)}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Store a block's intermediate results in a new directory that is deleted on exit, even after an error.

    Results needed afterwards must be written elsewhere. Blocks may be nested. A block also applies to the streams
    and inheritable threads started inside it, but not to other threads.
    """
    sc = spark.sparkContext
    scratch_dir = scratch_folder(spark, "step")
    outer_dir = sc.getLocalProperty(_BLOCK_FOLDER)
    sc.setLocalProperty(_BLOCK_FOLDER, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_BLOCK_FOLDER, outer_dir)
        fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def materialize(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to truncate the lineage.

    Unlike a cache, the result survives executor loss, and later scans read only the columns they need. Upstream
    shuffle files are cleaned up immediately instead of at the next JVM garbage collection.
    """
    return _write(rows, scratch_folder(rows.sparkSession, purpose), partition_by)


def compute_once(
    spark: SparkSession, output_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return the result stored under ``output_dir``, calling ``compute`` only if no earlier attempt completed.

    Each attempt writes to its own subdirectory and then adds a marker to ``_finished``, so partial output is never
    read. Intermediate results are cleaned up.
    """
    if completed_attempts := files.list_names(spark, f"{output_dir}/_finished"):
        return spark.read.parquet(f"{output_dir}/{completed_attempts[0]}")
    attempt_id = _generate_unique_name("attempt")
    with temporary_scratch(spark):
        result_df = _write(compute(), f"{output_dir}/{attempt_id}")
    files.create_marker(spark, f"{output_dir}/_finished/{attempt_id}")
    return result_df


class IterationCheckpointer:
    """Checkpoints a DataFrame across iterations, retaining only the latest checkpoint."""

    def __init__(self, purpose: str) -> None:
        self._purpose, self._folder = purpose, None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``, then delete the previous checkpoint, from which they may be derived."""
        spark = rows.sparkSession
        checkpoint_dir = scratch_folder(spark, self._purpose)
        checkpoint_df = write_new_table(rows, checkpoint_dir)
        if self._folder:
            fs, hadoop_path = files.resolve_hadoop_path(spark, self._folder)
            fs.delete(hadoop_path, True)
        self._folder = checkpoint_dir
        return checkpoint_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within a block. Partitions lost with an executor are recomputed."""
    # Let AQE coalesce a small DataFrame so that it is cached, and later written, in few partitions.
    with changed_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _generate_unique_name(purpose: str) -> str:
    return f"{purpose}-{uuid.uuid4().hex[:12]}"


def _write(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    with changed_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return write_new_table(rows, path, partition_by)
