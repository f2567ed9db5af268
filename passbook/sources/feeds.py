"""Parquet streaming sources and helpers for feeding a stored table to a streaming job.

Files from a single write become visible in no particular order. An order-sensitive stream must see them atomically,
so rows are appended to a folder as *segments*: subfolders that are staged elsewhere and then renamed into place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros
from pyspark.sql.types import TimestampType

from passbook.sources import files
from passbook.sources.scratch import scratch_folder
from passbook.sources.tables import column_names

# Maximum input size per micro-batch, so that a backlog is processed incrementally.
BATCH_BYTES_SETTING = "spark.passbook.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 64 * 2**30

# Number of chunks a stored table is split into when it is fed to a job.
NUM_CHUNKS = 3

Result = TypeVar("Result")


@dataclass(frozen=True)
class ParquetSource:
    """A source that reads a folder of incoming Parquet files, or a single file, with an explicit schema."""

    location: str
    schema: str
    is_kafka = False

    def read(self, spark: SparkSession, located: bool = False) -> DataFrame:
        """Read all available rows. If ``located``, add the source file's path (``file``) and size (``file_bytes``)."""
        return self._declared(
            spark.read.schema(f"{self.schema}, segment string").parquet(self.location),
            located,
        )

    def stream(self, spark: SparkSession, located: bool = False) -> DataFrame:
        """Stream the rows in size-limited micro-batches. If ``located``, the caller must limit the batch size."""
        reader = spark.readStream.schema(f"{self.schema}, segment string")
        path = self.location
        if not located:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes(spark))
        # Spark can only stream a single file through a glob pattern.
        pattern = f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
        return self._declared(reader.parquet(pattern), located)

    def _declared(self, df: DataFrame, located: bool) -> DataFrame:
        metadata_columns = [
            "_metadata.file_path AS file",
            "_metadata.file_size AS file_bytes",
        ] * located
        return df.selectExpr(*column_names(self.schema), *metadata_columns)


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the session's maximum input size per batch, in bytes."""
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)))


def stream_folder(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream a folder in size-limited micro-batches, with no ordering guarantee."""
    return ParquetSource(folder, schema).stream(spark)


def append_segment(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Append rows to a folder so that a running stream sees each partition's new rows atomically.

    The ``segment`` column names each segment, which must not already exist. If the column is absent, a UUID is used.
    """
    staging_dir = f"{folder}/_staged/{uuid.uuid4().hex}"
    segmented_df = (
        df
        if "segment" in df.columns
        else df.withColumn("segment", lit(str(uuid.uuid4())))
    )
    segmented_df.write.partitionBy(*partition_by, "segment").parquet(staging_dir)
    _move_staged_partitions(
        df.sparkSession, staging_dir, folder, [*partition_by, "segment"]
    )


def split_by_range(
    df: DataFrame, column: str, parts: int = NUM_CHUNKS
) -> list[DataFrame]:
    """Split a DataFrame into roughly equal chunks by consecutive ranges of an integer or timestamp column."""
    chunks = []
    for above_boundary in _build_boundary_conditions(df, column, parts):
        chunks.append(df.filter(~above_boundary))
        df = df.filter(above_boundary)
    return [*chunks, df]


class ChunkedFeed:
    """Delivers a stored table to a new folder one chunk at a time, ordered by a column.

    A stream cannot split a file across micro-batches, so a single-file table has to be chunked first.
    """

    def __init__(self, df: DataFrame, order: str, parts: int = NUM_CHUNKS):
        self.spark, self.parts = df.sparkSession, parts
        self.folder = scratch_folder(self.spark, "feed")
        chunk_index = sum(
            (
                condition.cast("int")
                for condition in _build_boundary_conditions(df, order, parts)
            ),
            lit(0),
        )
        chunked_df = df.withColumns({"part": chunk_index, "segment": chunk_index})
        chunked_df.write.partitionBy("part", "segment").parquet(f"{self.folder}-staged")
        files.create_folder(self.spark, self.folder)

    def deliver(self, chunk_index: int) -> None:
        """Move the chunk with the given zero-based index into the feed folder."""
        _move_staged_partitions(
            self.spark,
            f"{self.folder}-staged/part={chunk_index}",
            self.folder,
            ["segment"],
        )


def run_backfill(job: Callable[..., Result], *feeds: ChunkedFeed) -> Result:
    """Backfill a streaming job: after delivering each chunk, run it on the feed folders until it catches up."""
    for chunk_index in range(max(feed.parts for feed in feeds)):
        for feed in feeds:
            feed.deliver(chunk_index)
        result = job(*[feed.folder for feed in feeds])
    return result


def _build_boundary_conditions(df: DataFrame, column: str, parts: int) -> list[Column]:
    """Return one predicate per boundary between chunks, true for rows above that boundary."""
    range_key = (
        unix_micros(column)
        if isinstance(df.schema[column].dataType, TimestampType)
        else col(column)
    )
    percentiles = [i / parts for i in range(1, parts + 1)]
    boundaries = (
        df.select(percentile_approx(range_key, percentiles, 100)).first()[0]
        or [0] * parts
    )
    return [range_key > boundary for boundary in boundaries[:-1]]


def _move_staged_partitions(
    spark: SparkSession, staging_dir: str, target_dir: str, partition_by: Sequence[str]
) -> None:
    if not partition_by:
        files.move(spark, staging_dir, target_dir)
        return
    for name in files.list_names(spark, staging_dir):
        if name.startswith(f"{partition_by[0]}="):
            _move_staged_partitions(
                spark, f"{staging_dir}/{name}", f"{target_dir}/{name}", partition_by[1:]
            )
