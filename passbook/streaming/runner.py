"""Run streaming queries with exactly-once writes of each micro-batch to the output directory."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from passbook.session import changed_settings
from passbook.sources.scratch import temporary_scratch
from passbook.sources.store import Commit, Store

_STREAM_SETTINGS = {
    # No job drops late rows, so state is unbounded and must be stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream_df: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, Commit], object],
    interval: str | None = None,
    output_mode: str = "append",
    after_batch: Callable[[], object] = lambda: None,
) -> Store:
    """Pass each micro-batch to ``write_batch`` within a single commit.

    Spark acknowledges a batch only after its commit, and replays it if the job fails in between. Writes are
    idempotent: a batch that is already committed is not written again.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_label = f"batch-{batch_id}"
        if store.has(commit_label):
            # Upstream stateful operators persist their state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with Store(batch_df.sparkSession, store.folder).commit(commit_label) as commit:
            write_batch(batch_df, commit)
        after_batch()

    await_stream(stream_df, store, commit_batch, interval, output_mode)
    return store


def await_stream(
    stream_df: DataFrame,
    store: Store,
    batch_handler: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each micro-batch and its ID, checkpointing to the store's directory.

    Without ``interval``, the query processes all available data and stops. With an interval such as ``"10 seconds"``,
    it runs until stopped. Intermediate results are released after each micro-batch is processed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch_df.sparkSession):
            batch_handler(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store.folder}/_checkpoint"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _apply_stream_settings(stream_df.sparkSession):
        query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _apply_stream_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily apply streaming defaults without overriding user settings. A query copies them at startup."""
    settings = dict(_STREAM_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and Spark's default of 200 is far too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_settings = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    return changed_settings(spark, missing_settings)
