"""Process a stream in bounded batches, ordered by a single column.

Files arrive in arbitrary order and may each contain any range of that column, so limiting the files per micro-batch
would break the ordering. Instead, the stream only discovers new data, and that backlog is split into consecutive
ranges of the order column. Each range is read directly from the source files that overlap it and committed
separately. The ranges are persisted first, so an interrupted job resumes with the same boundaries.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from passbook.sources.feeds import ParquetSource, max_batch_bytes
from passbook.sources.log import LogSource
from passbook.sources.scratch import materialize, temporary_scratch
from passbook.sources.store import Commit, Store, Table
from passbook.sources.tables import local_table
from passbook.streaming.runner import await_stream, run_stream

ARRIVALS = Table(
    "arrivals",
    "number bigint, highs array<bigint>, files array<struct<file: string, low: bigint, high: bigint>>",
)

# Read amplification limit. Above this average, the backlog is sorted into scratch space once and read from there.
_MAX_READS_PER_FILE = 4


@dataclass(frozen=True)
class Pace:
    """Batch sizing: up to roughly ``max_rows`` per batch, and at least ``min_batches`` per backlog given enough rows.

    With ``stop_after``, a job without an interval stops after that many batches and leaves the rest for its next run.
    """

    max_rows: int = 500_000_000
    min_batches: int = 1
    stop_after: int | None = None


def run_in_order(
    source: LogSource | ParquetSource,
    order_column: str,
    store: Store,
    write_batch: Callable[[DataFrame, Commit], object],
    pace: Pace = Pace(),
    interval: str | None = None,
    after_batch: Callable[[], object] = lambda: None,
) -> Store:
    """Stream ``source`` to ``write_batch``, with one commit per range of the bigint ``order_column``."""
    if pace.stop_after is not None and (interval or source.is_kafka):
        raise ValueError(
            "Only a job that works off a folder without an interval can stop after a number of batches."
        )
    if source.is_kafka:
        # The Kafka source already splits each partition into consecutive offset ranges.
        records = source.stream(store.spark, pace.max_rows)
        return run_stream(
            records, store, write_batch, interval, after_batch=after_batch
        )
    backlog = _Backlog(source, order_column, store, write_batch, pace, after_batch)
    backlog.work_off()
    arrivals = source.stream(store.spark, located=True).select(
        order_column, "file", "file_bytes"
    )
    await_stream(arrivals, store, backlog.receive, interval)
    return store


class _Arrival(NamedTuple):
    """Metadata for one micro-batch: the upper bound of each range, and each file's min and max order value."""

    number: int
    highs: list[int]
    files: list[tuple[str, int, int]]

    def label(self, range_id: int) -> str:
        return f"batch-{self.number}-{range_id}" if range_id else f"batch-{self.number}"

    def bounds(self, first: int, last: int) -> tuple[int, int]:
        """Return the inclusive lower and upper bounds of ranges ``first`` through ``last``."""
        return (
            self.highs[first - 1] + 1 if first else min(low for _, low, _ in self.files)
        ), self.highs[last]

    def reads_per_file(self) -> float:
        read_counts = [
            bisect_left(self.highs, high) - bisect_left(self.highs, low) + 1
            for _, low, high in self.files
        ]
        return sum(read_counts) / len(read_counts)


@dataclass
class _Backlog:
    """Tracks uncommitted input. ``pending`` lists each arrival with its uncommitted ranges, in order."""

    source: LogSource | ParquetSource
    order: str
    store: Store
    write_batch: Callable[[DataFrame, Commit], object]
    pace: Pace
    after_batch: Callable[[], object]

    def __post_init__(self) -> None:
        self.allowed = (
            float("inf") if self.pace.stop_after is None else self.pace.stop_after
        )
        self.pending: list[tuple[_Arrival, list[int]]] = []
        committed_labels = self.store.labels()
        stored_arrivals = (
            self.store.read(ARRIVALS).collect()
            if self.store.is_written(ARRIVALS)
            else []
        )
        for arrival in map(_Arrival._make, sorted(stored_arrivals)):
            if range_ids := [
                range_id
                for range_id in range(len(arrival.highs))
                if arrival.label(range_id) not in committed_labels
            ]:
                self.pending.append((arrival, range_ids))

    def receive(self, micro_batch: DataFrame, batch_id: int) -> None:
        """Split a micro-batch into ranges and process the backlog. Micro-batches that Spark replays are skipped."""
        if {f"batch-{batch_id}", f"arrival-{batch_id}"} & self.store.labels():
            return
        if arrival := self._cut(micro_batch, batch_id):
            # A single range that is committed immediately does not need its metadata persisted.
            if self.pending or len(arrival.highs) > min(self.allowed, 1):
                with self.store.commit(f"arrival-{batch_id}") as commit:
                    commit.write(
                        ARRIVALS,
                        local_table(self.store.spark, ARRIVALS.schema, [arrival]),
                    )
            self.pending.append((arrival, list(range(len(arrival.highs)))))
            self.work_off()

    def work_off(self) -> None:
        """Commit pending ranges until the backlog is empty or the ``stop_after`` limit is reached."""
        while self.pending and self.allowed:
            arrival, range_ids = self.pending.pop(0)
            num_ranges = min(self.allowed, len(range_ids))
            with temporary_scratch(self.store.spark):
                self._commit(arrival, range_ids[:num_ranges])
            self.allowed -= num_ranges
            if range_ids[num_ranges:]:
                self.pending.insert(0, (arrival, range_ids[num_ranges:]))

    def _commit(self, arrival: _Arrival, range_ids: list[int]) -> None:
        source_rows = self.source.read(self.store.spark, located=True)
        sorted_rows = None

        def read_range(low: int, high: int) -> DataFrame:
            overlapping_files = [
                file
                for file, file_min, file_max in arrival.files
                if file_min <= high and low <= file_max
            ]
            in_range = col("file").isin(overlapping_files) & col(self.order).between(
                low, high
            )
            return source_rows.filter(in_range).drop("file", "file_bytes")

        if min(arrival.reads_per_file(), len(range_ids)) > _MAX_READS_PER_FILE:
            partitioned = read_range(
                *arrival.bounds(range_ids[0], range_ids[-1])
            ).repartitionByRange(self.order)
            sorted_rows = materialize(
                partitioned.sortWithinPartitions(self.order), "backlog"
            )
        for range_id in range_ids:
            bounds = arrival.bounds(range_id, range_id)
            batch = (
                read_range(*bounds)
                if sorted_rows is None
                else sorted_rows.filter(col(self.order).between(*bounds))
            )
            with temporary_scratch(self.store.spark), self.store.commit(
                arrival.label(range_id)
            ) as commit:
                self.write_batch(batch, commit)
            self.after_batch()

    def _cut(self, micro_batch: DataFrame, batch_id: int) -> _Arrival | None:
        # Collects one row per new file; Spark already holds the file listing on the driver.
        bound_aggs = F.min(self.order).alias("low"), F.max(self.order).alias("high")
        file_stats = (
            micro_batch.groupBy("file", "file_bytes")
            .agg(count("*").alias("rows"), *bound_aggs)
            .collect()
        )
        if not file_stats:
            return None
        total_rows = sum(stats.rows for stats in file_stats)
        total_bytes = sum(stats.file_bytes for stats in file_stats)
        ranges_by_size = min(
            -(-total_bytes // max_batch_bytes(self.store.spark)), len(file_stats)
        )
        num_ranges = max(
            -(-total_rows // self.pace.max_rows), ranges_by_size, self.pace.min_batches
        )
        quantiles = [i / num_ranges for i in range(1, num_ranges)]
        split_points = (
            micro_batch.select(
                percentile_approx(self.order, quantiles, 50 * num_ranges)
            ).first()[0]
            if quantiles
            else []
        )
        upper_bounds = sorted({*split_points, max(stats.high for stats in file_stats)})
        return _Arrival(
            batch_id,
            upper_bounds,
            [(stats.file, stats.low, stats.high) for stats in file_stats],
        )
