"""The ledger consumer: applies commands from a topic, writes and publishes events, snapshots and commits offsets.

Account states are stored in a table rather than in Spark's keyed state, which would send all commands for a hot
account to one task. Each batch is a bounded offset range and runs the same sliced fold as the batch jobs. All of a
batch's tables are committed atomically, so no record is applied twice or lost.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, expr, lit, struct

from passbook import defaults, schemas
from passbook.functions import keys
from passbook.functions.events import count_events_of_kind
from passbook.operators import history, ledger, replay
from passbook.operators.groups import deduplicate_rows, running_max
from passbook.operators.records import (
    fail_on_errors,
    nullify_valid_record_bytes,
    translate_records,
)
from passbook.sources.log import LogSource, build_offset_filter
from passbook.sources.scratch import cached
from passbook.sources.store import Commit, Store, Table, read_input
from passbook.streaming import ledger_storage
from passbook.streaming.ledger_storage import (
    HISTORY,
    JOURNAL,
    PUBLISHED,
    SNAPSHOTS,
    STATES,
)
from passbook.streaming.ordered import Pace, run_in_order
from passbook.streaming.positions import GroupOffsets, copy_commits

QUARANTINE = Table("quarantine", f"{schemas.COMMAND_LOG}, error string")
LATE = Table("late", schemas.COMMAND_LOG)
RECOVERED = Table("recovered", STATES.schema)
BATCH_FIGURES = Table(
    "batch_figures",
    "batch string, topic string, log_partition int, rows_read bigint, record_count bigint, first_offset bigint, "
    "last_offset bigint, rejected bigint, credited bigint, debited bigint, declined bigint, inquiries bigint, "
    "first_passed bigint, last_passed bigint",
)


def run_consumer(
    spark: SparkSession,
    log: str,
    out: str,
    topic: str = defaults.TOPIC,
    partitions: Sequence[int] | None = None,
    group: str = defaults.GROUP,
    commits: str | None = None,
    journal: str | None = None,
    snapshots: str | None = None,
    snapshot_every: int = defaults.SNAPSHOT_INTERVAL,
    retain_every: int | None = None,
    recover: bool = False,
    fail_fast: bool = False,
    pace: Pace = Pace(),
    interval: str | None = None,
) -> Store:
    """Consume a topic or a subset of its ``partitions``: apply commands, journal, snapshot, publish and commit.

    With an empty output directory, the consumer starts from the offsets for ``group`` in ``commits``, falling back to
    the earliest records. Account states and histories are recovered from ``journal`` and ``snapshots`` if provided,
    and otherwise start empty. Later runs resume from the output directory; with ``recover``, they rebuild the states
    from its snapshots and events.

    If ``retain_every`` is set, older snapshots and events covered by a snapshot are purged every ``retain_every``
    batches and at the end of the run.

    Invalid records go to ``quarantine``, or fail the job before their batch writes anything if ``fail_fast`` is set.
    Duplicates may arrive at any time. A record first seen below its partition's committed offset goes to ``late``.
    """
    if (journal is None) != (snapshots is None):
        raise ValueError("Recovery needs both the journal and the snapshots.")
    store = Store(spark, out)
    if not store.has("start"):
        with store.commit("start") as commit:
            if commits:
                copy_commits(commit, commits)
            if journal:
                _write_recovered_states(commit, journal, snapshots)
    elif recover:
        ledger_storage.recover(store)

    batch_counter = itertools.count(1)

    def apply_retention(force: bool = False) -> None:
        if retain_every and (force or next(batch_counter) % retain_every == 0):
            ledger_storage.retain(store)
            store.release(JOURNAL, SNAPSHOTS)

    offsets = GroupOffsets(store, [group])
    source = LogSource(log, topic, partitions, offsets.start[group])
    consumer = _Consumer(group, offsets, snapshot_every, fail_fast)
    run_in_order(source, "log_offset", store, consumer, pace, interval, apply_retention)
    apply_retention(force=True)
    return store


def get_current_states(store: Store) -> DataFrame:
    """Return each account's current state, with the number of commands ``applied`` since the initial recovery."""
    recovered = store.read(RECOVERED).selectExpr(
        "account_no", "journal_seq AS recovered_seq"
    )
    states = (
        store.read(STATES).drop("history_len").join(recovered, "account_no", "left")
    )
    return states.selectExpr(
        "* EXCEPT (recovered_seq)",
        "journal_seq - coalesce(recovered_seq, 0) AS applied",
    )


def get_partition_totals(store: Store) -> DataFrame:
    """Return per-partition record counts for each consumer stage. Safe to call while the consumer is running."""
    count_columns = ["rejected", "credited", "debited", "declined", "inquiries"]
    return (
        store.read(BATCH_FIGURES)
        .groupBy(*schemas.PARTITION_KEY)
        .agg(
            F.sum("rows_read").alias("rows_read"),
            F.sum("record_count").alias("record_count"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            *[F.sum(name).alias(name) for name in count_columns],
        )
    )


def find_missed_records(
    store: Store, log: str, topic: str = defaults.TOPIC, group: str = defaults.GROUP
) -> DataFrame:
    """Audit for records between the start and committed offsets that were neither applied nor quarantined."""
    offsets = GroupOffsets(store, [group])
    records = LogSource(log, topic, start=offsets.start[group]).read(store.spark)
    expected_records = deduplicate_rows(
        records.filter(~build_offset_filter(offsets.next[group]))
    )
    processed_keys = _read_record_keys(store, PUBLISHED, QUARANTINE)
    return expected_records.join(
        processed_keys, list(schemas.RECORD_KEY), "left_anti"
    ).select(*records.columns)


def find_out_of_order_events(store: Store) -> DataFrame:
    """Audit for events applied after an event with a later log position, which is reported as ``overtaken_by``.

    Records already in the log are applied in log order. Reordering only affects accounts that span several
    partitions, when a record is appended to a shorter partition after the consumer has read further in a longer one.
    """
    events = store.read(PUBLISHED)
    log_position = struct(*ledger.LOG_ORDER)
    accounts = replay.group_journal_by_account(events)
    with_previous_max = accounts.scan(
        events, overtaken_by=running_max(log_position).before()
    )
    return with_previous_max.filter(log_position < col("overtaken_by")).select(
        *events.columns, "overtaken_by"
    )


def _write_recovered_states(commit: Commit, journal: str, snapshots: str) -> None:
    spark = commit.store.spark
    events = read_input(spark, journal, schemas.JOURNAL)
    saved_snapshots = read_input(spark, snapshots, schemas.SNAPSHOTS)
    history.require_complete_histories(events, saved_snapshots)
    entries = history.number_histories(events, saved_snapshots).withColumnRenamed(
        "entry_no", "history_len"
    )
    history_lengths = (
        commit.write(HISTORY, entries)
        .groupBy("account_no")
        .agg(F.max("history_len").alias("history_len"))
    )
    states = (
        replay.recover_states(events, saved_snapshots)
        .join(history_lengths, "account_no", "left")
        .fillna(0, ["history_len"])
    )
    states = commit.write(RECOVERED, states)
    commit.write_all(
        {STATES: states, SNAPSHOTS: states.withColumn("saved_at", current_timestamp())}
    )


@dataclass(frozen=True)
class _Consumer:
    """Callable that processes one batch of records."""

    group: str
    positions: GroupOffsets
    snapshot_every: int
    fail_fast: bool

    def __call__(self, batch: DataFrame, commit: Commit) -> None:
        is_new = build_offset_filter(self.positions.next[self.group])
        # Rows below the committed offset are only counted, so skip decoding their payloads.
        flagged = batch.withColumn("is_new", is_new).withColumn(
            "record_value", expr("if(is_new, record_value, NULL)")
        )
        with cached(nullify_valid_record_bytes(translate_records(flagged))) as decoded:
            metrics = self._apply(decoded, commit).collect()
        if skipped_ranges := [row for row in metrics if row.first_passed is not None]:
            commit.write(
                LATE,
                _find_unseen_records(
                    commit.store, batch.filter(~is_new), skipped_ranges
                ),
            )
        next_offsets = [
            (self.group, row.topic, row.log_partition, row.last_offset + 1)
            for row in metrics
            if row.record_count
        ]
        self.positions.save(commit, next_offsets)

    def _apply(self, decoded: DataFrame, commit: Commit) -> DataFrame:
        """Apply the new records, write the output tables and return the batch metrics."""
        commands = decoded.filter("is_new AND error IS NULL")
        rejects = decoded.filter("is_new AND error IS NOT NULL")
        if self.fail_fast:
            fail_on_errors(rejects).first()
        states = commit.store.read_for(STATES, commands, "account_no")
        events = ledger.apply_commands(
            commands,
            states,
            ledger.group_commands_by_account(commands, ledger.LOG_ORDER),
        )
        history_len = expr("seq_no + coalesce(opening.history_len - opening.seq_no, 0)")
        events = events.withColumns(
            {"persistence_id": keys.persistence_id(), "history_len": history_len}
        )
        events, rejects = commit.write_all(
            {JOURNAL: events, QUARANTINE: deduplicate_rows(rejects)}
        )
        return commit.write_all(
            {
                SNAPSHOTS: ledger.filter_snapshot_events(
                    events, self.snapshot_every
                ).withColumnRenamed("ts", "saved_at"),
                STATES: ledger_storage.get_latest_states(events),
                PUBLISHED: events,
                BATCH_FIGURES: _compute_partition_metrics(
                    decoded, events, rejects
                ).withColumn("batch", lit(commit.label)),
            }
        )[-1]


def _read_record_keys(store: Store, table: Table, *other_tables: Table) -> DataFrame:
    record_keys = store.read(table).select(*schemas.RECORD_KEY)
    return (
        record_keys.union(_read_record_keys(store, *other_tables))
        if other_tables
        else record_keys
    )


def _find_unseen_records(
    store: Store, records: DataFrame, skipped_ranges: list[Row]
) -> DataFrame:
    """Return previously unseen records below the committed offset. The lookup is limited to their offset range."""
    min_offset = min(row.first_passed for row in skipped_ranges)
    max_offset = max(row.last_passed for row in skipped_ranges)
    seen_keys = _read_record_keys(store, PUBLISHED, QUARANTINE, LATE).filter(
        col("log_offset").between(min_offset, max_offset)
    )
    return deduplicate_rows(records).join(
        seen_keys, list(schemas.RECORD_KEY), "left_anti"
    )


def _compute_partition_metrics(
    decoded: DataFrame, events: DataFrame, rejects: DataFrame
) -> DataFrame:
    stages = (
        events.selectExpr(*schemas.RECORD_KEY, "kind", "bigint(NULL) AS passed")
        .union(rejects.selectExpr(*schemas.RECORD_KEY, "'rejected'", "NULL"))
        .union(
            decoded.selectExpr(
                *schemas.PARTITION_KEY, "NULL", "'read'", "if(is_new, NULL, log_offset)"
            )
        )
    )
    return stages.groupBy(*schemas.PARTITION_KEY).agg(
        count_events_of_kind("read").alias("rows_read"),
        count("log_offset").alias("record_count"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        *[
            count_events_of_kind(kind).alias(kind)
            for kind in ("rejected", "credited", "debited", "declined")
        ],
        count_events_of_kind("balance").alias("inquiries"),
        F.min("passed").alias("first_passed"),
        F.max("passed").alias("last_passed"),
    )
