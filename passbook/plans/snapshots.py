"""Snapshot creation, snapshot pruning and journal retention jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from passbook import defaults, schemas
from passbook.operators import history, replay
from passbook.operators.commands import filter_valid_commands
from passbook.operators.ledger import apply_commands, filter_snapshot_events
from passbook.operators.sizing import scale_shuffle_partitions
from passbook.plans.journal import with_stated_balance
from passbook.sources.scratch import materialize
from passbook.sources.store import Store, Table, read_input
from passbook.sources.tables import read_parquet, write_new_table

EVENTS = Table("events", schemas.EVENTS)
PERIODIC = Table(
    "periodic",
    "account_no string, journal_seq bigint, seq_no bigint, balance double, ts timestamp, kind string",
)

SNAPSHOTS = Table("snapshots", f"{schemas.STATES}, saved_at timestamp")
HISTORIES = Table(
    "histories",
    "account_no string, history_pos bigint, ts timestamp, kind string, amount double",
)
JOURNAL = Table("journal", schemas.JOURNAL)
REPORT = Table(
    "report",
    "account_no string, snapshot_seq bigint, snapshot_seq_no bigint, snapshot_balance double, "
    "events_kept bigint, events_deleted bigint, snapshots_deleted bigint",
)


def run_snapshotting(
    spark: SparkSession,
    commands: str,
    out: str,
    every: int = defaults.SNAPSHOT_INTERVAL,
) -> Store:
    """Apply commands from an empty state and write the ``events`` and ``periodic`` snapshots to a new directory."""
    store = Store(spark, out)
    if store.has("snapshots"):
        raise FileExistsError(f"{out} already holds snapshots.")
    events = apply_commands(
        filter_valid_commands(read_parquet(spark, commands, schemas.COMMANDS))
    )
    with store.commit("snapshots") as commit:
        commit.write(
            PERIODIC, filter_snapshot_events(commit.write(EVENTS, events), every)
        )
    return store


def build_periodic_histories(store: Store) -> DataFrame:
    """Return each periodic snapshot's full history. Output size is quadratic, so filter by account or position."""
    return history.history_at(store.read(PERIODIC), store.read(EVENTS))


def run_snapshot_pruning(spark: SparkSession, snapshots: str, out: str) -> DataFrame:
    """Write each account's latest snapshot, with its full history, to a new location."""
    return write_new_table(
        replay.get_latest_snapshots(read_input(spark, snapshots, schemas.SNAPSHOTS)),
        out,
    )


def run_retention(
    spark: SparkSession,
    commands: str,
    journal: str,
    snapshots: str,
    out: str,
    every: int = defaults.SNAPSHOT_INTERVAL,
) -> Store:
    """Run one retention cycle: apply new commands, take snapshots, and retain only the data needed for recovery.

    Writes each account's latest snapshot to ``snapshots``, its full history as rows to ``histories``, subsequent
    events to ``journal`` and the counts to ``report``. The inputs are not modified. The trimmed journal is derived
    from the committed snapshots, so no event is dropped before its snapshot is durable. A rerun resumes an
    interrupted run.

    If a snapshot has no history (e.g. a consumer snapshot), the history is rebuilt from the events it covers. The job
    fails up front if any of those events are missing.
    """
    snapshots_df = read_input(spark, snapshots, schemas.SNAPSHOTS)
    journal_df = read_input(spark, journal, schemas.JOURNAL)
    with scale_shuffle_partitions(journal_df, snapshots_df):
        history.require_complete_histories(journal_df, snapshots_df)
    return _run_retention(
        Store(spark, out),
        commands,
        journal_df,
        snapshots_df,
        history.snapshot_entries(snapshots_df),
        every,
    )


def continue_retention(
    spark: SparkSession,
    commands: str,
    previous: str,
    out: str,
    every: int = defaults.SNAPSHOT_INTERVAL,
) -> Store:
    """Run the next retention cycle, starting from the previous cycle's output directory."""
    prev_store = Store(spark, previous)
    if not prev_store.has("trim"):
        raise FileNotFoundError(f"{previous} holds no finished storage cycle.")
    return _run_retention(
        Store(spark, out),
        commands,
        prev_store.read(JOURNAL),
        prev_store.read(SNAPSHOTS),
        prev_store.read(HISTORIES),
        every,
    )


def _run_retention(
    store: Store,
    commands: str,
    journal: DataFrame,
    snapshots: DataFrame,
    histories: DataFrame,
    every: int,
) -> Store:
    if not store.has("trim"):
        commands_df = read_parquet(store.spark, commands, schemas.COMMANDS)
        with scale_shuffle_partitions(commands_df, journal, snapshots, histories):
            _run_retention_cycle(
                store,
                filter_valid_commands(commands_df),
                journal,
                snapshots,
                histories,
                every,
            )
    return store


def _run_retention_cycle(
    store: Store,
    commands: DataFrame,
    journal: DataFrame,
    snapshots: DataFrame,
    histories: DataFrame,
    every: int,
) -> None:
    events = with_stated_balance(
        apply_commands(
            commands, materialize(replay.recover_states(journal, snapshots), "states")
        )
    )
    events = materialize(events.select(*JOURNAL.columns, "seq_no", "balance"), "events")
    new_snapshots = filter_snapshot_events(events, every).withColumnRenamed(
        "ts", "saved_at"
    )
    all_snapshots = snapshots.select(*SNAPSHOTS.columns).union(
        new_snapshots.select(*SNAPSHOTS.columns)
    )
    all_events = journal.unionByName(events.select(*JOURNAL.columns))

    if store.has("snapshot"):
        marked_events = _mark_covered(all_events, store.read(SNAPSHOTS))
    else:
        with store.commit("snapshot") as commit:
            marked_events = _mark_covered(
                all_events,
                commit.write(SNAPSHOTS, replay.get_latest_snapshots(all_snapshots)),
            )
            commit.write(
                HISTORIES,
                history.recover_histories(
                    marked_events.filter("covered"), snapshots, histories
                ),
            )
    with store.commit("trim") as commit:
        commit.write_all(
            {
                JOURNAL: marked_events.filter("NOT covered"),
                REPORT: _build_retention_report(marked_events, all_snapshots),
            }
        )


def _mark_covered(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Deduplicate events and flag those covered by a snapshot.

    The result is materialized and partitioned by ``covered``, so each later step scans only the partition it needs.
    """
    account_groups = replay.group_journal_by_account(events)
    joined = account_groups.distinct(
        account_groups.lookup(events, replay.get_snapshot_coverage(snapshots))
    )
    marked_events = joined.selectExpr(
        *events.columns, "(journal_seq <= covered_to) IS TRUE AS covered"
    )
    return materialize(marked_events, "marked", partition_by=["covered"])


def _build_retention_report(
    marked_events: DataFrame, all_snapshots: DataFrame
) -> DataFrame:
    counts = marked_events.groupBy("account_no").agg(
        expr("count_if(NOT covered) AS kept"), expr("count_if(covered) AS deleted")
    )
    return counts.join(
        replay.get_latest_snapshots(all_snapshots), "account_no", "full"
    ).selectExpr(
        "account_no",
        "journal_seq AS snapshot_seq",
        "seq_no AS snapshot_seq_no",
        "balance AS snapshot_balance",
        "coalesce(kept, 0) AS events_kept",
        "coalesce(deleted, 0) AS events_deleted",
        "coalesce(superseded, 0) AS snapshots_deleted",
    )
