"""Ledger consumer tables: history queries, retention and state recovery.

An account's transactions are numbered from 1, and every event, snapshot and state stores the running count as
``history_len``. That count identifies the full history, so nothing is copied per inquiry or snapshot. A transaction
stays in ``journal`` until retention moves it to ``history``, so it is always in exactly one of the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from passbook import schemas
from passbook.functions.events import is_transaction
from passbook.operators import history, ledger, replay
from passbook.operators.groups import running_max
from passbook.operators.id_batches import repeat_rows
from passbook.operators.sizing import scale_shuffle_partitions
from passbook.sources.scratch import cached
from passbook.sources.store import Store, Table

JOURNAL = Table(
    "journal", f"persistence_id string, {schemas.LOG_EVENTS}, history_len bigint"
)
PUBLISHED = Table("published", f"{schemas.LOG_EVENTS}, history_len bigint")
SNAPSHOTS = Table(
    "snapshots", f"{schemas.STATES}, history_len bigint, saved_at timestamp"
)
HISTORY = Table(
    "history",
    "account_no string, history_len bigint, ts timestamp, kind string, amount double",
)
STATES = Table("states", f"{schemas.STATES}, history_len bigint", key=("account_no",))


def get_transactions(store: Store) -> DataFrame:
    """Return every account's history entries, numbered by ``history_len``."""
    return store.read(HISTORY).union(
        store.read(JOURNAL).filter(is_transaction()).select(*HISTORY.columns)
    )


def answers(store: Store) -> DataFrame:
    """Return the published responses to balance inquiries."""
    inquiries = store.read(PUBLISHED).filter("kind = 'balance'")
    return inquiries.select(
        *schemas.RECORD_KEY, "account_no", "journal_seq", "balance", "history_len"
    )


def get_histories_at(store: Store, as_of_rows: DataFrame) -> DataFrame:
    """Expand :func:`answers`, snapshots or states into their full histories, with ``history_pos`` and ``entry``."""
    entries = get_transactions(store).withColumnRenamed("history_len", "entry_no")
    return history.entries_up_to(as_of_rows, "history_len", entries)


def get_answer_entries(store: Store) -> DataFrame:
    """Return each inquiry response with its latest entry (null if none) and any others not in an earlier response."""
    responses = answers(store)
    accounts = replay.group_journal_by_account(responses)
    responses = accounts.scan(
        responses, told=running_max(col("history_len")).before()
    ).drop(accounts.slice)
    exploded = repeat_rows(
        responses, expr("greatest(history_len - coalesce(told, 0), 1)"), "history_pos"
    ).drop("told")
    entries = get_transactions(store).withColumnRenamed("history_len", "entry_no")
    numbered = exploded.withColumn("entry_no", expr("history_len - history_pos"))
    return numbered.join(entries, ["account_no", "entry_no"], "left").drop("entry_no")


def get_retained_items(store: Store) -> DataFrame:
    """Return the rows left after retention: per account, the ``snapshot``, its ``history`` and each ``event``."""
    snapshots = store.read(SNAPSHOTS)
    entries = store.read(HISTORY)
    accounts = ledger.group_commands_by_account(entries, ["history_len"])
    entries = accounts.lookup(
        entries, snapshots.selectExpr("account_no", "history_len AS newest"), "inner"
    )
    entry_columns = ["ts", "kind", "amount"]
    state_columns = ["seq_no", "balance"]
    items = store.read(JOURNAL).selectExpr(
        "account_no",
        "'event' AS stored_as",
        "journal_seq AS place",
        *entry_columns,
        *state_columns,
    )
    for other_items in (
        snapshots.selectExpr(
            "account_no",
            "'snapshot' AS stored_as",
            "journal_seq AS place",
            *state_columns,
        ),
        entries.selectExpr(
            "account_no",
            "'history' AS stored_as",
            "newest - history_len AS place",
            *entry_columns,
        ),
    ):
        items = items.unionByName(other_items, allowMissingColumns=True)
    return items


def run_consumer_retention(spark: SparkSession, out: str) -> Store:
    """Compact a stopped consumer's output in place to each account's latest snapshot, its history and later events."""
    store = Store(spark, out)
    retain(store)
    return store


def retain(store: Store) -> None:
    """Atomically drop older snapshots and events covered by a snapshot, moving covered transactions to ``history``."""
    if not store.is_written(JOURNAL, since="retain"):
        return
    events = store.read(JOURNAL)
    with scale_shuffle_partitions(events), store.commit("retain") as commit:
        latest_snapshots = commit.replace(
            SNAPSHOTS, replay.get_latest_snapshots(store.read(SNAPSHOTS))
        )
        with_coverage = replay.group_journal_by_account(events).lookup(
            events, replay.get_snapshot_coverage(latest_snapshots)
        )
        with cached(
            with_coverage.withColumn(
                "covered", expr("(journal_seq <= covered_to) IS TRUE")
            )
        ) as with_coverage:
            commit.write(
                HISTORY, with_coverage.filter(col("covered") & is_transaction())
            )
            commit.replace(JOURNAL, with_coverage.filter("NOT covered"))


def recover(store: Store) -> None:
    """Rebuild ``states`` using only the retained snapshots and events."""
    state_versions = (
        store.read(SNAPSHOTS)
        .select(*STATES.columns)
        .union(store.read(JOURNAL).select(*STATES.columns))
    )
    with store.commit("recover") as commit:
        commit.replace(STATES, get_latest_states(state_versions))


def get_latest_states(events: DataFrame) -> DataFrame:
    """Return each account's ``states`` row, derived from its latest event or snapshot."""
    return ledger.get_closing_states(events, F.max("history_len").alias("history_len"))
