"""Queries that run the storage jobs and read back their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from passbook.plans import journal, snapshots, state_table
from passbook.queries import inputs
from passbook.queries.shared_sql import (
    RECOVERED_STATES_CTE,
    STORED_EVENTS_CTE,
    VALID_COMMANDS_CTE,
    build_ledger_cte,
    key_hash,
)
from passbook.sources.feeds import split_by_range
from passbook.sources.scratch import scratch_folder
from passbook.sources.tables import read_table, table_path

_APPENDED_EVENTS_CTE = f"{RECOVERED_STATES_CTE}, {VALID_COMMANDS_CTE}, {build_ledger_cte('appended', states='recovered')}"


def sink_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the commands to the recovered states and return the events appended to a copy of the journal."""
    input_paths = inputs.table_paths(data_dir, "commands", "journal", "snapshots")
    store = journal.run_journal_append(
        spark, *input_paths, scratch_folder(spark, "journal")
    )
    appended_df = store.read(journal.JOURNAL).filter("seq IS NOT NULL")
    return appended_df.select(
        "persistence_id",
        "journal_seq",
        "seq",
        "ts",
        "kind",
        "amount",
        "seq_no",
        "balance",
    )


SINK_JOURNAL_SQL = f"""
WITH RECURSIVE {_APPENDED_EVENTS_CTE}
SELECT 'classic-acc-' || account_no AS persistence_id, journal_seq, seq, ts, kind, amount, seq_no, balance
FROM appended"""


def state_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the commands into the recovered states and return the resulting state table."""
    input_paths = inputs.table_paths(data_dir, "journal", "snapshots")
    store = state_table.initialize_states(
        spark, *input_paths, scratch_folder(spark, "states")
    )
    for batch_df in split_by_range(read_table(spark, data_dir, "commands"), "seq"):
        state_table.merge_commands(store, batch_df)
    return store.read(state_table.STATES)


STATE_TABLE_MERGE_SQL = f"""
WITH RECURSIVE {_APPENDED_EVENTS_CTE}
SELECT account_no, coalesce(a.balance, r.balance) AS balance, coalesce(a.seq_no, r.seq_no) AS seq_no,
       coalesce(a.journal_seq, r.journal_seq) AS journal_seq, a.seq AS last_seq,
       CASE WHEN r.seq_no IS NULL THEN 'inserted' WHEN a.seq IS NULL THEN 'unchanged' ELSE 'updated' END AS change_kind
FROM recovered r FULL JOIN (FROM appended QUALIFY seq = max(seq) OVER (PARTITION BY account_no)) a USING (account_no)"""


def snapshot_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one retention cycle and return each account's retained snapshot and deleted event and snapshot counts."""
    input_paths = inputs.table_paths(data_dir, "commands", "journal", "snapshots")
    return snapshots.run_retention(
        spark, *input_paths, scratch_folder(spark, "retention")
    ).read(snapshots.REPORT)


SNAPSHOT_RETENTION_JOB_SQL = f"""
WITH RECURSIVE {_APPENDED_EVENTS_CTE},
candidates AS (
    SELECT account_no, journal_seq, saved_at, seq_no, balance FROM snapshots
    UNION ALL SELECT account_no, journal_seq, ts, seq_no, balance FROM appended WHERE seq_no % 10 = 0),
kept AS (
    SELECT account_no, journal_seq AS snapshot_seq, seq_no AS snapshot_seq_no, balance AS snapshot_balance,
           count(*) OVER (PARTITION BY account_no) - 1 AS others
    FROM candidates QUALIFY row_number() OVER (PARTITION BY account_no ORDER BY journal_seq DESC, saved_at DESC) = 1),
positions AS (SELECT account_no, journal_seq FROM stored UNION ALL SELECT account_no, journal_seq FROM appended)
SELECT account_no, snapshot_seq, snapshot_seq_no, snapshot_balance,
       count(journal_seq) FILTER (coalesce(journal_seq > snapshot_seq, true)) AS events_kept,
       count(*) FILTER (journal_seq <= snapshot_seq) AS events_deleted, coalesce(others, 0) AS snapshots_deleted
FROM positions FULL JOIN kept USING (account_no) GROUP BY ALL"""


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest snapshot and the number of snapshots it supersedes."""
    latest_df = snapshots.run_snapshot_pruning(
        spark, table_path(data_dir, "snapshots"), scratch_folder(spark, "snapshots")
    )
    return latest_df.selectExpr(
        "* EXCEPT (history, superseded)",
        "bigint(size(history)) AS history_len",
        "superseded",
    )


LATEST_SNAPSHOT_SQL = """
SELECT account_no, journal_seq, saved_at, seq_no, balance, len(history) AS history_len,
       count(*) OVER (PARTITION BY account_no) - 1 AS superseded
FROM snapshots QUALIFY row_number() OVER (PARTITION BY account_no ORDER BY journal_seq DESC, saved_at DESC) = 1"""


def compact_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journal after removing the events already covered by a snapshot."""
    input_paths = inputs.table_paths(data_dir, "journal", "snapshots")
    return journal.run_compaction(
        spark, *input_paths, scratch_folder(spark, "compacted")
    )


COMPACT_JOURNAL_SQL = f"""
WITH {STORED_EVENTS_CTE}
SELECT account_no, journal_seq, ts, kind, amount, stated_balance FROM stored e
WHERE NOT EXISTS (FROM snapshots s WHERE s.account_no = e.account_no AND s.journal_seq >= e.journal_seq)"""


def bucket_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bucketed journal and read back each account's bucket, event count and sequence range."""
    bucketed_df = journal.run_bucketing(
        spark, table_path(data_dir, "journal"), scratch_folder(spark, "buckets")
    )
    return bucketed_df.groupBy("account_no", "bucket").agg(
        count("*").alias("event_count"),
        F.min("journal_seq").alias("first_seq"),
        F.max("journal_seq").alias("last_seq"),
    )


BUCKET_ACCOUNTS_SQL = f"""
SELECT account_no, {key_hash("account_no")} % 30 AS bucket, event_count, first_seq, last_seq
FROM (SELECT account_no, count(DISTINCT journal_seq) AS event_count, min(journal_seq) AS first_seq,
             max(journal_seq) AS last_seq
      FROM journal GROUP BY account_no)"""
