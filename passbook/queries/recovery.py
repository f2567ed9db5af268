"""Queries that recover and audit account states from the stored journal and snapshots."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from passbook.operators import audits, history, replay
from passbook.queries import inputs
from passbook.queries.shared_sql import (
    EVENTS_AFTER_SNAPSHOT_CTE,
    RECOVERED_STATES_CTE,
    STORED_EVENTS_CTE,
    build_latest_snapshot_cte,
    replayed,
)
from passbook.sources.tables import read_table

RESTORE_POINT = datetime(2025, 2, 15, tzinfo=timezone.utc)


def running_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the journal from an empty state and return each event with its running balance and counts."""
    journal = read_table(spark, data_dir, "journal")
    events = replay.replay(replay.group_journal_by_account(journal), journal)
    return events.select(
        "account_no", "journal_seq", "kind", "balance", "event_no", "seq_no"
    )


RUNNING_STATE_SQL = f"""
WITH RECURSIVE {STORED_EVENTS_CTE}, {replayed("stored")}
SELECT account_no, journal_seq, kind, balance, event_no, seq_no FROM replayed"""


def account_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's balance and transaction count from the journal alone."""
    return replay.replay_account_states(read_table(spark, data_dir, "journal"))


ACCOUNT_STATE_SQL = f"""
SELECT account_no, arg_max(balance, journal_seq) AS balance, max(seq_no) AS seq_no, max(journal_seq) AS journal_seq,
       bool_and(journal_seq = event_no) AS complete
FROM ({RUNNING_STATE_SQL}) GROUP BY account_no"""


def recover_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each account's current state from its latest snapshot and subsequent events."""
    return replay.recover_states(
        *inputs.read_tables(spark, data_dir, "journal", "snapshots")
    )


RECOVER_STATE_SQL = f"WITH RECURSIVE {RECOVERED_STATES_CTE} FROM recovered"


def recover_state_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = RESTORE_POINT
) -> DataFrame:
    """Recover each account's point-in-time state before the cutoff, with a count of missing journal events."""
    return replay.recover_states_as_of(
        *inputs.read_tables(spark, data_dir, "journal", "snapshots"), cutoff
    ).select("account_no", "balance", "seq_no", "journal_seq", "missing")


RECOVER_STATE_AS_OF_SQL = f"""
WITH RECURSIVE {STORED_EVENTS_CTE}, {build_latest_snapshot_cte("saved", f"saved_at < TIMESTAMPTZ '{RESTORE_POINT}'")},
horizons AS (
    SELECT account_no, max(journal_seq) AS horizon FROM stored WHERE ts < TIMESTAMPTZ '{RESTORE_POINT}' GROUP BY ALL),
reached AS (
    SELECT e.* FROM stored e JOIN horizons USING (account_no) LEFT JOIN saved s USING (account_no)
    WHERE e.journal_seq > coalesce(s.journal_seq, 0) AND e.journal_seq <= horizon),
{replayed("reached", "saved")}
SELECT account_no, coalesce(r.balance, s.balance, 0) AS balance, coalesce(r.seq_no, s.seq_no, 0) AS seq_no,
       coalesce(r.journal_seq, s.journal_seq, 0) AS journal_seq,
       coalesce(r.journal_seq - coalesce(s.journal_seq, 0) - event_no, 0) AS missing
FROM horizons FULL JOIN saved s USING (account_no)
LEFT JOIN (FROM replayed QUALIFY event_no = max(event_no) OVER (PARTITION BY account_no)) r USING (account_no)"""


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's stored credits, debits and declines, newest first."""
    return history.stored_histories(read_table(spark, data_dir, "journal"))


TRANSACTION_HISTORY_SQL = f"""
WITH {STORED_EVENTS_CTE}
SELECT account_no, row_number() OVER (PARTITION BY account_no ORDER BY journal_seq DESC) - 1 AS history_pos,
       journal_seq, ts, kind, amount
FROM stored WHERE is_transaction"""


def recover_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each account's full history from its latest snapshot and subsequent journal events."""
    return history.recover_histories(
        *inputs.read_tables(spark, data_dir, "journal", "snapshots")
    )


RECOVER_HISTORY_SQL = f"""
WITH {STORED_EVENTS_CTE}, {build_latest_snapshot_cte("saved")},
entries AS (
    SELECT account_no, 'journal' AS origin, -e.journal_seq AS place, ts, kind, amount
    FROM stored e LEFT JOIN saved s USING (account_no)
    WHERE is_transaction AND coalesce(e.journal_seq > s.journal_seq, true)
    UNION ALL
    SELECT account_no, 'snapshot', place, entry.ts, entry.kind, entry.amount
    FROM (SELECT account_no, generate_subscripts(history, 1) AS place, unnest(history) AS entry FROM saved))
SELECT account_no, row_number() OVER (PARTITION BY account_no ORDER BY origin, place) - 1 AS history_pos,
       origin, ts, kind, amount
FROM entries"""


def journal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in journal sequence numbers that are not covered by a snapshot."""
    return audits.find_gaps(
        *inputs.read_tables(spark, data_dir, "journal", "snapshots")
    )


JOURNAL_GAPS_SQL = f"""
WITH {EVENTS_AFTER_SNAPSHOT_CTE}
SELECT account_no,
       coalesce(lag(e.journal_seq) OVER (PARTITION BY account_no ORDER BY e.journal_seq), s.journal_seq, 0) + 1
           AS gap_start,
       e.journal_seq - 1 AS gap_end, ts AS next_ts
FROM later e LEFT JOIN saved s USING (account_no) QUALIFY gap_start <= gap_end"""


def journal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find journal events whose recorded outcome or balance does not match the replayed result."""
    return audits.audit_journal(
        *inputs.read_tables(spark, data_dir, "journal", "snapshots")
    )


JOURNAL_AUDIT_SQL = f"""
WITH RECURSIVE {EVENTS_AFTER_SNAPSHOT_CTE}, {replayed("later", "saved")}
SELECT account_no, journal_seq,
       CASE WHEN kind = 'debited' AND money > balance_before THEN 'overdraft'
            WHEN kind = 'declined' AND money <= balance_before THEN 'wrong_decline'
            WHEN kind IN ('credited', 'balance') AND isfinite(stated_balance) AND abs(stated_balance - balance) > 0.001
                THEN 'wrong_balance' END AS finding,
       balance
FROM replayed WHERE finding IS NOT NULL"""


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each snapshot's balance and transaction count against its own history."""
    return audits.audit_snapshots(read_table(spark, data_dir, "snapshots"))


SNAPSHOT_AUDIT_SQL = """
WITH changes AS (
    SELECT *, list_transform(history, lambda entry: if(isfinite(entry.amount), entry.amount, 0)
                  * CASE entry.kind WHEN 'credited' THEN 1 WHEN 'debited' THEN -1 ELSE 0 END) AS newest_first
    FROM snapshots)
SELECT account_no, journal_seq, saved_at, len(history) AS history_len,
       list_reduce([0::DOUBLE] || list_reverse(newest_first), lambda so_far, next: so_far + next) AS replayed_balance,
       history_len = seq_no AS count_ok, isfinite(balance) AND abs(balance - replayed_balance) <= 0.001 AS balance_ok
FROM changes"""
