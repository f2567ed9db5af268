"""Integrity checks for the stored journal and snapshots. Run them before any deletion that relies on that data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, lit, reverse, size, when

from passbook.functions.events import balance_change
from passbook.functions.money import finite_or_null, finite_or_zero, is_finite
from passbook.operators.groups import running_max
from passbook.operators.replay import (
    group_journal_by_account,
    get_events_after_states,
    replay,
    get_snapshot_states,
)

# Maximum absolute difference at which two balances are considered equal.
TOLERANCE = 0.001


def find_gaps(journal: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find ranges of missing sequence numbers that no snapshot covers, which make an account's recovery incorrect."""
    accounts = group_journal_by_account(journal)
    latest_snapshot_seqs = snapshots.groupBy("account_no").agg(
        F.max("journal_seq").alias("journal_seq")
    )
    events = accounts.scan(
        get_events_after_states(accounts, journal, latest_snapshot_seqs),
        previous=running_max(col("journal_seq")).before(),
    )
    gaps = events.selectExpr(
        "account_no",
        "coalesce(previous, opening.journal_seq, 0) + 1 AS gap_start",
        "journal_seq - 1 AS gap_end",
        "ts AS next_ts",
    )
    return gaps.filter("gap_start <= gap_end")


def audit_journal(
    journal: DataFrame, snapshots: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return events inconsistent with a replay, flagged as ``overdraft``, ``wrong_decline`` or ``wrong_balance``."""
    has_funds = finite_or_zero("amount") <= col("balance_before")
    balance_mismatch = (
        F.abs(finite_or_null("stated_balance") - col("balance")) > tolerance
    )
    finding = (
        when((col("kind") == "debited") & ~has_funds, "overdraft")
        .when((col("kind") == "declined") & has_funds, "wrong_decline")
        .when(
            col("kind").isin("credited", "balance") & balance_mismatch, "wrong_balance"
        )
    )
    events = replay(
        group_journal_by_account(journal), journal, get_snapshot_states(snapshots)
    )
    return events.select(
        "account_no", "journal_seq", finding.alias("finding"), "balance"
    ).filter("finding IS NOT NULL")


def audit_snapshots(snapshots: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Check each snapshot's count and balance against its own history. Both checks fail if the history is null."""
    replayed_balance = aggregate(
        reverse("history"),
        lit(0.0),
        lambda balance, entry: balance + balance_change(entry.kind, entry.amount),
    )
    replayed = snapshots.withColumns(
        {
            "history_len": size("history").cast("bigint"),
            "replayed_balance": replayed_balance,
        }
    )
    balance_matches = is_finite("balance") & (
        expr("abs(balance - replayed_balance)") <= tolerance
    )
    return replayed.select(
        "account_no",
        "journal_seq",
        "saved_at",
        "history_len",
        "replayed_balance",
        expr("history_len <=> seq_no AS count_ok"),
        balance_matches.eqNullSafe(True).alias("balance_ok"),
    )
