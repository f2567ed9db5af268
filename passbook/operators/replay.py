"""Rebuild account states from stored events and snapshots.

Replay does not re-evaluate business rules: a credit adds its amount, a debit subtracts it, and the balance recorded
by the writer is ignored. Duplicate journal rows count once and gaps in ``journal_seq`` are skipped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, max_by

from passbook.functions.clock import timestamp_literal
from passbook.functions.events import balance_change, is_transaction
from passbook.functions.money import finite_or_zero
from passbook.operators.folds import running_totals
from passbook.operators.groups import OrderedGroups
from passbook.operators.ledger import with_opening_state


def group_journal_by_account(journal: DataFrame) -> OrderedGroups:
    """Profile a journal for per-account processing in ``journal_seq`` order."""
    return OrderedGroups.profile(journal, ["account_no"], ["journal_seq"])


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each account's latest snapshot by ``journal_seq``, then ``saved_at``, with a ``superseded`` count."""
    latest_expr = expr(
        "max_by(struct(* EXCEPT (account_no)), struct(journal_seq, saved_at)) AS newest"
    )
    latest = snapshots.groupBy("account_no").agg(
        latest_expr, expr("count(*) - 1 AS superseded")
    )
    return latest.select("account_no", "newest.*", "superseded")


def get_snapshot_states(snapshots: DataFrame) -> DataFrame:
    """Return the ``balance``, ``seq_no`` and ``journal_seq`` to recover from, without reading snapshot histories."""
    latest = get_latest_snapshots(
        snapshots.select("account_no", "journal_seq", "saved_at", "seq_no", "balance")
    )
    return latest.select(
        "account_no",
        finite_or_zero("balance").alias("balance"),
        "seq_no",
        "journal_seq",
    )


def get_snapshot_coverage(snapshots: DataFrame) -> DataFrame:
    """Return the highest ``journal_seq`` covered by each account's snapshots, as ``covered_to``."""
    return snapshots.groupBy("account_no").agg(F.max("journal_seq").alias("covered_to"))


def get_events_after_states(
    account_groups: OrderedGroups, journal: DataFrame, states: DataFrame
) -> DataFrame:
    """Return events after each account's ``journal_seq`` in ``states`` (default 0), with that state as ``opening``."""
    return with_opening_state(account_groups, journal, states).filter(
        "journal_seq > coalesce(opening.journal_seq, 0)"
    )


def replay(
    account_groups: OrderedGroups, journal: DataFrame, states: DataFrame | None = None
) -> DataFrame:
    """Add ``balance_before``, ``balance``, ``seq_no`` and ``event_no`` (events replayed so far) to each event.

    If ``states`` are given, replay starts from them and covers only the rows from :func:`get_events_after_states`.
    """
    opening = {"balance": expr("0D"), "seq_no": expr("0L"), "event_no": expr("0L")}
    if states is not None:
        journal = get_events_after_states(account_groups, journal, states)
        opening |= {
            col_name: coalesce(col(f"opening.{col_name}"), opening[col_name])
            for col_name in ("balance", "seq_no")
        }
    deltas = {
        "balance": balance_change(col("kind"), col("amount")),
        "seq_no": is_transaction().cast("tinyint"),
        "event_no": expr("1Y"),
    }
    return running_totals(account_groups, journal, deltas, opening).drop(
        "seq_no_before", "event_no_before"
    )


def replay_account_states(journal: DataFrame) -> DataFrame:
    """Replay each account from zero. An account is ``complete`` if its ``journal_seq`` starts at 1 and has no gaps."""
    return (
        replay(group_journal_by_account(journal), journal)
        .groupBy("account_no")
        .agg(
            max_by("balance", "journal_seq").alias("balance"),
            F.max("seq_no").alias("seq_no"),
            F.max("journal_seq").alias("journal_seq"),
            expr("min(journal_seq) = 1 AND max(journal_seq) = count(*) AS complete"),
        )
    )


def recover_states(journal: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Recover each account's current state from its latest snapshot and subsequent events; either may be absent.

    Returns ``balance``, ``seq_no`` and ``journal_seq``, along with the number of events ``replayed`` and
    a ``from_snapshot`` flag.
    """
    return _recover_from_states(
        group_journal_by_account(journal),
        journal,
        get_snapshot_states(snapshots),
        journal,
    ).drop("missing")


def recover_states_as_of(
    journal: DataFrame, snapshots: DataFrame, cutoff: datetime
) -> DataFrame:
    """Recover account states as of ``cutoff`` (exclusive), counting sequence numbers ``missing`` from the replay.

    Event times may be out of order, so each account is replayed up to its highest ``journal_seq`` before the cutoff.
    """
    account_groups = group_journal_by_account(journal)
    events_before_cutoff = journal.filter(col("ts") < timestamp_literal(cutoff))
    replay_bounds = events_before_cutoff.groupBy("account_no").agg(
        F.max("journal_seq").alias("horizon")
    )
    events_to_replay = account_groups.lookup(journal, replay_bounds, "inner").filter(
        "journal_seq <= horizon"
    )
    return _recover_from_states(
        account_groups,
        events_to_replay,
        get_snapshot_states(
            snapshots.filter(col("saved_at") < timestamp_literal(cutoff))
        ),
        events_before_cutoff,
    )


def get_events_after_snapshots(journal: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the distinct events not covered by a snapshot, which are the only ones needed for recovery."""
    account_groups = group_journal_by_account(journal)
    uncovered_events = account_groups.lookup(
        journal, get_snapshot_coverage(snapshots)
    ).filter("covered_to IS NULL OR journal_seq > covered_to")
    return account_groups.distinct(uncovered_events).select(*journal.columns)


def _recover_from_states(
    account_groups: OrderedGroups,
    journal: DataFrame,
    states: DataFrame,
    known_events: DataFrame,
) -> DataFrame:
    """Return each account's last replayed state, else its saved state, else a zero state if in ``known_events``."""
    state_cols = ["account_no", "balance", "seq_no", "journal_seq"]
    replayed_states = replay(
        account_groups, journal.drop("balance", "seq_no"), states
    ).select(*state_cols, "event_no")
    saved_states = states.selectExpr(
        *state_cols, "0L AS event_no", "journal_seq AS saved_seq"
    )
    zero_states = known_events.filter("journal_seq <= 0").selectExpr(
        "account_no",
        "0D AS balance",
        "0L AS seq_no",
        "0L AS journal_seq",
        "-1L AS event_no",
    )
    candidates = replayed_states.unionByName(zero_states).unionByName(
        saved_states, allowMissingColumns=True
    )
    latest_states = candidates.groupBy("account_no").agg(
        *[max_by(col_name, "event_no").alias(col_name) for col_name in state_cols[1:]],
        expr("greatest(max(event_no), 0) AS replayed"),
        F.max("saved_seq").alias("saved_seq"),
    )
    return latest_states.selectExpr(
        *state_cols,
        "replayed",
        "saved_seq IS NOT NULL AS from_snapshot",
        "journal_seq - coalesce(saved_seq, 0) - replayed AS missing",
    )
