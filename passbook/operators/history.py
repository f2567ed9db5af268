"""Transaction histories, newest first.

Every inquiry and snapshot covers all earlier transactions of its account. Copying them into each one would be
quadratic, and a hot account's list would not fit in a row. Histories are therefore stored as rows, indexed by
``history_pos`` (0 is the newest), and a point in time references its history by its transaction count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, lit

from passbook.functions.events import is_transaction
from passbook.operators.folds import (
    Arrays,
    FoldResult,
    segmented_count,
    fold,
    segmented_forward_fill,
)
from passbook.operators.groups import OrderedGroups, running_count, running_max
from passbook.operators.ledger import (
    DECISION_SCHEMA,
    apply_commands,
    group_commands_by_account,
    decide,
    event_kind,
    moves,
    initial_state,
)
from passbook.operators.replay import (
    group_journal_by_account,
    get_snapshot_coverage,
    get_latest_snapshots,
    recover_states,
)

# Histories are joined in pages of this many transactions to distribute a long history across tasks.
_PAGE_SIZE = 256

_ENTRY_COLUMNS = ("ts", "kind", "amount")


def apply_and_summarise(commands: DataFrame) -> DataFrame:
    """Apply commands and add a history summary to each event. For an inquiry, the summary is its response.

    ``seq_no`` is the history's length and ``history_declined`` its decline count; ``newest_seq``, ``newest_kind``
    and ``newest_amount`` describe its latest entry. Use :func:`history_at` to get all entries.
    """
    accounts = group_commands_by_account(commands)
    transaction = expr(
        "if(command = 'get_balance', NULL, struct(seq, command, amount))"
    )
    # Compute decision-dependent columns inside the fold. A window after it would need a second shuffle.
    events = fold(
        accounts,
        accounts.scan(commands, newest=running_max(transaction)),
        _decide_and_summarise,
        moves(),
        initial_state()
        | {"history_declined": expr("0L"), "newest_declined": lit(False)},
        f"{DECISION_SCHEMA}, history_declined bigint, newest_declined boolean",
    )
    return (
        events.withColumn("kind", event_kind())
        .drop(accounts.slice)
        .selectExpr(
            "* EXCEPT (newest, newest_declined)",
            "newest.seq AS newest_seq",
            """CASE newest.command WHEN 'deposit' THEN 'credited'
                               WHEN 'withdraw' THEN if(newest_declined, 'declined', 'debited') END AS newest_kind""",
            "newest.amount AS newest_amount",
        )
    )


def history_at(
    df: DataFrame, events: DataFrame, count_col: str = "seq_no"
) -> DataFrame:
    """Expand inquiry responses or snapshots into their full histories, taken from ledger ``events``.

    ``count_col`` is the transaction count column of ``df``. Each row is repeated per history entry, with
    ``history_pos`` and an ``entry`` struct of ``ts``, ``kind`` and ``amount``.
    """
    return entries_up_to(
        df,
        count_col,
        events.filter(is_transaction()).withColumnRenamed("seq_no", "entry_no"),
    )


def entries_up_to(df: DataFrame, count_col: str, entries: DataFrame) -> DataFrame:
    """Like :func:`history_at`, but use ``entries`` numbered by ``entry_no`` (1 is the oldest)."""
    pages = df.filter(f"{count_col} > 0").withColumn(
        "_page", expr(f"explode(sequence(0, {count_col} div {_PAGE_SIZE}))")
    )
    entries = entries.selectExpr(
        "account_no",
        f"entry_no div {_PAGE_SIZE} AS _page",
        "entry_no AS _entry_no",
        "struct(ts, kind, amount) AS entry",
    )
    joined_df = pages.join(entries, ["account_no", "_page"]).filter(
        f"_entry_no <= {count_col}"
    )
    return joined_df.selectExpr(
        *df.columns, f"{count_col} - _entry_no AS history_pos", "entry"
    )


def latest_inquiry_histories(commands: DataFrame) -> DataFrame:
    """Return each account's history as of its most recent inquiry."""
    accounts = group_commands_by_account(commands)
    inquiry = expr("if(kind = 'balance', struct(seq, balance, seq_no), NULL)")
    events = accounts.keep(apply_commands(commands, accounts=accounts))
    events = accounts.scan(events, descending=True, inquiry=running_max(inquiry))
    return events.filter(is_transaction() & isnotnull("inquiry")).selectExpr(
        "account_no",
        "inquiry.seq_no - seq_no AS history_pos",
        "inquiry.seq AS inquiry_seq",
        "inquiry.balance AS inquiry_balance",
        "seq",
        "ts",
        "kind",
        "amount",
    )


def stored_histories(journal: DataFrame) -> DataFrame:
    """Return the transactions stored in the journal for each account."""
    transactions = journal.filter(is_transaction())
    accounts = group_journal_by_account(transactions)
    ranked_df = accounts.scan(
        accounts.distinct(transactions, descending=True),
        descending=True,
        place=running_count(),
    )
    return ranked_df.selectExpr(
        "account_no", "place - 1 AS history_pos", "journal_seq", "ts", "kind", "amount"
    )


def filter_snapshots_with_history(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots that have a history. One with a null ``history`` holds only state and covers no entries."""
    return (
        snapshots.filter("history IS NOT NULL")
        if "history" in snapshots.columns
        else snapshots
    )


def snapshot_entries(snapshots: DataFrame) -> DataFrame:
    """Explode the ``history`` array of each account's latest snapshot that has one."""
    entries = get_latest_snapshots(filter_snapshots_with_history(snapshots))
    entries = entries.selectExpr("account_no", "posexplode(history) AS (place, entry)")
    return entries.selectExpr("account_no", "bigint(place) AS history_pos", "entry.*")


def recover_histories(
    journal: DataFrame, snapshots: DataFrame, saved_entries: DataFrame | None = None
) -> DataFrame:
    """Rebuild full histories from each account's latest snapshot with a history and the transactions after it.

    ``saved_entries`` supplies the snapshot entries when they are stored as rows instead of in ``snapshots``.
    """
    return _number_entries(
        journal, snapshots, saved_entries, newest_first=True
    ).selectExpr(
        "account_no",
        "count - 1 AS history_pos",
        "if(journaled, 'journal', 'snapshot') AS origin",
        *_ENTRY_COLUMNS,
    )


def number_histories(journal: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Number the entries of :func:`recover_histories` by ``entry_no`` (1 is the oldest) so more can be appended."""
    return _number_entries(journal, snapshots, None, newest_first=False).selectExpr(
        "account_no", "count AS entry_no", *_ENTRY_COLUMNS
    )


def require_complete_histories(journal: DataFrame, snapshots: DataFrame) -> None:
    """Raise if an account's latest snapshot has no history and too few transactions remain to rebuild it."""
    if snapshots.filter("history IS NULL").isEmpty():
        return
    no_history_df = get_latest_snapshots(snapshots).filter("history IS NULL")
    counts = number_histories(journal, snapshots).groupBy("account_no").count()
    states = (
        recover_states(journal, snapshots)
        .join(no_history_df, "account_no", "left_semi")
        .join(counts, "account_no", "left")
    )
    if incomplete := states.filter("coalesce(count, 0) < seq_no").first():
        raise ValueError(
            f"Account {incomplete.account_no!r} has {incomplete.seq_no} transactions, but its snapshot holds no history and "
            f"only {incomplete['count'] or 0} of them are stored."
        )


def _number_entries(
    journal: DataFrame,
    snapshots: DataFrame,
    saved_entries: DataFrame | None,
    newest_first: bool,
) -> DataFrame:
    saved_entries = (
        snapshot_entries(snapshots) if saved_entries is None else saved_entries
    )
    entries = journal.filter(is_transaction())
    entries = entries.selectExpr(
        "account_no", *_ENTRY_COLUMNS, "true AS journaled", "journal_seq AS place"
    )
    entries = entries.union(
        saved_entries.selectExpr("account_no", *_ENTRY_COLUMNS, "false", "-history_pos")
    )
    accounts = OrderedGroups.profile(entries, ["account_no"], ["journaled", "place"])
    entries = accounts.lookup(
        entries, get_snapshot_coverage(filter_snapshots_with_history(snapshots))
    )
    non_overlapping_df = entries.filter(
        "NOT journaled OR covered_to IS NULL OR place > covered_to"
    )
    return accounts.scan(
        accounts.distinct(non_overlapping_df, newest_first),
        newest_first,
        count=running_count(),
    )


def _decide_and_summarise(
    starts: np.ndarray, opening: Arrays, sign: np.ndarray, amount: np.ndarray
) -> FoldResult:
    outputs, _ = decide(starts, opening, sign, amount)
    is_declined = (sign < 0) & (amount > outputs["balance_before"])
    outputs["history_declined"] = segmented_count(
        starts, opening["history_declined"], is_declined
    )
    outputs["newest_declined"] = segmented_forward_fill(
        starts, opening["newest_declined"], is_declined, sign != 0
    )
    return outputs, {name: outputs[name][-1] for name in opening}
