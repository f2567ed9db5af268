"""Apply each account's commands in order to produce ledger events.

A deposit is credited. A withdrawal is debited if it does not exceed the balance and declined in full otherwise. An
inquiry changes nothing. Amounts are doubles and are never rounded, so a balance is not a running sum of the
commands: it requires a fold, which is the only part of the ledger that runs in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, max_by

from passbook import defaults
from passbook.operators.folds import Arrays, FoldResult, segmented_count, fold
from passbook.operators.groups import OrderedGroups

# Sort columns for commands read from the log.
LOG_ORDER = ("log_offset", "log_partition")

# Schema of the columns added when a command is applied.
DECISION_SCHEMA = (
    "balance_before double, balance double, seq_no bigint, journal_seq bigint"
)

# Commands per block in the running-sum fast path for high-volume accounts.
_BLOCK_SIZE = 256

# Processing is vectorized across accounts, one command each per step, while at least this many have commands left.
_MIN_VECTORIZED_ACCOUNTS = 48


def group_commands_by_account(
    commands: DataFrame, order_by: Sequence[str] = ("seq",)
) -> OrderedGroups:
    """Profile commands for ordered processing per account."""
    return OrderedGroups.profile(commands, ["account_no"], order_by)


def apply_commands(
    commands: DataFrame,
    states: DataFrame | None = None,
    accounts: OrderedGroups | None = None,
) -> DataFrame:
    """Deduplicate and apply valid commands, returning one event per command.

    Keeps all columns and adds ``kind``, ``balance_before``, ``balance``, ``seq_no`` (running transaction count,
    including declines) and ``journal_seq`` (running event count).

    Accounts start from their row in ``states``, which is added to events as the ``opening`` struct, or else from
    zero. Commands are applied in ``seq`` order unless ``accounts`` was profiled with a different order.
    """
    accounts = accounts or group_commands_by_account(commands)
    if states is None:
        return _apply_grouped_commands(accounts, commands, initial_state())
    return _apply_grouped_commands(
        accounts, with_opening_state(accounts, commands, states), _opening_state()
    )


def apply_new_commands(
    commands: DataFrame, states: DataFrame, accounts: OrderedGroups | None = None
) -> DataFrame:
    """Like :func:`apply_commands`, but skip commands at or below their account's ``last_seq`` in ``states``."""
    accounts = accounts or group_commands_by_account(commands)
    return _apply_grouped_commands(
        accounts,
        with_opening_state(accounts, commands, states).filter(~is_stale()),
        _opening_state(),
    )


def with_opening_state(
    accounts: OrderedGroups, df: DataFrame, states: DataFrame
) -> DataFrame:
    """Add the ``opening`` struct: the account's row in ``states``, or null for a new account."""
    return accounts.lookup(
        df, states.selectExpr("account_no", "struct(* EXCEPT (account_no)) AS opening")
    )


def is_stale() -> Column:
    """Return whether a command's ``seq`` is at or below ``last_seq`` in its account's ``opening`` state."""
    return expr("coalesce(seq <= opening.last_seq, false)")


def get_closing_states(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each account's final ``balance``, ``seq_no`` and ``journal_seq``, plus any extra ``aggregates``."""
    return events.groupBy("account_no").agg(
        max_by("balance", "journal_seq").alias("balance"),
        F.max("seq_no").alias("seq_no"),
        F.max("journal_seq").alias("journal_seq"),
        *aggregates,
    )


def filter_snapshot_events(
    events: DataFrame, interval: int = defaults.SNAPSHOT_INTERVAL
) -> DataFrame:
    """Return events that trigger a snapshot: all whose ``seq_no`` is a multiple of ``interval``, inquiries included."""
    if interval < 1:
        raise ValueError("The snapshot interval must be at least 1.")
    return events.filter(col("seq_no") % interval == 0)


def initial_state() -> dict[str, Column]:
    """Return the state of a new account."""
    return {"balance": expr("0D"), "seq_no": expr("0L"), "journal_seq": expr("0L")}


def moves() -> dict[str, Column]:
    """Return the fold's input columns. ``sign`` is 1 for a deposit, -1 for a withdrawal and 0 for an inquiry."""
    return {
        "sign": expr(
            "CASE command WHEN 'deposit' THEN 1Y WHEN 'withdraw' THEN -1Y ELSE 0Y END"
        ),
        "amount": expr("coalesce(amount, 0D)"),
    }


def event_kind() -> Column:
    """Return the kind of event that a command produces, given its ``balance_before``."""
    return expr(
        """CASE WHEN command = 'deposit' THEN 'credited' WHEN command = 'get_balance' THEN 'balance'
                WHEN amount <= balance_before THEN 'debited' ELSE 'declined' END"""
    )


def compute_balances_before(
    starts: np.ndarray, opening: np.ndarray, sign: np.ndarray, amount: np.ndarray
) -> np.ndarray:
    """Return the balance before each command in a batch. Amounts may be doubles or exact Python integers."""
    deltas = sign * amount
    min_balances = np.where(sign < 0, amount, -np.inf)
    balances_before = np.empty_like(deltas)
    stops = np.append(starts[1:], len(deltas))
    longest_first = np.argsort(starts - stops, kind="stable")
    cursors = starts[longest_first]
    stops = stops[longest_first]
    balances = opening[longest_first].astype(amount.dtype)
    lengths = stops - cursors
    num_steps = (
        lengths[_MIN_VECTORIZED_ACCOUNTS - 1]
        if len(lengths) >= _MIN_VECTORIZED_ACCOUNTS
        else 0
    )
    for num_active in np.searchsorted(-lengths, -np.arange(num_steps)).tolist():
        indices = cursors[:num_active]
        balance = balances[:num_active]
        balances_before[indices] = balance
        np.add(
            balance,
            deltas[indices],
            out=balance,
            where=min_balances[indices] <= balance,
        )
        indices += 1
    for account_idx in np.flatnonzero(lengths > num_steps):
        tail = slice(cursors[account_idx], stops[account_idx])
        tail_opening = balances[account_idx : account_idx + 1]
        balances_before[tail] = _compute_running_balances_blockwise(
            tail_opening, min_balances[tail], deltas[tail]
        )[:-1]
    return balances_before


def decide(
    starts: np.ndarray, opening: Arrays, sign: np.ndarray, amount: np.ndarray
) -> FoldResult:
    """Run the ledger's fold step, mapping the inputs from :func:`moves` to the columns of :data:`DECISION_SCHEMA`."""
    balances_before = compute_balances_before(starts, opening["balance"], sign, amount)
    outputs = {
        "balance_before": balances_before,
        "balance": np.where(
            (sign < 0) & (amount > balances_before),
            balances_before,
            balances_before + sign * amount,
        ),
        "seq_no": segmented_count(starts, opening["seq_no"], sign != 0),
        "journal_seq": segmented_count(
            starts, opening["journal_seq"], np.ones(len(sign), bool)
        ),
    }
    return outputs, {
        name: outputs[name][-1] for name in ("balance", "seq_no", "journal_seq")
    }


def _compute_running_balances(
    balance: float, min_balances: list[float], deltas: list[float]
) -> list[float]:
    """Return the opening balance and the balance after each command, applied only if its minimum balance is met."""
    balances = [balance]
    for min_balance, delta in zip(min_balances, deltas):
        if min_balance <= balance:
            balance += delta
        balances.append(balance)
    return balances


def _compute_running_balances_blockwise(
    opening: np.ndarray, min_balances: np.ndarray, deltas: np.ndarray
) -> np.ndarray:
    """Blockwise :func:`_compute_running_balances`. Declines are clustered, so most blocks need only a running sum."""
    balances = np.append(opening, deltas)
    for start in range(0, len(deltas), _BLOCK_SIZE):
        indices = slice(start, start + _BLOCK_SIZE)
        block = balances[start : start + _BLOCK_SIZE + 1]
        np.add.accumulate(block, out=block)
        if (min_balances[indices] > block[:-1]).any():
            block[:] = _compute_running_balances(
                block.item(0), min_balances[indices].tolist(), deltas[indices].tolist()
            )
    return balances


def _apply_grouped_commands(
    accounts: OrderedGroups, commands: DataFrame, opening: dict[str, Column]
) -> DataFrame:
    events = fold(accounts, commands, decide, moves(), opening, DECISION_SCHEMA)
    return events.withColumn("kind", event_kind()).drop(accounts.slice)


def _opening_state() -> dict[str, Column]:
    return {
        name: coalesce(col(f"opening.{name}"), default)
        for name, default in initial_state().items()
    }
