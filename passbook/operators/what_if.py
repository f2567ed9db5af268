"""What-if analysis: rerun the ledger under an alternative rule and report the outcomes that change."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from passbook.operators.folds import Arrays, FoldResult, fold
from passbook.operators.groups import OrderedGroups
from passbook.operators.ledger import (
    apply_commands,
    compute_balances_before,
    group_commands_by_account,
    moves,
)


def find_time_order_differences(commands: DataFrame) -> DataFrame:
    """Find withdrawals whose outcome changes if commands are applied in event-time order instead of arrival order."""
    transactions = commands.filter("command != 'get_balance'")
    event_time_groups = group_commands_by_account(transactions, ["ts", "seq"])
    arrival_outcomes = apply_commands(transactions).selectExpr(
        *transactions.columns,
        "kind AS kind_by_arrival",
        "balance_before AS before_by_arrival",
    )
    comparison = apply_commands(
        event_time_groups.keep(arrival_outcomes), accounts=event_time_groups
    )
    return comparison.filter("kind != kind_by_arrival").selectExpr(
        "seq",
        "account_no",
        "amount",
        "kind_by_arrival",
        "kind AS kind_by_time",
        "before_by_arrival",
        "balance_before AS before_by_time",
    )


def find_rounding_differences(commands: DataFrame) -> DataFrame:
    """Find withdrawals whose outcome changes with integer cents instead of doubles. Both ledgers run in one pass."""
    transactions = commands.filter("command != 'get_balance'")
    # Store the balance in cents as a string because it is an arbitrary-precision integer.
    opening = {"balance": lit(0.0), "cents": lit("0")}
    output_schema = "balance_before double, paid boolean, paid_in_cents boolean"
    comparison = fold(
        group_commands_by_account(transactions),
        transactions,
        _apply_in_doubles_and_cents,
        moves(),
        opening,
        output_schema,
    )
    return comparison.filter("paid != paid_in_cents").selectExpr(
        "seq",
        "account_no",
        "amount",
        "if(paid, 'debited', 'declined') AS kind_in_doubles",
        "if(paid_in_cents, 'debited', 'declined') AS kind_in_cents",
        "balance_before",
    )


def compute_redelivery_impact(deliveries: DataFrame) -> DataFrame:
    """Compare applying every delivery with applying only first attempts, for accounts with a redelivered command.

    ``deliveries`` are commands with an ``ack_id`` (delivery order) and an ``attempt`` (1 for the first delivery).
    """
    ledger_variants = expr(
        "explode(if(attempt = 1, array(false, true), array(false))) AS once"
    )
    exploded = deliveries.select(
        "account_no", "ack_id", "command", "amount", ledger_variants
    )
    events = apply_commands(
        exploded,
        accounts=OrderedGroups.profile(exploded, ["account_no", "once"], ["ack_id"]),
    )
    comparison = events.groupBy("account_no").agg(
        expr("count_if(NOT once) - count_if(once) AS extra_deliveries"),
        expr("max_by(balance, ack_id) FILTER (WHERE NOT once) AS balance_delivered"),
        expr("max_by(balance, ack_id) FILTER (WHERE once) AS balance_once"),
        expr("count_if(NOT once AND kind = 'declined') AS declined_delivered"),
        expr("count_if(once AND kind = 'declined') AS declined_once"),
    )
    return comparison.filter("extra_deliveries > 0")


def _apply_in_doubles_and_cents(
    starts: np.ndarray, opening: Arrays, sign: np.ndarray, amount: np.ndarray
) -> FoldResult:
    opening_cents, amount_cents = _to_exact_cents(opening["cents"], amount)
    balance_before = compute_balances_before(starts, opening["balance"], sign, amount)
    cents_before = compute_balances_before(starts, opening_cents, sign, amount_cents)
    paid = (sign > 0) | (amount <= balance_before)
    paid_in_cents = (sign > 0) | (amount_cents <= cents_before)
    closing = {
        "balance": balance_before[-1] + sign[-1] * amount[-1] * paid[-1],
        "cents": str(
            int(cents_before[-1])
            + int(sign[-1]) * int(amount_cents[-1]) * bool(paid_in_cents[-1])
        ),
    }
    return {
        "balance_before": balance_before,
        "paid": paid,
        "paid_in_cents": paid_in_cents,
    }, closing


def _to_exact_cents(
    opening: np.ndarray, amount: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Parse the opening balances and convert each amount to cents, rounding half away from zero.

    Returns doubles if every sum in the batch is guaranteed to be exact, otherwise arbitrary-precision integers.
    """
    with np.errstate(over="ignore"):
        fractional_part, integer_part = np.modf(amount * 100)
        balances = opening.astype(np.float64)
        cents = integer_part + np.trunc(2 * fractional_part)
        if np.abs(balances).max() + np.abs(cents).sum() < 2**52:
            return balances, cents
    exact_cents = [
        int(rounded) if np.isfinite(rounded) else 100 * int(raw_amount)
        for rounded, raw_amount in zip(cents, amount)
    ]
    return np.array([int(balance_str) for balance_str in opening], object), np.array(
        exact_cents, object
    )
