"""Declined withdrawals and overdrawn accounts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, lit, min_by, row_number

from passbook.functions.events import count_events_of_kind
from passbook.functions.money import finite_or_null
from passbook.operators.folds import running_totals
from passbook.operators.groups import (
    SLICE_STRIDE,
    OrderedGroups,
    running_count,
    running_max,
)
from passbook.operators.ledger import apply_commands, group_commands_by_account
from passbook.operators.replay import group_journal_by_account
from passbook.operators.search import nearest_at_least


def find_decline_streaks(journal: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of declined withdrawals with no debit in between. A streak is ``ongoing`` if no debit follows it."""
    withdrawals = journal.filter("kind IN ('debited', 'declined')")
    accounts = group_journal_by_account(withdrawals)
    withdrawals = accounts.distinct(withdrawals, descending=True)
    with_debit_counts = accounts.scan(
        withdrawals,
        descending=True,
        later_debits=running_count(col("kind") == "debited"),
    )
    streaks = (
        with_debit_counts.filter("kind = 'declined'")
        .groupBy("account_no", "later_debits")
        .agg(
            F.min("journal_seq").alias("first_seq"),
            F.max("journal_seq").alias("last_seq"),
            count("*").alias("declines"),
            F.max(finite_or_null("amount")).alias("largest_amount"),
        )
    )
    long_streaks = streaks.filter(col("declines") >= min_length)
    return long_streaks.selectExpr(
        "* EXCEPT (later_debits)", "later_debits = 0 AS ongoing"
    )


def find_overdraft_periods(commands: DataFrame) -> DataFrame:
    """Find the periods in which an account's balance was negative. An ongoing period has a null end."""
    accounts = group_commands_by_account(commands)
    events = accounts.keep(
        apply_commands(commands, accounts=accounts).filter(
            "balance < 0 OR balance_before < 0"
        )
    )
    events = accounts.scan(
        events, start_seq=running_max(expr("if(balance_before >= 0, seq, NULL)"))
    )
    return events.groupBy("account_no", "start_seq").agg(
        min_by("ts", "seq").alias("start_ts"),
        expr("max(seq) FILTER (WHERE balance >= 0) AS end_seq"),
        expr("max(ts) FILTER (WHERE balance >= 0) AS end_ts"),
        F.min("balance").alias("lowest_balance"),
        count_events_of_kind("declined").alias("declines"),
    )


def required_opening_balances(commands: DataFrame) -> DataFrame:
    """Compute the opening balance ``required`` to avoid any decline, for each account with a withdrawal."""
    transactions = commands.filter("command != 'get_balance'")
    accounts = group_commands_by_account(transactions)
    signed_amount = expr("if(command = 'deposit', amount, -amount)")
    with_net_totals = running_totals(
        accounts, transactions, {"net": signed_amount}, {"net": lit(0.0)}
    )
    withdrawals = apply_commands(with_net_totals, accounts=accounts).filter(
        "command = 'withdraw'"
    )
    return withdrawals.groupBy("account_no").agg(
        count("*").alias("withdrawals"),
        count_events_of_kind("declined").alias("declines"),
        expr("greatest(max(amount - net_before), 0D) AS required"),
    )


def find_first_covering_commands(commands: DataFrame) -> DataFrame:
    """For each declined withdrawal, find the first later command whose balance covers it, with no time limit.

    One backward pass over each slice resolves the declines covered within that slice. Each remaining decline of a
    hot account moves to the first later slice whose maximum balance is sufficient, where a second pass resolves it.
    """
    accounts = group_commands_by_account(commands)
    events = apply_commands(commands, accounts=accounts).selectExpr(
        "account_no",
        "seq",
        "ts",
        "journal_seq",
        "balance",
        "if(kind = 'declined', amount, NULL) AS amount",
    )
    events = accounts.keep(accounts.tag(events))
    declines = _cover_within_slices(accounts, events)
    if accounts.is_split:
        declines = accounts.keep(_with_covering_slice(accounts, declines, events))
        # A reassigned decline sorts before its target slice's rows. Drop its balance so it cannot cover other declines.
        reassigned = declines.filter("target IS NOT NULL").withColumn(
            accounts.slice, col("target")
        )
        reassigned = reassigned.drop("balance", "cover", "target")
        second_pass_events = (
            accounts.hot_rows(events)
            .drop("amount")
            .unionByName(reassigned, allowMissingColumns=True)
        )
        declines = (
            declines.filter("target IS NULL")
            .drop("target")
            .unionByName(_cover_within_slices(accounts, second_pass_events))
        )
    return declines.selectExpr(
        "seq",
        "account_no",
        "amount",
        "cover.seq AS covered_seq",
        "timestamp_micros(cover.micros) AS covered_ts",
        "cover.journal_seq - journal_seq AS commands_waited",
    )


def _cover_within_slices(accounts: OrderedGroups, events: DataFrame) -> DataFrame:
    """Return the rows with an ``amount``, adding ``cover``: the first later row in the slice that covers it, if any."""
    find_covers_udf = arrow_udf(
        _find_covers, "seq bigint, micros bigint, journal_seq bigint"
    ).asNondeterministic()
    position = expr("struct(seq, unix_micros(ts) AS micros, journal_seq)")
    reversed_events = events.withColumn(
        "_last", row_number().over(accounts.window(descending=True)) == 1
    )
    with_covers = reversed_events.withColumn(
        "cover", find_covers_udf("_last", "balance", "amount", position)
    )
    return with_covers.filter("amount IS NOT NULL").drop("_last")


def _find_covers(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Find each decline's covering row in its own batch, then in previous batches. Rows arrive in descending order."""
    balance_highs = _BalanceHighs()
    for is_last, balance_array, amount_array, position_array in batches:
        balances = balance_array.fill_null(-np.inf).to_numpy()
        amounts = amount_array.fill_null(np.nan).to_numpy()
        positions = np.column_stack(
            [column.to_numpy() for column in position_array.flatten()]
        )
        row_idx = np.arange(len(balances))
        slice_start = np.maximum.accumulate(
            np.where(is_last.to_numpy(zero_copy_only=False), row_idx, -1)
        )

        decline_idx = np.flatnonzero(~np.isnan(amounts))
        nearest_idx = nearest_at_least(balances, decline_idx, amounts[decline_idx])
        covers = np.zeros_like(positions)
        is_covered = np.zeros(len(row_idx), bool)
        covers[decline_idx], is_covered[decline_idx] = positions[
            nearest_idx
        ], nearest_idx >= np.maximum(slice_start[decline_idx], 0)
        pending_idx = decline_idx[
            ~is_covered[decline_idx] & (slice_start[decline_idx] < 0)
        ]
        covers[pending_idx], is_covered[pending_idx] = balance_highs.nearest_at_least(
            amounts[pending_idx]
        )

        if slice_start[-1] >= 0:
            balance_highs = _BalanceHighs()
            balances = balances[slice_start[-1] :]
            positions = positions[slice_start[-1] :]
        balance_highs.extend(balances, positions)
        yield pa.StructArray.from_arrays(
            list(covers.T), fields=list(position_array.type), mask=pa.array(~is_covered)
        )


class _BalanceHighs:
    """Monotonic stack of the rows seen so far in a slice whose balance exceeds that of every nearer row.

    Only these rows can be the first to cover a decline.
    """

    def __init__(self) -> None:
        # Store negated balances in depths so they sort ascending, starting from the highest and farthest balance.
        self.depths = np.zeros(1)
        self.places = np.zeros((1, 3), np.int64)
        self.count = 0

    def nearest_at_least(self, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        num_sufficient = self.depths[: self.count].searchsorted(-amounts, "right")
        return self.places[num_sufficient - 1], num_sufficient > 0

    def extend(self, balances: np.ndarray, positions: np.ndarray) -> None:
        is_suffix_max = balances > np.append(
            np.maximum.accumulate(balances[:0:-1])[::-1], -np.inf
        )
        num_retained = self.depths[: self.count].searchsorted(-balances.max())
        self.count = num_retained + np.count_nonzero(is_suffix_max)
        if self.count > len(self.depths):
            self.depths = np.resize(self.depths, 2 * self.count)
            self.places = np.resize(self.places, (2 * self.count, 3))
        (
            self.depths[num_retained : self.count],
            self.places[num_retained : self.count],
        ) = (-balances[is_suffix_max], positions[is_suffix_max])


def _with_covering_slice(
    accounts: OrderedGroups, declines: DataFrame, events: DataFrame
) -> DataFrame:
    """Add ``target``: for an unresolved decline, the first later slice whose maximum balance covers its amount."""
    # Collects only one value per hot slice to the driver, regardless of data size.
    slice_maxima = (
        accounts.hot_rows(events)
        .groupBy(accounts.slice)
        .agg(F.max("balance"))
        .toArrow()
        .sort_by(accounts.slice)
    )
    slice_ids, max_balances = (column.to_numpy() for column in slice_maxima.columns)

    def find_target_slices(source_slices: pa.Array, amounts: pa.Array) -> pa.Array:
        source_slices, amounts, target_slices = (
            source_slices.to_numpy(),
            amounts.to_numpy(),
            np.zeros(len(source_slices), np.int64),
        )
        for source_slice in np.unique(source_slices):
            is_later = (slice_ids > source_slice) & (
                slice_ids // SLICE_STRIDE == source_slice // SLICE_STRIDE
            )
            in_source = source_slices == source_slice
            first_covering_idx = np.maximum.accumulate(
                max_balances[is_later]
            ).searchsorted(amounts[in_source])
            target_slices[in_source] = np.append(slice_ids[is_later], 0)[
                first_covering_idx
            ]
        return pa.array(target_slices, mask=target_slices == 0)

    source_slice = expr(f"if(cover IS NULL, {accounts.slice}, 0)")
    return declines.withColumn(
        "target", arrow_udf(find_target_slices, "bigint")(source_slice, "amount")
    )
