"""Test ledger rules against worked examples and a sequential reference implementation."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings as search, strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size

from passbook import schemas
from passbook.functions import money
from passbook.operators import (
    activity,
    declines,
    deposit_only,
    history,
    replay,
    statements,
    what_if,
)
from passbook.operators.commands import filter_valid_commands
from passbook.operators.folds import ROWS_PER_PASS_SETTING
from passbook.operators.ledger import (
    apply_commands,
    compute_balances_before,
    group_commands_by_account,
    filter_snapshot_events,
)
from passbook.session import changed_settings
from tests import plain
from tests.support import (
    assert_same_rows,
    at,
    get_physical_plan,
    rows,
    create_dataframe,
)

BALANCE_INQUIRY = ("get_balance", None)
STATE_COLUMNS = ("seq", "kind", "balance", "seq_no", "journal_seq")


def deposit(amount):
    return "deposit", amount


def withdraw(amount):
    return "withdraw", amount


def build_commands(spark, operations, accounts=None):
    accounts = accounts or ["acc-1"] * len(operations)
    values = [
        (seq, account, at(seq), *operation)
        for seq, (account, operation) in enumerate(zip(accounts, operations), 1)
    ]
    return filter_valid_commands(
        create_dataframe(spark, schemas.COMMANDS, values[::-1])
    )


def assert_matches_sequential_ledger(commands):
    expected = plain.ledger(commands.orderBy("seq").toArrow().to_pylist())
    assert_same_rows(apply_commands(commands).select(*STATE_COLUMNS), expected)


def test_deposits_inquiries_and_withdrawals(spark):
    operations = [
        deposit(10.0),
        BALANCE_INQUIRY,
        deposit(12.0),
        BALANCE_INQUIRY,
        BALANCE_INQUIRY,
        BALANCE_INQUIRY,
        withdraw(5.0),
        withdraw(50.0),
        BALANCE_INQUIRY,
    ]
    events = apply_commands(build_commands(spark, operations))
    assert rows(events, *STATE_COLUMNS) == [
        (1, "credited", 10.0, 1, 1),
        (2, "balance", 10.0, 1, 2),
        (3, "credited", 22.0, 2, 3),
        (4, "balance", 22.0, 2, 4),
        (5, "balance", 22.0, 2, 5),
        (6, "balance", 22.0, 2, 6),
        (7, "debited", 17.0, 3, 7),
        (8, "declined", 17.0, 4, 8),
        (9, "balance", 17.0, 4, 9),
    ]
    last_history = history.history_at(events.filter("seq = 9"), events)
    assert rows(last_history, "history_pos", "entry.kind", "entry.amount") == [
        (0, "declined", 50.0),
        (1, "debited", 5.0),
        (2, "credited", 12.0),
        (3, "credited", 10.0),
    ]


@pytest.mark.parametrize(
    ("moves", "kind", "balance"),
    [
        ([deposit(10.0), withdraw(10.0)], "debited", 0.0),
        ([deposit(10.0), withdraw(50.0), withdraw(5.0)], "debited", 5.0),
        ([deposit(0.3), withdraw(0.1), withdraw(0.2)], "declined", 0.19999999999999998),
        ([withdraw(0.0)], "debited", 0.0),
        ([withdraw(-5.0)], "debited", 5.0),
        ([deposit(-5.0), withdraw(0.0)], "declined", -5.0),
        (
            [deposit(math.nan), deposit(math.inf), withdraw(None), BALANCE_INQUIRY],
            "balance",
            0.0,
        ),
        ([deposit(1.7e308), deposit(1.7e308), withdraw(1.7e308)], "debited", math.inf),
    ],
)
def test_edge_case_amounts(spark, moves, kind, balance):
    assert rows(apply_commands(build_commands(spark, moves)), "seq", "kind", "balance")[
        -1
    ] == (len(moves), kind, balance)


def test_inquiries_also_trigger_snapshots_when_seq_no_is_multiple_of_ten(spark):
    events = apply_commands(
        build_commands(
            spark,
            [BALANCE_INQUIRY, *[deposit(1.0)] * 10, BALANCE_INQUIRY, deposit(1.0)],
        )
    )
    assert rows(filter_snapshot_events(events), "journal_seq", "seq_no") == [
        (1, 0),
        (11, 10),
        (12, 10),
    ]


def test_deposit_only_ledger_does_not_journal_inquiries(spark):
    replies = deposit_only.apply_supported_commands(
        build_commands(spark, [deposit(30.0), withdraw(1.0), BALANCE_INQUIRY])
    )
    expected = [(1, "credited", 30.0, 1), (3, "balance", 30.0, None)]
    assert rows(replies, "seq", "kind", "balance", "journal_seq") == expected


amounts = st.sampled_from([0.1, 0.2, 0.3, 1.0]) | st.floats(
    allow_nan=False, allow_infinity=False
)


@search(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("ab"), st.tuples(st.sampled_from(plain.COMMANDS), amounts)
        ),
        min_size=8,
    )
)
def test_arbitrary_commands_match_sequential_ledger(spark, entries):
    accounts, operations = zip(*entries)
    assert_matches_sequential_ledger(build_commands(spark, operations, accounts))


def generate_skewed_commands(spark, count, deposit_share, seed=5):
    rng = random.Random(seed)
    operations = [
        (deposit if rng.random() < deposit_share else withdraw)(
            rng.randrange(5000) / 100
        )
        for _ in range(count)
    ]
    return build_commands(
        spark,
        operations,
        rng.choices(["hot", "hot", "warm", "a", "b", "c", "d", "e"], k=count),
    )


@pytest.mark.parametrize("deposit_share", [0.4, 0.9])
@pytest.mark.parametrize("leg_rows", ["1000000", "300"])
def test_hot_accounts_match_sequential_ledger_regardless_of_rows_per_pass(
    sliced, deposit_share, leg_rows
):
    commands = generate_skewed_commands(sliced, 4000, deposit_share)
    assert group_commands_by_account(commands).is_split
    with changed_settings(sliced, {ROWS_PER_PASS_SETTING: leg_rows}):
        assert_matches_sequential_ledger(commands)


def test_account_spanning_multiple_arrow_batches(spark):
    rng = random.Random(9)
    operations = [
        rng.choice([deposit, withdraw])(rng.randrange(5000) / 100)
        for _ in range(25_000)
    ]
    assert_matches_sequential_ledger(build_commands(spark, operations))


def test_event_replay_reproduces_balances(sliced):
    events = apply_commands(generate_skewed_commands(sliced, 3000, 0.5))
    journal = events.select("account_no", "journal_seq", "kind", "amount")
    state_columns = ("account_no", "journal_seq", "balance", "seq_no")
    assert rows(
        replay.replay(replay.group_journal_by_account(journal), journal), *state_columns
    ) == rows(events, *state_columns)


def test_downstream_filters_and_joins_are_not_pushed_below_fold(spark):
    events = apply_commands(
        build_commands(spark, [deposit(10.0), withdraw(4.0), deposit(1.0)])
    )
    join_keys = create_dataframe(spark, "seq bigint", [(3,)])
    for filtered in (
        events.filter("seq = 3"),
        events.join(join_keys, "seq"),
        events.join(join_keys, "seq", "left_semi"),
    ):
        assert rows(filtered, "balance") == [(7.0,)]


def test_ledger_shuffles_once_and_prunes_unused_columns(spark, small_dir):
    commands = filter_valid_commands(
        spark.read.parquet(f"{small_dir}/commands.parquet")
    )
    plan = get_physical_plan(apply_commands(commands).select("seq", "balance"))
    assert plan.count("Exchange") == 1 and "ts:timestamp" not in plan


def test_history_spanning_multiple_pages_is_complete(spark):
    events = apply_commands(
        build_commands(spark, [deposit(float(n)) for n in range(1, 601)])
    )
    entries = history.history_at(
        events.filter("seq_no = 512").select("account_no", "seq_no"), events
    )
    assert rows(entries.select("history_pos", "entry.amount")) == [
        (n, 512.0 - n) for n in range(512)
    ]


def test_finds_covering_command_for_decline_across_slices(sliced):
    operations = [withdraw(900.0), withdraw(5000.0), *[deposit(1.0)] * 1000]
    covering_commands = declines.find_first_covering_commands(
        build_commands(sliced, operations)
    )
    assert rows(covering_commands, "seq", "covered_seq", "commands_waited") == [
        (1, 902, 901),
        (2, None, None),
    ]


def test_cents_stay_exact_beyond_double_precision(spark):
    operations = [deposit(1e300), deposit(0.01), withdraw(1e300), withdraw(0.01)]
    differences = what_if.find_rounding_differences(build_commands(spark, operations))
    assert rows(differences, "seq", "kind_in_doubles", "kind_in_cents") == [
        (4, "declined", "debited")
    ]


def test_totals_handle_amounts_beyond_decimal_range(spark):
    commands = build_commands(spark, [deposit(1e300), deposit(0.1), withdraw(0.1)])
    totals = statements.compute_account_totals(apply_commands(commands))
    assert rows(totals, "credited_total", "debited_total") == [(1e300, 0.1)]


def test_daily_funds_include_days_without_activity(spark):
    commands = build_commands(spark, [deposit(5.0), deposit(-2.0)], ["a", "b"])
    funds = statements.compute_daily_funds(
        commands.withColumn("ts", expr("ts + seq * INTERVAL 2 DAYS"))
    )
    assert [row[1:] for row in rows(funds)] == [
        (1, 0, 5.0, 0.0),
        (1, 0, 5.0, 0.0),
        (2, 1, 5.0, -2.0),
    ]


def test_totals_are_order_independent_at_any_magnitude(spark):
    terms = [1e30, 1e12, -1e30, 0.25, 1.7e308, -1.7e308]
    permuted_rows = [
        (number, term)
        for number, permutation in enumerate(itertools.permutations(terms))
        for term in permutation
    ]
    amounts = create_dataframe(
        spark,
        "number int, amount double",
        [*permuted_rows, (-1, math.inf), (-1, 1.0), (-2, None)],
    )
    actual = rows(amounts.groupBy("number").agg(money.total("amount").alias("total")))
    assert actual == [
        (-2, 0.0),
        (-1, math.inf),
        *[(number, 1e12 + 0.25) for number in range(720)],
    ]


def test_cents_beyond_max_double_are_not_clipped(spark):
    operations = [
        deposit(1.0e308),
        withdraw(1.5e308),
        withdraw(0.5e308),
        withdraw(0.25e308),
    ]
    assert what_if.find_rounding_differences(
        build_commands(spark, operations)
    ).isEmpty()


@pytest.mark.parametrize("accounts", [1, 47, 48, 400])
def test_vectorized_balances_match_sequential_ledger(accounts):
    rng = np.random.default_rng(accounts)
    account_ids = np.repeat(np.arange(accounts), rng.zipf(1.6, accounts).clip(max=700))
    sign = rng.integers(-1, 2, len(account_ids))
    amount = rng.integers(0, 9, len(account_ids)) / 10
    commands = zip(
        account_ids, np.array(["get_balance", "deposit", "withdraw"])[sign], amount
    )
    events = plain.ledger(
        [
            dict(zip(("account_no", "command", "amount"), command))
            for command in commands
        ]
    )
    starts = account_ids.searchsorted(np.arange(accounts))
    expected = np.roll([event["balance"] for event in events], 1)
    expected[starts] = 0
    assert (
        compute_balances_before(starts, np.zeros(accounts), sign, amount) == expected
    ).all()


@pytest.mark.parametrize("pauses", [[7], [0, 1, 2, 9], [1, 1, 1, 3, 60]])
def test_windows_for_continuously_active_account_use_few_slice_transitions(
    sliced, pauses
):
    times = list(itertools.accumulate(random.Random(1).choices(pauses, k=30_000)))
    commands = create_dataframe(
        sliced,
        schemas.COMMANDS,
        [(n, "hot", at(time), *BALANCE_INQUIRY) for n, time in enumerate(times)],
    )
    starts = sorted(
        set(
            itertools.accumulate(
                times,
                lambda window_start, time: (
                    window_start if time < window_start + 60 else time
                ),
            )
        )
    )
    with changed_settings(
        sliced, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}
    ):
        assert rows(activity.find_windows(commands), "window_start") == [
            (at(start),) for start in starts
        ]
    transitions = activity.compute_slice_transitions(
        group_commands_by_account(commands, ["ts", "seq"]), commands
    )
    assert 0 < transitions.agg(F.sum(size("exits"))).first()[0] < len(times) / 20
