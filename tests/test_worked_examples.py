"""Query tests on small inputs with hand-computed results, covering both sides of each boundary condition."""

from __future__ import annotations

import math
from datetime import date

import pytest

from passbook import schemas
from passbook.cli import find_queries
from tests.support import at, append_parquet_file, rows

QUERIES = find_queries()
HOUR, DAY, INSTANT = 3600, 86_400, 0.000001


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that appends to the input tables and collects a query's rows. Inputs accumulate across calls."""

    def run_query(name: str, **tables) -> list[tuple]:
        for table, values in tables.items():
            append_parquet_file(
                tmp_path / f"{table}.parquet", schemas.BY_TABLE[table], values
            )
        return rows(QUERIES[name](spark, str(tmp_path)))

    return run_query


def commands(*specs) -> list[tuple]:
    """Build command rows from (account, time, command, amount) tuples, with sequence numbers starting at 1."""
    return [
        (seq, account, at(time), *rest)
        for seq, (account, time, *rest) in enumerate(specs, 1)
    ]


def build_balance_inquiries(*accounts_and_times) -> list[tuple]:
    return commands(
        *[
            (*account_and_time, "get_balance", None)
            for account_and_time in accounts_and_times
        ]
    )


def event(
    journal_seq, kind="credited", amount=1.0, account="a", time=0, stated=None
) -> tuple:
    return account, journal_seq, at(time), kind, amount, stated


def snapshot(
    journal_seq, balance=0.0, seq_no=0, account="a", time=0, history=()
) -> tuple:
    return (
        account,
        journal_seq,
        at(time),
        seq_no,
        balance,
        [(None, *entry) for entry in history],
    )


def test_duplicate_commands(run):
    command_rows = commands(
        *[("a", time, "deposit", 1.0) for time in (5, 0, 10, 15 + INSTANT)],
        *[
            ("a", 1, "withdraw", 1.0),
            ("A", 1, "deposit", 1.0),
            ("a", 2, "withdraw", 0.0),
            ("a", 2, "withdraw", -0.0),
        ],
        *[("a", 3, "get_balance", None)] * 2,
    )
    assert run("duplicate_commands", commands=[*command_rows, command_rows[4]]) == [
        (1, "a", "deposit", 1.0, 2, 2),
        (3, "a", "deposit", 1.0, 1, 2),
        (8, "a", "withdraw", 0.0, 7, 7),
    ]


def test_journal_audit(run):
    journal = [
        *[
            event(1, "debited", 99.0),
            event(2, "declined", 10.0),
            event(3, "declined", 10.5),
            event(4, "debited", 10.0),
        ],
        *[
            event(n, "balance", None, stated=stated)
            for n, stated in ((5, 0.001), (6, 0.0011), (7, math.inf))
        ],
        *[
            event(8, "declined", None),
            event(9, "debited", 0.5, stated=7.0),
            event(10, amount=math.nan, stated=0.0),
        ],
    ]
    assert run(
        "journal_audit",
        journal=journal,
        snapshots=[snapshot(1, 3.0), snapshot(1, 10.0, time=1)],
    ) == [
        ("a", 2, "wrong_decline", 10.0),
        ("a", 6, "wrong_balance", 0.0),
        ("a", 8, "wrong_decline", 0.0),
        ("a", 9, "overdraft", -0.5),
        ("a", 10, "wrong_balance", -0.5),
    ]


def test_journal_gaps(run):
    seqs_by_account = {"a": (1, 7, 7, 8, 10), "b": (2,), "sound": (4, 5)}
    journal = [
        event(n, account=account, time=n)
        for account, journal_seqs in seqs_by_account.items()
        for n in journal_seqs
    ]
    snapshots = [
        snapshot(4),
        snapshot(2, time=9),
        snapshot(3, account="sound"),
        snapshot(5, account="only-saved"),
    ]
    expected = [("a", 5, 6, at(7)), ("a", 9, 9, at(10)), ("b", 1, 1, at(2))]
    assert run("journal_gaps", journal=journal, snapshots=snapshots) == expected


def test_snapshot_audit(run):
    # Floating-point rounding against 1e17 loses the 1.0 unless the history is summed oldest first.
    order_sensitive_history = [("credited", 1.0), ("debited", 1e17), ("credited", 1e17)]
    snapshots = [
        snapshot(1, 1.0, 3, history=order_sensitive_history),
        snapshot(2, 0.001),
        snapshot(3, math.nan, 1),
    ]
    snapshots += [
        snapshot(4, 0.0011, 2, history=[("declined", 5.0), ("credited", math.inf)])
    ]
    snapshots += [("a", 5, at(0), 0, 0.0, None)]
    assert [row[3:] for row in run("snapshot_audit", snapshots=snapshots)] == [
        (3, 1.0, True, True),
        (0, 0.0, True, True),
        (0, 0.0, False, False),
        (2, 0.0, True, False),
        (None, None, False, False),
    ]


def test_recover_state_as_of(run):
    cutoff = -14 * DAY
    journal = [
        event(3, time=cutoff + 9),
        event(6, "declined", time=cutoff - INSTANT),
        event(7, time=cutoff),
    ]
    snapshots = [snapshot(2, 10.0, 2, time=cutoff - 1), snapshot(6, 99.0, time=cutoff)]
    snapshots += [snapshot(4, 5.0, 3, "b", cutoff - 1)]
    actual = run(
        "recover_state_as_of",
        journal=[*journal, event(1, account="too-young", time=cutoff)],
        snapshots=snapshots,
    )
    assert actual == [("a", 11.0, 4, 6, 2), ("b", 5.0, 3, 4, 0)]


def test_peak_active_accounts(run):
    command_rows = build_balance_inquiries(
        ("a", 0),
        ("b", 60),
        ("a", 200),
        ("b", 230),
        ("a", HOUR - 30),
        ("b", HOUR - 60),
        ("c", 3 * HOUR - 60),
    )
    expected = [
        (at(0), 6, 2, at(230)),
        (at(HOUR), 0, 1, at(HOUR)),
        (at(2 * HOUR), 1, 1, at(3 * HOUR - 60)),
    ]
    assert run("peak_active_accounts", commands=command_rows) == expected


def test_alert_reach(run):
    alerts = [
        (n, at(time), None)
        for n, time in enumerate((-INSTANT, 0, 60 - INSTANT, 60, 60, 90))
    ]
    actual = run(
        "alert_reach",
        commands=build_balance_inquiries(("a", 0), ("a", 59), ("b", 30)),
        alerts=alerts,
    )
    assert [row[2:] for row in actual] == [
        (0, 0, 0),
        (1, 1, 0),
        (2, 2, 0),
        (2, 1, 1),
        (2, 1, 1),
        (2, 0, 2),
    ]


def test_overdrawn_spells(run):
    transactions = [
        ("withdraw", 1.0),
        ("deposit", -1.0),
        ("withdraw", 0.0),
        ("deposit", -2.0),
        ("deposit", 3.0),
    ]
    command_rows = commands(
        *[
            ("a", time, *transaction)
            for time, transaction in enumerate([*transactions, ("deposit", -1e-300)], 1)
        ]
    )
    expected = [
        ("a", 2, at(2), 5, at(5), -3.0, 1),
        ("a", 6, at(6), None, None, -1e-300, 0),
    ]
    assert run("overdrawn_spells", commands=command_rows) == expected


def test_decline_streaks(run):
    amounts = {
        1: 5.0,
        3: math.inf,
        9: 2.0,
        11: 1.0,
        12: 1.0,
        14: None,
        15: None,
        16: math.nan,
    }
    journal = [event(n, "declined", amount) for n, amount in amounts.items()]
    journal += [
        event(2),
        event(10, "debited"),
        event(12, "declined"),
        event(13, "debited"),
        event(17),
    ]
    assert run("decline_streaks", journal=journal) == [
        ("a", 1, 9, 3, 5.0, False),
        ("a", 14, 16, 3, None, True),
    ]


def test_time_order_differences(run):
    command_rows = commands(
        ("a", 5, "deposit", 10.0), ("a", 4, "withdraw", 10.0), ("a", 5, "withdraw", 4.0)
    )
    expected = [
        (2, "a", 10.0, "debited", "declined", 10.0, 0.0),
        (3, "a", 4.0, "declined", "debited", 0.0, 10.0),
    ]
    assert run("time_order_differences", commands=command_rows) == expected


def test_required_opening_balance(run):
    transactions = [
        ("a", "deposit", 10.0),
        ("a", "withdraw", 50.0),
        ("a", "withdraw", 5.0),
        ("a", "deposit", 99.0),
    ]
    transactions += [
        ("exact", "deposit", 3.0),
        ("exact", "withdraw", 3.0),
        ("saver", "deposit", -1.0),
    ]
    command_rows = commands(
        *[(account, 0, *transaction) for account, *transaction in transactions]
    )
    assert run("required_opening_balance", commands=command_rows) == [
        ("a", 2, 1, 45.0),
        ("exact", 1, 0, 0.0),
    ]


def test_top_accounts_by_day(run):
    # In UTF-8 the full-width letter sorts before the emoji, unlike in UTF-16.
    journal = [event(1, amount=0.3, account=account) for account in "😀ａbcdefghZ"]
    journal += [
        event(1, amount=0.1),
        event(2, "debited", -0.2, time=DAY - INSTANT),
        event(3, "declined", 9.0),
    ]
    actual = run(
        "top_accounts_by_day",
        journal=[*journal, event(4, amount=math.inf), event(5, time=DAY)],
    )
    expected_first_day = [
        (date(2025, 3, 1), n, account, 0.3, 1 + (account == "a"))
        for n, account in enumerate("Zabcdefghａ", 1)
    ]
    assert actual == [*expected_first_day, (date(2025, 3, 2), 1, "a", 1.0, 1)]


def test_consumer_lag(run):
    log = [(offset, None, None, at(offset), "t", 0) for offset in (0, 10, 10, 20)]
    commits = [
        (1, "g", "t", 0, 21, at(99)),
        (2, "other", "t", 0, 0, at(10)),
        (3, "g", "t", 0, 10, at(20 - INSTANT)),
    ]
    actual = run(
        "consumer_lag",
        command_log=log,
        offset_commits=[*commits, (4, "g", "t", 7, 0, at(0))],
    )
    assert [row[4:] for row in actual] == [(0, 0, 0), (3, 2, 0), (2, 1, 2), (0, 0, 0)]


def test_partition_handovers(run):
    offsets_and_workers = [(5, "one"), (6, None), (6, "two"), (7, "two"), (8, "one")]
    acks = [
        (n, "t", 0, offset, at(n), worker)
        for n, (offset, worker) in enumerate(offsets_and_workers)
    ]
    assert [row[2:] for row in run("partition_handovers", publish_acks=acks)] == [
        (0, at(0), at(1), 2, 0, "one", None),
        (2, at(2), at(3), 2, 1, "two", "one"),
        (4, at(4), at(4), 1, 0, "one", "two"),
    ]


def test_bucket_load(run):
    # "C" and "a" hash to 67 and 97, and "polygenelubricants" hashes to the minimum 32-bit integer.
    command_rows = build_balance_inquiries(
        ("a", 0),
        ("C", 0),
        ("polygenelubricants", 0),
        ("polygenelubricants", 0),
        (None, 0),
    )
    assert run("bucket_load", commands=[*command_rows, command_rows[1]]) == [
        (-8, 1, 2, "polygenelubricants", 2),
        (7, 2, 2, "a", 1),
    ]


def answer(request_no, batch_no, *ids, status=200) -> tuple:
    return (
        request_no,
        "market",
        batch_no,
        status,
        "".join(f"{value}\n" for value in ids),
        at(0),
    )


def test_id_retry_plan(run):
    requests = [
        (request_no, 1, "market", n, at(0))
        for request_no, n in enumerate((10, 1, 8, 0), 1)
    ]
    responses = [
        answer(1, 0, 7),
        answer(1, 0, 7),
        answer(1, 4, 8, status=503),
        answer(2, 0, 1, 2),
    ]
    expected = [(1, 5, "market", 9, 8), (1, 6, "market", 9, 1), (3, 1, "market", 8, 8)]
    assert (
        run("id_retry_plan", id_requests=requests, id_responses=responses) == expected
    )


def test_collision_groups_and_backfill(run):
    entity_specs = [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 2),
        (2, 3),
        (2, 4),
        (2, 5),
        (2, 6),
        (3, 5),
    ]
    input_tables = {
        "entities": [
            (10 * n, run_id, entity, None, "market")
            for n, (run_id, entity) in enumerate(entity_specs)
        ],
        "id_requests": [(run_id, run_id, "market", 8, at(0)) for run_id in (1, 2)],
        "id_responses": [answer(1, 0, 7, 7), answer(2, 0, 8, 8, 9)],
        "reserved_ids": [
            (0, 9, "market"),
            (1, 2, "selection"),
            (2, 3, "market"),
            (3, 3, "market"),
        ],
    }
    expected_groups = [
        (0, "market", 1, 0, 3),
        (10, "market", 2, 0, 3),
        (40, "market", 3, 0, 3),
        (50, "market", 4, 50, 1),
    ]
    assert run("id_collision_groups", **input_tables) == expected_groups
    assert run("backfill_missing_ids") == [
        (60, "market", 5, None, 3),
        (70, "market", 6, None, None),
    ]


def test_positional_assignments(run):
    entity_specs = [
        (2, 1, "selection"),
        (9, 1, "market"),
        (10, 2, "market"),
        (11, 1, "market"),
        (30, 2, "selection"),
    ]
    input_tables = {
        "entities": [
            (pos, -pos, entity, None, entity_type)
            for pos, entity, entity_type in entity_specs
        ],
        "reserved_ids": [
            (0, 5, "market"),
            (1, 6, "market"),
            (5, 6, "selection"),
            (7, 6, "market"),
        ],
    }
    expected_positions = [(2, 0, 3), (9, 0, 0), (10, 1, 1), (11, 2, 2), (30, 1, 4)]
    assert [
        (row[0], *row[-2:]) for row in run("concat_ordered", **input_tables)
    ] == expected_positions
    assert run("assignments_by_id") == [
        ("market", 6, 2, True, "2,10"),
        ("selection", 6, 1, False, "11"),
    ]
    assert run("id_holders") == [
        ("market", 6, 2, 2, True),
        ("market", 6, 10, 2, True),
        ("selection", 6, 11, 1, False),
    ]
    assert run("assignments_by_type") == [
        ("market", 2, 1, 1, 2, 10),
        ("selection", 1, 1, 1, 11, 11),
    ]
    assert [(row[0], row[-1]) for row in run("assign_ids_by_type")] == [
        (2, 6),
        (10, 6),
        (11, 6),
        (30, None),
    ]
