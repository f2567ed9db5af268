"""Small synthetic test tables with dirty data and key skew: one hot key holds a third of the rows.

The malformed bytes and strings are intentional.
"""

from __future__ import annotations

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from passbook import schemas
from passbook.defaults import TOPIC
from tests import plain
from tests.support import create_arrow_table, at

ACCOUNTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "007",
    "7",
    "é",
    "é",
    "😀",
    "polygenelubricants",
    "x" * 200,
    "b",
    "c",
]
EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -40.0,
    -0.3,
    0.005,
    1.005,
    2.675,
]
EVENT_KINDS = [
    "credited",
    "credited",
    "debited",
    "declined",
    "declined",
    "balance",
    "adjusted",
]
ID_TYPES = ["market", "selection", "selection", "selection", ""]
EDGE_CASE_TOPICS = ["account-legacy", "", "a/b=%41, c"]
SECONDS_PER_DAY = 86_400


def write_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    log = _generate_log(rng)
    requests = _generate_requests(rng)
    tables = {
        "commands": _generate_commands(rng),
        "raw_commands": _generate_entries(rng),
        "command_log": log,
        "publish_acks": _generate_acks(rng, log),
        "offset_commits": _commits(rng),
        "journal": _generate_journal(rng),
        "snapshots": _generate_snapshots(rng),
        "alerts": [
            (3 * n, _generate_timestamp(rng, 20 * n), rng.choice([None, "", "test"]))
            for n in range(300)
        ],
        "entities": _generate_entities(rng),
        "id_requests": requests,
        "id_responses": _generate_responses(rng, requests),
        "reserved_ids": [
            (3 * n, _choose_skewed(rng, 5, range(-9, 900)), rng.choice(ID_TYPES))
            for n in range(560)
        ],
    }
    for name, records in tables.items():
        records = rng.sample(records, len(records))
        pq.write_table(
            create_arrow_table(schemas.BY_TABLE[name], records),
            output_dir / f"{name}.parquet",
        )


def _choose_skewed(rng, hot_value, other_values):
    return hot_value if rng.random() < 0.36 else rng.choice(other_values)


def _generate_amount(rng):
    return (
        rng.choice(EDGE_CASE_AMOUNTS)
        if rng.random() < 0.1
        else rng.choice([0.1, 0.2, 0.3, 0.3, 0.7, 5.0, 12.34])
    )


def _generate_timestamp(rng, seconds):
    """Return a jittered timestamp, occasionally days old. 5-second steps make ties and window boundaries common."""
    return at(
        5 * (seconds // 5 + rng.randint(-6, 6))
        - (rng.randint(1, 3) * SECONDS_PER_DAY if rng.random() < 0.02 else 0)
    )


def _add_duplicates(rng, records):
    return records + rng.choices(records, k=len(records) // 20)


def _generate_commands(rng):
    commands = []
    for n in range(1200):
        command = (
            rng.choice(["DEPOSIT", None])
            if n % 50 == 0
            else rng.choice(plain.COMMANDS + plain.COMMANDS[:2])
        )
        timestamp = _generate_timestamp(
            rng, 5 * n + (3 * SECONDS_PER_DAY if n > 1000 else 0)
        )
        commands.append(
            (
                n * n - 500,
                _choose_skewed(rng, "hot", [*ACCOUNTS, None]),
                timestamp,
                command,
                _generate_amount(rng),
            )
        )
    for seq, (command, amount) in enumerate(
        [("deposit", 0.3), ("withdraw", 0.1), ("withdraw", 0.2)], -800
    ):
        commands.append((seq, "hot", at(0), command, amount))
    return _add_duplicates(rng, commands) + [
        (-900, "inquirer", at(0), "get_balance", 3.0)
    ]


def _generate_entries(rng):
    options = ["1", "2", "3"] * 8 + [
        "4",
        "+1",
        "002",
        "0",
        "5",
        "-1",
        " 1",
        "1\n",
        "１",
        "",
        None,
        "1.0",
        "9" * 30,
    ]
    amounts = ["10", "0.5"] * 12 + [
        "0",
        "-0",
        ".5",
        "5.",
        " 7\n",
        "1e3",
        "1E-400",
        "1e400",
        "2d",
        "3.5F",
        "+4",
        ".",
    ]
    amounts += [
        "1,5",
        "NaN",
        "Infinity",
        "0x10",
        "1e",
        "1.2.3",
        " 5",
        "５",
        "",
        None,
        "1dd",
        "\x001",
    ]
    return [
        (
            2 * n,
            at(n),
            rng.choice(options),
            _choose_skewed(rng, "hot", [*ACCOUNTS, None]),
            rng.choice(amounts),
        )
        for n in range(900)
    ]


def _generate_log(rng):
    records = []
    for n in range(900):
        account = _choose_skewed(rng, "hot", ACCOUNTS)
        value = plain.encode(account, rng.choice(plain.COMMANDS), _generate_amount(rng))
        if rng.random() < 0.12:
            merged = value + plain.encode("", rng.choice(plain.COMMANDS), 0.0)
            value = rng.choice(
                [
                    None,
                    b"",
                    value[:-1],
                    b"\x0a\x01\xff",
                    b"{}",
                    b"\x78\x05" + value,
                    merged,
                ]
            )
        key = (
            rng.choice([None, b"", b"\xff"])
            if rng.random() < 0.05
            else account.encode()
        )
        partition = (
            rng.randrange(5)
            if rng.random() < 0.05
            else abs(plain.string_hash(account)) % 5
        )
        topic, partition = (
            (EDGE_CASE_TOPICS[n % 3], 0) if n % 20 == 0 else (TOPIC, partition)
        )
        records.append(
            (n // 2 * 3, key, value, _generate_timestamp(rng, 6 * n), topic, partition)
        )
    return _add_duplicates(
        rng, list({(row[0], *row[4:]): row for row in records}.values())
    )


def _generate_acks(rng, log):
    hot_record = next(row for row in log if plain.decode(row[2])["payload_case"] == 3)
    acked = [_choose_skewed(rng, hot_record, log[:600]) for _ in range(800)] + [
        (1, None, None, at(0), TOPIC, 9)
    ]
    delays = [timedelta(seconds=seconds) for seconds in (-2, 0.0005, 5, 9)]
    return [
        (
            7 * n,
            topic,
            partition,
            offset,
            sent_at + rng.choice(delays),
            f"node-{n // 150 % 3}" if n % 4 else None,
        )
        for n, (offset, _, _, sent_at, topic, partition) in enumerate(acked)
    ]


def _commits(rng):
    consumer_groups = ["ledger-main", "ledger-manual", "ledger-audit"]
    return [
        (
            n,
            rng.choice(consumer_groups),
            TOPIC,
            rng.choice([0, 0, 1, 2, 3, 7]),
            rng.randrange(900),
            _generate_timestamp(rng, 60 * n),
        )
        for n in range(90)
    ] + [(99, "ledger-audit", TOPIC, 1, 10**9, at(0))]


def _generate_journal(rng):
    events, last_seq = [], {"a": 20, "b": -3}
    for n in range(1100):
        account = _choose_skewed(rng, "hot", ACCOUNTS)
        last_seq[account] = last_seq.get(account, 0) + (
            3 if n > 500 and rng.random() < 0.02 else 1
        )
        timestamp = _generate_timestamp(rng, 30 * n - 14 * SECONDS_PER_DAY - 20_000)
        events.append(
            (
                account,
                last_seq[account],
                timestamp,
                rng.choice(EVENT_KINDS),
                _generate_amount(rng),
                _generate_amount(rng),
            )
        )
    return _add_duplicates(rng, events) + [
        ("before-first", 0, at(-20 * SECONDS_PER_DAY), "credited", 1.0, None)
    ]


def _generate_snapshots(rng):
    def generate_history():
        entries = [
            (
                rng.choice([None, at(0)]),
                rng.choice([*EVENT_KINDS, None]),
                _generate_amount(rng),
            )
            for _ in range(9)
        ]
        return entries[: rng.randrange(10)]

    balances = [0.0, 1.1, -2.0]
    accounts = ["hot", "hot", "a", "a", "a", "", "😀", "only-saved", "7", "7"]
    return [
        (
            account,
            rng.choice([20, 20, 30]),
            at((n - 19) * SECONDS_PER_DAY),
            rng.randrange(6),
            rng.choice(balances),
            generate_history(),
        )
        for n, account in enumerate(accounts)
    ] + [
        ("c", 5, at(-20 * SECONDS_PER_DAY), 0, math.nan, []),
        (
            "A",
            10**6,
            at(-20 * SECONDS_PER_DAY),
            1,
            0.3,
            [(None, "credited", 0.3)] * 300,
        ),
    ]


def _generate_entities(rng):
    names = [None, "", "x"]
    return [
        (
            5 * n - 20,
            _choose_skewed(rng, 1, range(2, 16)),
            rng.randrange(90),
            rng.choice(names),
            rng.choice(ID_TYPES),
        )
        for n in range(700)
    ]


def _generate_requests(rng):
    sizes = [-(2**31), -1, 0, 1, 8, 9, 16, 20, 31]
    requests = [
        (n, rng.randrange(1, 19), rng.choice(ID_TYPES), rng.choice(sizes), at(n % 2))
        for n in range(2, 45)
    ]
    return [(1, 1, "selection", 1500, at(0)), *requests]


def _generate_responses(rng, requests):
    edge_cases = [
        (503, "1\n"),
        (None, None),
        (200, None),
        (200, ""),
        (200, "\n"),
        (200, "+01\n-2\n\n"),
        (200, "1\n\n2"),
    ]
    edge_cases += [
        (200, "1\r\n"),
        (200, " 1"),
        (200, "2147483648"),
        (200, "-2147483648\n" + "0" * 30),
        (200, "1.0"),
    ]
    responses = []
    for request_no, _, id_type, num_ids, _ in [*requests, (99, 0, "market", 8, None)]:
        for batch_no in range(
            -1 if request_no % 9 == 0 else 0,
            -(-max(num_ids, 0) // 8) + (request_no % 7 == 0),
        ):
            body = "".join(f"{rng.randrange(1, 500)}\n" for _ in range(8))
            status, body = (
                rng.choice(edge_cases) if rng.random() < 0.12 else (200, body)
            )
            if rng.random() < 0.98:
                responses.append(
                    (
                        request_no,
                        id_type,
                        batch_no,
                        status,
                        body,
                        at(rng.choice([2] * 25 + [5, 5.5])),
                    )
                )
    return _add_duplicates(rng, responses)
