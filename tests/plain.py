"""Pure-Python reference implementation of the ledger rules, used to validate the Spark jobs."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta
from functools import cache

import pytest

from passbook.defaults import TOPIC

COMMANDS = ("deposit", "withdraw", "get_balance")


@cache
def message_class():
    """Build the account message class using the protobuf library."""
    descriptors = pytest.importorskip("google.protobuf.descriptor_pb2")
    factory = pytest.importorskip("google.protobuf.message_factory")
    pool = pytest.importorskip("google.protobuf.descriptor_pool").DescriptorPool()
    file_proto = descriptors.FileDescriptorProto(name="account.proto", syntax="proto3")
    file_proto.message_type.add(name="Money").field.add(
        name="amount", number=2, type="TYPE_DOUBLE"
    )
    file_proto.message_type.add(name="Nothing")
    payload = file_proto.message_type.add(
        name="Payload", oneof_decl=[{"name": "command"}]
    )
    for number, (name, type_name) in enumerate(
        zip(COMMANDS, ("Money", "Money", "Nothing")), 1
    ):
        payload.field.add(
            name=name,
            number=number,
            type="TYPE_MESSAGE",
            type_name=type_name,
            oneof_index=0,
        )
    message = file_proto.message_type.add(name="Message")
    message.field.add(name="account", number=1, type="TYPE_STRING")
    message.field.add(
        name="payload", number=2, type="TYPE_MESSAGE", type_name="Payload"
    )
    pool.Add(file_proto)
    return factory.GetMessageClass(pool.FindMessageTypeByName("Message"))


def encode(account_no: str, command: str, amount: float | None = None) -> bytes:
    body = {} if command == "get_balance" else {"amount": amount}
    return message_class()(
        account=account_no, payload={command: body}
    ).SerializeToString()


def decode(value: bytes | None) -> dict:
    try:
        message = message_class().FromString(value)
    except (TypeError, pytest.importorskip("google.protobuf.message").DecodeError):
        return {
            "parsed": False,
            "account_no": None,
            "payload_case": None,
            "amount": None,
        }
    command = message.payload.WhichOneof("command")
    payload_case = COMMANDS.index(command) + 1 if command else 0
    amount = (
        getattr(message.payload, command).amount if payload_case in (1, 2) else None
    )
    return {
        "parsed": True,
        "account_no": message.account,
        "payload_case": payload_case,
        "amount": amount,
    }


def coordinates(row: dict) -> tuple:
    return row["topic"], row["log_partition"], row["log_offset"]


def deduplicate_records(log: list[dict]) -> list[dict]:
    records = {coordinates(row): row for row in log}.values()
    return sorted(records, key=lambda row: (row["log_offset"], row["log_partition"]))


def translate(log: list[dict]) -> list[dict]:
    translated = []
    for record in deduplicate_records(log):
        message = decode(record["record_value"])
        command = {
            "account_no": None,
            "command": None,
            "amount": None,
            "error": None,
            "ts": record["record_ts"],
        }
        if not message["parsed"]:
            command["error"] = "bad_bytes"
        elif not message["payload_case"]:
            command["error"] = "no_payload"
        elif not math.isfinite(message["amount"] or 0):
            command["error"] = "bad_amount"
        else:
            command |= message | {"command": COMMANDS[message["payload_case"] - 1]}
        translated.append(record | command)
    return translated


def get_topic_commands(log: list[dict]) -> list[dict]:
    return [row for row in translate(log) if row["topic"] == TOPIC and not row["error"]]


def ledger(commands: list[dict], states: dict[str, tuple] | None = None) -> list[dict]:
    """Return one event per command, in order. ``states`` maps accounts to their initial (balance, seq_no, journal_seq)."""
    states, events = dict(states or {}), []
    for command in commands:
        balance, seq_no, journal_seq = states.get(command["account_no"], (0.0, 0, 0))
        if command["command"] == "get_balance":
            kind = "balance"
        elif command["command"] == "deposit":
            kind = "credited"
            balance = balance + command["amount"]
        elif command["amount"] <= balance:
            kind = "debited"
            balance = balance - command["amount"]
        else:
            kind = "declined"
        state = states[command["account_no"]] = (
            balance,
            seq_no + (kind != "balance"),
            journal_seq + 1,
        )
        events.append(
            command
            | {"kind": kind}
            | dict(zip(("balance", "seq_no", "journal_seq"), state))
        )
    return events


def positions(commits: list[dict], group_id: str) -> dict[tuple, int]:
    sorted_commits = sorted(commits, key=lambda commit: commit["commit_id"])
    return {
        (row["topic"], row["log_partition"]): row["next_offset"]
        for row in sorted_commits
        if row["group_id"] == group_id
    }


def filter_unread_commands(
    commands: list[dict], committed_offsets: dict[tuple, int]
) -> list[dict]:
    return [
        row
        for row in commands
        if row["log_offset"] >= committed_offsets.get(coordinates(row)[:2], -math.inf)
    ]


def deliveries(commands: list[dict], alerts: list[dict]) -> list[dict]:
    window_duration = timedelta(seconds=60)
    starts_by_account = defaultdict(list)
    for command in sorted(commands, key=lambda row: row["ts"]):
        window_starts = starts_by_account[command["account_no"]]
        if not window_starts or command["ts"] >= window_starts[-1] + window_duration:
            window_starts.append(command["ts"])
    return [
        alert
        | {
            "persistence_id": f"classic-acc-{account_no}",
            "alert_ts": alert["ts"],
            "window_start": start,
        }
        for account_no, window_starts in starts_by_account.items()
        for start in window_starts
        for alert in alerts
        if start <= alert["ts"] < start + window_duration
    ]


def string_hash(text: str) -> int:
    utf16_bytes = text.encode("utf-16-be")
    hash_code = 0
    for high, low in zip(utf16_bytes[::2], utf16_bytes[1::2]):
        hash_code = (31 * hash_code + 256 * high + low) % 2**32
    return hash_code - 2**32 if hash_code >= 2**31 else hash_code


def grouped(records: list[dict], key) -> dict:
    groups = defaultdict(list)
    for record in records:
        groups[key(record)].append(record)
    return groups
