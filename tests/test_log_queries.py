"""Test wire-format queries against sequential reference implementations and the protobuf library."""

from __future__ import annotations

from collections import Counter
from operator import itemgetter

import pytest

from passbook.defaults import TOPIC
from passbook.queries import alerts, consumers, messages, publishing, recovery
from passbook.schemas import PARTITION_KEY
from tests import plain
from tests.support import assert_same_rows, load, rows

by_account = itemgetter("account_no")


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_decode_messages(spark, data_dir):
    records = plain.deduplicate_records(load(data_dir, "command_log"))
    expected = [record | plain.decode(record["record_value"]) for record in records]
    assert_same_rows(messages.decode_messages(spark, data_dir), expected)


def test_translate_commands(spark, data_dir):
    assert_same_rows(
        messages.translate_commands(spark, data_dir),
        plain.translate(load(data_dir, "command_log")),
    )


def test_fail_fast_translation_raises_on_invalid_record(spark, awkward_dir):
    with pytest.raises(Exception, match="in record account-"):
        messages.translate_commands(spark, awkward_dir, fail_fast=True).count()


def add_hex_fields(command):
    value = plain.encode(command["account_no"], command["command"], command["amount"])
    return command | {
        "key_hex": command["account_no"].encode().hex(),
        "value_hex": value.hex(),
    }


def test_encode_commands(spark, data_dir):
    def is_valid_command(row):
        has_amount = row["amount"] is not None and abs(row["amount"]) < float("inf")
        return (
            row["account_no"] is not None
            and row["command"] in plain.COMMANDS[0 if has_amount else 2 :]
        )

    commands = {
        row["seq"]: row for row in load(data_dir, "commands") if is_valid_command(row)
    }
    assert_same_rows(
        messages.encode_commands(spark, data_dir),
        [add_hex_fields(row) for row in commands.values()],
    )


def test_producer_appends_after_last_offsets(sliced, awkward_dir):
    log = plain.deduplicate_records(load(awkward_dir, "command_log"))
    last_offsets = {
        record["log_partition"]: record["log_offset"]
        for record in log
        if record["topic"] == TOPIC
    }
    ts_by_seq = {
        entry["seq"]: entry["ts"] for entry in load(awkward_dir, "raw_commands")
    }
    valid_commands = (
        messages.validate_commands(sliced, awkward_dir)
        .filter("error IS NULL")
        .orderBy("seq")
    )
    expected = []
    for command in valid_commands.toArrow().to_pylist():
        partition = abs(plain.string_hash(command["account_no"])) % 5
        last_offsets[partition] = last_offsets.get(partition, -1) + 1
        log_position = {
            "topic": TOPIC,
            "log_partition": partition,
            "log_offset": last_offsets[partition],
        }
        expected.append(
            add_hex_fields(command)
            | log_position
            | {"record_ts": ts_by_seq[command["seq"]]}
        )
    assert_same_rows(messages.command_producer_job(sliced, awkward_dir), expected)


def test_misrouted_records(spark, data_dir):
    expected = []
    for row in plain.get_topic_commands(load(data_dir, "command_log")):
        key_state = {None: "missing", row["account_no"].encode(): "same"}.get(
            row["record_key"], "different"
        )
        partition = abs(plain.string_hash(row["account_no"])) % 5
        if key_state != "same" or partition != row["log_partition"]:
            expected.append(
                row | {"key_state": key_state, "expected_partition": partition}
            )
    assert_same_rows(messages.misrouted_records(spark, data_dir), expected)


def test_partition_growth_plan(spark, data_dir):
    def get_old_and_new_partitions(row):
        return tuple(
            abs(plain.string_hash(row["account_no"])) % num_partitions
            for num_partitions in (5, 8)
        )

    expected = []
    for (old, new), records in plain.grouped(
        plain.get_topic_commands(load(data_dir, "command_log")),
        get_old_and_new_partitions,
    ).items():
        counts = Counter(map(by_account, records))
        stats = {
            "accounts": len(counts),
            "record_count": len(records),
            "busiest_count": max(counts.values()),
        }
        expected.append({"old_partition": old, "new_partition": new} | stats)
    assert_same_rows(messages.partition_growth_plan(spark, data_dir), expected)


def compute_topic_events(data_dir):
    return plain.ledger(plain.get_topic_commands(load(data_dir, "command_log")))


@pytest.mark.parametrize(
    "query", [consumers.ledger_consumer_job, consumers.source_replay]
)
def test_full_topic_events_match_sequential_ledger(sliced, awkward_dir, query):
    assert_same_rows(query(sliced, awkward_dir), compute_topic_events(awkward_dir))


def test_replay_job(sliced, data_dir):
    expected = [
        events[-1] | {"declined": sum(event["kind"] == "declined" for event in events)}
        for events in plain.grouped(compute_topic_events(data_dir), by_account).values()
    ]
    assert_same_rows(consumers.ledger_replay_job(sliced, data_dir), expected)


def load_unread_commands(data_dir, group_id):
    committed_offsets = plain.positions(load(data_dir, "offset_commits"), group_id)
    return plain.filter_unread_commands(
        plain.get_topic_commands(load(data_dir, "command_log")), committed_offsets
    )


def test_assigned_partition_job(spark, small_dir):
    commands = [
        row
        for row in load_unread_commands(small_dir, "ledger-manual")
        if row["log_partition"] == 0
    ]
    assert_same_rows(
        consumers.ledger_assigned_partition_job(spark, small_dir),
        plain.ledger(commands),
    )


def test_restart_job(spark, awkward_dir):
    recovered = recovery.recover_state(spark, awkward_dir).toArrow().to_pylist()
    states = {
        row["account_no"]: (row["balance"], row["seq_no"], row["journal_seq"])
        for row in recovered
    }
    events = plain.ledger(load_unread_commands(awkward_dir, "ledger-main"), states)
    expected = {row["account_no"]: row | {"applied": 0} for row in recovered}
    expected |= {
        account: account_events[-1] | {"applied": len(account_events)}
        for account, account_events in plain.grouped(events, by_account).items()
    }
    assert_same_rows(
        consumers.ledger_restart_job(spark, awkward_dir), list(expected.values())
    )


def test_monitor(spark, awkward_dir):
    log = [row for row in load(awkward_dir, "command_log") if row["topic"] == TOPIC]
    event_counts = Counter(
        (event["log_partition"], event["kind"])
        for event in compute_topic_events(awkward_dir)
    )
    expected = []
    for partition, raw_records in plain.grouped(
        log, itemgetter("log_partition")
    ).items():
        records = plain.translate(raw_records)
        expected.append(
            {
                "log_partition": partition,
                "rows_read": len(raw_records),
                "record_count": len(records),
            }
            | {
                "first_offset": records[0]["log_offset"],
                "last_offset": records[-1]["log_offset"],
            }
            | {
                "rejected": sum(bool(record["error"]) for record in records),
                "inquiries": event_counts[partition, "balance"],
            }
            | {
                kind: event_counts[partition, kind]
                for kind in ("credited", "debited", "declined")
            }
        )
    assert_same_rows(consumers.stream_monitor(spark, awkward_dir), expected)


def load_numbered_acks(data_dir):
    attempts = Counter()
    for ack in sorted(load(data_dir, "publish_acks"), key=itemgetter("ack_id")):
        attempts[plain.coordinates(ack)] += 1
        yield ack | {"attempt": attempts[plain.coordinates(ack)]}


def test_event_lineage(sliced, data_dir):
    records_by_position = {
        plain.coordinates(row): row
        for row in load(data_dir, "command_log") + compute_topic_events(data_dir)
    }
    defaults = dict.fromkeys(
        ["record_ts", "account_no", "kind", "balance", "journal_seq"]
    )
    expected = [
        defaults | records_by_position.get(plain.coordinates(ack), {}) | ack
        for ack in load_numbered_acks(data_dir)
    ]
    assert_same_rows(publishing.event_lineage(sliced, data_dir), expected)


def test_redelivery_impact(sliced, data_dir):
    valid_commands = {
        plain.coordinates(row): row
        for row in plain.translate(load(data_dir, "command_log"))
        if not row["error"]
    }
    delivered = [
        valid_commands[log_position] | ack
        for ack in load_numbered_acks(data_dir)
        if (log_position := plain.coordinates(ack)) in valid_commands
    ]
    expected = []
    for account, deliveries in plain.grouped(delivered, by_account).items():
        first_deliveries = [row for row in deliveries if row["attempt"] == 1]
        row = {
            "account_no": account,
            "extra_deliveries": len(deliveries) - len(first_deliveries),
        }
        for suffix, events in (
            ("delivered", plain.ledger(deliveries)),
            ("once", plain.ledger(first_deliveries)),
        ):
            row[f"balance_{suffix}"] = events[-1]["balance"]
            row[f"declined_{suffix}"] = sum(
                event["kind"] == "declined" for event in events
            )
        expected += [row] * bool(row["extra_deliveries"])
    assert_same_rows(publishing.redelivery_impact(sliced, data_dir), expected)


def test_alert_broadcast_job(sliced, awkward_dir):
    expected = plain.deliveries(
        plain.get_topic_commands(load(awkward_dir, "command_log")),
        load(awkward_dir, "alerts"),
    )
    assert_same_rows(alerts.alert_broadcast_job(sliced, awkward_dir), expected)


ENTRY_COLUMNS = ("ts", "kind", "amount")


def test_retention_job(sliced, awkward_dir):
    expected = []
    for account, events in plain.grouped(
        compute_topic_events(awkward_dir), by_account
    ).items():
        defaults = dict.fromkeys([*ENTRY_COLUMNS, "seq_no", "balance"]) | {
            "account_no": account
        }
        snapshot_seq = max(
            (event["journal_seq"] for event in events if event["seq_no"] % 10 == 0),
            default=0,
        )
        expected += [
            event | {"stored_as": "event", "place": event["journal_seq"]}
            for event in events[snapshot_seq:]
        ]
        for snapshot in events[snapshot_seq - 1 : snapshot_seq] if snapshot_seq else []:
            expected.append(
                snapshot
                | dict.fromkeys(ENTRY_COLUMNS)
                | {"stored_as": "snapshot", "place": snapshot_seq}
            )
        for history_pos, event in enumerate(
            event
            for event in reversed(events[:snapshot_seq])
            if event["kind"] != "balance"
        ):
            expected.append(
                defaults
                | {name: event[name] for name in ENTRY_COLUMNS}
                | {"stored_as": "history", "place": history_pos}
            )
    assert_same_rows(consumers.consumer_retention_job(sliced, awkward_dir), expected)


def test_inquiry_answer_job(sliced, awkward_dir):
    recovered = recovery.recover_state(sliced, awkward_dir).toArrow().to_pylist()
    states = {
        row["account_no"]: (row["balance"], row["seq_no"], row["journal_seq"])
        for row in recovered
    }
    stored_history = (
        recovery.recover_history(sliced, awkward_dir)
        .orderBy("history_pos")
        .toArrow()
        .to_pylist()
    )
    histories = plain.grouped(stored_history, by_account)
    reported_counts = Counter()
    expected = []
    for event in plain.ledger(load_unread_commands(awkward_dir, "ledger-main"), states):
        entries = histories[event["account_no"]]
        if event["kind"] != "balance":
            entries.insert(0, event)
            continue
        for history_pos, entry in enumerate(
            entries[: max(len(entries) - reported_counts[event["account_no"]], 1)]
            or [{}]
        ):
            entry_fields = {name: entry.get(name) for name in ENTRY_COLUMNS}
            expected.append(
                event
                | entry_fields
                | {"history_pos": history_pos, "history_len": len(entries)}
            )
        reported_counts[event["account_no"]] = len(entries)
    assert_same_rows(consumers.inquiry_answer_job(sliced, awkward_dir), expected)


def test_catch_up_job(spark, awkward_dir):
    commits = sorted(load(awkward_dir, "offset_commits"), key=itemgetter("commit_id"))
    partitions = plain.grouped(
        plain.deduplicate_records(load(awkward_dir, "command_log")),
        itemgetter(*PARTITION_KEY),
    )
    latest_commits = {
        (row["group_id"], row["topic"], row["log_partition"]): row for row in commits
    }
    actual = {
        row[:3]: row[3:]
        for row in rows(consumers.consumer_catch_up_job(spark, awkward_dir))
    }
    group_partitions = [
        (group_id, TOPIC, partition)
        for group_id in ("ledger-audit", "ledger-main")
        for partition in range(5)
    ]
    assert list(actual) == [*group_partitions, ("ledger-manual", TOPIC, 0)]
    for group_partition, (
        start_offset,
        delivered,
        commit_id,
        next_offset,
    ) in actual.items():
        latest_commit, committed_offsets = latest_commits.get(
            group_partition, {}
        ), plain.positions(commits, group_partition[0])
        unread_offsets = [
            row["log_offset"]
            for row in plain.filter_unread_commands(
                partitions[group_partition[1:]], committed_offsets
            )
        ]
        assert (start_offset, delivered) == (
            latest_commit.get("next_offset"),
            len(unread_offsets),
        )
        assert next_offset == (
            unread_offsets[-1] + 1 if unread_offsets else start_offset
        )
        assert (
            commit_id > commits[-1]["commit_id"]
            if unread_offsets
            else commit_id == latest_commit["commit_id"]
        )
    assert len({commit_id for _, _, commit_id, _ in actual.values()}) == len(actual)


def test_round_trip_job(spark, awkward_dir):
    log = load(awkward_dir, "command_log")
    last_offsets = {
        row["log_partition"]: row["log_offset"]
        for row in plain.deduplicate_records(log)
        if row["topic"] == TOPIC
    }
    ts_by_seq = {
        entry["seq"]: entry["ts"] for entry in load(awkward_dir, "raw_commands")
    }
    validation_results = (
        messages.validate_commands(spark, awkward_dir)
        .orderBy("seq")
        .toArrow()
        .to_pylist()
    )
    commands = plain.get_topic_commands(log)
    result = messages.command_round_trip_job(spark, awkward_dir)
    for entry in (entry for entry in validation_results if not entry["error"]):
        partition = abs(plain.string_hash(entry["account_no"])) % 5
        last_offsets[partition] += 1
        record_metadata = {
            "log_partition": partition,
            "log_offset": last_offsets[partition],
            "record_ts": ts_by_seq[entry["seq"]],
        }
        commands.append(entry | record_metadata)
    rejected = [
        dict.fromkeys(result.columns) | entry
        for entry in validation_results
        if entry["error"]
    ]
    assert_same_rows(
        result, rejected + [event for event in plain.ledger(commands) if "seq" in event]
    )


def test_repartition_job(sliced, awkward_dir):
    next_offsets, expected = Counter(), []
    for row in plain.get_topic_commands(load(awkward_dir, "command_log")):
        partition = abs(plain.string_hash(row["account_no"])) % 8
        hex_fields = {
            "key_hex": row["account_no"].encode().hex(),
            "value_hex": row["record_value"].hex(),
        }
        expected.append(
            row
            | hex_fields
            | {"new_partition": partition, "new_offset": next_offsets[partition]}
        )
        next_offsets[partition] += 1
    assert_same_rows(messages.topic_repartition_job(sliced, awkward_dir), expected)
