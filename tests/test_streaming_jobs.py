"""Tests for streaming jobs with duplicates, late data, restarts and crashes."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from passbook import schemas
from passbook.defaults import GROUP, TOPIC
from passbook.operators.replay import recover_states
from passbook.session import changed_settings
from passbook.sources.feeds import BATCH_BYTES_SETTING
from passbook.sources.log import LogSource
from passbook.sources.store import Store
from passbook.streaming import (
    alerts,
    balance_view,
    consumer,
    delivery,
    id_requests,
    ledger,
    monitors,
)
from passbook.streaming.positions import COMMITS
from tests import plain
from tests.support import (
    at,
    crash_at_commit,
    load,
    append_parquet_file,
    rows,
    create_dataframe,
)


def record(offset, command="get_balance", amount=None, seconds=0, account="acc-1"):
    return (
        offset,
        account.encode(),
        plain.encode(account, command, amount),
        at(seconds),
        TOPIC,
        0,
    )


def event(position, kind="credited", amount=1.0, seconds=0, account="a"):
    return account, position, at(seconds), kind, amount, None


# Synthetic record whose payload cannot be decoded.
MALFORMED_RECORD = (3, None, b"\xff", at(0), TOPIC, 0)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.mark.parametrize("after_marker", [False, True])
def test_consumer_applies_records_exactly_once_after_crash(
    spark, tmp_path, out, monkeypatch, after_marker
):
    log_path = append_parquet_file(
        tmp_path / "log",
        schemas.COMMAND_LOG,
        [record(0), record(2, "deposit", 10.0), MALFORMED_RECORD, MALFORMED_RECORD],
    )
    with crash_at_commit(monkeypatch, "batch-0", after_marker):
        consumer.run_consumer(spark, log_path, out, snapshot_every=2)
    assert Store(spark, out).read(COMMITS).count() == after_marker
    append_parquet_file(
        tmp_path / "log",
        schemas.COMMAND_LOG,
        [record(2, "deposit", 10.0), MALFORMED_RECORD, record(7, "withdraw", 4.0)],
    )
    store = consumer.run_consumer(spark, log_path, out, snapshot_every=2)

    expected = [(0, "balance", 0.0), (2, "credited", 10.0), (7, "debited", 6.0)]
    assert (
        rows(store.read(consumer.PUBLISHED), "log_offset", "kind", "balance")
        == expected
    )
    journal_keys = rows(store.read(consumer.JOURNAL), "persistence_id", "journal_seq")
    assert journal_keys == [("classic-acc-acc-1", n) for n in (1, 2, 3)]
    assert rows(store.read(consumer.SNAPSHOTS), "journal_seq", "seq_no", "balance") == [
        (1, 0, 0.0),
        (3, 2, 6.0),
    ]
    assert rows(store.read(consumer.QUARANTINE)) == [(*MALFORMED_RECORD, "bad_bytes")]
    assert rows(store.read(COMMITS).drop("committed_at")) == [
        (0, GROUP, TOPIC, 0, 4),
        (1, GROUP, TOPIC, 0, 8),
    ]
    assert rows(consumer.get_partition_totals(store)) == [
        (TOPIC, 0, 7, 4, 0, 7, 1, 1, 1, 0, 1)
    ]

    recovered_df = recover_states(
        store.read(consumer.JOURNAL), store.read(consumer.SNAPSHOTS)
    )
    states_df = store.read(consumer.STATES).drop("history_len")
    assert rows(recovered_df, *states_df.columns) == rows(states_df)
    downstream_store = delivery.run_publisher(
        spark, f"{out}/journal", str(tmp_path / "downstream")
    )
    assert rows(downstream_store.read(delivery.PUBLISHED), "journal_seq") == [
        (1,),
        (2,),
        (3,),
    ]


def test_find_missed_records_detects_out_of_order_record(spark, tmp_path, out):
    for records in (
        [record(0), MALFORMED_RECORD, record(7)],
        [record(0), record(5), record(8)],
    ):
        log_path = append_parquet_file(tmp_path / "log", schemas.COMMAND_LOG, records)
        store = consumer.run_consumer(spark, log_path, out)
    assert rows(consumer.find_missed_records(store, log_path)) == [record(5)]


def test_fail_fast_consumer_raises_before_publishing(spark, tmp_path, out):
    log_path = append_parquet_file(
        tmp_path / "log", schemas.COMMAND_LOG, [record(0), MALFORMED_RECORD]
    )
    with pytest.raises(
        StreamingQueryException, match=f"bad_bytes in record {TOPIC}/0/3"
    ):
        consumer.run_consumer(spark, log_path, out, fail_fast=True)
    assert Store(spark, out).read(consumer.PUBLISHED).isEmpty()


def test_subscription_resumes_after_last_delivered_offset(spark, tmp_path, out):
    rewound_commits = [(1, "g", TOPIC, 0, 9, at(0)), (2, "g", TOPIC, 0, 1, at(0))]
    commits_path = append_parquet_file(
        tmp_path / "commits", schemas.OFFSET_COMMITS, rewound_commits
    )
    for offsets in ([0, 1, 1], [1, 4]):
        log_path = append_parquet_file(
            tmp_path / "log", schemas.COMMAND_LOG, map(record, offsets)
        )
        store = delivery.run_subscription(spark, log_path, commits_path, "g", out)
    assert rows(store.read(delivery.RECORDS), "log_offset") == [(1,), (4,)]


def test_stale_commands_are_reported_and_never_applied(spark, tmp_path, out):
    for seqs in ([5, 5, 5], [3, 5, 6]):
        commands_path = append_parquet_file(
            tmp_path / "in",
            schemas.COMMANDS,
            [(seq, "a", at(-seq), "deposit", 1.0) for seq in seqs],
        )
        store = ledger.run_ledger_stream(spark, commands_path, out)
    assert rows(store.read(ledger.EVENTS), "seq", "balance") == [(5, 1.0), (6, 2.0)]
    assert rows(store.read(ledger.STALE), "seq", "copies") == [(3, 1), (5, 1), (5, 2)]


def test_committed_but_unacknowledged_batch_is_published_once(
    spark, tmp_path, out, monkeypatch
):
    journal_path = append_parquet_file(
        tmp_path / "in", schemas.JOURNAL, [event(2), event(2)]
    )
    with crash_at_commit(monkeypatch, "batch-0", after_marker=True):
        delivery.run_publisher(spark, journal_path, out)
    append_parquet_file(
        tmp_path / "in", schemas.JOURNAL, [event(2), event(1, "balance", None)]
    )
    published_df = delivery.run_publisher(spark, journal_path, out).read(
        delivery.PUBLISHED
    )
    assert rows(published_df) == [event(1, "balance", None), event(2)]


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path, out):
    for journal_seq in (1, 2):
        journal_path = append_parquet_file(
            tmp_path / "in", schemas.JOURNAL, [event(journal_seq)]
        )
    with changed_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        store = delivery.run_publisher(spark, journal_path, out)
    assert store.has("batch-1") and store.read(delivery.PUBLISHED).count() == 2


def test_ordered_stream_does_not_split_segment_across_batches(spark, tmp_path, out):
    records_df = create_dataframe(
        spark,
        schemas.COMMAND_LOG,
        [record(offset, "deposit", 1.0) for offset in range(40)],
    )
    LogSource(str(tmp_path / "log")).append(records_df.repartition(8))
    with changed_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        store = consumer.run_consumer(spark, str(tmp_path / "log"), out)
    assert rows(store.read(consumer.PUBLISHED), "log_offset", "balance") == [
        (n, n + 1.0) for n in range(40)
    ]


def test_single_file_can_be_streamed(spark, awkward_dir, out):
    store = delivery.run_publisher(spark, f"{awkward_dir}/journal.parquet", out)
    journal_keys = {
        (row["account_no"], row["journal_seq"]) for row in load(awkward_dir, "journal")
    }
    assert store.read(delivery.PUBLISHED).count() == len(journal_keys)


def test_consumer_with_trigger_interval_tails_initially_empty_log(spark, tmp_path, out):
    log_path = tmp_path / "log"
    deadline = time.monotonic() + 120
    log_path.mkdir()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            consumer.run_consumer,
            spark,
            str(log_path),
            out,
            interval="100 milliseconds",
        )
        while (
            not spark.streams.active
            and time.monotonic() < deadline
            and not future.done()
        ):
            time.sleep(0.2)
        (query,) = spark.streams.active
        try:
            for offset in (0, 1):
                LogSource(str(log_path)).append(
                    create_dataframe(
                        spark, schemas.COMMAND_LOG, [record(offset, "deposit", 2.0)]
                    )
                )
                query.processAllAvailable()
        finally:
            query.stop()
    assert rows(future.result().read(consumer.PUBLISHED), "log_offset", "balance") == [
        (0, 2.0),
        (1, 4.0),
    ]


def test_events_are_buffered_until_sequence_gap_is_filled(spark, tmp_path, out):
    snapshots_path = append_parquet_file(
        tmp_path / "snapshots", schemas.SNAPSHOTS, [("a", 2, at(0), 2, 100.0, [])]
    )
    balances_per_run = []
    for journal_seqs in ([1, 4, 5, 7], [5], [3, 4]):
        journal_path = append_parquet_file(
            tmp_path / "in", schemas.JOURNAL, map(event, journal_seqs)
        )
        store = balance_view.run_balance_view(spark, journal_path, snapshots_path, out)
        balances_per_run += rows(
            store.read(balance_view.BALANCES),
            "balance",
            "journal_seq",
            "applied",
            "waiting",
        )
    assert balances_per_run == [(100.0, 2, 0, 3), (100.0, 2, 0, 3), (103.0, 5, 3, 1)]


def test_hourly_totals_include_late_events_and_ignore_duplicates(spark, tmp_path, out):
    late_events = [event(1), event(2, amount=0.5), event(1, account="b", amount=None)]
    for events in ([event(1), event(9, seconds=10**7)], late_events):
        store = monitors.run_hourly_totals(
            spark, append_parquet_file(tmp_path / "in", schemas.JOURNAL, events), out
        )
    assert rows(store.read(monitors.HOURLY_TOTALS))[0] == (at(0), "credited", 3, 2, 1.5)


def test_decline_bursts_upsert_one_row_per_window(spark, tmp_path, out):
    for declines in ([(1, 0), (2, 299), (2, 299), (3, 300)], [(4, 599), (5, 600)]):
        events = [
            event(journal_seq, "declined", seconds=seconds)
            for journal_seq, seconds in declines
        ]
        store = monitors.run_decline_bursts(
            spark, append_parquet_file(tmp_path / "in", schemas.JOURNAL, events), out
        )
    assert rows(store.read(monitors.DECLINE_BURSTS)) == [
        ("a", at(0), 4, 1, 4),
        ("a", at(300), 3, 3, 5),
    ]


def test_late_ack_updates_overdue_records(spark, tmp_path, out):
    overdue_per_run = []
    for offsets, acks in (
        ([0, 1], [(2, 1)]),
        ([2], [(0, 5), (1, 5.001)]),
        ([0, 2], []),
    ):
        log_path = append_parquet_file(
            tmp_path / "log", schemas.COMMAND_LOG, map(record, offsets)
        )
        acks_path = append_parquet_file(
            tmp_path / "acks",
            schemas.PUBLISH_ACKS,
            [(n, TOPIC, 0, n, at(delay), None) for n, delay in acks],
        )
        overdue_df = monitors.get_overdue_records(
            monitors.run_publish_watch(spark, log_path, acks_path, out)
        )
        overdue_per_run.append(rows(overdue_df, "log_offset", "outcome"))
    assert overdue_per_run == [
        [(0, "unpublished"), (1, "unpublished")],
        [(1, "slow")],
        [(1, "slow")],
    ]
    assert Store(spark, out).read(monitors.UNSETTLED).count() == 1


def test_request_is_released_once_in_batch_order(spark, tmp_path, out):
    def build_response(batch_no, body):
        return 1, "market", batch_no, 200, body, at(10 - batch_no)

    released_per_run = []
    initial_inputs = [
        ([], [build_response(1, "7\n")]),
        ([(1, 1, "market", 9, at(0))], [build_response(2, "8")]),
    ]
    for requests, responses in [
        *initial_inputs,
        ([], [build_response(0, "5\n6")]),
        ([], [build_response(0, "5\n6"), build_response(3, "9")]),
    ]:
        requests_path = append_parquet_file(
            tmp_path / "requests", schemas.ID_REQUESTS, requests
        )
        responses_path = append_parquet_file(
            tmp_path / "responses", schemas.ID_RESPONSES, responses
        )
        store = id_requests.run_request_tracker(
            spark, requests_path, responses_path, out
        )
        released_per_run.append(
            rows(store.read(id_requests.RELEASED), "request_pos", "id_value")
        )
    assert released_per_run == [[], [], *[[(0, 5), (1, 6), (2, 7)]] * 2]
    assert rows(store.read(id_requests.REQUESTS)) == [(1, 2, 2, 3, at(10))]


def test_late_command_shifts_windows_and_updates_matches(spark, tmp_path, out):
    matches_per_run = []
    for commands, alert_times in (
        ([(0, 40), (1, 80)], [59, 60]),
        ([(2, 140)], [140]),
        ([(3, 0)], [90]),
    ):
        log_path = append_parquet_file(
            tmp_path / "log",
            schemas.COMMAND_LOG,
            [record(offset, seconds=send_time) for offset, send_time in commands],
        )
        alerts_path = append_parquet_file(
            tmp_path / "alerts",
            schemas.ALERTS,
            [(seconds, at(seconds), None) for seconds in alert_times],
        )
        store = alerts.run_alert_broadcast(spark, log_path, alerts_path, out)
        matches_per_run.append(
            rows(alerts.get_active_matches(store), "alert_id", "window_start")
        )
    assert matches_per_run == [
        [(59, at(40)), (60, at(40))],
        [(59, at(40)), (60, at(40)), (140, at(140))],
        [(59, at(0)), (90, at(80)), (140, at(140))],
    ]
    assert store.read(alerts.DELIVERIES).isEmpty()

    deliveries_per_run = []
    for cutoff in (at(90), None, None):
        alerts.run_alert_delivery(spark, out, cutoff)
        deliveries_per_run.append(
            rows(spark.read.parquet(f"{out}/deliveries"), "alert_id", "window_start")
        )
    assert deliveries_per_run == [
        matches_per_run[-1][:1],
        matches_per_run[-1],
        matches_per_run[-1],
    ]
