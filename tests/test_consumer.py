"""Tests for the consumer's bounded batches, account histories and retention."""

from __future__ import annotations

import pytest

from passbook import schemas
from passbook.defaults import GROUP, TOPIC
from passbook.operators import history
from passbook.operators.offsets import compute_consumer_lag
from passbook.plans import snapshots
from passbook.queries import consumers
from passbook.session import changed_settings
from passbook.sources import files
from passbook.sources.feeds import BATCH_BYTES_SETTING, ParquetSource
from passbook.sources.log import LogSource
from passbook.sources.scratch import materialize
from passbook.sources.store import Store
from passbook.streaming import consumer, delivery, ledger_storage, ordered
from passbook.streaming.ordered import Pace
from passbook.streaming.positions import COMMITS
from tests import plain
from tests.support import (
    at,
    crash_at_commit,
    leaving_no_scratch,
    load,
    get_pushed_filters,
    append_parquet_file,
    rows,
)


def record(offset, command="deposit", amount=1.0, partition=0):
    return (
        offset,
        b"acc-1",
        plain.encode("acc-1", command, amount),
        at(offset),
        TOPIC,
        partition,
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def append(tmp_path):
    return lambda *records: append_parquet_file(
        tmp_path / "log", schemas.COMMAND_LOG, records
    )


@pytest.mark.parametrize("max_rows", [30, 100, 1000])
def test_backlog_splits_into_contiguous_bounded_ranges_that_persist_across_restart(
    spark, tmp_path, out, max_rows
):
    for remainder in range(2):
        input_rows = [(n * n - 900,) for n in range(remainder, 200, 2)]
        source = ParquetSource(
            append_parquet_file(tmp_path / "in", "n bigint", input_rows), "n bigint"
        )
    batches, store = [], Store(spark, out)
    for pace in (Pace(max_rows, stop_after=1), Pace(7)):
        ordered.run_in_order(
            source,
            "n",
            store,
            lambda batch_df, commit: batches.append(rows(batch_df)),
            pace,
        )
    assert sum(batches, []) == [(n * n - 900,) for n in range(200)]
    assert (
        len(batches) == -(-200 // max_rows) and max(map(len, batches)) <= 1.1 * max_rows
    )


def test_batch_reads_only_files_overlapping_its_range(spark, tmp_path, out):
    for start in (20, 0, 10):
        source = ParquetSource(
            append_parquet_file(
                tmp_path / "in", "n bigint", [(n,) for n in range(start, start + 10)]
            ),
            "n bigint",
        )
    partition_counts, store = [], Store(spark, out)
    with changed_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        ordered.run_in_order(
            source,
            "n",
            store,
            lambda batch_df, _: partition_counts.append(
                batch_df.rdd.getNumPartitions()
            ),
        )
    assert partition_counts == [1, 1, 1]


def test_stream_cleans_up_scratch_after_each_batch(spark, tmp_path, out):
    # Every range overlaps the single input file, so the backlog is also materialized to scratch space.
    source = ParquetSource(
        append_parquet_file(tmp_path / "in", "n bigint", [(n,) for n in range(60)]),
        "n bigint",
    )
    processed_rows, scratch_files = [], []

    def process_batch(batch_df, commit):
        assert not any(files.is_file(spark, path) for path in scratch_files)
        materialized_df = materialize(batch_df, "copy")
        scratch_files.extend(materialized_df.inputFiles())
        processed_rows.extend(rows(materialized_df))

    with leaving_no_scratch(spark):
        for pace in (Pace(10, stop_after=1), Pace(10)):
            ordered.run_in_order(source, "n", Store(spark, out), process_batch, pace)
    assert processed_rows == [(n,) for n in range(60)]


def test_two_partitions_apply_in_offset_order_across_batches_and_crashes(
    spark, append, out, monkeypatch
):
    append(record(5, "withdraw", 10.0))
    log_path = append(record(3, amount=10.0, partition=1))
    with crash_at_commit(monkeypatch, "batch-0-1"):
        consumer.run_consumer(spark, log_path, out, pace=Pace(1))
    store = consumer.run_consumer(spark, log_path, out)
    assert rows(store.read(consumer.PUBLISHED), "log_offset", "kind") == [
        (3, "credited"),
        (5, "debited"),
    ]
    assert consumer.find_out_of_order_events(store).isEmpty()

    consumer.run_consumer(spark, append(record(4, partition=1)), out)
    assert rows(
        consumer.find_out_of_order_events(store).selectExpr(
            "log_offset", "overtaken_by.log_offset AS by"
        )
    ) == [(4, 5)]


def test_reports_late_record_below_first_consumed_offset(spark, tmp_path, append, out):
    commits_path = append_parquet_file(
        tmp_path / "commits", schemas.OFFSET_COMMITS, [(41, GROUP, TOPIC, 0, 3, at(0))]
    )
    for records in ([record(7)], [record(2), record(5, amount=100.0), record(7)]):
        log_path = append(*records)
        store = consumer.run_consumer(spark, log_path, out, commits=commits_path)
    assert (
        rows(store.read(consumer.LATE))
        == rows(consumer.find_missed_records(store, log_path))
        == [record(5, amount=100.0)]
    )
    lag_df = compute_consumer_lag(store.read(COMMITS), LogSource(log_path).read(spark))
    assert rows(lag_df, "commit_id", "remaining") == [(41, 2), (42, 0)]


@pytest.mark.parametrize(
    ("query", "group", "partitions"),
    [
        (consumers.source_topic, "ledger-audit", None),
        (consumers.source_partitions, "ledger-manual", [0]),
        (consumers.ledger_restart_job, "ledger-main", None),
        (consumers.ledger_assigned_partition_job, "ledger-manual", [0]),
    ],
)
def test_offset_and_partition_filters_are_pushed_down_to_log_scan(
    spark, small_dir, monkeypatch, query, group, partitions
):
    batches = []

    def capture_batches(source, order, store, write_batch, *args):
        return ordered.run_in_order(
            source,
            order,
            store,
            lambda batch_df, commit: batches.append(batch_df),
            *args,
        )

    for module in (consumer, delivery):
        monkeypatch.setattr(module, "run_in_order", capture_batches)
    query(spark, small_dir)
    committed_offsets = plain.positions(load(small_dir, "offset_commits"), group)
    expected_offsets = [
        committed_offsets[TOPIC, partition]
        for partition in partitions or range(5)
        if (TOPIC, partition) in committed_offsets
    ]
    assert expected_offsets and len(batches) == 3
    for batch_df in batches:
        assert [
            file.endswith("sf0.001/command_log.parquet")
            for file in batch_df.inputFiles()
        ] == [True]
        assert all(
            f"GreaterThanOrEqual(log_offset,{offset})" in get_pushed_filters(batch_df)
            for offset in expected_offsets
        )
        assert partitions is None or " EqualTo(log_partition,0)" in get_pushed_filters(
            batch_df
        )


def test_inquiry_returns_full_history_after_retention_and_restart(
    spark, tmp_path, append, out, monkeypatch
):
    store = consumer.run_consumer(spark, append(*map(record, range(25))), out)
    with crash_at_commit(monkeypatch, "retain"):
        ledger_storage.run_consumer_retention(spark, out)
    assert ledger_storage.get_transactions(store).count() == 25

    # The batch retention job rebuilds the histories referenced by the consumer's snapshots.
    input_paths = (
        append_parquet_file(tmp_path / "commands", schemas.COMMANDS, []),
        f"{out}/journal",
        f"{out}/snapshots",
    )
    retention_store = snapshots.run_retention(
        spark, *input_paths, str(tmp_path / "cycle")
    )
    retained_dfs = [
        retention_store.read(table)
        for table in (snapshots.JOURNAL, snapshots.SNAPSHOTS, snapshots.HISTORIES)
    ]
    assert [df.count() for df in retained_dfs] == [
        5,
        1,
        20,
    ] and history.recover_histories(*retained_dfs).count() == 25

    ledger_storage.run_consumer_retention(spark, out)
    retained_counts_df = (
        ledger_storage.get_retained_items(store).groupBy("stored_as").count()
    )
    assert rows(retained_counts_df) == [("event", 5), ("history", 20), ("snapshot", 1)]
    with pytest.raises(ValueError, match="holds no history"):
        snapshots.run_retention(spark, *input_paths, str(tmp_path / "lossy"))

    store = consumer.run_consumer(
        spark, append(record(25, "get_balance")), out, recover=True
    )
    answers_df = ledger_storage.answers(store)
    assert rows(answers_df, "log_offset", "balance", "history_len") == [(25, 25.0, 25)]
    histories_df = ledger_storage.get_histories_at(store, answers_df)
    assert rows(histories_df.select("history_pos", "entry.ts")) == [
        (n, at(24 - n)) for n in range(25)
    ]


def test_consumer_retention_deletes_obsolete_data(spark, append, out):
    consumer.run_consumer(
        spark, append(*map(record, range(25))), out, retain_every=1, pace=Pace(13)
    )
    assert [
        spark.read.parquet(f"{out}/{name}").count()
        for name in ("journal", "snapshots", "history")
    ] == [5, 1, 20]


def test_catch_up_rerun_from_committed_offsets_delivers_no_records(
    spark, tmp_path, append, out
):
    log_path = append(record(0), record(4), record(9, partition=1))
    commits_path = append_parquet_file(
        tmp_path / "commits", schemas.OFFSET_COMMITS, [(7, "a", TOPIC, 0, 4, at(0))]
    )
    subscriptions = [
        delivery.Subscription.parse("a"),
        delivery.Subscription.parse(f"b:{TOPIC}:0"),
    ]
    store = delivery.run_catch_up(spark, log_path, commits_path, subscriptions, out)
    assert rows(store.read(delivery.RECORDS), "group_id", "log_offset") == [
        ("a", 4),
        ("a", 9),
        ("b", 0),
        ("b", 4),
    ]
    assert rows(store.read(delivery.LAG), "commit_id", "remaining") == [
        (7, 1),
        (8, 0),
        (9, 0),
        (10, 0),
    ]
    rerun_store = delivery.run_catch_up(
        spark, log_path, f"{out}/commits", subscriptions, str(tmp_path / "again")
    )
    assert (
        rerun_store.read(delivery.RECORDS).isEmpty()
        and rerun_store.read(COMMITS).count() == 4
    )
