"""Tests for batch job guarantees: idempotent reruns, crash recovery, auxiliary tables and unmodified inputs."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import count, min_by

from passbook import schemas
from passbook.operators import history, replay
from passbook.plans import (
    deposit_only,
    inquiries,
    journal,
    log_replay,
    producer,
    repartition,
    reports,
    round_trip,
    snapshots,
    state_table,
)
from passbook.queries.inputs import table_paths, read_tables
from passbook.session import changed_settings
from passbook.sources.log import LogSource
from passbook.sources.scratch import scratch_folder, temporary_scratch
from passbook.sources.store import Store
from passbook.streaming import consumer
from tests.support import (
    NO_BROADCAST_OR_COALESCE_SETTINGS,
    at,
    crash_at_commit,
    get_physical_plan,
    append_parquet_file,
    rows,
    count_shuffled_rows,
)

STATE_COLUMNS = ("account_no", "balance", "seq_no", "journal_seq")
SECONDS_PER_DAY = 86_400


def test_producer_delivers_exactly_once_across_crashes_and_reruns(
    spark, tmp_path, monkeypatch
):
    log_path = str(tmp_path / "log")
    output_path = str(tmp_path / "out")
    raw_commands = [(1, at(0), "1", "acc-1", "10"), (2, at(1), "2", "acc-1", "ten")]
    entries_path = append_parquet_file(
        tmp_path / "entries", schemas.RAW_COMMANDS, raw_commands
    )
    with crash_at_commit(monkeypatch, "queue", after_marker=True):
        producer.run_producer(spark, entries_path, log_path, output_path)
    append_parquet_file(
        tmp_path / "entries", schemas.RAW_COMMANDS, [(3, at(2), "2", "acc-1", " 4 ")]
    )
    with crash_at_commit(monkeypatch, "sent"):
        producer.run_producer(spark, entries_path, log_path, output_path)
    store = producer.run_producer(spark, entries_path, log_path, output_path)

    assert rows(LogSource(log_path).read(spark), "log_partition", "log_offset") == [
        (4, 0),
        (4, 1),
    ]
    assert rows(store.read(producer.RECEIPTS), "seq", "log_offset") == [(1, 0), (3, 1)]
    assert rows(store.read(producer.REJECTED)) == [
        (2, at(1), "2", "acc-1", "ten", "bad_amount")
    ]
    ledger_store = consumer.run_consumer(spark, log_path, str(tmp_path / "ledger"))
    assert rows(ledger_store.read(consumer.STATES), *STATE_COLUMNS) == [
        ("acc-1", 6.0, 2, 2)
    ]


def test_receipts_match_log_after_offset_conflict_with_concurrent_producer(
    spark, tmp_path, monkeypatch
):
    log_path = str(tmp_path / "log")
    original_append = LogSource.append
    entries_path = append_parquet_file(
        tmp_path / "ours", schemas.RAW_COMMANDS, [(5, at(1), "1", "acc-1", "10")]
    )
    concurrent_entries_path = append_parquet_file(
        tmp_path / "theirs",
        schemas.RAW_COMMANDS,
        [(seq, at(2), "3", "acc-1", None) for seq in (5, 6)],
    )

    def append_after_concurrent_write(self, records):
        monkeypatch.undo()
        producer.run_producer(
            spark, concurrent_entries_path, log_path, str(tmp_path / "other")
        )
        original_append(self, records)

    monkeypatch.setattr(LogSource, "append", append_after_concurrent_write)
    producer.run_producer(spark, entries_path, log_path, str(tmp_path / "out"))
    append_parquet_file(
        tmp_path / "ours", schemas.RAW_COMMANDS, [(2, at(3), "3", "acc-1", None)]
    )
    receipts_df = producer.run_producer(
        spark, entries_path, log_path, str(tmp_path / "out")
    ).read(producer.RECEIPTS)
    assert rows(receipts_df, "seq", "log_offset", "record_ts") == [
        (2, 3, at(3)),
        (5, 2, at(1)),
    ]
    assert rows(LogSource(log_path).read(spark), "log_offset", "record_ts") == list(
        enumerate(map(at, [2, 2, 1, 3]))
    )


def test_incremental_producer_run_does_not_shuffle_existing_entries(spark, tmp_path):
    def produce(seqs):
        entries_path = append_parquet_file(
            tmp_path / "in",
            schemas.RAW_COMMANDS,
            [(n, at(n), "1", f"acc-{n}", "1") for n in seqs],
        )
        producer.run_producer(
            spark, entries_path, str(tmp_path / "log"), str(tmp_path / "out")
        )

    produce(range(20_000))
    with changed_settings(spark, NO_BROADCAST_OR_COALESCE_SETTINGS):
        assert count_shuffled_rows(spark, lambda: produce(range(20_000, 20_010))) < 500
    assert LogSource(str(tmp_path / "log")).read(spark).count() == 20_010


def test_incremental_append_does_not_shuffle_or_rewrite_journal(sliced, tmp_path):
    credit_events = [(str(n), 1, at(0), "credited", 1.0, None) for n in range(9000)]
    journal_path = append_parquet_file(
        tmp_path / "journal", schemas.JOURNAL, credit_events
    )
    job_paths = (
        journal_path,
        append_parquet_file(tmp_path / "snapshots", schemas.SNAPSHOTS, []),
        str(tmp_path / "out"),
    )

    def append_commands(start_seq):
        commands = [(start_seq + n, str(n), at(0), "deposit", 2.0) for n in range(10)]
        return journal.run_journal_append(
            sliced,
            append_parquet_file(tmp_path / str(start_seq), schemas.COMMANDS, commands),
            *job_paths,
        )

    store = append_commands(0)
    original_files = set(store.read(journal.JOURNAL).inputFiles())
    with changed_settings(sliced, NO_BROADCAST_OR_COALESCE_SETTINGS):
        assert count_shuffled_rows(sliced, lambda: append_commands(10)) < 500
    assert original_files < set(store.read(journal.JOURNAL).inputFiles())
    assert set(
        rows(store.read(journal.JOURNAL).filter("seq >= 10"), "journal_seq", "balance")
    ) == {(3, 5.0)}


def test_round_trip_applies_and_reports_commands_exactly_once(
    spark, tmp_path, monkeypatch
):
    raw_commands = [
        (1, at(0), "1", "acc-1", "10"),
        (2, at(1), "4", None, None),
        (3, at(2), "2", "acc-1", "4"),
    ]
    job_paths = append_parquet_file(
        tmp_path / "in", schemas.RAW_COMMANDS, raw_commands
    ), *(str(tmp_path / name) for name in ("log", "ledger", "out"))
    with crash_at_commit(monkeypatch, "outcomes"):
        round_trip.run_round_trip(spark, *job_paths)
    outcomes_df = round_trip.run_round_trip(spark, *job_paths, increments=2).read(
        round_trip.OUTCOMES
    )
    expected = [
        (1, None, 0, "credited", 10.0),
        (2, "exit", None, None, None),
        (3, None, 1, "debited", 6.0),
    ]
    assert (
        rows(outcomes_df, "seq", "error", "log_offset", "kind", "balance") == expected
    )


def test_repartitioned_topic_replays_to_same_states(
    spark, awkward_dir, tmp_path, monkeypatch
):
    (source_path,), target_path, output_path = (
        table_paths(awkward_dir, "command_log"),
        str(tmp_path / "log"),
        str(tmp_path / "out"),
    )
    with crash_at_commit(monkeypatch, "moved"):
        repartition.run_repartition(spark, source_path, target_path, output_path, 8)
    store = repartition.run_repartition(spark, source_path, target_path, output_path, 8)
    source_store, target_store = (
        log_replay.run_replay(spark, log_path, str(tmp_path / name))
        for name, log_path in (("a", source_path), ("b", target_path))
    )
    assert rows(target_store.read(log_replay.STATES)) == rows(
        source_store.read(log_replay.STATES)
    )
    assert rows(store.read(repartition.SET_ASIDE)) == rows(
        source_store.read(log_replay.QUARANTINE)
    )
    assert (
        LogSource(target_path).read(spark).count()
        == store.read(repartition.MOVES).count()
    )
    with pytest.raises(FileExistsError):
        repartition.run_repartition(
            spark, source_path, target_path, str(tmp_path / "again"), 8
        )


def test_replay_does_not_publish_and_rejects_existing_output(
    spark, awkward_dir, tmp_path
):
    (log_path,) = table_paths(awkward_dir, "command_log")
    store = log_replay.run_replay(spark, log_path, str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == {
        "_commits",
        "journal",
        "quarantine",
        "states",
    }
    assert set(rows(store.read(log_replay.QUARANTINE), "error")) == {
        ("bad_amount",),
        ("bad_bytes",),
        ("no_payload",),
    }
    with pytest.raises(FileExistsError):
        log_replay.run_replay(spark, log_path, str(tmp_path))


def test_deposit_only_ledger_recovers_from_credit_events(spark, tmp_path):
    commands = [
        (1, "37488374", at(0), "deposit", 30.0),
        (2, "37488374", at(1), "withdraw", 1.0),
    ]
    commands += [(3, None, at(2), None, None)]
    commands_path = append_parquet_file(
        tmp_path / "commands",
        schemas.COMMANDS,
        [*commands, (4, "37488374", at(3), "get_balance", None)],
    )
    for stop_after in (2, None, None):
        store = deposit_only.run_deposit_only(
            spark, commands_path, str(tmp_path / "out"), stop_after
        )
    assert rows(store.read(deposit_only.JOURNAL)) == [
        ("typed-account-37488374", 1, at(0), 30.0)
    ]
    assert rows(store.read(deposit_only.REPLIES), "seq", "balance") == [
        (1, 30.0),
        (4, 30.0),
    ]
    assert rows(store.read(deposit_only.UNSUPPORTED), "seq") == [(2,), (3,)]


def test_journal_append_is_idempotent(spark, small_dir, tmp_path):
    input_paths = table_paths(small_dir, "commands", "journal", "snapshots")
    initial_keys = rows(
        journal.run_journal_append(spark, *input_paths, str(tmp_path)).read(
            journal.JOURNAL
        ),
        *schemas.EVENT_KEY,
    )
    rerun_keys = rows(
        journal.run_journal_append(spark, *input_paths, str(tmp_path)).read(
            journal.JOURNAL
        ),
        *schemas.EVENT_KEY,
    )
    assert rerun_keys == initial_keys and len(set(initial_keys)) == len(initial_keys)


def test_compaction_preserves_recovered_states_and_rejects_existing_output(
    spark, awkward_dir, tmp_path
):
    journal_path, snapshots_path = table_paths(awkward_dir, "journal", "snapshots")
    compacted_df = journal.run_compaction(
        spark, journal_path, snapshots_path, str(tmp_path / "once")
    )
    recompacted_df = journal.run_compaction(
        spark, str(tmp_path / "once"), snapshots_path, str(tmp_path / "twice")
    )
    journal_df, snapshots_df = read_tables(spark, awkward_dir, "journal", "snapshots")
    assert (
        compacted_df.count() == recompacted_df.count() < journal_df.distinct().count()
    )
    assert rows(replay.recover_states(compacted_df, snapshots_df)) == rows(
        replay.recover_states(journal_df, snapshots_df)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        journal.run_compaction(
            spark, journal_path, snapshots_path, str(tmp_path / "once")
        )


def test_account_read_prunes_partitions_by_bucket(spark, tmp_path):
    events = [
        (account, 1, at(0), "credited", -0.0, None)
        for account in ("acc-1", "acc-100", "acc-100")
    ]
    journal.run_bucketing(
        spark,
        append_parquet_file(tmp_path / "journal", schemas.JOURNAL, events),
        str(tmp_path / "out"),
    )
    account_events_df = journal.read_account_events(
        spark, str(tmp_path / "out"), "acc-100"
    )
    assert (
        repr(rows(account_events_df, "account_no", "amount", "bucket"))
        == "[('acc-100', -0.0, -1)]"
    )
    assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(account_events_df)


def test_periodic_snapshots_have_complete_histories(spark, awkward_dir, tmp_path):
    store = snapshots.run_snapshotting(
        spark, *table_paths(awkward_dir, "commands"), str(tmp_path)
    )
    history_lengths_df = (
        snapshots.build_periodic_histories(store).groupBy(*schemas.EVENT_KEY).count()
    )
    assert rows(history_lengths_df) == rows(
        store.read(snapshots.PERIODIC).filter("seq_no > 0"),
        *schemas.EVENT_KEY,
        "seq_no",
    )


def test_inquiry_answers_have_complete_histories(spark, awkward_dir, tmp_path):
    events = inquiries.run_inquiries(
        spark, *table_paths(awkward_dir, "commands"), str(tmp_path / "out")
    )
    summaries = inquiries.build_inquiry_histories(events).groupBy("seq")
    summaries = summaries.agg(
        count("*").alias("length"), min_by("entry.kind", "history_pos").alias("newest")
    )
    answers_df = inquiries.answers(events).filter("history_len > 0")
    assert rows(summaries) == rows(answers_df, "seq", "history_len", "newest_kind")


def test_retention_preserves_state_and_history_across_crash_and_two_cycles(
    spark, awkward_dir, tmp_path, monkeypatch
):
    commands_df, snapshots_df = read_tables(spark, awkward_dir, "commands", "snapshots")
    first_input, second_input, first_output, second_output = (
        str(tmp_path / name) for name in ("early", "late", "first", "second")
    )
    commands_df.filter("seq < 400000").write.parquet(first_input)
    commands_df.filter("seq >= 400000").write.parquet(second_input)
    ledger_paths = table_paths(awkward_dir, "journal", "snapshots")
    with crash_at_commit(monkeypatch, "snapshot", after_marker=True):
        snapshots.run_retention(spark, first_input, *ledger_paths, first_output)
    assert Store(spark, first_output).read(snapshots.JOURNAL).isEmpty()
    snapshots.run_retention(spark, first_input, *ledger_paths, first_output)
    store = snapshots.continue_retention(
        spark, second_input, first_output, second_output
    )

    retained_dfs = store.read(snapshots.JOURNAL), store.read(snapshots.SNAPSHOTS)
    full_journal = journal.run_journal_append(
        spark,
        *table_paths(awkward_dir, "commands"),
        *ledger_paths,
        str(tmp_path / "whole"),
    )
    full_journal = full_journal.read(journal.JOURNAL)
    assert rows(replay.recover_states(*retained_dfs), *STATE_COLUMNS) == rows(
        replay.recover_states(full_journal, snapshots_df), *STATE_COLUMNS
    )
    histories_df = history.recover_histories(
        *retained_dfs, store.read(snapshots.HISTORIES)
    ).drop("origin")
    assert repr(rows(histories_df)) == repr(
        rows(history.recover_histories(full_journal, snapshots_df).drop("origin"))
    )


def test_retention_scales_task_count_with_journal_size(spark, tmp_path):
    commands_path = append_parquet_file(tmp_path / "commands", schemas.COMMANDS, [])
    snapshots_path = append_parquet_file(tmp_path / "saved", schemas.SNAPSHOTS, [])
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    for event_count in (5_000, 40_000):
        events = [
            (f"account-{n // 5}", n % 5 + 1, at(n), "credited", n / 7, None)
            for n in range(event_count)
        ]
        journal_path = append_parquet_file(
            tmp_path / f"journal-{event_count}", schemas.JOURNAL, events
        )
        output_path = tmp_path / f"kept-{event_count}"
        with changed_settings(
            spark, settings | {"spark.passbook.inputBytesPerTask": "20000"}
        ):
            with temporary_scratch(spark):
                store = snapshots.run_retention(
                    spark, commands_path, journal_path, snapshots_path, str(output_path)
                )
                scratch_path = Path(
                    urlparse(scratch_folder(spark, "unused")).path
                ).parent
                rows_per_task = [
                    pq.read_metadata(file).num_rows
                    for file in scratch_path.glob("marked-*/*/*.parquet")
                ]
            assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
        assert (
            store.read(snapshots.JOURNAL).count() == sum(rows_per_task) == event_count
        )
        assert max(rows_per_task) <= 5_000


def test_state_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    commands_path = append_parquet_file(
        tmp_path / "commands", schemas.COMMANDS, [(1, "old", at(0), "deposit", 2.0)]
    )
    journal_path = append_parquet_file(
        tmp_path / "journal",
        schemas.JOURNAL,
        [("old", 1, at(0), "credited", 5.0, None)],
    )
    job_paths = (
        commands_path,
        journal_path,
        append_parquet_file(tmp_path / "snapshots", schemas.SNAPSHOTS, []),
        str(tmp_path / "out"),
    )
    with crash_at_commit(monkeypatch, "merge"):
        state_table.run_state_merge(spark, *job_paths)
    assert rows(Store(spark, job_paths[-1]).read(state_table.STATES)) == [
        ("old", 5.0, 1, 1, None, "unchanged")
    ]
    for _ in range(2):
        store = state_table.run_state_merge(spark, *job_paths)
        assert rows(store.read(state_table.STATES)) == [
            ("old", 7.0, 2, 2, 1, "updated")
        ]


def test_statement_backfill_overwrites_only_requested_day(spark, tmp_path):
    def write_commands(name, amount, day_account_pairs):
        commands = [
            (n, account, at(day * SECONDS_PER_DAY), "deposit", amount)
            for n, (day, account) in enumerate(day_account_pairs)
        ]
        return append_parquet_file(tmp_path / name, schemas.COMMANDS, commands)

    output_path = str(tmp_path / "out")
    reports.run_statements(
        spark, write_commands("wrong", 1.0, [(0, "a"), (1, "a"), (1, "b")]), output_path
    )
    store = reports.run_statements(
        spark,
        write_commands("right", 2.0, [(0, "a"), (1, "a")]),
        output_path,
        days=[date(2025, 3, 2)],
    )
    assert rows(
        store.read(reports.STATEMENTS), "booking_day", "account_no", "closing"
    ) == [
        (date(2025, 3, 1), "a", 1.0),
        (date(2025, 3, 2), "a", 4.0),
    ]
    store = reports.run_statements(
        spark,
        write_commands("emptied", 3.0, [(0, "a")]),
        output_path,
        days=[date(2025, 3, 2)],
    )
    assert rows(store.read(reports.STATEMENTS), "booking_day", "closing") == [
        (date(2025, 3, 1), 1.0)
    ]


def test_progress_is_upserted_by_partition(spark, tmp_path):
    log_path = append_parquet_file(
        tmp_path / "log",
        schemas.COMMAND_LOG,
        [(n, None, None, at(0), "t", 0) for n in (-1, 0, 63, 64, 200)],
    )
    expected = {
        None: (5, 0, None, -1, 0),
        63: (5, 1, 64, -1, 2),
        -1: (5, 2, 64, 0, 1),
        200: (5, 3, 201, 0, 2),
    }
    for ack_id, (offset, progress) in enumerate(expected.items()):
        acks_path = append_parquet_file(
            tmp_path / "acks",
            schemas.PUBLISH_ACKS,
            [(ack_id, "t", 0, offset or 999, at(1), None)],
        )
        store = reports.run_progress(spark, log_path, acks_path, str(tmp_path / "out"))
        assert rows(store.read(reports.PROGRESS)) == [("t", 0, *progress)]
