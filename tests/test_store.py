"""Tests for the table store, scratch storage, feeds, and the Parquet and Kafka log backends."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from passbook import schemas
from passbook.sources import files, log, store as stores
from passbook.sources.feeds import split_by_range
from passbook.sources.scratch import (
    IterationCheckpointer,
    compute_once,
    materialize,
    scratch_folder,
    temporary_scratch,
)
from passbook.sources.store import Store, Table
from tests.support import (
    at,
    crash_at_commit,
    leaving_no_scratch,
    get_physical_plan,
    get_pushed_filters,
    append_parquet_file,
    rows,
    create_dataframe,
)

NOTES = Table("notes", "owner string, note bigint")
OWNERS = Table("owners", "owner string, note bigint", key=("owner",))
INDEXED_NOTES = Table(
    "owned", "owner string, note bigint", index=OWNERS, partition_by=("owner",)
)


def write(store, label, values, *tables):
    df = create_dataframe(store.spark, NOTES.schema, values).coalesce(1)
    with store.commit(label) as commit:
        commit.write_all(
            {
                table: df.dropDuplicates(["owner"]) if table.key else df
                for table in tables
            }
        )


def test_rows_are_appended_or_upserted(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert rows(store.read(NOTES)) == []
    write(store, "one", [("a", 1), (None, 1)], NOTES, OWNERS)
    write(store, "two", [(None, 2)], NOTES, OWNERS)
    assert rows(store.read(NOTES)) == [(None, 1), (None, 2), ("a", 1)]
    assert rows(store.read(OWNERS)) == [(None, 2), ("a", 1)]


def test_crash_preserves_last_committed_version(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path))
    write(store, "one", [("a", 1)], NOTES, OWNERS)
    with crash_at_commit(monkeypatch, "two"):
        write(store, "two", [("a", 2)], NOTES, OWNERS)
    assert rows(store.read(NOTES)) == rows(store.read(OWNERS)) == [("a", 1)]
    assert not store.has("two") and len(store.unused_folders(NOTES)) == 1
    write(store, "two", [("a", 3)], NOTES, OWNERS)
    assert rows(store.read(NOTES)) == [("a", 1), ("a", 3)]


def test_groups_are_replaced_across_index_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "MAX_VERSIONS", 3)
    store = Store(spark, str(tmp_path))
    write(store, "first", [("", 1), ("", 2), ("b", 1), ("b", 2)], OWNERS, INDEXED_NOTES)
    for note in range(3, 8):
        write(store, "next", [("b", note)], OWNERS, INDEXED_NOTES)
        assert rows(store.read(INDEXED_NOTES)) == [("", 1), ("", 2), ("b", note)]
    assert len(store.read(OWNERS).inputFiles()) <= 2


def test_compaction_preserves_rows_and_leaves_old_folders_unused(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    tables = (NOTES, INDEXED_NOTES, OWNERS)
    write(store, "one", [("a", 1), ("b", 1)], *tables)
    write(store, "two", [("b", 2)], *tables)
    for table in tables:
        store.compact(table)
        assert len(store.unused_folders(table)) == 2
    write(store, "three", [("c", 3)], *tables)
    assert rows(store.read(NOTES)) == [("a", 1), ("b", 1), ("b", 2), ("c", 3)]
    assert (
        rows(store.read(INDEXED_NOTES))
        == rows(store.read(OWNERS))
        == [("a", 1), ("b", 2), ("c", 3)]
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "anything")


@pytest.mark.parametrize("count", [0, 1, 100])
def test_split_by_range_preserves_all_rows_in_order(spark, count):
    parts = split_by_range(spark.range(count), "id")
    assert len(parts) == 3
    assert [row for part in parts for row in rows(part)] == rows(spark.range(count))


def test_assigned_partitions_use_partition_pruning(spark, tmp_path):
    records = [
        (0, b"k", b"v", at(0), topic, partition)
        for topic in ("t", "u")
        for partition in (0, 1)
    ]
    log.LogSource(str(tmp_path)).append(
        create_dataframe(spark, schemas.COMMAND_LOG, records)
    )
    assigned_df = log.LogSource(str(tmp_path), "t", [1]).read(spark)
    assert rows(assigned_df) == [(0, b"k", b"v", at(0), "t", 1)]
    assert "DataFilters: []" in get_physical_plan(assigned_df)


def test_kafka_options_and_columns(spark):
    common_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    assert log.LogSource(
        "kafka://one:9092,two:9092", "t"
    ).kafka_options() == common_options | {"subscribe": "t"}
    assert log.LogSource(
        "kafka://one:9092,two:9092", "t", [0, 3]
    ).kafka_options() == common_options | {"assign": '{"t": [0, 3]}'}
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = log.from_kafka(
        create_dataframe(spark, kafka_schema, [(b"k", b"v", "t", 3, 9, at(0))])
    )
    assert rows(records_df) == [(9, b"k", b"v", at(0), "t", 3)]
    assert rows(log.to_kafka(records_df), "key", "value", "topic", "partition") == [
        (b"k", b"v", "t", 3)
    ]


def test_kafka_starts_each_partition_at_its_saved_offset():
    start_offsets = {("t", 0): 7, ("t", 2): 9, ("u", 0): 1}
    for partitions, expected_offsets in (
        (None, {"0": 7, "1": -2, "2": 9}),
        ([2, 4], {"2": 9, "4": -2}),
    ):
        options = log.LogSource(
            "kafka://one:9092", "t", partitions, start_offsets
        ).kafka_options()
        assert json.loads(options["startingOffsets"]) == {"t": expected_offsets}


def test_kafka_round_trip_preserves_producer_timestamp_and_signature(spark):
    record = ("me", 5, 9, b"k", b"v", at(0.000001), "t", 3)
    produced_df = log.to_kafka(
        create_dataframe(
            spark, f"{log.SIGNATURE_SCHEMA}, {schemas.COMMAND_LOG}", [record]
        )
    )
    broker_df = produced_df.selectExpr(
        "*", "9L AS offset", "current_timestamp() AS timestamp"
    )
    assert rows(log.from_kafka(broker_df, signed=True)) == [record]


@pytest.mark.parametrize("laid_out", [False, True])
def test_start_offset_filters_are_pushed_down(spark, tmp_path, laid_out):
    records = [
        (n, None, None, at(0), topic, partition)
        for n in (1, 5)
        for topic in ("t", "")
        for partition in (0, 1)
    ]
    if laid_out:
        log.LogSource(str(tmp_path)).append(
            create_dataframe(spark, schemas.COMMAND_LOG, records)
        )
    else:
        append_parquet_file(tmp_path, schemas.COMMAND_LOG, records)
    unread_df = log.LogSource(
        str(tmp_path), None, start={("t", 0): 5, ("t", 1): 6, ("", 0): 2}
    ).read(spark)
    assert rows(unread_df, *schemas.RECORD_KEY) == [
        ("", 0, 5),
        ("", 1, 1),
        ("", 1, 5),
        ("t", 0, 5),
    ]
    assert all(
        f"GreaterThanOrEqual(log_offset,{offset})" in get_pushed_filters(unread_df)
        for offset in (2, 5, 6)
    )


def test_small_upserts_do_not_rewrite_a_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "MAX_VERSIONS", 4)
    store = Store(spark, str(tmp_path))
    with store.commit("start") as commit:
        commit.write(
            OWNERS, spark.range(100_000).selectExpr("string(id) AS owner", "0L AS note")
        )
    base_files = set(store.read(OWNERS).inputFiles())
    for note in range(1, 8):
        write(store, "next", [(str(note % 3), note)], OWNERS)
    assert base_files < set(store.read(OWNERS).inputFiles())
    assert len(store.read(OWNERS).inputFiles()) < len(base_files) + 4
    assert rows(store.read(OWNERS).filter("note > 0")) == [("0", 6), ("1", 7), ("2", 5)]


def test_incremental_read_before_and_after_compaction(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for note, label in enumerate(["add", "mark", "add"]):
        write(store, label, [("a", note)], NOTES)
    assert rows(store.read(NOTES, since="mark")) == [("a", 2)]
    store.compact(NOTES)
    assert rows(store.read(NOTES, since="mark")) == [("a", 2)]


def test_read_input_ignores_uncommitted_writes(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path))
    write(store, "one", [("a", 1)], NOTES)
    with crash_at_commit(monkeypatch, "two"):
        write(store, "two", [("a", 2)], NOTES)
    assert rows(stores.read_input(spark, f"{tmp_path}/notes", NOTES.schema)) == [
        ("a", 1)
    ]


def test_release_deletes_only_folders_from_current_run(spark, tmp_path):
    write(Store(spark, str(tmp_path)), "earlier", [("a", 1)], NOTES)
    store = Store(spark, str(tmp_path))
    write(store, "own", [("a", 2)], NOTES)
    store.compact(NOTES)
    store.release(NOTES)
    assert ["_earlier_" in folder for folder in store.unused_folders(NOTES)] == [True]
    assert rows(store.read(NOTES)) == [("a", 1), ("a", 2)]


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer("numbers")
    first_df = checkpointer.advance(spark.range(3))
    (first_file, *_), second_df = first_df.inputFiles(), checkpointer.advance(
        first_df.filter("id > 0")
    )
    assert rows(second_df) == [(1,), (2,)] and not files.is_file(spark, first_file)


def test_temporary_scratch_deletes_only_files_in_its_scope(spark):
    def write_scratch_file() -> str:
        return materialize(spark.range(3).coalesce(1), "numbers").inputFiles()[0]

    def files_exist(*paths: str) -> list[bool]:
        return [files.is_file(spark, path) for path in paths]

    existing_file = write_scratch_file()
    with temporary_scratch(spark), ThreadPoolExecutor() as pool:
        outer_file = write_scratch_file()
        other_thread_file = pool.submit(write_scratch_file).result()
        with pytest.raises(OSError, match="made-up"), temporary_scratch(spark):
            inner_file = write_scratch_file()
            raise OSError("made-up crash")
        after_inner_file = write_scratch_file()
        assert files_exist(outer_file, inner_file, after_inner_file) == [
            True,
            False,
            True,
        ]
    assert files_exist(
        existing_file, other_thread_file, outer_file, after_inner_file
    ) == [True, True, False, False]


@pytest.mark.parametrize("count", [0, 3])
def test_compute_once_ignores_incomplete_attempt_and_reuses_result(
    spark, tmp_path, count
):
    append_parquet_file(tmp_path / "attempt-unfinished", "id bigint", [(99,)])
    with leaving_no_scratch(spark):
        first_df = compute_once(
            spark, str(tmp_path), lambda: materialize(spark.range(count), "numbers")
        )
    reused_df = compute_once(
        spark, str(tmp_path), lambda: pytest.fail("The result was computed again.")
    )
    assert rows(first_df) == rows(reused_df) == [(number,) for number in range(count)]
