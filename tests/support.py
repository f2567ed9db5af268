"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from passbook import schemas
from passbook.operators.groups import MIN_HOT_ROWS_SETTING
from passbook.session import changed_settings
from passbook.sources import files
from passbook.sources.scratch import scratch_folder

SMALL_SLICE_SETTINGS = {
    MIN_HOT_ROWS_SETTING: "64",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
}

# Disable broadcast joins and partition coalescing so small tables are joined and shuffled like large ones.
NO_BROADCAST_OR_COALESCE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

START = datetime(2025, 3, 1, tzinfo=timezone.utc)

_TIMESTAMP = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": _TIMESTAMP,
    "array": pa.list_(
        pa.struct({"ts": _TIMESTAMP, "kind": pa.string(), "amount": pa.float64()})
    ),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def create_arrow_table(schema: str, values) -> pa.Table:
    fields = [field.split() for field in re.sub("<.*>", "", schema).split(",")]
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[type_name] for name, type_name in fields}
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in values],
        arrow_schema,
    )


def create_dataframe(spark, schema: str, values):
    return spark.createDataFrame(create_arrow_table(schema, values))


def append_parquet_file(directory: Path, schema: str, values) -> str:
    """Write a new Parquet file to the directory and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(schema, values), directory / f"{uuid.uuid4().hex}.parquet"
    )
    return str(directory)


def load(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def rows(df, *columns: str) -> list[tuple]:
    """Collect DataFrame rows as tuples, sorted by all selected columns."""
    df = df.select(*columns) if columns else df
    return [
        tuple(row.values()) for row in df.orderBy(*df.columns).toArrow().to_pylist()
    ]


def assert_same_rows(df, expected: list[dict]) -> None:
    assert_same_records(df.toArrow(), expected)


def assert_same_records(result: pa.Table, expected: list[dict]) -> None:
    """Assert exact equality on the result's columns, ignoring row order and treating NaNs as equal."""

    def to_multiset(records):
        return Counter(
            tuple("NaN" if row[name] != row[name] else row[name] for name in columns)
            for row in records
        )

    columns = result.column_names
    actual_counts = to_multiset(result.to_pylist())
    expected_counts = to_multiset(expected)
    assert (
        actual_counts == expected_counts
    ), f"{columns}\nunexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> int:
    """Assert that the result matches a DuckDB query over the same tables, and return the row count."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in schemas.BY_TABLE:
            connection.sql(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    assert result.column_names == expected.column_names
    assert_same_records(result, expected.to_pylist())
    return expected.num_rows


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_pushed_filters(df) -> str:
    """Return all filters pushed down to the plan's Parquet scans."""
    with changed_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "100000"}
    ):
        return " ".join(
            re.findall(
                r"PushedFilters: (.*), ReadSchema", get_physical_plan(df.select("*"))
            )
        )


def get_max_task_rows(df) -> int:
    """Return the maximum number of rows produced by any task in the final stage."""
    return max(
        Counter(
            df.selectExpr("spark_partition_id() AS task", "*")
            .toArrow()["task"]
            .to_pylist()
        ).values()
    )


def count_shuffled_rows(spark, action) -> int:
    """Run the action and return the number of shuffle records written by its jobs."""

    def get_shuffle_records_by_stage() -> dict[int, int]:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        empty_list = spark._jvm.java.util.ArrayList()
        no_quantiles = spark._sc._gateway.new_array(spark._jvm.double, 0)
        recent_stages = (
            context.statusStore()
            .stageList(empty_list, False, False, no_quantiles, empty_list)
            .take(150)
        )
        return {
            stage.stageId(): stage.shuffleWriteRecords()
            for stage in map(recent_stages.apply, range(recent_stages.size()))
        }

    baseline_stage_id = max(get_shuffle_records_by_stage(), default=-1)
    action()
    return sum(
        count
        for stage_id, count in get_shuffle_records_by_stage().items()
        if stage_id > baseline_stage_id
    )


@contextmanager
def leaving_no_scratch(spark):
    """Assert that the block leaves no new intermediate results in the application's scratch directory."""
    scratch_root = scratch_folder(spark, "unused").rpartition("/")[0]
    initial_entries = files.list_names(spark, scratch_root)
    yield
    assert files.list_names(spark, scratch_root) == initial_entries


@contextmanager
def crash_at_commit(monkeypatch, label: str, after_marker: bool = False):
    """Inject a failure into the labelled commit once all its files are written, just before or after marker creation."""
    create_marker = files.create_marker

    def create_marker_with_failure(spark, path):
        if f"_{label}_" not in path or after_marker:
            create_marker(spark, path)
        if f"_{label}_" in path:
            raise OSError("made-up crash")

    with monkeypatch.context() as patch:
        patch.setattr(files, "create_marker", create_marker_with_failure)
        try:
            yield
        except Exception as error:
            assert "made-up crash" in str(error)
        else:
            raise AssertionError(f"No commit was labelled {label}.")
