"""Queries that run the streaming jobs over stored tables in multiple micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from passbook.operators.replay import recover_states
from passbook.queries import inputs
from passbook.queries.ledger import LEDGER_APPLY_SQL
from passbook.queries.shared_sql import (
    EVENTS_AFTER_SNAPSHOT_CTE,
    PARSED_IDS_CTE,
    STORED_EVENTS_CTE,
    replayed,
    total,
)
from passbook.queries.storage import STATE_TABLE_MERGE_SQL
from passbook.session import changed_settings
from passbook.sources import files
from passbook.sources.feeds import (
    BATCH_BYTES_SETTING,
    NUM_CHUNKS,
    ChunkedFeed,
    max_batch_bytes,
    run_backfill,
)
from passbook.sources.scratch import scratch_folder
from passbook.sources.store import Store
from passbook.sources.tables import read_table, table_path, write_new_table
from passbook.streaming import balance_view, delivery, id_requests, ledger, monitors
from passbook.streaming.ordered import Pace


def stream_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming ledger on the decoded commands and return the appended events."""
    commands_path = table_path(data_dir, "commands")
    output_dir = scratch_folder(spark, "stream")
    return ledger.run_ledger_stream(
        spark, commands_path, output_dir, pace=Pace(min_batches=NUM_CHUNKS)
    ).read(ledger.EVENTS)


STREAM_LEDGER_SQL = LEDGER_APPLY_SQL


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final states of a streaming ledger initialized from the recovered states instead of zeros."""
    states_path = scratch_folder(spark, "recovered")
    write_new_table(
        recover_states(*inputs.read_tables(spark, data_dir, "journal", "snapshots")),
        states_path,
    )
    job = partial(
        ledger.run_ledger_stream,
        spark,
        table_path(data_dir, "commands"),
        scratch_folder(spark, "stream"),
    )
    job(states_path, Pace(min_batches=NUM_CHUNKS, stop_after=1))
    return job().read(ledger.STATES)


STREAM_RESUME_SQL = f"SELECT * EXCLUDE (change_kind) FROM ({STATE_TABLE_MERGE_SQL})"


def sink_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every journal event as published downstream: unchanged and exactly once."""
    return _run_streaming_job(
        spark, delivery.run_publisher, data_dir, journal="ts"
    ).read(delivery.PUBLISHED)


SINK_PUBLISH_SQL = f"WITH {STORED_EVENTS_CTE} SELECT account_no, journal_seq, ts, kind, amount, stated_balance FROM stored"


def stream_balance_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full journal and return the downstream balances, with counts of events blocked by sequence gaps."""
    job = partial(
        balance_view.run_balance_view, snapshots=table_path(data_dir, "snapshots")
    )
    return (
        _run_streaming_job(spark, job, data_dir, journal="ts")
        .read(balance_view.BALANCES)
        .drop("seq_no")
    )


STREAM_BALANCE_VIEW_SQL = f"""
WITH RECURSIVE {EVENTS_AFTER_SNAPSHOT_CTE}, {replayed("later", "saved")},
marked AS (
    SELECT account_no, coalesce(s.balance, 0) AS first_balance, coalesce(s.journal_seq, 0) AS first_seq, r.balance,
           r.journal_seq, r.journal_seq = first_seq + event_no AS unbroken
    FROM (SELECT account_no FROM journal UNION SELECT account_no FROM snapshots)
    LEFT JOIN saved s USING (account_no) LEFT JOIN replayed r USING (account_no))
SELECT account_no, coalesce(arg_max(balance, journal_seq) FILTER (unbroken), first_balance) AS balance,
       first_seq + count(*) FILTER (unbroken) AS journal_seq, count(*) FILTER (unbroken) AS applied,
       count(*) FILTER (NOT unbroken) AS waiting
FROM marked GROUP BY account_no, first_balance, first_seq"""


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts and sums per event kind, including late-arriving events."""
    store = _run_streaming_job(
        spark, monitors.run_hourly_totals, data_dir, journal="journal_seq"
    )
    return store.read(monitors.HOURLY_TOTALS)


STREAM_HOURLY_TOTALS_SQL = f"""
WITH {STORED_EVENTS_CTE}
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, kind, count(*) AS event_count,
       count(DISTINCT account_no) AS accounts, {total("money")} AS total
FROM stored GROUP BY 1, 2"""


def stream_decline_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with three or more declined withdrawals within a ten-minute sliding window."""
    store = _run_streaming_job(
        spark, monitors.run_decline_bursts, data_dir, journal="journal_seq"
    )
    return store.read(monitors.DECLINE_BURSTS)


STREAM_DECLINE_BURSTS_SQL = f"""
WITH {STORED_EVENTS_CTE},
placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, ts) - unnest([INTERVAL 0 MINUTES, INTERVAL 5 MINUTES]) AS window_start
    FROM stored WHERE kind = 'declined')
SELECT account_no, window_start, count(*) AS declines, min(journal_seq) AS first_seq, max(journal_seq) AS last_seq
FROM placed GROUP BY ALL HAVING count(*) >= 3"""


def stream_publish_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records not published within five seconds, after both streams are fully consumed."""
    log_path, acks_path = inputs.table_paths(data_dir, "command_log", "publish_acks")
    store = monitors.run_publish_watch(
        spark, log_path, acks_path, scratch_folder(spark, "stream")
    )
    return monitors.get_overdue_records(store).drop("topic")


STREAM_PUBLISH_TIMEOUTS_SQL = """
SELECT log_partition, log_offset, record_ts, min(acked_at) AS first_acked_at,
       if(first_acked_at IS NULL, 'unpublished', 'slow') AS outcome
FROM command_log LEFT JOIN publish_acks USING (topic, log_partition, log_offset)
WHERE topic = 'account-commands' GROUP BY 1, 2, 3
HAVING coalesce(first_acked_at > record_ts + INTERVAL 5 SECONDS, true)"""


def stream_id_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ID request's progress and completion time, after both streams are fully consumed."""
    order_columns = {"id_requests": "requested_at", "id_responses": "received_at"}
    return _run_streaming_job(
        spark, id_requests.run_request_tracker, data_dir, **order_columns
    ).read(id_requests.REQUESTS)


STREAM_ID_REQUESTS_SQL = f"""
WITH {PARSED_IDS_CTE}, asked AS (SELECT *, greatest(ceil(n / 8), 0)::BIGINT AS expected FROM id_requests)
SELECT r.request_no, expected, count(batch_no) AS answered,
       coalesce(sum(len(lines)) FILTER (http_status = 200 AND NOT has_bad_line), 0)::BIGINT AS id_count,
       CASE WHEN expected = 0 THEN requested_at WHEN answered = expected THEN max(received_at) END AS completed_at
FROM asked r LEFT JOIN answers a ON a.request_no = r.request_no AND batch_no >= 0 AND batch_no < expected
GROUP BY r.request_no, expected, requested_at"""


def _run_streaming_job(
    spark: SparkSession, job: Callable[..., Store], data_dir: str, **order_columns: str
) -> Store:
    """Run a job on the named tables: in chunks ordered by ``order_columns`` if all are single files, else in place."""
    job = partial(job, spark, out=scratch_folder(spark, "stream"))
    paths = inputs.table_paths(data_dir, *order_columns)
    if all(files.is_file(spark, path) for path in paths):
        return run_backfill(
            job,
            *[
                ChunkedFeed(read_table(spark, data_dir, name), col)
                for name, col in order_columns.items()
            ],
        )
    chunk_bytes = (
        max(files.total_bytes(spark, path) for path in paths) // NUM_CHUNKS + 1
    )
    with changed_settings(
        spark, {BATCH_BYTES_SETTING: str(min(chunk_bytes, max_batch_bytes(spark)))}
    ):
        return job(*paths)
