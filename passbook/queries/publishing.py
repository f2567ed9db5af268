"""Queries for acknowledgements, committed offsets and redelivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passbook.operators import offsets
from passbook.operators.groups import deduplicate_rows
from passbook.operators.records import extract_valid_commands
from passbook.operators.what_if import compute_redelivery_impact
from passbook.plans import reports
from passbook.queries import inputs
from passbook.queries.consumers import source_replay
from passbook.schemas import RECORD_KEY
from passbook.sources.scratch import materialize, scratch_folder
from passbook.sources.tables import read_table


def event_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each publish acknowledgement to its source log record and that record's event."""
    acks, log = inputs.read_tables(spark, data_dir, "publish_acks", "command_log")
    event_cols = ["account_no", "kind", "balance", "journal_seq"]
    records = deduplicate_rows(log.select(*RECORD_KEY, "record_ts"))
    records = records.join(
        source_replay(spark, data_dir).select(*RECORD_KEY, *event_cols),
        list(RECORD_KEY),
        "left",
    )
    return offsets.join_ack_attempts(acks, records).select(
        "ack_id", *RECORD_KEY, "attempt", "record_ts", *event_cols
    )


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare balances under at-least-once and exactly-once processing of the acknowledged records."""
    acks, log = inputs.read_tables(spark, data_dir, "publish_acks", "command_log")
    deliveries = offsets.join_ack_attempts(
        acks, deduplicate_rows(extract_valid_commands(log).drop("ts")), "inner"
    )
    deliveries = deliveries.select(
        "ack_id", "attempt", "account_no", "command", "amount"
    )
    return compute_redelivery_impact(materialize(deliveries, "deliveries"))


def offset_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's next offset based on published records, and how many records committing it would skip."""
    input_paths = inputs.table_paths(data_dir, "command_log", "publish_acks")
    return reports.run_progress(
        spark, *input_paths, scratch_folder(spark, "progress")
    ).read(reports.PROGRESS)


OFFSET_PROGRESS_SQL = """
WITH records AS (
    SELECT topic, log_partition, log_offset, count(ack_id) > 0 AS sent
    FROM command_log LEFT JOIN publish_acks USING (topic, log_partition, log_offset) GROUP BY ALL),
placed AS (
    SELECT *, max(log_offset) FILTER (sent) OVER (PARTITION BY topic, log_partition) + 1 AS next_offset FROM records)
SELECT topic, log_partition, count(*) AS record_count, count(*) FILTER (sent) AS published, next_offset,
       min(log_offset) FILTER (NOT sent) AS first_unpublished,
       count(*) FILTER (NOT sent AND log_offset < next_offset) AS skipped
FROM placed GROUP BY ALL"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag at every commit and the number of records reread due to offset rewinds."""
    return offsets.compute_consumer_lag(
        *inputs.read_tables(spark, data_dir, "offset_commits", "command_log")
    )


CONSUMER_LAG_SQL = """
WITH commits AS (
    SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic, log_partition ORDER BY commit_id) AS earlier
    FROM offset_commits),
records AS (SELECT DISTINCT topic, log_partition, log_offset, record_ts FROM command_log)
SELECT commit_id, group_id, c.topic, c.log_partition, count(log_offset) AS remaining,
       count(*) FILTER (record_ts <= committed_at) AS backlog, count(*) FILTER (log_offset < earlier) AS reread
FROM commits c LEFT JOIN records r
    ON r.topic = c.topic AND r.log_partition = c.log_partition AND log_offset >= next_offset
GROUP BY ALL"""


def partition_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's ownership intervals with the worker, previous worker and reprocessed record count."""
    return offsets.get_ownership_intervals(read_table(spark, data_dir, "publish_acks"))


PARTITION_HANDOVERS_SQL = """
WITH filled AS (
    SELECT *, last_value(worker IGNORE NULLS) OVER w AS owner,
           max(log_offset) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM publish_acks WINDOW w AS (PARTITION BY topic, log_partition ORDER BY ack_id)),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY topic, log_partition ORDER BY ack_id)
              - row_number() OVER (PARTITION BY topic, log_partition, owner ORDER BY ack_id) AS island
    FROM filled)
SELECT topic, log_partition, min(ack_id) AS first_ack_id, min(acked_at) AS started_at, max(acked_at) AS ended_at,
       count(*) AS acks, count(*) FILTER (log_offset <= reached) AS redone, owner AS worker,
       lag(owner) OVER (PARTITION BY topic, log_partition ORDER BY min(ack_id)) AS previous_worker
FROM islands GROUP BY topic, log_partition, owner, island"""
