"""Log consumer queries. Streaming queries read the log in place, split into multiple offset ranges."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from passbook import defaults
from passbook.operators import ledger
from passbook.operators.records import extract_valid_commands
from passbook.plans import log_replay
from passbook.queries import inputs
from passbook.queries.messages import HEX_KEY_VALUE_EXPRS
from passbook.schemas import RECORD_KEY
from passbook.sources.feeds import NUM_CHUNKS
from passbook.sources.scratch import materialize, scratch_folder
from passbook.sources.store import Store
from passbook.sources.tables import read_table, table_path
from passbook.streaming import consumer, delivery, ledger_storage
from passbook.streaming.ordered import Pace

_RUN_TO_COMPLETION = Pace(min_batches=NUM_CHUNKS)
_STOP_AFTER_FIRST_BATCH = Pace(min_batches=NUM_CHUNKS, stop_after=1)

# Consumer groups that read only a manually assigned subset of partitions.
MANUAL_ASSIGNMENTS = (delivery.Subscription("ledger-manual", defaults.TOPIC, (0,)),)


def ledger_consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main consumer over the entire command topic and return the published events."""
    return (
        _run_consumer(spark, data_dir)
        .read(consumer.PUBLISHED)
        .drop("topic", "history_len")
    )


def ledger_assigned_partition_job(
    spark: SparkSession, data_dir: str, group: str = "ledger-manual", partition: int = 0
) -> DataFrame:
    """Run a separate ledger on one partition, starting at its group's committed offset, and return its events."""
    commits_path = table_path(data_dir, "offset_commits")
    store = _run_consumer(
        spark, data_dir, partitions=[partition], group=group, commits=commits_path
    )
    return store.read(consumer.PUBLISHED).drop("topic", "log_partition", "history_len")


def ledger_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final account states after the ledger recovers and resumes from the committed offsets."""
    return consumer.get_current_states(_run_consumer_with_restart(spark, data_dir))


def inquiry_answer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restarted ledger's inquiry answers, each with its latest history entry and any not in earlier answers."""
    return ledger_storage.get_answer_entries(
        _run_consumer_with_restart(spark, data_dir)
    ).select(
        "log_partition",
        "log_offset",
        "history_pos",
        "account_no",
        "balance",
        "history_len",
        "ts",
        "kind",
        "amount",
    )


def consumer_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items still stored after a consumer applies retention, stops, recovers and resumes."""
    log_path = table_path(data_dir, "command_log")
    output_dir = scratch_folder(spark, "consumer")
    run_job = partial(
        consumer.run_consumer, spark, log_path, output_dir, retain_every=NUM_CHUNKS
    )
    run_job(pace=_STOP_AFTER_FIRST_BATCH)
    return ledger_storage.get_retained_items(run_job(recover=True))


def consumer_catch_up_job(
    spark: SparkSession,
    data_dir: str,
    assignments: Sequence[delivery.Subscription] = MANUAL_ASSIGNMENTS,
) -> DataFrame:
    """Report the backlog each consumer group had to read to reach the end of the log.

    A group without a manual assignment subscribes to the topics it has committed offsets for.
    """
    group_topics = (
        read_table(spark, data_dir, "offset_commits")
        .select("group_id", "topic")
        .distinct()
        .collect()
    )
    manual_groups = {subscription.group for subscription in assignments} & {
        group for group, _ in group_topics
    }
    subscriptions = [
        subscription
        for subscription in assignments
        if subscription.group in manual_groups
    ]
    subscriptions += [
        delivery.Subscription(group, topic)
        for group, topic in sorted(group_topics)
        if group not in manual_groups
    ]
    log_path, commits_path = inputs.table_paths(
        data_dir, "command_log", "offset_commits"
    )
    run_job = partial(
        delivery.run_catch_up,
        spark,
        log_path,
        commits_path,
        subscriptions,
        scratch_folder(spark, "catch-up"),
    )
    run_job(_STOP_AFTER_FIRST_BATCH)
    return delivery.build_catch_up_report(run_job(), log_path, subscriptions)


def stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-partition metrics for each stage of the main consumer, aggregated across batches."""
    return consumer.get_partition_totals(_run_consumer(spark, data_dir)).drop("topic")


def ledger_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the replay job over the entire command topic and return the rebuilt account states."""
    store = log_replay.run_replay(
        spark, table_path(data_dir, "command_log"), scratch_folder(spark, "replay")
    )
    return store.read(log_replay.STATES)


def source_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the command topic from the earliest offset and return the event for each valid command."""
    commands = materialize(
        extract_valid_commands(inputs.read_command_topic(spark, data_dir)), "commands"
    )
    events = ledger.apply_commands(
        commands, accounts=ledger.group_commands_by_account(commands, ledger.LOG_ORDER)
    )
    return events.select(*log_replay.JOURNAL.columns)


def source_topic(
    spark: SparkSession, data_dir: str, group: str = "ledger-audit"
) -> DataFrame:
    """Return a consumer group's unread records across all topics."""
    return _subscribe(spark, data_dir, group)


def _build_unread_records_sql(group: str, condition: str) -> str:
    return f"""
WITH positions AS (
    SELECT topic, log_partition, arg_max(next_offset, commit_id) AS next_offset
    FROM offset_commits WHERE group_id = '{group}' GROUP BY ALL)
SELECT DISTINCT topic, log_partition, log_offset, record_ts,
       lower(hex(record_key)) AS key_hex, lower(hex(record_value)) AS value_hex
FROM command_log LEFT JOIN positions USING (topic, log_partition)
WHERE coalesce(log_offset >= next_offset, true) AND {condition}"""


SOURCE_TOPIC_SQL = _build_unread_records_sql("ledger-audit", "true")


def source_partitions(
    spark: SparkSession,
    data_dir: str,
    group: str = "ledger-manual",
    partitions: Sequence[int] = (0,),
) -> DataFrame:
    """Return a consumer group's unread records in its assigned partitions of the command topic."""
    return _subscribe(
        spark, data_dir, group, topic=defaults.TOPIC, partitions=partitions
    )


SOURCE_PARTITIONS_SQL = _build_unread_records_sql(
    "ledger-manual", "topic = 'account-commands' AND log_partition = 0"
)


def _run_consumer(spark: SparkSession, data_dir: str, **options) -> Store:
    log_path = table_path(data_dir, "command_log")
    output_dir = scratch_folder(spark, "consumer")
    return consumer.run_consumer(
        spark, log_path, output_dir, **({"pace": _RUN_TO_COMPLETION} | options)
    )


def _run_consumer_with_restart(spark: SparkSession, data_dir: str) -> Store:
    """Recover a consumer from the stored tables, stop it after the first batch, then resume it."""
    log_path, commits_path, journal_path, snapshots_path = inputs.table_paths(
        data_dir, "command_log", "offset_commits", "journal", "snapshots"
    )
    store = _run_consumer(
        spark,
        data_dir,
        commits=commits_path,
        journal=journal_path,
        snapshots=snapshots_path,
        pace=_STOP_AFTER_FIRST_BATCH,
    )
    return consumer.run_consumer(spark, log_path, store.folder)


def _subscribe(spark: SparkSession, data_dir: str, group: str, **options) -> DataFrame:
    log_path, commits_path = inputs.table_paths(
        data_dir, "command_log", "offset_commits"
    )
    output_dir = scratch_folder(spark, "subscription")
    store = delivery.run_subscription(
        spark,
        log_path,
        commits_path,
        group,
        output_dir,
        pace=_RUN_TO_COMPLETION,
        **options,
    )
    return store.read(delivery.RECORDS).selectExpr(
        *RECORD_KEY, "record_ts", *HEX_KEY_VALUE_EXPRS
    )
