"""Exactly-once delivery of unmodified records and events."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, explode, when

from passbook import schemas
from passbook.operators.groups import deduplicate_rows
from passbook.operators.offsets import compute_consumer_lag
from passbook.sources.feeds import stream_folder
from passbook.sources.log import LogSource, Offsets, any_of
from passbook.sources.store import Commit, Store, Table
from passbook.streaming.ordered import Pace, run_in_order
from passbook.streaming.positions import (
    COMMITS,
    GroupOffsets,
    copy_commits,
    get_group_progress,
)
from passbook.streaming.repeats import deduplicate_stream
from passbook.streaming.runner import run_stream

RECORDS = Table("records", f"group_id string, {schemas.COMMAND_LOG}")
LAG = Table(
    "lag",
    "commit_id bigint, group_id string, topic string, log_partition int, remaining bigint, backlog bigint, "
    "reread bigint",
)
PUBLISHED = Table("published", schemas.JOURNAL)


@dataclass(frozen=True)
class Subscription:
    """A group's subscription to all topics, one ``topic`` or some of its ``partitions``. A group may have several."""

    group: str
    topic: str | None = None
    partitions: Sequence[int] | None = None

    @classmethod
    def parse(cls, text: str) -> Subscription:
        """Parse ``GROUP[:TOPIC[:PARTITION,...]]``."""
        group, topic, partitions = [*text.split(":", 2), None, None][:3]
        return cls(
            group,
            topic,
            (
                None
                if partitions is None
                else [int(partition) for partition in partitions.split(",")]
            ),
        )


def run_subscription(
    spark: SparkSession,
    log: str,
    commits: str,
    group: str,
    out: str,
    topic: str | None = None,
    partitions: Sequence[int] | None = None,
    pace: Pace = Pace(),
    interval: str | None = None,
) -> Store:
    """Deliver a log to ``records`` from a group's committed offsets, defaulting to each partition's earliest record.

    The log is read in offset order, so one offset per partition is enough to detect duplicates.
    """
    return _run_delivery(
        Store(spark, out),
        log,
        commits,
        [Subscription(group, topic, partitions)],
        pace,
        interval,
    )


def run_catch_up(
    spark: SparkSession,
    log: str,
    commits: str,
    subscriptions: Sequence[Subscription],
    out: str,
    pace: Pace = Pace(),
) -> Store:
    """Advance several consumer groups from their committed offsets to the end of the log, in one shared read.

    Each group's records are written to ``records``. The output ``commits`` table is a copy of the input table, with
    new commits appended after every batch. ``lag`` covers all of these commits and is skipped if ``pace.stop_after``
    is set. Subscriptions are fixed per output directory; to change them, start a new directory from its ``commits``.
    """
    store = _run_delivery(Store(spark, out), log, commits, subscriptions, pace, None)
    if pace.stop_after is None:
        with store.commit("lag") as commit:
            commit.replace(
                LAG,
                compute_consumer_lag(
                    store.read(COMMITS), LogSource(log, topic=None).read(spark)
                ),
            )
    return store


def build_catch_up_report(
    store: Store, log: str, subscriptions: Sequence[Subscription]
) -> DataFrame:
    """Return the start offset, delivered record count and latest commit per group and subscribed log partition."""
    join_keys = ["group_id", *schemas.PARTITION_KEY]
    partitions = (
        LogSource(log, topic=None)
        .read(store.spark)
        .select(*schemas.PARTITION_KEY)
        .distinct()
    )
    subscribed = partitions.select(_explode_by_group(log, subscriptions, {}), "*")
    counts = store.read(RECORDS).groupBy(join_keys).count()
    report = subscribed.join(get_group_progress(store), join_keys, "left").join(
        counts, join_keys, "left"
    )
    return report.selectExpr(
        *join_keys,
        "start_offset",
        "coalesce(count, 0) AS delivered",
        "commit_id",
        "next_offset",
    )


def run_publisher(
    spark: SparkSession, journal: str, out: str, interval: str | None = None
) -> Store:
    """Stream each event from a journal directory to ``published`` exactly once, regardless of arrival order."""
    events = deduplicate_stream(
        stream_folder(spark, journal, schemas.JOURNAL), schemas.EVENT_KEY
    )
    return run_stream(
        events,
        Store(spark, out),
        lambda batch, commit: commit.write(PUBLISHED, batch),
        interval,
    )


def _run_delivery(
    store: Store,
    log: str,
    commits: str,
    subscriptions: Sequence[Subscription],
    pace: Pace,
    interval: str | None,
) -> Store:
    if not store.has("start"):
        with store.commit("start") as commit:
            copy_commits(commit, commits)
    offsets = GroupOffsets(
        store, [subscription.group for subscription in subscriptions]
    )

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        group_records = deduplicate_rows(batch).select(
            _explode_by_group(log, subscriptions, offsets.next), "*"
        )
        by_group_partition = commit.write(RECORDS, group_records).groupBy(
            "group_id", *schemas.PARTITION_KEY
        )
        offsets.save(commit, by_group_partition.agg(F.max("log_offset") + 1).collect())

    source = LogSource.covering(
        log,
        [
            _build_log_view(log, subscription, offsets.start)
            for subscription in subscriptions
        ],
    )
    return run_in_order(source, "log_offset", store, write_batch, pace, interval)


def _build_log_view(
    log: str, subscription: Subscription, offsets: dict[str, Offsets]
) -> LogSource:
    return LogSource(
        log,
        subscription.topic,
        subscription.partitions,
        offsets.get(subscription.group, {}),
    )


def _explode_by_group(
    log: str, subscriptions: Sequence[Subscription], offsets: dict[str, Offsets]
) -> Column:
    """Explode each record into one row per subscribed ``group_id``, starting from that group's given offsets."""
    conditions_by_group: dict[str, list[Column]] = {}
    for subscription in subscriptions:
        conditions_by_group.setdefault(subscription.group, []).append(
            _build_log_view(log, subscription, offsets).holds()
        )
    groups = array(
        *[
            when(any_of(conditions), group)
            for group, conditions in conditions_by_group.items()
        ]
    )
    return explode(array_compact(groups.cast("array<string>"))).alias("group_id")
