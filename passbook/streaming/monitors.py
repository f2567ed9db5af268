"""Streaming jobs that maintain monitoring tables. No watermark is used, so late rows update earlier results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, shiftright

from passbook import defaults, schemas
from passbook.functions import money
from passbook.functions.clock import add_seconds, utc_hour
from passbook.sources.feeds import stream_folder
from passbook.sources.log import LogSource
from passbook.sources.scratch import cached
from passbook.sources.store import Commit, Store, Table
from passbook.streaming.repeats import deduplicate_stream
from passbook.streaming.runner import run_stream

HOURLY_TOTALS = Table(
    "hourly_totals",
    "hour_start timestamp, kind string, event_count bigint, accounts bigint, total double",
    key=("hour_start", "kind"),
)
DECLINE_BURSTS = Table(
    "decline_bursts",
    "account_no string, window_start timestamp, declines bigint, first_seq bigint, last_seq bigint",
    key=("account_no", "window_start"),
)

# Records published on time are tracked in one bitmask per block of 64 offsets. Individual rows are stored only for
# the remaining records and for acknowledgements that arrived before their record.
ON_TIME = Table(
    "on_time",
    "block bigint, topic string, log_partition int, bits bigint",
    key=("block", *schemas.PARTITION_KEY),
)
UNSETTLED = Table(
    "unsettled",
    "block bigint, topic string, log_partition int, log_offset bigint, record_ts timestamp, first_acked_at timestamp",
    index=ON_TIME,
)


def run_hourly_totals(
    spark: SparkSession, journal: str, out: str, interval: str | None = None
) -> Store:
    """Maintain ``hourly_totals`` per event kind: event count, distinct accounts and sum of finite amounts.

    Structured Streaming has no exact distinct count. Each event is therefore exploded into two facts, the event
    itself and a marker for its account and hour, and a single deduplication ensures each fact is counted once.
    """
    events = stream_folder(spark, journal, schemas.JOURNAL)
    facts = events.select(
        utc_hour("ts").alias("hour_start"),
        "kind",
        "account_no",
        expr("explode(array(journal_seq, NULL)) AS position"),
        money.finite_or_null("amount").alias("amount"),
    )
    totals = (
        deduplicate_stream(facts, ["hour_start", "kind", "account_no", "position"])
        .groupBy("hour_start", "kind")
        .agg(
            count("position").alias("event_count"),
            expr("count_if(position IS NULL) AS accounts"),
            money.total("if(position IS NULL, NULL, amount)").alias("total"),
        )
    )
    return _run_upsert_stream(totals, HOURLY_TOTALS, out, interval)


def run_decline_bursts(
    spark: SparkSession,
    journal: str,
    out: str,
    window: str = "10 minutes",
    slide: str = "5 minutes",
    declines: int = 3,
    interval: str | None = None,
) -> Store:
    """Maintain one ``decline_bursts`` row per account and sliding window with at least ``declines`` declined events."""
    declined = stream_folder(spark, journal, schemas.JOURNAL).filter(
        "kind = 'declined'"
    )
    counts = (
        deduplicate_stream(declined.select(*schemas.EVENT_KEY, "ts"), schemas.EVENT_KEY)
        .groupBy("account_no", F.window("ts", window, slide))
        .agg(
            count("*").alias("declines"),
            F.min("journal_seq").alias("first_seq"),
            F.max("journal_seq").alias("last_seq"),
        )
    )
    bursts = counts.filter(col("declines") >= declines).withColumn(
        "window_start", col("window.start")
    )
    return _run_upsert_stream(bursts, DECLINE_BURSTS, out, interval)


def run_publish_watch(
    spark: SparkSession,
    log: str,
    acks: str,
    out: str,
    topic: str = defaults.TOPIC,
    timeout_seconds: float = defaults.PUBLISH_TIMEOUT_SECONDS,
    interval: str | None = None,
) -> Store:
    """Keep each record in ``unsettled`` until an acknowledgement shows that it was published within the timeout."""
    source = LogSource(log, topic)
    records = source.stream(spark).select(*schemas.RECORD_KEY, "record_ts")
    ack_stream = source.select(stream_folder(spark, acks, schemas.PUBLISH_ACKS))
    ack_stream = ack_stream.selectExpr(
        *schemas.RECORD_KEY, "acked_at AS first_acked_at"
    )
    combined = records.unionByName(ack_stream, allowMissingColumns=True)
    combined = combined.withColumn("block", shiftright("log_offset", 6))
    return run_stream(
        combined,
        Store(spark, out),
        partial(_reconcile_acks, timeout_seconds=timeout_seconds),
        interval,
    )


def get_overdue_records(store: Store) -> DataFrame:
    """Return the records that the publish monitor currently classifies as ``slow`` or ``unpublished``."""
    records = store.read(UNSETTLED).filter("record_ts IS NOT NULL").drop("block")
    return records.withColumn(
        "outcome", expr("if(first_acked_at IS NULL, 'unpublished', 'slow')")
    )


def _reconcile_acks(batch: DataFrame, commit: Commit, timeout_seconds: float) -> None:
    """Rewrite the offset blocks affected by a batch of records and acknowledgements."""
    block_key = list(ON_TIME.key)
    offset_bit = "shiftleft(1L, int(log_offset & 63))"

    def merge_by_offset(df: DataFrame) -> DataFrame:
        min_timestamps = [
            F.min(name).alias(name) for name in ("record_ts", "first_acked_at")
        ]
        return df.groupBy(*block_key, "log_offset").agg(*min_timestamps)

    with cached(merge_by_offset(batch)) as updates:
        bitmasks, unsettled = (
            commit.store.read_for(table, updates, "block")
            for table in (ON_TIME, UNSETTLED)
        )
        merged = merge_by_offset(
            updates.unionByName(unsettled.join(updates, block_key, "left_semi"))
        ).join(bitmasks, block_key, "left")
        is_on_time = col("first_acked_at") <= add_seconds("record_ts", timeout_seconds)
        is_settled = (is_on_time | expr(f"bits & {offset_bit} != 0")).eqNullSafe(True)
        with cached(merged.withColumn("settled", is_settled)) as flagged:
            updated_bitmasks = flagged.groupBy(block_key).agg(
                expr(
                    f"bit_or(coalesce(bits, 0) | if(settled, {offset_bit}, 0)) AS bits"
                )
            )
            commit.write_all(
                {ON_TIME: updated_bitmasks, UNSETTLED: flagged.filter("NOT settled")}
            )


def _run_upsert_stream(
    aggregate: DataFrame, table: Table, out: str, interval: str | None
) -> Store:
    store = Store(aggregate.sparkSession, out)
    return run_stream(
        aggregate,
        store,
        lambda updates, commit: commit.write(table, updates),
        interval,
        "update",
    )
