"""Producer that validates raw entries and appends them to the log as keyed binary commands."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, struct, xxhash64

from passbook import defaults, schemas
from passbook.operators.commands import validate_entries
from passbook.operators.records import build_records_to_append
from passbook.sources.log import LogSource
from passbook.sources.scratch import cached
from passbook.sources.store import Commit, Store, Table
from passbook.sources.tables import local_table, read_parquet

ACCEPTED = Table("accepted", schemas.COMMANDS)
REJECTED = Table(
    "rejected",
    "seq bigint, ts timestamp, typed_option string, typed_account string, typed_amount string, error string",
)
RECEIPTS = Table(
    "receipts",
    "seq bigint, topic string, log_partition int, log_offset bigint, record_ts timestamp",
)

# Last offset of each partition as of the last completed producer run. Earlier records need not be reread.
ENDS = Table("ends", "topic string, log_partition int, log_offset bigint")

# Maximum number of append attempts when offsets conflict with concurrent producers.
_MAX_ATTEMPTS = 10


def run_validation(spark: SparkSession, entries: str, out: str) -> Store:
    """Validate raw entries and split them into the ``accepted`` and ``rejected`` tables.

    Entries processed by an earlier run with the same output directory are skipped.
    """
    store = Store(spark, out)
    with store.commit("check") as commit:
        _write_new_entries(commit, read_parquet(spark, entries, schemas.RAW_COMMANDS))
    return store


def run_producer(
    spark: SparkSession,
    entries: str,
    log: str,
    out: str,
    topic: str = defaults.TOPIC,
    partitions: int = defaults.LOG_PARTITIONS,
    archive: str | None = None,
) -> Store:
    """Append valid entries to the log and write their receipts. Record a rejection reason for each invalid entry.

    Offsets continue after the highest one in the log, or in ``archive`` if older records are kept there.

    Records are tagged with a sender ID and ``receipts`` are read back from the log, so receipts stay accurate with
    concurrent producers. After a failure at any point, the next run appends only the records missing from the log.
    """
    store = Store(spark, out)
    produce(
        store,
        read_parquet(spark, entries, schemas.RAW_COMMANDS),
        log,
        topic,
        partitions,
        archive,
    )
    return store


def produce(
    store: Store,
    entries: DataFrame,
    log: str,
    topic: str,
    partitions: int,
    archive: str | None = None,
) -> None:
    """Run the producer once on a DataFrame of raw entries."""
    spark = store.spark
    with store.commit("queue") as commit:
        _write_new_entries(commit, entries)
    queued = store.read(ACCEPTED, since="sent")
    sender_id = uuid.uuid5(uuid.NAMESPACE_URL, store.first_commit()).hex

    def collect_last_offsets(records: DataFrame) -> list:
        return (
            records.groupBy(*schemas.PARTITION_KEY)
            .agg(F.max("log_offset").alias("log_offset"))
            .collect()
        )

    if store.is_written(ENDS):
        last_offsets = store.read(ENDS).collect()
    else:
        last_offsets = (
            collect_last_offsets(LogSource(archive, topic).read(spark))
            if archive
            else []
        )
    tail = LogSource(
        log,
        topic,
        start={
            (row.topic, row.log_partition): row.log_offset + 1 for row in last_offsets
        },
    )

    def read_tail() -> tuple[DataFrame, DataFrame]:
        """Return this producer's records since its last completed run, and the offsets used to find partition ends."""
        records = tail.read_if_present(spark, signed=True)
        offsets = local_table(spark, ENDS.schema, last_offsets).union(
            records.select(*ENDS.columns)
        )
        return records.filter(col("sender") == sender_id), offsets

    for attempts_left in reversed(range(_MAX_ATTEMPTS)):
        appended, offsets = read_tail()
        records = build_records_to_append(
            queued.join(appended, "seq", "left_anti"), offsets, topic, partitions
        )
        try:
            tail.append(records.withColumn("sender", lit(sender_id)))
            break
        except FileExistsError:
            if not attempts_left:
                raise

    appended, offsets = read_tail()
    # Task retries can write duplicate records to Kafka, so the receipt uses the lowest offset.
    earliest = F.min(struct("log_offset", "topic", "log_partition", "record_ts")).alias(
        "first"
    )
    with store.commit("sent") as commit:
        commit.write(
            RECEIPTS,
            (
                appended.groupBy("seq").agg(earliest).select("seq", "first.*")
                if tail.is_kafka
                else appended
            ),
        )
        commit.replace(
            ENDS,
            offsets.groupBy(*schemas.PARTITION_KEY).agg(
                F.max("log_offset").alias("log_offset")
            ),
        )


def _write_new_entries(commit: Commit, entries: DataFrame) -> None:
    with cached(
        validate_entries(_filter_new_entries(commit.store, entries))
    ) as validated:
        commit.write_all(
            {
                ACCEPTED: validated.filter("error IS NULL"),
                REJECTED: validated.filter("error IS NOT NULL"),
            }
        )


def _filter_new_entries(store: Store, entries: DataFrame) -> DataFrame:
    """Return entries not yet validated. The anti-join runs only if a ``seq`` checksum suggests late arrivals."""
    if not store.is_written(ACCEPTED):
        return entries
    min_seq = entries.agg(F.min("seq")).first()[0]
    seen = (
        store.read(ACCEPTED)
        .select("seq")
        .union(store.read(REJECTED).select("seq"))
        .filter(col("seq") >= min_seq)
    )
    stats_exprs = F.max("seq"), count("*"), bit_xor(xxhash64("seq"))
    seen_stats = seen.agg(*stats_exprs).first()
    if seen_stats[0] is None:
        return entries
    newer = entries.filter(col("seq") > seen_stats[0])
    older = entries.filter(col("seq") <= seen_stats[0])
    return (
        newer
        if older.agg(*stats_exprs).first() == seen_stats
        else newer.union(older.join(seen, "seq", "left_anti"))
    )
