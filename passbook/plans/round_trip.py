"""End-to-end pipeline that runs raw entries through the producer, log and ledger and reports each entry's outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from passbook import defaults, schemas
from passbook.plans import producer
from passbook.sources.feeds import split_by_range
from passbook.sources.log import LogSource, build_offset_filter
from passbook.sources.store import Store, Table
from passbook.sources.tables import read_parquet
from passbook.streaming import consumer

# Rejected entries populate only ``seq`` and ``error``. Accepted entries have their receipt and published event.
OUTCOMES = Table(
    "outcomes",
    "seq bigint, error string, log_partition int, log_offset bigint, record_ts timestamp, account_no string, "
    "kind string, amount double, balance double, seq_no bigint, journal_seq bigint",
)


def run_round_trip(
    spark: SparkSession,
    entries: str,
    log: str,
    ledger: str,
    out: str,
    topic: str = defaults.TOPIC,
    partitions: int = defaults.LOG_PARTITIONS,
    increments: int = 1,
) -> Store:
    """Produce new entries, apply them with the consumer in the ``ledger`` directory, and write their ``outcomes``.

    The consumer catches up first, so new commands are applied after all existing log records. Entries are then
    processed in ``increments`` batches of consecutive ``seq`` values. Every step is idempotent on rerun.
    """
    store = Store(spark, out)
    if LogSource(log).exists(spark):
        consumer.run_consumer(spark, log, ledger, topic)
    for batch in split_by_range(
        read_parquet(spark, entries, schemas.RAW_COMMANDS), "seq", increments
    ):
        producer.produce(store, batch, log, topic, partitions)
        published = consumer.run_consumer(spark, log, ledger, topic).read(
            consumer.PUBLISHED
        )
        with store.commit("outcomes") as commit:
            commit.write(OUTCOMES, _build_new_outcomes(store, published))
    return store


def _build_new_outcomes(store: Store, published: DataFrame) -> DataFrame:
    receipts, rejected = (
        store.read(table, since="outcomes")
        for table in (producer.RECEIPTS, producer.REJECTED)
    )
    min_offsets = (
        receipts.groupBy(*schemas.PARTITION_KEY).agg(F.min("log_offset")).collect()
    )
    recent = published.filter(
        col("log_partition").isin([partition for _, partition, _ in min_offsets])
    )
    recent = recent.filter(
        build_offset_filter(
            {(topic, partition): offset for topic, partition, offset in min_offsets}
        )
    )
    applied = receipts.join(recent, list(schemas.RECORD_KEY), "left")
    return applied.unionByName(
        rejected.select("seq", "error"), allowMissingColumns=True
    )
