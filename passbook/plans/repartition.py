"""Repartition a topic, keeping each account's commands in order within a single partition."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from passbook import defaults, schemas
from passbook.operators.groups import OrderedGroups, deduplicate_rows, running_count
from passbook.operators.ledger import LOG_ORDER
from passbook.operators.records import assign_log_partitions, translate_records
from passbook.sources.log import LogSource
from passbook.sources.scratch import materialize
from passbook.sources.store import Store, Table

SET_ASIDE = Table("set_aside", f"{schemas.COMMAND_LOG}, error string")
MOVES = Table(
    "moves",
    "log_partition int, log_offset bigint, new_partition int, new_offset bigint",
)


def run_repartition(
    spark: SparkSession,
    log: str,
    new_log: str,
    out: str,
    partitions: int,
    topic: str = defaults.TOPIC,
) -> Store:
    """Copy a topic to a new log with the given partition count, keyed and partitioned by each payload's account.

    New offsets start at 0 and follow the consumer's processing order, so replaying either log yields the same states.
    ``moves`` maps old partitions and offsets to new ones, and records without a valid command go to ``set_aside``.
    The source log is not modified. Do not produce to either log until the job completes. A rerun resumes an
    interrupted run.
    """
    store = Store(spark, out)
    target = LogSource(new_log, topic)
    if store.has("moved"):
        return store
    written_partitions = [
        partition
        for (partition,) in target.read_if_present(spark)
        .select("log_partition")
        .distinct()
        .collect()
    ]
    if written_partitions and not store.has("mapped"):
        raise FileExistsError(f"{new_log} already holds records of {topic}.")

    records = translate_records(
        deduplicate_rows(LogSource(log, topic).read(spark))
    ).drop("ts", "command", "amount")
    records = assign_log_partitions(
        records.withColumnRenamed("log_partition", "old_partition"), partitions
    ).drop("key_hash")
    records = records.withColumnsRenamed(
        {"log_partition": "new_partition", "old_partition": "log_partition"}
    )
    records = materialize(records, "routed")
    valid_records = records.filter("error IS NULL").drop("record_key", "error")
    partition_groups = OrderedGroups.profile(
        valid_records, ["new_partition"], LOG_ORDER
    )
    remapped = partition_groups.scan(valid_records, turn=running_count()).withColumn(
        "new_offset", col("turn") - 1
    )

    if not store.has("mapped"):
        with store.commit("mapped") as commit:
            commit.write_all(
                {MOVES: remapped, SET_ASIDE: records.filter("error IS NOT NULL")}
            )
    pending_records = remapped.filter(
        ~col("new_partition").isin(written_partitions)
    ).selectExpr(
        "topic",
        "new_partition AS log_partition",
        "new_offset AS log_offset",
        "binary(account_no) AS record_key",
        "record_value",
        "record_ts",
        "0L AS segment",
    )
    with store.commit("moved"):
        target.append(pending_records)
    return store
