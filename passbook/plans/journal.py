"""Journal maintenance jobs: append, compaction and bucketing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from passbook import defaults, schemas
from passbook.functions import keys
from passbook.operators.commands import filter_valid_commands
from passbook.operators.groups import deduplicate_rows
from passbook.operators.ledger import apply_new_commands, get_closing_states
from passbook.operators.replay import recover_states, get_events_after_snapshots
from passbook.sources.store import Store, Table, read_input
from passbook.sources.tables import read_parquet, write_new_table

# Imported events have no ``seq``, ``seq_no`` or ``balance``.
JOURNAL = Table(
    "journal",
    f"persistence_id string, {schemas.JOURNAL}, seq bigint, seq_no bigint, balance double",
)
STATES = Table("states", f"{schemas.STATES}, last_seq bigint", key=("account_no",))


def run_journal_append(
    spark: SparkSession, commands: str, journal: str, snapshots: str, out: str
) -> Store:
    """Apply commands to the recovered states and append the resulting events to each account's journal.

    The first run imports ``journal`` into the output directory and recovers ``states``. Each append then updates
    ``states`` incrementally, so stored events are never reread or rewritten. Commands at or below their account's
    last journaled ``seq`` are skipped, which makes appends idempotent.
    """
    store = Store(spark, out)
    if not store.has("import"):
        journal_df = read_input(spark, journal, schemas.JOURNAL)
        imported = deduplicate_rows(journal_df).withColumn(
            "persistence_id", keys.persistence_id()
        )
        imported = imported.selectExpr(
            "*",
            "bigint(NULL) AS seq",
            "bigint(NULL) AS seq_no",
            "double(NULL) AS balance",
        )
        states = recover_states(
            journal_df, read_input(spark, snapshots, schemas.SNAPSHOTS)
        )
        with store.commit("import") as commit:
            commit.write_all(
                {
                    JOURNAL: imported,
                    STATES: states.selectExpr("*", "bigint(NULL) AS last_seq"),
                }
            )

    valid_commands = filter_valid_commands(
        read_parquet(spark, commands, schemas.COMMANDS)
    )
    events = with_stated_balance(
        apply_new_commands(
            valid_commands, store.read_for(STATES, valid_commands, "account_no")
        )
    )
    with store.commit("append") as commit:
        events = commit.write(
            JOURNAL, events.withColumn("persistence_id", keys.persistence_id())
        )
        commit.write(STATES, get_closing_states(events, F.max("seq").alias("last_seq")))
    return store


def with_stated_balance(events: DataFrame) -> DataFrame:
    """Add the ``stated_balance`` column, which the journal records for credits and inquiries."""
    return events.withColumn(
        "stated_balance", expr("if(kind IN ('credited', 'balance'), balance, NULL)")
    )


def run_compaction(
    spark: SparkSession, journal: str, snapshots: str, out: str
) -> DataFrame:
    """Write events not covered by a snapshot to a new location. The inputs are not modified."""
    snapshots_df = read_input(spark, snapshots, schemas.SNAPSHOTS)
    return write_new_table(
        get_events_after_snapshots(
            read_input(spark, journal, schemas.JOURNAL), snapshots_df
        ),
        out,
    )


def run_bucketing(
    spark: SparkSession, journal: str, out: str, buckets: int = defaults.ACCOUNT_BUCKETS
) -> DataFrame:
    """Write the journal to a new location, partitioned by account bucket and sorted by account within each file."""
    events = deduplicate_rows(read_input(spark, journal, schemas.JOURNAL))
    bucketed = events.withColumn(
        "bucket", keys.account_bucket(keys.key_hash("account_no"), buckets)
    )
    # Rebalance to split skewed buckets across write tasks and coalesce small ones.
    sorted_events = bucketed.hint("rebalance", "bucket").sortWithinPartitions(
        "bucket", *schemas.EVENT_KEY
    )
    return write_new_table(sorted_events, out, partition_by=["bucket"])


def read_account_events(
    spark: SparkSession,
    path: str,
    account_no: str,
    buckets: int = defaults.ACCOUNT_BUCKETS,
) -> DataFrame:
    """Read one account's events from a bucketed journal. Partition pruning limits the scan to its bucket."""
    bucket = (
        spark.range(1)
        .select(keys.account_bucket(keys.key_hash(lit(account_no)), buckets))
        .first()[0]
    )
    events = read_parquet(spark, path, f"{schemas.JOURNAL}, bucket int")
    return events.filter((col("bucket") == bucket) & (col("account_no") == account_no))
