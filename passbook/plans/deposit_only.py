"""Batch job for the deposit-only ledger, which recovers account state from its journal alone."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from passbook import schemas
from passbook.defaults import DEPOSIT_ONLY_PREFIX
from passbook.functions import keys
from passbook.operators.deposit_only import (
    is_supported,
    replay_credits,
    apply_supported_commands,
)
from passbook.operators.groups import deduplicate_rows
from passbook.sources.store import Store, Table
from passbook.sources.tables import read_parquet

JOURNAL = Table(
    "journal", "persistence_id string, journal_seq bigint, ts timestamp, amount double"
)
REPLIES = Table(
    "replies",
    "seq bigint, persistence_id string, ts timestamp, kind string, amount double, balance double, journal_seq bigint",
)
UNSUPPORTED = Table("unsupported", schemas.COMMANDS)


def run_deposit_only(
    spark: SparkSession, commands: str, out: str, stop_after: int | None = None
) -> Store:
    """Process the commands after the last processed ``seq``, up to and including ``stop_after`` if given.

    Balances are recovered by replaying the ``journal``, which holds only credits. Every deposit and inquiry gets a
    row in ``replies``; withdrawals and invalid rows are written to ``unsupported``.
    """
    store = Store(spark, out)
    pending = read_parquet(spark, commands, schemas.COMMANDS)
    if stop_after is not None:
        pending = pending.filter(col("seq") <= stop_after)
    states = None
    last_seq = (
        store.read(REPLIES)
        .select("seq")
        .union(store.read(UNSUPPORTED).select("seq"))
        .agg(F.max("seq"))
        .first()[0]
    )
    if last_seq is not None:
        pending = pending.filter(col("seq") > last_seq)
        account_no = keys.parse_account_no(DEPOSIT_ONLY_PREFIX)
        states = replay_credits(
            store.read(JOURNAL).withColumn("account_no", account_no)
        )

    replies = apply_supported_commands(pending, states).withColumn(
        "persistence_id", keys.persistence_id(DEPOSIT_ONLY_PREFIX)
    )
    with store.commit("commands") as commit:
        replies, _ = commit.write_all(
            {
                REPLIES: replies,
                UNSUPPORTED: deduplicate_rows(pending.filter(~is_supported())),
            }
        )
        commit.write(JOURNAL, replies.filter("kind = 'credited'"))
    return store
