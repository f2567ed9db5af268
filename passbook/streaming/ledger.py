"""Streaming ledger job for commands that are already decoded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first

from passbook import schemas
from passbook.operators import ledger
from passbook.operators.commands import filter_valid_commands
from passbook.operators.groups import OrderedGroups
from passbook.sources.feeds import ParquetSource
from passbook.sources.scratch import cached
from passbook.sources.store import Commit, Store, Table
from passbook.sources.tables import read_parquet
from passbook.streaming.ordered import Pace, run_in_order

EVENTS = Table("events", schemas.EVENTS)
STALE = Table("stale", f"{schemas.COMMANDS}, copies bigint")
STATES = Table("states", f"{schemas.STATES}, last_seq bigint", key=("account_no",))


def run_ledger_stream(
    spark: SparkSession,
    commands: str,
    out: str,
    states: str | None = None,
    pace: Pace = Pace(),
    interval: str | None = None,
) -> Store:
    """Append one row to ``events`` per command that arrives in a directory. Rows in ``states`` never expire.

    A new output directory is initialized from the table at ``states``, if provided. A command at or below its
    account's last applied ``seq`` is a duplicate or a late arrival: it is never applied, and ``stale`` records how
    many ``copies`` of it each batch skipped.
    """
    store = Store(spark, out)
    if not store.has("start"):
        with store.commit("start") as commit:
            if states:
                commit.write(STATES, read_parquet(spark, states, STATES.schema))
    return run_in_order(
        ParquetSource(commands, schemas.COMMANDS),
        "seq",
        store,
        _process_commands,
        pace,
        interval,
    )


def _process_commands(batch: DataFrame, commit: Commit) -> None:
    deduplicated = (
        filter_valid_commands(batch)
        .groupBy("seq", "account_no", "ts", "command")
        .agg(first("amount").alias("amount"), count("*").alias("copies"))
    )
    with cached(deduplicated) as commands:
        accounts = ledger.group_commands_by_account(commands)
        states = commit.store.read_for(STATES, commands, "account_no")
        events, _ = commit.write_all(
            {
                EVENTS: ledger.apply_new_commands(commands, states, accounts),
                STALE: _find_stale_commands(accounts, commands, states),
            }
        )
    commit.write(
        STATES, ledger.get_closing_states(events, F.max("seq").alias("last_seq"))
    )


def _find_stale_commands(
    accounts: OrderedGroups, commands: DataFrame, states: DataFrame
) -> DataFrame:
    # A row with no duplicates above every account's last ``seq`` cannot be stale, so nearly all rows skip the join.
    candidates = commands.filter(
        (col("copies") > 1) | (col("seq") <= states.agg(F.max("last_seq")).scalar())
    )
    applied_count = (~ledger.is_stale()).cast("int")
    skipped = ledger.with_opening_state(accounts, candidates, states).withColumn(
        "copies", col("copies") - applied_count
    )
    return skipped.filter("copies > 0")
