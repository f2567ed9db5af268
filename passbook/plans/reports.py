"""Report tables that are refreshed in place."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count

from passbook import schemas
from passbook.operators import offsets, sketches, statements
from passbook.operators.commands import filter_valid_commands
from passbook.sources.log import LogSource
from passbook.sources.store import Store, Table
from passbook.sources.tables import local_table, read_parquet

STATEMENT_DAYS = Table(
    "statement_days", "booking_day date, accounts bigint", key=("booking_day",)
)
STATEMENTS = Table(
    "statements",
    "account_no string, booking_day date, opening double, closing double, credited_total double, "
    "debited_total double, declines bigint, command_count bigint",
    index=STATEMENT_DAYS,
    partition_by=("booking_day",),
)
PROGRESS = Table(
    "progress",
    "topic string, log_partition int, record_count bigint, published bigint, next_offset bigint, "
    "first_unpublished bigint, skipped bigint",
    key=schemas.PARTITION_KEY,
)
DAY_SUMMARIES = Table(
    "day_summaries",
    "active_day date, command_count bigint, sketch binary",
    key=("active_day",),
)


def run_statements(
    spark: SparkSession, commands: str, out: str, days: Sequence[date] | None = None
) -> Store:
    """Write daily ``statements``, optionally limited to ``days``, overwriting only the affected day partitions."""
    booked = statements.book_commands(
        filter_valid_commands(read_parquet(spark, commands, schemas.COMMANDS))
    )
    if days is not None:
        booked = booked.filter(col("booking_day").isin(list(days)))
    store = Store(spark, out)
    with store.commit("statements") as commit:
        written = commit.write(
            STATEMENTS,
            statements.build_daily_statements(booked).hint("rebalance", "booking_day"),
        )
        # Overwrite every requested day, even if it no longer has any statements.
        requested_days = local_table(
            spark,
            "booking_day date, account_no string",
            [(day, None) for day in days or ()],
        )
        grouped_by_day = (
            written.select(*requested_days.columns)
            .union(requested_days)
            .groupBy("booking_day")
        )
        commit.write(
            STATEMENT_DAYS, grouped_by_day.agg(count("account_no").alias("accounts"))
        )
    return store


def run_progress(spark: SparkSession, log: str, acks: str, out: str) -> Store:
    """Upsert each log partition's publishing ``progress``."""
    store = Store(spark, out)
    acks_df = read_parquet(spark, acks, schemas.PUBLISH_ACKS)
    with store.commit("progress") as commit:
        commit.write(
            PROGRESS,
            offsets.compute_publish_progress(
                LogSource(log, topic=None).read(spark), acks_df
            ),
        )
    return store


def run_day_summaries(spark: SparkSession, commands: str, out: str) -> Store:
    """Upsert a mergeable sketch of active accounts for each day. ``commands`` must contain complete days."""
    store = Store(spark, out)
    valid_commands = filter_valid_commands(
        read_parquet(spark, commands, schemas.COMMANDS)
    )
    with store.commit("summaries") as commit:
        commit.write(DAY_SUMMARIES, sketches.build_daily_summaries(valid_commands))
    return store
