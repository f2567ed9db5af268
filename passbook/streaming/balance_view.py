"""A materialized view of account balances, built from events that may be duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from passbook import schemas
from passbook.operators import replay
from passbook.sources.feeds import stream_folder
from passbook.sources.scratch import cached
from passbook.sources.store import Commit, Store, Table
from passbook.sources.tables import read_parquet
from passbook.streaming.runner import run_stream

BALANCES = Table(
    "balances", f"{schemas.STATES}, applied bigint, waiting bigint", key=("account_no",)
)

# The backlog behind a sequence gap is unbounded, so events are buffered in a table rather than in keyed state.
WAITING = Table(
    "waiting",
    "account_no string, journal_seq bigint, kind string, amount double",
    index=BALANCES,
)


def run_balance_view(
    spark: SparkSession,
    journal: str,
    snapshots: str,
    out: str,
    interval: str | None = None,
) -> Store:
    """Incrementally update ``balances`` from a journal directory, starting each account from its latest snapshot.

    Events are applied in sequence order per account. Events after a gap are buffered in ``waiting`` with no timeout.
    """
    store = Store(spark, out)
    if not store.has("start"):
        states_df = replay.get_snapshot_states(
            read_parquet(spark, snapshots, schemas.SNAPSHOTS)
        )
        with store.commit("start") as commit:
            commit.write(
                BALANCES, states_df.selectExpr("*", "0L AS applied", "0L AS waiting")
            )
    events_df = stream_folder(spark, journal, schemas.JOURNAL).select(*WAITING.columns)
    return run_stream(events_df, store, _update_balances, interval)


def _update_balances(batch: DataFrame, commit: Commit) -> None:
    balances_df, buffered_df = (
        commit.store.read_for(table, batch, "account_no")
        for table in (BALANCES, WAITING)
    )
    events_df = batch.unionByName(buffered_df)
    groups = replay.group_journal_by_account(events_df)
    affected_accounts_df = (
        batch.select("account_no")
        .distinct()
        .join(balances_df, "account_no", "left")
        .fillna(0)
    )
    with cached(affected_accounts_df) as states_df:
        replayed_df = replay.replay(
            groups, groups.lookup(events_df, states_df, "left_semi"), states_df
        ).selectExpr(
            *WAITING.columns,
            "balance",
            "seq_no",
            "journal_seq = opening.journal_seq + event_no AS is_next",
        )
        with cached(replayed_df) as df:
            commit.write_all(
                {
                    BALANCES: _advance_states(states_df, df),
                    WAITING: df.filter("NOT is_next"),
                }
            )


def _advance_states(states_df: DataFrame, replayed_df: DataFrame) -> DataFrame:
    progress_df = replayed_df.groupBy("account_no").agg(
        expr(
            "max(struct(journal_seq, balance, seq_no)) FILTER (WHERE is_next) AS reached"
        ),
        expr("count_if(is_next) AS newly_applied"),
        expr("count_if(NOT is_next) AS held_back"),
    )
    return states_df.join(progress_df, "account_no", "left").selectExpr(
        "account_no",
        *[
            f"coalesce(reached.{name}, {name}) AS {name}"
            for name in ("balance", "seq_no", "journal_seq")
        ],
        "applied + coalesce(newly_applied, 0) AS applied",
        "coalesce(held_back, 0) AS waiting",
    )
