"""Deliver each alert to the accounts that are active at the alert's timestamp.

Event times can be days out of order, and one late command can shift all of its account's subsequent windows, so
windows are not finalized by a watermark. Instead, each micro-batch recomputes the affected accounts' windows from
their earliest new command and writes only the windows and matches that changed. Matches are provisional until the
caller closes their period, at which point they are written exactly once as immutable deliveries.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_micros, unix_micros

from passbook import defaults, schemas
from passbook.functions import keys
from passbook.functions.clock import timestamp_literal, add_seconds
from passbook.operators.activity import deliver_alerts, find_windows
from passbook.operators.groups import OrderedGroups
from passbook.operators.joins import prefilter_by_keys
from passbook.operators.records import extract_valid_commands
from passbook.sources.feeds import stream_folder
from passbook.sources.log import LogSource
from passbook.sources.scratch import cached
from passbook.sources.store import Commit, Store, Table
from passbook.streaming.runner import run_stream

ACTIVITY = Table("activity", "account_no string, ts timestamp")
ALERTS = Table("alerts", schemas.ALERTS)

# ``stands`` is false for a window or match that was retracted because of a late command.
WINDOWS = Table(
    "windows",
    "account_no string, window_start timestamp, stands boolean",
    key=("account_no", "window_start"),
)
_DELIVERY_SCHEMA = "alert_id bigint, persistence_id string, alert_ts timestamp, window_start timestamp, msg string"
MATCHES = Table(
    "matches", f"{_DELIVERY_SCHEMA}, stands boolean", key=("alert_id", "persistence_id")
)
DELIVERIES = Table("deliveries", _DELIVERY_SCHEMA)


def run_alert_broadcast(
    spark: SparkSession,
    log: str,
    alerts: str,
    out: str,
    topic: str = defaults.TOPIC,
    active_seconds: float = defaults.ACTIVITY_WINDOW_SECONDS,
    close: bool = False,
    interval: str | None = None,
) -> Store:
    """Maintain one row in ``matches`` per alert and account that is active at the alert's timestamp.

    With ``close``, both streams are treated as complete when the job stops, and all matches are delivered.
    """
    commands_df = extract_valid_commands(LogSource(log, topic).stream(spark)).select(
        *ACTIVITY.columns
    )
    combined_df = commands_df.unionByName(
        stream_folder(spark, alerts, schemas.ALERTS), allowMissingColumns=True
    )
    store = run_stream(
        combined_df,
        Store(spark, out),
        partial(_match_alerts, seconds=active_seconds),
        interval,
    )
    return run_alert_delivery(spark, out) if close else store


def run_alert_delivery(
    spark: SparkSession, out: str, before: datetime | None = None
) -> Store:
    """Close a period by appending matches to ``deliveries``, optionally only for alerts raised ``before`` a cutoff.

    Run this between runs of the broadcast job. It is idempotent: no alert is delivered to an account twice.
    """
    store = Store(spark, out)
    matches_df = get_active_matches(store)
    if before is not None:
        matches_df = matches_df.filter(col("alert_ts") < timestamp_literal(before))
    with store.commit("deliver") as commit:
        commit.write(
            DELIVERIES,
            matches_df.join(store.read(DELIVERIES), list(MATCHES.key), "left_anti"),
        )
    return store


def get_active_matches(store: Store) -> DataFrame:
    """Return the matches that are still valid given all commands and alerts processed so far."""
    return store.read(MATCHES).filter("stands").drop("stands")


def _match_alerts(batch: DataFrame, commit: Commit, seconds: float) -> None:
    store = commit.store
    with cached(batch) as cached_df:
        activity_df, alerts_df = commit.write_all(
            {
                ACTIVITY: cached_df.filter("alert_id IS NULL"),
                ALERTS: cached_df.filter("alert_id IS NOT NULL"),
            }
        )
        min_ts = timestamp_micros(
            lit(cached_df.select(F.min(unix_micros("ts"))).first()[0] or 0)
        )
    # Windows that ended before the batch's earliest timestamp cannot affect it, so skip older row groups.
    windows_df = store.read(WINDOWS).filter(
        col("stands") & (col("window_start") > add_seconds(min_ts, -seconds))
    )
    history_df = prefilter_by_keys(
        store.read(ACTIVITY).filter(col("ts") >= min_ts), activity_df, "account_no"
    )
    changed_df = _write_changed_windows(
        commit, windows_df, history_df, activity_df, seconds
    )
    unchanged_df = windows_df.join(changed_df, list(WINDOWS.key), "left_anti")

    # Match new alerts against all valid windows, and previously stored alerts against changed windows only.
    new_matches_df = deliver_alerts(
        unchanged_df.unionByName(changed_df.filter("stands")), alerts_df, seconds
    )
    corrections = deliver_alerts(changed_df, store.read(ALERTS), seconds).groupBy(
        "alert_id", "account_no"
    )
    corrections = corrections.agg(
        expr("max(struct(stands, window_start, alert_ts, msg)) AS best")
    )
    matches_df = new_matches_df.unionByName(
        corrections.select("alert_id", "account_no", "best.*")
    )
    commit.write(
        MATCHES, matches_df.withColumn("persistence_id", keys.persistence_id())
    )


def _write_changed_windows(
    commit: Commit,
    windows_df: DataFrame,
    history_df: DataFrame,
    activity_df: DataFrame,
    seconds: float,
) -> DataFrame:
    """Recompute each account's windows from its earliest new command and write those added or retracted."""
    first_ts_df = activity_df.groupBy("account_no").agg(F.min("ts").alias("first_ts"))
    with cached(first_ts_df) as first_ts_df, cached(
        windows_df.join(first_ts_df, "account_no")
    ) as existing_df:
        preceding = existing_df.filter("window_start < first_ts").groupBy("account_no")
        resume_df = first_ts_df.join(
            preceding.agg(F.max("window_start").alias("open_since")),
            "account_no",
            "left",
        )

        commands_df = history_df.unionByName(activity_df)
        account_groups = OrderedGroups.profile(commands_df, ["account_no"], ["ts"])
        commands_df = account_groups.lookup(commands_df, resume_df, "inner").filter(
            "ts >= first_ts"
        )
        recomputed_df = find_windows(
            commands_df, seconds, account_groups, col("open_since")
        )

        flags = recomputed_df.selectExpr(
            *WINDOWS.key, "true AS is_found", "false AS is_known"
        ).union(existing_df.selectExpr(*WINDOWS.key, "window_start < first_ts", "true"))
        diff_df = flags.groupBy(*WINDOWS.key).agg(
            expr("any(is_found) AS stands"), expr("any(is_known) AS stood")
        )
        return commit.write(WINDOWS, diff_df.filter("stands != stood"))
