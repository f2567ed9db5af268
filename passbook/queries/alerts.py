"""Queries for account activity windows and alert delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passbook.operators import activity
from passbook.queries import inputs
from passbook.queries.shared_sql import VALID_COMMANDS_CTE
from passbook.sources.scratch import scratch_folder
from passbook.sources.tables import read_table
from passbook.streaming import alerts

_WINDOWS_CTE = f"""{VALID_COMMANDS_CTE},
successors AS MATERIALIZED (
    SELECT DISTINCT a.account_no, a.ts, b.ts AS next_start
    FROM usable a ASOF JOIN usable b ON a.account_no = b.account_no AND a.ts + INTERVAL 60 SECONDS <= b.ts),
openings AS (
    SELECT account_no, min(ts) AS ts FROM usable GROUP BY account_no
    UNION ALL SELECT account_no, next_start FROM openings JOIN successors USING (account_no, ts)),
windows AS MATERIALIZED (
    SELECT account_no, ts AS window_start, ts + INTERVAL 60 SECONDS AS window_end FROM openings)"""


def activation_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixed 60-second windows during which each account is active."""
    return activity.find_windows(inputs.commands(spark, data_dir))


ACTIVATION_WINDOWS_SQL = f"""
WITH RECURSIVE {_WINDOWS_CTE}
SELECT w.*, count(*) AS command_count, max(ts) AS last_ts
FROM usable c ASOF JOIN windows w ON c.account_no = w.account_no AND ts >= window_start GROUP BY ALL"""


def alert_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one delivery row per alert and account active at the alert's timestamp."""
    deliveries = activity.deliver_alerts(
        activation_windows(spark, data_dir), read_table(spark, data_dir, "alerts")
    )
    return deliveries.select(
        "alert_id", "account_no", "alert_ts", "window_start", "msg"
    )


ALERT_FANOUT_SQL = f"""
WITH RECURSIVE {_WINDOWS_CTE}
SELECT alert_id, account_no, ts AS alert_ts, window_start, msg
FROM alerts JOIN windows ON ts >= window_start AND ts < window_end"""


def alert_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many existing accounts received each alert and how many missed it."""
    return activity.count_alert_reach(
        inputs.commands(spark, data_dir), read_table(spark, data_dir, "alerts")
    )


ALERT_REACH_SQL = f"""
WITH RECURSIVE {_WINDOWS_CTE}, births AS (SELECT min(ts) AS born_at FROM usable GROUP BY account_no),
counted AS (
    SELECT alert_id, ts AS alert_ts, (SELECT count(*) FROM births WHERE born_at <= ts) AS known,
           (SELECT count(*) FROM windows WHERE ts >= window_start AND ts < window_end) AS reached
    FROM alerts)
SELECT *, known - reached AS missed FROM counted"""


def peak_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrently active accounts per hour."""
    return activity.hourly_peak_concurrency(activation_windows(spark, data_dir))


PEAK_ACTIVE_ACCOUNTS_SQL = f"""
WITH RECURSIVE {_WINDOWS_CTE},
moments AS (
    SELECT window_start AS moment FROM windows UNION SELECT time_bucket(INTERVAL 1 HOUR, window_end) FROM windows),
counted AS (
    SELECT moment, count(*) AS active, count(*) FILTER (window_start = moment) AS opened
    FROM moments JOIN windows ON moment >= window_start AND moment < window_end GROUP BY moment)
SELECT time_bucket(INTERVAL 1 HOUR, moment) AS hour_start, sum(opened)::BIGINT AS opened, max(active) AS peak,
       first(moment ORDER BY active DESC, moment) AS peak_at
FROM counted GROUP BY 1"""


def alert_broadcast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming alert job to the end of both the command and alert streams, and return its deliveries."""
    input_paths = inputs.table_paths(data_dir, "command_log", "alerts")
    store = alerts.run_alert_broadcast(
        spark, *input_paths, scratch_folder(spark, "alerts"), close=True
    )
    return store.read(alerts.DELIVERIES)
