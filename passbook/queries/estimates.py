"""Queries for sketch-based approximate aggregates and machine learning models."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from passbook.functions.clock import utc_day
from passbook.functions.events import is_transaction
from passbook.functions.money import is_finite
from passbook.models import anomalies, decline_risk, forecast, segments
from passbook.operators import sketches
from passbook.operators.groups import deduplicate_rows
from passbook.operators.offsets import get_first_ack_times
from passbook.plans import reports
from passbook.queries import inputs
from passbook.schemas import EVENT_KEY, PARTITION_KEY
from passbook.sources.scratch import scratch_folder
from passbook.sources.tables import read_table, table_path

RISK_CUTOFF = datetime(2025, 2, 22, tzinfo=timezone.utc)
FORECAST_CUTOFF = datetime(2025, 3, 22, tzinfo=timezone.utc)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active account counts from stored daily summaries."""
    store = reports.run_day_summaries(
        spark, table_path(data_dir, "commands"), scratch_folder(spark, "summaries")
    )
    return sketches.estimate_active_accounts(store.read(reports.DAY_SUMMARIES))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles for credits, debits and declined withdrawals."""
    amounts = read_table(spark, data_dir, "journal").filter(
        is_transaction() & is_finite("amount")
    )
    amounts = deduplicate_rows(amounts.select(*EVENT_KEY, "kind", "amount"))
    return sketches.estimate_quantiles(
        amounts,
        ["kind"],
        "amount",
        (1, 25, 50, 75, 90, 99),
        0.0005,
        count_as="event_count",
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot record keys in each log partition."""
    return sketches.find_hot_keys(read_table(spark, data_dir, "command_log"))


def approx_publish_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency from sending a command to publishing its event, per partition and day."""
    ack_times = get_first_ack_times(
        *inputs.read_tables(spark, data_dir, "command_log", "publish_acks")
    )
    latencies = ack_times.filter("first_acked_at IS NOT NULL").select(
        *PARTITION_KEY,
        utc_day("record_ts").alias("record_day"),
        expr("unix_millis(first_acked_at) - unix_millis(record_ts) AS latency_ms"),
    )
    group_cols = [*PARTITION_KEY, "record_day"]
    return sketches.estimate_quantiles(
        latencies,
        group_cols,
        "latency_ms",
        (50, 95, 99),
        0.001,
        count_as="record_count",
    )


def decline_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = RISK_CUTOFF
) -> DataFrame:
    """Return each account's predicted decline risk and actual outcome for the week after the cutoff."""
    return decline_risk.run_decline_risk(
        spark, table_path(data_dir, "journal"), scratch_folder(spark, "risk"), cutoff
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four segments."""
    return segments.run_segmentation(
        spark, table_path(data_dir, "journal"), scratch_folder(spark, "segments")
    )


def command_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Return forecast and actual record counts per partition and hour for the week after the cutoff."""
    return forecast.run_forecast(
        spark,
        table_path(data_dir, "command_log"),
        scratch_folder(spark, "forecast"),
        cutoff,
    )


def unusual_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all account-days by their deviation from the account's baseline activity."""
    return anomalies.rank_anomalous_days(read_table(spark, data_dir, "journal"))
