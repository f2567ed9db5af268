"""Forecast next week's hourly record counts per log partition.

A forecast is the partition's mean load times day-of-week and hour-of-day seasonal factors. Accounts are
hash-partitioned, so all partitions share the same seasonality, and the factors are estimated across all of them.

All hours before the cutoff are used, weighted by the recency and completeness of their day. A day with only an
isolated record is unrepresentative and gets little weight, and days before the topic existed get none.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    sequence,
)

from passbook import defaults
from passbook.functions import clock
from passbook.sources.log import LogSource
from passbook.sources.scratch import materialize
from passbook.sources.tables import write_new_table

_HOURS_PER_WEEK = 168
_HALF_LIFE_DAYS = 28.0

# Weight of the uniform prior that smooths the seasonal factors, as a fraction of the observed records.
_PRIOR = 0.01

# The evaluation baseline is the mean over this many hours before the cutoff.
_BASELINE_HOURS = 3 * _HOURS_PER_WEEK


def hourly_counts(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Count one topic's distinct ``records`` per partition and ``hour`` relative to the cutoff (negative before it)."""
    cutoff_hour, remainder = divmod(clock.to_micros(cutoff), clock.HOUR)
    if remainder:
        raise ValueError("The cutoff must be the start of an hour.")
    hour = (clock.period_index("record_ts", clock.HOUR) - cutoff_hour).alias("hour")
    deduplicated = records.select("log_partition", "log_offset", hour).distinct()
    return deduplicated.groupBy("log_partition", "hour").agg(
        count("*").alias("records")
    )


def forecast_week(counts: DataFrame, memory_days: float = _HALF_LIFE_DAYS) -> DataFrame:
    """Compute the ``forecast`` for hours 0 to 167 of every partition with records before the cutoff.

    A day ``memory_days`` before the latest one gets half its weight. Each seasonal factor is the ratio of the actual
    records in its bin to those expected at mean load over the bin's observed hours, shrunk slightly towards 1.
    """
    history = counts.filter("hour < 0").selectExpr(
        "*", "(hour - 23) div 24 AS day", "pmod(hour, 24) AS hour_of_day"
    )
    days = history.groupBy("day").agg(count_distinct("hour").alias("busy_hours"))
    days = days.selectExpr(
        "day", f"pow(busy_hours / 24, 3) / (1 - (day + 1) / {memory_days}D) AS weight"
    )
    history = history.join(days, "day").selectExpr(
        "*", "records * weight AS seen", "pmod(day, 7) AS day_of_week"
    )
    history = materialize(history, "weighted")
    days = days.withColumn("day_of_week", expr("pmod(day, 7)"))
    total_load = history.agg(F.sum("seen")).scalar()
    total_weight = days.agg(F.sum("weight")).scalar()

    partition_loads = history.groupBy("log_partition").agg(F.sum("seen").alias("load"))
    weekday_loads = history.groupBy("day_of_week").agg(F.sum("seen").alias("on_day"))
    weekday_loads = weekday_loads.join(
        days.groupBy("day_of_week").agg(F.sum("weight").alias("days")), "day_of_week"
    )
    hourly_loads = history.groupBy("hour_of_day").agg(F.sum("seen").alias("at_hour"))
    hours = partition_loads.withColumn(
        "hour", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1)))
    )
    hours = hours.selectExpr(
        "*", "hour div 24 AS day_of_week", "hour % 24 AS hour_of_day"
    )
    hours = (
        hours.join(weekday_loads, "day_of_week", "left")
        .join(hourly_loads, "hour_of_day", "left")
        .fillna(0.0)
    )
    weekday_factor = (col("on_day") / total_load + _PRIOR / 7) / (
        col("days") / total_weight + _PRIOR / 7
    )
    hour_factor = (col("at_hour") / total_load * 24 + _PRIOR) / (1 + _PRIOR)
    forecast = col("load") / total_weight / 24 * weekday_factor * hour_factor
    return hours.select("log_partition", "hour", F.round(forecast, 9).alias("forecast"))


def run_forecast(
    spark: SparkSession,
    log: str,
    out: str,
    cutoff: datetime,
    topic: str = defaults.TOPIC,
    memory_days: float = _HALF_LIFE_DAYS,
) -> DataFrame:
    """Write the ``forecast`` and actual counts for the week starting at ``cutoff`` to a new directory.

    The ``quality`` table compares the forecast's absolute error with that of a per-partition three-week mean baseline.
    """
    counts = materialize(
        hourly_counts(LogSource(log, topic).read(spark), cutoff), "hourly"
    )
    recent = counts.filter(col("hour").between(-_BASELINE_HOURS, -1)).groupBy(
        "log_partition"
    )
    baseline = recent.agg((F.sum("records") / _BASELINE_HOURS).alias("level"))
    comparison = forecast_week(counts, memory_days).join(
        counts, ["log_partition", "hour"], "left"
    )
    comparison = comparison.join(baseline, "log_partition", "left")
    comparison = comparison.selectExpr(
        "log_partition",
        f"timestamp_micros({clock.to_micros(cutoff)}L + hour * {clock.HOUR}L) AS hour_start",
        "coalesce(records, 0) AS actual",
        "forecast",
        "coalesce(level, 0) AS level",
    )
    forecasts = write_new_table(comparison, f"{out}/forecast")
    errors = forecasts.selectExpr(
        "sum(abs(actual - forecast)) AS error",
        "sum(abs(actual - level)) AS error_of_mean",
    )
    write_new_table(
        errors.selectExpr("*", "try_divide(error, error_of_mean) AS error_ratio"),
        f"{out}/quality",
    )
    return forecasts.drop("level")
