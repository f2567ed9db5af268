"""Approximate aggregations using Spark's mergeable sketches, whose size is bounded regardless of row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from passbook.functions.clock import utc_day
from passbook.schemas import PARTITION_KEY

# 2^14 registers give a standard error of about 0.8% and use at most 16 KB.
_REGISTER_BITS = 14


def build_daily_summaries(commands: DataFrame) -> DataFrame:
    """Compute the exact ``command_count`` and a HyperLogLog ``sketch`` of the accounts for each ``active_day``."""
    # Hash account numbers first because the sketch ignores empty strings.
    activity = commands.select(
        "seq",
        utc_day("ts").alias("active_day"),
        xxhash64("account_no").alias("account"),
    )
    by_day = activity.distinct().groupBy("active_day")
    return by_day.agg(
        count("*").alias("command_count"),
        hll_sketch_agg("account", _REGISTER_BITS).alias("sketch"),
    )


def estimate_active_accounts(summaries: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day active accounts using only the daily summaries."""
    exploded = summaries.selectExpr("*", "explode(sequence(0, 6)) AS age")
    estimates = exploded.groupBy(date_add("active_day", "age").alias("active_day")).agg(
        expr("max(command_count) FILTER (WHERE age = 0) AS command_count"),
        expr("max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS day_accounts"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS week_accounts"),
    )
    return estimates.filter("command_count IS NOT NULL")


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float,
    count_as: str,
) -> DataFrame:
    """Return one row per group and ``pct``, with the exact row count and a percentile accurate to ``rank_error``."""
    estimates = percentile_approx(
        value_col, [pct / 100 for pct in percentiles], round(1 / rank_error)
    )
    group_stats = df.groupBy(*keys).agg(
        count("*").alias(count_as), estimates.alias(value_col)
    )
    group_stats = group_stats.withColumn("pct", lit(list(percentiles)))
    exploded = group_stats.select(*keys, count_as, inline(arrays_zip("pct", value_col)))
    return exploded.select(*keys, "pct", count_as, value_col)


def find_hot_keys(records: DataFrame, share: float = 0.02) -> DataFrame:
    """Find keys with at least ``share`` of a log partition's keyed rows. False positives have at least half of that."""
    # With m counters, the sketch's error is at most 3.5 / m of the row count, which is under a tenth of ``share`` here.
    top_k = round(2 / share)
    num_counters = round(40 / share)
    partitions = records.filter("record_key IS NOT NULL").groupBy(*PARTITION_KEY)
    partitions = partitions.agg(
        count("*").alias("partition_rows"),
        expr(f"approx_top_k(hex(record_key), {top_k}, {num_counters}) AS frequent"),
    )
    hot_keys = partitions.select("*", inline("frequent")).filter(
        f"count >= {0.75 * share}D * partition_rows"
    )
    return hot_keys.selectExpr(
        *PARTITION_KEY, "lower(item) AS key_hex", "partition_rows", "count AS key_rows"
    )
