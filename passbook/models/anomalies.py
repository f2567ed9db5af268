"""Detect anomalies in daily account activity.

Each active day of an account is summarized by a few metrics and compared with a leave-one-out baseline of the
account's other active days, so an outlier cannot inflate its own baseline. Most accounts have few active days, so
each account's mean and variance are shrunk towards those of the population.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log1p

from passbook import schemas
from passbook.functions import money
from passbook.functions.clock import utc_day
from passbook.functions.events import amount_if, count_events_of_kind
from passbook.operators.groups import deduplicate_rows, number_rows
from passbook.sources.scratch import materialize

MEASURES = ("events", "declines", "money_in", "money_out")

# Weight of the population prior, in days of account history.
_PRIOR_DAYS = 2

# Variance floor on the log scale, so that a tiny change in an otherwise constant metric does not score highly.
_MIN_VARIANCE = 0.05


def aggregate_daily_activity(journal: DataFrame) -> DataFrame:
    """Aggregate activity metrics for each account and UTC day with at least one event."""
    events = deduplicate_rows(
        journal.select(
            *schemas.EVENT_KEY, utc_day("ts").alias("event_day"), "kind", "amount"
        )
    )
    events = events.withColumn("amount", F.abs(money.finite_or_null("amount")))
    return events.groupBy("account_no", "event_day").agg(
        count("*").alias("events"),
        count_events_of_kind("declined").alias("declines"),
        money.total(amount_if("credited")).alias("money_in"),
        money.total(amount_if("debited")).alias("money_out"),
    )


def rank_anomalous_days(journal: DataFrame) -> DataFrame:
    """Rank all account-days for review by descending anomaly score. ``place`` is the 1-based rank.

    ``score`` is the L2 norm of the metrics' positive z-scores, and ``reason`` names the metric with the highest
    z-score, or is null if none is positive. A day whose monetary total overflows a double scores infinity, and that
    metric counts as zero in the other days' baselines.
    """
    daily = materialize(aggregate_daily_activity(journal), "activity")
    log_scaled = daily.withColumns(
        {f"log_{name}": log1p(money.finite_or_zero(name)) for name in MEASURES}
    )
    moments = [
        f"avg(log_{name}) AS mean_{name}, var_pop(log_{name}) AS variance_{name}"
        for name in MEASURES
    ]
    population_stats = log_scaled.selectExpr(f"struct({', '.join(moments)})").scalar()

    # Each account has at most one row per calendar day here, so high-volume accounts do not skew the window.
    account_window = Window.partitionBy("account_no")
    stats = {
        "other_days": count("*").over(account_window) - 1,
        "everyone": population_stats,
    }
    for name in MEASURES:
        value = col(f"log_{name}")
        stats[f"sum_{name}"] = F.sum(value).over(account_window) - value
        stats[f"squares_{name}"] = (
            F.sum(value * value).over(account_window) - value * value
        )
    z_scores = log_scaled.withColumns(stats).selectExpr(
        *daily.columns, *[_excess_z_score_sql(m) for m in MEASURES]
    )

    sum_sq = " + ".join(f"pow(excess_{name}, 2)" for name in MEASURES)
    reasons = ", ".join(
        f"struct(round(excess_{name}, 6) AS excess, '{name}' AS name)"
        for name in MEASURES
    )
    scored = z_scores.selectExpr(
        *daily.columns,
        f"round(sqrt({sum_sq}), 6) AS score",
        f"if(score > 0, greatest({reasons}).name, NULL) AS reason",
    )
    scored = materialize(scored.withColumn("calm", -col("score")), "scored")
    ranked = number_rows(scored, [], ["calm", "account_no", "event_day"], "place")
    return ranked.selectExpr(
        "place + 1 AS place", "account_no", "event_day", "score", "reason", *MEASURES
    )


def _excess_z_score_sql(name: str) -> str:
    weight = f"(other_days + {_PRIOR_DAYS})"
    mean = f"(sum_{name} + {_PRIOR_DAYS} * everyone.mean_{name}) / {weight}"
    mean_sq = f"(squares_{name} + {_PRIOR_DAYS} * (everyone.variance_{name} + pow(everyone.mean_{name}, 2))) / {weight}"
    stddev = f"sqrt(greatest({mean_sq} - pow({mean}, 2), {_MIN_VARIANCE}D))"
    return f"if({name} = double('inf'), {name}, greatest((log_{name} - {mean}) / {stddev}, 0D)) AS excess_{name}"
