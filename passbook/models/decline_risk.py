"""Predict the probability that an account has a withdrawal declined in the coming week.

The model is trained on features and labels as of one week earlier, so no data from after the cutoff leaks into it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log1p,
    max_by,
    when,
)

from passbook import schemas
from passbook.functions import clock
from passbook.functions.money import finite_or_null
from passbook.operators.groups import deduplicate_rows
from passbook.sources.scratch import materialize
from passbook.sources.tables import read_parquet, write_new_table

HORIZON = timedelta(days=7)

# Exponential decay keeps training and scoring features comparable, although less history precedes the training week.
_HALF_LIFE_DAYS = 7
_EVENT_KINDS = ("credited", "debited", "declined", "balance")


def build_account_features(journal: DataFrame, cutoffs: list[datetime]) -> DataFrame:
    """Build point-in-time features for each cutoff (``as_of``, in microseconds) and account with an earlier event.

    ``features`` and ``past_events`` use events before the cutoff; the ``declined_next_week`` label uses the week after.
    """
    events = deduplicate_rows(journal).selectExpr("*", "unix_micros(ts) AS at")
    events = events.withColumn(
        "as_of", explode(lit([clock.to_micros(cutoff) for cutoff in cutoffs]))
    )
    is_past = col("at") < col("as_of")
    weight = when(
        is_past, expr(f"pow(0.5, (as_of - at) / {_HALF_LIFE_DAYS * clock.DAY})")
    )
    decayed_counts = {
        kind: _or_zero(F.sum(when(col("kind") == kind, weight)))
        for kind in _EVENT_KINDS
    }
    balance = when(is_past, finite_or_null("stated_balance"))
    log_amount = when(
        is_past & col("kind").isin("debited", "declined"),
        log1p(F.abs(finite_or_null("amount"))),
    )
    features = [
        *[log1p(count) for count in decayed_counts.values()],
        (decayed_counts["declined"] + 0.5)
        / (decayed_counts["declined"] + decayed_counts["debited"] + 1),
        F.max(weight),
        log1p(
            greatest(
                max_by(balance, when(balance.isNotNull(), col("journal_seq"))), lit(0.0)
            )
        ),
        _or_zero(avg(log_amount)),
    ]
    in_horizon = f"at - as_of BETWEEN 0 AND {HORIZON // timedelta(microseconds=1) - 1}"
    dataset = events.groupBy("as_of", "account_no").agg(
        count_if(is_past).alias("past_events"),
        expr(f"any(kind = 'declined' AND {in_horizon}) AS declined_next_week"),
        # Floating-point sums depend on shuffle order, so round them to keep the model's input deterministic.
        array(*[F.round(feature, 6) for feature in features]).alias("features"),
    )
    return dataset.filter("past_events > 0")


def score(dataset: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Predict each account's decline probability as ``risk``."""
    scored = model.transform(
        dataset.withColumn("features", array_to_vector("features"))
    )
    risk = F.round(vector_to_array("probability")[1], 6).alias("risk")
    return scored.select("account_no", "past_events", "declined_next_week", risk)


def run_decline_risk(
    spark: SparkSession, journal: str, out: str, cutoff: datetime
) -> DataFrame:
    """Train, save and reload the ``model``, then write the account ``risks`` as of ``cutoff`` to a new directory.

    The ``quality`` table holds evaluation metrics for the week after the cutoff.
    """
    events = read_parquet(spark, journal, schemas.JOURNAL).filter(
        col("ts") < clock.timestamp_literal(cutoff + HORIZON)
    )
    dataset = materialize(
        build_account_features(events, [cutoff - HORIZON, cutoff]), "observed"
    )
    is_current = col("as_of") == clock.to_micros(cutoff)
    _train(dataset.filter(~is_current)).save(f"{out}/model")
    risks = write_new_table(
        score(dataset.filter(is_current), LogisticRegressionModel.load(f"{out}/model")),
        f"{out}/risks",
    )
    write_new_table(_evaluate_predictions(risks), f"{out}/quality")
    return risks


def _train(dataset: DataFrame) -> LogisticRegressionModel:
    # One all-zero example per class acts as a weak prior, keeping the fit defined when the data lacks a class.
    prior = dataset.sparkSession.range(0, 2, 1, 1).selectExpr(
        f"array_repeat(0D, {len(_EVENT_KINDS) + 4})", "double(id)"
    )
    examples = dataset.selectExpr(
        "features", "double(declined_next_week) AS label"
    ).union(prior)
    examples = examples.withColumn("features", array_to_vector("features"))
    return LogisticRegression(regParam=0.01, maxIter=15).fit(examples)


def _evaluate_predictions(risks: DataFrame) -> DataFrame:
    predictions = risks.selectExpr("risk", "double(declined_next_week) AS label")
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(predictions)
    return predictions.agg(
        F.count("*").alias("accounts"),
        avg("label").alias("declined_share"),
        avg("risk").alias("mean_risk"),
        expr("avg(pow(risk - label, 2)) AS brier_score"),
        lit(auc).alias("area_under_roc"),
    )


def _or_zero(value: Column) -> Column:
    return coalesce(value, lit(0.0))
