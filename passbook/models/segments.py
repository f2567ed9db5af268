"""Segment accounts by their deposit, withdrawal and balance inquiry behaviour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    expr,
    lit,
    log1p,
    struct,
)

from passbook import defaults, schemas
from passbook.functions.events import count_events_of_kind
from passbook.functions.money import finite_or_null
from passbook.operators.groups import deduplicate_rows
from passbook.sources.scratch import materialize
from passbook.sources.tables import local_table, read_parquet, write_new_table

FEATURES = ["credit_share", "decline_share", "inquiry_share", "log_amount"]

# One row: each feature's mean and standard deviation, and each segment's centroid in the scaled feature space.
MODEL_SCHEMA = (
    "means array<double>, deviations array<double>, centres array<array<double>>"
)

# Accounts with fewer events have too little history for reliable features.
MIN_EVENTS = 5


def build_segment_features(journal: DataFrame) -> DataFrame:
    """Compute each account's shares of credits, declines and inquiries, and the log of its mean amount."""
    events = deduplicate_rows(journal.select(*schemas.EVENT_KEY, "kind", "amount"))
    count = F.count("*")
    # Scaling by a power of two is exact, and prevents overflow when summing very large doubles.
    mean_amount = avg(F.abs(finite_or_null("amount")) / 2.0**64) * 2.0**64
    features = events.groupBy("account_no").agg(
        count.alias("events"),
        (count_events_of_kind("credited") / count).alias("credit_share"),
        (count_events_of_kind("declined") / count).alias("decline_share"),
        (count_events_of_kind("balance") / count).alias("inquiry_share"),
        log1p(coalesce(mean_amount, lit(0.0))).alias("log_amount"),
    )
    return features.filter(col("events") >= MIN_EVENTS).drop("events")


def run_segmentation(
    spark: SparkSession,
    journal: str,
    out: str,
    segments: int = 4,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Cluster accounts with k-means on features scaled to unit variance.

    Writes ``model`` and ``segments`` to a new directory. If all features are constant, the model has one segment.
    """
    features = materialize(
        build_segment_features(read_parquet(spark, journal, schemas.JOURNAL)), "habits"
    )
    means = array(*[expr(f"coalesce(avg({name}), 0)") for name in FEATURES])
    stddevs = array(
        *[
            expr(f"if(max({name}) > min({name}), stddev({name}), 0)")
            for name in FEATURES
        ]
    )
    means, stddevs = features.agg(means, stddevs).first()
    scales = [stddev or 1.0 for stddev in stddevs]
    centroids = [[0.0] * len(FEATURES)]
    if any(stddevs):
        vectors = features.select(
            array_to_vector(array(*_standardise_features(means, scales))).alias(
                "features"
            )
        )
        model = KMeans(k=segments, seed=seed, maxIter=100, tol=0.005).fit(vectors)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    write_new_table(
        local_table(spark, MODEL_SCHEMA, [(means, scales, centroids)]), f"{out}/model"
    )
    return write_new_table(_place(features, out), f"{out}/segments")


def assign_segments(journal: DataFrame, run_dir: str) -> DataFrame:
    """Assign the accounts of any journal to their nearest segment, using the model saved under ``run_dir``."""
    return _place(build_segment_features(journal), run_dir)


def _standardise_features(
    means: Sequence[float], scales: Sequence[float]
) -> list[Column]:
    return [
        (col(name) - mean) / scale for name, mean, scale in zip(FEATURES, means, scales)
    ]


def _place(features: DataFrame, run_dir: str) -> DataFrame:
    means, scales, centroids = read_parquet(
        features.sparkSession, f"{run_dir}/model", MODEL_SCHEMA
    ).first()
    scaled_features = _standardise_features(means, scales)
    distances = [
        sum((x - c) ** 2 for x, c in zip(scaled_features, centroid))
        for centroid in centroids
    ]
    candidates = array(
        *[
            struct(distance, lit(i).alias("segment"))
            for i, distance in enumerate(distances)
        ]
    )
    return features.withColumn("segment", array_min(candidates)["segment"])
