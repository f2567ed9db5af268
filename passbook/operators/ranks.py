"""Dominance counting without a cross join between rows and thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
)

from passbook.operators.groups import OrderedGroups, running_count, running_sum
from passbook.operators.search import count_at_most
from passbook.sources.scratch import materialize

# Maximum number of thresholds to broadcast, at 8 bytes each. Larger inputs fall back to sort-based ranking.
MAX_BROADCAST_THRESHOLDS = 1_000_000


def count_dominating(
    points: DataFrame,
    corners: DataFrame,
    keys: Sequence[str],
    broadcast_limit: int = MAX_BROADCAST_THRESHOLDS,
) -> DataFrame:
    """For each query corner, count the points in its group whose ``x`` and ``y`` are both at least the corner's.

    Each corner must have a unique ``corner_id``. Returns ``corner_id`` and the count as ``points``.

    Coordinates are first compressed to their rank among the corner coordinates, which aggregates the points into a
    small number of cells. A cell's ``x`` is at least a corner's if and only if the cell has a 1 at the highest bit
    where its rank differs from the corner's rank minus 1. Cells and corners are therefore bucketed by bit prefix,
    once per candidate bit, and a running sum over descending ``y`` in each bucket counts every pair exactly once.
    """
    corner_count = corners.count()
    combined = points.withColumn("weight", lit(1)).unionByName(
        corners, allowMissingColumns=True
    )
    for axis in ("x", "y"):
        thresholds = corners.select(*keys, axis).distinct()
        rank_fn = _rank_by_search if corner_count <= broadcast_limit else _rank_by_sort
        combined = rank_fn(combined, thresholds, keys, axis, corner_count)
    cells = materialize(
        combined.groupBy(*keys, "x", "y", "corner_id").agg(
            F.count("weight").alias("weight")
        ),
        "cells",
    )

    bit_positions = explode(sequence(lit(0), lit(corner_count.bit_length())))
    bucketed = cells.withColumn(
        "x", expr("if(corner_id IS NULL, x, x - 1)")
    ).withColumn("bit", bit_positions)
    bucketed = bucketed.filter("bit_get(x, bit) = if(corner_id IS NULL, 1, 0)")
    bucketed = bucketed.withColumns(
        {"leading": expr("shiftright(x, bit + 1)"), "depth": -col("y")}
    )
    prefix_groups = OrderedGroups.profile(
        bucketed, [*keys, "bit", "leading"], ["depth", "corner_id", "x"]
    )
    partial_counts = prefix_groups.scan(
        bucketed, beyond=running_sum(col("weight"))
    ).filter("corner_id IS NOT NULL")
    return partial_counts.groupBy("corner_id").agg(F.sum("beyond").alias("points"))


def _rank_by_search(
    rows: DataFrame, thresholds: DataFrame, keys: Sequence[str], axis: str, count: int
) -> DataFrame:
    """Replace ``axis`` with the number of the group's thresholds at or below it, without shuffling ``rows``."""
    threshold_arrays = thresholds.groupBy(*keys).agg(
        sort_array(collect_list(axis)).alias("_thresholds")
    )
    ranked = count_at_most(
        rows.join(broadcast(threshold_arrays), list(keys)),
        "_thresholds",
        col(axis),
        count,
        "_rank",
    )
    return ranked.withColumn(axis, col("_rank")).select(*rows.columns)


def _rank_by_sort(
    rows: DataFrame, thresholds: DataFrame, keys: Sequence[str], axis: str, count: int
) -> DataFrame:
    """Compute the same ranks as :func:`_rank_by_search` with a running count over the sorted distinct values."""
    values = rows.select(*keys, axis, lit(False).alias("_is_threshold")).union(
        thresholds.select("*", lit(True))
    )
    values = materialize(
        values.groupBy(*keys, axis).agg(F.max("_is_threshold").alias("_is_threshold")),
        "values",
    )
    ranks = OrderedGroups.profile(values, keys, [axis]).scan(
        values, _rank=running_count(col("_is_threshold"))
    )
    return (
        rows.join(ranks, [*keys, axis])
        .withColumn(axis, col("_rank"))
        .select(*rows.columns)
    )
