"""Detect ID collisions, group the affected entities and reassign duplicate IDs."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, struct

from passbook import defaults
from passbook.operators.components import label_components
from passbook.operators.groups import OrderedGroups
from passbook.schemas import ENTITY_KEY
from passbook.sources.scratch import IterationCheckpointer, materialize

_MAX_INT32 = 2**31 - 1


def group_colliding_entities(assignments: DataFrame) -> DataFrame:
    """Group entities that are transitively connected by shared IDs, across all runs.

    An entity is identified by its lowest ``entity_pos``, and a group by the lowest of those, ``group_pos``. Entity
    pairs are never generated: the graph's nodes are the IDs, and only an entity with several IDs adds edges, from
    each of its nodes to its lowest one.
    """
    # Use a struct key, because structs compare equal even when the name field is null.
    entity_nodes = assignments.select(
        struct(*ENTITY_KEY).alias("entity"), "id_type", "id_value", "entity_pos"
    )
    entity_nodes = _with_group_aggregates(
        entity_nodes, ["id_type", "id_value"], F.min("entity_pos").alias("node")
    )
    entity_nodes = materialize(
        entity_nodes.select("entity", "entity_pos", "node"), "held"
    )
    entities = entity_nodes.groupBy("entity").agg(
        F.min("entity_pos").alias("entity_pos"),
        F.min("node").alias("low"),
        F.max("node").alias("highest"),
    )
    entities = materialize(entities, "entities")
    multi_id_entities = entities.filter("low != highest").select("entity", "low")
    edges = OrderedGroups.profile(entity_nodes, ["entity"], ["entity_pos"]).lookup(
        entity_nodes, multi_id_entities, "inner"
    )
    labels = label_components(
        edges.withColumnRenamed("node", "high")
    ).withColumnRenamed("node", "low")

    members = entities.join(labels, "low", "left").selectExpr(
        "entity_pos",
        "entity.entity_type",
        "entity.entity_id",
        "coalesce(component, low) AS component",
    )
    aggregates = F.min("entity_pos").alias("group_pos"), count("*").alias("group_size")
    return _with_group_aggregates(members, ["component"], *aggregates).drop("component")


def flag_collisions(assignments: DataFrame) -> DataFrame:
    """Add the number of ``holders`` of each assignment's ID, and flag a ``collision`` if there is more than one."""
    with_counts = _with_group_aggregates(
        assignments, ["id_type", "id_value"], count("*").alias("holders")
    )
    return with_counts.withColumn("collision", col("holders") > 1)


def resolve_collisions(
    ids: DataFrame, seed: int = defaults.SEED, highest: int = _MAX_INT32
) -> DataFrame:
    """Make ID values unique per type. The first occurrence keeps its value; others retry until they get an unused one.

    Each candidate is a hash of the seed, row position and attempt, from 1 to ``highest``, so results are
    deterministic. Only the rows that still collide are retried.
    """
    first_occurrences = materialize(
        ids.groupBy("id_type", "id_value").agg(F.min("pos").alias("pos")), "keepers"
    )
    resolved = first_occurrences.selectExpr(
        "pos",
        "id_type",
        "id_value AS old_value",
        "false AS redrawn",
        "id_value AS new_value",
    )
    pending = ids.join(first_occurrences, "pos", "left_anti").selectExpr(
        "pos", "id_type", "id_value AS old_value"
    )
    checkpointer = IterationCheckpointer("colliding")
    pending = checkpointer.advance(pending)
    _check_id_capacity(first_occurrences, pending, highest)

    for attempt in itertools.count():
        if pending.isEmpty():
            return resolved
        candidates = pending.withColumn(
            "new_value",
            expr(f"int(1 + pmod(xxhash64({seed}L, pos, {attempt}), {highest}))"),
        )
        accepted = candidates.join(
            resolved, ["id_type", "new_value"], "left_anti"
        ).groupBy("id_type", "new_value")
        accepted = accepted.agg(
            F.min("pos").alias("pos"), min_by("old_value", "pos").alias("old_value")
        )
        accepted = materialize(accepted.withColumn("redrawn", lit(True)), "redrawn")
        resolved = resolved.unionByName(accepted)
        pending = checkpointer.advance(pending.join(accepted, "pos", "left_anti"))


def _check_id_capacity(
    first_occurrences: DataFrame, pending: DataFrame, highest: int
) -> None:
    required_ids = (
        first_occurrences.filter(col("id_value").between(1, highest))
        .select("id_type")
        .union(pending.select("id_type"))
    )
    over_capacity = (
        required_ids.groupBy("id_type").count().filter(col("count") > highest).first()
    )
    if over_capacity:
        raise ValueError(
            f"{over_capacity['count']} IDs of type {over_capacity.id_type!r} do not fit between 1 and {highest}."
        )


def _with_group_aggregates(
    df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Join group-level aggregates onto every row, since a group may be far too large for a window function."""
    df = materialize(df, "grouped")
    aggregated = df.groupBy(*keys).agg(*aggregates)
    joined = OrderedGroups.profile(df, keys, ["entity_pos"]).lookup(
        df, aggregated, "inner"
    )
    return joined.select(*df.columns, *aggregated.columns[len(keys) :])
