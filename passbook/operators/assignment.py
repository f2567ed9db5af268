"""Assign IDs to entities by matching positions in two lists.

An entity is keyed by its type, number and name. It may be listed several times: each occurrence consumes an ID, and
the entity keeps the last one assigned. IDs are random and are not checked for uniqueness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    shiftright,
    when,
)

from passbook import defaults
from passbook.functions.clock import add_seconds
from passbook.operators.groups import (
    OrderedGroups,
    number_rows,
    running_count,
    running_max,
)
from passbook.operators.id_batches import batch_count, explode_ids
from passbook.schemas import ENTITY_KEY
from passbook.sources.scratch import materialize


def add_list_positions(entities: DataFrame) -> DataFrame:
    """Add each row's position within its type (``type_pos``) and across all types, markets first (``list_pos``)."""
    global_group = OrderedGroups.profile(entities, [], ["entity_type", "pos"])
    numbered = global_group.scan(
        entities,
        _place=running_count(),
        _type_before=running_max(col("entity_type")).before(),
    )
    numbered = global_group.scan(
        numbered,
        _type_start=running_max(expr("if(entity_type <=> _type_before, NULL, _place)")),
    )
    return numbered.selectExpr(
        *entities.columns, "_place - _type_start AS type_pos", "_place - 1 AS list_pos"
    )


def join_by_position(
    numbered_entities: DataFrame,
    ids: DataFrame,
    on: Sequence[str] = (),
    per: Sequence[str] = (),
) -> DataFrame:
    """Join entities to IDs on ``place`` and the ``on`` columns, returning one row per entity and ``per`` group.

    ``entity_pos`` is the ``pos`` of the entity's last matched occurrence. An unmatched entity has a null
    ``id_value`` and ``id_type``, and uses its lowest ``pos``.
    """
    joined = numbered_entities.join(
        ids.select(*on, "place", "id_value", "id_type"), [*on, "place"], "left"
    )
    last_matches = joined.groupBy(*per, *ENTITY_KEY).agg(
        expr(
            "max(struct(pos, id_value, id_type)) FILTER (WHERE id_value IS NOT NULL) AS last"
        ),
        F.min("pos").alias("first_pos"),
    )
    return last_matches.selectExpr(
        "coalesce(last.pos, first_pos) AS entity_pos",
        *per,
        *ENTITY_KEY,
        "last.id_value",
        "last.id_type",
    )


def filter_assigned(pairs: DataFrame) -> DataFrame:
    """Return the entities that were assigned an ID."""
    return pairs.filter("id_value IS NOT NULL")


def zip_lists(entities: DataFrame, ids: DataFrame) -> DataFrame:
    """Pair the full entity list, markets first, with the full ID list, regardless of type."""
    return join_by_position(
        number_rows(entities, [], ["entity_type", "pos"], "place"),
        number_rows(ids, [], ["pos"], "place"),
    )


def zip_lists_by_type(entities: DataFrame, ids: DataFrame) -> DataFrame:
    """Pair each type's entities with the IDs of that type."""
    numbered_entities = number_rows(entities, ["entity_type"], ["pos"], "place")
    numbered_ids = number_rows(ids, ["id_type"], ["pos"], "place").withColumn(
        "entity_type", col("id_type")
    )
    return join_by_position(numbered_entities, numbered_ids, on=["entity_type"])


def zip_runs(entities: DataFrame, answers: DataFrame) -> DataFrame:
    """Pair each run's entities with the IDs in its responses. A failed batch can shift IDs onto another type."""
    numbered_entities = number_rows(
        entities, ["run_id"], ["entity_type", "pos"], "place"
    )
    ids = explode_ids(
        answers, ["run_id"], ["id_type", "request_no", "batch_no"], "place"
    )
    return join_by_position(numbered_entities, ids, on=["run_id"], per=["run_id"])


def zip_runs_by_type(entities: DataFrame, answers: DataFrame) -> DataFrame:
    """Pair each run's entities with the IDs in its responses by type, so no entity gets an ID of the wrong type."""
    numbered_entities = number_rows(
        entities, ["run_id", "entity_type"], ["pos"], "place"
    )
    typed_responses = answers.withColumn("entity_type", col("id_type"))
    ids = explode_ids(
        typed_responses, ["run_id", "entity_type"], ["request_no", "batch_no"], "place"
    )
    return join_by_position(
        numbered_entities, ids, on=["run_id", "entity_type"], per=["run_id"]
    )


def classify_runs(
    requests: DataFrame,
    answers: DataFrame,
    deadline_seconds: float = defaults.ID_DEADLINE_SECONDS,
) -> DataFrame:
    """Return each run's ``outcome`` under all-or-nothing rules, with a ``cause`` unless it is ``ok``.

    A run has ``timed_out`` if an expected batch got no response within the deadline after the run's first request,
    and has ``failed`` if a call failed or a body cannot be parsed. An error status only results in no IDs.
    """
    request_stats = requests.groupBy("run_id").agg(
        F.sum(batch_count()).alias("expected"),
        add_seconds(F.min("requested_at"), deadline_seconds).alias("deadline"),
    )
    is_expected = (col("batch_no") >= 0) & (col("batch_no") < batch_count())
    response_stats = answers.groupBy("run_id").agg(
        count_if(is_expected).alias("answered"),
        F.max(when(is_expected, col("received_at"))).alias("last_answer"),
        expr("min(failure) FILTER (WHERE failure != 'bad_status') AS failure"),
    )
    cause = """CASE WHEN coalesce(answered, 0) < expected THEN 'missing_batch'
                    WHEN last_answer > deadline THEN 'late_batch' ELSE failure END"""
    outcome = """CASE WHEN cause IS NULL THEN 'ok'
                      WHEN cause IN ('missing_batch', 'late_batch') THEN 'timed_out' ELSE 'failed' END"""
    causes = request_stats.join(response_stats, "run_id", "left").selectExpr(
        "run_id", f"{cause} AS cause"
    )
    return causes.selectExpr("run_id", f"{outcome} AS outcome", "cause")


def holders_by_id(assignments: DataFrame) -> DataFrame:
    """Return each ID's number of ``holders`` and their comma-separated positions. Multiple holders are a ``collision``.

    Positions are concatenated in two stages, first per block, so the final aggregation for a heavily duplicated ID
    only merges a few partial strings.
    """
    blocks = assignments.groupBy(
        "id_type", "id_value", shiftright("entity_pos", 20).alias("block")
    ).agg(
        count("*").alias("holders"),
        expr(
            "array_join(cast(sort_array(collect_list(entity_pos)) AS array<string>), ',') AS positions"
        ),
    )
    return blocks.groupBy("id_type", "id_value").agg(
        F.sum("holders").alias("holders"),
        (F.sum("holders") > 1).alias("collision"),
        expr(
            "array_join(sort_array(collect_list(struct(block, positions))).positions, ',') AS entity_positions"
        ),
    )


def totals_by_id_type(assignments: DataFrame) -> DataFrame:
    """Aggregate assignments by ID type, including the number assigned to an entity of a different type."""
    return assignments.groupBy("id_type").agg(
        count("*").alias("assignments"),
        count_distinct("id_value").alias("distinct_ids"),
        expr("count_if(entity_type != id_type) AS mismatched"),
        F.min("entity_pos").alias("first_pos"),
        F.max("entity_pos").alias("last_pos"),
    )


def backfill_ids(pairs: DataFrame, reserve_ids: DataFrame) -> DataFrame:
    """Assign unused reserve IDs of the matching type to the entities that got no ID in any run."""
    pairs = materialize(pairs, "pairs")
    entities = pairs.groupBy(*ENTITY_KEY).agg(
        F.min("entity_pos").alias("pos"), count("id_value").alias("ids")
    )
    candidate_ids = reserve_ids.select("id_type", "id_value", "pos").unionByName(
        filter_assigned(pairs).select("id_type", "id_value"), allowMissingColumns=True
    )
    candidate_ids = candidate_ids.groupBy("id_type", "id_value").agg(
        F.min("pos").alias("pos"), expr("any(pos IS NULL) AS in_use")
    )
    unassigned = materialize(entities.filter("ids = 0"), "waiting")
    available_ids = materialize(candidate_ids.filter("NOT in_use"), "free")
    return zip_lists_by_type(unassigned, available_ids)
