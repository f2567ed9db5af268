"""Batch jobs that assign IDs to each run's entities and maintain a registry of current IDs.

Rerunning a job on the same output directory overwrites only the output of the runs in its input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from passbook import defaults, schemas
from passbook.operators import assignment
from passbook.operators.id_batches import join_responses_to_requests, failed_batches
from passbook.operators.joins import join_skewed
from passbook.operators.registry import merge_assignments
from passbook.sources.scratch import materialize
from passbook.sources.store import Store, Table
from passbook.sources.tables import read_parquet

_ASSIGNMENT_SCHEMA = f"{schemas.LISTED_ENTITY}, id_value int, id_type string"

RUNS = Table("runs", "run_id bigint", key=("run_id",))
ASSIGNMENTS = Table(
    "assignments", _ASSIGNMENT_SCHEMA, index=RUNS, partition_by=("id_type",)
)
UNASSIGNED = Table("unassigned", schemas.LISTED_ENTITY, index=RUNS)
FAILED_BATCHES = Table(
    "failed_batches",
    "run_id bigint, request_no bigint, batch_no int, id_type string, http_status int, failure string",
    index=RUNS,
)

OUTCOMES = Table(
    "outcomes",
    "run_id bigint, outcome string, cause string, assigned bigint, shared_ids bigint",
    key=("run_id",),
)
ASSIGNMENTS_BY_ID = Table(
    "assignments_by_id", _ASSIGNMENT_SCHEMA, index=OUTCOMES, partition_by=("id_type",)
)

MERGED_RUNS = Table("merged_runs", "run_id bigint")
REGISTRY = Table(
    "registry",
    "entity_pos bigint, entity_type string, entity_id bigint, entity_name string, run_id bigint, id_value int, "
    "previous_value int, versions bigint, previous_run bigint",
    key=schemas.ENTITY_KEY,
)


def run_assignment(
    spark: SparkSession, entities: str, requests: str, responses: str, out: str
) -> Store:
    """Assign each run's IDs by position to its markets and selections, treated as a single list.

    Writes ``assignments`` partitioned by ID type, the ``unassigned`` entities and the ``failed_batches``.
    """
    return _run_assignment(
        Store(spark, out),
        *_read_inputs(spark, entities, requests, responses),
        assignment.zip_runs,
    )


def run_assignment_by_type(
    spark: SparkSession, entities: str, requests: str, responses: str, out: str
) -> Store:
    """Like :func:`run_assignment`, but per type, so a failed batch never leaves an entity with the wrong type of ID."""
    return _run_assignment(
        Store(spark, out),
        *_read_inputs(spark, entities, requests, responses),
        assignment.zip_runs_by_type,
    )


def run_strict_assignment(
    spark: SparkSession,
    entities: str,
    requests: str,
    responses: str,
    out: str,
    deadline_seconds: float = defaults.ID_DEADLINE_SECONDS,
) -> Store:
    """Assign IDs only for runs in which every batch returned a parseable response within the deadline.

    Writes ``assignments_by_id`` in ID order and records every run's outcome and cause in ``outcomes``.
    """
    entities_df, requests_df, responses_df = _read_inputs(
        spark, entities, requests, responses
    )
    run_outcomes = materialize(
        assignment.classify_runs(requests_df, responses_df, deadline_seconds),
        "verdicts",
    )
    successful_runs = run_outcomes.filter("outcome = 'ok'").select("run_id")
    entities_df = join_skewed(
        entities_df, successful_runs, "run_id", "pos", "left_semi"
    )
    responses_df = join_skewed(
        responses_df,
        successful_runs,
        "run_id",
        struct("request_no", "batch_no"),
        "left_semi",
    )
    entity_id_pairs = assignment.zip_runs(entities_df, responses_df)
    id_key = ["id_type", "id_value"]
    assignments_by_id = (
        assignment.filter_assigned(entity_id_pairs)
        .hint("rebalance", *id_key)
        .sortWithinPartitions(*id_key)
    )

    store = Store(spark, out)
    with store.commit("assign") as commit:
        entities_per_id = (
            commit.write(ASSIGNMENTS_BY_ID, assignments_by_id)
            .groupBy("run_id", "id_type", "id_value")
            .count()
        )
        run_stats = entities_per_id.groupBy("run_id").agg(
            F.sum("count").alias("assigned"), expr("count_if(count > 1) AS shared_ids")
        )
        commit.write(
            OUTCOMES,
            run_outcomes.join(run_stats, "run_id", "left").fillna(
                0, ["assigned", "shared_ids"]
            ),
        )
    return store


def run_registry_merge(spark: SparkSession, assigned: str, out: str) -> Store:
    """Merge the new runs in an assignment job's output directory into the ``registry``."""
    store = Store(spark, out)
    merge_runs(store, Store(spark, assigned).read(ASSIGNMENTS))
    return store


def merge_runs(store: Store, assignments: DataFrame) -> None:
    """Upsert the assignments of complete runs into the registry, in any order. Already merged runs are skipped."""
    new_assignments = join_skewed(
        assignments, store.read(MERGED_RUNS), "run_id", "entity_pos", "left_anti"
    )
    merged = merge_assignments(
        store.read_for(REGISTRY, new_assignments, "entity_id"), new_assignments
    )
    with store.commit("merge") as commit:
        commit.write_all(
            {REGISTRY: merged, MERGED_RUNS: new_assignments.select("run_id").distinct()}
        )


def _read_inputs(
    spark: SparkSession, entities_path: str, requests_path: str, responses_path: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    requests_df = read_parquet(spark, requests_path, schemas.ID_REQUESTS)
    responses_df = join_responses_to_requests(
        requests_df, read_parquet(spark, responses_path, schemas.ID_RESPONSES)
    )
    return (
        read_parquet(spark, entities_path, schemas.ENTITIES),
        requests_df,
        responses_df,
    )


def _run_assignment(
    store: Store,
    entities_df: DataFrame,
    requests_df: DataFrame,
    responses_df: DataFrame,
    assign_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> Store:
    entity_id_pairs = materialize(assign_fn(entities_df, responses_df), "pairs")
    with store.commit("assign") as commit:
        commit.write_all(
            {
                ASSIGNMENTS: assignment.filter_assigned(entity_id_pairs),
                UNASSIGNED: entity_id_pairs.filter("id_value IS NULL"),
                FAILED_BATCHES: failed_batches(requests_df, responses_df),
                RUNS: entities_df.select("run_id")
                .union(requests_df.select("run_id"))
                .distinct(),
            }
        )
    return store
