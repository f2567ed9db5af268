"""Queries that assign IDs to entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passbook.operators import assignment, collisions
from passbook.operators.id_batches import join_responses_to_requests
from passbook.plans import id_assignment
from passbook.queries import inputs
from passbook.queries.shared_sql import PARSED_IDS_CTE, zipped
from passbook.sources.feeds import split_by_range
from passbook.sources.scratch import materialize, scratch_folder
from passbook.sources.store import Store
from passbook.sources.tables import read_table, write_new_table

_RUN_TABLES = ("entities", "id_requests", "id_responses")

_ZIPPED_CTE = zipped(
    "zipped",
    "SELECT *, row_number() OVER (ORDER BY entity_type, pos) AS place FROM entities",
    "SELECT *, row_number() OVER (ORDER BY pos) AS place FROM reserved_ids",
    on="place",
)
_RUN_IDS_JOIN = (
    "parsed_ids JOIN (SELECT request_no, run_id FROM id_requests) USING (request_no)"
)
_ASSIGNED_BY_RUN_CTE = zipped(
    "assigned",
    "SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY entity_type, pos) AS place FROM entities",
    f"""SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY id_type, request_no, batch_no, line_no) AS place
        FROM {_RUN_IDS_JOIN}""",
    on="run_id, place",
    per="run_id,",
)
_ASSIGNED_BY_RUN_AND_TYPE_CTE = zipped(
    "assigned",
    "SELECT *, row_number() OVER (PARTITION BY run_id, entity_type ORDER BY pos) AS place FROM entities",
    f"""SELECT *, id_type AS entity_type,
               row_number() OVER (PARTITION BY run_id, id_type ORDER BY request_no, batch_no, line_no) AS place
        FROM {_RUN_IDS_JOIN}""",
    on="run_id, entity_type, place",
    per="run_id,",
)
_ENTITY_JOIN_CONDITION = "a.entity_type = e.entity_type AND a.entity_id = e.entity_id AND a.entity_name IS NOT DISTINCT FROM e.entity_name"
_DISTINCT_ENTITIES_SUBQUERY = "(SELECT entity_type, entity_id, entity_name, min(pos) AS pos FROM entities GROUP BY ALL)"


def concat_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return markets followed by selections with consecutive positions, preserving order and duplicates."""
    entities = read_table(spark, data_dir, "entities").select(
        "pos", "entity_type", "entity_id", "entity_name"
    )
    return assignment.add_list_positions(entities)


CONCAT_ORDERED_SQL = """
SELECT pos, entity_type, entity_id, entity_name,
       row_number() OVER (PARTITION BY entity_type ORDER BY pos) - 1 AS type_pos,
       row_number() OVER (ORDER BY entity_type, pos) - 1 AS list_pos
FROM entities"""


def zip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all entities to all reserved IDs by position, ignoring type."""
    return assignment.filter_assigned(
        assignment.zip_lists(
            *inputs.read_tables(spark, data_dir, "entities", "reserved_ids")
        )
    )


ZIP_IDS_SQL = f"WITH {_ZIPPED_CTE} FROM zipped"


def assign_ids_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign reserved IDs to entities by position within each type. Unmatched entities get a null ID."""
    return assignment.zip_lists_by_type(
        *inputs.read_tables(spark, data_dir, "entities", "reserved_ids")
    ).drop("id_type")


_ASSIGNED_BY_TYPE_CTE = zipped(
    "assigned",
    "SELECT *, row_number() OVER (PARTITION BY entity_type ORDER BY pos) AS place FROM entities",
    """SELECT *, id_type AS entity_type, row_number() OVER (PARTITION BY id_type ORDER BY pos) AS place
       FROM reserved_ids""",
    on="entity_type, place",
)
ASSIGN_IDS_BY_TYPE_SQL = f"""
WITH {_ASSIGNED_BY_TYPE_CTE}
SELECT coalesce(entity_pos, pos) AS entity_pos, e.entity_type, e.entity_id, e.entity_name, id_value
FROM {_DISTINCT_ENTITIES_SUBQUERY} e LEFT JOIN assigned a ON {_ENTITY_JOIN_CONDITION}"""


def assignments_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the positional assignments partitioned by ID type, and return per-type totals from the written table."""
    written = write_new_table(
        zip_ids(spark, data_dir),
        scratch_folder(spark, "by-type"),
        partition_by=["id_type"],
    )
    return assignment.totals_by_id_type(written)


ASSIGNMENTS_BY_TYPE_SQL = f"""
WITH {_ZIPPED_CTE}
SELECT id_type, count(*) AS assignments, count(DISTINCT id_value) AS distinct_ids,
       count(*) FILTER (entity_type != id_type) AS mismatched, min(entity_pos) AS first_pos, max(entity_pos) AS last_pos
FROM zipped GROUP BY id_type"""


def assignments_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the positional assignments by ID and flag IDs assigned to multiple entities."""
    return assignment.holders_by_id(zip_ids(spark, data_dir))


ASSIGNMENTS_BY_ID_SQL = f"""
WITH {_ZIPPED_CTE}
SELECT id_type, id_value, count(*) AS holders, count(*) > 1 AS collision,
       string_agg(entity_pos, ',' ORDER BY entity_pos) AS entity_positions
FROM zipped GROUP BY id_type, id_value"""


def id_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ID and assigned entity, which scales to any number of entities per ID."""
    holders = collisions.flag_collisions(zip_ids(spark, data_dir))
    return holders.select("id_type", "id_value", "entity_pos", "holders", "collision")


ID_HOLDERS_SQL = f"""
WITH {_ZIPPED_CTE}
SELECT id_type, id_value, entity_pos, count(*) OVER (PARTITION BY id_type, id_value) AS holders,
       holders > 1 AS collision
FROM zipped"""


def id_assignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each run's IDs to its combined list of markets and selections, and return the written assignments."""
    store = id_assignment.run_assignment(
        spark, *inputs.table_paths(data_dir, *_RUN_TABLES), scratch_folder(spark, "ids")
    )
    return store.read(id_assignment.ASSIGNMENTS)


ID_ASSIGNMENT_JOB_SQL = f"WITH {PARSED_IDS_CTE}, {_ASSIGNED_BY_RUN_CTE} FROM assigned"


def id_assignment_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each run's IDs to its entities by type, and return the written assignments."""
    input_paths = inputs.table_paths(data_dir, *_RUN_TABLES)
    store = id_assignment.run_assignment_by_type(
        spark, *input_paths, scratch_folder(spark, "ids")
    )
    return store.read(id_assignment.ASSIGNMENTS)


ID_ASSIGNMENT_BY_TYPE_JOB_SQL = (
    f"WITH {PARSED_IDS_CTE}, {_ASSIGNED_BY_RUN_AND_TYPE_CTE} FROM assigned"
)


def id_assignment_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's all-or-nothing assignment outcome, with the number of colliding IDs in each successful run."""
    input_paths = inputs.table_paths(data_dir, *_RUN_TABLES)
    store = id_assignment.run_strict_assignment(
        spark, *input_paths, scratch_folder(spark, "ids")
    )
    return store.read(id_assignment.OUTCOMES).drop("cause")


ID_ASSIGNMENT_STRICT_JOB_SQL = f"""
WITH {PARSED_IDS_CTE}, {_ASSIGNED_BY_RUN_CTE},
asked AS (SELECT *, min(requested_at) OVER (PARTITION BY run_id) + INTERVAL 5 SECONDS AS deadline FROM id_requests),
late AS (
    SELECT run_id FROM (SELECT *, unnest(range(0, n, 8)) // 8 AS batch_no FROM asked)
    LEFT JOIN answers USING (request_no, batch_no) WHERE coalesce(received_at > deadline, true)),
broken AS (
    SELECT run_id FROM asked JOIN answers USING (request_no)
    WHERE http_status IS NULL OR (http_status = 200 AND (coalesce(body, '') = '' OR has_bad_line))),
outcomes AS (
    SELECT DISTINCT run_id, CASE WHEN run_id IN (FROM late) THEN 'timed_out'
                                 WHEN run_id IN (FROM broken) THEN 'failed' ELSE 'ok' END AS outcome
    FROM asked),
held AS (SELECT run_id, count(*) AS holders FROM assigned GROUP BY run_id, id_type, id_value)
SELECT o.run_id, outcome, coalesce(sum(holders), 0)::BIGINT AS assigned, count(*) FILTER (holders > 1) AS shared_ids
FROM outcomes o LEFT JOIN held h ON h.run_id = o.run_id AND outcome = 'ok' GROUP BY ALL"""


def id_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs into the registry of current IDs in incremental batches, and return the registry."""
    assignments = materialize(
        assignment.filter_assigned(_zip_ids_by_run_and_type(spark, data_dir)),
        "assignments",
    )
    store = Store(spark, scratch_folder(spark, "registry"))
    for batch in split_by_range(assignments, "run_id"):
        id_assignment.merge_runs(store, batch)
    return store.read(id_assignment.REGISTRY).drop("previous_run")


ID_REGISTRY_UPSERT_SQL = f"""
WITH {PARSED_IDS_CTE}, {_ASSIGNED_BY_RUN_AND_TYPE_CTE}
SELECT entity_pos, entity_type, entity_id, entity_name, run_id, id_value, lag(id_value) OVER w AS previous_value,
       row_number() OVER w AS versions
FROM assigned WINDOW w AS (PARTITION BY entity_type, entity_id, entity_name ORDER BY run_id)
QUALIFY lead(run_id) OVER w IS NULL"""


def backfill_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill entities that got no ID in any run with unused reserved IDs of the same type, where available."""
    reserved_ids = read_table(spark, data_dir, "reserved_ids")
    return assignment.backfill_ids(
        _zip_ids_by_run_and_type(spark, data_dir), reserved_ids
    ).drop("id_type")


BACKFILL_MISSING_IDS_SQL = f"""
WITH {PARSED_IDS_CTE}, {_ASSIGNED_BY_RUN_AND_TYPE_CTE},
waiting AS (
    SELECT *, row_number() OVER (PARTITION BY entity_type ORDER BY pos) AS place
    FROM {_DISTINCT_ENTITIES_SUBQUERY} e ANTI JOIN assigned a ON {_ENTITY_JOIN_CONDITION}),
free AS (
    SELECT id_type AS entity_type, id_value, row_number() OVER (PARTITION BY id_type ORDER BY min(pos)) AS place
    FROM reserved_ids ANTI JOIN assigned USING (id_type, id_value) GROUP BY id_type, id_value)
SELECT pos AS entity_pos, entity_type, entity_id, entity_name, id_value
FROM waiting LEFT JOIN free USING (entity_type, place)"""


def id_collision_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of entities linked by colliding IDs across all runs."""
    return collisions.group_colliding_entities(
        assignment.filter_assigned(_zip_ids_by_run_and_type(spark, data_dir))
    )


ID_COLLISION_GROUPS_SQL = f"""
WITH RECURSIVE {PARSED_IDS_CTE}, {_ASSIGNED_BY_RUN_AND_TYPE_CTE},
held AS MATERIALIZED (
    SELECT *, min(entity_pos) OVER (PARTITION BY entity_type, entity_id, entity_name) AS entity FROM assigned),
links AS MATERIALIZED (SELECT DISTINCT a.entity, b.entity AS other FROM held a JOIN held b USING (id_type, id_value)),
reached AS (
    SELECT entity, entity AS origin FROM links GROUP BY entity HAVING min(other) = entity
    UNION SELECT other, origin FROM reached JOIN links USING (entity) WHERE other > origin),
members AS (SELECT entity, min(origin) AS group_pos FROM reached GROUP BY entity)
SELECT entity AS entity_pos, entity_type, entity_id, group_pos, count(*) OVER (PARTITION BY group_pos) AS group_size
FROM members JOIN (SELECT DISTINCT entity, entity_type, entity_id FROM held) USING (entity)"""


def _zip_ids_by_run_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    entities, requests, responses = inputs.read_tables(spark, data_dir, *_RUN_TABLES)
    return assignment.zip_runs_by_type(
        entities, join_responses_to_requests(requests, responses)
    )
