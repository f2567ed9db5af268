"""Queries for ID batch planning, generation, response parsing and collision resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passbook import defaults
from passbook.operators import id_batches
from passbook.plans import id_reservation
from passbook.queries import inputs
from passbook.queries.shared_sql import PARSED_IDS_CTE
from passbook.sources.scratch import scratch_folder
from passbook.sources.tables import read_table, table_path


def plan_id_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each request into batches of at most eight IDs."""
    batches = id_batches.plan_batches(
        read_table(spark, data_dir, "id_requests").select("request_no", "id_type", "n")
    )
    return batches.select(
        "request_no", "batch_no", "id_type", "first_pos", "batch_size"
    )


PLAN_ID_BATCHES_SQL = """
SELECT request_no, (first_pos // 8)::INTEGER AS batch_no, id_type, first_pos,
       least(8, n - first_pos)::INTEGER AS batch_size
FROM (SELECT *, unnest(range(0, n, 8)) AS first_pos FROM id_requests)"""


def random_ids(
    spark: SparkSession, data_dir: str, seed: int = defaults.SEED
) -> DataFrame:
    """Generate the requested number of random IDs for each request, deterministically for a given seed."""
    return id_batches.generate_ids(read_table(spark, data_dir, "id_requests"), seed)


def parse_id_responses(
    spark: SparkSession, data_dir: str, fail_fast: bool = False
) -> DataFrame:
    """Parse IDs from the service responses, in order. A batch with a non-200 status or any malformed line yields no IDs."""
    ids = id_batches.add_request_positions(
        id_batches.parse_responses(
            read_table(spark, data_dir, "id_responses"), fail_fast
        )
    )
    return ids.select(
        "request_no", "batch_no", "line_no", "id_type", "id_value", "request_pos"
    )


PARSE_ID_RESPONSES_SQL = f"""
WITH {PARSED_IDS_CTE}
SELECT request_no, batch_no, line_no, id_type, id_value,
       row_number() OVER (PARTITION BY request_no ORDER BY batch_no, line_no) - 1 AS request_pos
FROM parsed_ids"""


def failed_id_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that returned no IDs because the call failed or the response was invalid or missing."""
    requests, responses = inputs.read_tables(
        spark, data_dir, "id_requests", "id_responses"
    )
    failures = id_batches.failed_batches(
        requests, id_batches.join_responses_to_requests(requests, responses)
    )
    return failures.select("run_id", "request_no", "batch_no", "http_status", "failure")


FAILED_ID_BATCHES_SQL = f"""
WITH {PARSED_IDS_CTE}
SELECT run_id, request_no, batch_no, http_status,
       CASE WHEN received_at IS NULL THEN 'missing' WHEN http_status IS NULL THEN 'broken_call'
            WHEN http_status != 200 THEN 'bad_status' WHEN coalesce(body, '') = '' THEN 'empty_body'
            WHEN has_bad_line THEN 'bad_line' END AS failure
FROM answers FULL JOIN ({PLAN_ID_BATCHES_SQL}) USING (request_no, batch_no) JOIN id_requests USING (request_no)
WHERE failure IS NOT NULL"""


def id_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the retry batches needed to cover each request's ID shortfall."""
    return id_batches.plan_retries(
        *inputs.read_tables(spark, data_dir, "id_requests", "id_responses")
    )


ID_RETRY_PLAN_SQL = f"""
WITH {PARSED_IDS_CTE},
short AS (
    SELECT request_no, id_type, n - (SELECT count(*) FROM parsed_ids p WHERE p.request_no = r.request_no) AS shortfall,
           greatest(ceil(n / 8)::BIGINT,
                    (SELECT max(batch_no) + 1 FROM id_responses a WHERE a.request_no = r.request_no)) AS unused
    FROM id_requests r)
SELECT request_no, (unused + done // 8)::INTEGER AS batch_no, id_type, shortfall,
       least(8, shortfall - done)::INTEGER AS batch_size
FROM (SELECT *, unnest(range(0, shortfall, 8)) AS done FROM short)"""


def resolve_id_collisions(
    spark: SparkSession, data_dir: str, seed: int = defaults.SEED
) -> DataFrame:
    """Return the reserved IDs, regenerating any that collide so they are unique within each type."""
    output_dir = scratch_folder(spark, "repaired")
    return id_reservation.run_collision_repair(
        spark, table_path(data_dir, "reserved_ids"), output_dir, seed
    )
