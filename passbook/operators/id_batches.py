"""Split ID requests into small batches and reassemble the responses in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, size

from passbook import defaults
from passbook.operators.groups import OrderedGroups, deduplicate_rows, running_sum
from passbook.sources.scratch import materialize

# Ranges are split into blocks of this size, which are shuffled before they are exploded.
_BLOCK_SIZE = 4096


def batch_count(
    count_col: str = "n", batch_size: int = defaults.ID_BATCH_SIZE
) -> Column:
    """Return the number of batches needed for ``count_col`` IDs, or 0 if the count is not positive."""
    return expr(f"greatest(bigint({count_col}) + {batch_size - 1}, 0) div {batch_size}")


def repeat_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``count`` times with a 0-based ``index_col``. Large counts are distributed across all tasks."""
    counted_df = df.withColumn("_count", count.cast("bigint")).filter("_count > 0")
    blocks = counted_df.selectExpr(
        "*", f"explode(sequence(0L, _count - 1, {_BLOCK_SIZE})) AS _from"
    )
    # The blocks are small until they are exploded, so their partitions must not be coalesced.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(num_partitions, *df.columns, "_from").selectExpr(
        *df.columns,
        f"explode(sequence(_from, least(_from + {_BLOCK_SIZE}, _count) - 1)) AS {index_col}",
    )


def plan_batches(
    requests: DataFrame, count_col: str = "n", batch_size: int = defaults.ID_BATCH_SIZE
) -> DataFrame:
    """Repeat each request per batch, adding ``batch_no``, ``first_pos`` and ``batch_size``; a partial batch is last."""
    return repeat_rows(
        requests, batch_count(count_col, batch_size), "_batch"
    ).selectExpr(
        *requests.columns,
        "int(_batch) AS batch_no",
        f"_batch * {batch_size} AS first_pos",
        f"int(least({batch_size}, {count_col} - _batch * {batch_size})) AS batch_size",
    )


def generate_ids(requests: DataFrame, seed: int = defaults.SEED) -> DataFrame:
    """Generate ``n`` IDs per request: a 32-bit ``wide_value`` and a ``narrow_value`` in the ID service's range.

    The values are hashes of the seed and the ID's position, so they are deterministic across task retries.
    """
    positions = repeat_rows(
        requests.select("request_no", "id_type", "n"), col("n"), "request_pos"
    )
    return positions.selectExpr(
        "request_no",
        "request_pos",
        "id_type",
        f"int(shiftright(xxhash64({seed}L, 'wide', request_no, request_pos), 32)) AS wide_value",
        f"int(1 + pmod(xxhash64({seed}L, 'narrow', request_no, request_pos), {defaults.MAX_SERVICE_ID}))"
        " AS narrow_value",
    )


def parse_responses(responses: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Deduplicate responses and parse each body into ``ids``. Failures get an empty array and a ``failure`` reason.

    The reasons are ``broken_call``, ``bad_status``, ``empty_body`` and ``bad_line``. A body holds one 32-bit integer
    per line; only trailing line feeds are trimmed. With ``fail_fast``, a malformed line fails the job.
    """
    ids_expr = r"""transform(split(nullif(trim(TRAILING '\n' FROM body), ''), '\n'),
                            line -> if(line RLIKE '\\A[+-]?[0-9]+\\z', try_cast(line AS INT), NULL))"""
    failure = """CASE WHEN http_status IS NULL THEN 'broken_call'
                      WHEN http_status != 200 THEN 'bad_status'
                      WHEN body IS NULL OR body = '' THEN 'empty_body'
                      WHEN exists(ids, id -> id IS NULL) THEN 'bad_line' END"""
    parsed_df = (
        deduplicate_rows(responses)
        .withColumn("ids", expr(ids_expr))
        .withColumn("failure", expr(failure))
    )
    if fail_fast:
        error_message = (
            "format_string('bad_line in batch %d of request %d', batch_no, request_no)"
        )
        parsed_df = parsed_df.filter(
            f"assert_true(NOT failure <=> 'bad_line', {error_message}) IS NULL"
        )
    return parsed_df.withColumn(
        "ids", expr("coalesce(if(failure IS NULL, ids, NULL), array())")
    ).drop("body")


def explode_ids(
    responses: DataFrame, keys: Sequence[str], order_by: Sequence[str], index_col: str
) -> DataFrame:
    """Explode each group's batches in order: one row per ID with ``line_no``, ``id_value`` and a 0-based ``index_col``.

    Failed batches leave no gaps in the index. Batch offsets are computed before exploding, so only an eighth as
    many rows are shuffled.
    """
    groups = OrderedGroups.profile(responses, keys, order_by)
    exploded_df = groups.scan(responses, _end=running_sum(size("ids"))).selectExpr(
        "* EXCEPT (ids)",
        "_end - size(ids) AS _start",
        "posexplode(ids) AS (line_no, id_value)",
    )
    return exploded_df.withColumn(index_col, expr("_start + line_no")).drop(
        "_start", "_end", groups.slice
    )


def add_request_positions(responses: DataFrame) -> DataFrame:
    """Return one row per parsed ID with ``request_pos``, its position within its request."""
    return explode_ids(responses, ["request_no"], ["batch_no"], "request_pos")


def join_responses_to_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Parse and materialize the responses to known requests, adding each request's ``run_id`` and ``n``."""
    joined_df = parse_responses(responses).join(
        requests.select("request_no", "run_id", "n"), "request_no"
    )
    return materialize(joined_df, "answers")


def failed_batches(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return parsed responses with a ``failure``, plus planned batches with no response, marked as ``missing``."""
    planned = plan_batches(requests.select("run_id", "request_no", "id_type", "n"))
    missing = planned.join(
        responses, ["request_no", "batch_no"], "left_anti"
    ).withColumn("failure", lit("missing"))
    return responses.filter("failure IS NOT NULL").unionByName(
        missing, allowMissingColumns=True
    )


def plan_retries(
    requests: DataFrame, responses: DataFrame, batch_size: int = defaults.ID_BATCH_SIZE
) -> DataFrame:
    """Plan retry batches to cover each request's ``shortfall``, assigning unused batch numbers."""
    response_stats = parse_responses(responses).groupBy("request_no")
    response_stats = response_stats.agg(
        expr("sum(size(ids)) AS received"), expr("max(batch_no) + 1L AS unused")
    )
    shortfalls = requests.join(response_stats, "request_no", "left").select(
        "request_no",
        "id_type",
        expr("n - coalesce(received, 0) AS shortfall"),
        greatest(batch_count("n", batch_size), col("unused")).alias("unused"),
    )
    return plan_batches(shortfalls, "shortfall", batch_size).selectExpr(
        "request_no",
        "int(unused + batch_no) AS batch_no",
        "id_type",
        "shortfall",
        "batch_size",
    )
