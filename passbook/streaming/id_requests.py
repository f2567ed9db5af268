"""Track ID requests until every batch has a response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, size

from passbook import schemas
from passbook.operators.id_batches import (
    batch_count,
    add_request_positions,
    parse_responses,
)
from passbook.operators.joins import join_skewed
from passbook.sources.feeds import stream_folder
from passbook.sources.scratch import cached
from passbook.sources.store import Commit, Store, Table
from passbook.streaming.runner import run_stream

REQUESTS = Table(
    "requests",
    "request_no bigint, expected bigint, answered bigint, id_count bigint, completed_at timestamp",
    key=("request_no",),
)
ANSWERS = Table(
    "answers",
    "request_no bigint, batch_no int, id_type string, ids array<int>, received_at timestamp",
)
RELEASED = Table(
    "released",
    "request_no bigint, request_pos bigint, batch_no int, id_type string, id_value int",
)


def run_request_tracker(
    spark: SparkSession,
    requests: str,
    responses: str,
    out: str,
    interval: str | None = None,
) -> Store:
    """Track each request's progress in ``requests`` and append its IDs to ``released`` exactly once on completion.

    Responses are stored in ``answers``. They may arrive out of order, more than once, or before their request.
    """
    request_stream = stream_folder(spark, requests, schemas.ID_REQUESTS).selectExpr(
        "struct(*) AS request"
    )
    response_stream = stream_folder(spark, responses, schemas.ID_RESPONSES).selectExpr(
        "struct(*) AS response"
    )
    return run_stream(
        request_stream.unionByName(response_stream, allowMissingColumns=True),
        Store(spark, out),
        _track_requests,
        interval,
    )


def _track_requests(batch: DataFrame, commit: Commit) -> None:
    store = commit.store
    request_keys = batch.selectExpr(
        "coalesce(request.request_no, response.request_no) AS request_no"
    )
    stored_requests, stored_responses = (
        store.read_for(table, request_keys, "request_no")
        for table in (REQUESTS, ANSWERS)
    )
    new_responses = parse_responses(
        batch.filter("response IS NOT NULL").select("response.*")
    )
    new_responses = commit.write(
        ANSWERS,
        new_responses.join(stored_responses, ["request_no", "batch_no"], "left_anti"),
    )

    new_requests = batch.filter("request IS NOT NULL").select("request.*")
    new_requests = new_requests.select(
        "request_no", batch_count().alias("expected"), "requested_at"
    )
    pending_requests = stored_requests.filter("completed_at IS NULL").select(
        "request_no", "expected"
    )
    responded_keys = new_responses.select("request_no").distinct()
    affected_requests = new_requests.unionByName(
        pending_requests.join(responded_keys, "request_no", "left_semi"),
        allowMissingColumns=True,
    )
    with cached(affected_requests) as affected_requests:
        responses = join_skewed(
            stored_responses.unionByName(new_responses),
            affected_requests,
            "request_no",
            "batch_no",
        )
        with cached(
            responses.filter("batch_no BETWEEN 0 AND expected - 1")
        ) as responses:
            completed = commit.write(
                REQUESTS, _compute_request_progress(affected_requests, responses)
            ).filter("completed_at IS NOT NULL")
            released = join_skewed(
                responses,
                completed.select("request_no"),
                "request_no",
                "batch_no",
                "left_semi",
            )
            commit.write(RELEASED, add_request_positions(released))


def _compute_request_progress(requests: DataFrame, responses: DataFrame) -> DataFrame:
    counts = responses.groupBy("request_no").agg(
        count("*").alias("answered"),
        F.sum(size("ids")).alias("id_count"),
        F.max("received_at").alias("last_at"),
    )
    progress = requests.join(counts, "request_no", "left").fillna(
        0, ["answered", "id_count"]
    )
    return progress.withColumn(
        "completed_at",
        expr("if(answered = expected, coalesce(last_at, requested_at), NULL)"),
    )
