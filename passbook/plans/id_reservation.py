"""ID reservation jobs. Results are committed in chunks, so a crash repeats at most one chunk of calls."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from passbook import defaults, schemas
from passbook.operators.collisions import resolve_collisions
from passbook.operators.id_batches import plan_batches
from passbook.sources.id_generators import IdGenerator, call_generator
from passbook.sources.id_service import IdService
from passbook.sources.scratch import materialize
from passbook.sources.store import Store, Table
from passbook.sources.tables import read_parquet, write_new_table

BATCHES = Table(
    "batches",
    "request_no bigint, batch_no int, id_type string, ids array<int>, failure string",
)
RESPONSES = Table("responses", schemas.ID_RESPONSES)

CALLS_PER_COMMIT = 100_000


def run_reservation(
    spark: SparkSession,
    requests: str,
    out: str,
    generator: IdGenerator,
    batch_size: int = defaults.ID_BATCH_SIZE,
    calls_per_commit: int = CALLS_PER_COMMIT,
) -> Store:
    """Call ``generator`` for every batch that is not in ``batches`` yet. A failed batch is not retried."""
    store = Store(spark, out)
    pending_batches = _get_pending_batches(store, requests, BATCHES, batch_size)
    return _process_batches(
        store,
        pending_batches,
        BATCHES,
        lambda batches: call_generator(batches, generator),
        calls_per_commit,
    )


def run_service_reservation(
    spark: SparkSession,
    requests: str,
    out: str,
    service: IdService,
    calls_per_commit: int = CALLS_PER_COMMIT,
) -> Store:
    """Call the ID service for every batch that is not in ``responses`` yet, and store the raw responses."""
    store = Store(spark, out)
    pending_batches = _get_pending_batches(
        store, requests, RESPONSES, defaults.ID_BATCH_SIZE
    )
    return _process_batches(
        store, pending_batches, RESPONSES, service.call, calls_per_commit
    )


def run_collision_repair(
    spark: SparkSession, ids: str, out: str, seed: int = defaults.SEED
) -> DataFrame:
    """Regenerate colliding reserved IDs, verify that no collisions remain and write the result to a new location."""
    repaired = resolve_collisions(read_parquet(spark, ids, schemas.RESERVED_IDS), seed)
    unresolved = (
        repaired.groupBy("id_type", "new_value")
        .count()
        .filter("count > 1 OR new_value IS NULL")
        .first()
    )
    if unresolved:
        raise RuntimeError(
            f"{unresolved['count']} rows of type {unresolved.id_type!r} still hold {unresolved.new_value}."
        )
    return write_new_table(repaired, out)


def _get_pending_batches(
    store: Store, requests: str, target: Table, batch_size: int
) -> DataFrame:
    requests_df = read_parquet(store.spark, requests, schemas.ID_REQUESTS).select(
        "request_no", "id_type", "n"
    )
    planned_batches = plan_batches(requests_df, batch_size=batch_size)
    return planned_batches.join(
        store.read(target), ["request_no", "batch_no"], "left_anti"
    )


def _process_batches(
    store: Store,
    batches: DataFrame,
    target: Table,
    fetch_ids: Callable[[DataFrame], DataFrame],
    calls_per_commit: int,
) -> Store:
    num_chunks = -(-batches.count() // calls_per_commit)
    batches = batches.withColumn(
        "chunk", pmod(xxhash64("request_no", "batch_no"), lit(max(num_chunks, 1)))
    )
    if num_chunks > 1:
        batches = materialize(
            batches.repartitionByRange("chunk", "request_no", "batch_no"),
            "unanswered",
            ["chunk"],
        )
    num_partitions = store.spark.sparkContext.defaultParallelism
    for chunk in range(num_chunks):
        with store.commit("reserve") as commit:
            commit.write(
                target,
                fetch_ids(
                    batches.filter(col("chunk") == chunk).repartition(num_partitions)
                ),
            )
    return store
