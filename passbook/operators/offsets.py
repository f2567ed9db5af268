"""Consumer offsets, acknowledgements and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from passbook.operators.groups import OrderedGroups, running_count, running_max
from passbook.operators.ranks import count_dominating
from passbook.schemas import PARTITION_KEY, RECORD_KEY


def join_ack_attempts(
    acks: DataFrame, records: DataFrame, how: str = "left"
) -> DataFrame:
    """Add a 1-based ``attempt`` number to each record's acks and join ``records``, which has one row per record."""
    record_groups = OrderedGroups.profile(acks, RECORD_KEY, ["ack_id"])
    return record_groups.lookup(
        record_groups.scan(acks, attempt=running_count()), records, how
    ).drop(record_groups.slice)


def get_ownership_intervals(acks: DataFrame) -> DataFrame:
    """Return the intervals in which one worker published a partition, with counts of republished records.

    ``redone`` counts acks at or below the partition's previous highest offset, i.e. the duplicates caused by a
    reassignment or crash under at-least-once processing. Acks with a null worker do not end an interval.
    """
    partition_groups = OrderedGroups.profile(acks, PARTITION_KEY, ["ack_id"])
    with_previous = partition_groups.scan(
        acks,
        owner=running_max(
            expr("if(worker IS NULL, NULL, struct(ack_id, worker))")
        ).before(),
        reached=running_max(col("log_offset")).before(),
    )
    owner_change_sql = "if(worker IS NULL OR worker = owner.worker, NULL, struct(ack_id, worker, owner.worker AS previous))"
    with_interval = partition_groups.scan(
        with_previous, spell=running_max(expr(owner_change_sql))
    )
    intervals = with_interval.groupBy(*PARTITION_KEY, "spell").agg(
        F.min("ack_id").alias("first_ack_id"),
        F.min("acked_at").alias("started_at"),
        F.max("acked_at").alias("ended_at"),
        count("*").alias("acks"),
        expr("count_if(log_offset <= reached) AS redone"),
    )
    return intervals.selectExpr(
        "* EXCEPT (spell)", "spell.worker", "spell.previous AS previous_worker"
    )


def get_first_ack_times(records: DataFrame, acks: DataFrame) -> DataFrame:
    """Return one row per record with its ``record_ts`` and ``first_acked_at`` (null if never acknowledged).

    Uses a union and aggregation instead of a join so that duplicates are combined map-side.
    """
    combined = records.select(*RECORD_KEY, "record_ts").unionByName(
        acks.select(*RECORD_KEY, "acked_at"), allowMissingColumns=True
    )
    first_acks = combined.groupBy(*RECORD_KEY).agg(
        F.min("record_ts").alias("record_ts"), F.min("acked_at").alias("first_acked_at")
    )
    return first_acks.filter("record_ts IS NOT NULL")


def compute_publish_progress(records: DataFrame, acks: DataFrame) -> DataFrame:
    """Compute each partition's ``next_offset`` and the number of unpublished records that committing it would skip.

    ``next_offset`` is the offset after the last published record. Records are aggregated into bitmasks of 64 offsets
    each, so the pass that needs ``next_offset`` reads up to 64 times fewer rows.
    """
    offset_bit_sql = "shiftleft(1L, int(pmod(log_offset, 64)))"
    block_key = [*PARTITION_KEY, "log_offset - pmod(log_offset, 64) AS base"]
    flags = records.selectExpr(
        *block_key, f"{offset_bit_sql} AS held", "0L AS acked"
    ).union(acks.selectExpr(*block_key, "0L", offset_bit_sql))
    blocks = flags.groupBy(*PARTITION_KEY, "base").agg(
        expr("bit_or(held) & bit_or(acked) AS sent"),
        expr("bit_or(held) & ~bit_or(acked) AS unsent"),
    )
    blocks = blocks.filter("sent != 0 OR unsent != 0")
    progress = blocks.groupBy(*PARTITION_KEY).agg(
        expr("sum(bit_count(sent | unsent)) AS record_count"),
        expr("sum(bit_count(sent)) AS published"),
        expr("max(base + length(bin(sent))) FILTER (WHERE sent != 0) AS next_offset"),
        expr(
            "min(base + instr(reverse(bin(unsent)), '1') - 1) FILTER (WHERE unsent != 0) AS first_unpublished"
        ),
    )
    skipped_mask_sql = """CASE WHEN next_offset >= base + 64 THEN unsent
                     WHEN next_offset > base THEN unsent & ~shiftleft(-1L, int(next_offset - base)) ELSE 0L END"""
    joined = blocks.join(progress, list(PARTITION_KEY))
    return joined.groupBy(*progress.columns).agg(
        expr(f"sum(bit_count({skipped_mask_sql})) AS skipped")
    )


def compute_consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute consumer lag at each commit by counting records. Offsets have gaps, so subtracting them would be wrong.

    ``remaining`` counts records at or above the committed offset, ``backlog`` the subset already produced at commit
    time, and ``reread`` the records to be consumed again because the commit rewound the offset.
    """
    # Negate timestamps so that "produced by commit time" becomes a >= comparison, like the one on offsets.
    points = records.selectExpr(
        *PARTITION_KEY, "log_offset AS x", "-unix_micros(record_ts) AS y"
    ).distinct()
    corners = commits.selectExpr(
        *PARTITION_KEY,
        "next_offset AS x",
        f"""stack(2, struct(commit_id, true AS by_then), -unix_micros(committed_at),
                     struct(commit_id, false AS by_then), {-(2**63)}L) AS (corner_id, y)""",
    )
    counts = count_dominating(points, corners, PARTITION_KEY).groupBy(
        "corner_id.commit_id"
    )
    counts = counts.agg(
        expr("max(points) FILTER (WHERE NOT corner_id.by_then) AS remaining"),
        expr("max(points) FILTER (WHERE corner_id.by_then) AS backlog"),
    )
    commit_groups = OrderedGroups.profile(
        commits, ["group_id", *PARTITION_KEY], ["commit_id"]
    )
    commit_lag = commit_groups.keep(commits.join(counts, "commit_id"))
    commit_lag = commit_groups.scan(
        commit_lag, previous=running_max(struct("commit_id", "remaining")).before()
    )
    return commit_lag.selectExpr(
        "commit_id",
        "group_id",
        *PARTITION_KEY,
        "remaining",
        "backlog",
        "greatest(remaining - previous.remaining, 0) AS reread",
    )
