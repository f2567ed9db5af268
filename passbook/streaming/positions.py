"""Consumer group offsets, stored in a commits table that other jobs can resume from or report on."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from passbook import schemas
from passbook.sources.log import Offsets
from passbook.sources.store import Commit, Store, Table, read_input
from passbook.sources.tables import local_table

# A copy of the offset commits that a job started from, followed by its own.
COMMITS = Table("commits", schemas.OFFSET_COMMITS)

_GROUP_PARTITION_KEY = ["group_id", *schemas.PARTITION_KEY]


def copy_commits(commit: Commit, commits_path: str) -> None:
    """Initialize the commits table from ``commits_path`` as part of the store's ``start`` commit."""
    commit.write(
        COMMITS, read_input(commit.store.spark, commits_path, schemas.OFFSET_COMMITS)
    )


def get_group_progress(store: Store) -> DataFrame:
    """Return the ``start_offset`` (if any) and the latest ``commit_id`` and offset per group and partition.

    The latest commit takes precedence even if an earlier one has a higher offset.
    """
    commits = store.read_labelled(COMMITS).groupBy(_GROUP_PARTITION_KEY)
    return commits.agg(
        expr(
            "max_by(next_offset, commit_id) FILTER (WHERE label = 'start') AS start_offset"
        ),
        F.max("commit_id").alias("commit_id"),
        max_by("next_offset", "commit_id").alias("next_offset"),
    )


class GroupOffsets:
    """Per-partition ``start`` and ``next`` offsets for the given consumer groups, held in memory while a job runs."""

    def __init__(self, store: Store, groups: Sequence[str]) -> None:
        self.start: dict[str, Offsets] = {group: {} for group in groups}
        self.next: dict[str, Offsets] = {group: {} for group in groups}
        self._last_id = -1
        if not store.is_written(COMMITS):
            return
        self._last_id = (
            store.read(COMMITS).agg(expr("coalesce(max(commit_id), -1)")).first()[0]
        )
        for row in (
            get_group_progress(store)
            .filter(col("group_id").isin(list(groups)))
            .collect()
        ):
            self.next[row.group_id][row.topic, row.log_partition] = row.next_offset
            if row.start_offset is not None:
                self.start[row.group_id][
                    row.topic, row.log_partition
                ] = row.start_offset

    def save(
        self, commit: Commit, next_offsets: Iterable[tuple[str, str, int, int]]
    ) -> None:
        """Commit each ``(group, topic, partition, next_offset)`` tuple under a new, increasing ``commit_id``."""
        now = datetime.now(timezone.utc)
        rows = [
            (commit_id, *position, now)
            for commit_id, position in enumerate(
                sorted(next_offsets), self._last_id + 1
            )
        ]
        if rows:
            commit.write(COMMITS, local_table(commit.store.spark, COMMITS.schema, rows))
        self._last_id += len(rows)
        for _, group, topic, partition, offset, _ in rows:
            self.next[group][topic, partition] = offset
