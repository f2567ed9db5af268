"""A job's output directory: Parquet tables with atomic multi-table commits.

Each commit writes to new subdirectories and then creates one empty marker file::

    <folder>/<table>/commit=<number>_<label>_<attempt>/part-*.parquet
    <folder>/_commits/<number>_<label>_<attempt>

Readers only see subdirectories that have a marker. A job that fails mid-write therefore leaves the last committed
version readable, and a retried batch cannot duplicate rows. Nothing is overwritten: a subdirectory with the suffix
``_since<number>`` supersedes the table's subdirectories from that commit onward. Only one job may write to an output
directory at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, desc, row_number, struct

from passbook.operators.joins import join_skewed, prefilter_by_keys
from passbook.sources import files
from passbook.sources.tables import (
    column_names,
    empty_table,
    read_parquet,
    restore_empty_strings,
)

# When an upserted table reaches this many versions, the most recent ones are compacted.
MAX_VERSIONS = 16
_SINCE = "_since"


@dataclass(frozen=True)
class Table:
    """The definition of an output table and its write mode.

    Rows are appended by default, or upserted if ``key`` is set. If ``index`` is set to a keyed table written in the
    same commit, new rows replace all existing rows for the keys that the commit upserts into that index.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    index: Table | None = None
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return column_names(self.schema)


class Store:
    """Manages the tables in one output directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._made: set[str] = set()

    def labels(self) -> set[str]:
        """Return the labels of all completed commits."""
        return {_parse_commit_label(name) for name in self._commits()}

    def has(self, label: str) -> bool:
        """Return whether a commit with this label has completed."""
        return label in self.labels()

    def first_commit(self) -> str:
        """Return the first commit's name, which uniquely identifies this store even if its directory is moved."""
        return self._commits()[0]

    @contextmanager
    def commit(self, label: str) -> Iterator[Commit]:
        """Open a commit that becomes visible if the block exits without an error."""
        if not label.replace("-", "").isalnum():
            raise ValueError(
                f"A commit label holds only letters, digits and hyphens, not {label!r}."
            )
        commit = Commit(
            self, label, f"{len(self._commits()):010d}_{label}_{uuid.uuid4().hex[:12]}"
        )
        yield commit
        files.create_marker(self.spark, f"{self.folder}/_commits/{commit.name}")
        for table in commit.upserted:
            if (
                _parse_commit_number(commit.name) + 1 >= MAX_VERSIONS
                and len(versions := self._versions(table)) >= MAX_VERSIONS
            ):
                self._merge(table, self._worth_merging(table, versions))

    def is_written(self, table: Table, since: str | None = None) -> bool:
        """Return whether any commit wrote to the table, optionally after the last commit labelled ``since``."""
        return any(
            _parse_commit_number(version) > self._last(since)
            for version in self._versions(table)[-1:]
        )

    def read(self, table: Table, since: str | None = None) -> DataFrame:
        """Read a snapshot of the table as of the last completed commit. Later commits do not affect the result.

        With ``since``, read only rows written after the last commit with that label; older versions are not scanned.
        """
        cutoff = self._last(since)
        df = self._current(
            table,
            [v for v in self._versions(table) if _parse_commit_number(v) > cutoff],
        )
        return (
            df if cutoff < 0 else df.filter(f"commit >= '{cutoff + 1:010d}'")
        ).select(*table.columns)

    def read_labelled(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but include the ``label`` of the commit that wrote each row."""
        df = self._current(table, self._versions(table))
        return df.selectExpr(*table.columns, "split_part(commit, '_', 2) AS label")

    def read_for(self, table: Table, batch_df: DataFrame, key: str) -> DataFrame:
        """Like :meth:`read`, but prefilter on the ``key`` values in ``batch_df`` before merging versions.

        The filter is best-effort, so rows with other keys may still be returned.
        """
        df = self._current(
            table,
            self._versions(table),
            lambda stored_df: prefilter_by_keys(stored_df, batch_df, key),
        )
        return df.select(*table.columns)

    def compact(self, table: Table) -> None:
        """Compact all versions of a table into one. Run this only while the table's job is stopped."""
        if versions := self._versions(table):
            self._merge(table, versions)

    def unused_folders(self, table: Table) -> list[str]:
        """List the directories that new readers do not need: failed attempts and superseded versions.

        They are safe to delete while the job is stopped.
        """
        active_dirs = {f"commit={version}" for version in self._versions(table)}
        table_dir = f"{self.folder}/{table.name}"
        return [
            f"{table_dir}/{name}"
            for name in files.list_names(self.spark, table_dir)
            if name not in active_dirs
        ]

    def release(self, *tables: Table) -> None:
        """Delete the tables' unused directories written by this instance. Those from earlier runs are retained."""
        for path in self._made & {
            path for table in tables for path in self.unused_folders(table)
        }:
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, path)
            fs.delete(hadoop_path, True)

    def _commits(self) -> list[str]:
        return files.list_names(self.spark, f"{self.folder}/_commits")

    def _last(self, label: str | None) -> int:
        return (
            max(
                (
                    _parse_commit_number(name)
                    for name in self._commits()
                    if _parse_commit_label(name) == label
                ),
                default=-1,
            )
            if label
            else -1
        )

    def _path(self, table: Table, version: str) -> str:
        return f"{self.folder}/{table.name}/commit={version}"

    def _write(self, table: Table, version: str, df: DataFrame) -> DataFrame:
        path = self._path(table, version)
        # Sort by key so that selective lookups can skip most Parquet pages.
        sorted_df = df.sortWithinPartitions(*table.key) if table.key else df
        sorted_df.write.partitionBy(*table.partition_by).parquet(path)
        self._made.add(path)
        return restore_empty_strings(
            read_parquet(self.spark, path, table.schema), table.partition_by
        )

    def _worth_merging(self, table: Table, versions: list[str]) -> list[str]:
        """Select recent versions to compact, stopping before one that is much larger than all later ones combined.

        This limits write amplification: a large old version is rewritten only after comparable data has been added.
        """
        sizes = [
            files.total_bytes(self.spark, self._path(table, version))
            for version in versions
        ]
        start_index = len(versions) - max(len(versions) // 4, 2)
        while start_index and sizes[start_index - 1] <= 2 * sum(sizes[start_index:]):
            start_index -= 1
        return versions[start_index:]

    def _merge(self, table: Table, versions: list[str]) -> None:
        merged_df = self._current(table, versions).selectExpr(
            *table.columns, "commit AS _written_by"
        )
        with self.commit("compact") as commit:
            self._write(
                table,
                f"{commit.name}{_SINCE}{_parse_first_commit_number(versions[0])}",
                merged_df,
            )

    def _versions(self, table: Table) -> list[str]:
        """List the table's committed versions that have not been superseded, oldest first."""
        commits = set(self._commits())
        versions: list[str] = []
        for name in files.list_names(self.spark, f"{self.folder}/{table.name}"):
            version = name.removeprefix("commit=")
            if version.partition(_SINCE)[0] in commits:
                while versions and _parse_commit_number(
                    versions[-1]
                ) >= _parse_first_commit_number(version):
                    versions.pop()
                versions.append(version)
        return versions

    def _current(
        self,
        table: Table,
        versions: list[str],
        wanted: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Merge ``versions`` on read and return the current rows, each with the ``commit`` that wrote it."""
        schema = f"{table.schema}, _written_by string, commit string"
        if not versions:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/{table.name}"
        )
        df = reader.parquet(*[self._path(table, version) for version in versions])
        df = wanted(restore_empty_strings(df, table.partition_by))
        # Compaction preserves each row's original commit, which is part of the join key with the index table.
        df = df.withColumn("commit", coalesce("_written_by", "commit"))
        if (
            table.index
            and (index_versions := self._versions(table.index)) != versions[:1]
        ):
            join_key = struct(*table.index.key, "commit").alias("_owner")
            index_df = self._current(table.index, index_versions, wanted).select(
                join_key
            )
            return join_skewed(
                df.select("*", join_key),
                index_df,
                "_owner",
                struct(*table.columns),
                "left_semi",
            )
        if table.key and len(versions) > 1:
            latest_first_window = Window.partitionBy(*table.key).orderBy(desc("commit"))
            df = df.withColumn("_age", row_number().over(latest_first_window)).filter(
                "_age = 1"
            )
        return df


@dataclass(frozen=True)
class Commit:
    """A set of writes that become visible atomically. Each table may be written at most once."""

    store: Store
    label: str
    name: str
    upserted: list[Table] = field(default_factory=list)

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Append or upsert ``df`` into the table and return the rows read back from the written files."""
        if table.key or table.index:
            self.upserted.append(table)
        return self.store._write(table, self.name, df.select(*table.columns))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Like :meth:`write`, but replace the table's entire contents. Only for tables without an index."""
        return self.store._write(
            table, f"{self.name}{_SINCE}0", df.select(*table.columns)
        )

    def write_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Run independent writes concurrently, since small sequential writes would underutilize the cluster."""
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.store.spark)(self.write), table, df
                )
                for table, df in dfs_by_table.items()
            ]
            return [future.result() for future in futures]


def read_input(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a plain Parquet table, or only the committed rows if ``path`` is a table in another job's store."""
    parent_dir, _, name = path.rstrip("/").rpartition("/")
    store = Store(spark, parent_dir)
    table = Table(name, schema)
    is_in_store = files.is_folder(
        spark, f"{parent_dir}/_commits"
    ) and not files.is_file(spark, path)
    if is_in_store and all(
        entry.startswith("commit=") for entry in files.list_names(spark, path)
    ):
        return store.read(table)
    return read_parquet(spark, path, schema)


def _parse_commit_number(name: str) -> int:
    return int(name.split("_")[0])


def _parse_commit_label(name: str) -> str:
    return name.split("_")[1]


def _parse_first_commit_number(version: str) -> int:
    """Return the number of the earliest commit that a version covers."""
    return int(version.partition(_SINCE)[2] or _parse_commit_number(version))
