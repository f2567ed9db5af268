"""Skew-tolerant ordered processing within groups.

A window over ``account_no`` sends all of an account's rows to one task, and one account may hold a third of the
table. :class:`OrderedGroups` detects such hot groups by sampling and splits each into *slices*: contiguous ranges
of its sort key, each smaller than a shuffle partition. Rows are then shuffled by group and slice. Each slice needs
only one row of state from the preceding slices, so the number of state rows is bounded by the slice count, which
is limited by the shuffle partition count regardless of data volume.

Non-hot groups have one slice each, and without hot groups the plan is a plain window. Slice boundaries only affect
load balancing, never the results.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from passbook.operators.joins import estimated_bytes
from passbook.operators.search import count_at_most
from passbook.sources.scratch import materialize

# Groups of up to this many rows are never worth splitting.
MIN_HOT_ROWS_SETTING = "spark.passbook.minHotGroupRows"
_DEFAULT_MIN_HOT_ROWS = 32_768

# Sampling is skipped if the input is too small to hold a hot group at this many bytes per row.
_MIN_ROW_BYTES = 8

# Slices are hash-partitioned, so they must be small to balance the load. Together with the cap on the partition
# count, this limits everything that is collected or broadcast to about 320,000 entries.
_SLICES_PER_PARTITION = 16
_MAX_PARTITIONS = 20_000
_SAMPLES_PER_SLICE = 8

# Slice IDs: 0 for a non-hot group; IDs of the k-th hot group (1-based) start at k * SLICE_STRIDE.
SLICE_STRIDE = 1 << 32

_instance_counter = itertools.count()


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the current and preceding rows. ``merge`` combines the partial results of two row ranges."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    last_row: int = Window.currentRow

    def before(self) -> RunningAggregate:
        """Return the same aggregate excluding the current row; it is null on a group's first row."""
        return replace(self, last_row=-1)


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum of integers. For doubles, use :func:`passbook.operators.folds.running_totals`."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Return a running count of all rows, or of those matching ``condition``."""
    return running_sum(lit(1) if condition is None else when(condition, 1).otherwise(0))


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum. For a struct that starts with the sort columns, this is the latest value."""
    return RunningAggregate(value, F.max, greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order``. Rows that match on both are treated as duplicates.

    A profile can be reused for any DataFrame with these columns, and successive steps share one shuffle and sort::

        accounts = OrderedGroups.profile(journal, ["account_no"], ["journal_seq"])
        numbered = accounts.scan(accounts.distinct(journal), event_no=running_count())

    ``cuts`` has one row of slice boundaries per hot group, or is None without hot groups. ``most_slices`` is the
    slice count of the largest group and ``slice_rows`` the typical slice size. ``piled_copies`` is true if the
    duplicates of a single row fill a slice. ``slice`` is the name of the slice ID column added by :meth:`tag`.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    most_slices: int = 1
    slice_rows: int = 0
    piled_copies: bool = False
    slice: str = field(default_factory=lambda: f"_slice_{next(_instance_counter)}")

    @classmethod
    def profile(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Sample ``df`` and compute slice boundaries for every group larger than a shuffle partition.

        Without keys the whole table is one group, which is always hot.
        """
        keys, order_by = tuple(keys), tuple(order_by)
        if keys and estimated_bytes(df) < _MIN_ROW_BYTES * _get_min_hot_rows(df):
            return cls(keys, order_by)
        hot_groups = _collect_as_arrow(_profile_hot_groups(df, keys, order_by))
        if not hot_groups.num_rows:
            return cls(keys, order_by)
        first_slice_ids = pa.array(
            [SLICE_STRIDE * (k + 1) for k in range(hot_groups.num_rows)], pa.int64()
        )
        boundaries = hot_groups.drop_columns(["piled", "rate"]).append_column(
            "_first_slice", first_slice_ids
        )
        return cls(
            keys,
            order_by,
            cuts=df.sparkSession.createDataFrame(boundaries),
            most_slices=pc.max(pc.list_value_length(hot_groups["_cuts"])).as_py() + 1,
            slice_rows=round(
                _SAMPLES_PER_SLICE / (pc.max(hot_groups["rate"]).as_py() or 1)
            ),
            piled_copies=pc.any(hot_groups["piled"]).as_py(),
        )

    @property
    def is_split(self) -> bool:
        """Whether any group has multiple slices."""
        return self.most_slices > 1

    @property
    def partitioning(self) -> list[str]:
        """The columns that tagged rows are shuffled by."""
        return [*self.keys] if self.cuts is None else [*self.keys, self.slice]

    def window(self, descending: bool = False) -> WindowSpec:
        """Return the ordered window over one slice of tagged rows."""
        return Window.partitionBy(*self.partitioning).orderBy(
            *map(desc if descending else asc, self.order)
        )

    def tag(self, df: DataFrame) -> DataFrame:
        """Add the slice ID column, unless it already exists or there are no hot groups."""
        if self.cuts is None or self.slice in df.columns:
            return df
        if self.piled_copies:
            # Duplicates of one row cannot be split across slices, so deduplicate on the map side first.
            df = materialize(deduplicate_rows(df), "distinct")
        sort_key = expr(_place(self.order))
        indexed_df = count_at_most(
            self._with_cuts(df), "_cuts", sort_key, self.most_slices - 1, "_passed"
        )
        # Rows already partitioned by the keys alone would satisfy a window over keys and slice, so Spark would leave
        # each hot group in one task. A generator emits the keys as new columns with unknown partitioning.
        partition_exprs = ", ".join(
            [*self.keys, f"coalesce(_first_slice + _passed, 0) AS {self.slice}"]
        )
        non_key_cols = [name for name in df.columns if name not in self.keys]
        return indexed_df.selectExpr(
            *non_key_cols, f"inline(array(struct({partition_exprs})))"
        ).select(*df.columns, self.slice)

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the tagged rows of hot groups."""
        return self.tag(df).filter(col(self.slice) > 0)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if hot groups would cause the next step to read it twice."""
        return materialize(df, "slices") if self.is_split else df

    def distinct(
        self, df: DataFrame, descending: bool = False, mark_first: str | None = None
    ) -> DataFrame:
        """Deduplicate using the sort that later steps already need; optionally flag each slice's first row."""
        sort_key = expr(_place(self.order))
        df = self.tag(df).withColumn(
            "_previous", lag(sort_key).over(self.window(descending))
        )
        df = df.filter(~sort_key.eqNullSafe(col("_previous")))
        return (
            df.withColumn(mark_first, isnull("_previous")) if mark_first else df
        ).drop("_previous")

    def lookup(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join a table with one row per group. A hot group's row is replicated per slice to salt the join."""
        if self.cuts is not None:
            slices = "if(_cuts IS NULL, array(0L), sequence(_first_slice, _first_slice + size(_cuts)))"
            lookup_df = self._with_cuts(lookup_df).selectExpr(
                *lookup_df.columns, f"explode({slices}) AS {self.slice}"
            )
        return self.tag(df).join(lookup_df, self.partitioning, how)

    def scan(
        self, df: DataFrame, descending: bool = False, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates over whole groups by merging per-slice windows with the preceding slices' totals."""
        df, window = self.tag(df), self.window(descending)
        scanned_df = df.withColumns(
            {
                name: agg.aggregate(agg.value).over(
                    window.rowsBetween(Window.unboundedPreceding, agg.last_row)
                )
                for name, agg in aggregates.items()
            }
        )
        if not self.is_split:
            return scanned_df

        totals = self.hot_rows(df).groupBy(self.slice)
        totals = totals.agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        group_window = Window.partitionBy(expr(f"{self.slice} div {SLICE_STRIDE}"))
        group_window = group_window.orderBy(
            desc(self.slice) if descending else self.slice
        )
        preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix = struct(
            *[
                agg.aggregate(col(name)).over(preceding).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        scanned_df = self.join_slices(
            scanned_df, totals.select(self.slice, prefix.alias("_carried"))
        )
        merged = {
            name: agg.merge(col(f"_carried.{name}"), col(name))
            for name, agg in aggregates.items()
        }
        return scanned_df.withColumns(merged).drop("_carried")

    def join_slices(self, df: DataFrame, per_slice_df: DataFrame) -> DataFrame:
        """Broadcast-join a table with at most one row per hot slice. The table is evaluated eagerly, once."""
        if not per_slice_df.isLocal():
            per_slice_df = df.sparkSession.createDataFrame(
                _collect_as_arrow(per_slice_df)
            )
        return df.join(broadcast(per_slice_df), self.slice, "left")

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        if self.keys:
            join_condition = expr(
                " AND ".join(f"{key} <=> _group.{key}" for key in self.keys)
            )
            return df.join(broadcast(self.cuts), join_condition, "left")
        return df.withColumns(
            {
                "_cuts": self.cuts.select("_cuts").scalar(),
                "_first_slice": lit(SLICE_STRIDE),
            }
        )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], index_col: str
) -> DataFrame:
    """Number each group's rows from 0 without gaps. With no keys, number the whole table."""
    groups = OrderedGroups.profile(df, keys, order_by)
    return (
        groups.scan(df, **{index_col: running_count()})
        .withColumn(index_col, col(index_col) - 1)
        .drop(groups.slice)
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop duplicate rows using map-side aggregation.

    Doubles are excluded from the grouping, which would normalize -0.0 to 0.0, so the other columns must identify a row.
    """
    return df.dropDuplicates([name for name, dtype in df.dtypes if dtype != "double"])


def _profile_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each hot group's sorted boundaries (``_cuts``), sampling ``rate`` and duplicate-boundary flag (``piled``).

    The sample is capped at a fixed number of rows per shuffle partition, so a group with more samples than that is
    larger than a partition. Each row gets a random bucket and value, and each bucket keeps its lowest values.
    """
    spark = df.sparkSession
    samples_per_partition = _SLICES_PER_PARTITION * _SAMPLES_PER_SLICE
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
        4,
    )
    max_sample_rate = samples_per_partition / _get_min_hot_rows(df)
    sample_df = (
        df.selectExpr(*keys, *order_by, "rand(1) AS _ticket")
        .filter(f"_ticket < {max_sample_rate}D")
        .selectExpr(
            "*",
            f"pmod(xxhash64(_ticket), {min(num_partitions, _MAX_PARTITIONS)}) AS _lot",
        )
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY _lot ORDER BY _ticket) AS _drawn"
        )
        .filter(f"_drawn <= {samples_per_partition}")
    )
    sorted_samples = f"sort_array(collect_list({_place(order_by)}))"
    groups = sample_df.groupBy([struct(*keys).alias("_group")] if keys else []).agg(
        expr(
            f"filter({sorted_samples}, (place, i) -> (i + 1) % {_SAMPLES_PER_SLICE} = 0) AS _cuts"
        ),
        expr("max(_ticket) AS rate"),
    )
    groups = groups.selectExpr(
        "*", "size(filter(_cuts, (cut, i) -> cut <=> get(_cuts, i - 1))) > 0 AS piled"
    )
    return groups.filter(f"size(_cuts) >= {_SLICES_PER_PARTITION}") if keys else groups


def _get_min_hot_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS))
    )


def _collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect a table with one row per hot group or slice. Arrow needs the fields of a null struct to be nullable."""
    return df.selectExpr(
        *[f"cast({name} AS {dtype}) AS {name}" for name, dtype in df.dtypes]
    ).toArrow()


def _place(order_by: Sequence[str]) -> str:
    """Return a sort key expression for the given columns. A single column compares faster without a struct."""
    return order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
