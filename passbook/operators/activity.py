"""Account activity windows and alert delivery.

A command opens a fixed-length activity window for its account. Unlike a session window, it is not extended by the
commands inside it; the first command at or after its end opens the next one. Only active accounts receive alerts.

Each window's start depends on all earlier windows, but a slice of a hot account has few possible entry points: the
commands within its first window length. Nearly all of them lead to the same last window, and after a gap of one
window length all do. Slices therefore compute their entry-to-exit transitions in parallel, and only those
transitions are chained sequentially.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from passbook import defaults
from passbook.functions import clock
from passbook.operators.folds import Arrays, FoldResult, fold
from passbook.operators.groups import SLICE_STRIDE, OrderedGroups, running_sum
from passbook.sources.scratch import materialize

_NO_WINDOW_START = -(2**62)


def find_windows(
    commands: DataFrame,
    seconds: float = defaults.ACTIVITY_WINDOW_SECONDS,
    accounts: OrderedGroups | None = None,
    prior_window_start: Column | None = None,
) -> DataFrame:
    """Return each account's activity windows with ``window_start``, ``window_end``, ``command_count`` and ``last_ts``.

    ``prior_window_start`` is the start of a window that the account opened before these commands, if any.
    """
    accounts = accounts or OrderedGroups.profile(
        commands, ["account_no"], ["ts", "seq"]
    )
    initial_start = (
        lit(_NO_WINDOW_START)
        if prior_window_start is None
        else coalesce(unix_micros(prior_window_start), lit(_NO_WINDOW_START))
    )
    length = _window_length_micros(seconds)
    slice_states = None
    if accounts.is_split:
        transitions = compute_slice_transitions(
            accounts, commands, seconds, initial_start
        ).repartition(expr(f"slice div {SLICE_STRIDE}"))
        schema = f"{accounts.slice} bigint, _relayed struct<opened: bigint>"
        slice_states = transitions.sortWithinPartitions("slice").mapInArrow(
            partial(_chain_slice_transitions, length), schema
        )
    inputs = {"at": unix_micros("ts")}
    opening = {"opened": initial_start}
    assigned = fold(
        accounts,
        commands,
        partial(_assign_windows, length),
        inputs,
        opening,
        "opened bigint",
        slice_states,
    )
    windows = assigned.groupBy(
        "account_no", timestamp_micros("opened").alias("window_start")
    )
    windows = windows.agg(
        count("*").alias("command_count"), F.max("ts").alias("last_ts")
    )
    window_end = clock.add_seconds("window_start", seconds).alias("window_end")
    return windows.select(
        "account_no", "window_start", window_end, "command_count", "last_ts"
    )


def compute_slice_transitions(
    accounts: OrderedGroups,
    commands: DataFrame,
    seconds: float = defaults.ACTIVITY_WINDOW_SECONDS,
    initial_start: Column | None = None,
) -> DataFrame:
    """Return the transitions of each hot ``slice`` as the parallel arrays ``entries`` and ``exits``.

    Each exit is the start of the slice's last window, paired with the latest entry time that leads to it.
    """
    length = _window_length_micros(seconds)

    def summarise_slice(table: pa.Table) -> pa.Table:
        times = np.sort(table["at"].to_numpy())
        next_idx = times.searchsorted(times + length)
        last_idx = np.where(next_idx < len(times), next_idx, np.arange(len(times)))
        while (last_idx != (jumped_idx := last_idx[last_idx])).any():
            last_idx = jumped_idx
        exits = times[last_idx[: next_idx[0] + 1]]
        latest_entry_idx = np.flatnonzero(np.diff(exits, append=_NO_WINDOW_START))
        summary = table.select(["slice", "opened"])[:1].append_column(
            "entries", pa.array([times[latest_entry_idx]])
        )
        return summary.append_column("exits", pa.array([exits[latest_entry_idx]]))

    initial_start = lit(_NO_WINDOW_START) if initial_start is None else initial_start
    hot_commands = accounts.hot_rows(commands).select(
        accounts.slice, unix_micros("ts"), initial_start
    )
    schema = "slice bigint, opened bigint, entries array<bigint>, exits array<bigint>"
    return (
        hot_commands.toDF("slice", "at", "opened")
        .groupBy("slice")
        .applyInArrow(summarise_slice, schema)
    )


def deliver_alerts(
    windows: DataFrame,
    alerts: DataFrame,
    seconds: float = defaults.ACTIVITY_WINDOW_SECONDS,
) -> DataFrame:
    """Return one row per alert and containing window: the window's columns, ``alert_id``, ``alert_ts`` and ``msg``.

    Time is split into buckets of one window length. A window that contains an alert starts in the alert's bucket or
    the previous one, so the range join becomes an equi-join.
    """
    length = _window_length_micros(seconds)
    bucket = clock.period_index("ts", length)
    bucketed_alerts = alerts.select(
        "alert_id",
        col("ts").alias("alert_ts"),
        "msg",
        explode(array(bucket - 1, bucket)),
    )
    joined = windows.withColumn("_slot", clock.period_index("window_start", length))
    joined = joined.join(bucketed_alerts.withColumnRenamed("col", "_slot"), "_slot")
    return joined.filter(
        f"unix_micros(alert_ts) - unix_micros(window_start) BETWEEN 0 AND {length - 1}"
    ).drop("_slot")


def count_alert_reach(
    commands: DataFrame,
    alerts: DataFrame,
    seconds: float = defaults.ACTIVITY_WINDOW_SECONDS,
) -> DataFrame:
    """For each alert, count the accounts ``known`` at its time, those it ``reached`` and those that ``missed`` it.

    A sweep line over time keeps running account counts, which avoids materializing individual deliveries.
    """
    first_seen = (
        commands.groupBy("account_no")
        .agg(F.min("ts").alias("ts"))
        .selectExpr("ts", "1 AS born", "0 AS woke")
    )
    activity_deltas = find_windows(commands, seconds).selectExpr(
        "stack(2, window_start, 0, 1, window_end, 0, -1)"
    )
    deltas = (
        first_seen.union(activity_deltas)
        .groupBy("ts")
        .agg(F.sum("born").alias("born"), F.sum("woke").alias("woke"))
    )
    alert_events = alerts.selectExpr("ts", "0L AS born", "0L AS woke", "alert_id")
    # Delta rows have a null alert_id and sort first, so an alert's counts include all changes at its own timestamp.
    timeline = materialize(
        deltas.unionByName(alert_events, allowMissingColumns=True), "sweep"
    )
    running_counts = OrderedGroups.profile(timeline, [], ["ts", "alert_id"]).scan(
        timeline, known=running_sum(col("born")), reached=running_sum(col("woke"))
    )
    return running_counts.filter("alert_id IS NOT NULL").selectExpr(
        "alert_id", "ts AS alert_ts", "known", "reached", "known - reached AS missed"
    )


def hourly_peak_concurrency(windows: DataFrame) -> DataFrame:
    """Return, per UTC hour, the number of windows ``opened``, the ``peak`` concurrency and when it first occurred."""
    last_instant = expr("timestamp_micros(unix_micros(window_end) - 1)")
    hours = sequence(
        clock.period_index("window_start", clock.HOUR),
        clock.period_index(last_instant, clock.HOUR),
    )
    # Explode each window into one row per hour, clipped to the hour's start, so hours can be scanned independently.
    deltas = windows.withColumn("hour", explode(hours)).selectExpr(
        "hour",
        f"""stack(2, greatest(unix_micros(window_start), hour * {clock.HOUR}), 1,
                     int(unix_micros(window_start) >= hour * {clock.HOUR}),
                     unix_micros(window_end), -1, 0) AS (at, change, opened)""",
    )
    deltas = deltas.groupBy("hour", "at").agg(
        F.sum("change").alias("change"), F.sum("opened").alias("opened")
    )
    deltas = materialize(deltas, "sweep")
    running_counts = OrderedGroups.profile(deltas, ["hour"], ["at"]).scan(
        deltas, active=running_sum(col("change"))
    )
    peaks = running_counts.groupBy("hour").agg(
        F.sum("opened").alias("opened"),
        expr("max(struct(active, -at AS earliness)) AS highest"),
    )
    return peaks.selectExpr(
        f"timestamp_micros(hour * {clock.HOUR}) AS hour_start",
        "opened",
        "highest.active AS peak",
        "timestamp_micros(-highest.earliness) AS peak_at",
    )


def _window_length_micros(seconds: float) -> int:
    micros = round(seconds * clock.SECOND)
    if micros < 1:
        raise ValueError("An account must stay active for at least a microsecond.")
    return micros


def _chain_slice_transitions(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's initial state, in order: the start of the last window opened before it."""
    last_window_starts: dict[int, int] = {}
    for batch in batches:
        initial_states = []
        for slice_id, initial_start, entries, exits in zip(*batch.columns):
            account_idx = slice_id.as_py() // SLICE_STRIDE
            initial_states.append(
                {
                    "opened": last_window_starts.setdefault(
                        account_idx, initial_start.as_py()
                    )
                }
            )
            entry_idx = entries.values.to_numpy().searchsorted(
                last_window_starts[account_idx] + length
            )
            if entry_idx < len(exits):
                last_window_starts[account_idx] = exits[entry_idx].as_py()
        yield pa.record_batch(
            {"slice": batch["slice"], "opening": pa.array(initial_states)}
        )


def _assign_windows(
    length: int, starts: np.ndarray, opening: Arrays, at: np.ndarray
) -> FoldResult:
    """Assign commands to windows for all accounts at once, by pointer jumping from the start of each burst."""
    account_idx = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(at)))
    window_starts = opening["opened"][account_idx]
    unassigned_idx = np.flatnonzero(at >= window_starts + length)
    times = at[unassigned_idx]
    # Count every long gap and account boundary as one window length, so a single search covers all accounts.
    gaps = np.where(
        np.diff(account_idx[unassigned_idx], prepend=-1),
        length,
        np.minimum(np.diff(times, prepend=0), length),
    )
    compressed_times = np.cumsum(gaps)
    next_idx = np.append(
        compressed_times.searchsorted(compressed_times + length), len(unassigned_idx)
    )
    is_start = np.append(gaps == length, True)
    while not is_start[next_idx[is_start]].all():
        is_start[next_idx[is_start]] = True
        next_idx = next_idx[next_idx]
    window_starts[unassigned_idx] = times[
        np.maximum.accumulate(
            np.where(is_start[:-1], np.arange(len(unassigned_idx)), 0)
        )
    ]
    return {"opened": window_starts}, {"opened": window_starts[-1]}
