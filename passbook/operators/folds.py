"""Ordered folds in which each row depends on the exact result of the previous row.

Whether a withdrawal is accepted depends on all earlier decisions, and even a plain sum of doubles is
order-dependent. Slices of a hot group therefore cannot be aggregated independently and merged. They are
processed in three phases:

1. Slices are sorted in parallel, and the fold's input columns are serialized into Arrow buffers.
2. State is propagated through the buffers in order, recording only each slice's initial state. This is the only
   sequential phase. It sorts no input rows, holds one batch at a time and runs in passes of bounded size.
3. Slices are folded in parallel from their initial states, together with all non-hot groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, when

from passbook.operators.groups import SLICE_STRIDE, OrderedGroups
from passbook.sources.scratch import materialize

# Maximum number of rows per group that one task processes in a state propagation pass.
ROWS_PER_PASS_SETTING = "spark.passbook.relayLegRows"
_DEFAULT_ROWS_PER_PASS = 50_000_000

Arrays = dict[str, np.ndarray]
FoldResult = tuple[Arrays, dict]

# A step folds one Arrow batch, which holds one contiguous segment of rows per group:
#     step(starts, opening, **inputs) -> (outputs, closing)
# ``starts`` holds each segment's start index and ``opening`` its initial state. ``outputs`` has one value per
# row, and ``closing`` is the state after the batch's last row.
FoldStep = Callable[..., FoldResult]


def fold(
    groups: OrderedGroups,
    df: DataFrame,
    step: FoldStep,
    inputs: Mapping[str, Column],
    opening: Mapping[str, Column],
    output_schema: str,
    slice_states: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate rows, apply ``step`` to each group in order and add the columns in ``output_schema``.

    ``opening`` is each group's initial state. Only ``inputs``, which must not be null, are sent to Python.
    To skip state propagation, pass each hot slice's initial state in the ``_relayed`` column of ``slice_states``.
    """

    def fold_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        state = None
        for initial_states, values in batches:
            starts = np.flatnonzero(initial_states.is_valid())
            states = _struct_to_arrays(initial_states.take(starts))
            if not initial_states[0].is_valid:
                starts = np.append(0, starts)
                states = {
                    name: np.append(state[name], column)
                    for name, column in states.items()
                }
            results, state = step(starts, states, **_struct_to_arrays(values))
            yield pa.record_batch(results).to_struct_array()

    # The window that computes ``_opening`` determines the row order. Marking the UDF nondeterministic stops
    # the optimizer from pushing a later filter below it, which would remove rows from the fold's input.
    folded = arrow_udf(fold_batches, output_schema).asNondeterministic()(
        "_opening", "_inputs"
    )
    folded_df = _with_initial_state(
        groups, df, step, inputs, opening, slice_states
    ).withColumn("_folded", folded)
    return folded_df.selectExpr("* EXCEPT (_opening, _inputs, _folded)", "_folded.*")


def running_totals(
    groups: OrderedGroups,
    df: DataFrame,
    changes: Mapping[str, Column],
    opening: Mapping[str, Column],
) -> DataFrame:
    """Deduplicate rows and add ``<name>`` and ``<name>_before``: each total after and before the row's change.

    Changes are added sequentially from ``opening``, so doubles are bit-identical to the result of a loop.
    Apart from state propagation for hot groups, this is a window function and runs in the JVM.
    """
    initialized_df = _with_initial_state(groups, df, _sum_step, changes, opening)
    preceding_rows = groups.window().rowsBetween(Window.unboundedPreceding, -1)
    totals_before = {}
    for name in changes:
        seeded = expr(f"coalesce(_opening.{name} + _inputs.{name}, _inputs.{name})")
        totals_before[f"{name}_before"] = coalesce(
            col(f"_opening.{name}"), F.sum(seeded).over(preceding_rows)
        )
    totals_after = [f"{name}_before + _inputs.{name} AS {name}" for name in changes]
    return initialized_df.withColumns(totals_before).selectExpr(
        "* EXCEPT (_opening, _inputs)", *totals_after
    )


def segmented_count(
    starts: np.ndarray, opening: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return a running count of true values, restarting from ``opening`` at each segment. Used in fold steps."""
    counts = np.cumsum(mask)
    return counts + np.repeat(
        opening - counts[starts] + mask[starts], np.diff(starts, append=len(counts))
    )


def segmented_forward_fill(
    starts: np.ndarray, opening: np.ndarray, values: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Forward-fill each segment from rows where ``mask`` is true, defaulting to ``opening``. Used in fold steps."""
    values, is_valid = values.copy(), mask.copy()
    values[starts], is_valid[starts] = (
        np.where(mask[starts], values[starts], opening),
        True,
    )
    return values[np.maximum.accumulate(np.where(is_valid, np.arange(len(values)), 0))]


def _sum_step(starts: np.ndarray, opening: Arrays, **changes: np.ndarray) -> FoldResult:
    # ``cumsum`` adds left to right, whereas ``sum`` adds pairwise.
    return {}, {
        name: np.append(opening[name], change).cumsum()[-1]
        for name, change in changes.items()
    }


def _with_initial_state(
    groups: OrderedGroups,
    df: DataFrame,
    step: FoldStep,
    inputs: Mapping[str, Column],
    opening: Mapping[str, Column],
    slice_states: DataFrame | None = None,
) -> DataFrame:
    """Sort, deduplicate and add ``_inputs`` and ``_opening`` (a slice's initial state on its first row, else null)."""
    df = groups.distinct(df, mark_first="_first")
    df = df.withColumns(
        {
            "_inputs": _to_struct(inputs),
            "_opening": when(col("_first"), _to_struct(opening)),
        }
    )
    if groups.is_split:
        df = groups.join_slices(
            df,
            (
                _propagate_state(groups, df, step)
                if slice_states is None
                else slice_states
            ),
        )
        df = df.withColumn(
            "_opening", expr("if(_first, coalesce(_relayed, _opening), NULL)")
        )
    return df.drop("_first", "_relayed")


def _propagate_state(groups: OrderedGroups, df: DataFrame, step: FoldStep) -> DataFrame:
    """Return one row per hot slice with ``_relayed``, the state after all preceding slices of its group."""
    spark = df.sparkSession
    state_type = df.schema["_opening"].dataType.simpleString()
    slices_per_pass = max(
        1,
        int(spark.conf.get(ROWS_PER_PASS_SETTING, str(_DEFAULT_ROWS_PER_PASS)))
        // groups.slice_rows,
    )
    num_passes = -(-groups.most_slices // slices_per_pass)

    packed_df = groups.hot_rows(df).select(groups.slice, "_opening", "_inputs")
    packed_df = packed_df.mapInArrow(
        _pack_slices,
        f"slice bigint, pack_no bigint, opening {state_type}, inputs binary",
    )
    packed_df = packed_df.withColumn(
        "leg", expr(f"slice % {SLICE_STRIDE} div {slices_per_pass}")
    )
    if num_passes > 1:
        packed_df = materialize(packed_df, "relay", partition_by=["leg"])

    group_states: dict[int, dict] = {}
    initial_states = []
    for pass_no in range(num_passes):
        pass_df = packed_df.filter(col("leg") == pass_no).repartition(
            expr(f"slice div {SLICE_STRIDE}")
        )
        pass_df = pass_df.sortWithinPartitions("slice", "pack_no")
        run_pass = partial(_run_propagation_pass, step, dict(group_states))
        states = pass_df.mapInArrow(
            run_pass, f"slice bigint, opening {state_type}, closing {state_type}"
        ).toArrow()
        group_states |= {
            row["slice"] // SLICE_STRIDE: row["closing"]
            for row in states.sort_by("slice").to_pylist()
        }
        initial_states.append(
            states.select(["slice", "opening"]).rename_columns(
                [groups.slice, "_relayed"]
            )
        )
    return spark.createDataFrame(pa.concat_tables(initial_states))


def _pack_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_no, batch in enumerate(batches):
        slice_ids, initial_states, inputs = batch.columns
        starts = np.flatnonzero(np.diff(slice_ids.to_numpy(), prepend=-1))
        buffers = []
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            segment = pa.RecordBatch.from_struct_array(inputs[start:stop])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, segment.schema) as writer:
                writer.write_batch(segment)
            buffers.append(sink.getvalue().to_pybytes())
        columns = [
            slice_ids.take(starts),
            np.full(len(starts), batch_no),
            initial_states.take(starts),
            buffers,
        ]
        yield pa.record_batch(columns, names=["slice", "pack_no", "opening", "inputs"])


def _run_propagation_pass(
    step: FoldStep, reached: dict[int, dict], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slice_states: dict[int, dict] = {}
    for batch in batches:
        for slice_id, opening, packed in zip(
            batch["slice"].to_pylist(), batch["opening"].to_pylist(), batch["inputs"]
        ):
            group_id = slice_id // SLICE_STRIDE
            state = reached.get(group_id, opening)
            slice_state = slice_states.setdefault(
                slice_id, {"slice": slice_id, "opening": state}
            )
            values = _struct_to_arrays(
                pa.ipc.open_stream(packed.as_buffer())
                .read_next_batch()
                .to_struct_array()
            )
            _, closing = step(
                np.array([0]),
                {name: np.array([value]) for name, value in state.items()},
                **values,
            )
            slice_state["closing"] = reached[group_id] = closing
    if slice_states:
        state_type = batch.schema.field("opening").type
        schema = pa.schema(
            {"slice": pa.int64(), "opening": state_type, "closing": state_type}
        )
        yield pa.RecordBatch.from_pylist(list(slice_states.values()), schema)


def _to_struct(columns: Mapping[str, Column]) -> Column:
    return F.struct(*[column.alias(name) for name, column in columns.items()])


def _struct_to_arrays(struct: pa.StructArray) -> Arrays:
    return {
        field.name: column.to_numpy(zero_copy_only=False)
        for field, column in zip(struct.type, struct.flatten())
    }
