"""Stateful scans over series of any length, where each row's output depends on earlier rows.

Tasks stream sorted rows and maintain a small state, so no series is held in memory.
A series split by its :class:`Sequencer` is scanned in parallel slices once each slice's entry
state is known. Entry states are resolved speculatively: each pass starts a slice from the exit
state of its predecessor in the previous pass. Most scans quickly become independent of their
initial state, so the passes converge, and the fixed point is exactly the sequential result.
A series that does not converge falls back to one sequential scan, with consecutive duplicates
removed, to record its entry states. States are never collected to the driver.
"""

import json
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lag, lit, struct

from keelgap.operators.batches import Arrays, concatenate, group_bounds, take, to_arrays
from keelgap.operators.sequencing import Sequencer
from keelgap.storage.workspace import IterationCheckpoint, materialise

# Nested lists of numbers; None at the start of a series.
State = list | None
# Takes consecutive rows of one series and the preceding state, which it must not mutate.
Step = Callable[[Arrays, State], tuple[Arrays, State]]

_SPECULATIVE_PASSES = 3
_STATE = "_state"
_NO_STATE = json.dumps(None)


class _SliceResult(NamedTuple):
    """Result for one chunk of slice ``key``: the slice's entry state, the output and the new state."""

    key: tuple[int, ...]
    entered: State
    output: Arrays
    state: State


def stateful_scan(
    df: DataFrame,
    sequencer: Sequencer,
    step: Step,
    schema: str,
    dedup_cols: Sequence[str],
) -> DataFrame:
    """Apply ``step`` to each series in order and return its output. Series keys must be integers.

    A row that matches the previous row on ``dedup_cols`` must leave the state unchanged.
    """
    df = sequencer.sliced(df)
    partition_cols = sequencer.partition
    entry_states = (
        _resolve_entry_states(sequencer.cut_rows(df), sequencer, step, dedup_cols)
        if sequencer.cuts
        else None
    )

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in _scan_batches(batches, partition_cols, step):
            yield pa.record_batch(concatenate([result.output for result in results]))

    return _partition_and_sort(df, sequencer, partition_cols, entry_states).mapInArrow(
        scan_partition, schema
    )


def _partition_and_sort(
    df: DataFrame,
    sequencer: Sequencer,
    shuffle_keys: Sequence[str],
    entry_states: DataFrame | None,
) -> DataFrame:
    """Repartition and sort rows. Entry states have null order columns, so sort first in a slice."""
    df = df.withColumn(_STATE, lit(None).cast("string"))
    if entry_states is not None:
        df = df.unionByName(entry_states, allowMissingColumns=True)
    return df.repartition(*shuffle_keys).sortWithinPartitions(
        *sequencer.partition, *sequencer.order
    )


def _scan_batches(
    batches: Iterable[pa.RecordBatch],
    partition_cols: Sequence[str],
    step: Step,
    onward: bool = False,
) -> Iterator[list[_SliceResult]]:
    """Yield the results of each batch. With ``onward``, state carries across a series' slices."""
    entry_states = {}
    current_key = ()
    entry_state = None
    state = None
    for batch in batches:
        for state_row in batch.filter(batch[_STATE].is_valid()).to_pylist():
            entry_states[tuple(state_row[name] for name in partition_cols)] = (
                json.loads(state_row[_STATE])
            )
        data_rows = batch.filter(batch[_STATE].is_null()).drop_columns(_STATE)
        if data_rows.num_rows == 0:
            continue
        arrays, results = to_arrays(data_rows), []
        for start, end in pairwise(group_bounds(arrays, partition_cols)):
            key = tuple(int(arrays[name][start]) for name in partition_cols)
            if key != current_key:
                carry_state = onward and key[:-1] == current_key[:-1]
                entry_state = state = (
                    state if carry_state else entry_states.pop(key, None)
                )
                current_key = key
            output, state = step(take(arrays, slice(start, end)), state)
            results.append(_SliceResult(key, entry_state, output, state))
        yield results


def _resolve_entry_states(
    split_rows: DataFrame, sequencer: Sequencer, step: Step, dedup_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact entry state of every slice."""
    keys = list(sequencer.keys)
    partition_cols = sequencer.partition
    prev_values = lag(struct(*dedup_cols)).over(
        Window.partitionBy(*partition_cols).orderBy(*sequencer.order)
    )
    flagged = split_rows.withColumn(
        "_repeats", prev_values.eqNullSafe(struct(*dedup_cols))
    )
    deduplicated = materialise(
        flagged.filter("NOT _repeats").drop("_repeats"), "slices"
    )

    # Assume a slice that left one entry state unchanged will also leave another unchanged.
    latest_change = F.last(expr("nullif(exited, entered)"), ignorenulls=True)
    propagated_state = coalesce(
        latest_change.over(sequencer.earlier_slices()), lit(_NO_STATE)
    )
    checkpoint = IterationCheckpoint("slice-states")
    entry_states = None
    for _ in range(_SPECULATIVE_PASSES):
        boundary_states = _compute_boundary_states(
            _partition_and_sort(deduplicated, sequencer, partition_cols, entry_states),
            partition_cols,
            step,
        )
        speculative_states = checkpoint.store(boundary_states).withColumn(
            _STATE, propagated_state
        )
        entry_states = speculative_states.select(*partition_cols, _STATE)
        unconverged_keys = (
            speculative_states.filter(f"entered != {_STATE}").select(*keys).distinct()
        )
        if unconverged_keys.isEmpty():
            return entry_states

    fallback_rows = _partition_and_sort(
        deduplicated.join(unconverged_keys, keys, "left_semi"), sequencer, keys, None
    )
    fallback_states = _compute_boundary_states(
        fallback_rows, partition_cols, step, onward=True
    ).select(*partition_cols, "entered")
    return checkpoint.store(
        entry_states.join(unconverged_keys, keys, "left_anti").union(fallback_states)
    )


def _compute_boundary_states(
    sorted_df: DataFrame,
    partition_cols: Sequence[str],
    step: Step,
    onward: bool = False,
) -> DataFrame:
    """Return each slice's entry and exit states as the JSON columns ``entered`` and ``exited``."""

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = chain.from_iterable(
            _scan_batches(batches, partition_cols, step, onward)
        )
        for key, slice_results in groupby(results, lambda result: result.key):
            [last] = deque(slice_results, maxlen=1)
            values = (*key, json.dumps(last.entered), json.dumps(last.state))
            yield pa.record_batch(
                [[value] for value in values], [*partition_cols, "entered", "exited"]
            )

    key_schema = ", ".join(f"{name} long" for name in partition_cols)
    return sorted_df.mapInArrow(
        scan_partition, f"{key_schema}, entered string, exited string"
    )
