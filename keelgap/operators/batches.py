"""Handing sorted groups of rows to numpy inside tasks, many groups at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Arrays = dict[str, np.ndarray]

# Rows that a task works on at once, give or take one group.
CHUNK_ROWS = 250_000


def to_arrays(batch: pa.RecordBatch) -> Arrays:
    """The columns of a batch; null doubles become NaN."""
    return {
        name: batch[name].to_numpy(zero_copy_only=False) for name in batch.schema.names
    }


def take(arrays: Arrays, rows: slice | np.ndarray) -> Arrays:
    """Some rows of every column."""
    return {name: values[rows] for name, values in arrays.items()}


def concatenate(parts: Sequence[Arrays]) -> Arrays:
    """The rows of all parts, one after the other."""
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def group_bounds(arrays: Arrays, keys: Sequence[str]) -> np.ndarray:
    """The first row of each run of equal ``keys``, followed by the number of rows."""
    changes = np.any([arrays[key][1:] != arrays[key][:-1] for key in keys], axis=0)
    return np.flatnonzero(np.r_[True, changes, True])


def rechunk_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], chunk_rows: int = CHUNK_ROWS
) -> Iterator[Arrays]:
    """Regroup batches into chunks of about ``chunk_rows`` that split no run of equal ``keys``."""
    waiting, n_waiting = [], 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        waiting.append(to_arrays(batch))
        n_waiting += batch.num_rows
        if n_waiting >= chunk_rows:
            rows = concatenate(waiting)
            open_from = group_bounds(rows, keys)[-2]
            if open_from:
                yield take(rows, slice(open_from))
            waiting = [take(rows, slice(open_from, None))]
            n_waiting = n_waiting - open_from
    if waiting:
        yield concatenate(waiting)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    kernel: Callable[[Arrays, np.ndarray], Arrays],
    schema: str,
) -> DataFrame:
    """Shuffle and sort groups of bounded size, and apply ``kernel(rows, group bounds)`` to them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_by_group(batches, keys):
            yield pa.record_batch(kernel(chunk, group_bounds(chunk, keys)))

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(run, schema)
    )
