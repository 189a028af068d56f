"""Small numpy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task works on at once, give or take one document.
CHUNK_BYTES = 2**21

# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit words after which every bit depends on all the others."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """``0 .. length - 1`` for each of the ``lengths``, one after the other."""
    return concat_ranges(0, lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start .. start + length - 1`` for each pair, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """The number of its run for every element of some consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the columns differs from the position before."""
    changes = np.ones(len(columns[0]), bool)
    changes[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(changes)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose weights, but for the last one, add up to less than ``limit``."""
    firsts = find_run_starts(lengths_to_offsets(weights)[:-1] // limit).tolist()
    for first, last in zip(firsts, [*firsts[1:], len(weights)], strict=False):
        yield slice(first, last)


def chunk_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches into ones of about ``limit`` bytes in a column without nulls."""
    for batch in batches:
        for rows in slice_by_weight(pc.binary_length(batch[column]).to_numpy(), limit):
            yield batch[rows]
            pa.default_memory_pool().release_unused()  # Arrow would hold on to it between tasks.


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some texts, one after the other, and the bounds of each text in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every position up to the end, the next eight bytes as a little-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``."""
    words = sliding_uint64(data)
    hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
    unfinished, done = np.arange(len(starts)), 0
    while len(unfinished):
        left = lengths[unfinished] - done
        surplus_bits = (8 * np.maximum(8 - left, 0)).astype(np.uint64)
        word = words[starts[unfinished] + done] << surplus_bits
        hashes[unfinished] = mix64(hashes[unfinished] ^ word)
        unfinished, done = unfinished[left > 8], done + 8
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    data, bounds = flatten_bytes(strings)
    return hash_spans(data, bounds[:-1], np.diff(bounds))


def find_token_spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """The starts and lengths of the runs of ``inside`` bytes, and how many runs each text has."""
    continues = np.zeros(len(inside) + 1, bool)
    np.logical_and(inside[1:], inside[:-1], out=continues[1:-1])
    continues[bounds] = False
    starts = np.flatnonzero(inside & ~continues[:-1])
    lengths = np.flatnonzero(inside & ~continues[1:]) + 1 - starts
    return starts, lengths, np.diff(np.searchsorted(starts, bounds))


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Which bytes are not ASCII white space."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values`` as an Arrow column."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of :func:`lists`; a null list is empty."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    return pc.list_flatten(column).to_numpy(), lengths


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches so that none is empty and none splits a run of equal ``key``."""
    waiting = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*waiting, batch])
        open_from = find_run_starts(rows[key].to_numpy())[-1]
        if open_from:
            yield rows[:open_from]
        waiting = [rows[open_from:]]
    yield from waiting


def deduplicate_within_runs(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each of some consecutive runs in place; return its distinct values and their number."""
    for first, last in pairwise(lengths_to_offsets(lengths).tolist()):
        values[first:last].sort()
    run = parent_indices(lengths)
    distinct = find_run_starts(run, values)
    return values[distinct], np.bincount(run[distinct], minlength=len(lengths))
