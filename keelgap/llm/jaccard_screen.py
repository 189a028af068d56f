"""Lossless prefilter for the Jaccard join that rules out sets with no possible match.

If two sets match, their k-th common shingle lies within the first ``size - overlap + k`` shingles
of each. A set's *sample* is its classic prefix extended by a few shingles, so the samples of
matching sets must have several shingles in common. This check eliminates most of a corpus, at the
cost of shuffling a quarter of its shingles, packed into arrays.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelgap.llm import arrays
from keelgap.llm.shingles import SimilarityConfig

_SHINGLES_PER_BUCKET = 2**19
_SHINGLES_PER_BATCH = 2**20
# A sample extends the classic prefix by the required overlap divided by this value, rounded up.
_PREFIX_EXTENSION = 10
_MULTIPLE_NODES = -1


def sample_shingles(
    shingles: np.ndarray, sizes: np.ndarray, similarity: SimilarityConfig
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each sorted set's sample and the maximum number of unshared shingles allowed in it."""

    def get_extension_lengths(set_sizes: np.ndarray) -> np.ndarray:
        return -(-similarity.least_overlap(set_sizes) // _PREFIX_EXTENSION)

    min_overlap = similarity.least_overlap(sizes)
    lengths = sizes - min_overlap + get_extension_lengths(sizes)
    prefixes = shingles[
        arrays.concat_ranges(arrays.lengths_to_offsets(sizes)[:-1], lengths)
    ]
    # A matching set has at least ``min_overlap`` shingles, and the shorter extension applies.
    return arrays.to_list_array(prefixes, lengths), lengths - get_extension_lengths(
        min_overlap
    )


def count_unshared(sets: DataFrame, n_shingles: int) -> DataFrame:
    """Count the ``unshared`` shingles in each node's ``sample``, omitting nodes that have none.

    ``n_shingles`` is the approximate total length of all samples.
    """
    buckets = max(1, math.ceil(n_shingles / _SHINGLES_PER_BUCKET))
    packed = sets.select("node", "sample").mapInArrow(
        partial(_bucket_samples, buckets=buckets),
        "bucket long, shingles array<long>, nodes array<long>",
    )
    counts = packed.groupBy("bucket").applyInArrow(
        lambda bucket: _count_unshared_in_bucket(bucket, buckets),
        "bucket long, nodes array<long>, counts array<long>",
    )
    return counts.groupBy("bucket").applyInArrow(
        _sum_counts_by_node, "node long, unshared long"
    )


def _deduplicate_shingles(
    shingles: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles, each with its node or ``_MULTIPLE_NODES`` if shared."""
    order = np.argsort(shingles)
    run_starts = arrays.find_run_starts(shingles[order])
    is_unique = np.diff(run_starts, append=len(order)) == 1
    return shingles[order[run_starts]], np.where(
        is_unique, nodes[order[run_starts]], _MULTIPLE_NODES
    )


def _bucket_samples(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in arrays.slice_by_weight(
            batch["sample"].value_lengths().to_numpy(), _SHINGLES_PER_BATCH
        ):
            shingles, lengths = arrays.flatten_list_array(batch["sample"][rows])
            shingle_nodes = batch["node"][rows].to_numpy().repeat(lengths)
            shingles, nodes = _deduplicate_shingles(shingles, shingle_nodes)
            order = np.argsort(nodes)  # Sorting by node improves compression.
            yield _pack_by_bucket(buckets, shingles=shingles[order], nodes=nodes[order])


def _pack_by_bucket(buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Hash-partition by the first column and pack each bucket into one row of arrays."""
    bucket_ids = (
        arrays.mix64(next(iter(columns.values())).view(np.uint64)).view(np.int64)
        % buckets
    )
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    unique_buckets, counts = np.unique(bucket_ids, return_counts=True)
    packed = {
        name: arrays.to_list_array(values[order], counts)
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": unique_buckets} | packed)


def _count_unshared_in_bucket(bucket: pa.Table, buckets: int) -> pa.Table:
    _, nodes = _deduplicate_shingles(
        *(arrays.flatten_list_array(bucket[name])[0] for name in ("shingles", "nodes"))
    )
    nodes, counts = np.unique(nodes[nodes != _MULTIPLE_NODES], return_counts=True)
    return pa.table(_pack_by_bucket(buckets, nodes=nodes, counts=counts))


def _sum_counts_by_node(bucket: pa.Table) -> pa.Table:
    flat = pa.table(
        {
            name: arrays.flatten_list_array(bucket[name])[0]
            for name in ("nodes", "counts")
        }
    )
    totals = flat.group_by("nodes", use_threads=False).aggregate([("counts", "sum")])
    return totals.rename_columns({"nodes": "node", "counts_sum": "unshared"})
