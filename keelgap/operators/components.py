"""Connected components of a graph of any size and diameter.

The graph is stored as links from a ``node`` to a ``root`` with a lower ID. Each iteration applies
pointer jumping, which halves long chains, then merges the links within each partition, which
unions trees. The root of a giant component is a hot key during pointer jumping, so it is looked
up with a broadcast join and its links stay distributed across tasks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from keelgap.operators.batches import CHUNK_ROWS, Arrays, rechunk_by_group
from keelgap.operators.lookups import skew_aware_left_join
from keelgap.storage.workspace import IterationCheckpoint


def connected_components(edges: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Map each ``node`` of the two-column ``edges`` to ``root``, its component's lowest node.

    Roots have no row of their own. A task merges about ``chunk_rows`` links at a time.
    """
    rebalanced_edges = edges.toDF("node", "root").hint("rebalance")
    links_checkpoint = IterationCheckpoint("links")
    unresolved_checkpoint = IterationCheckpoint("link-ends")
    # Merging before the first shuffle by node reduces a high-degree node to one link per chunk.
    links = links_checkpoint.store(
        _merge_partition_links(rebalanced_edges, ("node", "root"), chunk_rows)
    )
    while not (
        unresolved := unresolved_checkpoint.store(_find_unresolved_nodes(links))
    ).isEmpty():
        compressed_links = skew_aware_left_join(
            links, unresolved, ["root"], "n_links"
        ).selectExpr("node", "coalesce(next_root, root) AS root")
        links_by_node = compressed_links.repartition("node").sortWithinPartitions(
            "node"
        )
        links = links_checkpoint.store(
            _merge_partition_links(links_by_node, ("node",), chunk_rows)
        )
    return links


def with_root(df: DataFrame, links: DataFrame, node_column: str) -> DataFrame:
    """Add the ``root`` of ``node_column``, using the result of :func:`connected_components`."""
    joined = df.join(links.withColumnRenamed("node", node_column), node_column, "left")
    return joined.withColumn("root", coalesce("root", node_column))


def _find_unresolved_nodes(links: DataFrame) -> DataFrame:
    """Find nodes with multiple roots and roots with a parent, each with its lowest ``next_root``."""
    endpoints = links.selectExpr(
        "stack(2, node, root, root, bigint(NULL)) AS (root, next_root)"
    )
    endpoint_stats = endpoints.groupBy("root").agg(
        expr("min(next_root) AS next_root"), expr("count(*) AS n_links")
    )
    return endpoint_stats.filter("next_root IS NOT NULL AND n_links > 1")


def _merge_partition_links(
    links: DataFrame, group_keys: tuple[str, ...], chunk_rows: int
) -> DataFrame:
    def merge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_by_group(batches, group_keys, chunk_rows):
            yield pa.record_batch(merge_links(chunk))

    return links.mapInArrow(merge_batches, "node long, root long")


def merge_links(links: Arrays) -> Arrays:
    """Use union-find to link each non-root node directly to the lowest node in its component."""
    node_ids, endpoint_indices = np.unique(
        np.r_[links["node"], links["root"]], return_inverse=True
    )
    src, dst = np.split(endpoint_indices, 2)
    parent = np.arange(len(node_ids))
    while (parent[src] != parent[dst]).any():
        src_root, dst_root = parent[src], parent[dst]
        np.minimum.at(
            parent, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_non_root = node_ids[parent] != node_ids
    return {"node": node_ids[is_non_root], "root": node_ids[parent][is_non_root]}
