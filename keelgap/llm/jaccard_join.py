"""Jaccard similarity self-join of documents on their word shingles, using T-occurrence search.

1. Documents with identical shingle sets are deduplicated into a single *node*.
2. A lossless prefilter drops nodes that share too few shingles with all other nodes combined.
3. The remaining nodes are partitioned into blocks of bounded size, co-locating similar nodes.
4. Each node queries the blocks that share one of its rarest shingles. Common phrases rank last by
   rarity, so they generate no queries.
5. Each task indexes one block and runs a bounded shard of its queries with DivideSkip. It returns
   link counts and a spanning forest instead of the matching pairs.

No links are missed and candidates are not capped. Shingles are compared by 64-bit hashes. Counting
a component's links requires comparing all its distinct texts, although the work is spread over
many tasks. When only the components are needed, comparisons between already connected texts are
skipped, so even a very large component takes linear time.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
)

from keelgap.llm import arrays, documents, jaccard_screen
from keelgap.llm.divide_skip import InvertedIndex
from keelgap.llm.documents import KEY, KEY_SCHEMA
from keelgap.llm.shingles import SimilarityConfig, build_shingle_sets
from keelgap.operators.components import connected_components, with_root
from keelgap.operators.lookups import (
    skew_aware_left_join,
    broadcast_if_small,
    repartition_without_coalescing,
)
from keelgap.storage.workspace import materialise

BLOCK_SHINGLES = 2**17

# Give small sets a minimum weight, which also bounds the number of pairs per task.
_WEIGHT_EXPRESSION = "greatest(size(shingles), 256)"
_SET_COLUMNS = ("node", "copies", "n_shingles", "shingles")

Batches = Iterable[pa.RecordBatch]


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` counts
    the other rows directly linked to it. Null texts and texts without words have no links.
    Duplicate rows link to each other. Rows with a null id still connect other rows, but
    ``component_id`` is null only if the component has no non-null id.
    """
    components = _classes(docs, similarity, count_links, block_shingles)
    return components.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row with the smallest id per :func:`cluster_near_duplicates` component."""
    return documents.remove(docs, _classes(docs, similarity, False, BLOCK_SHINGLES))


def _classes(
    docs: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    block_shingles: int,
) -> DataFrame:
    texts = documents.select_with_key(docs)
    members, candidates = _screen(texts, similarity)
    sets = _assign_blocks(
        _find_shared_shingles(texts, candidates, similarity), block_shingles
    )
    search = _BlockSearch(sets, similarity, block_shingles)
    links = search.all_links() if count_links else search.connecting_links()

    node_stats = links.groupBy("node").agg(
        F.sum("n_links").alias("to_other_sets"), F.max("copies").alias("n_rows")
    )
    linked_nodes = materialise(_with_component_roots(node_stats, links), "linked-sets")
    assignments = skew_aware_left_join(
        members, linked_nodes, ["node"], "n_rows"
    ).selectExpr(
        "doc_id",
        *KEY,
        "n_shingles",
        "copies - 1 + coalesce(to_other_sets, 0) AS n_links",
        "coalesce(root, node) AS root",
        "struct(doc_id IS NULL AS anonymous, doc, variant) AS precedence",
    )
    representatives = assignments.groupBy("root").agg(
        F.min("precedence").alias("leader"), count("*").alias("n")
    )
    representatives = materialise(representatives.filter("n > 1"), "class-leaders")
    return skew_aware_left_join(assignments, representatives, ["root"], "n").selectExpr(
        "*",
        "if(NOT leader.anonymous, leader.doc, doc_id) AS component_id",
        "leader IS NULL OR leader = precedence AS kept",
    )


def _screen(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their ``node`` and ``copies``, and one row per candidate node."""
    summaries = texts.mapInArrow(
        partial(_sample_shingle_sets, similarity=similarity),
        f"doc_id long, {KEY_SCHEMA}, n_shingles long, digest binary, "
        "sample array<long>, spare long",
    )
    rows = materialise(
        summaries.withColumn("row", monotonically_increasing_id()), "samples"
    )
    by_digest = rows.filter("n_shingles > 0").groupBy("digest")
    groups = by_digest.agg(F.min("row").alias("first_row"), count("*").alias("n_rows"))
    groups = materialise(groups.filter("n_rows > 1"), "equal-sets")
    members = skew_aware_left_join(rows, groups, ["digest"], "n_rows").selectExpr(
        *rows.columns,
        "coalesce(first_row, row) AS node",
        "coalesce(n_rows, 1L) AS copies",
    )
    nodes = members.filter("node = row")
    n_sampled = rows.selectExpr("coalesce(sum(size(sample)), 0)").first()[0]
    nodes_with_counts = nodes.join(
        jaccard_screen.count_unshared(nodes, n_sampled), "node", "left"
    )
    return members, nodes_with_counts.filter(
        "n_shingles > 0 AND coalesce(unshared, 0) <= spare"
    )


def _find_shared_shingles(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each candidate's shared ``shingles``, rarest first, dropping candidates with too few.

    Linked sets share at least one of their first ``n_rare`` shingles. ``cluster`` is the smallest
    node containing any of those, so near duplicates usually get the same value.
    """
    candidate_keys = materialise(
        candidates.select(*KEY, "node", "copies"), "candidates"
    )
    sets = (
        texts.join(broadcast_if_small(candidate_keys), KEY)
        .select("node", "copies", "text")
        .dropDuplicates(["node"])
        .mapInArrow(
            partial(_build_full_shingle_sets, similarity=similarity),
            "node long, copies long, n_shingles long, needed long, shingles array<long>",
        )
    )
    sets = materialise(sets, "candidate-sets")
    postings = sets.selectExpr("node", "explode(shingles) AS shingle")
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("n"), F.min("node").alias("least")
    )
    shared = materialise(shingle_stats.filter("n > 1"), "shared-shingles")
    ranked = (
        skew_aware_left_join(postings, shared, ["shingle"], "n")
        .filter("n IS NOT NULL")
        .groupBy("node")
        .agg(expr("sort_array(collect_list(struct(n, shingle, least))) AS ranked"))
        .join(sets.drop("shingles"), "node")
        .withColumn("n_rare", expr("CAST(size(ranked) - needed + 1 AS INT)"))
    )
    eligible_sets = ranked.filter("n_rare > 0").selectExpr(
        "node",
        "copies",
        "n_shingles",
        "n_rare",
        "ranked.shingle AS shingles",
        "array_min(slice(ranked.least, 1, n_rare)) AS cluster",
    )
    return materialise(
        eligible_sets.withColumn("weight", expr(_WEIGHT_EXPRESSION)), "ranked-sets"
    )


def _assign_blocks(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Add a ``block`` column, co-locating small clusters and salting large ones across blocks."""
    n_blocks = math.ceil(
        sets.selectExpr("coalesce(sum(weight), 1)").first()[0] / block_shingles
    )
    clusters = sets.groupBy("cluster").agg(
        ceil(F.sum("weight") / block_shingles).alias("parts"),
        count("*").alias("n_nodes"),
    )
    large_clusters = materialise(clusters.filter("parts > 1"), "large-clusters")
    salt_sql = "pmod(xxhash64(node), coalesce(parts, 1))"
    return skew_aware_left_join(
        sets, large_clusters, ["cluster"], "n_nodes"
    ).selectExpr(
        *sets.columns,
        f"pmod(shiftright(xxhash64(cluster), 1) + {salt_sql}, {n_blocks}) AS block",
    )


def _with_component_roots(df: DataFrame, links: DataFrame) -> DataFrame:
    return with_root(
        df,
        connected_components(links.filter("node != root").select("node", "root")),
        "node",
    )


class _BlockSearch:
    """Similarity search over shingle sets partitioned into blocks.

    For each task and linked ``node``, the results give a ``root`` that the node is connected to
    and the ``n_links`` counted in that task.
    """

    def __init__(
        self, sets: DataFrame, similarity: SimilarityConfig, block_shingles: int
    ) -> None:
        self._sets = sets
        self._similarity = similarity
        self._block_shingles = block_shingles
        self._rare = sets.selectExpr(
            "node", "block", "explode(slice(shingles, 1, n_rare)) shingle"
        )
        self._holders = self._rare.selectExpr("shingle", "block AS target").distinct()
        self._at_home = sets.selectExpr("node", "block AS target")

    def all_links(self) -> DataFrame:
        """Find each link once by probing a node's own block and any higher candidate blocks."""
        return self._search(
            self._at_home.union(_find_target_blocks(self._rare, self._holders, "<"))
        )

    def connecting_links(self) -> DataFrame:
        """Find enough links to connect every component.

        Probing the lowest candidate block connects most of a component. Two nodes that are still
        disconnected cannot both be in the largest group containing a shingle, so only nodes
        outside that group need to probe all of the shingle's blocks.
        """
        min_target = F.min("target").alias("target")
        lowest_targets = _find_target_blocks(
            self._rare, self._holders.groupBy("shingle").agg(min_target), "!="
        )
        links = self._search(
            self._at_home.union(lowest_targets.groupBy("node").agg(min_target))
        )

        postings = _with_component_roots(self._rare, links)
        largest_groups = (
            postings.groupBy("shingle", "root")
            .count()
            .groupBy("shingle")
            .agg(expr("max(struct(count, root)) AS largest"), F.sum("count").alias("n"))
        )
        cross_group_shingles = materialise(
            largest_groups.filter("largest.count < n"), "contested-shingles"
        )
        unresolved = skew_aware_left_join(
            postings, cross_group_shingles, ["shingle"], "n"
        ).filter("root != largest.root")
        return links.union(
            self._search(_find_target_blocks(unresolved, self._holders, "!="))
        )

    def _search(self, probes: DataFrame) -> DataFrame:
        """Run the queries for each ``target`` block, sharding them to bound the work per task."""
        node_targets = probes.groupBy("node").agg(collect_list("target").alias("tour"))
        node_targets = materialise(node_targets, "tours")
        query_sets = self._sets.join(
            broadcast_if_small(node_targets, "size(tour)"), "node"
        )
        queries = query_sets.withColumn("target", explode("tour"))
        n_shards = ceil(F.sum("weight") / (2 * self._block_shingles)).alias("shares")
        block_loads = materialise(
            queries.groupBy("target").agg(n_shards, count("*").alias("n")), "loads"
        )
        query_side = skew_aware_left_join(
            queries, block_loads, ["target"], "n"
        ).selectExpr("target", "pmod(hash(node), shares) AS share", *_SET_COLUMNS)
        index_side = (
            self._sets.withColumnRenamed("block", "target")
            .join(broadcast_if_small(block_loads), "target")
            .withColumn("share", expr("explode(sequence(0, shares - 1))"))
            .select("target", "share", "cluster", *_SET_COLUMNS)
        )
        task_keys = ("target", "share")
        similarity = self._similarity
        query_side, index_side = (
            repartition_without_coalescing(side, *task_keys)
            .toDF(*side.columns)
            .groupBy(*task_keys)
            for side in (query_side, index_side)
        )
        links = query_side.cogroup(index_side).applyInArrow(
            lambda block_queries, block: _search_block(
                block_queries, block, similarity
            ),
            "node long, root long, copies long, n_links long",
        )
        return materialise(links, "link-forests")


def _find_target_blocks(
    rare_postings: DataFrame, shingle_blocks: DataFrame, comparison: str
) -> DataFrame:
    """Pair each ``node`` with the ``target`` blocks that contain one of its rare shingles.

    Only targets satisfying ``block <comparison> target`` are kept. Nodes are grouped by block
    before the join.
    """
    return (
        rare_postings.groupBy("shingle", "block")
        .agg(collect_list("node").alias("nodes"))
        .join(shingle_blocks, "shingle")
        .filter(f"block {comparison} target")
        .groupBy("block", "target")
        .agg(expr("array_distinct(flatten(collect_list(nodes))) AS nodes"))
        .selectExpr("explode(nodes) AS node", "target")
    )


def _sample_shingle_sets(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunk_by_bytes(batches):
        shingles, sizes = build_shingle_sets(chunk["text"], similarity.words)
        sample, max_unshared = jaccard_screen.sample_shingles(
            shingles, sizes, similarity
        )
        digests = [
            hashlib.blake2b(shingles[start:end], digest_size=16).digest()
            for start, end in pairwise(arrays.lengths_to_offsets(sizes).tolist())
        ]
        id_columns = {name: chunk[name] for name in ("doc_id", *KEY)}
        yield pa.record_batch(
            id_columns
            | {
                "n_shingles": sizes,
                "digest": digests,
                "sample": sample,
                "spare": max_unshared,
            }
        )


def _build_full_shingle_sets(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunk_by_bytes(batches):
        shingles, sizes = build_shingle_sets(chunk["text"], similarity.words)
        yield pa.record_batch(
            {
                "node": chunk["node"],
                "copies": chunk["copies"],
                "n_shingles": sizes,
                "needed": similarity.least_overlap(sizes),
                "shingles": arrays.to_list_array(shingles, sizes),
            }
        )


def _search_block(
    queries: pa.Table, block: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Run each query against a block. Queries from the block itself only search later slots."""
    block = block.sort_by([("cluster", "ascending"), ("node", "ascending")])
    index = InvertedIndex(*arrays.flatten_list_array(block["shingles"]))
    # Queries are appended after the block's slots, so a node querying its own block appears twice.
    nodes, copies, sizes = (
        np.concatenate([block[name].to_numpy(), queries[name].to_numpy()])
        for name in ("node", "copies", "n_shingles")
    )
    slot_by_node = {node: slot for slot, node in enumerate(block["node"].to_pylist())}
    min_overlaps = similarity.least_overlap(sizes).tolist()
    numerator, denominator = similarity.ratio
    roots = nodes.copy()
    n_links = np.zeros(len(nodes), np.int64)

    shingles, lengths = arrays.flatten_list_array(queries["shingles"])
    for query_idx, (start, end) in enumerate(
        pairwise(arrays.lengths_to_offsets(lengths)), block.num_rows
    ):
        first_slot = slot_by_node.get(nodes[query_idx], -1) + 1
        slots, overlaps = index.search(
            shingles[start:end], min_overlaps[query_idx], first_slot
        )
        matches = slots[
            denominator * overlaps
            >= numerator * (sizes[query_idx] + sizes[slots] - overlaps)
        ]
        n_links[query_idx] += copies[matches].sum()
        n_links[matches] += copies[query_idx]
        roots_to_merge = np.append(roots[matches], roots[query_idx])
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    links = pa.table(
        {"node": nodes, "root": roots, "copies": copies, "n_links": n_links}
    )
    return links.filter(n_links > 0)
