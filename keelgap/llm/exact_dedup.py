"""Exact deduplication by merging sorted runs of digests in a binomial tree.

Each input partition contributes one sorted run per *lane* (hash bucket) of the digest space. There
are enough lanes to keep runs short and use the whole cluster at every level of the tree.
Peers first merge the runs of several partitions; then in round ``r`` each peer with bit ``r`` set
sends its run to the peer with that bit cleared. Each merge leaves one entry per text, so a text
with millions of duplicates causes no skew. Only DataFrame operations are used.
"""

import math
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    count,
    expr,
    lit,
    struct,
    transform,
)

from keelgap.llm import documents
from keelgap.llm.documents import KEY
from keelgap.llm.sorted_arrays import split_by
from keelgap.operators.lookups import skew_aware_left_join, broadcast_if_small
from keelgap.storage.workspace import materialise

RUN_LENGTH = 2048
MERGE_ROUNDS = 3
_MERGE_FAN_IN = 8

# Runs are sorted by a 64-bit digest; byte length and SHA-256 guard against digest collisions.
_IDENTITY = """named_struct('digest', xxhash64(text), 'n_bytes', octet_length(text),
                            'sha256', unhex(sha2(text, 256))) AS identity"""

KeepStrategy = Literal["smallest", "largest"]


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    run_length: int = RUN_LENGTH,
    rounds: int = MERGE_ROUNDS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts match if they are byte-identical, with null treated as empty. ``keep`` selects whether the
    smallest or largest id is retained; null ids rank last. Repeated rows all count towards
    ``group_size``, and only one row per group is kept.
    """
    marked = _mark_duplicates(docs, keep, run_length, rounds)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    return documents.remove(
        docs, _mark_duplicates(docs, keep, RUN_LENGTH, MERGE_ROUNDS)
    )


def _mark_duplicates(
    docs: DataFrame, keep: KeepStrategy, run_length: int, rounds: int
) -> DataFrame:
    # The tree keeps the minimum id; bitwise NOT reverses the order to keep the maximum instead.
    invert_op = {"smallest": "", "largest": "~"}[keep]
    texts = documents.select_with_key(docs)
    digests = materialise(
        texts.selectExpr("doc_id", *KEY, _IDENTITY, "spark_partition_id() AS origin"),
        "digests",
    )
    lanes = max(1, math.ceil(digests.count() / run_length))
    entries = digests.selectExpr(
        "identity", "origin", f"{invert_op}doc_id AS identifier"
    )
    merged = tree_aggregate(entries, lanes, rounds)
    duplicate_groups = materialise(merged.filter("copies > 1"), "copy-groups")
    _check_hash_collisions(texts, duplicate_groups)

    members = digests.groupBy("doc_id", *KEY, "identity").agg(
        count("*").alias("n_rows")
    )
    with_groups = skew_aware_left_join(
        members, duplicate_groups, ["identity"], "copies"
    ).selectExpr(
        "doc_id",
        *KEY,
        f"if(copies IS NULL, doc_id, {invert_op}least) AS keep_id",
        "coalesce(copies, 1L) AS group_size",
        "lower(hex(identity.sha256)) AS text_sha256",
        "n_rows",
    )
    rows = documents.repeat(with_groups, "n_rows", "nth")
    return rows.withColumn("kept", expr("nth = 1 AND doc_id <=> keep_id"))


def tree_aggregate(entries: DataFrame, lanes: int, rounds: int) -> DataFrame:
    """Return the minimum ``identifier`` (``least``) and row count (``copies``) per ``identity``."""
    n_peers = 2**rounds
    leaves = entries.groupBy(
        expr(f"pmod(identity.digest, {lanes}) AS lane"),
        expr(f"origin % {n_peers * _MERGE_FAN_IN} AS peer"),
        "identity",
    ).agg(F.min("identifier").alias("least"), count("*").alias("copies"))
    runs = leaves.groupBy("lane", "peer").agg(
        expr("sort_array(collect_list(struct(identity, least, copies))) AS run")
    )
    runs = _shuffle_and_merge(runs, f"peer % {n_peers}")
    for bit in range(rounds):
        runs = _shuffle_and_merge(runs, f"peer & ~{1 << bit}")
    return runs.selectExpr("inline_outer(run)")


def _shuffle_and_merge(runs: DataFrame, target_peer_expr: str) -> DataFrame:
    """Shuffle each run to the peer given by ``target_peer_expr``, then sort and merge per lane."""
    shuffled = runs.groupBy("lane", expr(target_peer_expr).alias("peer")).agg(
        expr("sort_array(flatten(collect_list(run))) AS merged")
    )
    run = transform(split_by("merged", "identity"), _merge_entries)
    return shuffled.select("lane", "peer", run.alias("run"))


def _merge_entries(equals: Column) -> Column:
    copies = aggregate(equals["copies"], lit(0).cast("long"), lambda acc, x: acc + x)
    return struct(
        equals[0]["identity"].alias("identity"),
        array_min(equals["least"]).alias("least"),
        copies.alias("copies"),
    )


def _check_hash_collisions(texts: DataFrame, duplicate_groups: DataFrame) -> None:
    """Verify that each group's texts are byte-identical, so a hash collision cannot drop a text."""
    members = texts.selectExpr("text", _IDENTITY).join(
        broadcast_if_small(duplicate_groups.select("identity"), "2"),
        "identity",
        "left_semi",
    )
    if members.select("text").distinct().count() != duplicate_groups.count():
        raise RuntimeError(
            "different texts share their length, short digest and SHA-256"
        )
