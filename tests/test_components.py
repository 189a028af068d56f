"""Tests for connected components on a graph split across many small partitions."""

import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from keelgap.operators.components import connected_components, merge_links
from tests.comparing import assert_rows_equal


def reference_connected_components(
    edges: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15)), min_size=1))
def test_merge_links_matches_reference(edges):
    nodes, roots = np.array(edges).T
    merged = merge_links({"node": nodes, "root": roots})
    assert sorted(
        zip(merged["node"], merged["root"])
    ) == reference_connected_components(edges)


@pytest.fixture(scope="module")
def scattered(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    return session


def test_components_match_reference_for_chains_hubs_and_random_edges(scattered):
    rng = random.Random(2)
    edges = [
        *pairwise(range(-300, 0)),
        *pairwise(rng.sample(range(1000, 1300), 300)),
        *((2999, spoke) for spoke in range(2000, 2300)),
        *((rng.randint(3000, 3400), rng.randint(3000, 3400)) for _ in range(250)),
    ]
    actual = connected_components(
        scattered.createDataFrame(edges * 2, "a long, b long"), chunk_rows=20
    )
    assert_rows_equal(actual, reference_connected_components(edges))
