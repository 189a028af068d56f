"""Data skew tests: hot keys are spread across tasks even with broadcast joins disabled."""

import pytest
from pyspark.sql.functions import spark_partition_id

from keelgap.operators import density, pairing
from keelgap.operators.lookups import (
    BROADCAST_ROWS_SETTING,
    Lookup,
    skew_aware_left_join,
)
from keelgap.queries import approaches
from keelgap.queries.inputs import build_default_detection
from keelgap.storage.workspace import materialise
from tests.building import make_fix, make_dataframe, assign_fix_ids
from tests.comparing import run_query, assert_tables_equal, connect_duckdb
from tests.measuring import collect_shuffles


@pytest.fixture(scope="module")
def unmerged(spark):
    """Return a session with broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("join", ["counted", "salted"])
def test_root_join_spreads_giant_component_across_partitions(unmerged, join):
    nodes = unmerged.range(0, 40_000, 1, 32)
    links = nodes.selectExpr("id AS node", "if(id % 10 = 0, id, 0) AS root")
    roots = materialise(links.groupBy("root").count().filter("root % 20 = 0"), "roots")
    if join == "counted":
        joined = skew_aware_left_join(links, roots, ["root"], "count")
    else:
        joined = Lookup(roots, "root").join_to(links, "left")
    assert max_partition_fraction(joined) < 0.3
    assert_tables_equal(
        joined, links.join(roots, "root", "left").select(joined.columns)
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_large_lookup_replicates_only_hot_keys(unmerged, hot_key):
    nodes = unmerged.range(0, 40_000, 1, 32)
    links = nodes.selectExpr("id AS node", f"if(id % 10 = 0, id, {hot_key}) AS root")
    roots = unmerged.range(20_000).selectExpr("id AS root", "-id AS label")
    joined = Lookup(roots, "root").join_to(links, "left")
    assert 60_000 <= sum(shuffle.rows for shuffle in collect_shuffles(joined)) < 60_100
    assert max_partition_fraction(joined) < 0.4
    assert_tables_equal(joined, links.join(roots, "root", "left"))


def test_explode_to_tiles_spreads_hot_cell_across_partitions(spark):
    hot_cell_df = spark.range(20_000).selectExpr("id AS mmsi", "id div 20000 AS _cell")
    assert max_partition_fraction(pairing.explode_to_tiles(hot_cell_df)) < 2 / 8


@pytest.mark.parametrize(
    "query", [approaches.nearest_vessel, approaches.predicted_approach]
)
def test_dense_traffic_is_detected_and_sharded(cramped, data, query, capsys):
    dense_fixes = (
        make_fix(mmsi, mmsi % 50, 7 * mmsi, cog=float(mmsi)) for mmsi in range(1, 300)
    )
    data_dir = data(fixes=assign_fix_ids(*dense_fixes))
    tracks = build_default_detection(cramped, data_dir).tracks
    actual = query(cramped, data_dir)
    actual.explain()
    assert (
        tracks.cuts is None
        and tracks.has_bursts
        and "_shard" in capsys.readouterr().out
    )
    assert_tables_equal(actual, run_query(connect_duckdb(data_dir), query.__name__))


def test_splitting_dense_block_preserves_neighbourhood_counts(spark, unmerged):
    dense_fixes = [
        make_fix(mmsi, seconds, 9 * mmsi)
        for mmsi in range(1, 400)
        for seconds in (0, 30, 70)
    ]
    split_counts = density.aggregate_neighbourhoods(
        make_dataframe(unmerged, dense_fixes), block_vessels=20
    )
    assert_tables_equal(
        split_counts,
        density.aggregate_neighbourhoods(make_dataframe(spark, dense_fixes)),
    )
