"""Tests that sketch estimates stay within their stated error bounds."""

import pytest

from keelgap.operators import sketches
from keelgap.queries import quality


def test_period_total_deduplicates_vessels_across_days(spark):
    fixes_df = spark.range(150_000).selectExpr(
        "id div 3 AS mmsi",
        "timestamp_seconds(id % 3 * 86400) AS ts",
        "-0.05D AS lat",
        "1D AS lon",
    )
    [period_total] = (
        sketches.estimate_vessels_per_cell(fixes_df).filter("day IS NULL").collect()
    )
    assert tuple(period_total) == (
        -1,
        10,
        None,
        150_000,
        pytest.approx(50_000, rel=0.03),
    )
    with_duplicates_df = sketches.estimate_vessels_per_cell(
        fixes_df.union(fixes_df.filter("mmsi > 9000")).repartition(5)
    )
    assert {row.approx_vessels for row in with_duplicates_df.collect()} == {
        period_total.approx_vessels
    }


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    mmsi_expr = (
        "CASE WHEN id % 50 = 0 THEN -1 WHEN id % 101 = 0 THEN -2 ELSE id END AS mmsi"
    )
    fixes_df = spark.range(500_000).selectExpr(mmsi_expr, "timestamp_seconds(0) AS ts")
    [heavy_hitter] = sketches.find_heavy_hitters(fixes_df).collect()
    assert heavy_hitter[1:] == (-1, 500_000, pytest.approx(10_000, abs=500))
