"""Approximate aggregations using fixed-size sketches, built per task and then merged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelgap.functions import clock, rules, sql
from keelgap.operators.density import MAP_CELL_KEYS
from keelgap.operators.sequencing import Sequencer

# A theta sketch keeps the 2**13 smallest hashes: exact up to that cardinality, then within about 1%.
_LOG2_HASHES = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
# Counters in the frequent-items sketch; the count error is at most 0.1% of all rows.
_TRACKED_TRANSMITTERS = 4000


def estimate_vessels_per_cell(
    valid_fixes: DataFrame, cells_per_degree: int = 10
) -> DataFrame:
    """Count fixes and estimate distinct vessels per cell and UTC day; a null day is the rollup.

    The sketch for the whole period is the union of the daily sketches. An estimate depends only
    on the set of vessels, not on the order or number of their fixes.
    """
    daily_sketches = (
        valid_fixes.withColumns(
            rules.world_cell(cells_per_degree) | {"day": clock.utc_day()}
        )
        .groupBy(*MAP_CELL_KEYS, "day")
        .agg(
            expr("count(*) AS n"),
            expr(f"theta_sketch_agg(mmsi, {_LOG2_HASHES}) AS sketch"),
        )
    )
    sketch_union = f"theta_union_agg(sketch, {_LOG2_HASHES})"
    return (
        daily_sketches.withColumn("day", expr("explode(array(day, NULL))"))
        .groupBy(*MAP_CELL_KEYS, "day")
        .agg(
            expr("sum(n) AS n_fixes"),
            expr(f"theta_sketch_estimate({sketch_union}) AS approx_vessels"),
        )
    )


def estimate_interval_quantiles(valid_fixes: DataFrame, tracks: Sequencer) -> DataFrame:
    """Estimate the p50, p90 and p99 reporting intervals by transmitter class and speed band."""
    intervals = (
        tracks.with_neighbours(valid_fixes, previous=("ts",))
        .withColumn("gap", clock.seconds_between("prev_ts", "ts"))
        .filter("gap > 0")
    )
    quantiles = (
        f"approx_percentile(gap, array(0.5D, 0.9D, 0.99D), {_QUANTILE_ACCURACY})"
    )
    return intervals.groupBy(
        "mobile_type", rules.speed_colour().alias("speed_band")
    ).agg(
        expr("count(*) AS n_intervals"),
        expr(f"{quantiles}[0] AS p50"),
        expr(f"{quantiles}[1] AS p90"),
        expr(f"{quantiles}[2] AS p99"),
    )


def find_heavy_hitters(fixes: DataFrame, min_fraction: float = 0.015) -> DataFrame:
    """Find transmitters estimated to account for at least ``min_fraction`` of a UTC day's rows."""
    top_k = int(2 / min_fraction) + 1
    return (
        fixes.filter("ts IS NOT NULL AND mmsi IS NOT NULL")
        .groupBy(clock.utc_day().alias("day"))
        .agg(
            expr("count(*) AS day_rows"),
            expr(
                f"approx_top_k(mmsi, {top_k}, {max(top_k, _TRACKED_TRANSMITTERS)}) AS top"
            ),
        )
        .selectExpr("day", "day_rows", "inline(top) AS (mmsi, approx_rows)")
        .filter(f"approx_rows >= day_rows * {sql(min_fraction)}")
        .select("day", "mmsi", "day_rows", "approx_rows")
    )
