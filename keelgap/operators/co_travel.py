"""Detect co-travelling vessels with a set similarity join on their daily traces.

A trace is the set of ten-minute, hundredth-of-a-degree boxes that a vessel visited on one day.
Candidates come from prefix filtering (Chaudhuri, Ganti & Kaushik, 2006): with boxes sorted by
ascending frequency, the prefixes of two similar traces must share a box. This has no false
negatives and keeps most high-frequency boxes, such as harbours and lanes, out of the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from keelgap.functions import clock, rules, sql
from keelgap.operators.contacts import PAIR_KEYS
from keelgap.operators.grid import CELL
from keelgap.operators.lookups import skew_aware_left_join
from keelgap.operators.pairing import join_tiles, explode_to_tiles
from keelgap.storage.workspace import materialise

_BOX_SECONDS = 10 * clock.MINUTE
_BOXES_PER_DEGREE = 100

# Keeps rounding from excluding a pair that lies exactly on the threshold.
_EPSILON = 1e-9


def find_co_travelling_pairs(
    moving_fixes: DataFrame, min_similarity: float = 0.5, min_boxes: int = 3
) -> DataFrame:
    """Find pairs per UTC day whose traces' Jaccard ``similarity`` is at least ``min_similarity``."""
    threshold = sql(min_similarity - _EPSILON)
    traces = materialise(
        _build_daily_traces(moving_fixes).filter(
            f"n_boxes >= {min_boxes} AND size(shared) >= {threshold} * n_boxes"
        ),
        "traces",
    )
    prefix = f"slice(shared, 1, int(size(shared) - ceil({threshold} * n_boxes) + 1))"
    prefix_entries = traces.selectExpr(
        "*", f"posexplode({prefix}) AS (nth, {CELL})"
    ).selectExpr(CELL, "day", "mmsi", "n_boxes", "size(shared) - nth AS n_left")
    # From their first common box onward, both traces need enough boxes to meet the threshold.
    positional_filter = f"least(n_left_a, n_left_b) * (1 + {threshold}) >= {threshold} * (n_boxes_a + n_boxes_b)"
    candidates = join_tiles(
        explode_to_tiles(prefix_entries, salt="mmsi"), positional_filter, same=["day"]
    )
    pairs = candidates.select("day", *PAIR_KEYS).distinct()
    for side in "ab":
        side_traces = traces.toDF(
            "day", *(f"{name}_{side}" for name in traces.columns[1:])
        )
        pairs = pairs.join(side_traces, ["day", f"mmsi_{side}"])
    return (
        pairs.selectExpr("*", "size(array_intersect(shared_a, shared_b)) AS common")
        .selectExpr(
            "day", *PAIR_KEYS, "common / (n_boxes_a + n_boxes_b - common) AS similarity"
        )
        .filter(f"similarity >= {sql(min_similarity)}")
    )


def _build_daily_traces(moving_fixes: DataFrame) -> DataFrame:
    """Return the box count and ``shared`` boxes per day and vessel, least frequent box first.

    Trace size is bounded by the number of boxes per day in the search area, regardless of fix count.
    """
    visits = materialise(
        moving_fixes.withColumns(
            rules.world_cell(_BOXES_PER_DEGREE)
            | {"day": clock.utc_day(), "slot": clock.period_index("ts", _BOX_SECONDS)}
        )
        .selectExpr(
            "day", "mmsi", "(slot * 65536 + cell_lat) * 65536 + cell_lon AS box"
        )
        .distinct(),
        "visits",
    )
    box_frequencies = visits.groupBy("box").agg(count("*").alias("crowd"))
    boxes_by_frequency = (
        "sort_array(collect_list(if(crowd > 1, struct(crowd, box), NULL)))"
    )
    return (
        skew_aware_left_join(
            visits,
            materialise(box_frequencies.filter("crowd > 1"), "crowds"),
            ["box"],
            "crowd",
        )
        .groupBy("day", "mmsi")
        .agg(expr("count(*) AS n_boxes"), expr(f"{boxes_by_frequency}.box AS shared"))
    )
