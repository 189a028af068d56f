"""Detect track segments that are anomalous relative to other traffic in the same area.

The model counts distinct vessels per grid cell and motion bin (``manner``), a combination of
speed and course. Counting vessels rather than fixes keeps a busy ferry from dominating the
baseline. Scoring is leave-one-out, so a vessel's own history cannot mask its anomalies.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelgap.functions import clock, rules
from keelgap.operators.density import MAP_CELL_KEYS
from keelgap.operators.lookups import skew_aware_left_join
from keelgap.operators.ranking import with_global_row_number
from keelgap.storage.workspace import materialise

SEGMENT_SECONDS = 10 * clock.MINUTE

_CELLS_PER_DEGREE = 20
_SECTORS = 12
_SPEED_BIN_EDGES = (4, 8, 16, 25)
_N_MOTION_BINS = _SECTORS * (len(_SPEED_BIN_EDGES) + 1)
# Additive smoothing: total pseudocount per cell, spread uniformly over all motion bins.
_PSEUDOCOUNT = 2


def rank_anomalous_segments(moving_fixes: DataFrame) -> DataFrame:
    """Rank all ten-minute track segments by mean surprisal (``surprise_bits``).

    A fix's surprisal is -log2 of the smoothed fraction of other vessels in its cell that share
    its motion bin: near 0 for typical motion, 5.9 in cells with no other vessels, and higher when
    deviating from heavy traffic. ``n_compared`` is the mean number of other vessels in the cell.
    """
    speed_bin = " + ".join(f"int(sog >= {edge})" for edge in _SPEED_BIN_EDGES)
    cell_visits = materialise(
        moving_fixes.filter(rules.has_course())
        .withColumns(rules.world_cell(_CELLS_PER_DEGREE))
        .groupBy(
            "mmsi",
            clock.period_index("ts", SEGMENT_SECONDS).alias("stretch"),
            *MAP_CELL_KEYS,
            expr(f"({speed_bin}) * {_SECTORS} + int(cog * {_SECTORS} / 360) AS manner"),
        )
        .agg(
            expr("count(*) AS n"),
            expr("min(ts) AS start_ts"),
            expr("max(ts) AS end_ts"),
            *(expr(f"sum({name}) AS {name}") for name in ("lat", "sog")),
            # Use a circular mean for longitude so it is also correct across the antimeridian.
            *(
                expr(f"sum({func}(radians(lon))) AS {func}_lon")
                for func in ("sin", "cos")
            ),
        ),
        "passages",
    )
    bin_keys = [*MAP_CELL_KEYS, "manner"]
    bin_counts = cell_visits.groupBy(bin_keys).agg(
        expr("count(DISTINCT mmsi) - 1 AS n_alike"), expr("count(*) AS n_passages")
    )
    cell_counts = cell_visits.groupBy(*MAP_CELL_KEYS).agg(
        expr("count(DISTINCT mmsi) - 1 AS n_others")
    )
    vessel_counts = materialise(
        bin_counts.join(cell_counts, list(MAP_CELL_KEYS)), "votes"
    )
    probability = (
        f"(n_alike + {_PSEUDOCOUNT} / {_N_MOTION_BINS}) / (n_others + {_PSEUDOCOUNT})"
    )
    segments = (
        skew_aware_left_join(cell_visits, vessel_counts, bin_keys, "n_passages")
        .groupBy("mmsi", "stretch")
        .agg(
            expr("min(start_ts) AS start_ts"),
            expr("max(end_ts) AS end_ts"),
            expr("sum(n) AS n_fixes"),
            expr("sum(lat) / sum(n) AS mean_lat"),
            expr("degrees(atan2(sum(sin_lon), sum(cos_lon))) AS mean_lon"),
            expr("sum(sog) / sum(n) AS mean_sog"),
            expr("sum(n * n_others) / sum(n) AS n_compared"),
            # Round to integer millibits so the sum is order-independent and ranks are deterministic.
            expr(
                f"sum(n * rint(-log2({probability}) * 1000)) / sum(n) / 1000 AS surprise_bits"
            ),
        )
        .drop("stretch")
    )
    sort_keys = [
        expr(key) for key in ("-surprise_bits", "-n_fixes", "mmsi", "start_ts")
    ]
    return with_global_row_number(segments, sort_keys, "unusual_rank")
