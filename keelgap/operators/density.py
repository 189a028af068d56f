"""Grid-based traffic density, event hotspots and anchorage detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelgap.functions import clock, rules
from keelgap.operators import grid
from keelgap.operators.components import connected_components, with_root
from keelgap.operators.lookups import skew_aware_left_join
from keelgap.settings import DEFAULTS, Settings
from keelgap.storage.workspace import materialise

MAP_CELL_KEYS = ("cell_lat", "cell_lon")
BUCKET_KEYS = ("time_bin", *MAP_CELL_KEYS)

ANCHORAGE_CELLS_PER_DEGREE = 200
ANCHORAGE_MIN_VESSELS = 2

_BUCKETS_PER_BLOCK = 4
BLOCK_VESSELS = 4096


def with_bucket(fixes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add each fix's ``time_bin``, ``cell_lat`` and ``cell_lon`` on the reporting grid."""
    time_bin = clock.period_index("ts", settings.bin_seconds)
    return fixes.withColumns({"time_bin": time_bin} | rules.map_cell(settings))


def aggregate_neighbourhoods(
    moving_fixes: DataFrame,
    settings: Settings = DEFAULTS,
    block_vessels: int = BLOCK_VESSELS,
) -> DataFrame:
    """Count fixes and vessels in each occupied bucket and in the 3x3x3 neighbourhood centred on it.

    Rather than exploding every count to 27 mostly empty buckets, counts are joined to the occupied
    buckets within coarse blocks; only those on a block's edge are replicated. A block with more
    than ``block_vessels`` rows is salted by vessel, so its partial counts can be summed.
    """
    counts = with_bucket(moving_fixes, settings).groupBy(*BUCKET_KEYS, "mmsi").count()
    presence = materialise(counts, "presence")
    extents = [grid.extent_around(axis, 1, _BUCKETS_PER_BLOCK) for axis in BUCKET_KEYS]
    buckets = (
        presence.groupBy(*BUCKET_KEYS)
        .agg(expr("sum(count) AS n_fixes"), expr("count(*) AS n_vessels"))
        .withColumn(grid.CELL, grid.point_cell_id(BUCKET_KEYS, extents))
    )
    neighbours = grid.explode_to_cells(presence, extents).withColumnsRenamed(
        {a: f"near_{a}" for a in BUCKET_KEYS}
    )
    block_sizes = neighbours.groupBy(grid.CELL).agg(expr("count(*) AS crowd"))
    skewed_blocks = materialise(
        block_sizes.filter(f"crowd > {block_vessels}"), "crowded-blocks"
    )
    buckets, neighbours = (
        skew_aware_left_join(df, skewed_blocks, [grid.CELL], "crowd")
        for df in (buckets, neighbours)
    )
    n_salts = f"coalesce(crowd, 0) div {block_vessels} + 1"
    join_keys = [grid.CELL, "part"]
    return (
        buckets.selectExpr("*", f"explode(sequence(1, {n_salts})) AS part")
        .join(
            neighbours.selectExpr("*", f"pmod(hash(mmsi), {n_salts}) + 1 AS part").hint(
                "merge"
            ),
            join_keys,
        )
        .filter(" AND ".join(f"abs({axis} - near_{axis}) <= 1" for axis in BUCKET_KEYS))
        # Including the join keys in the grouping preserves the join's partitioning.
        .groupBy(*join_keys, *BUCKET_KEYS, "n_fixes", "n_vessels")
        .agg(expr("sum(count) AS fixes"), expr("count(DISTINCT mmsi) AS vessels"))
        .groupBy(*BUCKET_KEYS, "n_fixes", "n_vessels")
        .agg(expr("sum(fixes) AS near_fixes"), expr("sum(vessels) AS near_vessels"))
    )


def traffic_density(
    cleaned_fixes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count fixes and vessels per map cell, with fix counts broken down by speed colour."""
    colour_counts = (
        expr(f"count_if(band = '{name}') AS n_{name}") for name in rules.ALL_COLOURS
    )
    return (
        cleaned_fixes.withColumns(
            rules.map_cell(settings) | {"band": rules.speed_colour()}
        )
        .groupBy(*MAP_CELL_KEYS)
        .agg(
            expr("count(*) AS n_fixes"),
            expr("count(DISTINCT mmsi) AS n_vessels"),
            *colour_counts,
        )
    )


def find_hotspots(
    events: DataFrame, moving_fixes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the event count, scores and events per vessel for each map cell with events."""
    traffic = (
        moving_fixes.withColumns(rules.map_cell(settings))
        .groupBy(*MAP_CELL_KEYS)
        .agg(expr("count(DISTINCT mmsi) AS n_vessels"))
    )
    return (
        events.withColumns(rules.map_cell(settings, "collision_lat", "collision_lon"))
        .groupBy(*MAP_CELL_KEYS)
        .agg(
            expr("count(*) AS n_events"),
            expr("max(danger_score) AS max_score"),
            expr("avg(danger_score) AS mean_score"),
        )
        .join(traffic, list(MAP_CELL_KEYS), "left")
        .selectExpr("*", "n_events / n_vessels AS events_per_vessel")
        .fillna(0, ["n_vessels"])
    )


def find_anchorages(valid_fixes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find cells where multiple vessels were stationary and group adjacent cells into clusters."""
    # Cell IDs are row-major, so a cluster's lowest ID is its first cell. A padding column on
    # either side keeps the end of one row from being adjacent to the start of the next.
    lon_offset = 180 * ANCHORAGE_CELLS_PER_DEGREE + 1
    row_width = 2 * lon_offset + 1
    presence = materialise(
        valid_fixes.filter(rules.is_stationary(settings))
        .withColumns(rules.world_cell(ANCHORAGE_CELLS_PER_DEGREE))
        .selectExpr(
            f"cell_lat * {row_width}L + cell_lon + {lon_offset} AS cell", "mmsi"
        )
        .distinct(),
        "berths",
    )
    dense_cells = (
        presence.groupBy("cell")
        .agg(expr("count(*) AS n_vessels"))
        .filter(f"n_vessels >= {ANCHORAGE_MIN_VESSELS}")
    )
    forward_neighbours = f"explode(array(cell + 1, cell + {row_width - 1}, cell + {row_width}, cell + {row_width + 1})) AS other"
    edges = dense_cells.selectExpr("cell", forward_neighbours).join(
        dense_cells.selectExpr("cell AS other"), "other", "left_semi"
    )
    clustered_cells = with_root(dense_cells, connected_components(edges), "cell")
    cluster_stats = (
        presence.join(clustered_cells, "cell")
        .groupBy("root")
        .agg(
            expr("count(DISTINCT cell) AS cluster_cells"),
            expr("count(DISTINCT mmsi) AS cluster_vessels"),
        )
    )

    def decode_cell_id(id_column: str, prefix: str) -> tuple[str, str]:
        return (
            f"int(floor({id_column} / {row_width})) AS {prefix}_lat",
            f"int(pmod({id_column}, {row_width}) - {lon_offset}) AS {prefix}_lon",
        )

    return skew_aware_left_join(
        clustered_cells,
        materialise(cluster_stats, "patches"),
        ["root"],
        "cluster_cells",
    ).selectExpr(
        *decode_cell_id("cell", "cell"),
        "n_vessels",
        *decode_cell_id("root", "cluster"),
        "cluster_cells",
        "cluster_vessels",
    )
