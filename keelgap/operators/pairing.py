"""Exact spatiotemporal self-join that finds pairs of nearby vessels.

Rows are indexed on a grid (see ``grid``) and only compared within a cell. Joining on the cell
alone would put quadratic work on a single task for a crowded harbour, and would compare a busy
transmitter with itself. Instead, each cell's rows are ordered by vessel and split into *blocks*.
The join key is a *tile*: a pair of blocks from one cell that contain different vessels. As a result:

* single-vessel cells, the common case, have no tiles and are pruned before the join;
* a vessel is compared with itself only in blocks at its boundaries with other vessels;
* a tile holds about two blocks of rows at any cell density, and tiles are spread across tasks.

Row offsets come from a window over the cell. If one or many transmitters could make a cell too
large for a single task, the window is sharded and runs on pre-aggregated counts, which are then
joined back. In both cases, blocks are repartitioned before their rows are exploded into tiles.

Both sides of the join read the same rows, so Spark reuses a single shuffle.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from keelgap.functions import geo, sql
from keelgap.operators import grid
from keelgap.operators.grid import CELL, LATER_AXES, LAYER
from keelgap.operators.lookups import (
    repartition_if_needed,
    repartition_without_coalescing,
)
from keelgap.settings import Reach

# Session config for the number of rows per block.
BLOCK_ROWS_SETTING = "spark.keelgap.blockRows"
_BLOCK_ROWS = 256
_SHARDS = 256

# Cell size as a multiple of the reach. Larger cells mean fewer copies of each row to shuffle
# (about 2 at this size) but more false-positive candidate pairs.
_CELL_PER_REACH = 5


def find_close_pairs(
    points: DataFrame,
    reach: Reach,
    same: Sequence[str] = (),
    opposite: str | None = None,
    salt: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Find all row pairs with ``mmsi_a < mmsi_b`` within ``reach``, and add their ``dist_m``.

    ``points`` must be distinct rows with mmsi, ts, lat and lon. All columns are returned with
    the suffixes ``_a`` and ``_b``, except those in ``same``, which must be equal in both rows.
    See :func:`explode_to_tiles` for ``opposite``, ``salt`` and ``tasks``.
    """
    coordinates = geo.to_cartesian()
    # Prefilter on chord distance to reject most candidates without trigonometry.
    deltas = (f"({axis}_a - {axis}_b)" for axis in coordinates)
    chord_squared = " + ".join(f"{delta} * {delta}" for delta in deltas)
    # Without skewed cells, all the cells of a time bucket fit in one task.
    cell_rows = place(points, reach, same, None if salt else tasks)
    candidates = join_tiles(
        explode_to_tiles(cell_rows, opposite, salt, tasks).withColumns(coordinates),
        f"abs(unix_seconds(ts_a) - unix_seconds(ts_b)) <= {reach.seconds} "
        f"AND {chord_squared} <= {sql((reach.metres + grid.TOLERANCE_M) ** 2)}",
        same,
    )
    return (
        candidates.drop(*(f"{axis}_{side}" for axis in coordinates for side in "ab"))
        .withColumn("dist_m", geo.distance_m("lat_a", "lon_a", "lat_b", "lon_b"))
        .filter(f"dist_m <= {sql(reach.metres)}")
    )


def place(
    points: DataFrame, reach: Reach, same: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Explode each point into the cells within half of ``reach``, so any pair in reach shares one.

    With ``tasks``, points are partitioned by time bucket first, so the copies need no shuffle.
    """
    extents = [
        *grid.cube_extents(reach.metres / 2, reach.metres * _CELL_PER_REACH),
        grid.extent_around(
            "unix_seconds(ts)",
            reach.seconds / 2,
            max(reach.seconds * _CELL_PER_REACH, 1),
        ),
    ]
    return grid.explode_to_cells(points, extents, same, tasks, geo.to_cartesian())


def explode_to_tiles(
    cell_rows: DataFrame,
    opposite: str | None = None,
    salt: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Explode each of the distinct ``cell_rows`` into the tiles of its ``_cell`` where it may match.

    If ``opposite`` names a boolean column, only rows that differ in it are paired. If cells may
    be skewed, set ``salt`` to a column that splits a vessel's rows, or to ``mmsi`` if no vessel
    has many rows in one cell; the input is then read twice. If given, ``tasks`` is the partition
    count for every shuffle of the rows.
    """
    block_size = int(
        cell_rows.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(_BLOCK_ROWS))
    )
    payload_columns = [name for name in cell_rows.columns if name not in (CELL, LAYER)]
    if salt:
        group_keys = list(dict.fromkeys(filter(None, [CELL, "mmsi", salt, opposite])))
        counts = cell_rows.groupBy(group_keys).count()
        partner_ranges = _assign_partner_ranges(
            counts, "count", opposite, _sharded_marks
        )
        with_ranges = repartition_if_needed(cell_rows, tasks, *group_keys).join(
            partner_ranges, group_keys
        )
    elif LAYER in cell_rows.columns:
        with_ranges = _assign_partner_ranges(
            cell_rows, "1", opposite, partial(_marks, line=(CELL, LAYER))
        )
    else:
        with_ranges = _assign_partner_ranges(
            repartition_if_needed(cell_rows, tasks, CELL), "1", opposite, _marks
        )

    # Derive a row's offset within its vessel's range from a content hash rather than fetch
    # order, so block assignment is deterministic across task retries.
    row_offset = (
        f"_own_from + pmod(xxhash64({', '.join(payload_columns)}), _own_to - _own_from)"
    )
    lower_blocks = (
        f"if(_skip_from > 0, sequence(0L, (_skip_from - 1) div {block_size}), array())"
    )
    upper_blocks = f"if(_skip_to < _end, sequence(_skip_to div {block_size}, (_end - 1) div {block_size}), array())"
    # Block IDs are odd where the ``opposite`` column is true, and even otherwise.
    own_parity, other_parity = (
        (f"int({opposite})", f"int(NOT {opposite})") if opposite else (0, 0)
    )
    block_rows = with_ranges.selectExpr(
        "*", f"({row_offset}) div {block_size} * 2 + {own_parity} AS _block"
    )
    tile_rows = (
        repartition_without_coalescing(block_rows, "_block", CELL, tasks=tasks)
        .selectExpr(
            "*", f"explode(array_union({lower_blocks}, {upper_blocks})) AS _nth_block"
        )
        .selectExpr("*", f"_nth_block * 2 + {other_parity} AS _other")
        .selectExpr(
            *payload_columns,
            f"xxhash64({CELL}, least(_block, _other), greatest(_block, _other)) AS _tile",
            "_other - _block AS _towards",
        )
    )
    return repartition_if_needed(tile_rows, tasks, "_tile")


def join_tiles(
    tile_rows: DataFrame, condition: str, same: Sequence[str] = ()
) -> DataFrame:
    """Self-join :func:`explode_to_tiles` output where ``mmsi_a < mmsi_b`` and ``condition`` holds."""
    columns = [name for name in tile_rows.columns if name != "_tile"]
    left, right = (
        tile_rows.selectExpr("_tile", *(f"{name} AS {name}_{side}" for name in columns))
        for side in "ab"
    )
    predicates = ["mmsi_a < mmsi_b", "_towards_a + _towards_b = 0"]
    if LATER_AXES in columns:
        predicates.append(f"{LATER_AXES}_a & {LATER_AXES}_b = 0")
    predicates += [sql(condition), *(f"{name}_a = {name}_b" for name in same)]
    # A sort-merge join spills instead of failing, and keeps the tiles distributed across tasks.
    # IS TRUE keeps Spark from inferring null checks, which would compute each column twice.
    pairs = left.join(right.hint("merge"), "_tile").filter(
        f"({' AND '.join(predicates)}) IS TRUE"
    )
    per_side_columns = [
        name for name in columns if name not in same and not name.startswith("_")
    ]
    return pairs.selectExpr(
        *(f"{name}_a AS {name}" for name in same),
        *(f"{name}_{side}" for name in per_side_columns for side in "ab"),
    )


def _marks(
    rows: DataFrame,
    seats: dict[str, str],
    line: Sequence[str] = (CELL,),
    order: str = "mmsi",
) -> DataFrame:
    """Add cumulative offsets over a window partitioned by ``line`` and ordered by ``order``.

    ``seats`` maps column prefixes to row count expressions. Each is summed before the row's peer
    group (``_from``), through that group (``_to``) and over the whole partition (``_end``).
    """
    window = Window.partitionBy(*line).orderBy(order)
    upper_bounds = {
        "from": -1,
        "to": Window.currentRow,
        "end": Window.unboundedFollowing,
    }
    return rows.withColumns(
        {
            f"{prefix}_{suffix}": zeroifnull(
                F.expr(f"sum({count_expr})").over(
                    window.rangeBetween(Window.unboundedPreceding, bound)
                )
            )
            for prefix, count_expr in seats.items()
            for suffix, bound in upper_bounds.items()
        }
    )


def _sharded_marks(rows: DataFrame, seats: dict[str, str]) -> DataFrame:
    """Add offsets like :func:`_marks`, using a two-level prefix sum over each cell's vessel shards."""
    shard_keys = [CELL, "_shard"]
    sharded_rows = rows.withColumn("_shard", F.expr(f"pmod(hash(mmsi), {_SHARDS})"))
    shard_sizes = sharded_rows.groupBy(shard_keys).agg(
        *(F.expr(f"sum({n}) AS {prefix}") for prefix, n in seats.items())
    )
    shard_offsets = _marks(
        shard_sizes, {f"_shard{prefix}": prefix for prefix in seats}, order="_shard"
    )
    cell_offset_exprs = {}
    for prefix in seats:
        for suffix in ("from", "to"):
            cell_offset_exprs[f"{prefix}_{suffix}"] = (
                f"_shard{prefix}_from + {prefix}_{suffix}"
            )
        cell_offset_exprs[f"{prefix}_end"] = f"_shard{prefix}_end"
    local_offsets = _marks(
        sharded_rows.join(shard_offsets, shard_keys), seats, shard_keys
    )
    return local_offsets.withColumns(
        {name: F.expr(expr) for name, expr in cell_offset_exprs.items()}
    )


def _assign_partner_ranges(
    rows: DataFrame, seats: str, flag: str | None, add_offsets: Callable
) -> DataFrame:
    """Assign offset ranges by vessel within each cell, and drop rows with no candidate partner.

    Each row counts as ``seats`` rows, and its vessel occupies ``[_own_from, _own_to)``. Its
    partners occupy ``[0, _end)``, excluding the vessel's own range ``[_skip_from, _skip_to)``.
    If ``flag`` splits the cell into two groups, the partner offsets refer to the opposite group.
    """
    count_exprs = {"_all": seats} | (
        {"_flagged": f"if({flag}, {seats}, 0)"} if flag else {}
    )
    own_offsets, partner_offsets = {}, {}
    for suffix in ("from", "to", "end"):
        total = f"_all_{suffix}"
        flagged = f"_flagged_{suffix}"
        own_offsets[suffix] = (
            f"if({flag}, {flagged}, {total} - {flagged})" if flag else total
        )
        partner_offsets[suffix] = f"{total} - {own_offsets[suffix]}" if flag else total
    return (
        add_offsets(rows, count_exprs)
        .selectExpr(
            *(name for name in rows.columns if name != seats),
            f"{own_offsets['from']} AS _own_from",
            f"{own_offsets['to']} AS _own_to",
            f"{partner_offsets['from']} AS _skip_from",
            f"{partner_offsets['to']} AS _skip_to",
            f"{partner_offsets['end']} AS _end",
        )
        .filter("_skip_to - _skip_from < _end")
    )
