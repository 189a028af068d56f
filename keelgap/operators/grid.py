"""Grid indexing that turns a proximity search into an equi-join on cell ID."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from keelgap.functions import Operand, sql

CELL = "_cell"
LATER_AXES = "_later_axes"
LAYER = "_layer"

# Added to spatial margins, so that rounding in the coordinates can never lose a match.
TOLERANCE_M = 0.01


class Extent(NamedTuple):
    """A row's bounding interval along one axis, and the cell size for that axis."""

    low: str
    high: str
    cell_size: float


def extent_around(centre: str, margin: Operand, cell_size: float) -> Extent:
    """Return the extent from ``centre - margin`` to ``centre + margin``."""
    return Extent(f"{centre} - {sql(margin)}", f"{centre} + {sql(margin)}", cell_size)


def cube_extents(margin_m: Operand, cell_size_m: float) -> list[Extent]:
    """Return the three extents within ``margin_m`` of a row's ``x``, ``y`` and ``z``."""
    return [
        extent_around(axis, f"{sql(margin_m)} + {sql(TOLERANCE_M)}", cell_size_m)
        for axis in "xyz"
    ]


def explode_to_cells(
    df: DataFrame,
    extents: Sequence[Extent],
    match_keys: Sequence[str] = (),
    num_partitions: int | None = None,
    coordinates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Explode each row into every grid cell that its bounding box intersects.

    ``_cell`` is the cell ID, which also includes ``match_keys`` to separate rows that differ in
    them. ``_later_axes`` is a bitmask of the axes on which the cell is not the box's first. Two
    boxes may share several cells, but their bitmasks are disjoint in exactly one, so pairs can
    be deduplicated without a shuffle.

    With ``num_partitions``, the result is partitioned by ``_layer``, which identifies cells with
    the same last-axis index and ``match_keys``. The other axes are exploded after that shuffle.
    ``coordinates`` are helper columns for those axes, added afterwards to avoid shuffling them.
    """
    offset_columns = []
    index_columns = []
    explode_exprs = []
    for axis, (low, high, cell_size) in enumerate(extents):
        offset_columns.append(f"_step{axis}")
        index_columns.append(f"_index{axis}")
        cell_range = (
            f"sequence({_cell_index(low, cell_size)}, {_cell_index(high, cell_size)})"
        )
        explode_exprs.append(
            f"posexplode({cell_range}) AS ({offset_columns[-1]}, {index_columns[-1]})"
        )
    if num_partitions:
        layer_rows = df.selectExpr("*", explode_exprs.pop())
        layer_id = (
            _hash_cell_id([*match_keys, index_columns[-1]])
            if match_keys
            else col(index_columns[-1])
        )
        df = layer_rows.withColumn(LAYER, layer_id).repartition(num_partitions, LAYER)
    df = df.withColumns(dict(coordinates)) if coordinates else df
    for explode_expr in explode_exprs:
        df = df.selectExpr("*", explode_expr)
    bitmask_expr = " + ".join(
        f"if({offset} > 0, {1 << axis}, 0)"
        for axis, offset in enumerate(offset_columns)
    )
    cell_rows = df.withColumns(
        {
            CELL: _hash_cell_id([*match_keys, *index_columns]),
            LATER_AXES: expr(bitmask_expr),
        }
    )
    return cell_rows.drop(*offset_columns, *index_columns, *(coordinates or ()))


def point_cell_id(coordinates: Sequence[str], extents: Sequence[Extent]) -> Column:
    """Return a point's cell ID on the grid that :func:`explode_to_cells` uses for ``extents``."""
    cell_sizes = (extent.cell_size for extent in extents)
    return _hash_cell_id(
        [_cell_index(*axis) for axis in zip(coordinates, cell_sizes, strict=True)]
    )


def _cell_index(coordinate: str, cell_size: float) -> str:
    return f"floor({sql(coordinate)} / {sql(cell_size)})"


def _hash_cell_id(key_parts: Sequence[str]) -> Column:
    # A single 64-bit key sorts and shuffles faster than a composite key. A hash collision
    # between two cells only causes extra comparisons.
    return expr(f"xxhash64({', '.join(key_parts)})")
