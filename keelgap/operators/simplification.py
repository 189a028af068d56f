"""Track simplification: Douglas-Peucker with time-synchronised distance (Meratnia & de By, 2004)."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from keelgap.functions import clock, in_task
from keelgap.operators.batches import Arrays, map_groups

_COLUMNS = {
    "fix_id": "long",
    "mmsi": "long",
    "t": "long",
    "lat": "double",
    "lon": "double",
}


def simplify(fixes: DataFrame, tolerance_m: float = 25.0) -> DataFrame:
    """Simplify tracks so that every dropped position can be interpolated within the tolerance.

    The input must have at most one fix per vessel and second. Each vessel's UTC day is simplified
    independently, so no track has more than 86,400 fixes.
    """
    points = fixes.selectExpr(
        "fix_id", "mmsi", "ts", "unix_seconds(ts) AS t", "lat", "lon"
    )
    simplified = map_groups(
        points.withColumn("day_no", clock.period_index("ts", clock.DAY)).drop("ts"),
        keys=("mmsi", "day_no"),
        order=("t",),
        kernel=partial(thin, tolerance_mm=round(tolerance_m * 1000)),
        schema=", ".join(f"{name} {dtype}" for name, dtype in _COLUMNS.items()),
    )
    return simplified.selectExpr(
        "fix_id", "mmsi", "timestamp_seconds(t) AS ts", "lat", "lon"
    )


def thin(rows: Arrays, bounds: np.ndarray, tolerance_mm: int) -> Arrays:
    """Simplify a batch of tracks. Each pass splits every segment that exceeds the tolerance."""
    t, lat, lon = rows["t"], rows["lat"], rows["lon"]
    keep_mask = np.zeros(len(t), dtype=bool)
    keep_mask[bounds[:-1]] = keep_mask[bounds[1:] - 1] = True

    # Indices of the pending fixes and of the retained fixes on either side of each.
    idx = np.flatnonzero(~keep_mask)
    track_idx = np.searchsorted(bounds, idx, side="right") - 1
    left = bounds[track_idx]
    right = bounds[track_idx + 1] - 1
    while len(idx):
        fraction = (t[idx] - t[left]) / (t[right] - t[left])
        delta_lat = lat[right] - lat[left]
        delta_lon = lon[right] - lon[left]
        delta_lon -= 360 * np.rint(delta_lon / 360)
        interpolated = (
            lat[left] + delta_lat * fraction,
            lon[left] + delta_lon * fraction,
        )
        error_mm = np.floor(
            in_task.distances_km(lat[idx], lon[idx], *interpolated) * 1e6 + 0.5
        )

        is_segment_start = np.r_[True, left[1:] != left[:-1]]
        starts = np.flatnonzero(is_segment_start)
        segment_idx = np.cumsum(is_segment_start) - 1
        max_error_mm = np.maximum.reduceat(error_mm, starts)[segment_idx]
        split = np.minimum.reduceat(
            np.where(error_mm == max_error_mm, idx, len(t)), starts
        )[segment_idx]

        exceeds_tolerance = max_error_mm > tolerance_mm
        keep_mask[split[exceeds_tolerance]] = True
        left = np.where(idx > split, split, left)
        right = np.where(idx < split, split, right)
        is_pending = exceeds_tolerance & (idx != split)
        idx = idx[is_pending]
        left = left[is_pending]
        right = right[is_pending]
    return {name: rows[name][keep_mask] for name in _COLUMNS}
