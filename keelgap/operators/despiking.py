"""Despike tracks and split those with a shared MMSI, using stateful scans over ordered fixes."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from keelgap.functions import clock, in_task
from keelgap.operators import relay
from keelgap.operators.batches import Arrays, group_bounds
from keelgap.operators.lookups import Lookup
from keelgap.operators.quality import find_shared_identities
from keelgap.operators.relay import State
from keelgap.operators.sequencing import Sequencer
from keelgap.settings import DEFAULTS, Settings

_POINT_COLUMNS = ("t", "lat", "lon")
_STATUSES = ("kept", "repeat", "jump")

# Track extension checks _LOOKAHEAD fixes ahead of each of _STRIDE fixes in one vectorised step.
_LOOKAHEAD = 6
_STRIDE = 256


def despike(
    valid_fixes: DataFrame, sequencer: Sequencer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each fix against its vessel's latest kept fix, identified by ``anchor_fix_id``.

    ``status`` is 'repeat' if the fix is in the same second as the anchor, 'jump' if the implied
    speed is too high, and 'kept' otherwise.
    """
    points = valid_fixes.selectExpr(
        "mmsi", "ts", "fix_id", "unix_seconds(ts) AS t", "lat", "lon"
    )
    step = partial(despike_step, max_knots=settings.jump_knots)
    schema = "fix_id long, mmsi long, status long, anchor long"
    classified = relay.stateful_scan(points, sequencer, step, schema, _POINT_COLUMNS)
    return classified.selectExpr(
        "fix_id",
        "mmsi",
        f"array{_STATUSES}[int(status)] AS status",
        "nullif(anchor, fix_id) AS anchor_fix_id",
    )


def split_shared_tracks(
    valid_fixes: DataFrame, sequencer: Sequencer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply :func:`split_tracks` to each MMSI and day with multiple transmitters."""
    shared_identities = find_shared_identities(valid_fixes, sequencer, settings)
    shared_days = Lookup(shared_identities.select("mmsi", "day"), "mmsi", "day")
    return split_tracks(
        shared_days.join_to(valid_fixes.withColumn("day", clock.utc_day())),
        sequencer,
        settings,
    )


def split_tracks(
    valid_fixes: DataFrame, sequencer: Sequencer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each fix the ``track_no`` of the first track of its MMSI and day that can reach it."""
    points = valid_fixes.selectExpr(
        "mmsi", "ts", "fix_id", "unix_seconds(ts) AS t", "lat", "lon"
    )
    assigned = relay.stateful_scan(
        points.withColumn("day_no", clock.period_index("ts", clock.DAY)),
        sequencer.within("day_no"),
        partial(split_step, max_knots=settings.jump_knots),
        "fix_id long, mmsi long, day_no long, track_no int",
        _POINT_COLUMNS,
    )
    return assigned.selectExpr(
        "fix_id", "mmsi", "date_from_unix_date(int(day_no)) AS day", "track_no"
    )


def despike_step(rows: Arrays, anchor: State, max_knots: float) -> tuple[Arrays, State]:
    """Classify consecutive fixes of one vessel. The state is its latest kept fix."""
    columns = ("fix_id", *_POINT_COLUMNS)
    if anchor is None:
        fix_ids, t, lat, lon = (rows[name] for name in columns)
    else:
        fix_ids, t, lat, lon = (
            np.r_[anchor_value, rows[name]]
            for anchor_value, name in zip(anchor, columns)
        )

    is_kept = _select_kept_fixes(t, lat, lon, max_knots)
    last_kept_indices = np.maximum.accumulate(np.where(is_kept, np.arange(len(t)), 0))
    anchor_indices = np.r_[0, last_kept_indices[:-1]]
    status = np.where(is_kept, 0, np.where(t == t[anchor_indices], 1, 2))
    output_slice = slice(0 if anchor is None else 1, None)
    classified = {
        "fix_id": rows["fix_id"],
        "mmsi": rows["mmsi"],
        "status": status[output_slice],
        "anchor": fix_ids[anchor_indices][output_slice],
    }
    return classified, [
        values[last_kept_indices[-1]].item() for values in (fix_ids, t, lat, lon)
    ]


def _select_kept_fixes(
    t: np.ndarray, lat: np.ndarray, lon: np.ndarray, max_knots: float
) -> np.ndarray:
    """Return a mask of fixes to keep, by default the first of each second.

    After a jump, fall back to a row-by-row scan until the first fix of a second is kept again.
    """
    is_first_in_second = np.r_[True, t[1:] != t[:-1]]
    is_kept = is_first_in_second.copy()
    first_indices = np.flatnonzero(is_first_in_second)
    starts = first_indices[:-1]
    ends = first_indices[1:]
    km = in_task.distances_km(lat[starts], lon[starts], lat[ends], lon[ends])
    is_jump = in_task.speed_knots(km, t[ends] - t[starts]) > max_knots

    last_scanned_idx = -1
    for anchor_idx, jump_idx in zip(starts[is_jump], ends[is_jump]):
        if jump_idx <= last_scanned_idx:
            continue
        for idx in range(jump_idx, len(t)):
            last_scanned_idx = idx
            step_km = in_task.distance_km(
                lat[anchor_idx], lon[anchor_idx], lat[idx], lon[idx]
            )
            elapsed = t[idx] - t[anchor_idx]
            is_kept[idx] = (
                elapsed > 0 and in_task.speed_knots(step_km, elapsed) <= max_knots
            )
            if is_kept[idx] and is_first_in_second[idx]:
                break
            if is_kept[idx]:
                anchor_idx = idx
    return is_kept


def split_step(rows: Arrays, heads: State, max_knots: float) -> tuple[Arrays, State]:
    """Assign consecutive fixes of one MMSI and day to tracks. The state is each track's latest fix.

    A track's assignments do not depend on later tracks, so tracks are built one at a time.
    """
    bounds = group_bounds(
        rows, _POINT_COLUMNS
    )  # A duplicate gets the previous fix's track.
    points = np.array([rows[name][bounds[:-1]] for name in _POINT_COLUMNS], dtype=float)
    heads = list(heads or [])
    track_numbers = np.zeros(points.shape[1], np.int32)
    for track_idx in count():
        unassigned = np.flatnonzero(track_numbers == 0)
        if len(unassigned) == 0:
            break
        if track_idx == len(heads):
            heads.append(points[:, unassigned[0]].tolist())
        if matched := list(
            _extend_track(np.array(heads[track_idx]), points[:, unassigned], max_knots)
        ):
            track_numbers[unassigned[matched]] = track_idx + 1
            heads[track_idx] = points[:, unassigned[matched[-1]]].tolist()
    assigned = {name: rows[name] for name in ("fix_id", "mmsi", "day_no")}
    return assigned | {"track_no": track_numbers.repeat(np.diff(bounds))}, heads


def _extend_track(
    head: np.ndarray, points: np.ndarray, max_knots: float
) -> Iterator[int]:
    """Extend a track greedily, yielding the index of each next point reachable from its head."""
    n, idx, stride = points.shape[1], 0, _STRIDE
    while idx < n:
        reachable = _is_reachable(head, points[:, idx : idx + stride], max_knots)
        if not reachable.any():
            idx, stride = idx + stride, 2 * stride
            continue
        window_start = idx = idx + int(reachable.argmax())
        window = np.arange(window_start, min(window_start + _STRIDE, n))[:, None]
        lookahead = window + np.arange(1, _LOOKAHEAD + 1)
        reachable_ahead = (lookahead < n) & _is_reachable(
            points[:, window], points[:, lookahead.clip(max=n - 1)], max_knots
        )
        next_offsets = (
            (reachable_ahead.argmax(axis=1) + 1) * reachable_ahead.any(axis=1)
        ).tolist()
        yield idx
        while (
            idx - window_start < len(next_offsets) and next_offsets[idx - window_start]
        ):
            idx += next_offsets[idx - window_start]
            yield idx
        head = points[:, idx]
        idx = idx + 1
        stride = _STRIDE


def _is_reachable(
    earlier: np.ndarray, later: np.ndarray, max_knots: float
) -> np.ndarray:
    """Check whether the implied speed is within ``max_knots``, with a minimum step of one second."""
    km = in_task.distances_km(*earlier[1:], *later[1:])
    return in_task.speed_knots(km, np.maximum(later[0] - earlier[0], 1)) <= max_knots
