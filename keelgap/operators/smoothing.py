"""Estimate position and velocity from noisy reports with a Rauch-Tung-Striebel smoother.

Vessels follow a constant-velocity model with random acceleration. The state is in earth-centred
coordinates, so the antimeridian and the poles need no special handling, and since the noise is
isotropic the three axes share one 2 x 2 covariance matrix.

Long tracks are smoothed in blocks of consecutive fixes. Blocks overlap by enough fixes on either
side, regardless of time gaps, that the influence of more distant fixes is below rounding error.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelgap.functions import geo, in_task, rules, sql
from keelgap.operators.batches import Arrays, map_groups
from keelgap.operators.sequencing import Sequencer
from keelgap.settings import DEFAULTS, Settings

BLOCK_FIXES = 2048

# After this many time constants, a metre-scale error has decayed below double precision.
_WARMUP_FIXES = 24

# The x, y and z components of the local east and north unit vectors.
_EAST = ("-sin(radians(lon))", "cos(radians(lon))", "0")
_NORTH = (
    "-sin(radians(lat)) * cos(radians(lon))",
    "-sin(radians(lat)) * sin(radians(lon))",
    "cos(radians(lat))",
)
_POSITION = ("x", "y", "z")
_VELOCITY = ("vx", "vy", "vz")
_ESTIMATES = (*_POSITION, *_VELOCITY, "position_sd_m", "speed_sd", "residual_m")


@dataclass(frozen=True)
class Noise:
    """Standard deviations of the measurement and process noise, in metres and seconds."""

    position: float = 8.0
    velocity: float = 0.25
    # Standard deviation for a missing velocity, which is imputed as 0.
    unknown_velocity: float = 1000.0
    # Process noise: velocity drift over one second, growing with the square root of time.
    drift: float = 0.15

    @property
    def memory(self) -> int:
        """The number of fixes until one's influence is negligible, at the maximum rate of 1 Hz."""
        max_time_constant = max(
            self.position / self.velocity, 2 * math.sqrt(self.position / self.drift), 1
        )
        return math.ceil(_WARMUP_FIXES * max_time_constant)


DEFAULT_NOISE = Noise()


def smooth(
    fixes: DataFrame,
    tracks: Sequencer,
    noise: Noise = DEFAULT_NOISE,
    settings: Settings = DEFAULTS,
    block_fixes: int = BLOCK_FIXES,
) -> DataFrame:
    """Estimate lat, lon, sog and cog at each fix using both earlier and later fixes.

    The input must have at most one fix per vessel and second. Fixes flagged ``is_spike`` are
    treated as missing measurements but still get an estimate. ``position_sd_m`` and
    ``speed_sd_knots`` are per-axis standard deviations, and ``residual_m`` is the distance from
    the reported position.
    """
    cartesian_velocity = {
        name: expr(f"v_east * {east} + v_north * {north}")
        for name, east, north in zip(_VELOCITY, _EAST, _NORTH)
    }
    first_block, last_block = (
        f"greatest(nth {sign} {noise.memory}, 0) div {block_fixes}" for sign in "-+"
    )
    measurements = (
        tracks.with_row_number(fixes, "nth")
        .withColumns(rules.clean_motion_columns(settings))
        .withColumns(geo.to_cartesian() | geo.ground_velocity())
        .withColumns(cartesian_velocity)
        .selectExpr("*", f"explode(sequence({first_block}, {last_block})) AS block")
        .selectExpr(
            "*", "unix_seconds(ts) AS t", f"block = nth div {block_fixes} AS is_own"
        )
        .select(
            "mmsi", "block", "is_own", "is_spike", "fix_id", "t", *_POSITION, *_VELOCITY
        )
    )
    estimates = map_groups(
        measurements,
        keys=("mmsi", "block"),
        order=("t",),
        kernel=partial(estimate, noise=noise, max_knots=settings.jump_knots),
        schema="fix_id long, mmsi long, t long, "
        + ", ".join(f"{name} double" for name in _ESTIMATES),
    )
    return _to_reports(estimates)


def _to_reports(estimates: DataFrame) -> DataFrame:
    east, north = (
        " + ".join(f"{name} * {unit}" for name, unit in zip(_VELOCITY, direction))
        for direction in (_EAST, _NORTH)
    )
    mps_per_knot = sql(geo.METRES_PER_SECOND_PER_KNOT)
    position = ("degrees(atan2(z, hypot(x, y))) AS lat", "degrees(atan2(y, x)) AS lon")
    return (
        estimates.selectExpr("*", *position)
        .selectExpr("*", f"{east} AS v_east", f"{north} AS v_north")
        .selectExpr(
            "fix_id",
            "mmsi",
            "timestamp_seconds(t) AS ts",
            "lat",
            "lon",
            f"hypot(v_east, v_north) / {mps_per_knot} AS sog",
            "pmod(degrees(atan2(v_east, v_north)), 360) AS cog",
            "position_sd_m",
            f"speed_sd / {mps_per_knot} AS speed_sd_knots",
            "residual_m",
        )
    )


def estimate(
    rows: Arrays, bounds: np.ndarray, noise: Noise, max_knots: float
) -> Arrays:
    """Smooth a batch of track segments, vectorised so that step k handles the k-th fix of each."""
    position = np.column_stack([rows[name] for name in _POSITION])
    velocity = np.column_stack([rows[name] for name in _VELOCITY])
    measurement = np.stack([position, np.nan_to_num(velocity)], axis=1)
    measurement_cov = np.zeros((len(position), 2, 2))
    measurement_cov[:, 0, 0] = noise.position**2
    is_velocity_missing = np.isnan(velocity[:, 0])
    measurement_cov[:, 1, 1] = (
        np.where(is_velocity_missing, noise.unknown_velocity, noise.velocity) ** 2
    )

    dt = np.diff(rows["t"], prepend=rows["t"][0]).astype(float)
    transition = np.tile(np.eye(2), (len(dt), 1, 1))
    transition[:, 0, 1] = dt
    process_cov = noise.drift**2 * np.array(
        [[dt**3 / 3, dt**2 / 2], [dt**2 / 2, dt]]
    ).transpose(2, 0, 1)

    is_missing = rows["is_spike"].copy()
    is_missing[bounds[:-1]] = False
    step_indices = _group_indices_by_step(
        position, rows["t"], is_missing, bounds, max_knots
    )
    state = measurement.copy()
    cov = measurement_cov.copy()
    predicted = np.empty_like(state)
    predicted_cov = np.empty_like(cov)
    for idx in step_indices:
        predicted[idx] = transition[idx] @ state[idx - 1]
        predicted_cov[idx] = (
            transition[idx] @ cov[idx - 1] @ transition[idx].mT + process_cov[idx]
        )
        gain = predicted_cov[idx] @ np.linalg.inv(
            predicted_cov[idx] + measurement_cov[idx]
        )
        state[idx] = predicted[idx] + gain @ (measurement[idx] - predicted[idx])
        cov[idx] = gain @ measurement_cov[idx]
        missing_idx = idx[is_missing[idx]]
        state[missing_idx], cov[missing_idx] = (
            predicted[missing_idx],
            predicted_cov[missing_idx],
        )
    for idx in reversed(step_indices):
        gain = cov[idx - 1] @ transition[idx].mT @ np.linalg.inv(predicted_cov[idx])
        state[idx - 1] += gain @ (state[idx] - predicted[idx])
        cov[idx - 1] += gain @ (cov[idx] - predicted_cov[idx]) @ gain.mT

    residual = np.linalg.norm(state[:, 0] - position, axis=1)
    std_dev = np.sqrt(np.diagonal(cov, axis1=1, axis2=2))
    values = (*state[:, 0].T, *state[:, 1].T, *std_dev.T, residual)
    result = {name: rows[name] for name in ("fix_id", "mmsi", "t")} | dict(
        zip(_ESTIMATES, values)
    )
    return {name: column[rows["is_own"]] for name, column in result.items()}


def _group_indices_by_step(
    position: np.ndarray,
    t: np.ndarray,
    is_missing: np.ndarray,
    bounds: np.ndarray,
    max_knots: float,
) -> list[np.ndarray]:
    """Group row indices by offset in their segment, skipping offset 0. A jump starts a new segment."""
    row_idx = np.arange(len(t))
    prev_valid_idx = np.r_[
        0, np.maximum.accumulate(np.where(is_missing, 0, row_idx))[:-1]
    ]
    step_km = np.linalg.norm(position - position[prev_valid_idx], axis=1) / 1000
    is_segment_start = ~is_missing & (
        in_task.speed_knots(step_km, np.maximum(t - t[prev_valid_idx], 1)) > max_knots
    )
    is_segment_start[bounds[:-1]] = True
    offset = row_idx - np.maximum.accumulate(np.where(is_segment_start, row_idx, 0))
    return np.split(np.argsort(offset, kind="stable"), np.cumsum(np.bincount(offset)))[
        1:-1
    ]
