"""Tests comparing the track algorithms with sequential reference implementations."""

import math
import random
from functools import partial
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from keelgap.operators import cleaning, despiking, movement, simplification, smoothing
from keelgap.operators.batches import concatenate, take
from keelgap.operators.sequencing import track_order
from keelgap.queries import tracks
from tests.building import (
    timestamp_at,
    make_fix,
    make_dataframe,
    metres_between,
    assign_fix_ids,
    place,
)
from tests.comparing import assert_rows_equal, assert_tables_equal

METRES_PER_SECOND_AT_60_KNOTS = 60 * 1852 / 3600


def group_into_tracks(fixes: list[dict], daily: bool = False) -> list[list[dict]]:
    ordered = sorted(fixes, key=lambda row: (row["mmsi"], row["ts"], row["fix_id"]))
    grouped = groupby(ordered, lambda row: (row["mmsi"], daily and row["ts"].date()))
    return [list(rows) for _, rows in grouped]


def can_reach(earlier: dict, later: dict) -> bool:
    seconds = max((later["ts"] - earlier["ts"]).total_seconds(), 1)
    return metres_between(earlier, later) <= METRES_PER_SECOND_AT_60_KNOTS * seconds


def reference_flag_spikes(fixes: list[dict]) -> list[tuple]:
    flagged = []
    for anchor, *remaining in group_into_tracks(fixes):
        flagged.append((anchor["fix_id"], anchor["mmsi"], "kept", None))
        for row in remaining:
            status = "repeat" if row["ts"] == anchor["ts"] else "jump"
            status = "kept" if status == "jump" and can_reach(anchor, row) else status
            flagged.append((row["fix_id"], row["mmsi"], status, anchor["fix_id"]))
            anchor = row if status == "kept" else anchor
    return flagged


def split(day_fixes: list[dict]) -> list[int]:
    heads, track_numbers = {}, []
    for row in day_fixes:
        track_no = next(
            (track_no for track_no, head in heads.items() if can_reach(head, row)),
            len(heads) + 1,
        )
        heads[track_no] = row
        track_numbers.append(track_no)
    return track_numbers


def smooth_by_block(spark, fixes: list[dict], block_fixes: int = smoothing.BLOCK_FIXES):
    sequencer = track_order(fixes_df := make_dataframe(spark, fixes))
    return smoothing.smooth(
        cleaning.with_spikes(fixes_df, sequencer), sequencer, block_fixes=block_fixes
    )


def reference_simplify_track(track: list[dict]) -> list[dict]:
    if len(track) <= 2:
        return track
    first, last = track[0], track[-1]

    def compute_deviation(row: dict) -> float:
        fraction = (row["ts"] - first["ts"]) / (last["ts"] - first["ts"])
        interpolated = {
            axis: first[axis] + (last[axis] - first[axis]) * fraction
            for axis in ("lat", "lon")
        }
        return round(metres_between(row, interpolated), 3)

    split_index = max(
        range(1, len(track) - 1), key=lambda i: compute_deviation(track[i])
    )
    if compute_deviation(track[split_index]) <= 25:
        return [first, last]
    return (
        reference_simplify_track(track[: split_index + 1])
        + reference_simplify_track(track[split_index:])[1:]
    )


def test_despiking_is_exact_when_initial_slice_state_cannot_be_inferred(cramped):
    """Fixes from two distant transmitters interleave, so a scan follows whichever it sees first."""
    rng = random.Random(1)
    fixes = assign_fix_ids(
        *(make_fix(1, t, north=rng.choice((0, 80_000))) for t in range(700))
    )
    fixes_df = make_dataframe(cramped, fixes)
    assert_rows_equal(
        despiking.despike(fixes_df, track_order(fixes_df)), reference_flag_spikes(fixes)
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 12), st.sampled_from([0, 20, 70, 200, 9000])),
        min_size=2,
    ),
    st.integers(min_value=0),
)
def test_despiking_in_two_batches_matches_reference_for_any_split(steps, split_index):
    sorted_steps = sorted(steps, key=lambda step: step[0])
    fixes = assign_fix_ids(*(make_fix(1, t, north, t=t) for t, north in sorted_steps))
    columns = {
        n: np.array([row[n] for row in fixes])
        for n in ("fix_id", "mmsi", "t", "lat", "lon")
    }
    step = partial(despiking.despike_step, max_knots=60)
    split_index = 1 + split_index % (len(fixes) - 1)
    first, state = step(take(columns, slice(split_index)), None)
    second, _ = step(take(columns, slice(split_index, None)), state)
    flagged = concatenate([first, second])
    assert list(zip(flagged["status"], flagged["anchor"])) == [
        (("kept", "repeat", "jump").index(status), anchor or 1)
        for _, _, status, anchor in reference_flag_spikes(fixes)
    ]


@pytest.mark.parametrize("ships", [2, 5, 40])
def test_track_splitting_in_batches_matches_reference(ships):
    rng = random.Random(ships)
    fixes = assign_fix_ids(
        *(
            make_fix(
                1,
                t,
                9000 * rng.randrange(ships) + rng.choice((0, 0, 40, 90)),
                t=t,
                day_no=0,
            )
            for t in sorted(rng.choices(range(1500), k=2500))
        )
    )
    columns = {name: np.array([row[name] for row in fixes]) for name in fixes[0]}
    track_numbers, heads = [], None
    for batch_slice in (slice(1), slice(1, 1400), slice(1400, None)):
        assigned, heads = despiking.split_step(
            take(columns, batch_slice), heads, max_knots=60
        )
        track_numbers += assigned["track_no"].tolist()
    assert track_numbers == split(fixes)


def test_job_count_does_not_grow_with_slice_count_for_shared_mmsi(cramped):
    """An outlier in each slice starts a track that never expires, so speculative states never converge."""
    context, job_counts = cramped.sparkContext, []
    for n in (600, 3000):
        fixes = assign_fix_ids(
            *(make_fix(1, t, north=0 if t % 25 else -4000 * t) for t in range(n))
        )
        sequencer = track_order(fixes_df := make_dataframe(cramped, fixes))
        context.setJobGroup(f"split {n}", "")
        actual = (
            despiking.split_tracks(fixes_df, sequencer)
            .select("fix_id", "track_no")
            .toArrow()
        )
        context.setJobGroup("", "")
        assert_rows_equal(actual, enumerate(split(fixes), 1))
        job_counts.append(len(context.statusTracker().getJobIdsForGroup(f"split {n}")))
    assert 0 < job_counts[1] <= job_counts[0] + 2


@pytest.mark.parametrize(
    "origin", [(55.2, 14.2), (-40.0, 179.999)], ids=["baltic", "date line"]
)
def test_smoothing_reduces_error_and_reports_calibrated_uncertainty(spark, origin):
    """A vessel circles at 5 m/s for two hours; a third of its fixes lack speed or course."""
    rng = random.Random(4)
    ground_truth = {}
    fixes = []
    for fix_id, t in enumerate(range(0, 7200, 10)):
        angle = t * 5 / 2000
        north = 2000 * math.sin(angle)
        east = -2000 * math.cos(angle)
        ground_truth[fix_id] = place(north, east, origin) | {
            "cog": math.degrees(angle) % 360
        }
        observed = place(north + rng.gauss(0, 8), east + rng.gauss(0, 8), origin)
        observed["lon"] = (observed["lon"] + 180) % 360 - 180
        observed["sog"] = 9.72 + rng.gauss(0, 0.3)
        observed["cog"] = (math.degrees(angle) + rng.gauss(0, 2)) % 360
        observed |= rng.choice([{}, {}, {}, {}, {"sog": 102.3}, {"cog": None}])
        fixes.append(make_fix(1, t, fix_id=fix_id, **observed))

    smoothed = smooth_by_block(spark, fixes).toArrow().to_pylist()

    def per_axis_rmse(rows: list[dict]) -> float:
        return math.sqrt(
            np.mean([metres_between(r, ground_truth[r["fix_id"]]) ** 2 for r in rows])
            / 2
        )

    assert sorted(row["fix_id"] for row in smoothed) == sorted(ground_truth)
    assert per_axis_rmse(smoothed) < per_axis_rmse(fixes) / 2
    reported_sd = np.mean([row["position_sd_m"] for row in smoothed])
    assert per_axis_rmse(smoothed) == pytest.approx(reported_sd, rel=0.3)
    assert np.mean([abs(row["sog"] - 9.72) for row in smoothed]) < 0.2
    assert (
        max(
            abs((r["cog"] - ground_truth[r["fix_id"]]["cog"] + 180) % 360 - 180)
            for r in smoothed
        )
        < 8
    )


def test_smoothing_preserves_isolated_fixes_and_does_not_blend_across_jumps(spark):
    fixes = assign_fix_ids(
        make_fix(1, 0, sog=None),
        make_fix(2, 0),
        make_fix(2, 10, north=50_000),
        make_fix(3, 0, lat=90.0),
    )
    smoothed_df = smooth_by_block(spark, fixes).select(
        "fix_id", "residual_m", "position_sd_m"
    )
    assert_rows_equal(smoothed_df, [(fix_id, 0, 8) for fix_id in range(1, 5)])


def test_sparse_track_smoothing_is_independent_of_time_of_day(spark, data):
    steps = [(0, 0), (360, 1800), (720, 3600)]
    fixes = [
        make_fix(start, start + t, north, sog=None)
        for start in (1, 1620)
        for t, north in steps
    ]
    smoothed_df = tracks.smooth_tracks(spark, data(fixes=assign_fix_ids(*fixes)))
    early_df, late_df = (
        smoothed_df.filter(f"mmsi = {mmsi}").drop("fix_id", "mmsi", "ts")
        for mmsi in (1, 1620)
    )
    assert_tables_equal(early_df, late_df)
    assert smoothed_df.filter("abs(sog - 9.72) > 0.01 OR speed_sd_knots > 4").isEmpty()


def test_spike_and_next_fix_are_smoothed_onto_track(spark, data):
    fixes = [
        make_fix(1, t, north=5 * t, east=50_000 * (t == 40), sog=9.72)
        for t in range(0, 90, 10)
    ]
    smoothed = (
        tracks.smooth_tracks(spark, data(fixes=assign_fix_ids(*fixes, *fixes)))
        .toArrow()
        .to_pylist()
    )
    assert sorted(row["fix_id"] for row in smoothed) == list(range(1, 10))
    assert all(
        metres_between(row, place(50 * (row["fix_id"] - 1))) < 0.1 for row in smoothed
    )


def test_blockwise_smoothing_matches_full_track_smoothing(spark):
    rng = random.Random(5)
    fixes = assign_fix_ids(
        *(make_fix(1, t, 5 * t + rng.gauss(0, 8)) for t in range(2500))
    )
    blockwise_df, full_track_df = (
        smooth_by_block(spark, fixes, n).drop("cog") for n in (300, 10_000)
    )
    assert_tables_equal(
        blockwise_df.drop("residual_m"), full_track_df.drop("residual_m")
    )


def test_resampling_and_simplification_handle_date_line_crossing(spark):
    lons = {-30: 179.998, 30: -179.996, 90: -179.99}
    fixes_df = make_dataframe(
        spark, assign_fix_ids(*(make_fix(1, t, lon=lon) for t, lon in lons.items()))
    )
    resampled_df = movement.resample(fixes_df, track_order(fixes_df))
    assert_rows_equal(
        resampled_df.select("minute_ts", "lon"),
        [(timestamp_at(0), -179.999), (timestamp_at(60), -179.993)],
    )
    assert_rows_equal(simplification.simplify(fixes_df).select("fix_id"), [(1,), (3,)])
