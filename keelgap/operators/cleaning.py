"""Validate, filter and deduplicate raw position reports to produce clean tracks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from keelgap.functions import clock, geo, rules
from keelgap.operators.sequencing import Sequencer
from keelgap.settings import DEFAULTS, Settings

_STEP_COLUMNS = ("prev_ts", "prev_lat", "prev_lon", "step_km", "dt_sec")


def filter_valid(fixes: DataFrame) -> DataFrame:
    """Keep valid vessel position reports, regardless of area or period."""
    return fixes.filter(rules.is_valid())


def filter_in_scope(fixes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep valid fixes in the configured period and area, and add ``dist_center_km``."""
    is_in_scope = (
        rules.is_valid() & rules.in_period(settings) & rules.in_area(settings.area)
    )
    return fixes.filter(is_in_scope).withColumn(
        "dist_center_km", rules.km_from_centre(settings.area)
    )


def with_steps(
    fixes: DataFrame, sequencer: Sequencer, *extra_lag_columns: str
) -> DataFrame:
    """Add the distance and time since the vessel's previous fix.

    The new columns are ``step_km``, ``dt_sec``, and ``prev_<column>`` for ts, lat, lon and
    ``extra_lag_columns``. All are null for a vessel's first fix.
    """
    with_previous = sequencer.with_neighbours(
        fixes, previous=("ts", "lat", "lon", *extra_lag_columns)
    )
    return with_previous.withColumns(
        {
            "step_km": geo.distance_km("prev_lat", "prev_lon", "lat", "lon"),
            "dt_sec": clock.seconds_between("prev_ts", "ts"),
        }
    )


def implied_knots() -> Column:
    """Return the speed of a :func:`with_steps` step; 0 for a first fix or a same-second step."""
    return geo.speed_knots("step_km", "dt_sec")


def is_jump(settings: Settings = DEFAULTS) -> Column:
    """Check whether a step from :func:`with_steps` exceeds the maximum plausible speed."""
    return implied_knots() > settings.jump_knots


def remove_jumps(
    fixes: DataFrame, sequencer: Sequencer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop fixes whose implied speed from the previous fix is implausible.

    The previous fix is used even if it is itself dropped, so the fix returning from a jump is
    also removed. Use ``despiking.despike`` to compare against the last kept fix instead.
    """
    steps = with_steps(sequencer.spread(fixes), sequencer)
    return steps.filter(~is_jump(settings)).drop(*_STEP_COLUMNS)


def with_spikes(
    deduplicated: DataFrame, sequencer: Sequencer, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``is_spike``, flagging isolated outliers where the track jumps away and straight back.

    When two vessels sharing an MMSI report alternately, every fix is an outlier, so none is flagged.
    """
    point_columns = ("ts", "lat", "lon")
    with_adjacent = sequencer.with_neighbours(
        deduplicated, previous=point_columns, following=point_columns
    )
    step_prefixes = {
        "to": ("prev_", ""),
        "on": ("", "next_"),
        "past": ("prev_", "next_"),
    }
    for step, (start, end) in step_prefixes.items():
        with_adjacent = with_adjacent.withColumns(
            {
                "step_km": geo.distance_km(
                    f"{start}lat", f"{start}lon", f"{end}lat", f"{end}lon"
                ),
                "dt_sec": clock.seconds_between(f"{start}ts", f"{end}ts"),
            }
        ).withColumn(f"jumps_{step}", is_jump(settings))
    flagged = with_adjacent.withColumn(
        "odd", expr("jumps_to AND jumps_on AND NOT jumps_past")
    )
    with_adjacent_flags = sequencer.with_neighbours(
        flagged, previous=["odd"], following=["odd"]
    )
    output_columns = dict.fromkeys([*deduplicated.columns, *sequencer.partition])
    return with_adjacent_flags.selectExpr(
        *output_columns, "(odd AND NOT prev_odd AND NOT next_odd) IS TRUE AS is_spike"
    )


def drop_service_craft(fixes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Drop fixes from service craft, which routinely go alongside other vessels."""
    return fixes.filter(~rules.is_service_craft(settings))


def filter_under_way(fixes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep fixes from vessels under way, so adjacent moored vessels produce no contacts."""
    return fixes.filter(rules.is_under_way(settings))


def moving(cleaned_fixes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the detection input: fixes from vessels under way, excluding service craft."""
    return drop_service_craft(filter_under_way(cleaned_fixes, settings), settings)


def deduplicate_per_second(fixes: DataFrame, sequencer: Sequencer) -> DataFrame:
    """Deduplicate fixes by vessel and timestamp, keeping the first in track order."""
    with_previous = sequencer.with_neighbours(fixes, previous=("ts",))
    return with_previous.filter(~col("ts").eqNullSafe(col("prev_ts"))).drop("prev_ts")
