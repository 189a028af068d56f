"""Changes in a vessel's motion since its previous fix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keelgap.functions import clock, geo
from keelgap.functions.numbers import round_half_up
from keelgap.operators.sequencing import Sequencer

# Columns compared between consecutive fixes.
MOTION_COLUMNS = ("ts", "sog", "cog")


def with_history(moving_fixes: DataFrame, sequencer: Sequencer) -> DataFrame:
    """Add the deltas from :func:`with_changes` and set ``is_last_signal`` on each vessel's last row.

    The flag marks the last row within ``moving_fixes``, so a vessel that only slows down or leaves
    the area is flagged too. ``silence.last_signal_causes`` distinguishes these cases.
    """
    sequenced_fixes = sequencer.with_neighbours(
        sequencer.spread(moving_fixes), previous=MOTION_COLUMNS, following=("ts",)
    )
    flagged_fixes = sequenced_fixes.withColumn(
        "is_last_signal", expr("int(next_ts IS NULL)")
    )
    return with_changes(flagged_fixes).drop("next_ts")


def with_changes(sequenced_fixes: DataFrame) -> DataFrame:
    """Replace ``prev_ts``, ``prev_sog`` and ``prev_cog`` with deltas from the previous fix.

    ``delta_sog`` and ``report_interval_sec`` are null, and ``delta_cog`` is 0, where there is
    no value to compare with.
    """
    return (
        sequenced_fixes.withColumn("_turn", geo.angle_between("cog", "prev_cog"))
        .withColumns(
            {
                "delta_sog": round_half_up("sog - prev_sog", 2),
                "delta_cog": round_half_up("coalesce(_turn, 0)", 2),
                "report_interval_sec": clock.seconds_between("prev_ts", "ts"),
            }
        )
        .drop("_turn", *(f"prev_{name}" for name in MOTION_COLUMNS))
    )
