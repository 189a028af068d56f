"""Find and aggregate contacts: pairs of fixes from different vessels close in space and time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, least

from keelgap.functions import geo, rules
from keelgap.functions.numbers import to_millimetres
from keelgap.operators.pairing import find_close_pairs
from keelgap.operators.scoring import with_score
from keelgap.operators.sequencing import Sequencer
from keelgap.settings import DEFAULTS, Reach, Settings
from keelgap.storage.workspace import materialise

PAIR_KEYS = ("mmsi_a", "mmsi_b")
MOMENT_KEYS = (*PAIR_KEYS, "ts_a", "ts_b")

# A stationary vessel reports only every three minutes, hence the long time limit.
NEAR_HIT_REACH = Reach(metres=50.0, seconds=180)


def find_contacts(
    fixes: DataFrame,
    sequencer: Sequencer,
    reach: Reach,
    aggregates: Sequence[Column] = (),
    opposite: str | None = None,
) -> DataFrame:
    """Run ``pairing.find_close_pairs`` on fixes deduplicated by vessel, timestamp and position.

    Duplicates are merged into one point, summarised by ``aggregates``, before the join. If
    ``sequencer`` has keys besides ``mmsi``, only points with equal values for those keys
    are paired.
    """
    point_keys = [*sequencer.partition, "ts", "lat", "lon", *filter(None, [opposite])]
    sliced_fixes = sequencer.spread(fixes)
    points = (
        sliced_fixes.groupBy(point_keys).agg(*aggregates)
        if aggregates
        else sliced_fixes.select(point_keys).distinct()
    )
    points, salt = salt_dense_cells(points, sequencer)
    return find_close_pairs(
        points, reach, sequencer.keys[1:], opposite, salt, sequencer.tasks
    )


def salt_dense_cells(
    points: DataFrame, sequencer: Sequencer
) -> tuple[DataFrame, str | None]:
    """Return ``(points, salt column)``, materialising and salting only if cells may be skewed."""
    if not sequencer.has_bursts:
        return points, None
    salt = (
        sequencer.slice_column if sequencer.slice_column in points.columns else "mmsi"
    )
    return materialise(points, "points"), salt


def first_fix_aggregates(*columns: str) -> list[Column]:
    """Build aggregates selecting a point's lowest-ID fix, the only one that can win a tie-break."""
    first_values = (expr(f"min_by({name}, fix_id) AS {name}") for name in columns)
    return [expr("min(fix_id) AS fix_id"), *first_values]


def select_closest_contacts(
    contacts: DataFrame, per: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Return each group's closest contact to the millimetre, breaking ties by time, then fix ID."""
    tie_breakers = [
        name for name in ("ts_a", "ts_b", "fix_id_a", "fix_id_b") if name not in per
    ]
    other_columns = [
        name for name in contacts.columns if name not in (*per, *tie_breakers)
    ]
    return (
        contacts.withColumn("_mm", to_millimetres("dist_m"))
        .groupBy(*per)
        .agg(
            expr(f"min(struct(_mm, {', '.join(tie_breakers + other_columns)})) AS best")
        )
        .selectExpr(*per, *(f"best.{name}" for name in tie_breakers + other_columns))
    )


def to_scored_events(contacts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Convert contacts to scored events at the earlier timestamp and the vessels' midpoint."""
    return with_score(contacts, settings).withColumns(
        {
            "collision_ts": least("ts_a", "ts_b"),
            "collision_lat": expr("(lat_a + lat_b) / 2"),
            "collision_lon": geo.mid_longitude("lon_a", "lon_b"),
        }
    )


def aggregate_contacts_by_moment(
    fixes: DataFrame, sequencer: Sequencer, reach: Reach = DEFAULTS.contact
) -> DataFrame:
    """Return the contact count and minimum distance per vessel pair and timestamp pair."""
    return (
        find_contacts(fixes, sequencer, reach, [expr("count(*) AS n")])
        .groupBy(*MOMENT_KEYS)
        .agg(expr("sum(n_a * n_b) AS n_fix_pairs"), expr("min(dist_m) AS min_dist_m"))
    )


def aggregate_contacts_by_pair(
    fixes: DataFrame, sequencer: Sequencer, reach: Reach = DEFAULTS.contact
) -> DataFrame:
    """Summarise contacts per vessel pair: distinct timestamp pairs, minimum distance, time range."""
    contacts = find_contacts(fixes, sequencer, reach)
    return contacts.groupBy(*PAIR_KEYS).agg(
        expr("count(DISTINCT ts_a, ts_b) AS n_contacts"),
        expr("min(dist_m) AS min_dist_m"),
        expr("min(least(ts_a, ts_b)) AS first_ts"),
        expr("max(greatest(ts_a, ts_b)) AS last_ts"),
    )


def find_near_hits(
    cleaned_fixes: DataFrame,
    sequencer: Sequencer,
    reach: Reach = NEAR_HIT_REACH,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarise contacts within ``reach`` for each pair of a moving and a stationary vessel."""
    is_stationary = rules.is_stationary(settings)
    is_moving = rules.is_under_way(settings) & ~rules.is_service_craft(settings)
    candidate_fixes = cleaned_fixes.filter(is_stationary | is_moving).withColumn(
        "still", is_stationary
    )
    contacts = find_contacts(
        candidate_fixes, sequencer, reach, [expr("max(sog) AS sog")], opposite="still"
    )
    close_passes = contacts.selectExpr(
        "if(still_a, mmsi_b, mmsi_a) AS moving_mmsi",
        "if(still_b, mmsi_b, mmsi_a) AS still_mmsi",
        "if(still_a, ts_b, ts_a) AS ts",
        "greatest(sog_a, sog_b) AS sog",
        "dist_m",
    )
    return close_passes.groupBy("moving_mmsi", "still_mmsi").agg(
        expr("count(DISTINCT ts) AS n_fixes"),
        expr("min(ts) AS first_ts"),
        expr("min(dist_m) AS min_dist_m"),
        expr("max(sog) AS max_sog"),
    )
