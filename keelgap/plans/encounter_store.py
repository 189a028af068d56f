"""Incremental encounter store that matches a full recompute while reprocessing only changed days.

A change to the fixes affects contacts only on the same day and shortly after. However, it can
affect scores weeks away: a vessel's previous fix may be that old, and its last signal can shift
to another fix. Two small daily tables are therefore maintained: each pair's closest contact with
its same-day danger signs, and each vessel's day boundaries (its first and last moving fix).
Cross-day signs are derived from the second table and merged into the first at scoring time. A
pair is rescored only if its contacts or either vessel's day boundaries have changed.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    when,
)

from keelgap.functions import clock, geo
from keelgap.functions.numbers import to_millimetres
from keelgap.operators import scoring
from keelgap.operators.contacts import (
    PAIR_KEYS,
    to_scored_events,
    select_closest_contacts,
    find_contacts,
    first_fix_aggregates,
)
from keelgap.operators.history import MOTION_COLUMNS, with_changes
from keelgap.operators.lookups import Lookup
from keelgap.plans.detection import EVENT_VALUE_COLUMNS, Detection
from keelgap.settings import DEFAULTS, Settings
from keelgap.storage.versioned import (
    NO_PARTITION,
    VersionedTable,
    by_day,
    week_partition,
)
from keelgap.storage.workspace import materialise, materialise_together, scratch


class EncounterStore:
    """Stores each vessel pair's scored closest approach, derived from fixes partitioned by day."""

    def __init__(
        self, fixes: VersionedTable, path: str, settings: Settings = DEFAULTS
    ) -> None:
        self._fixes = fixes
        self._settings = settings
        week = expr("floor(day_no / 7)")
        self._daily_contacts = VersionedTable(
            fixes.spark, f"{path}/daily_contacts", week
        )
        self._day_ends = VersionedTable(fixes.spark, f"{path}/day_ends", week)
        self.table = VersionedTable(
            fixes.spark, f"{path}/pairs", week_partition("collision_ts")
        )

    def refresh(self) -> None:
        """Insert, update and delete pairs to match the current fixes. Safe to interrupt and retry.

        If the settings have changed since the last refresh, every day is reprocessed.
        """
        source_version = self._fixes.version()
        settings_repr = repr(self._settings)
        metadata = self.table.version().notes
        processed_version = (
            metadata["fixes_version"]
            if metadata.get("settings") == settings_repr
            else 0
        )
        if processed_version == source_version.number:
            return
        day_offsets = range(self._days_affected() + 1)
        changed_days = source_version.changed_since(processed_version) - {NO_PARTITION}
        stale_days = {day + offset for day in changed_days for offset in day_offsets}
        input_days = {day - offset for day in stale_days for offset in day_offsets}
        with scratch(self._fixes.spark):
            detection = Detection.over(
                self._fixes.read(input_days, source_version), self._settings
            )
            contacts, day_boundaries = materialise_together(
                _daily_contacts(detection, stale_days),
                _day_ends(detection.moving),
                label="days",
            )
            _replace_days(self._daily_contacts, contacts, stale_days)
            _replace_days(self._day_ends, day_boundaries, stale_days)
            affected_pairs = (
                self._affected_pairs(metadata) if processed_version else None
            )
            self.table.sync(
                self._scored_pairs(affected_pairs),
                affected_pairs,
                fixes_version=source_version.number,
                contacts_version=self._daily_contacts.version().number,
                ends_version=self._day_ends.version().number,
                settings=settings_repr,
            )

    def _days_affected(self) -> int:
        """Return the number of subsequent days whose contacts a fix can affect.

        A fix can cause the next one to be flagged as a jump for as long as it takes to cross the
        area. That can change the danger signs of a later fix on the same day, whose contact may
        fall after midnight.
        """
        settings = self._settings
        crossing_hours = (
            2 * settings.area.radius_km / geo.KM_PER_NM / settings.jump_knots
        )
        return math.ceil(crossing_hours / 24) + math.ceil(
            settings.contact.seconds / clock.DAY
        )

    def _affected_pairs(self, metadata: dict) -> DataFrame | None:
        """Return the pairs that may need rescoring since the last refresh, or None to rescore all."""
        contact_changes = self._daily_contacts.changes_since(
            metadata.get("contacts_version", 0)
        )
        boundary_changes = self._day_ends.changes_since(metadata.get("ends_version", 0))
        if contact_changes is None or boundary_changes is None:
            return None
        pair_vessels = self._daily_contacts.read().select(
            *PAIR_KEYS, explode(array(*PAIR_KEYS)).alias("mmsi")
        )
        changed_vessel_pairs = Lookup(
            boundary_changes.select("mmsi").distinct(), "mmsi"
        ).join_to(pair_vessels)
        return materialise(
            changed_vessel_pairs.select(*PAIR_KEYS)
            .union(contact_changes.select(*PAIR_KEYS))
            .distinct(),
            "pairs",
        )

    def _scored_pairs(self, affected_pairs: DataFrame | None) -> DataFrame:
        contacts = self._daily_contacts.read().drop("day_no")
        day_boundaries = self._day_ends.read()
        if affected_pairs is not None:
            contacts = contacts.join(affected_pairs, list(PAIR_KEYS), "semi")
            vessels = affected_pairs.select(
                explode(array(*PAIR_KEYS)).alias("mmsi")
            ).distinct()
            day_boundaries = day_boundaries.join(vessels, "mmsi", "semi")
        pairs = select_closest_contacts(contacts)
        cross_day_signs = _signs_across_days(day_boundaries)
        for side in "ab":
            pairs = (
                pairs.join(
                    cross_day_signs.toDF(f"fix_id_{side}", "further"),
                    f"fix_id_{side}",
                    "left",
                )
                .withColumn(
                    f"signs_{side}", expr(f"signs_{side} | coalesce(further, 0)")
                )
                .drop("further")
            )
        return to_scored_events(pairs, self._settings).select(
            *PAIR_KEYS, *EVENT_VALUE_COLUMNS
        )


def _replace_days(table: VersionedTable, df: DataFrame, days: set[int]) -> None:
    is_target_day = col("day_no").isin(sorted(days))
    df = df.filter(is_target_day)
    if table.exists():
        weeks = {day // 7 for day in days}
        table.replace(table.read(weeks).filter(~is_target_day).unionByName(df), weeks)
    else:
        table.append(df)


def _signs_from_previous(lagged_fixes: DataFrame) -> DataFrame:
    changes = with_changes(lagged_fixes).withColumn("is_last_signal", lit(0))
    return changes.withColumn("signs", scoring.signs_bitmask())


def _daily_contacts(detection: Detection, days: set[int]) -> DataFrame:
    """Return each pair's closest contact per day, with danger signs from same-day fixes only.

    A contact is assigned to the day of its later fix. Results are complete only for ``days``.
    """
    tracks = detection.tracks
    contact_thresholds = detection.settings.contact
    candidate_days = clock.overlapping_periods(
        "ts", 0, contact_thresholds.seconds, clock.DAY
    )
    overlaps_target_days = arrays_overlap(
        candidate_days, lit(sorted(days)).cast("array<bigint>")
    )
    is_same_day = by_day("prev_ts") == by_day()
    lagged_fixes = tracks.with_neighbours(
        detection.moving, previous=MOTION_COLUMNS
    ).withColumns(
        {
            f"prev_{name}": when(is_same_day, col(f"prev_{name}"))
            for name in MOTION_COLUMNS
        }
    )
    fixes_with_signs = _signs_from_previous(lagged_fixes.filter(overlaps_target_days))
    contacts = find_contacts(
        fixes_with_signs, tracks, contact_thresholds, first_fix_aggregates("signs")
    )
    return select_closest_contacts(
        contacts.withColumn("day_no", by_day("greatest(ts_a, ts_b)")),
        (*PAIR_KEYS, "day_no"),
    )


def _day_ends(moving_fixes: DataFrame) -> DataFrame:
    fix_struct = "struct(ts, fix_id, sog, cog)"
    return moving_fixes.groupBy("mmsi", by_day().alias("day_no")).agg(
        expr(f"min({fix_struct}) AS first"), expr(f"max({fix_struct}) AS last")
    )


def _signs_across_days(day_boundaries: DataFrame) -> DataFrame:
    """Return danger sign bitmasks by fix ID for each day's first fix and each vessel's last signal."""
    vessel_window = Window.partitionBy("mmsi").orderBy("day_no")
    lagged_fixes = day_boundaries.withColumns(
        {
            "before": lag("last").over(vessel_window),
            "is_final": lead("day_no").over(vessel_window).isNull(),
        }
    ).selectExpr(
        "first.*",
        "last",
        "is_final",
        *(f"before.{name} AS prev_{name}" for name in MOTION_COLUMNS),
    )
    last_signal_expr = f"if(is_final, {scoring.DangerSign.LAST.value}, 0)"
    return (
        _signs_from_previous(lagged_fixes)
        .selectExpr(
            f"stack(2, fix_id, signs, last.fix_id, {last_signal_expr}) AS (id, shown)"
        )
        .groupBy("id")
        .agg(expr("bit_or(shown)"))
    )


def diff_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the pairs that were 'added', 'removed', or 'changed' in score, time or distance."""
    before, after = (
        pairs.selectExpr(
            *PAIR_KEYS,
            f"danger_score AS {prefix}_score",
            f"collision_ts AS {prefix}_ts",
            f"dist_m AS {prefix}_dist_m",
        )
        for prefix, pairs in (("old", old), ("new", new))
    )
    distance_changed = to_millimetres("old_dist_m") != to_millimetres("new_dist_m")
    change_type = (
        when(isnull("old_ts"), "added")
        .when(isnull("new_ts"), "removed")
        .when(
            expr("old_score != new_score OR old_ts != new_ts") | distance_changed,
            "changed",
        )
    )
    value_columns = (
        f"{prefix}_{name}"
        for name in ("score", "ts", "dist_m")
        for prefix in ("old", "new")
    )
    return (
        before.join(after, list(PAIR_KEYS), "full")
        .select(*PAIR_KEYS, change_type.alias("change"), *value_columns)
        .filter("change IS NOT NULL")
    )
