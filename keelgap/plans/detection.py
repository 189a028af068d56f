"""Collision detection pipeline: clean, derive motion features, find contacts, score and rank."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from keelgap.functions import rules
from keelgap.operators import cleaning, naming, ranking, scoring
from keelgap.operators.areas import join_watch_areas
from keelgap.operators.contacts import (
    MOMENT_KEYS,
    PAIR_KEYS,
    to_scored_events,
    select_closest_contacts,
    find_contacts,
    first_fix_aggregates,
)
from keelgap.operators.history import with_history
from keelgap.operators.lookups import Lookup
from keelgap.operators.sequencing import Sequencer, track_order
from keelgap.settings import DEFAULTS, Settings
from keelgap.storage.workspace import cached, materialise, create_local_table

log = logging.getLogger(__name__)

EVENT_VALUE_COLUMNS = (
    "collision_ts",
    "collision_lat",
    "collision_lon",
    "dist_m",
    "danger_score",
)
TOP_EVENT_COLUMNS = (
    "event_rank",
    "mmsi_a",
    "name_a",
    "mmsi_b",
    "name_b",
    *EVENT_VALUE_COLUMNS,
)

_SEARCH_COLUMNS = ("fix_id", "ts", "lat", "lon", "sog", "cog", "name")


class Detection:
    """A detection pipeline that exposes each stage as a DataFrame built on the previous one.

    Jump removal, history features and deduplication of repeated receptions share one shuffle and
    one sort of the fixes. If ``tracks`` has keys besides ``mmsi``, detection runs independently
    for each group of those keys.
    """

    def __init__(
        self, cleaned: DataFrame, tracks: Sequencer, settings: Settings = DEFAULTS
    ):
        self.cleaned = cleaned
        self.tracks = tracks
        self.settings = settings
        self._search_keys = tracks.keys[1:]

    @classmethod
    def over(
        cls,
        fixes: DataFrame,
        settings: Settings = DEFAULTS,
        vessels: DataFrame | None = None,
    ) -> "Detection":
        """Build a pipeline over typed, uncleaned fixes for the area and period in ``settings``.

        If ``vessels`` is given, fixes whose ``mmsi`` is not in it are filtered out at the scan.
        """
        tracks = track_order(
            fixes.filter(
                rules.in_period(settings) & rules.in_bounding_box(settings.area)
            )
        )
        in_scope_fixes = cleaning.filter_in_scope(fixes, settings)
        if vessels is not None:
            in_scope_fixes = Lookup(vessels.select("mmsi").distinct(), "mmsi").join_to(
                in_scope_fixes
            )
        return cls(
            cleaning.remove_jumps(in_scope_fixes, tracks, settings), tracks, settings
        )

    @classmethod
    def per_area(
        cls, fixes: DataFrame, areas: DataFrame, settings: Settings = DEFAULTS
    ) -> "Detection":
        """Build a pipeline that searches each watch area independently in one pass over the fixes."""
        tracks = track_order(fixes).within("area_id")
        area_fixes = join_watch_areas(cleaning.filter_valid(fixes), areas)
        return cls(
            cleaning.remove_jumps(area_fixes, tracks, settings), tracks, settings
        )

    @classmethod
    def keeping(cls, cleaned: DataFrame, settings: Settings = DEFAULTS) -> "Detection":
        """Materialise the cleaned fixes, build a pipeline over them and log the row count."""
        materialised = materialise(cleaned, "cleaned")
        detection = cls(materialised, track_order(materialised), settings)
        log.info("%d fixes are left after cleaning", detection.n_cleaned)
        return detection

    @contextmanager
    def kept(self) -> Iterator["Detection"]:
        """Yield a copy of the pipeline with cleaned fixes cached, partitioned and sorted by track."""
        required_columns = dict.fromkeys(
            [*self.tracks.partition, *self.tracks.order, *_SEARCH_COLUMNS]
        )
        with cached(self.cleaned.select(*required_columns)) as cleaned:
            yield Detection(cleaned, self.tracks, self.settings)

    @cached_property
    def n_cleaned(self) -> int:
        """The number of cleaned fixes."""
        return self.cleaned.count()

    @cached_property
    def moving(self) -> DataFrame:
        """The cleaned fixes of vessels under way, excluding service craft."""
        return cleaning.moving(self.cleaned, self.settings)

    @cached_property
    def history(self) -> DataFrame:
        """The moving fixes with speed and course deltas, report interval and last-signal flag."""
        return with_history(self.moving, self.tracks)

    def contacts(self, carry: Sequence[str] = ()) -> DataFrame:
        """Find all contacts between distinct positions, including the history columns in ``carry``."""
        source = (
            self.history.withColumn("signs", scoring.signs_bitmask())
            if carry
            else self.moving
        )
        return find_contacts(
            source, self.tracks, self.settings.contact, first_fix_aggregates(*carry)
        )

    def moments(self, carry: Sequence[str] = ()) -> DataFrame:
        """Deduplicate contacts by vessel pair and both report timestamps, and add ``dt_sec``."""
        deduplicated = select_closest_contacts(
            self.contacts(carry), per=(*self._search_keys, *MOMENT_KEYS)
        )
        return deduplicated.withColumn(
            "dt_sec", expr("abs(unix_seconds(ts_a) - unix_seconds(ts_b))")
        )

    @cached_property
    def scored(self) -> DataFrame:
        """The deduplicated contacts with their danger score and its components."""
        return to_scored_events(self.moments(["signs"]), self.settings)

    def closest_passes(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return the closest contact for each vessel pair."""
        return select_closest_contacts(
            self.contacts(carry), per=(*self._search_keys, *PAIR_KEYS)
        )

    def events(self, carry: Sequence[str] = ()) -> DataFrame:
        """Score each vessel pair's closest approach, even if a wider pass would score higher."""
        return to_scored_events(self.closest_passes(["signs", *carry]), self.settings)

    def ranked(self) -> DataFrame:
        """Run detection and add ``event_rank`` to every event."""
        return ranking.with_rank(self.events())

    def top_events(self, events: DataFrame | None = None) -> DataFrame:
        """Return the ``top_n`` events with vessel names, which are null if unknown.

        Runs detection if ``events`` is omitted. The name lookup reads only those vessels' fixes.
        """
        events = (self.events() if events is None else events).select(
            *PAIR_KEYS, *EVENT_VALUE_COLUMNS
        )
        top_rows = ranking.top(events, self.settings.top_n).toArrow().to_pylist()
        mmsis = sorted({event[key] for event in top_rows for key in PAIR_KEYS})
        names_by_mmsi = dict(
            naming.get_first_reported_names(
                self.cleaned.filter(col("mmsi").isin(mmsis))
            ).collect()
        )
        ranked_rows = [
            (
                rank,
                *(names_by_mmsi.get(event[key]) for key in PAIR_KEYS),
                *event.values(),
            )
            for rank, event in enumerate(top_rows, 1)
        ]
        schema = (
            f"event_rank bigint, name_a string, name_b string, {events.schema.toDDL()}"
        )
        return create_local_table(events.sparkSession, ranked_rows, schema).select(
            *TOP_EVENT_COLUMNS
        )
