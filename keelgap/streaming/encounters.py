"""Live tables of close encounters between vessels."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, expr

from keelgap.functions import clock, geo, rules
from keelgap.operators import cleaning, grid
from keelgap.operators.contacts import PAIR_KEYS, find_contacts
from keelgap.operators.sequencing import track_order
from keelgap.plans.encounter_store import EncounterStore
from keelgap.storage.versioned import VersionedTable, by_day, week_partition
from keelgap.storage.workspace import materialise
from keelgap.streaming.live_table import LiveTable, is_batch_pending

# Lookup cell size as a multiple of the contact threshold. Stored fixes are searched again if
# their grid cell overlaps the contact range of a new fix.
_LOOKUP_CELL_SIZE_FACTOR = 20


class ProximityAlerts(LiveTable):
    """One alert per pair and minute with a contact between vessels under way in the area.

    Each batch is searched together with nearby stored fixes only. An alert stores its contact
    timestamp pairs as a set, so reprocessing a contact is idempotent.
    """

    @cached_property
    def result(self) -> VersionedTable:
        return self._table("alerts", week_partition("minute_ts"))

    @cached_property
    def _positions(self) -> VersionedTable:
        return self._table("positions", by_day())

    def prepare(self, fixes: DataFrame) -> DataFrame:
        under_way = cleaning.filter_under_way(
            cleaning.filter_valid(fixes), self.settings
        )
        in_area = under_way.filter(rules.in_radius(self.settings.area))
        return in_area.select("fix_id", "mmsi", "ts", "lat", "lon")

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        fixes = materialise(batch, "batch", self.spark)
        candidates = (
            fixes.union(self._stored_around(fixes))
            if self._positions.exists()
            else fixes
        )
        self.result.merge(self._alerts(candidates), self._merge_alerts)
        if is_batch_pending(self._positions, batch_id):
            self._positions.append(fixes, batch_id=batch_id)

    def read(self) -> DataFrame:
        return self.result.read().selectExpr(
            *PAIR_KEYS, "minute_ts", "bigint(size(moments)) AS n_contacts", "min_dist_m"
        )

    def _stored_around(self, fixes: DataFrame) -> DataFrame:
        limits = self.settings.contact
        position = geo.to_cartesian()
        cell_seconds = max(limits.seconds * _LOOKUP_CELL_SIZE_FACTOR, 1)
        extents = [
            *grid.cube_extents(limits.metres, limits.metres * _LOOKUP_CELL_SIZE_FACTOR),
            grid.extent_around("unix_seconds(ts)", limits.seconds, cell_seconds),
        ]
        days = explode(
            clock.overlapping_periods("ts", -limits.seconds, limits.seconds, clock.DAY)
        )
        stored = self._positions.read(
            day for (day,) in fixes.select(days).distinct().collect()
        )
        cells = (
            grid.explode_to_cells(fixes.withColumns(position), extents)
            .select(grid.CELL)
            .distinct()
        )
        nearby_fixes = (
            stored.withColumns(position)
            .withColumn(
                grid.CELL, grid.point_cell_id([*position, "unix_seconds(ts)"], extents)
            )
            .join(cells, grid.CELL, "left_semi")
        )
        return materialise(nearby_fixes.select(fixes.columns), "around")

    def _alerts(self, fixes: DataFrame) -> DataFrame:
        """Aggregate contacts by pair and minute; the possible timestamp pairs bound each set."""
        minute = clock.period_start("least(ts_a, ts_b)", clock.MINUTE)
        # Encode both timestamps in one integer, as offsets in seconds from the start of the minute.
        radix = clock.MINUTE + self.settings.contact.seconds
        offset_a, offset_b = (
            clock.seconds_between("minute_ts", f"ts_{side}") for side in "ab"
        )
        return (
            find_contacts(fixes, track_order(fixes), self.settings.contact)
            .withColumn("minute_ts", minute)
            .groupBy(*PAIR_KEYS, "minute_ts")
            .agg(
                collect_set(offset_a * radix + offset_b).alias("moments"),
                expr("min(dist_m) AS min_dist_m"),
            )
        )

    @staticmethod
    def _merge_alerts(alerts: DataFrame) -> DataFrame:
        return alerts.groupBy(*PAIR_KEYS, "minute_ts").agg(
            expr("array_distinct(flatten(collect_list(moments))) AS moments"),
            expr("min(min_dist_m) AS min_dist_m"),
        )


class LiveEncounters(LiveTable):
    """Each pair's scored closest approach over all fixes so far, refreshed after every batch."""

    @cached_property
    def _fixes(self) -> VersionedTable:
        return self._table("fixes", by_day())

    @cached_property
    def _encounters(self) -> EncounterStore:
        return EncounterStore(self._fixes, self.path, self.settings)

    @cached_property
    def result(self) -> VersionedTable:
        return self._encounters.table

    def prepare(self, fixes: DataFrame) -> DataFrame:
        unused_columns = ("nav_status", "heading", "ship_type", "dist_center_km")
        return cleaning.filter_in_scope(fixes, self.settings).drop(*unused_columns)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self._fixes, batch_id):
            self._fixes.append(batch, batch_id=batch_id)
        self._encounters.refresh()
