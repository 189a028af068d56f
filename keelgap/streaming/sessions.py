"""Live tables built on sessions: spans in which a vessel reports without a long gap."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from keelgap.functions import clock, rules
from keelgap.operators import cleaning, spans
from keelgap.operators.sequencing import Sequencer
from keelgap.storage.versioned import NO_PARTITION, VersionedTable, week_partition
from keelgap.storage.workspace import materialise
from keelgap.streaming.live_table import LiveTable, is_batch_pending

SESSION_GAP = 30 * clock.MINUTE


def _merge_sessions(
    table: VersionedTable, fixes: DataFrame, batch_id: int, aggs: Sequence[Column]
) -> None:
    """Merge a batch into a table of sessions partitioned by the week of ``end_ts``.

    New fixes can open, extend or merge sessions. Sessions that ended more than the session gap
    before the batch's earliest fix cannot change, so their weeks are not read; all later weeks are
    rewritten. ``aggs`` must give the same result when reapplied to their own partial results.
    """
    if not is_batch_pending(table, batch_id):
        return
    partials = spans.pre_aggregate_spans(fixes, ["mmsi"], "ts", SESSION_GAP, aggs)
    if not table.exists():
        table.append(
            spans.merge_spans(partials, ["mmsi"], SESSION_GAP, aggs), batch_id=batch_id
        )
        return
    partials = materialise(partials, "pieces", table.spark)
    lookback_expr = f"explode(array(end_ts, timestamp_seconds(unix_seconds(start_ts) - {SESSION_GAP})))"
    weeks = table.partitions_of(partials.selectExpr(f"{lookback_expr} AS end_ts"))
    if weeks:
        weeks |= {week for week in table.version().folders if week > min(weeks)}
        merged = spans.merge_spans(
            table.read(weeks).unionByName(partials), ["mmsi"], SESSION_GAP, aggs
        )
        table.replace(merged, weeks, batch_id=batch_id)


class Trips(LiveTable):
    """Sessions in which each vessel is under way; a late fix can merge two of them."""

    @cached_property
    def result(self) -> VersionedTable:
        return self._table("trips", week_partition("end_ts"))

    def prepare(self, fixes: DataFrame) -> DataFrame:
        under_way = cleaning.filter_under_way(
            cleaning.filter_valid(fixes), self.settings
        )
        agg_inputs = ("1L AS n_fixes", "sog AS sum_sog", "sog AS max_sog")
        return under_way.selectExpr("mmsi", "ts", *agg_inputs)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        aggs = (
            "sum(n_fixes) AS n_fixes",
            "sum(sum_sog) AS sum_sog",
            "max(max_sog) AS max_sog",
        )
        _merge_sessions(self.result, batch, batch_id, [expr(agg) for agg in aggs])

    def read(self) -> DataFrame:
        return self.result.read().selectExpr(
            "mmsi",
            "start_ts",
            "end_ts",
            "n_fixes",
            "sum_sog / n_fixes AS mean_sog",
            "max_sog",
        )


class SilenceAlerts(LiveTable):
    """Alerts for vessels that stopped reporting for 30 minutes while under way in the area.

    Gaps are measured in event time: one counts once any vessel has reported 30 minutes later.
    A late fix that fills the gap retracts its alert.

    Closed gaps are partitioned by the end week of the next session; open gaps have their own
    partition. A batch therefore rewrites only recent weeks and the open gaps, however old.
    """

    @cached_property
    def result(self) -> VersionedTable:
        return self._table("silences", week_partition("next_end_ts"))

    @cached_property
    def _spans(self) -> VersionedTable:
        return self._table("spans", week_partition("end_ts"))

    def prepare(self, fixes: DataFrame) -> DataFrame:
        last_fix_expr = "struct(ts, fix_id, lat, lon, sog) AS last"
        return cleaning.filter_valid(fixes).selectExpr("mmsi", "ts", last_fix_expr)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        _merge_sessions(self._spans, batch, batch_id, [expr("max(last) AS last")])
        version = self._spans.version()
        notes = self.result.version().notes
        weeks = version.changed_since(notes.get("spans_version", 0))
        sessions = self._spans.read(weeks, version).selectExpr(
            "mmsi", "start_ts", "end_ts", "last.lat", "last.lon", "last.sog"
        )
        if self.result.exists():
            if not weeks:
                return
            affected_gaps = self.result.read({*weeks, NO_PARTITION}).select(
                sessions.columns
            )
            sessions = sessions.union(
                affected_gaps.filter(week_partition("end_ts") < min(weeks))
            )
        [now] = sessions.selectExpr("coalesce(unix_seconds(max(end_ts)), 0)").first()
        self.result.replace(
            self._silences(sessions),
            {*weeks, NO_PARTITION},
            spans_version=version.number,
            now=now,
        )

    def read(self) -> DataFrame:
        version = self.result.version()
        gaps = self.result.read(version=version)
        return gaps.filter(
            f"unix_seconds(end_ts) < {version.notes['now'] - SESSION_GAP}"
        ).selectExpr(
            "mmsi",
            "end_ts AS last_ts",
            "lat",
            "lon",
            "sog",
            "next_start_ts AS resumed_ts",
        )

    def _silences(self, sessions: DataFrame) -> DataFrame:
        # A vessel has at most one session per 30 minutes, so its window partition needs no slicing.
        sequencer = Sequencer(keys=("mmsi",), order=("start_ts",))
        gaps = sequencer.with_neighbours(sessions, following=("start_ts", "end_ts"))
        return cleaning.filter_under_way(
            gaps.filter(rules.in_radius(self.settings.area)), self.settings
        )
