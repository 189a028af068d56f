"""Live tables that keep one fix per vessel as state."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when

from keelgap.functions import clock, geo, rules
from keelgap.operators import cleaning
from keelgap.operators.sequencing import arrival_order
from keelgap.storage.versioned import VersionedTable, vessel_partition
from keelgap.storage.workspace import materialise
from keelgap.streaming.live_table import LiveTable, is_batch_pending


class LatestPositions(LiveTable):
    """Each vessel's latest valid fix and latest name, regardless of arrival order.

    The state is one row per vessel and does not grow over time, so it is kept in Spark's state
    store, and each batch emits only the vessels that appear in it.
    """

    output_mode = "update"

    @cached_property
    def result(self) -> VersionedTable:
        return self._table("positions", vessel_partition(self.spark))

    def prepare(self, fixes: DataFrame) -> DataFrame:
        updates = (
            cleaning.filter_valid(fixes)
            .withColumn("name", rules.trim_to_null("name"))
            .selectExpr(
                "mmsi",
                "struct(ts, fix_id, lat, lon, sog, cog) AS fix",
                "if(name IS NULL, NULL, struct(ts, fix_id, name)) AS named",
            )
        )
        return self._latest(updates)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.result.merge(batch, self._latest)

    def read(self) -> DataFrame:
        fix_columns = (
            f"fix.{name}" for name in ("fix_id", "ts", "lat", "lon", "sog", "cog")
        )
        return self.result.read().select("mmsi", *fix_columns, "named.name")

    @staticmethod
    def _latest(updates: DataFrame) -> DataFrame:
        return updates.groupBy("mmsi").agg(
            expr("max(fix) AS fix"), expr("max(named) AS named")
        )


class ScreenedFixes(LiveTable):
    """The ``status`` of each fix, classified against its vessel's latest previously received fix.

    Batches must arrive in ``fix_id`` order; the order within a batch does not matter.
    """

    # Use the bitwise complement of the id so timestamp ties go to the first fix received.
    _NEWNESS = "struct(ts, ~fix_id AS earliness, lat, lon)"

    @cached_property
    def result(self) -> VersionedTable:
        return self._table("screened")

    @cached_property
    def _newest(self) -> VersionedTable:
        return self._table("newest", vessel_partition(self.spark))

    def prepare(self, fixes: DataFrame) -> DataFrame:
        return fixes.select(
            "mmsi", "fix_id", "ts", "lat", "lon", rules.is_valid().alias("valid")
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        fixes = materialise(batch, "batch", self.spark)
        valid = fixes.filter("valid").drop("valid")
        # Write the statuses first: they depend on the latest fixes from before this batch.
        if is_batch_pending(self.result, batch_id):
            invalid = fixes.filter("NOT valid").selectExpr(
                "fix_id", "mmsi", "'invalid' AS status"
            )
            self.result.append(self._screen(valid).union(invalid), batch_id=batch_id)
        self._newest.merge(self._newest_of(valid), self._newest_of)

    def _screen(self, valid: DataFrame) -> DataFrame:
        fixes = valid.withColumn("is_new", lit(True))
        if self._newest.exists():
            previous_fixes = self._newest.read().join(
                valid.select("mmsi").distinct(), "mmsi"
            )
            fixes = fixes.unionByName(previous_fixes, allowMissingColumns=True)
        with_latest = arrival_order(valid).with_running_max(
            fixes, "newest", expr(self._NEWNESS), include_current=False
        )
        deltas = {
            "step_km": geo.distance_km("newest.lat", "newest.lon", "lat", "lon"),
            "dt_sec": clock.seconds_between("newest.ts", "ts"),
        }
        status = (
            when(expr("dt_sec < 0"), "late")
            .when(expr("dt_sec = 0"), "repeat")
            .when(cleaning.is_jump(self.settings), "jump")
            .otherwise("ok")
        )
        with_deltas = with_latest.filter("is_new").withColumns(deltas)
        return with_deltas.select("fix_id", "mmsi", status.alias("status"))

    def _newest_of(self, fixes: DataFrame) -> DataFrame:
        latest = fixes.groupBy("mmsi").agg(expr(f"max({self._NEWNESS}) AS fix"))
        return latest.selectExpr(
            "mmsi", "~fix.earliness AS fix_id", "fix.ts", "fix.lat", "fix.lon"
        )
