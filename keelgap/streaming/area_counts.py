"""Sliding-window counts of fixes and vessels in the watch areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from keelgap.functions import clock
from keelgap.operators import cleaning
from keelgap.operators.areas import join_watch_areas
from keelgap.storage.versioned import by_day
from keelgap.streaming.live_table import LiveTable, is_batch_pending

WINDOW_SECONDS = clock.HOUR
SLIDE_INTERVAL = 15 * clock.MINUTE


class AreaCounts(LiveTable):
    """Fix and exact distinct vessel counts per area, in one-hour windows sliding by 15 minutes.

    Each batch appends its fix counts per area, 15-minute bucket and vessel to a log. Windows for
    the affected days are then recomputed from that log, which is far smaller than the raw fixes.
    """

    def __init__(self, spark: SparkSession, path: str, areas: DataFrame) -> None:
        super().__init__(spark, path)
        self._areas = areas
        self._presence = self._table("presence", by_day("quarter"))
        self.result = self._table("counts", by_day("window_start"))

    def prepare(self, fixes: DataFrame) -> DataFrame:
        in_areas = join_watch_areas(cleaning.filter_valid(fixes), self._areas)
        return in_areas.select(
            "area_id", clock.period_start("ts", SLIDE_INTERVAL).alias("quarter"), "mmsi"
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self._presence, batch_id):
            self._presence.append(
                batch.groupBy(batch.columns).count(), batch_id=batch_id
            )
        log_version = self._presence.version()
        changed_days = log_version.changed_since(
            self.result.version().notes.get("log_version", 0)
        )
        # A day's last windows overlap the next day.
        stale_days = changed_days | {day - 1 for day in changed_days}
        window = F.window(
            "quarter", f"{WINDOW_SECONDS} seconds", f"{SLIDE_INTERVAL} seconds"
        )
        counts = (
            self._presence.read(
                stale_days | {day + 1 for day in stale_days}, log_version
            )
            .groupBy("area_id", window)
            .agg(
                expr("sum(count) AS n_fixes"), expr("count(DISTINCT mmsi) AS n_vessels")
            )
            .selectExpr(
                "area_id", "window.start AS window_start", "n_fixes", "n_vessels"
            )
        )
        self.result.replace(counts, stale_days, log_version=log_version.number)
