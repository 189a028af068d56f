"""Fix storage that handles late-arriving reports, corrections and withdrawals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from keelgap.sources.tables import FIX_COLUMNS, REPORT_COLUMNS
from keelgap.storage.versioned import VersionedTable, by_day
from keelgap.storage.workspace import materialise, scratch


class FixStore:
    """Stores fixes partitioned by UTC day, each with the ID of the delivery that last changed it.

    A withdrawn fix is kept as a tombstone with that ID, so an older delivery can never overwrite
    a newer one. Applying deliveries is therefore idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        # A vessel's fixes share most of their values, so sorting by vessel compresses far better.
        self.table = VersionedTable(spark, path, by_day(), order=("mmsi", "ts"))

    def create(self, fixes: DataFrame) -> None:
        """Run the initial load of the fixes; a no-op if the table already exists."""
        if not self.table.exists():
            metadata_exprs = (
                "bigint(NULL) AS delivery_id",
                "false AS withdrawn",
                "true AS original",
            )
            self.table.append(fixes.selectExpr(*FIX_COLUMNS, *metadata_exprs))

    def apply(self, deliveries: DataFrame) -> None:
        """Upsert and soft-delete fixes, rewriting only their old and new day partitions."""
        with scratch(self.table.spark):
            changes = materialise(self._changes(deliveries), "changes")
            affected_timestamps = changes.selectExpr(
                "explode(if(is_stored, array(ts, old_ts), array(ts))) AS ts"
            )
            affected_days = self.table.partitions_of(affected_timestamps)
            if affected_days:
                unchanged = self.table.read(affected_days).join(
                    changes, "fix_id", "left_anti"
                )
                self.table.replace(
                    unchanged.union(changes.select(unchanged.columns)), affected_days
                )

    def read(self) -> DataFrame:
        """Return the current fixes with their ``origin``: 'kept', 'replaced' or 'inserted'."""
        origin_expr = "if(delivery_id IS NULL, 'kept', if(original, 'replaced', 'inserted')) AS origin"
        return (
            self.table.read()
            .filter("NOT withdrawn")
            .selectExpr(*FIX_COLUMNS, origin_expr)
        )

    def _changes(self, deliveries: DataFrame) -> DataFrame:
        """Return the latest delivery for each fix if it is newer than any stored version."""
        value_exprs = ", ".join(
            f"if(withdrawn, NULL, {name}) AS {name}" for name in REPORT_COLUMNS
        )
        latest_deliveries = (
            deliveries.groupBy("fix_id")
            .agg(
                expr(
                    f"max_by(struct(delivery_id, withdrawn, {value_exprs}), delivery_id) AS row"
                )
            )
            .select("fix_id", "row.*")
        )
        # IDs increase over time, so this range filter lets the scan skip all but the recent days.
        min_fix_id, max_fix_id = deliveries.agg(
            F.min("fix_id"), F.max("fix_id")
        ).first()
        existing_fixes = (
            self.table.read()
            .filter(col("fix_id").between(min_fix_id, max_fix_id))
            .join(deliveries, "fix_id", "left_semi")
            .selectExpr(
                "fix_id", "ts AS old_ts", "delivery_id AS old_delivery_id", "original"
            )
        )
        return (
            latest_deliveries.join(existing_fixes, "fix_id", "left")
            .filter("old_delivery_id IS NULL OR delivery_id > old_delivery_id")
            .selectExpr("*", "original IS NOT NULL AS is_stored")
            .fillna(False, ["original"])
        )
