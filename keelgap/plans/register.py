"""Vessel register: one record per vessel with its latest known name, type and hull size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from keelgap.operators import voyages
from keelgap.storage.versioned import VersionedTable, vessel_partition
from keelgap.storage.workspace import scratch

# IDs increase in arrival order, so a load touches only the latest few ID range partitions.
_IDS_PER_PARTITION = 1 << 24


class VesselRegister:
    """Builds vessel records from static reports. Loads are idempotent, in any batching or order.

    New reports are first appended to a log. The register checkpoints the last load it merged,
    so each report is counted exactly once even if a load is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        id_partition = expr(f"report_id div {_IDS_PER_PARTITION}")
        self._log = VersionedTable(spark, f"{path}/reports", id_partition)
        self._entries = VersionedTable(
            spark, f"{path}/entries", vessel_partition(spark)
        )

    def load(self, reports: DataFrame) -> None:
        """Upsert vessel records from a batch of static reports."""
        required_columns = ("report_id", "mmsi", "ts", *voyages.ATTRIBUTES)
        new_reports = (
            voyages.filter_attributable(reports)
            .select(*required_columns)
            .dropDuplicates(["report_id"])
        )
        if self._log.exists():
            logged_reports = self._log.read(self._log.partitions_of(reports))
            new_reports = new_reports.join(logged_reports, "report_id", "left_anti")
        load_no = self._log.version().number + 1
        self._log.append(new_reports.withColumn("load_no", lit(load_no)))

        last_merged_load = self._entries.version().notes.get("load_no", 0)
        recent_reports = self._log.read(
            self._log.version().changed_since(last_merged_load)
        )
        entries = voyages.get_latest_dated_attributes(
            recent_reports.filter(f"load_no > {last_merged_load}")
        )
        with scratch(self._entries.spark):
            self._entries.merge(entries, voyages.merge_entries, load_no=load_no)

    def read(self) -> DataFrame:
        """Return the current record for each vessel."""
        return voyages.drop_attribute_dates(self._entries.read())
