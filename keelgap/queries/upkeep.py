"""Queries that maintain stored tables or use the vessels' static reports."""

from pyspark.sql import DataFrame, SparkSession

from keelgap.operators import voyages
from keelgap.plans import publication
from keelgap.plans.encounter_store import EncounterStore, diff_pairs
from keelgap.plans.fix_store import FixStore
from keelgap.plans.register import VesselRegister
from keelgap.sources.tables import read_fixes, read_table
from keelgap.storage.workspace import new_folder


def _build_fix_store(spark: SparkSession, data_dir: str) -> FixStore:
    store = FixStore(spark, new_folder(spark, "fixes"))
    store.create(read_fixes(spark, data_dir))
    return store


def merge_late_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late reports, corrections and deletes into a stored copy of the fixes."""
    fix_store = _build_fix_store(spark, data_dir)
    fix_store.apply(read_table(spark, data_dir, "late_fixes"))
    return fix_store.read()


def refresh_ranked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored encounters that are added, removed or changed by merging late fixes."""
    fix_store = _build_fix_store(spark, data_dir)
    encounter_store = EncounterStore(fix_store.table, new_folder(spark, "encounters"))
    encounter_store.refresh()
    before_df = encounter_store.table.read()
    fix_store.apply(read_table(spark, data_dir, "late_fixes"))
    encounter_store.refresh()
    return diff_pairs(before_df, encounter_store.table.read())


def vessel_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of each vessel's latest known name, call sign, type and hull dimensions."""
    register = VesselRegister(spark, new_folder(spark, "register"))
    register.load(read_table(spark, data_dir, "static_reports"))
    return register.read()


def voyage_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history of each vessel's declared destinations with their validity periods."""
    reports_df = read_table(spark, data_dir, "static_reports")
    return publication.write_voyages(
        reports_df, output_dir or new_folder(spark, "voyage_history")
    )


def publish_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write events, map layers, voyages and validated lines to one directory; return a manifest."""
    return publication.publish_all(
        spark, data_dir, output_dir or new_folder(spark, "results")
    )


def fixes_with_voyage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid fix to the destination, draught and length declared as of its timestamp."""
    reports_df = read_table(spark, data_dir, "static_reports")
    return voyages.fixes_with_voyage(read_fixes(spark, data_dir), reports_df)
