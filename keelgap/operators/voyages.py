"""Vessel attributes and voyage data derived from static reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from keelgap.operators import cleaning, spans
from keelgap.operators.sequencing import Sequencer, track_order

TEXT_COLUMNS = ("name", "imo", "callsign", "ship_type")
SIZE_COLUMNS = ("size_a", "size_b", "size_c", "size_d")
ATTRIBUTES = (*TEXT_COLUMNS, *SIZE_COLUMNS)


def filter_attributable(reports: DataFrame) -> DataFrame:
    """Keep reports with a non-null timestamp and a positive MMSI."""
    return reports.filter("ts IS NOT NULL AND mmsi > 0")


def get_latest_dated_attributes(reports: DataFrame) -> DataFrame:
    """Return one row per vessel with each attribute's latest valid value and its timestamp.

    The timestamps allow results from separate batches to be merged in any order.
    """
    validity_rules = {
        name: (f"trim({name})", "NOT IN ('', 'Unknown', 'Undefined')")
        for name in TEXT_COLUMNS
    }
    validity_rules |= {name: (name, "> 0") for name in SIZE_COLUMNS}
    attribute_exprs = (
        f"if({value} {condition}, struct(ts, report_id, {value} AS value), NULL) AS {name}"
        for name, (value, condition) in validity_rules.items()
    )
    summary_exprs = ("ts AS first_ts", "ts AS last_ts", "1L AS n_reports")
    return merge_entries(
        filter_attributable(reports).selectExpr(
            "mmsi", *attribute_exprs, *summary_exprs
        )
    )


def merge_entries(entries: DataFrame) -> DataFrame:
    """Merge timestamped entries into one row per vessel, keeping each attribute's latest value."""
    return entries.groupBy("mmsi").agg(
        *(expr(f"max({name}) AS {name}") for name in ATTRIBUTES),
        expr("min(first_ts) AS first_ts"),
        expr("max(last_ts) AS last_ts"),
        expr("sum(n_reports) AS n_reports"),
    )


def drop_attribute_dates(entries: DataFrame) -> DataFrame:
    """Replace each timestamped attribute struct with its value."""
    return entries.withColumns({name: expr(f"{name}.value") for name in ATTRIBUTES})


def build_destination_history(reports: DataFrame) -> DataFrame:
    """Build each vessel's destination history (SCD Type 2); the current row has null ``valid_to``."""
    destinations = (
        filter_attributable(reports)
        .withColumn("destination", expr("upper(trim(destination))"))
        .filter("destination NOT IN ('', 'UNKNOWN')")
        .groupBy("mmsi", "ts")
        .agg(expr("max_by(destination, report_id) AS destination"))
    )
    sequencer = Sequencer.measure(reports, "mmsi", ("ts",))
    periods = spans.aggregate_runs(
        sequencer.with_neighbours(destinations, previous=("destination",)),
        sequencer,
        expr("destination = prev_destination"),
        expr("any_value(destination) AS destination"),
    )
    with_next_ts = sequencer.with_neighbours(
        periods.withColumnRenamed("start_ts", "ts"), following=("ts",)
    )
    return with_next_ts.selectExpr(
        "mmsi",
        "ts AS valid_from",
        "next_ts AS valid_to",
        "destination",
        "n_fixes AS n_reports",
    )


def fixes_with_voyage(fixes: DataFrame, reports: DataFrame) -> DataFrame:
    """As-of join each valid fix to its vessel's latest static report at or before the fix.

    Uses a union and forward fill to avoid join fan-out.
    """
    # Reports have a null fix_id, so they sort before fixes with the same timestamp.
    deduplicated_reports = (
        filter_attributable(reports)
        .groupBy("mmsi", "ts")
        .agg(expr("max(struct(ts, report_id, destination, draught, length)) AS report"))
    )
    valid_fixes = cleaning.filter_valid(fixes).select("mmsi", "ts", "fix_id")
    timeline = valid_fixes.unionByName(deduplicated_reports, allowMissingColumns=True)
    return (
        track_order(fixes)
        .with_running_max(timeline, "voyage", col("report"))
        .filter("fix_id IS NOT NULL")
        .selectExpr(
            "fix_id",
            "mmsi",
            "ts",
            "voyage.report_id",
            "unix_seconds(ts) - unix_seconds(voyage.ts) AS age_sec",
            "voyage.destination",
            "voyage.draught",
            "voyage.length",
        )
    )
