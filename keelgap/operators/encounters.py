"""Summaries of the detected encounters."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from keelgap.functions import clock
from keelgap.operators import naming, spans
from keelgap.operators.components import connected_components, with_root
from keelgap.operators.contacts import PAIR_KEYS, find_contacts
from keelgap.operators.lookups import Lookup, skew_aware_left_join
from keelgap.operators.movement import MAX_STEP_SECONDS
from keelgap.operators.ranking import danger_order
from keelgap.operators.scoring import CLOSE_M
from keelgap.operators.sequencing import Sequencer
from keelgap.settings import Reach
from keelgap.storage.workspace import materialise

MAX_EPISODE_GAP_SECONDS = 10 * clock.MINUTE
MIN_ESCORT_SECONDS = 10 * clock.MINUTE
SENSITIVITY_METRES = (20, 50, 150, 300, 500)
SENSITIVITY_SECONDS = (5, 10, 30, 60)

_UNPIVOT_PAIR_EXPR = "stack(2, mmsi_a, mmsi_b, mmsi_b, mmsi_a) AS (mmsi, partner)"


def find_episodes(scored_contacts: DataFrame) -> DataFrame:
    """Sessionise each pair's contacts into episodes; flag long, manoeuvre-free ones ``is_escort``."""
    shared_aggs = [
        expr("min(dist_m) AS dist_m"),
        expr("max(danger_score) AS danger_score"),
    ]
    no_manoeuvre = "cog_points = 0 AND sog_points = 0"
    partial_aggs = [expr("count(*) AS n"), expr(f"every({no_manoeuvre}) AS calm")]
    merge_aggs = [expr("sum(n) AS n"), expr("every(calm) AS calm")]
    partial_spans = spans.pre_aggregate_spans(
        scored_contacts,
        PAIR_KEYS,
        "collision_ts",
        MAX_EPISODE_GAP_SECONDS,
        shared_aggs + partial_aggs,
    )
    return (
        spans.merge_spans(
            partial_spans, PAIR_KEYS, MAX_EPISODE_GAP_SECONDS, shared_aggs + merge_aggs
        )
        .withColumn("seconds", clock.seconds_between("start_ts", "end_ts"))
        .selectExpr(
            *PAIR_KEYS,
            "start_ts",
            "end_ts",
            "n AS n_contacts",
            "dist_m AS min_dist_m",
            "danger_score AS peak_score",
            f"calm AND seconds >= {MIN_ESCORT_SECONDS} AS is_escort",
        )
    )


def compute_threshold_sensitivity(
    moving_fixes: DataFrame,
    sequencer: Sequencer,
    thresholds_m: Sequence[int] = SENSITIVITY_METRES,
    thresholds_sec: Sequence[int] = SENSITIVITY_SECONDS,
) -> DataFrame:
    """Count the pairs and vessels in contact for each combination of distance and time thresholds.

    The contact search runs only once, with the largest thresholds.
    """
    thresholds = list(product(thresholds_m, thresholds_sec))
    min_distances = (
        find_contacts(
            moving_fixes, sequencer, Reach(max(thresholds_m), max(thresholds_sec))
        )
        .withColumn("dt_sec", F.abs(clock.seconds_between("ts_a", "ts_b")))
        .groupBy(*PAIR_KEYS)
        .agg(
            *(
                expr(f"min(if(dt_sec <= {s}, dist_m, NULL)) AS within_{s}")
                for s in thresholds_sec
            )
        )
    )
    partner_counts = (
        min_distances.selectExpr("*", _UNPIVOT_PAIR_EXPR)
        .groupBy("mmsi")
        .agg(
            *(expr(f"count_if(within_{s} <= {m}) AS n_{m}_{s}") for m, s in thresholds)
        )
    )
    stack_args = ", ".join(
        f"{m}, {s}, coalesce(sum(n_{m}_{s}) div 2, 0), count_if(n_{m}_{s} > 0)"
        for m, s in thresholds
    )
    return partner_counts.selectExpr(
        f"stack({len(thresholds)}, {stack_args}) AS (max_dist_m, max_dt_sec, n_pairs, n_vessels)"
    )


def build_risk_profiles(events: DataFrame, history: DataFrame) -> DataFrame:
    """Summarise each moving vessel's encounters, including their rate per hour under way."""
    underway_interval = (
        f"if(report_interval_sec <= {MAX_STEP_SECONDS}, report_interval_sec, 0)"
    )
    exposure = history.groupBy("mmsi").agg(
        expr(f"sum({underway_interval}) AS underway_sec")
    )
    encounter_stats = (
        events.withColumn("danger", struct(*danger_order()))
        .selectExpr("*", _UNPIVOT_PAIR_EXPR)
        .groupBy("mmsi")
        .agg(
            expr("count(*) AS n_partners"),
            expr("max(danger_score) AS max_score"),
            expr("min(dist_m) AS min_dist_m"),
            expr("min_by(partner, danger) AS worst_partner"),
        )
    )
    rate_expr = (
        f"try_divide(n_partners * {clock.HOUR}, underway_sec) AS partners_per_hour"
    )
    return (
        exposure.join(encounter_stats, "mmsi", "left")
        .fillna(0, ["n_partners"])
        .selectExpr("*", rate_expr)
    )


def aggregate_by_ship_types(events: DataFrame, cleaned_fixes: DataFrame) -> DataFrame:
    """Aggregate encounter counts and danger scores by unordered pair of ship types."""
    type_lookup = Lookup(
        naming.get_most_frequent_types(cleaned_fixes).toDF("mmsi", "type"), "mmsi"
    )
    return (
        type_lookup.join_to_pairs(events, "left")
        .fillna(naming.UNDEFINED_TYPE, ["type_a", "type_b"])
        .selectExpr(
            "*", "least(type_a, type_b) AS type_1", "greatest(type_a, type_b) AS type_2"
        )
        .groupBy("type_1", "type_2")
        .agg(
            expr("count(*) AS n_pairs"),
            expr(f"count_if(dist_m <= {CLOSE_M}) AS n_close"),
            expr("avg(danger_score) AS mean_score"),
            expr("max(danger_score) AS max_score"),
        )
    )


def find_encounter_groups(events: DataFrame) -> DataFrame:
    """Return each vessel's connected component in the encounter graph, with its size and max score."""
    edges = materialise(events.select(*PAIR_KEYS, "danger_score"), "encounters")
    vessel_stats = (
        edges.selectExpr("danger_score", _UNPIVOT_PAIR_EXPR)
        .groupBy("mmsi")
        .agg(expr("count(*) AS n_partners"), expr("max(danger_score) AS own_max"))
    )
    members = with_root(
        vessel_stats, connected_components(edges.select(*PAIR_KEYS)), "mmsi"
    )
    group_stats = members.groupBy("root").agg(
        expr("count(*) AS n_vessels"),
        expr("sum(n_partners) div 2 AS n_pairs"),
        expr("max(own_max) AS max_score"),
    )
    return skew_aware_left_join(
        members, materialise(group_stats, "groups"), ["root"], "n_vessels"
    ).selectExpr("mmsi", "root AS group_id", "n_vessels", "n_pairs", "max_score")
