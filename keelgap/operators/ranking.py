"""Rank events by danger score, breaking ties by shortest distance and then lowest MMSIs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, row_number

from keelgap.functions.numbers import to_millimetres
from keelgap.operators import scoring
from keelgap.operators.contacts import PAIR_KEYS
from keelgap.operators.lookups import Lookup
from keelgap.operators.sequencing import Sequencer
from keelgap.storage.workspace import materialise

# An MMSI with fewer fixes than this is treated as noise rather than a real vessel.
MIN_FIXES = 10


def danger_order(score_col: str = "danger_score") -> list[Column]:
    """Return ascending sort keys that put the most dangerous event first."""
    return [expr(f"-{score_col}"), to_millimetres("dist_m"), *map(expr, PAIR_KEYS)]


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number, in parallel for large inputs. ``order_by`` must have no ties."""
    sort_keys = {f"_key{i}": key for i, key in enumerate(order_by)}
    materialised = materialise(df, "unranked").withColumns(sort_keys)
    sequencer = Sequencer.measure(materialised, None, tuple(sort_keys))
    return sequencer.with_row_number(materialised, output_col).drop(
        *sort_keys, sequencer.slice_column
    )


def with_rank(events: DataFrame, output_col: str = "event_rank") -> DataFrame:
    """Add a global 1-based danger rank to each event."""
    return with_global_row_number(events, danger_order(), output_col)


def top(events: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most dangerous events in order, without a full sort."""
    return events.orderBy(*danger_order()).limit(n)


def top_n_per_group(
    events: DataFrame,
    group_cols: Sequence[str],
    n: int,
    output_col: str,
    score_col: str = "danger_score",
) -> DataFrame:
    """Return the ``n`` most dangerous events per group; tasks apply the limit before the shuffle."""
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(*danger_order(score_col))
    )
    return events.withColumn(output_col, rank).filter(f"{output_col} <= {n}")


def filter_established(
    ranked: DataFrame, cleaned_fixes: DataFrame, min_fixes: int = MIN_FIXES
) -> DataFrame:
    """Keep events where both vessels have at least ``min_fixes`` and add ``established_rank``."""
    counts = cleaned_fixes.groupBy("mmsi").count().filter(f"count >= {min_fixes}")
    established_vessels = Lookup(counts.toDF("mmsi", "n_fixes"), "mmsi")
    return with_rank(established_vessels.join_to_pairs(ranked), "established_rank")


def top_n_per_profile(ranked: DataFrame, profiles: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most dangerous events for each scoring profile.

    Events that match the same rules tie on score under any profile, so only the top ``n`` of each
    of the 108 rule combinations can qualify. These are joined to the profiles' score tables.
    """
    rule_indices = scoring.matched_rule_indices()
    candidates = top_n_per_group(
        ranked.withColumns(rule_indices), list(rule_indices), n, "_rank_in_kind"
    )
    rescored = candidates.join(scoring.build_score_tables(profiles), list(rule_indices))
    return top_n_per_group(
        rescored, ["profile_id"], n, "profile_rank", "profile_score"
    ).drop(*rule_indices, "_rank_in_kind")
