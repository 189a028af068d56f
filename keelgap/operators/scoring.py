"""Danger scoring: proximity scores low unless a vessel also turns, brakes or stops reporting.

Each fix's history is encoded as a *signs* bitmask before the pair search, which keeps the
shuffled rows narrow and avoids joining the history back afterwards.
"""

from collections.abc import Mapping
from dataclasses import asdict
from enum import IntFlag, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from keelgap.settings import DEFAULTS, Settings

CLOSE_M = 20
MEDIUM_M = 50
HARD_TURN_DEG = 30
TURN_DEG = 15
SPEED_CHANGE_KNOTS = 2
SPARSE_SECONDS = 120


class DangerSign(IntFlag):
    """Bit flags for the danger signs of a single fix."""

    HARD_TURN = auto()
    TURN = auto()
    BRAKING = auto()
    SURGE = auto()
    SPARSE = auto()
    LAST = auto()


_SIGN_PREDICATES = {
    DangerSign.HARD_TURN: f"delta_cog > {HARD_TURN_DEG}",
    DangerSign.TURN: f"delta_cog > {TURN_DEG}",
    DangerSign.BRAKING: f"delta_sog <= -{SPEED_CHANGE_KNOTS}",
    DangerSign.SURGE: f"delta_sog >= {SPEED_CHANGE_KNOTS}",
    DangerSign.SPARSE: f"report_interval_sec > {SPARSE_SECONDS}",
    DangerSign.LAST: "is_last_signal = 1",
}


def _either_has_sign(sign: DangerSign) -> str:
    return f"(signs_a | signs_b) & {sign.value} != 0"


# The five score components. Each takes the ScorePoints value named by its first matching rule,
# or 0 if no rule matches. Sparse reporting is checked on vessel a only.
SCORE_COMPONENTS = {
    "dist_points": {
        "dist_close": f"dist_m <= {CLOSE_M}",
        "dist_medium": f"dist_m <= {MEDIUM_M}",
        "dist_far": "true",
    },
    "cog_points": {
        "cog_large": _either_has_sign(DangerSign.HARD_TURN),
        "cog_medium": _either_has_sign(DangerSign.TURN),
    },
    "sog_points": {
        "sog_decel": _either_has_sign(DangerSign.BRAKING),
        "sog_accel": _either_has_sign(DangerSign.SURGE),
    },
    "sparse_points": {"sparse_gap": f"signs_a & {DangerSign.SPARSE.value} != 0"},
    "last_points": {"last_signal": _either_has_sign(DangerSign.LAST)},
}


def signs_bitmask() -> Column:
    """Encode a fix's history columns as a bitmask of danger signs. Null values set no bits."""
    return expr(
        " + ".join(
            f"if({predicate}, {sign.value}, 0)"
            for sign, predicate in _SIGN_PREDICATES.items()
        )
    )


def with_score(pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the five components and their sum, ``danger_score``, to pairs with distance and signs."""
    if settings.sparse_on_both_sides:
        pairs = pairs.withColumn(
            "signs_a", expr(f"signs_a | signs_b & {DangerSign.SPARSE.value}")
        )
    points = asdict(settings.points)
    components = {
        component: _first_matching_rule(rules, points)
        for component, rules in SCORE_COMPONENTS.items()
    }
    return pairs.withColumns(components).withColumn(
        "danger_score", expr(" + ".join(SCORE_COMPONENTS))
    )


def matched_rule_indices() -> dict[str, Column]:
    """Map each ``<component>_rule`` to the 1-based index of its first matching rule, or 0."""
    return {
        f"{component}_rule": _first_matching_rule(
            rules, {name: i for i, name in enumerate(rules, 1)}
        )
        for component, rules in SCORE_COMPONENTS.items()
    }


def build_score_tables(profiles: DataFrame) -> DataFrame:
    """Compute ``profile_score`` for each profile and combination of :func:`matched_rule_indices`."""
    for component, rules in SCORE_COMPONENTS.items():
        points_array = f"array(0L, {', '.join(rules)})"
        profiles = profiles.selectExpr(
            "*", f"posexplode({points_array}) AS ({component}_rule, {component})"
        )
    return profiles.selectExpr(
        "profile_id",
        *(f"{component}_rule" for component in SCORE_COMPONENTS),
        f"{' + '.join(SCORE_COMPONENTS)} AS profile_score",
    )


def _first_matching_rule(rules: Mapping[str, str], values: Mapping[str, int]) -> Column:
    cases = " ".join(
        f"WHEN {predicate} THEN {values[name]:d}" for name, predicate in rules.items()
    )
    return expr(f"CASE {cases} ELSE 0 END")
