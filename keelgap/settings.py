"""Detection settings: search area, date range, thresholds and scoring weights."""

import math
from dataclasses import dataclass
from datetime import date

# Kilometres per degree of latitude, used to compute the bounding box.
_BOX_KM_PER_DEGREE = 111.32


@dataclass(frozen=True)
class SearchArea:
    """A circular search area. Defaults to 50 nautical miles around a strait in the Baltic."""

    lat: float = 55.225
    lon: float = 14.245
    radius_km: float = 92.6

    def __post_init__(self) -> None:
        if abs(self.lat) > 90 or abs(self.lon) > 180 or self.radius_km <= 0:
            raise ValueError(f"not a valid search area: {self}")

    @property
    def half_height_deg(self) -> float:
        """Degrees of latitude from the centre to the edge of the bounding box."""
        return self.radius_km / _BOX_KM_PER_DEGREE

    @property
    def half_width_deg(self) -> float:
        """Degrees of longitude from the centre to the edge of the bounding box."""
        return self.radius_km / (_BOX_KM_PER_DEGREE * math.cos(math.radians(self.lat)))


@dataclass(frozen=True)
class Reach:
    """Inclusive distance and time thresholds for matching two reports."""

    metres: float
    seconds: int

    def __post_init__(self) -> None:
        if self.metres <= 0 or self.seconds < 0:
            raise ValueError(f"not a valid reach: {self}")


@dataclass(frozen=True)
class ScorePoints:
    """Points that each risk indicator adds to an encounter's danger score."""

    dist_close: int = 50
    dist_medium: int = 30
    dist_far: int = 10
    cog_large: int = 40
    cog_medium: int = 20
    sog_decel: int = 30
    sog_accel: int = 15
    sparse_gap: int = -30
    last_signal: int = 100


@dataclass(frozen=True)
class Settings:
    """Collision detection parameters."""

    area: SearchArea = SearchArea()
    first_day: date = date(2021, 12, 1)
    last_day: date = date(2021, 12, 31)
    # Speed-over-ground range in which a vessel counts as under way.
    min_knots: float = 1.0
    max_knots: float = 45.0
    # An implied speed above this between two fixes indicates a position jump.
    jump_knots: float = 60.0
    # Vessel name keywords that identify rescue, coast guard, tug and pilot craft.
    service_words: tuple[str, ...] = ("RESCUE", "KBV", "SVITZER", "PILOT", "SAR")
    contact: Reach = Reach(metres=150.0, seconds=30)
    points: ScorePoints = ScorePoints()
    # Whether the sparse reporting penalty considers both vessels or only the lower MMSI.
    sparse_on_both_sides: bool = False
    # Output grid for density maps; the proximity join computes its own cell size.
    cell_deg: float = 0.01
    bin_seconds: int = 60
    # Seconds of track to show before and after an event.
    track_seconds: int = 600
    top_n: int = 5

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(f"the period ends ({self.last_day}) before it starts")
        if self.top_n < 1:
            raise ValueError("top_n must be at least 1")


DEFAULTS = Settings()
