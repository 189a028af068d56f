"""Row-level predicates and derived columns for the standard fix schema."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, when

from keelgap.functions import clock, geo, sql
from keelgap.settings import DEFAULTS, SearchArea, Settings

# Coordinate range check; also rejects the 'not available' sentinel values 91 and 181.
VALID_COORDINATES = "lat >= -90 AND lat <= 90 AND lon >= -180 AND lon <= 180"

# Conditions that a valid fix must satisfy, keyed by rejection reason.
_VALIDATION_RULES = {
    "bad_time": "ts IS NOT NULL",
    "bad_mmsi": "mmsi IS NOT NULL AND mmsi > 0",
    "no_position": "lat IS NOT NULL AND lon IS NOT NULL",
    "out_of_range": VALID_COORDINATES,
    "null_island": "lat != 0 OR lon != 0",
    "not_a_ship": "mobile_type IS NULL OR mobile_type IN ('Class A', 'Class B')",
}

# Inclusive upper speed bound in knots for each map colour.
SPEED_COLOURS = {"darkblue": 0.1, "red": 1.0, "orange": 5.0, "yellow": 12.0}
FAST_COLOUR = "green"
NO_SPEED_COLOUR = "blue"
ALL_COLOURS = (NO_SPEED_COLOUR, *SPEED_COLOURS, FAST_COLOUR)


def is_valid() -> Column:
    """Check whether the fix passes all validation rules; never null."""
    return expr(" AND ".join(map(sql, _VALIDATION_RULES.values())))


def rejection_reason() -> Column:
    """Return the name of the first failed validation rule, or null for a valid fix."""
    when_clauses = " ".join(
        f"WHEN NOT ({condition}) THEN '{reason}'"
        for reason, condition in _VALIDATION_RULES.items()
    )
    return expr(f"CASE {when_clauses} END")


def after_period(settings: Settings = DEFAULTS) -> Column:
    """Check whether the fix is after the last day of the configured date range."""
    return col("ts") >= clock.utc_midnight(settings.last_day + timedelta(days=1))


def in_period(settings: Settings = DEFAULTS) -> Column:
    """Check whether the fix is within the configured UTC date range."""
    return (col("ts") >= clock.utc_midnight(settings.first_day)) & ~after_period(
        settings
    )


def in_bounding_box(area: SearchArea = DEFAULTS.area) -> Column:
    """Check whether the fix is in the bounding box; plain comparisons allow predicate pushdown."""
    south = area.lat - area.half_height_deg
    north = area.lat + area.half_height_deg
    west = area.lon - area.half_width_deg
    east = area.lon + area.half_width_deg
    lon_condition = f"lon >= {sql(west)} AND lon <= {sql(east)}"
    if west <= -180.0 or east >= 180.0:
        lon_condition += f" OR lon >= {sql(west + 360.0)} OR lon <= {sql(east - 360.0)}"
    return expr(f"lat >= {sql(south)} AND lat <= {sql(north)} AND ({lon_condition})")


def km_from_centre(area: SearchArea = DEFAULTS.area) -> Column:
    """Return the fix's distance from the centre of the area."""
    return geo.distance_km("lat", "lon", area.lat, area.lon)


def in_radius(area: SearchArea = DEFAULTS.area) -> Column:
    """Check whether the fix is within the area's radius."""
    return km_from_centre(area) <= area.radius_km


def in_area(area: SearchArea = DEFAULTS.area) -> Column:
    """Check both the bounding box and the radius. The box clips about 0.1% off the radius."""
    return in_bounding_box(area) & in_radius(area)


def is_under_way(settings: Settings = DEFAULTS, sog: str = "sog") -> Column:
    """Check whether the reported speed is in range for a moving ship; null for a null speed."""
    return expr(
        f"{sog} >= {sql(settings.min_knots)} AND {sog} <= {sql(settings.max_knots)}"
    )


def is_stationary(settings: Settings = DEFAULTS) -> Column:
    """Check whether the speed indicates a moored or anchored ship; null for a null speed."""
    return expr(f"sog < {sql(settings.min_knots)}")


def has_course(cog: str = "cog") -> Column:
    """Check for a valid course, excluding the 'not available' sentinel 360; null for null input."""
    return expr(f"{cog} >= 0 AND {cog} < 360")


def clean_motion_columns(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Set out-of-range ``sog`` and ``cog`` values, such as the sentinels 102.3 and 360, to null."""
    return {
        "sog": expr(f"if(sog >= 0 AND sog <= {sql(settings.max_knots)}, sog, NULL)"),
        "cog": when(has_course(), col("cog")),
    }


def is_service_craft(settings: Settings = DEFAULTS) -> Column:
    """Check whether the fix's ``name`` contains a service keyword (case-insensitive substring)."""
    pattern = "|".join(f"\\Q{word.upper()}\\E" for word in settings.service_words)
    return expr("upper(coalesce(name, ''))").rlike(pattern) if pattern else lit(False)


def trim_to_null(text: str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return expr(f"nullif(trim({text}), '')")


def speed_colour() -> Column:
    """Return the map colour for the fix's speed."""
    when_clauses = " ".join(
        f"WHEN sog <= {sql(max_knots)} THEN '{colour}'"
        for colour, max_knots in SPEED_COLOURS.items()
    )
    null_clause = f"WHEN sog IS NULL THEN '{NO_SPEED_COLOUR}'"
    return expr(f"CASE {null_clause} {when_clauses} ELSE '{FAST_COLOUR}' END")


def map_cell(
    settings: Settings = DEFAULTS, lat: str = "lat", lon: str = "lon"
) -> dict[str, Column]:
    """Return ``cell_lat`` and ``cell_lon`` on the reporting grid, relative to the area's centre."""
    area = settings.area
    cell_size = sql(settings.cell_deg)
    return {
        "cell_lat": expr(f"int(floor(({lat} - {sql(area.lat)}) / {cell_size}))"),
        "cell_lon": expr(f"int(floor(({lon} - {sql(area.lon)}) / {cell_size}))"),
    }


def world_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return ``cell_lat`` and ``cell_lon`` on a global grid of the given resolution."""
    return {
        "cell_lat": expr(f"int(floor(lat * {cells_per_degree}))"),
        "cell_lon": expr(f"int(floor(lon * {cells_per_degree}))"),
    }
