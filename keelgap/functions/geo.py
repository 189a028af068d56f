"""Distances, speeds and directions on a spherical earth."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from keelgap.functions import Operand, sql

EARTH_RADIUS_KM = 6371.0088
EARTH_RADIUS_M = EARTH_RADIUS_KM * 1000.0
KM_PER_NM = 1.852
METRES_PER_NM = 1852.0
METRES_PER_DEGREE = 111195.08
METRES_PER_SECOND_PER_KNOT = METRES_PER_NM / 3600.0


def distance_km(lat1: Operand, lon1: Operand, lat2: Operand, lon2: Operand) -> Column:
    """Return the great-circle distance in km for positions in degrees; null if any input is null."""
    return expr(_haversine_km_sql(lat1, lon1, lat2, lon2))


def distance_m(lat1: Operand, lon1: Operand, lat2: Operand, lon2: Operand) -> Column:
    """Return the great-circle distance in metres."""
    return expr(f"{_haversine_km_sql(lat1, lon1, lat2, lon2)} * 1000")


def _haversine_km_sql(*coordinates: Operand) -> str:
    lat1, lon1, lat2, lon2 = map(sql, coordinates)
    lat_term = f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
    lon_scale = f"cos(radians({lat1})) * cos(radians({lat2}))"
    lon_term = f"{lon_scale} * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    # For antipodal points, rounding error can push the square root above 1, where asin is NaN.
    return f"{sql(2 * EARTH_RADIUS_KM)} * nanvl(asin(sqrt({lat_term} + {lon_term})), pi() / 2)"


def to_cartesian(
    lat: Operand = "lat", lon: Operand = "lon", suffix: str = ""
) -> dict[str, Column]:
    """Convert a position to earth-centred Cartesian ``x``, ``y`` and ``z`` in metres.

    The difference along any axis never exceeds the great-circle distance, even across the
    antimeridian and at the poles, so all search grids use these coordinates.
    """
    radius = sql(EARTH_RADIUS_M)
    lat_rad = f"radians({sql(lat)})"
    lon_rad = f"radians({sql(lon)})"
    return {
        f"x{suffix}": expr(f"{radius} * cos({lat_rad}) * cos({lon_rad})"),
        f"y{suffix}": expr(f"{radius} * cos({lat_rad}) * sin({lon_rad})"),
        f"z{suffix}": expr(f"{radius} * sin({lat_rad})"),
    }


def metres_north(lat1: Operand, lat2: Operand) -> Column:
    """Return the northward offset from ``lat1`` to ``lat2`` in metres."""
    return expr(f"({sql(lat2)} - {sql(lat1)}) * {sql(METRES_PER_DEGREE)}")


def metres_east(lon1: Operand, lon2: Operand, ref_lat: Operand) -> Column:
    """Return the eastward offset from ``lon1`` to ``lon2`` on the tangent plane at ``ref_lat``."""
    delta_lon = _wrap_longitude_sql(f"{sql(lon2)} - {sql(lon1)}")
    return expr(
        f"{delta_lon} * {sql(METRES_PER_DEGREE)} * cos(radians({sql(ref_lat)}))"
    )


def offset_position(
    lat: Operand, lon: Operand, east: Operand, north: Operand
) -> tuple[Column, Column]:
    """Return (lat, lon) offset by ``east`` and ``north`` metres; valid for a few kilometres."""
    lat, lon, east, north, metres_per_deg = map(
        sql, (lat, lon, east, north, METRES_PER_DEGREE)
    )
    return (
        expr(f"{lat} + {north} / {metres_per_deg}"),
        wrap_longitude(f"{lon} + {east} / ({metres_per_deg} * cos(radians({lat})))"),
    )


def wrap_longitude(lon: Operand) -> Column:
    """Wrap a longitude or longitude difference to -180..180; in-range values are unchanged."""
    return expr(_wrap_longitude_sql(lon))


def _wrap_longitude_sql(lon: Operand) -> str:
    return f"({sql(lon)} - 360 * rint({sql(lon)} / 360))"


def mid_longitude(lon1: Operand, lon2: Operand) -> Column:
    """Return the midpoint of two longitudes along the shorter arc."""
    lon1, lon2 = sql(lon1), sql(lon2)
    return wrap_longitude(
        f"({lon1} + {lon2}) / 2 + if(abs({lon1} - {lon2}) > 180, 180, 0)"
    )


def speed_knots(km: Operand, seconds: Operand) -> Column:
    """Return the speed in knots, or 0 if ``seconds`` is null or not positive."""
    km, seconds = sql(km), sql(seconds)
    return expr(
        f"if({seconds} > 0, ({km} / {sql(KM_PER_NM)}) / ({seconds} / 3600D), 0D)"
    )


def angle_between(course1: Operand, course2: Operand) -> Column:
    """Return the smaller angle between two courses, e.g. 20 degrees for 350 and 10."""
    difference = f"abs({sql(course1)} - {sql(course2)})"
    return expr(f"least({difference}, 360 - {difference})")


def velocity(speed: Operand, course: Operand, suffix: str = "") -> dict[str, Column]:
    """Return the velocity components ``v_east`` and ``v_north`` in the unit of ``speed``."""
    return {
        f"v_east{suffix}": expr(f"{sql(speed)} * sin(radians({sql(course)}))"),
        f"v_north{suffix}": expr(f"{sql(speed)} * cos(radians({sql(course)}))"),
    }


def ground_velocity() -> dict[str, Column]:
    """Return ``v_east`` and ``v_north`` from a fix's ``sog`` and ``cog``, in metres per second."""
    return velocity(f"sog * {sql(METRES_PER_SECOND_PER_KNOT)}", "cog")
