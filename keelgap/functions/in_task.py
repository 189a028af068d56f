"""Great-circle distance helpers for Python code that runs on executors."""

import math

import numpy as np

from keelgap.functions.geo import EARTH_RADIUS_KM, KM_PER_NM


def distances_km(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
):
    """Return element-wise haversine distances between two arrays of positions."""
    lat_term = np.sin(np.radians(lat2 - lat1) / 2) ** 2
    lon_term = np.sin(np.radians(lon2 - lon1) / 2) ** 2
    lon_scale = np.cos(np.radians(lat1)) * np.cos(np.radians(lat2))
    return (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(np.sqrt(np.minimum(lat_term + lon_scale * lon_term, 1.0)))
    )


def distance_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Return the haversine distance; much faster than :func:`distances_km` for scalars."""
    lat_term = math.sin(math.radians(lat2 - lat1) / 2) ** 2
    lon_term = math.sin(math.radians(lon2 - lon1) / 2) ** 2
    lon_scale = math.cos(math.radians(lat1)) * math.cos(math.radians(lat2))
    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(math.sqrt(min(lat_term + lon_scale * lon_term, 1.0)))
    )


def speed_knots(km, seconds):
    """Return the speed in knots from distance and duration, given as scalars or arrays."""
    return (km / KM_PER_NM) / (seconds / 3600.0)
