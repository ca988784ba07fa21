"""Geometry on numpy arrays, for the parts of a nearest-site search that run inside a task."""

import numpy as np

from fairweather.functions.geo import EARTH_RADIUS_M


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Positions in degrees as rows of three coordinates."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
    )


def distances_m(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    """Great-circle distances by the haversine formula."""
    north_south = np.sin(np.radians(lat2 - lat1) / 2) ** 2
    east_west = np.sin(np.radians(lon2 - lon1) / 2) ** 2
    haversine = (
        north_south + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * east_west
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine.clip(0, 1)))
