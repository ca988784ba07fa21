"""Geospatial expressions on a sphere. Coordinates are in degrees and distances in metres."""

# Polar radius, used for all published distances. The choice of radius does not affect nearest-neighbour results.
EARTH_RADIUS_M = 6356752


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Compute the haversine of the central angle between two points: 0 if identical, 1 if antipodal."""
    return (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )


def haversine_to_metres(haversine_value: str, radius: float = EARTH_RADIUS_M) -> str:
    """Convert a haversine to a great-circle distance, tolerating rounding errors just outside [0, 1]."""
    return f"{2 * radius} * asin(sqrt(IF({haversine_value} > 1, 1, abs({haversine_value}))))"


def is_valid_coordinate(lat: str, lon: str) -> str:
    """Check whether latitude and longitude are both in range."""
    return f"(abs({lat}) <= 90 AND abs({lon}) <= 180)"


def unit_vector(lat: str, lon: str) -> tuple[str, str, str]:
    """Convert coordinates to a 3D unit vector, which avoids edge cases at the poles and the antimeridian."""
    return (
        f"cos(radians({lat})) * cos(radians({lon}))",
        f"cos(radians({lat})) * sin(radians({lon}))",
        f"sin(radians({lat}))",
    )


def z_order(lat: str, lon: str) -> str:
    """Interleave the bits of both coordinates into a Z-order key, so nearby points tend to sort together."""

    def spread_bits(degrees: str) -> str:
        # Parsing binary digits as base 4 inserts a zero bit between adjacent bits.
        return (
            f"CAST(conv(bin(floor(pmod({degrees} + 180, 360) * 2e6)), 4, 10) AS BIGINT)"
        )

    return f"{spread_bits(lat)} * 2 + {spread_bits(lon)}"
