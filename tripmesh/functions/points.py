"""SQL expressions for points. x is longitude and y is latitude, both in degrees."""

EARTH_RADIUS_KM = 6371
MERCATOR_RADIUS_M = 6378137


def is_valid_point(x: str, y: str) -> str:
    """Check that the coordinates are non-null, within range and not the (0, 0) placeholder."""
    return f"coalesce(abs({x}) <= 180 AND abs({y}) <= 90 AND ({x} != 0 OR {y} != 0), false)"


def great_circle_km(x1: str, y1: str, x2: str, y2: str) -> str:
    """Compute the haversine distance in kilometres, which is exactly 0 for identical points."""
    haversine = (
        f"pow(sin(radians({y2} - {y1}) / 2), 2) "
        f"+ cos(radians({y1})) * cos(radians({y2})) * pow(sin(radians({x2} - {x1}) / 2), 2)"
    )
    # Floating-point error can push the haversine of antipodal points above 1, where asin returns NaN.
    return f"(2 * {EARTH_RADIUS_KM} * nanvl(asin(sqrt({haversine})), pi() / 2))"


def from_web_mercator(point: str) -> str:
    """Convert a point struct from Web Mercator metres to longitude and latitude in degrees."""
    return (
        f"named_struct('x', degrees({point}.x / {MERCATOR_RADIUS_M}), "
        f"'y', degrees(atan(sinh({point}.y / {MERCATOR_RADIUS_M}))))"
    )
