"""Column expressions for small spherical polygons. A ring is an array of [longitude, latitude] in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def solid_angle(vertices: Column) -> Column:
    """Return the unit-sphere area of a geodesic polygon whose counter-clockwise ``vertices`` have fields x, y and z.

    Uses fan triangulation with the formula of Van Oosterom and Strackee (1983). Subtracting the vertices first
    preserves precision for very small triangles.
    """

    def triangle_area(index: Column) -> Column:
        a = vertices[0]
        b = vertices[index]
        c = vertices[index + 1]
        cyclic_axes = ("xyz", "yzx", "zxy")
        triple_product = sum(
            a[i] * ((b[j] - a[j]) * (c[k] - a[k]) - (b[k] - a[k]) * (c[j] - a[j]))
            for i, j, k in cyclic_axes
        )
        return 2 * F.atan2(
            triple_product,
            1 + sum(a[i] * b[i] + b[i] * c[i] + c[i] * a[i] for i in "xyz"),
        )

    indexes = F.sequence(F.lit(1), F.size(vertices) - 2)
    return F.aggregate(
        indexes, F.lit(0.0), lambda acc, index: acc + triangle_area(index)
    )


def longitude_range(longitudes: Column) -> Column:
    """Return the ``west`` and ``east`` bounds of the shortest eastward range covering the ascending ``longitudes``."""

    def gap_after(east: Column, index: Column) -> Column:
        west = _next_cyclic(longitudes, index)
        return F.struct(
            F.pmod(west - east, F.lit(360)).alias("gap"),
            west.alias("west"),
            east.alias("east"),
        )

    return F.array_max(F.transform(longitudes, gap_after))


def unwrap_longitudes(ring: Column) -> Column:
    """Make a counter-clockwise ring's longitudes continuous past 180 degrees.

    A ring that encloses a pole is closed along the pole's latitude.
    """

    def append_unwrapped(acc: Column, point: Column) -> Column:
        wraps = F.round((F.element_at(acc, -1)[0] - point[0]) / 360)
        return F.array_append(acc, F.array(point[0] + 360 * wraps, point[1]))

    def finalize_ring(unwrapped: Column) -> Column:
        start_lng = unwrapped[0][0]
        end_lng = F.element_at(unwrapped, -1)[0]
        pole_lat = 90 * F.signum(end_lng - start_lng)
        polar_ring = F.concat(
            unwrapped, F.array(F.array(end_lng, pole_lat), F.array(start_lng, pole_lat))
        )
        return F.when(
            end_lng == start_lng, F.slice(unwrapped, 1, F.size(unwrapped) - 1)
        ).otherwise(polar_ring)

    next_points = F.array_append(F.slice(ring, 2, F.size(ring)), ring[0])
    return F.aggregate(next_points, F.array(ring[0]), append_unwrapped, finalize_ring)


def split_at_antimeridian(ring: Column) -> Column:
    """Split a ring from ``unwrap_longitudes`` into closed rings at the antimeridian; one ring if it does not cross."""

    def shift_longitudes(offset: Column) -> Column:
        return F.transform(ring, lambda point: F.array(point[0] + offset, point[1]))

    parts = F.transform(F.lit([-360, 0, 360]), shift_longitudes)
    parts = F.transform(
        F.transform(parts, lambda part: _clip_to_meridian(part, 180)),
        lambda part: _clip_to_meridian(part, -180),
    )
    return F.transform(
        F.filter(parts, lambda part: F.size(part) > 2),
        lambda part: F.array_append(part, part[0]),
    )


def _clip_to_meridian(ring: Column, meridian: int) -> Column:
    """Clip a ring to the side of ``meridian`` that contains longitude 0 (Sutherland and Hodgman, 1974)."""

    def clip_edge(point: Column, index: Column) -> Column:
        next_point = _next_cyclic(ring, index)
        latitude = point[1] + (next_point[1] - point[1]) * F.try_divide(
            meridian - point[0], next_point[0] - point[0]
        )
        intersection = F.when(
            (point[0] - meridian) * (next_point[0] - meridian) < 0,
            F.array(F.lit(float(meridian)), latitude),
        )
        return F.array_compact(
            F.array(F.when(point[0] / meridian <= 1, point), intersection)
        )

    return F.flatten(F.transform(ring, clip_edge))


def _next_cyclic(values: Column, index: Column) -> Column:
    return values[(index + 1) % F.size(values)]
