"""Planar geometry on nested array columns.

A point is a struct of ``x`` and ``y``, a ring is a closed array of points, and a polygon is an
array of rings with the exterior ring first. Vertices are integer multiples of 1e-7 degrees. Areas
are computed relative to a ring's first vertex, so they are exact for shapes up to several degrees
across: a degenerate ring has an area of exactly 0, and equal areas compare equal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    flatten,
    greatest,
    lit,
    rint,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from wellbook.functions.rules import holds

UNITS_PER_DEGREE = 1e7

# Scanline positions, as fractions of the polygon's height.
_SCANLINE_FRACTIONS = [0.5, 0.25, 0.75, 0.125, 0.875]


def point(x: Column, y: Column) -> Column:
    """Build a point struct from coordinates in grid units."""
    return struct(x.alias("x"), y.alias("y"))


def to_grid(degrees: Column) -> Column:
    """Round a coordinate to seven decimal places and convert it to grid units."""
    return rint(degrees * UNITS_PER_DEGREE)


def to_degrees(grid_units: Column) -> Column:
    """Convert a coordinate from grid units to degrees."""
    return grid_units / UNITS_PER_DEGREE


def bounds(points: Column) -> dict[str, Column]:
    """Return the bounding box of an array of points, in degrees."""
    return {
        "min_lon": to_degrees(array_min(points["x"])),
        "min_lat": to_degrees(array_min(points["y"])),
        "max_lon": to_degrees(array_max(points["x"])),
        "max_lat": to_degrees(array_max(points["y"])),
    }


def area(polygon: Column) -> Column:
    """Return the area of the exterior ring minus its holes, in square degrees."""

    def signed_area(ring: Column, index: Column) -> Column:
        twice_area = aggregate(
            _edges(ring), lit(0.0), lambda acc, e: acc + _cross_product(e, ring[0])
        )
        return F.abs(twice_area) * when(index == 0, 0.5).otherwise(-0.5)

    grid_area = aggregate(
        transform(polygon, signed_area), lit(0.0), lambda acc, x: acc + x
    )
    return grid_area / UNITS_PER_DEGREE**2


def centroid(ring: Column) -> Column:
    """Return the centroid of a ring, or null if its area is zero."""
    origin = ring[0]

    def add_triangle(acc: Column, edge: Column) -> Column:
        weight = _cross_product(edge, origin)
        x, y = (edge.a[axis] + edge.b[axis] - origin[axis] * 2 for axis in "xy")
        return array(acc[0] + weight, acc[1] + x * weight, acc[2] + y * weight)

    def weighted_mean(acc: Column) -> Column:
        x = origin.x + acc[1] / (acc[0] * 3)
        y = origin.y + acc[2] / (acc[0] * 3)
        return when(acc[0] != 0, point(x, y))

    return aggregate(_edges(ring), lit([0.0, 0.0, 0.0]), add_triangle, weighted_mean)


def contains(polygon: Column, query_point: Column) -> Column:
    """Check whether a point is inside the exterior ring and outside all holes (even-odd rule)."""

    def check_ring(ring: Column, index: Column) -> Column:
        ray_crossings = F.filter(
            _scanline_crossings(ring, query_point.y), lambda x: x > query_point.x
        )
        return (size(ray_crossings) % 2 == 1) == (index == 0)

    return holds(array_min(transform(polygon, check_ring)))


def widest_span_midpoint(polygon: Column) -> Column:
    """Return the midpoint of the widest interior scanline span, or null if there is none.

    Ties are broken by the easternmost midpoint, then the northernmost.
    """
    min_y = array_min(polygon[0]["y"])
    max_y = array_max(polygon[0]["y"])

    def intersect_scanline(y: Column) -> Column:
        crossings = flatten(
            transform(polygon, lambda ring: _scanline_crossings(ring, y))
        )
        return transform(sort_array(crossings), lambda x: point(x, y))

    def to_spans(crossings: Column) -> Column:
        interior_spans = F.filter(_edges(crossings), lambda _, index: index % 2 == 0)
        return transform(
            interior_spans,
            lambda span: struct(
                (span.b.x - span.a.x).alias("width"),
                point((span.a.x + span.b.x) / 2, span.a.y).alias("middle"),
            ),
        )

    scanlines = transform(
        lit(_SCANLINE_FRACTIONS), lambda fraction: min_y + (max_y - min_y) * fraction
    )
    candidates = sort_array(
        flatten(transform(transform(scanlines, intersect_scanline), to_spans)),
        asc=False,
    )
    return aggregate(
        candidates["middle"],
        lit(None).cast("struct<x: double, y: double>"),
        lambda acc, midpoint: coalesce(
            acc, when(contains(polygon, midpoint), midpoint)
        ),
    )


def _edges(points: Column) -> Column:
    """Pair consecutive points into edges from ``a`` to ``b``."""
    num_edges = greatest(size(points) - 1, lit(0))
    return zip_with(
        F.slice(points, 1, num_edges),
        F.slice(points, 2, num_edges),
        lambda a, b: struct(a.alias("a"), b.alias("b")),
    )


def _cross_product(edge: Column, origin: Column) -> Column:
    """Return twice the signed area of the triangle formed by ``origin`` and ``edge``."""
    a, b, x, y = edge.a, edge.b, origin.x, origin.y
    return (a.x - x) * (b.y - y) - (b.x - x) * (a.y - y)


def _scanline_crossings(ring: Column, y: Column) -> Column:
    """Return the x where each edge crosses ``y``; exactly one endpoint must be strictly above."""
    crossing_edges = F.filter(_edges(ring), lambda e: (e.a.y > y) != (e.b.y > y))
    return transform(
        crossing_edges,
        lambda e: e.a.x + (y - e.a.y) * (e.b.x - e.a.x) / (e.b.y - e.a.y),
    )
