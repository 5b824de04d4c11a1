"""Test geometry builders and slow but exact reference implementations of geometry operations."""

import math
import random
from fractions import Fraction


def ring(*points) -> list:
    """Build a closed ring through ``points``."""
    return [[float(x), float(y)] for x, y in (*points, points[0])]


def box(west, south, east, north) -> list:
    """Build a counterclockwise rectangular ring."""
    return ring((west, south), (east, south), (east, north), (west, north))


def square(west, south, size) -> list:
    """Build a geometry containing a single square."""
    return [[box(west, south, west + size, south + size)]]


def moved(geom: list, dx: float, dy: float, scale: float = 1.0) -> list:
    return [
        [[[x * scale + dx, y * scale + dy] for x, y in r] for r in part]
        for part in geom
    ]


def random_star_ring(
    rng: random.Random, x: float, y: float, radius: float, num_vertices: int
) -> list:
    """Build a star-shaped ring around ``(x, y)`` on a 1/16 grid, with random orientation."""
    points = []
    for k in range(num_vertices):
        angle = 2 * math.pi * k / num_vertices
        vertex_radius = radius * rng.uniform(0.5, 1)
        point = x + vertex_radius * math.cos(angle), y + vertex_radius * math.sin(angle)
        points.append([round(value * 16) / 16 for value in point])
    return ring(*points[:: rng.choice([1, -1])])


def edges(geom: list | None) -> list[tuple]:
    rings = (r for part in geom or [] for r in part)
    return [(tuple(a), tuple(b)) for r in rings for a, b in zip(r, r[1:]) if a != b]


def side(a, b, point):
    return (b[0] - a[0]) * (point[1] - a[1]) - (b[1] - a[1]) * (point[0] - a[0])


def signed_area(points: list):
    return sum(side(points[0], a, b) for a, b in zip(points, points[1:])) / 2


def area(geom: list | None) -> float:
    return sum(
        abs(signed_area(r)) * (-1 if k else 1)
        for part in geom or []
        for k, r in enumerate(part)
    )


def perimeter(geom: list | None) -> float:
    return sum(math.dist(a, b) for a, b in edges(geom))


def distance(geom: list, point) -> float:
    """Return the distance from ``point`` to the nearest edge of ``geom``."""

    def distance_to_edge(a, b) -> float:
        projection = (
            sum((p - s) * (e - s) for p, s, e in zip(point, a, b))
            / math.dist(a, b) ** 2
        )
        if 0 < projection < 1:
            return abs(side(a, b, point)) / math.dist(a, b)
        return min(math.dist(point, a), math.dist(point, b))

    return min(distance_to_edge(a, b) for a, b in edges(geom))


def winding_number(points: list, point) -> int:
    """Compute the winding number of a closed ring around ``point`` by summing signed angles."""
    angles = (
        math.atan2(
            side(a, b, point), sum((s - p) * (e - p) for p, s, e in zip(point, a, b))
        )
        for a, b in zip(points, points[1:])
    )
    return round(sum(angles) / (2 * math.pi))


def holds(geom: list | None, point) -> bool:
    is_inside = any(
        part
        and winding_number(part[0], point)
        and not any(winding_number(hole, point) for hole in part[1:])
        for part in geom or []
    )
    return is_inside and area(geom) > 0 and distance(geom, point) > 0


def is_self_intersecting(geom: list) -> bool:
    segments = edges(geom)
    return any(
        side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0
        for k, (a, b) in enumerate(segments)
        for c, d in segments[:k]
    )


def assert_valid_geometry(geom: list) -> None:
    """Assert that rings are closed, simple and non-crossing, and holes lie inside their shell."""
    for shell, *holes in geom:
        for points in (shell, *holes):
            assert len(points) >= 4 and points[0] == points[-1]
            assert len(set(map(tuple, points))) == len(points) - 1
        for hole in holes:
            assert all(
                holds([[shell]], p) or distance([[shell]], p) < 1e-6 for p in hole
            )
    assert not is_self_intersecting(geom)


def intersection_area(geom_a: list, geom_b: list) -> float:
    """Compute the exact intersection area.

    Fan-triangulates each ring of ``geom_b`` and clips ``geom_a`` to every triangle.
    """
    total = Fraction(0)
    for subject, subject_sign in _exact_rings(geom_a):
        for points, sign in _exact_rings(geom_b):
            for b, c in zip(points[1:], points[2:]):
                orientation = side(points[0], b, c)
                if orientation:
                    triangle = (
                        [points[0], b, c] if orientation > 0 else [points[0], c, b]
                    )
                    clipped_area = (
                        signed_area(_clip_polygon(subject, triangle))
                        * subject_sign
                        * sign
                    )
                    total += clipped_area if orientation > 0 else -clipped_area
    return float(total)


def _exact_rings(geom: list) -> list[tuple[list, int]]:
    return [
        (
            [tuple(map(Fraction, p)) for p in r],
            (1 if signed_area(r) > 0 else -1) * (-1 if k else 1),
        )
        for part in geom
        for k, r in enumerate(part)
    ]


def _clip_polygon(points: list, clip_vertices: list) -> list:
    for a, b in zip(clip_vertices, clip_vertices[1:] + clip_vertices[:1]):
        clipped = []
        for p, q in zip(points, points[1:] + points[:1]):
            p_side, q_side = side(a, b, p), side(a, b, q)
            if p_side >= 0:
                clipped.append(p)
            if p_side * q_side < 0:
                clipped.append(
                    tuple(
                        s + (e - s) * p_side / (p_side - q_side) for s, e in zip(p, q)
                    )
                )
        points = clipped
    return points
