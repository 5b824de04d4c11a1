"""SQL expressions for planar geometry stored as nested arrays.

A *geom* is an array of polygons, a *polygon* is an array of closed rings (the shell, then its
holes), and a *ring* is an array of ``[x, y]`` vertices. Rings may have either winding order. A
geom is *blank* if it is null, empty or has zero area.

SQL lambda variables are prefixed with an underscore to avoid shadowing the caller's columns.
"""

from typing import NamedTuple

GEOM_TYPE = "array<array<array<array<double>>>>"


def norm(dx: str, dy: str) -> str:
    """Return the Euclidean norm of a vector. Spark's ``hypot`` and ``pow`` are much slower."""
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


class Edge(NamedTuple):
    """SQL expressions for the endpoint coordinates of a line segment."""

    x0: str = "x0"
    y0: str = "y0"
    x1: str = "x1"
    y1: str = "y1"

    @classmethod
    def of(cls, prefix: str) -> "Edge":
        """Build an edge from the coordinate columns prefixed with ``prefix``."""
        return cls(*(prefix + name for name in cls._fields))

    def length(self) -> str:
        return norm(f"{self.x1} - {self.x0}", f"{self.y1} - {self.y0}")

    def side(self, x: str, y: str) -> str:
        """Return the cross product: positive left of the edge, negative right, 0 if collinear."""
        x0, y0, x1, y1 = self
        return f"(({x1} - {x0}) * ({y} - {y0}) - ({y1} - {y0}) * ({x} - {x0}))"

    def x_at(self, y: str) -> str:
        """Return the x coordinate of the edge's line at ``y``; null for a horizontal edge."""
        x0, y0, x1, y1 = self
        return f"({x0} + ({x1} - {x0}) * try_divide({y} - {y0}, {y1} - {y0}))"

    def touches(self, x: str, y: str) -> str:
        """Check whether the point lies on the edge, including its endpoints."""
        x0, y0, x1, y1 = self
        return (
            f"({self.side(x, y)} = 0"
            f" AND ({x0} - {x}) * ({x1} - {x}) <= 0 AND ({y0} - {y}) * ({y1} - {y}) <= 0)"
        )

    def passes_east_of(self, x: str, y: str) -> str:
        """Check whether a ray cast east from just above the point intersects the edge."""
        is_upward = f"({self.y1} > {self.y0})"
        return f"(({self.y0} > {y}) != ({self.y1} > {y}) AND ({self.side(x, y)} > 0) = {is_upward})"

    def distance(self, x: str, y: str) -> str:
        """Return the shortest distance from the point to the edge."""
        x0, y0, x1, y1 = self
        return f"""CASE
            WHEN ({x} - {x0}) * ({x1} - {x0}) + ({y} - {y0}) * ({y1} - {y0}) <= 0
                THEN {Edge(x, y, x0, y0).length()}
            WHEN ({x} - {x1}) * ({x1} - {x0}) + ({y} - {y1}) * ({y1} - {y0}) >= 0
                THEN {Edge(x, y, x1, y1).length()}
            ELSE try_divide(abs({self.side(x, y)}), {self.length()}) END"""


_LAMBDA_EDGE = Edge.of("_e.")


def let_binding(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def edge_from_vertices(start: str, end: str) -> Edge:
    """Build the edge between two ``[x, y]`` vertices."""
    return Edge(f"{start}[0]", f"{start}[1]", f"{end}[0]", f"{end}[1]")


def _array_sum(items: str, name: str, term: str, zero: str = "0D") -> str:
    return f"coalesce(aggregate({items}, {zero}, (_total, {name}) -> _total + {term}), {zero})"


def ring_edges(rings: str) -> str:
    """Return the edges of an array of rings as ``array<struct<x0, y0, x1, y1>>``."""
    fields = zip(edge_from_vertices("_ring[_before]", "_end"), Edge._fields)
    edge = f"struct({', '.join(f'{value} AS {name}' for value, name in fields)})"
    edges = f"transform(slice(_ring, 2, size(_ring)), (_end, _before) -> {edge})"
    return f"flatten(transform({rings}, _ring -> {edges}))"


def signed_area(ring: str) -> str:
    """Return the signed area of a closed ring, which is negative for a clockwise ring."""
    term = f"({ring}[_i][0] - {ring}[0][0]) * ({ring}[_i + 1][1] - {ring}[_i - 1][1])"
    inner_indices = f"sequence(1, size({ring}) - 2)"
    return f"IF(size({ring}) > 3, {_array_sum(inner_indices, '_i', term)} / 2, 0D)"


def polygon_area(polygon: str) -> str:
    """Return the area of a polygon's shell minus the area of its holes."""
    areas = f"transform({polygon}, (_ring, _n) -> IF(_n = 0, 1, -1) * abs({signed_area('_ring')}))"
    return _array_sum(areas, "_area", "_area")


def area(geom: str) -> str:
    """Return the total area, excluding holes; 0 for a null or empty geom."""
    return _array_sum(geom, "_polygon", polygon_area("_polygon"))


def has_area(geom: str) -> str:
    """Check whether a geom has positive area, i.e. is not blank."""
    return f"({area(geom)} > 0)"


def perimeter(geom: str) -> str:
    """Return the total length of all rings, including holes."""
    return _array_sum(ring_edges(f"flatten({geom})"), "_e", _LAMBDA_EDGE.length())


def ring_count(geom: str) -> str:
    """Count the shells and holes."""
    return _array_sum(geom, "_polygon", "coalesce(array_size(_polygon), 0)", "0")


def vertex_count(geom: str) -> str:
    """Count the vertices, including closing and duplicate ones."""
    per_polygon = _array_sum("_polygon", "_ring", "coalesce(array_size(_ring), 0)", "0")
    return _array_sum(geom, "_polygon", per_polygon, "0")


def bounding_box(vertices: str) -> str:
    """Return the bounding box of a vertex array as ``struct(min_x, min_y, max_x, max_y)``."""
    bbox = """struct(array_min(_axes.x) AS min_x, array_min(_axes.y) AS min_y,
                    array_max(_axes.x) AS max_x, array_max(_axes.y) AS max_y)"""
    axes = f"""struct(transform({vertices}, _v -> _v[0]) AS x,
                      transform({vertices}, _v -> _v[1]) AS y)"""
    return let_binding("_axes", axes, bbox)


def width(vertices: str) -> str:
    """Return the length of the longer side of a vertex array's bounding box."""
    longer_side = "greatest(_box.max_x - _box.min_x, _box.max_y - _box.min_y)"
    return let_binding("_box", bounding_box(vertices), longer_side)


def centroid(geom: str) -> str:
    """Return the area and centroid as ``struct(area, x, y)``; x and y are null for a blank geom.

    Coordinates reach the millions, so moments are computed about each ring's first vertex and then
    translated to the geom's first vertex. This prevents rounding error from moving a centroid off
    an edge that it lies on.
    """
    origin = f"get(get(get({geom}, 0), 0), 0)"
    cross = "(_s.x * _p.y - _p.x * _s.y)"
    sign = "IF(_n = 0, 1, -1) * signum(_s.a)"
    ring_moments = f"""aggregate(
        transform(_ring, _v -> struct(_v[0] - _ring[0][0] AS x, _v[1] - _ring[0][1] AS y)),
        struct(0D AS x, 0D AS y, 0D AS a, 0D AS mx, 0D AS my),
        (_s, _p) -> struct(
            _p.x AS x, _p.y AS y, _s.a + {cross} AS a,
            _s.mx + (_s.x + _p.x) * {cross} AS mx, _s.my + (_s.y + _p.y) * {cross} AS my),
        _s -> IF(_s.a = 0, array(0D, 0D, 0D), array(
            {sign} * _s.a,
            {sign} * (_s.mx + 3 * _s.a * (_ring[0][0] - {origin}[0])),
            {sign} * (_s.my + 3 * _s.a * (_ring[0][1] - {origin}[1])))))"""
    moments = f"flatten(transform({geom}, _part -> transform(_part, (_ring, _n) -> {ring_moments})))"
    return f"""aggregate(
        coalesce({moments}, array()),
        array(0D, 0D, 0D),
        (_m, _r) -> array(_m[0] + _r[0], _m[1] + _r[1], _m[2] + _r[2]),
        _m -> struct(
            _m[0] / 2 AS area,
            IF(_m[0] > 0, {origin}[0] + _m[1] / (3 * _m[0]), NULL) AS x,
            IF(_m[0] > 0, {origin}[1] + _m[2] / (3 * _m[0]), NULL) AS y))"""


def edges_contain_point(edges: str, x: str, y: str) -> str:
    """Check whether the point is strictly inside a boundary, using ray casting.

    ``edges`` only needs the boundary edges whose y range includes the point. Each edge east of the
    point toggles the accumulator; an edge through the point sets it to null permanently, giving
    false. Most edges are skipped by comparisons alone, because Spark interprets the arithmetic in
    lambdas.
    """
    merge_expr = f"""CASE
        WHEN IF(_e.y0 < {y}, _e.y1 < {y}, _e.y1 > {y} AND _e.y0 > {y}) THEN _inside
        WHEN _e.x0 < {x} AND _e.x1 < {x} THEN _inside
        WHEN {_LAMBDA_EDGE.touches(x, y)} THEN NULL
        ELSE _inside != {_LAMBDA_EDGE.passes_east_of(x, y)} END"""
    return f"coalesce(aggregate({edges}, false, (_inside, _e) -> {merge_expr}), false)"


def contains_point(geom: str, x: str, y: str) -> str:
    """Check whether the point is in the geom's interior, excluding edges, vertices and holes."""
    return edges_contain_point(ring_edges(f"flatten({geom})"), x, y)


def orient_rings(geom: str) -> str:
    """Orient shells anticlockwise and holes clockwise, so the interior is left of every edge."""
    oriented = f"IF(({signed_area('_ring')} > 0) = (_n = 0), _ring, reverse(_ring))"
    return (
        f"transform({geom}, _polygon -> transform(_polygon, (_ring, _n) -> {oriented}))"
    )


def largest_polygon(geom: str) -> str:
    """Return the polygon with the largest area, choosing the last one on ties."""
    areas = f"transform({geom}, (_part, _k) -> struct({polygon_area('_part')} AS area, _k AS k))"
    return f"{geom}[array_max({areas}).k]"


def interior_point(polygon: str) -> str:
    """Return the midpoint of the widest interior span on a scanline as ``struct(width, x, y)``.

    The horizontal scanline lies between two vertex y values, so it never hits a vertex. The one
    nearest the vertical centre is tried first. If the polygon has zero width there, all scanlines
    are tried.
    """
    crossings = f"""sort_array(transform(
        filter({ring_edges(polygon)}, _e -> (_e.y0 > _y) != (_e.y1 > _y)),
        _e -> {_LAMBDA_EDGE.x_at('_y')}))"""
    widest_span = """array_max(transform(_xs, (_x, _k) -> IF(
        _k % 2 = 1 AND _x - _xs[_k - 1] > 1e-7,
        struct(_x - _xs[_k - 1] AS width, (_x + _xs[_k - 1]) / 2 AS x, _y AS y), NULL)))"""
    scanline_y = """(array_max(filter(_heights, _h -> _h <= _level))
        + array_min(filter(_heights, _h -> _h > _level))) / 2"""
    span = let_binding("_y", scanline_y, let_binding("_xs", crossings, widest_span))
    middle_span = let_binding(
        "_level", "(array_min(_heights) + array_max(_heights)) / 2", span
    )
    fallback_span = f"array_max(transform(array_distinct(_heights), _level -> {span}))"
    y_coords = f"transform(flatten({polygon}), _v -> _v[1])"
    return let_binding(
        "_heights", y_coords, f"coalesce({middle_span}, {fallback_span})"
    )
