"""Plain DuckDB SQL for geometry, from which the jobs' reference queries are put together.

It favours the obvious over the fast: one row per edge, no grid, and other formulas than the jobs'.
Each function returns a subquery; ``layer`` is a table or subquery with a ``geom`` column.
"""


def edges(layer: str, key: str = "fid") -> str:
    """``id``, ``part``, ``ring`` (from 1), the ends of each edge, and the geom's first vertex."""
    return f"""(
        SELECT id, part, ring, a[1] AS x0, a[2] AS y0, b[1] AS x1, b[2] AS y1, o[1] ox, o[2] oy
        FROM (SELECT id, o, part, ring, unnest(line[1:-2]) AS a, unnest(line[2:]) AS b
        FROM (SELECT id, o, part, unnest(rings) AS line, generate_subscripts(rings, 1) AS ring
        FROM (SELECT {key} AS id, geom[1][1][1] AS o, unnest(geom) AS rings,
                     generate_subscripts(geom, 1) AS part FROM {layer}))))"""


def signed_edges_sql(layer: str, key: str = "fid") -> str:
    """The edges of geoms with an ``area``; ``sense`` is 1 if the ground is on an edge's left."""
    return f"""(
        SELECT * FROM (SELECT *, sum(sense * c) OVER (PARTITION BY id) / 2 AS area
        FROM (SELECT *, if(ring = 1, 1, -1) * sign(sum(c) OVER (PARTITION BY id, part, ring)) sense
        FROM (SELECT *, (x0 - ox) * (y1 - oy) - (x1 - ox) * (y0 - oy) AS c
        FROM {edges(layer, key)}))) WHERE area > 0)"""


def shape_measures_sql(layer: str, key: str = "fid") -> str:
    """``id``, ``area``, ``perimeter``, centroid and bounding box of geoms that are not blank."""
    return f"""(
        SELECT id, area, sum(sqrt((x1 - x0) ^ 2 + (y1 - y0) ^ 2)) AS perimeter,
            ox + sum(sense * c * ((x0 - ox) + (x1 - ox))) / (6 * area) AS x,
            oy + sum(sense * c * ((y0 - oy) + (y1 - oy))) / (6 * area) AS y,
            min(x0) AS west, max(x0) AS east, min(y0) AS south, max(y0) AS north
        FROM {signed_edges_sql(layer, key)} GROUP BY id, area, ox, oy)"""


def point_in_polygon_sql(points: str, layer: str, key: str = "fid") -> str:
    """The pairs of a ``point`` (of ``id``, ``x``, ``y``) and a ``feature`` that holds it."""
    return f"""(
        SELECT p.id AS point, s.id AS feature
        FROM (SELECT id, x, y FROM {points}) p
        JOIN {shape_measures_sql(layer, key)} s ON p.x > west AND p.x < east AND p.y > south AND p.y < north
        JOIN {edges(layer, key)} e ON e.id = s.id
        WHERE p.y BETWEEN least(y0, y1) AND greatest(y0, y1)
        GROUP BY p.id, s.id
        HAVING NOT bool_or((x1 - x0) * (p.y - y0) = (y1 - y0) * (p.x - x0)
                           AND p.x BETWEEN least(x0, x1) AND greatest(x0, x1))
            AND count_if((y0 < p.y) != (y1 < p.y)
                         AND x0 + (x1 - x0) * (p.y - y0) / (y1 - y0) < p.x) % 2 = 1)"""


def containing_districts_sql(points: str, layer: str, code: str) -> str:
    """Each ``point`` with the ``fid`` and ``code`` of every district that holds it."""
    pairs = point_in_polygon_sql(points, layer)
    return f"(SELECT point, fid, {code} FROM {pairs} JOIN {layer} ON fid = feature)"


def boundary_distances_sql(
    points: str, layer: str, limit: str = "'infinity'::double"
) -> str:
    """The ``distance`` from each ``point`` to the outline of each ``feature`` within ``limit``."""
    along = "((p.x - x0) * (x1 - x0) + (p.y - y0) * (y1 - y0)) / ((x1 - x0) ^ 2 + (y1 - y0) ^ 2)"
    return f"""(
        SELECT point, feature, min(sqrt((dx + t * ex) ^ 2 + (dy + t * ey) ^ 2)) AS distance
        FROM (SELECT p.id AS point, s.id AS feature, x0 - p.x AS dx, y0 - p.y AS dy,
                  x1 - x0 AS ex, y1 - y0 AS ey, least(greatest({along}, 0), 1) AS t
              FROM (SELECT id, x, y FROM {points}) p
              JOIN {shape_measures_sql(layer)} s ON p.x BETWEEN west - {limit} AND east + {limit}
                  AND p.y BETWEEN south - {limit} AND north + {limit}
              JOIN {edges(layer)} e ON e.id = s.id AND (x0 != x1 OR y0 != y1))
        GROUP BY point, feature HAVING distance <= {limit})"""


def adjacency_sql(layer: str, code: str, key: str = "fid") -> str:
    """Codes ``a`` and ``b``, both ways round, with their ``shared_edges`` and ``shared_ft``."""
    return f"""(
        WITH sides AS (
            SELECT DISTINCT {code} AS code, least([x0, y0], [x1, y1]) p,
                greatest([x0, y0], [x1, y1]) q
            FROM {signed_edges_sql(layer, key)} JOIN {layer} ON id = {key} WHERE p != q)
        SELECT l.code AS a, r.code AS b, count(*) AS shared_edges,
            sum(sqrt((p[1] - q[1]) ^ 2 + (p[2] - q[2]) ^ 2)) AS shared_ft
        FROM sides l JOIN sides r USING (p, q) WHERE l.code != r.code GROUP BY ALL)"""


def overlaps_sql(left: str, right: str) -> str:
    """Fids ``a`` and ``b`` that share an ``overlap`` of over 100 square feet, with both areas.

    A shape is a signed sum of the trapezoids under its edges, and two trapezoids share what lies
    under the lower of their edges.
    """

    def height(side: str, x: str) -> str:
        slope = f"({side}.y1 - {side}.y0) / ({side}.x1 - {side}.x0)"
        return f"{side}.y0 - l.oy + ({x} - {side}.x0) * {slope}"

    return f"""(
        SELECT a, b, area_a, area_b, sum(weight * (hi - lo) / 2 * (
            t * (least(l0, r0) + turn) + (1 - t) * (turn + least(l1, r1)))) AS overlap
        FROM (SELECT l.id AS a, r.id AS b, l.area AS area_a, r.area AS area_b,
                  l.sense * r.sense * sign(l.x1 - l.x0) * sign(r.x1 - r.x0) AS weight,
                  greatest(least(l.x0, l.x1), least(r.x0, r.x1)) AS lo,
                  least(greatest(l.x0, l.x1), greatest(r.x0, r.x1)) AS hi,
                  {height('l', 'lo')} AS l0, {height('l', 'hi')} AS l1,
                  {height('r', 'lo')} AS r0, {height('r', 'hi')} AS r1,
                  if((l0 - r0) * (l1 - r1) < 0, (l0 - r0) / ((l0 - r0) - (l1 - r1)), 0) AS t,
                  least(l0 + t * (l1 - l0), r0 + t * (r1 - r0)) AS turn
              FROM {shape_measures_sql(left)} p
              JOIN {shape_measures_sql(right)} q
                  ON p.west < q.east AND q.west < p.east AND p.south < q.north AND q.south < p.north
              JOIN {signed_edges_sql(left)} l ON l.id = p.id
              JOIN {signed_edges_sql(right)} r ON r.id = q.id
              WHERE lo < hi AND {'p.id < q.id' if left == right else 'true'})
        GROUP BY ALL HAVING overlap > 100)"""
