"""DuckDB SQL reference queries for the boundary jobs."""

from headroom.plans.crosswalk_sql import crosswalk_sql
from headroom.plans.geometry_sql import edges, overlaps_sql, shape_measures_sql


def _json_number(name: str) -> str:
    json_args = f"feature, '$.properties.{name}'"
    return f"""CASE WHEN json_type({json_args}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract({json_args})::double END"""


def _side_of_edge(edge: str, x: str, y: str) -> str:
    dx = f"({edge}.x1 - {edge}.x0)"
    dy = f"({edge}.y1 - {edge}.y0)"
    return f"sign({dx} * ({y} - {edge}.y0) - {dy} * ({x} - {edge}.x0))"


_FEATURES_CTE = f"""features AS MATERIALIZED (
    SELECT -row_number() OVER () AS fid, update_id, effective_at, feature_no::int AS feature_no,
        feature ->> 'id' AS feature_id,
        CASE WHEN {_json_number('BoroCD')} % 1 = 0 THEN {_json_number('BoroCD')}::bigint END AS boro_cd,
        {_json_number('Shape_Leng')} AS shape_leng, {_json_number('Shape_Area')} AS shape_area,
        feature ->> '$.geometry.type' AS geometry_type,
        CASE geometry_type
            WHEN 'Polygon' THEN [try_cast(feature -> '$.geometry.coordinates' AS double[][][])]
            WHEN 'MultiPolygon' THEN try_cast(feature -> '$.geometry.coordinates' AS double[][][][])
            END AS geom
    FROM (SELECT *, unnest(listed) AS feature, generate_subscripts(listed, 1) AS feature_no
          FROM (SELECT DISTINCT update_id, effective_at,
                    CASE WHEN json_valid(geojson)
                        THEN json_extract(geojson, '$.features[*]') END listed
                FROM boundary_updates)))"""

# CTE chain ending in ``assessed``, which holds each feature with its validation result.
VALIDATED_CTES = f"""{_FEATURES_CTE},
    sides AS MATERIALIZED {edges('features')},
    verdicts AS MATERIALIZED (
        SELECT *, CASE
            WHEN boro_cd IS NULL THEN 'no_code'
            WHEN geometry_type IS NULL THEN 'withdrawn'
            WHEN geom IS NULL THEN 'wrong_type'
            WHEN list_min([len(r) FOR r IN flatten(geom)]) < 4 THEN 'short_ring'
            WHEN list_bool_or([r[1] != r[-1] FOR r IN flatten(geom)]) THEN 'open_ring'
            WHEN fid IN (SELECT id FROM sides e JOIN sides f USING (id)
                WHERE {_side_of_edge('e', 'f.x0', 'f.y0')} * {_side_of_edge('e', 'f.x1', 'f.y1')} < 0
                    AND {_side_of_edge('f', 'e.x0', 'e.y0')} * {_side_of_edge('f', 'e.x1', 'e.y1')} < 0)
                        THEN 'crossing'
            WHEN fid NOT IN (SELECT id FROM {shape_measures_sql('features')}) THEN 'zero_area'
            ELSE 'ok' END AS verdict
        FROM features),
    assessed AS (SELECT *, verdict IN ('ok', 'withdrawn') AS accepted FROM verdicts)"""


def _merged_ctes_as_of(as_of: str) -> str:
    """Build CTEs ending in ``merged``, the district layer with updates applied up to ``as_of``."""
    return f"""{VALIDATED_CTES},
    deciding AS (
        FROM assessed WHERE accepted AND effective_at <= TIMESTAMP '{as_of}'
        QUALIFY row_number() OVER (
            PARTITION BY boro_cd ORDER BY effective_at DESC, update_id DESC, feature_no DESC) = 1),
    redrawn AS (SELECT fid, boro_cd, update_id, geom FROM deciding WHERE verdict = 'ok'),
    merged AS MATERIALIZED (
        FROM redrawn UNION ALL
        SELECT fid, boro_cd, NULL, geom FROM community_districts ANTI JOIN deciding USING (boro_cd))
    """


_MERGED_CTES = _merged_ctes_as_of("infinity")

GEOJSON_SCAN = f"""
    WITH {_FEATURES_CTE}
    SELECT * EXCLUDE (fid, effective_at, geom), coalesce(len(geom), 0)::int AS polygons,
        coalesce(len(flatten(geom)), 0)::int AS rings,
        coalesce(len(flatten(flatten(geom))), 0)::int AS vertices
    FROM features"""

BOUNDARY_VALIDATION = f"""
    WITH {VALIDATED_CTES} SELECT update_id, feature_no, boro_cd, verdict, accepted FROM assessed"""

BOUNDARY_MERGE = f"""
    WITH {_MERGED_CTES}
    SELECT boro_cd, CASE WHEN update_id IS NULL THEN fid END AS fid, update_id,
        coalesce(area, 0) AS area_sqft, coalesce(len(flatten(flatten(geom))), 0)::int AS vertices
    FROM merged LEFT JOIN {shape_measures_sql('merged')} ON id = merged.fid"""

BOUNDARY_HISTORY = f"""
    WITH {VALIDATED_CTES},
    changes AS (
        FROM assessed WHERE accepted QUALIFY row_number() OVER (
            PARTITION BY boro_cd, effective_at ORDER BY update_id DESC, feature_no DESC) = 1),
    versions AS (
        SELECT boro_cd, effective_at AS valid_from, update_id, area
        FROM changes JOIN {shape_measures_sql('changes')} ON id = fid
        UNION ALL SELECT boro_cd, NULL, NULL, coalesce(sum(area), 0)
        FROM community_districts LEFT JOIN {shape_measures_sql('community_districts')} ON id = fid
        WHERE boro_cd IS NOT NULL GROUP BY boro_cd)
    SELECT boro_cd, valid_from,
        (SELECT min(effective_at) FROM changes c WHERE c.boro_cd = v.boro_cd
            AND (v.valid_from IS NULL OR effective_at > v.valid_from)) AS valid_to,
        update_id, area AS area_sqft
    FROM versions v"""

CROSSWALK_INCREMENTAL_REFRESH = f"""
    WITH {_MERGED_CTES}
    SELECT c.* EXCLUDE (fid), update_id FROM ({crosswalk_sql('merged')}) c JOIN merged USING (fid)"""

CROSSWALK_AS_OF = f"""
    WITH {_merged_ctes_as_of('2024-07-01')}
    SELECT c.* EXCLUDE (fid), update_id FROM ({crosswalk_sql('merged')}) c JOIN merged USING (fid)"""

BOUNDARY_GROUND_TRANSFERS = f"""
    WITH {_MERGED_CTES}
    SELECT n.boro_cd, update_id, b AS old_fid, o.boro_cd AS old_boro_cd, overlap AS overlap_sqft,
        overlap / area_b AS share
    FROM {overlaps_sql('redrawn', 'community_districts')}
    JOIN redrawn n ON n.fid = a JOIN community_districts o ON o.fid = b"""
