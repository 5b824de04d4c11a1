"""DuckDB reference query for the expected output of the boundary placement stream."""

from headroom.plans.boundaries_sql import VALIDATED_CTES
from headroom.plans.crosswalk_sql import placements_sql

STREAM_BOUNDARY_PLACEMENT = f"""
    WITH {VALIDATED_CTES}, valid AS MATERIALIZED (FROM assessed WHERE verdict = 'ok')
    SELECT update_id, feature_no, valid.boro_cd, effective_at, school_dist, coun_dist, geoid
    FROM valid JOIN ({placements_sql('valid')}) USING (fid)"""
