"""Parse external GeoJSON documents, which may be arbitrarily malformed."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from headroom.functions.geometry import GEOM_TYPE
from headroom.workspace import stage

FEATURE_KEY = ["update_id", "feature_no"]

_DOCUMENT_COLUMNS = ["update_id", "effective_at", "received_at"]
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


class DocumentScan(NamedTuple):
    """``features`` has one row per feature; ``unreadable`` has documents that failed to parse."""

    features: DataFrame
    unreadable: DataFrame


def split_documents(updates: DataFrame) -> DocumentScan:
    """Deduplicate ``updates`` and split each document into one JSON string per feature.

    A document is readable if it is well-formed JSON with a ``features`` array, regardless of size.
    """
    return _to_document_scan(_explode_features(updates))


def scan_documents(updates: DataFrame) -> DocumentScan:
    """Like ``split_documents``, but parse each feature's ID, code, declared measures and geometry.

    Polygons and MultiPolygons are converted to the layers' ``geom`` type without validation. A type
    mismatch affects only that value: a coordinate or property that is not a JSON number is null.
    """
    feature_schema = "id string, properties variant, geometry struct<type: string, coordinates: string>"
    polygons_json = """IF(parsed.geometry.type = 'Polygon',
        concat('[', parsed.geometry.coordinates, ']'), parsed.geometry.coordinates)"""
    # Fall back to per-vertex parsing only for geometries with non-numeric coordinates.
    per_vertex_expr = f"""transform(from_json({polygons_json}, 'array<array<array<variant>>>', {_STRICT_JSON_OPTIONS}),
        polygon -> transform(polygon, ring -> transform(ring, vertex ->
            transform(try_cast(vertex AS array<variant>), x -> {_variant_number_expr('x', 'double')}))))"""
    coords_expr = f"""coalesce(from_json({polygons_json}, '{GEOM_TYPE}', {_STRICT_JSON_OPTIONS}), {per_vertex_expr},
        IF(parsed.geometry.type = 'Polygon', array(array()), array()))"""
    geom_expr = f"""IF(parsed.geometry.type IN ('Polygon', 'MultiPolygon'), transform({coords_expr},
        polygon -> transform(coalesce(polygon, array()), ring -> coalesce(ring, array()))), NULL)"""
    boro_cd_expr = _property_expr("BoroCD", "decimal(38, 18)")
    parse_expr = f"explode(array(from_json(feature, '{feature_schema}', {_STRICT_JSON_OPTIONS}))) AS parsed"
    parsed_df = _explode_features(updates).selectExpr("*", parse_expr)
    return _to_document_scan(
        parsed_df.selectExpr(
            *_DOCUMENT_COLUMNS,
            "unreadable",
            "feature_no",
            "parsed.id AS feature_id",
            f"IF({boro_cd_expr} % 1 = 0, try_cast({boro_cd_expr} AS bigint), NULL) AS boro_cd",
            f"{_property_expr('Shape_Leng', 'double')} AS shape_leng",
            f"{_property_expr('Shape_Area', 'double')} AS shape_area",
            """parsed.geometry IS NOT NULL OR get_json_object(feature, '$.geometry') IS NOT NULL
                AS has_geometry""",
            "parsed.geometry.type AS geometry_type",
            f"{geom_expr} AS geom",
        )
    )


def _explode_features(updates: DataFrame) -> DataFrame:
    # The parser stops after the first JSON value. To detect trailing content, append a sentinel
    # holding the document's MD5 hash, which the document itself cannot contain.
    wrapped_json = """concat('[', geojson, ',{"seal":"', seal, '"}]')"""
    schema = "array<struct<features: array<string>, seal: string>>"
    features_expr = (
        "IF(size(parts) = 2 AND get(parts, 1).seal = seal, parts[0].features, NULL)"
    )
    return (
        updates.dropDuplicates(["update_id"])
        .selectExpr("*", "md5(geojson) AS seal")
        .selectExpr(
            "*",
            f"explode(array(from_json({wrapped_json}, '{schema}', {_STRICT_JSON_OPTIONS}))) AS parts",
        )
        .selectExpr(*_DOCUMENT_COLUMNS, "geojson", f"{features_expr} AS features")
        .selectExpr(
            *_DOCUMENT_COLUMNS,
            "features",
            "nvl2(features, NULL, struct(geojson)) AS unreadable",
        )
        .selectExpr(
            *_DOCUMENT_COLUMNS,
            "unreadable",
            "posexplode_outer(features) AS (position, feature)",
        )
        .selectExpr(
            *_DOCUMENT_COLUMNS, "unreadable", "position + 1 AS feature_no", "feature"
        )
    )


def _to_document_scan(df: DataFrame) -> DocumentScan:
    df = stage(df)
    return DocumentScan(
        df.filter("feature_no IS NOT NULL").drop("unreadable"),
        df.filter("unreadable IS NOT NULL").select(
            *_DOCUMENT_COLUMNS, "unreadable.geojson"
        ),
    )


def _property_expr(name: str, data_type: str) -> str:
    return _variant_number_expr(
        f"try_variant_get(parsed.properties, '$.{name}')", data_type
    )


def _variant_number_expr(variant_expr: str, data_type: str) -> str:
    """Build an expression casting a variant to ``data_type``, or null if it is not a number."""
    is_number = f"schema_of_variant({variant_expr}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return f"IF({is_number}, try_cast({variant_expr} AS {data_type}), NULL)"
