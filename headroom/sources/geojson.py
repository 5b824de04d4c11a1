"""Write layers as GeoJSON and read published layers back."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline

from headroom.functions.geometry import GEOM_TYPE
from headroom.operators.keyed import columns_except
from headroom.sources.files import Location

# Readers parse a whole FeatureCollection at once, so roll over to a new file at this size.
MAX_COLLECTION_BYTES = 4 << 20


def encode_features(layer: DataFrame) -> DataFrame:
    """Serialize each row as a GeoJSON Feature string in the ``feature`` column.

    ``id`` and ``geom`` become the feature's id and geometry; all other columns become properties,
    including nulls. The geometry is a Polygon for one polygon, a MultiPolygon for several and null
    for none.
    """
    properties = ", ".join(f"`{name}`" for name in columns_except(layer, "id", "geom"))
    attributes_expr = f"""to_json(
        struct(CAST(id AS string) AS id, 'Feature' AS type, struct({properties}) AS properties),
        map('ignoreNullFields', 'false'))"""
    geometry_expr = """CASE
        WHEN size(geom) = 1 THEN to_json(struct('Polygon' AS type, geom[0] AS coordinates))
        WHEN size(geom) > 1 THEN to_json(struct('MultiPolygon' AS type, geom AS coordinates))
        ELSE 'null' END"""
    return layer.selectExpr(
        f"{attributes_expr} AS head", f"{geometry_expr} AS shape"
    ).selectExpr(
        """concat(left(head, length(head) - 1), ',"geometry":', shape, '}') AS feature"""
    )


def write_geojson(
    layer: DataFrame, path: str, collection_bytes: int = MAX_COLLECTION_BYTES
) -> None:
    """Overwrite the directory ``path`` with UTF-8 ``.geojson`` files, one FeatureCollection each.

    Each task batches its own features, so nothing is shuffled or collected to the driver.
    """

    def build_collections(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        features, buffered_size = [], 0
        for batch in batches:
            for feature in batch.column(0).drop_null().to_pylist():
                if buffered_size >= collection_bytes:
                    yield _build_collection_batch(features)
                    features, buffered_size = [], 0
                features.append(feature)
                buffered_size += len(feature)
        # Spark writes a file for the first partition even if it is empty.
        if features or TaskContext.get().partitionId() == 0:
            yield _build_collection_batch(features)

    def write_collections(features: DataFrame) -> None:
        collections = features.mapInArrow(build_collections, "value string")
        collections.write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)

    spark = layer.sparkSession
    write_collections(encode_features(layer))
    if Location(spark, path).size() == 0:
        # A plan optimized to an empty relation has no partitions, so no collection was written.
        write_collections(spark.sql("SELECT CAST(NULL AS string) AS feature"))
    Location(spark, path).change_endings(".txt", ".geojson")


def _build_collection_batch(features: list[str]) -> pa.RecordBatch:
    collection_json = (
        '{"type":"FeatureCollection","features":[' + ",".join(features) + "]}"
    )
    return pa.record_batch([pa.array([collection_json])], ["value"])


def read_properties(
    spark: SparkSession,
    path: str,
    properties_schema: str,
    description: str = "GeoJSON input",
) -> DataFrame:
    """Read the ``id`` and properties of each published feature using ``properties_schema``.

    A malformed file fails the read. For external documents that may be malformed, see
    ``boundary_documents``.
    """
    schema = f"id string, properties struct<{properties_schema}>"
    return _read_feature_collections(spark, path, schema, description).select(
        "id", "properties.*"
    )


def read_features(
    spark: SparkSession,
    path: str,
    properties_schema: str,
    description: str = "GeoJSON input",
) -> DataFrame:
    """Read the same columns as ``read_properties``, plus ``geometry_type`` and ``geom``."""
    # Coordinate nesting depth varies by geometry type, so read coordinates as a string first.
    schema = f"""id string, properties struct<{properties_schema}>,
        geometry struct<type string, coordinates string>"""
    polygons_expr = """CASE geometry.type
        WHEN 'Polygon' THEN concat('[', geometry.coordinates, ']')
        WHEN 'MultiPolygon' THEN geometry.coordinates END"""
    return _read_feature_collections(spark, path, schema, description).selectExpr(
        "id",
        "properties.*",
        "geometry.type AS geometry_type",
        f"from_json({polygons_expr}, '{GEOM_TYPE}') AS geom",
    )


def _read_feature_collections(
    spark: SparkSession, path: str, schema: str, description: str
) -> DataFrame:
    raw_df = spark.read.text(Location(spark, path).require(description), wholetext=True)
    collection = from_json(
        "value", f"features array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return raw_df.select(inline(collection["features"]))
