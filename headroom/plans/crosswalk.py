"""The crosswalk: what lies under the centroid of each community district.

Homes are counted by community district, seats by school district and jobs by census tract. The
crosswalk is the table that lets the three be read side by side.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headroom import rules
from headroom.functions import codes
from headroom.operators.grid import Grid, prevent_broadcast
from headroom.operators.outlines import to_centroids
from headroom.operators.spatial_join import (
    filter_candidate_polygons,
    join_points_to_polygons,
)
from headroom.sources.geojson import read_properties, write_geojson
from headroom.sources.tables import read_table
from headroom.workspace import new_temp_path, run_concurrently, stage

# Maps each crosswalk column to its published GeoJSON property name and type.
GEOJSON_PROPERTIES = {
    "boro_cd": ("BoroCD", "bigint"),
    "school_dist": ("SchoolDist", "bigint"),
    "coun_dist": ("CounDist", "bigint"),
    "geoid": ("GEOID", "string"),
    "census_tract": ("CensusTract", "string"),
    "census_id": ("CensusID", "bigint"),
}
COLUMNS = list(GEOJSON_PROPERTIES)


class BaseLayers(NamedTuple):
    """The three polygon layers that community district centroids are joined to."""

    school_districts: DataFrame
    council_districts: DataFrame
    census_blocks: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "BaseLayers":
        return cls(*(read_table(spark, data_dir, name) for name in cls._fields))

    def outlines(self) -> list[DataFrame]:
        """Return each layer with only its key and geometry columns."""
        keys = ("school_dist", "coun_dist", "geoid")
        return [layer.select(key, "geom") for layer, key in zip(self, keys)]


def filter_excluded_districts(
    districts: DataFrame, excluded: Iterable[int] = rules.EXCLUDED_DISTRICTS
) -> DataFrame:
    """Filter out excluded districts. Districts with a null code are kept."""
    return districts.filter(f"NOT {codes.is_excluded('boro_cd', excluded)}")


def join_district_geometries(
    centroid_matches: DataFrame, districts: DataFrame
) -> DataFrame:
    """Join centroid matches to district features on ``boro_cd``, or on ``fid`` if it is null.

    A district with two features therefore gets both centroids' matches on both polygons.
    """
    join_key_expr = "struct(boro_cd, IF(boro_cd IS NULL, fid, NULL) AS fid)"
    matches = centroid_matches.withColumn("owner", expr(join_key_expr)).drop(
        "fid", "boro_cd"
    )
    features = districts.withColumn("owner", expr(join_key_expr))
    return prevent_broadcast(features).join(matches, "owner").drop("owner")


def build_crosswalk(
    districts: DataFrame,
    layers: BaseLayers,
    excluded: Iterable[int] = rules.EXCLUDED_DISTRICTS,
    few_districts: bool = False,
) -> DataFrame:
    """Add the crosswalk columns to ``districts``, which has ``fid``, ``boro_cd`` and ``geom``.

    A layer with no match yields null. Overlapping features yield one row per combination and are
    not deduplicated; ``layer_overlaps`` and ``join_key_audit`` report where that happens.
    Blocks far outnumber districts, so they are prefiltered by bounding box before any polygon is
    split. With ``few_districts``, parts of the layers far from every district are pruned early.
    """
    districts = filter_excluded_districts(districts, excluded)
    centroids = to_centroids(districts.select("fid", "boro_cd", "geom")).drop("area")
    *district_layers, blocks = layers.outlines()
    grid, staged_centroids = run_concurrently(
        centroids.sparkSession,
        lambda: Grid.fit(*district_layers, blocks),
        lambda: stage(centroids),
    )
    candidate_blocks = (
        blocks
        if few_districts
        else filter_candidate_polygons(staged_centroids, blocks, grid)
    )
    matches = join_points_to_polygons(
        staged_centroids,
        *district_layers,
        candidate_blocks,
        grid=grid,
        few_points=few_districts,
    )
    return join_district_geometries(matches.drop("x", "y"), districts).selectExpr(
        "*",
        f"{codes.census_tract('geoid')} AS census_tract",
        f"{codes.census_id('geoid')} AS census_id",
    )


def build_crosswalk_from_tables(
    spark: SparkSession,
    data_dir: str,
    excluded: Iterable[int] = rules.EXCLUDED_DISTRICTS,
) -> DataFrame:
    """The crosswalk of the four layer tables, without publishing it."""
    districts = read_table(spark, data_dir, "community_districts")
    return build_crosswalk(districts, BaseLayers.read(spark, data_dir), excluded)


def to_geojson_features(crosswalk: DataFrame) -> DataFrame:
    """The crosswalk under its published names. A feature's id is its polygon's ``fid``."""
    properties = (
        f"{column} AS {name}" for column, (name, _) in GEOJSON_PROPERTIES.items()
    )
    return crosswalk.selectExpr("fid AS id", *properties, "geom")


def publish_crosswalk(crosswalk: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the crosswalk as GeoJSON. Coordinates remain in feet."""
    write_geojson(to_geojson_features(crosswalk), path)


def read_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id`` and the six columns of a published crosswalk without parsing its geometry."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in GEOJSON_PROPERTIES.values())
    # Some tools write integers as 2.0, which the parser accepts as a decimal but not as a bigint.
    features = read_properties(
        spark, path, schema.replace("bigint", "decimal(19)"), "crosswalk"
    )
    columns = (
        f"CAST({name} AS {dtype}) AS {column}"
        for column, (name, dtype) in GEOJSON_PROPERTIES.items()
    )
    return features.selectExpr("id", *columns)


def district_crosswalk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    excluded: Iterable[int] = rules.EXCLUDED_DISTRICTS,
) -> DataFrame:
    """Map each community district to a school district, council district and block by centroid.

    Publishes GeoJSON to ``crosswalk`` and returns the published rows.
    """
    path = f"{output_dir or new_temp_path(spark, 'district_crosswalk')}/crosswalk"
    publish_crosswalk(build_crosswalk_from_tables(spark, data_dir, excluded), path)
    return read_crosswalk(spark, path).selectExpr("CAST(id AS bigint) AS fid", *COLUMNS)


JOBS = (district_crosswalk,)
