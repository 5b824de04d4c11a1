"""Validate community district boundary updates and apply them to stored layers and crosswalks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from headroom.functions import geometry, metrics
from headroom.functions.geometry import GEOM_TYPE
from headroom.operators.grid import prevent_broadcast
from headroom.operators.keyed import aggregate, last_per_key, skew_safe_join
from headroom.operators.overlay import overlay
from headroom.operators.ranking import with_lag_or_lead
from headroom.operators.validity import repair_geometries, find_self_intersections
from headroom.plans import crosswalk
from headroom.sources.boundary_documents import (
    FEATURE_KEY,
    scan_documents,
    split_documents,
)
from headroom.sources.feature_members import pivot_members, flatten_members
from headroom.sources.outputs import write_quarantine, write_table
from headroom.sources.stored_table import StoredTable, key_range_expr
from headroom.sources.tables import read_table
from headroom.workspace import materialize, new_temp_path, run_concurrently

# The trailing digits of a code identify its city, so each partition holds a thousand cities.
CITY_RANGE_PARTITION = key_range_expr("boro_cd", 1000)

_AREA_EXPR = f"greatest({geometry.area('geom')}, 0D) AS area_sqft"
_VERTEX_COUNT_EXPR = f"{geometry.vertex_count('geom')} AS vertices"

_LAYER_SCHEMA = f"""boro_cd bigint, fid bigint, update_id bigint, shape_leng double,
    shape_area double, geom {GEOM_TYPE}"""
_CROSSWALK_SCHEMA = """boro_cd bigint, school_dist bigint, coun_dist bigint, geoid string,
    census_tract string, census_id bigint, update_id bigint"""


def validate_features(features: DataFrame) -> DataFrame:
    """Add a ``verdict`` naming each feature's first failed check, and an ``accepted`` flag.

    Ring orientation, duplicate vertices and rings that touch without crossing are not errors.
    """
    is_finite = "abs(get(v, 0)) < double('inf') AND abs(get(v, 1)) < double('inf')"
    is_invalid_vertex = f"NOT coalesce(size(v) = 2 AND {is_finite}, false)"
    structural_check_expr = f"""CASE
        WHEN boro_cd IS NULL THEN 'no_code'
        WHEN NOT has_geometry THEN 'withdrawn'
        WHEN geom IS NULL THEN 'wrong_type'
        WHEN exists(flatten(geom), ring -> size(ring) < 4) THEN 'short_ring'
        WHEN exists(flatten(geom), ring -> NOT ring[0] <=> ring[size(ring) - 1]) THEN 'open_ring'
        WHEN exists(flatten(flatten(geom)), v -> {is_invalid_vertex}) THEN 'wrong_type' END"""
    checked = features.selectExpr(
        "*", f"explode(array({structural_check_expr})) AS formal"
    )
    self_intersecting = find_self_intersections(
        checked.filter("formal IS NULL"), FEATURE_KEY
    )
    area_check_expr = f"IF({geometry.has_area('geom')}, 'ok', 'zero_area')"
    return (
        checked.join(
            self_intersecting.selectExpr("*", "'crossing' AS crossing"),
            FEATURE_KEY,
            "left",
        )
        .selectExpr(
            *features.columns,
            f"coalesce(formal, crossing, {area_check_expr}) AS verdict",
        )
        .selectExpr("*", "verdict IN ('ok', 'withdrawn') AS accepted")
    )


def validate_and_quarantine(updates: DataFrame, output_dir: str) -> DataFrame:
    """Return all features with verdicts; quarantine unreadable documents and rejected features."""
    scan = scan_documents(updates)

    def validate_and_write_rejected() -> DataFrame:
        validated = materialize(validate_features(scan.features))
        write_quarantine(
            validated.filter("NOT accepted"), output_dir, "boundary_features"
        )
        return validated

    validated, _ = run_concurrently(
        updates.sparkSession,
        validate_and_write_rejected,
        lambda: write_quarantine(scan.unreadable, output_dir, "boundary_documents"),
    )
    return validated


def get_latest_changes(validated: DataFrame) -> DataFrame:
    """Return the latest accepted feature for each district code, by ``effective_at``."""
    return materialize(
        last_per_key(
            validated.filter("accepted"), ["boro_cd"], ["effective_at", *FEATURE_KEY]
        )
    )


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "boundary_updates")


def geojson_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the boundary documents into ``boundary_features`` and summarise each feature.

    Unreadable documents are quarantined.
    """
    output_dir = output_dir or new_temp_path(spark, "geojson_scan")
    scan = scan_documents(_read_updates(spark, data_dir))
    features, _ = run_concurrently(
        spark,
        lambda: write_table(scan.features, f"{output_dir}/boundary_features"),
        lambda: write_quarantine(scan.unreadable, output_dir, "boundary_documents"),
    )
    return features.selectExpr(
        *FEATURE_KEY,
        "feature_id",
        "boro_cd",
        "shape_leng",
        "shape_area",
        "geometry_type",
        "coalesce(array_size(geom), 0) AS polygons",
        f"{geometry.ring_count('geom')} AS rings",
        _VERTEX_COUNT_EXPR,
    )


def geojson_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load complete boundary features into the table ``flat_features`` and list their members.

    Every nested JSON member, known or not, becomes a column named by its dotted path. Unreadable
    documents are quarantined.
    """
    output_dir = output_dir or new_temp_path(spark, "geojson_feature_table")
    scan = split_documents(_read_updates(spark, data_dir))
    features = flatten_members(scan.features)
    run_concurrently(
        spark,
        lambda: write_table(pivot_members(features), f"{output_dir}/flat_features"),
        lambda: write_quarantine(scan.unreadable, output_dir, "boundary_documents"),
    )
    return features.selectExpr(*FEATURE_KEY, "inline(members)").drop("json")


def boundary_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every incoming boundary feature and quarantine the invalid ones."""
    output_dir = output_dir or new_temp_path(spark, "boundary_validation")
    validated = validate_and_quarantine(_read_updates(spark, data_dir), output_dir)
    return validated.select(*FEATURE_KEY, "boro_cd", "verdict", "accepted")


def boundary_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair features with unclosed or self-intersecting rings and write ``repaired_boundaries``.

    Returns one row per such feature, with its ``fault`` and a ``geom`` covering the area it
    enclosed. ``repaired`` is true if the new geometry passes validation. The publisher's
    ``stated_area`` is included so that the repaired area can be checked before use.
    """
    features = scan_documents(_read_updates(spark, data_dir)).features
    invalid = materialize(
        validate_features(features).filter("verdict IN ('open_ring', 'crossing')")
    )
    faults = invalid.drop("geom", "accepted").withColumnRenamed("verdict", "fault")
    revalidated = validate_features(
        materialize(
            faults.join(
                prevent_broadcast(repair_geometries(invalid, FEATURE_KEY)),
                FEATURE_KEY,
                "left",
            )
        )
    )
    result = revalidated.selectExpr(
        *FEATURE_KEY,
        "boro_cd",
        "fault",
        "accepted AS repaired",
        "coalesce(array_size(geom), 0) AS polygons",
        _AREA_EXPR,
        "shape_area AS stated_area",
        "geom",
    )
    output_dir = output_dir or new_temp_path(spark, "boundary_repair")
    return write_table(result, f"{output_dir}/repaired_boundaries")


def boundary_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply redrawn, new and withdrawn districts to the stored layer ``community_districts``.

    A change replaces or removes all rows of its code. Returns a summary of the layer as stored.
    """
    output_dir = output_dir or new_temp_path(spark, "boundary_merge")
    layer = StoredTable(
        spark, f"{output_dir}/community_districts", _LAYER_SCHEMA, CITY_RANGE_PARTITION
    )

    def initialize_if_missing() -> None:
        if not layer.exists():
            districts = read_table(spark, data_dir, "community_districts")
            layer.overwrite(districts.selectExpr("*", "NULL AS update_id"))

    _, changes = run_concurrently(
        spark,
        initialize_if_missing,
        lambda: get_latest_changes(
            validate_and_quarantine(_read_updates(spark, data_dir), output_dir)
        ),
    )
    upserts = changes.filter("verdict = 'ok'").selectExpr("*", "NULL AS fid")
    layer.replace(changes.select("boro_cd"), upserts)
    layer.vacuum()
    return layer.read().selectExpr(
        "boro_cd", "fid", "update_id", _AREA_EXPR, _VERTEX_COUNT_EXPR
    )


def build_version_history(districts: DataFrame, validated: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each code's features, with ``valid_from`` and ``valid_to``.

    The features of ``districts`` form the initial version, whose ``valid_from`` is null. Changes
    with the same code and ``effective_at`` are deduplicated, keeping the last. A withdrawal closes
    the current version without opening a new one.
    """
    accepted = validated.filter("accepted").select(
        *FEATURE_KEY, "boro_cd", "effective_at", "geom"
    )
    changes = materialize(
        last_per_key(accepted, ["boro_cd", "effective_at"], FEATURE_KEY)
    )
    first_change = aggregate(changes, ["boro_cd"], "min(effective_at) AS valid_to")
    initial_versions = skew_safe_join(
        districts, first_change, "boro_cd", "left"
    ).selectExpr(
        "boro_cd", "NULL AS valid_from", "valid_to", "NULL AS update_id", "fid", "geom"
    )
    with_next_change = with_lag_or_lead(
        changes, ["boro_cd"], "effective_at", later=True
    )
    later_versions = with_next_change.filter("geom IS NOT NULL").selectExpr(
        "boro_cd", "effective_at", "neighbour.time", "update_id", "NULL", "geom"
    )
    return initial_versions.union(later_versions)


def boundary_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each district with its validity period, and list the versions.

    The table ``boundary_history`` has one row with geometry per feature per version, so filtering
    it to the rows valid at a timestamp gives a point-in-time snapshot of the layer.
    """
    output_dir = output_dir or new_temp_path(spark, "boundary_history")
    districts = read_table(spark, data_dir, "community_districts").filter(
        "boro_cd IS NOT NULL"
    )
    versions = build_version_history(
        districts, validate_and_quarantine(_read_updates(spark, data_dir), output_dir)
    )
    history = write_table(
        versions.selectExpr("*", _AREA_EXPR), f"{output_dir}/boundary_history"
    )
    version_key = ["boro_cd", "valid_from", "valid_to", "update_id"]
    return aggregate(history, version_key, "sum(area_sqft) AS area_sqft")


def crosswalk_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Rebuild the crosswalk from the boundaries in effect at ``moment``.

    ``update_id`` identifies a boundary's source document, and is null for an original boundary.
    """
    validated = validate_features(
        scan_documents(_read_updates(spark, data_dir)).features
    )
    versions = build_version_history(
        read_table(spark, data_dir, "community_districts"), validated
    )
    as_of = metrics.timestamp_ntz_literal(moment)
    snapshot = versions.filter(
        f"NOT coalesce(valid_from > {as_of} OR valid_to <= {as_of}, false)"
    )
    districts = materialize(snapshot.select("fid", "boro_cd", "update_id", "geom"))
    crosswalk_rows = crosswalk.build_crosswalk(
        districts, crosswalk.BaseLayers.read(spark, data_dir)
    )
    return crosswalk_rows.select(*crosswalk.COLUMNS, "update_id")


def boundary_ground_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each updated district overlaps the existing ones, before the change is merged.

    Returns one row per updated code and stored feature that its latest geometry overlaps. A high
    ``share`` of another district's area means that homes counted there will move to this district.
    """
    changes = get_latest_changes(
        validate_features(scan_documents(_read_updates(spark, data_dir)).features)
    )
    updated = changes.filter("verdict = 'ok'").select("boro_cd", "update_id", "geom")
    existing = read_table(spark, data_dir, "community_districts").select(
        "fid", "boro_cd", "geom"
    )
    return overlay(updated, existing).selectExpr(
        "a.boro_cd",
        "a.update_id",
        "b.fid AS old_fid",
        "b.boro_cd AS old_boro_cd",
        "overlap AS overlap_sqft",
        "overlap / b.area AS share",
    )


def refresh_crosswalk(
    table: StoredTable, changes: DataFrame, layers: crosswalk.BaseLayers
) -> None:
    """Recompute the crosswalk for the districts in ``changes`` and replace all their stored rows.

    Districts already stored with the ``update_id`` of their latest change are skipped.
    """
    changes = materialize(
        changes.join(table.read(), ["boro_cd", "update_id"], "left_anti")
    )
    updated = changes.filter("verdict = 'ok'").selectExpr("*", "boro_cd AS fid")
    crosswalk_rows = crosswalk.build_crosswalk(updated, layers, few_districts=True)
    table.replace(changes.select("boro_cd"), crosswalk_rows)
    table.vacuum()


def crosswalk_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the table ``stored_crosswalk``, recomputing only changed districts.

    The table is built in full if it does not exist yet. Returns the stored crosswalk.
    """
    output_dir = output_dir or new_temp_path(spark, "crosswalk_incremental_refresh")
    table = StoredTable(
        spark, f"{output_dir}/stored_crosswalk", _CROSSWALK_SCHEMA, CITY_RANGE_PARTITION
    )

    def initialize_if_missing() -> None:
        if not table.exists():
            initial_crosswalk = crosswalk.build_crosswalk_from_tables(spark, data_dir)
            table.overwrite(initial_crosswalk.selectExpr("*", "NULL AS update_id"))

    _, changes = run_concurrently(
        spark,
        initialize_if_missing,
        lambda: get_latest_changes(
            validate_and_quarantine(_read_updates(spark, data_dir), output_dir)
        ),
    )
    refresh_crosswalk(table, changes, crosswalk.BaseLayers.read(spark, data_dir))
    return table.read()


JOBS = (
    geojson_scan,
    geojson_feature_table,
    boundary_validation,
    boundary_repair,
    boundary_merge,
    boundary_history,
    crosswalk_as_of,
    boundary_ground_transfers,
    crosswalk_incremental_refresh,
)
