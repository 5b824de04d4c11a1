"""Tests for parsing, validating and storing boundary documents, using synthetic edge cases."""

import json

from headroom.plans import boundaries, steps
from headroom.plans.boundaries_sql import CROSSWALK_INCREMENTAL_REFRESH
from headroom.sources.boundary_documents import scan_documents
from tests.support import town
from tests.support.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.support.payloads import make_feature_collection, feature
from tests.support.shapes import box, ring, square


def test_type_mismatches_do_not_affect_other_fields(spark, tables):
    features = [
        7,
        {"id": 3, "properties": None},
        {
            "properties": {"BoroCD": 1.01e2, "Shape_Leng": "12", "Shape_Area": 1e30},
            "geometry": "x",
        },
        feature(True, None, Shape_Leng=[1]) | {"geometry": {"type": "Polygon"}},
        feature(2**53 + 1, square(0, 0, 1) + square(5, 5, 1)),
    ]
    documents = [
        make_feature_collection(*features),
        '{"features": [{"properties": {"BoroCD": 1, "BoroCD": 2E1}}]}',
        json.dumps({"features": {"id": "1"}}),
        json.dumps([json.loads(make_feature_collection(feature(101, None)))]),
        "{'features': [{}]}",
        *(
            '{"features": [{}]}' + suffix
            for suffix in (',"end"] junk', ',{"seal":""}]', "]", " x")
        ),
    ]
    updates = [
        town.update(update_id, 1, text)
        for update_id, text in enumerate(documents, start=1)
    ]
    assert_same_rows(
        boundaries.geojson_scan(spark, tables(boundary_updates=updates)),
        [
            (1, 1, None, None, None, None, None, 0, 0, 0),
            (1, 2, "3", None, None, None, None, 0, 0, 0),
            (1, 3, None, 101, None, 1e30, None, 0, 0, 0),
            (1, 4, "True", None, None, None, "Polygon", 1, 0, 0),
            (1, 5, str(2**53 + 1), 2**53 + 1, None, None, "MultiPolygon", 2, 2, 10),
            (2, 1, None, 20, None, None, None, 0, 0, 0),
        ],
    )


def test_scan_parses_all_features_in_large_document(spark):
    small_feature = json.dumps(feature(101, square(0, 0, 1)))
    padded_expr = f"""concat('{{"padding":"', repeat('x', 120000 + int(id)), '",{small_feature[1:]},')"""
    document_expr = f"""concat('{{"features":[', repeat({padded_expr}, 1199), '{small_feature}]}}') AS geojson"""
    updates_df = spark.range(0, 1, 1, 1).selectExpr(
        "id AS update_id", "0 AS effective_at", "0 AS received_at", document_expr
    )
    assert (
        scan_documents(updates_df).features.filter("size(geom[0][0]) = 5").count()
        == 1200
    )


def test_flattens_all_feature_fields(spark, tables, tmp_path, written):
    nested = {"deep": {"on": True}, "none": {}}
    nested_feature = feature(101, square(0, 0, 1), Né=nested, né="x", list=[[], 1])
    colliding_feature = {"a.b": 1, "a": {"b": "last"}, "ID": 2, "geometry": None}
    input_dir = tables(
        boundary_updates=[
            town.update(
                1, 1, make_feature_collection(nested_feature, colliding_feature, {})
            )
        ]
        * 2
    )
    assert_same_rows(
        boundaries.geojson_feature_table(spark, input_dir, tmp_path).drop("update_id"),
        [
            (1, "id", "string", "101", None, None),
            (1, "type", "string", "Feature", None, None),
            (1, "properties.BoroCD", "number", None, 101.0, None),
            (1, "properties.Né.deep.on", "boolean", "true", None, None),
            (1, "properties.né", "string", "x", None, None),
            (1, "properties.list", "array", None, None, 1),
            (1, "geometry.type", "string", "Polygon", None, None),
            (1, "geometry.coordinates", "array", None, None, 10),
            (2, "a.b", "string", "last", None, None),
            (2, "ID", "number", None, 2.0, None),
            (2, "geometry", "null", None, None, None),
        ],
    )
    first, second, _ = written("flat_features").orderBy("feature_no").collect()
    assert json.loads(first["geometry.coordinates"]) == square(0, 0, 1)[0]
    assert (first["properties.Né.deep.on"], first["id~2"], second["ID"]) == (
        True,
        "101",
        2,
    )
    properties_df = steps.incoming_properties(spark, input_dir)
    assert not {"type", "geometry.coordinates", "properties.BoroCD"} & set(
        properties_df.columns
    )
    assert_same_rows(properties_df.select("BoroCD"), [(101.0,), (None,), (None,)])


def test_validation_classifies_geometry_edge_cases(spark, tables):
    cases = [
        ([[[[x, y, 30.0] for x, y in box(0, 0, 9, 9)]]], "wrong_type"),
        ([[ring((0, 0), (0, 0), (9, 0), (9, 9), (9, 9))]], "ok"),
        ([[box(0, 0, 8, 8), ring((0, 4), (4, 2), (4, 6))]], "ok"),
        (square(0, 0, 4) + square(2, 2, 4), "crossing"),
        ([[ring((0, 0), (2, 2), (2, 0), (0, 2))]], "crossing"),
        ([[box(0, 0, 9, 9), box(0, 0, 9, 9)]], "zero_area"),
        ([[ring((1, 1), (1, 1), (1, 1))]], "zero_area"),
        ([], "zero_area"),
        ([[box(0, 0, 9, 9), []]], "short_ring"),
        ([[[[0, 0], [9], [9, None], [0, 0]]]], "wrong_type"),
        ([[[[0, 0], [9], [9, 9], [0, 9]]]], "open_ring"),
        ([[[[bool(x), bool(y)] for x, y in box(0, 0, 1, 1)]]], "wrong_type"),
        ([[[[0, 0], ["9", 0], [9, 9], [0, 0]]]], "wrong_type"),
    ]
    document = make_feature_collection(*(feature(101, geom) for geom, _ in cases))
    input_dir = tables(boundary_updates=[town.update(1, 1, document)])
    result_df = boundaries.boundary_validation(spark, input_dir).orderBy("feature_no")
    assert [row.verdict for row in result_df.collect()] == [
        verdict for _, verdict in cases
    ]


def test_zero_area_ring_is_not_repaired(spark, tables):
    collinear_geom = [[[[0, 0], [1, 1], [2, 2], [1, 1]]]]
    input_dir = tables(
        boundary_updates=[
            town.update(1, 1, make_feature_collection(feature(101, collinear_geom)))
        ]
    )
    result_df = boundaries.boundary_repair(spark, input_dir).select(
        "fault", "repaired", "geom"
    )
    assert to_tuples(result_df) == [("open_ring", False, None)]


def test_crosswalk_refreshes_incrementally_across_runs(
    spark, tables, town_dir, tmp_path
):
    initial_dir = tables(
        **town.TABLES | {"boundary_updates": town.TABLES["boundary_updates"][2:4]}
    )
    for input_dir in (initial_dir, town_dir, town_dir):
        result_df = boundaries.crosswalk_incremental_refresh(spark, input_dir, tmp_path)
        assert_matches_sql(result_df, input_dir, CROSSWALK_INCREMENTAL_REFRESH)


def test_history_retains_all_features_of_a_version(spark, town_dir, tmp_path, written):
    boundaries.boundary_history(spark, town_dir, tmp_path)
    expected = [
        (row["geom"],)
        for row in town.TABLES["community_districts"]
        if row["boro_cd"] == 203
    ]
    assert_same_rows(
        written("boundary_history").filter("boro_cd = 203").select("geom"), expected
    )
