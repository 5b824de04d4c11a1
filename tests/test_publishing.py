"""Test that published outputs are readable by other tools and round-trip losslessly."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pytest

from headroom import rules
from headroom.errors import DataQualityError, MissingInputError
from headroom.plans import (
    boundaries,
    crosswalk,
    exports,
    exports_sql,
    schools,
    scorecard,
    steps,
)
from headroom.sources.csv_files import read_csv
from headroom.sources.geojson import write_geojson
from headroom.sources.tables import read_table
from tests.support import payloads, shapes, town
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    to_tuples,
)


def _read_geojson_features(output_dir: Path) -> list[dict]:
    documents = [
        json.loads(path.read_text("utf-8")) for path in output_dir.glob("part-*")
    ]
    assert documents and all(
        document["type"] == "FeatureCollection" for document in documents
    )
    return [feature for document in documents for feature in document["features"]]


def _to_multipolygon_coords(feature: dict) -> list | None:
    geometry = feature["geometry"]
    if geometry is None:
        return None
    return (
        [geometry["coordinates"]]
        if geometry["type"] == "Polygon"
        else geometry["coordinates"]
    )


def _read_csv_records(output_dir: Path) -> list[dict]:
    csv.field_size_limit(1 << 20)
    records = []
    for path in output_dir.glob("part-*"):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def test_published_crosswalk_preserves_polygons_and_nulls(spark, town_dir, tmp_path):
    (tmp_path / "crosswalk").mkdir()
    (tmp_path / "crosswalk" / "part-stale").write_text("left by an earlier run")
    rows = crosswalk.district_crosswalk(
        spark, town_dir, tmp_path, excluded=[101]
    ).collect()
    features = _read_geojson_features(tmp_path / "crosswalk")
    assert_same_rows(
        [(int(f["id"]), *f["properties"].values()) for f in features], rows
    )
    assert {164000007, None} <= {row.boro_cd for row in rows}
    assert all(row.boro_cd != 101 for row in rows)
    polygons = {
        str(row["fid"]): row["geom"] or None
        for row in town.TABLES["community_districts"]
    }
    property_names = [
        "BoroCD",
        "SchoolDist",
        "CounDist",
        "GEOID",
        "CensusTract",
        "CensusID",
    ]
    for feature in features:
        assert list(feature["properties"]) == property_names
        assert (
            feature["type"] == "Feature"
            and _to_multipolygon_coords(feature) == polygons[feature["id"]]
        )


def test_serialized_features_match_published_geojson(spark, town_dir, tmp_path):
    crosswalk.district_crosswalk(spark, town_dir, tmp_path)
    json_rows = steps.crosswalk_feature_texts(spark, town_dir).collect()
    published = _read_geojson_features(tmp_path / "crosswalk")
    assert_same_rows(
        [(json.loads(text),) for (text,) in json_rows], [(f,) for f in published]
    )


def test_large_layer_is_split_into_valid_feature_collections(spark, town_dir, tmp_path):
    blocks_df = read_table(spark, town_dir, "census_blocks").selectExpr(
        "geoid AS id", "boro_name", "geom"
    )
    write_geojson(blocks_df, f"{tmp_path}/blocks", collection_bytes=1000)
    assert len(list((tmp_path / "blocks").glob("part-*"))) > 5
    assert_same_rows(
        [(f["id"],) for f in _read_geojson_features(tmp_path / "blocks")],
        blocks_df.select("id"),
    )


@pytest.mark.parametrize("condition", ["false", "length(id) = 0"])
def test_empty_layer_writes_empty_feature_collection(
    spark, town_dir, tmp_path, condition
):
    blocks_df = read_table(spark, town_dir, "census_blocks").selectExpr(
        "geoid AS id", "boro_name", "geom"
    )
    write_geojson(blocks_df.filter(condition), f"{tmp_path}/blocks")
    assert _read_geojson_features(tmp_path / "blocks") == []


def test_geojson_export_preserves_full_coordinate_precision(spark, tables):
    geom = [
        [shapes.ring((0.1 + 0.2, -1e-7), (12345678.901234567, 2e-3), (1e21, 5e-324))]
    ]
    data_dir = tables(
        census_blocks=[town.block(1, 1, geom, boro_name='"\\\n𝔘 ', shape_area=1 / 3)]
    )
    result_df = exports.block_geojson_export(spark, data_dir)
    assert to_tuples(result_df) == to_tuples(
        run_sql(data_dir, exports_sql.BLOCK_GEOJSON_EXPORT)
    )


def test_lonlat_export_reprojects_and_normalizes_winding_order(spark, tables, tmp_path):
    shell = shapes.box(983250, 0, 985250, 1000)
    hole = shapes.box(984150, 400, 984350, 600)
    layer = town.layer(
        "boro_cd", (101, [[shell[::-1], hole]]), (None, [[shell, shell]]), (103, None)
    )
    result_df = exports.district_lonlat_export(
        spark, tables(community_districts=layer), tmp_path
    )
    valid_row, *empty_rows = result_df.orderBy("fid").collect()
    assert [row[2:] for row in empty_rows] == [(None,) * 6] * 2
    assert (valid_row.centroid_lon, valid_row.min_lat) == pytest.approx(
        (-74, 40 + 1 / 6)
    )
    assert valid_row.min_lon < -74 < valid_row.max_lon
    assert valid_row.min_lat < valid_row.centroid_lat < valid_row.max_lat
    published = {
        f["id"]: _to_multipolygon_coords(f)
        for f in _read_geojson_features(tmp_path / "community_districts")
    }
    [[outer_ring, inner_ring]] = published.pop("1")
    assert shapes.signed_area(outer_ring) > 0 > shapes.signed_area(inner_ring)
    assert min(outer_ring)[0] == valid_row.min_lon and published == {
        "2": None,
        "3": None,
    }


def test_csv_export_round_trips_special_characters(spark, tables, tmp_path):
    # Synthetic remarks covering values that commonly break CSV parsing.
    texts = [
        'a,"b"',
        "\\",
        '\\"',
        '""',
        '"',
        "a\rb",
        "a\r\nb",
        "\n",
        "\r",
        " ",
        " a\t",
        "",
        None,
    ]
    texts += ["#1", "null", "\ufeffé𝔘", "end\r", '" ', "\0", "long\n" * 50_000]
    timestamp = "2024-03-10 02:30:00.000001"
    reports = [
        town.make_report(k, 1, 1, 1, 1, timestamp, remarks=t, org_name=t)
        for k, t in enumerate(texts)
    ]
    data_dir = tables(enrollment_reports=reports + reports[:1])
    exports.report_csv_export(spark, data_dir, tmp_path)
    result_df = exports.report_csv_export(spark, data_dir, tmp_path)
    assert_matches_sql(result_df, data_dir, exports_sql.REPORT_CSV_EXPORT)
    remarks = [
        record["remarks"]
        for record in _read_csv_records(tmp_path / "enrollment_reports")
    ]
    assert sorted(remarks) == sorted(text or "" for text in texts + texts[:1])


def test_read_extract_resolves_columns_by_header(spark, town_dir, tmp_path):
    schools.school_capacity_extract(
        spark, town_dir, tmp_path, cutoff=datetime(2024, 2, 1)
    )
    expected_record = {"Geo Dist": "1", "Org Enroll": "10", "Org Target Cap": "10"}
    assert _read_csv_records(tmp_path / "school_extract") == [expected_record]
    (tmp_path / "other.csv").write_bytes(
        b"Org Target Cap,Note,Geo Dist,Org Enroll\r\n9.0,x,1,4\r\n"
    )
    assert to_tuples(schools.read_extract(spark, f"{tmp_path}/other.csv")) == [
        (1, 4, 9, 5)
    ]
    assert to_tuples(read_csv(spark, f"{tmp_path}/other.csv")) == [(9.0, "x", 1, 4)]
    (tmp_path / "wrong.csv").write_text("Geo Dist,Bldg Enroll\n1,2\n")
    with pytest.raises(MissingInputError, match="Org Enroll"):
        schools.read_extract(spark, f"{tmp_path}/wrong.csv")


def test_read_crosswalk_accepts_third_party_geojson(spark, tmp_path):
    feature = payloads.feature(
        101, shapes.square(0, 0, 1), SchoolDist=2.0, CensusID=36061000700.0
    )
    (tmp_path / "one.geojson").write_text(
        payloads.make_feature_collection(feature, indent=2)
    )
    result_df = crosswalk.read_crosswalk(spark, f"{tmp_path}/one.geojson")
    assert to_tuples(result_df) == [("101", 101, 2, None, None, None, 36061000700)]


def test_errors_identify_missing_or_incomplete_inputs(spark, tmp_path):
    with pytest.raises(MissingInputError, match="school extract"):
        schools.read_extract(spark, f"{tmp_path}/absent")
    with pytest.raises(MissingInputError, match="crosswalk"):
        crosswalk.read_crosswalk(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="housing_units"):
        scorecard.district_scorecard(spark, str(tmp_path))


def test_scorecard_has_expected_columns_and_single_processing_timestamp(
    spark, town_dir, tmp_path
):
    result_df = scorecard.district_scorecard(spark, town_dir, tmp_path)
    records = _read_csv_records(tmp_path / "scorecard")
    assert len(result_df.columns) == 29 and all(
        list(record) == result_df.columns for record in records
    )
    assert (
        len(records) == result_df.count()
        and len({r["data_process_dt"] for r in records}) == 1
    )
    assert (
        steps.run_times(spark, town_dir).select("data_process_dt").distinct().count()
        == 1
    )


def test_published_crosswalk_is_scored_without_layers_or_reports(
    spark, tables, town_dir, tmp_path
):
    expected_df = scorecard.district_scorecard(spark, town_dir, tmp_path).drop(
        "data_process_dt"
    )
    assert {path.suffix for path in (tmp_path / "crosswalk").glob("part-*")} == {
        ".geojson"
    }
    data_dir = tables(
        **{name: town.TABLES[name] for name in ("housing_units", "transit_access")}
    )
    published_paths = f"{tmp_path}/crosswalk", f"{tmp_path}/school_extract"
    rescored_df = scorecard.score_published_crosswalk(
        spark, data_dir, None, *published_paths
    )
    assert_same_rows(rescored_df.drop("data_process_dt"), expected_df)
    with pytest.raises(MissingInputError, match="The crosswalk"):
        scorecard.score_published_crosswalk(
            spark, data_dir, None, f"{tmp_path}/no", published_paths[1]
        )


def test_second_readiness_flag_supports_quintile_labels(spark):
    metrics_df = spark.range(16).selectExpr(
        "id units_15_24", "600 school_capacity", "id job_access"
    )
    scored_df = scorecard.score(
        metrics_df, 500, rules.QUINTILE_LABELS, processed_at=datetime(2025, 2, 23)
    )
    mismatched_df = scored_df.filter(
        "housing_ready_district != housing_ready_district2"
    )
    assert to_tuples(mismatched_df.select("job_access", "data_process_dt")) == [
        (6, datetime(2025, 2, 23))
    ]


@pytest.mark.parametrize(
    "geoid, figures, fault",
    [
        ("1", [1, 2, 3, 4], None),
        (None, [1, 2, 3, 4], "no census block"),
        ("1", [1, 2, 3, None], "without jobs"),
        ("1", [1, 1, 1, 4], "Repeated quantile edges"),
    ],
)
def test_strict_checks(spark, geoid, figures, fault):
    metrics_df = spark.createDataFrame(
        [
            ("1", 101, geoid, 1, k, k, job_access)
            for k, job_access in enumerate(figures)
        ],
        """id string, boro_cd bigint, geoid string, census_id bigint, units_15_24 bigint,
        school_capacity bigint, job_access int""",
    )
    access_df = metrics_df.selectExpr(
        "census_id", "5 AS threshold", "job_access weighted_average_total_jobs"
    )
    if fault is None:
        scorecard.run_strict_checks(metrics_df, access_df, metrics_df)
    else:
        with pytest.raises(DataQualityError, match=fault):
            scorecard.run_strict_checks(metrics_df, access_df, metrics_df)


def test_strict_mode_does_not_publish_scorecard_on_failed_checks(
    spark, town_dir, tmp_path
):
    with pytest.raises(DataQualityError):
        scorecard.district_scorecard(spark, town_dir, tmp_path, strict=True)
    assert not (tmp_path / "scorecard").exists()


def test_boundary_merge_quarantines_invalid_records_and_is_idempotent(
    spark, town_dir, tmp_path, written
):
    merged_rows = to_tuples(boundaries.boundary_merge(spark, town_dir, tmp_path))
    assert_same_rows(boundaries.boundary_merge(spark, town_dir, tmp_path), merged_rows)
    documents_df = written("quarantine/boundary_documents")
    assert sorted(row.update_id for row in documents_df.collect()) == [9, 10, 11, 13]
    features_df = written("quarantine/boundary_features")
    expected_errors = [
        "crossing",
        *["no_code"] * 3,
        "open_ring",
        "short_ring",
        "wrong_type",
        "zero_area",
    ]
    assert sorted(row.verdict for row in features_df.collect()) == expected_errors
