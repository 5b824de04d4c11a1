"""Tests for parsing landed shapefiles and CSVs. The malformed files are synthetic."""

import pyarrow as pa
import pytest

from headroom.errors import MissingInputError
from headroom.plans import downloads, steps
from tests.support import downloads as plain
from tests.support import shapes
from tests.support.compare import assert_same_rows, run_sql, to_tuples
from tests.support.downloads import make_download
from tests.support.payloads import DEGREES_PRJ, make_shapefile, make_zip
from tests.support.shapes import box

SQUARE_RINGS = [box(0, 0, 10, 10)[::-1]]


def test_parses_shapefile_bundles_and_features(spark, tables, tmp_path, written):
    shell, hole, inner_shell, inner_hole = (
        box(k, k, 100 - k, 100 - k) for k in (0, 10, 20, 30)
    )
    records = [
        ("007", [inner_hole, shell[::-1], hole, inner_shell[::-1]]),
        (8, SQUARE_RINGS),
        (None, None),
    ]
    members = {"old/v1.2.dbf": b"superseded"}
    members |= make_shapefile("new/v1.2", "counDIST", records, deleted=[2])
    members |= {
        "v1.2.shp.xml": b"<x/>",
        "v1.2.cpg": b"UTF-8",
        "b.SHP": b"",
        "b.dbf": b"1",
        "shp": b"",
    }
    input_dir = tables(
        source_downloads=[make_download(1, "council_districts", make_zip(members))]
    )
    bundles_df = downloads.shapefile_bundles(spark, input_dir)
    assert_same_rows(
        bundles_df.select("stem", "shp_bytes", "dbf_bytes", "xml_bytes", "complete"),
        [
            ("v1.2", len(members["new/v1.2.shp"]), 205, 4, True),
            ("b", None, 1, None, False),
        ],
    )
    features_df = downloads.shapefile_scan(spark, input_dir, tmp_path).drop(
        "area_id", "source_name", "stem"
    )
    assert_same_rows(
        features_df, [(1, "007", 1.5, 2, 2, 20, 5600.0), (3, None, 4.5, 0, 0, 0, 0.0)]
    )
    layer_df = written("layers").filter(
        "source_name = 'council_districts' AND code = '007'"
    )
    assert layer_df.first().geom == [
        [shell[::-1], hole],
        [inner_shell[::-1], inner_hole],
    ]
    assert "Foot_US" in layer_df.first().prj
    unusable_df = written("reports/unusable_shapefiles")
    assert to_tuples(unusable_df.select("stem", "problem")) == [
        ("b", "incomplete: no .shp, no .shx")
    ]


def test_csv_records_are_cast_or_quarantined(spark, tables, tmp_path, written):
    schools_csv = (
        '\ufeff"Org Target Cap",Note,Geo Dist,Org Enroll\r\n\r\n'
        '30,"two\nlines, ""quoted""",1,12.0\r\n'
        '"1,234",,2,5\r\n'
        "7,,3\r\n"
        ",,-4,5\r\n"
        "7,,5,5.5\r\n"
        "7,,6,5,extra\r\n"
    )
    transit_csv = "Census ID,Threshold,Weighted_average_total_jobs\n1,45,2.75\n1,45,2.75\n2,45,withheld"
    download_log = [
        make_download(1, "school_capacity", schools_csv.encode(), name="s.csv"),
        make_download(
            2,
            "transit_access",
            make_zip({"t.csv": transit_csv, "t.CSV": transit_csv, "empty.csv": ""}),
        ),
        make_download(3, "housing_units", b"commntydst,comp2015\n101,5", name="h.csv"),
    ]
    loaded_df = downloads.metric_csv_load(
        spark, tables(source_downloads=download_log), tmp_path
    )
    assert_same_rows(
        loaded_df.drop("area_id", "source_name"),
        [(1, 1, None, 18.0), (4, -4, None, None), (1, 1, 45, 2.75), (2, 1, 45, 2.75)],
    )
    rejected_df = written("quarantine/metric_records")
    assert_same_rows(
        rejected_df.select("landed_name", "record_no", "problem"),
        [
            ("s.csv", 2, "bad number in Org Target Cap"),
            ("s.csv", 3, "3 fields where the header has 4"),
            ("s.csv", 5, "bad number in Org Enroll"),
            ("s.csv", 6, "5 fields where the header has 4"),
            ("t.csv", 3, "bad number in Weighted_average_total_jobs"),
        ],
    )
    unusable_df = written("reports/unusable_metric_files")
    assert_same_rows(
        unusable_df.selectExpr("landed_name", "size(lacks)"),
        [("h.csv", 9), ("empty.csv", 3)],
    )


def test_reads_all_csv_columns_with_inferred_schema(spark, tables, tmp_path, written):
    csv_text = (
        '\ufeffn,"x.y",word,none\n\n01,1e1,"1,234",""\n1,10,5" wide\n-4\n1,2,3,4,5\n'
    )
    payload = make_zip({"a.csv": csv_text, "head.csv": "only", "empty.csv": ""})
    input_dir = tables(source_downloads=[make_download(1, "housing_units", payload)])
    assert_same_rows(
        downloads.landed_csv_tables(spark, input_dir, tmp_path).drop(
            "area_id", "source_name"
        ),
        [
            ("a.csv", 1, "n", "bigint", 3, 0, 2, -4.0, 1.0, -2.0),
            ("a.csv", 2, "x.y", "double", 3, 1, 1, 10.0, 10.0, 20.0),
            ("a.csv", 3, "word", "string", 3, 1, 2, None, None, None),
            ("a.csv", 4, "none", "double", 3, 3, 0, None, None, None),
            ("head.csv", 1, "only", "double", 0, 0, 0, None, None, None),
        ],
    )
    assert to_tuples(written("quarantine/long_csv_records").select("record_no")) == [
        (4,)
    ]
    csv_df = steps.downloaded_table(spark, input_dir, area_id=1, name="a.csv")
    assert [dtype for _, dtype in csv_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
    ]
    expected = [
        (1, 10.0, "1,234", None),
        (1, 10.0, '5" wide', None),
        (-4, None, None, None),
    ]
    assert_same_rows(csv_df, expected)
    with pytest.raises(MissingInputError, match="b.csv"):
        steps.downloaded_table(spark, input_dir, name="b.csv")


def test_attributes_keep_their_declared_names_and_types(
    spark, tables, tmp_path, written
):
    members = make_shapefile(
        "a", "GEOID", [("007", SQUARE_RINGS), (8, SQUARE_RINGS)], deleted=[2]
    )
    members |= make_shapefile("b", "GeoId", [(None, None)])
    input_dir = tables(
        source_downloads=[make_download(1, "census_blocks", make_zip(members))]
    )
    attributes_df = downloads.shapefile_attribute_tables(spark, input_dir, tmp_path)
    assert_same_rows(
        attributes_df.drop("area_id", "source_name", "record_no"),
        [
            ("a", 1, "GEOID", "string", None, None, "007"),
            ("b", 1, "GeoId", "string", None, None, None),
            *((stem, 2, "Shape_Area", "double", None, 1.5, None) for stem in "ab"),
        ],
    )
    layer_df = written("typed_layers/census_blocks")
    assert layer_df.dtypes[-2:] == [("GeoId", "string"), ("Shape_Area", "double")]
    assert_same_rows(
        layer_df.select("GeoId", "geom"), [("007", [SQUARE_RINGS]), (None, None)]
    )


def test_validation_reports_first_failed_check(spark, tables):
    valid_members = make_shapefile("a", "GEOID", [(1, SQUARE_RINGS)])
    download_log = [
        *plain.make_five_district_downloads(),
        make_download(
            11,
            "census_blocks",
            make_zip(valid_members | {"b.prj": DEGREES_PRJ}),
            area=2,
        ),
        make_download(
            12,
            "community_districts",
            make_zip(valid_members | {"a.prj": DEGREES_PRJ}),
            area=2,
        ),
        make_download(13, "council_districts", make_zip({"readme.txt": ""}), area=2),
        make_download(14, "housing_units", b"x\n1", area=2, name="h.csv"),
        make_download(15, "school_capacity", None, area=2, status=404),
    ]
    validation_df = downloads.source_validation(
        spark, tables(source_downloads=download_log)
    )
    complete_area_df = validation_df.filter("area_id = 1").select(
        "status", "area_ready"
    )
    assert to_tuples(complete_area_df) == [("ok", True)] * 7
    assert_same_rows(
        validation_df.filter("NOT area_ready").select(
            "source_name", "download_id", "status", "accepted"
        ),
        [
            ("census_blocks", 11, "unreadable", 1),
            ("community_districts", 12, "wrong_plane", 1),
            ("council_districts", 13, "no_files", 0),
            ("school_districts", None, "missing", 0),
            ("housing_units", 14, "wrong_header", 0),
            ("school_capacity", None, "missing", 0),
            ("transit_access", None, "missing", 0),
        ],
    )


@pytest.fixture(scope="module")
def current(tables_dir) -> dict:
    return plain.get_latest_downloads(
        run_sql(tables_dir, "FROM source_downloads").to_pylist()
    )


def test_shapefiles_match_reference_parser(spark, tables_dir, current):
    expected_bundles, expected_features = [], []
    for source_key, row in current.items():
        for stem, bundle in (
            plain.group_shapefile_bundles(row).items()
            if source_key[1] in plain.KEY_FIELDS
            else ()
        ):
            sizes = [
                len(bundle[ext]) if ext in bundle else None
                for ext in ("shp", "shx", "dbf", "prj", "xml")
            ]
            expected_bundles.append((*source_key, stem, *sizes, None not in sizes[:3]))
            for record_no, fields, rings in plain.features_of(bundle) or []:
                areas = [-shapes.signed_area(ring) for ring in rings]
                shell_count = sum(area > 0 for area in areas)
                declared_area = fields["shape_area"] and float(fields["shape_area"])
                geom_stats = (
                    shell_count,
                    len(rings) - shell_count,
                    sum(map(len, rings)),
                    float(sum(areas)),
                )
                expected_features.append(
                    (
                        *source_key,
                        stem,
                        record_no,
                        fields[plain.KEY_FIELDS[source_key[1]]],
                        declared_area,
                        *geom_stats,
                    )
                )
    assert_same_rows(downloads.shapefile_bundles(spark, tables_dir), expected_bundles)
    assert_same_rows(downloads.shapefile_scan(spark, tables_dir), expected_features)


def test_csv_files_match_reference_parser(spark, tables_dir, current):
    metric_fns = {
        "housing_units": lambda *yearly_units: (
            None,
            float(sum(filter(None, yearly_units))),
        ),
        "school_capacity": lambda enrolled, capacity: (
            None,
            None if None in (enrolled, capacity) else float(capacity - enrolled),
        ),
        "transit_access": lambda threshold, jobs: (threshold, jobs),
    }
    expected = [
        (*source_key, record_no, values[0], *metric_fns[source_key[1]](*values[1:]))
        for source_key, row in current.items()
        if source_key[1] in metric_fns
        for records in plain.parse_metric_records(row)
        for record_no, values in enumerate(records or [], start=1)
        if values
    ]
    assert_same_rows(downloads.metric_csv_load(spark, tables_dir), expected)


def test_housing_table_preserves_yearly_columns(spark, tables_dir, current):
    expected = [
        (*source_key, row["download_id"], record_no, *values)
        for source_key, row in current.items()
        if source_key[1] == "housing_units"
        for records in plain.parse_metric_records(row)
        for record_no, values in enumerate(records or [], start=1)
        if values
    ]
    assert_same_rows(steps.downloaded_housing(spark, tables_dir), expected)


def test_validation_counts_match_reference_parser(spark, tables_dir, current):
    expected = []
    for source_key, row in current.items():
        if source_key[1] in plain.KEY_FIELDS:
            bundles = plain.group_shapefile_bundles(row).values()
            files, error_status = list(map(plain.features_of, bundles)), "unreadable"
            in_feet = all(b"Foot_US" in bundle.get("prj", b"") for bundle in bundles)
            status = "ok" if in_feet else "wrong_plane"
        else:
            files, error_status, status = (
                plain.parse_metric_records(row),
                "wrong_header",
                "ok",
            )
        records = [record for file in files for record in file or []]
        status = "no_files" if not files else error_status if None in files else status
        rejected_count = records.count(None)
        expected.append(
            (
                *source_key,
                row["download_id"],
                status,
                len(records) - rejected_count,
                rejected_count,
            )
        )
    validation_df = downloads.source_validation(spark, tables_dir)
    assert_same_rows(
        validation_df.filter("status != 'missing'").drop("area_ready"), expected
    )
