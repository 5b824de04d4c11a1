"""Tests on small synthetic datasets with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from headroom.plans import (
    audits,
    blocks,
    housing,
    overlays,
    schools,
    shortlists,
    statistics,
    transit,
)
from tests.support.compare import assert_same_rows
from tests.support.shapes import box
from tests.support.town import block, census_id, jobs, layer, make_report, write_tables


def lots(first: int, count: int = 1) -> list:
    """Return a rectangle covering `count` adjacent 1,000-foot square lots along the x-axis."""
    return [[box(1000 * first, 0, 1000 * (first + count), 1000)]]


def make_housing_rows(*district_units: tuple) -> list[dict]:
    return [
        {"commntydst": code, "comp2015": units, "comp2020ap": 7}
        for code, units in district_units
    ]


@pytest.fixture(scope="module")
def street(tmp_path_factory) -> str:
    """Write tables where districts 101, 102 and 201 are scored.

    Each of the other districts is dropped for a different reason.
    """
    lot_by_district = {
        101: 0,
        102: 1,
        201: 2,
        164: 4,
        302: 5,
        303: 6,
        304: 7,
        305: 8,
        306: 9,
    }
    district_geoms = ((code, lots(lot)) for code, lot in lot_by_district.items())
    zero_unit_rows = ((code, 0) for code in (301, 303, 304, 305, 306, 306, 999))
    return write_tables(
        tmp_path_factory.mktemp("street"),
        community_districts=layer("boro_cd", *district_geoms, (301, None)),
        school_districts=layer(
            "school_dist",
            (1, lots(0, 2)),
            (2, lots(2, 4)),
            (3, lots(7)),
            (2, lots(8, 2)),
        ),
        council_districts=layer("coun_dist", (1, lots(0, 2))),
        census_blocks=[block(lot + 1, 1, lots(lot)) for lot in range(10) if lot != 8],
        housing_units=make_housing_rows(
            (101, 40), (102, 30), (201, 20), *zero_unit_rows
        ),
        enrollment_reports=[
            make_report(1, 1, 10, 100, 1600),
            make_report(2, 2, 20, 100, 700),
        ],
        transit_access=[
            *(jobs(t, 100.0 * t) for t in (1, 2, 3, 6, 7, 8)),
            jobs(10, 5.0, 20),
        ],
    )


def test_reports_drop_reason_for_each_district(spark, street):
    scored_rows = [(code, 1, 1, "kept") for code in (101, 102, 201)]
    missing_inputs = [
        "centroid",
        "housing",
        "school_district",
        "school_reports",
        "block",
        "transit",
    ]
    dropped_rows = [
        (code, 1, 0, f"no_{input_name}")
        for code, input_name in enumerate(missing_inputs, start=301)
    ]
    result_df = audits.scorecard_drop_reasons(spark, street)
    assert_same_rows(result_df, [*scored_rows, *dropped_rows, (164, 0, 0, "excluded")])


def test_join_key_audit_flags_unmatched_and_duplicate_keys(spark, street):
    expected = [
        ("housing", 302, 1, 0, "no_metric"),
        ("housing", 306, 1, 2, "multiplies"),
        ("housing", 999, 0, 1, "unused"),
        ("school", 3, 1, 0, "no_metric"),
        ("transit", census_id(10), 1, 0, "no_metric"),
    ]
    assert_same_rows(audits.join_key_audit(spark, street), expected)


def test_rollup_does_not_double_count_shared_seats(spark, street):
    manhattan = (2, 2, 1, 70, 1500, 150.0)
    bronx = (1, 1, 0, 20, 600, 300.0)
    expected = [
        ("council", "Manhattan", 1, *manhattan),
        ("council", "Bronx", None, *bronx),
        ("boro", "Manhattan", None, *manhattan),
        ("boro", "Bronx", None, *bronx),
        ("total", None, None, 3, 3, 1, 90, 2100, 200.0),
    ]
    assert_same_rows(shortlists.borough_council_rollup(spark, street), expected)


def test_only_ready_districts_are_shortlisted(spark, street):
    expected = [("Manhattan", 1, 102, "Manhattan Community District 02", 30, 200, 1500)]
    assert_same_rows(shortlists.underbuilt_ready_districts(spark, street), expected)


def test_readiness_depends_on_the_margin(spark, street):
    expected = [
        (101, 4, 0, False, "never"),
        (102, 4, 3, True, "sometimes"),
        (201, 4, 2, False, "sometimes"),
    ]
    assert_same_rows(audits.readiness_sensitivity(spark, street), expected)


def test_correlations_with_ties_and_constants(spark, street):
    result_df = statistics.metric_correlations(spark, street).filter(
        "metric_a = 'job_access'"
    )
    expected = [
        ("All", "school_capacity", 3, -(0.75**0.5), -(0.75**0.5)),
        ("All", "units_15_24", 3, -1.0, -1.0),
        ("Manhattan", "school_capacity", 2, None, None),
        ("Manhattan", "units_15_24", 2, -1.0, -1.0),
        ("Bronx", "school_capacity", 1, None, None),
        ("Bronx", "units_15_24", 1, None, None),
    ]
    assert_same_rows(result_df.drop("metric_a"), expected)


def test_seats_are_apportioned_by_block_area(spark, street):
    expected = [(code, 1, 1, 750.0) for code in (101, 102)]
    expected += [(code, 1, 1, 150.0) for code in (201, 164, 302, 306)]
    assert_same_rows(blocks.apportioned_school_capacity(spark, street), expected)


def test_housing_units_are_apportioned_by_overlap_area(spark, tables):
    input_dir = tables(
        community_districts=layer(
            "boro_cd", (101, lots(0, 3)), (101, lots(9)), (102, lots(3))
        ),
        council_districts=layer(
            "coun_dist", (7, lots(0)), (8, lots(1, 3)), (9, lots(4))
        ),
        housing_units=make_housing_rows((101, 80), (101, 4), (102, 5)),
    )
    expected = [(1, 7, 1, 20.0), (2, 8, 2, 45.0)]
    assert_same_rows(overlays.council_housing_units(spark, input_dir), expected)


def test_hot_spots_for_adjacent_and_isolated_districts(spark, tables):
    district_geoms = zip((101, 102, 103, 104), map(lots, (0, 1, 2, 9)))
    input_dir = tables(
        community_districts=layer("boro_cd", *district_geoms),
        housing_units=make_housing_rows((101, 30), (102, 30), (103, 10), (104, 10)),
    )
    expected = [
        (101, 30, 1.0, 1, 1.0, 1.0, "high-high"),
        (102, 30, 1.0, 2, 0.0, 0.0, "high-low"),
        (103, 10, -1.0, 1, 1.0, -1.0, "low-high"),
        (104, 10, -1.0, 0, None, None, None),
    ]
    assert_same_rows(housing.housing_hot_spots(spark, input_dir), expected)


def test_building_capacity_and_yearly_trend_use_latest_report(spark, tables):
    reports = [
        make_report(1, 1, 10, 50, 100, "2023-06-01"),
        *[make_report(2, 1, 10, 90, 100)] * 2,
        make_report(3, 1, 11, 120, 100, days_late=9),
        make_report(4, 2, 20, 10, 40, "2022-06-01"),
        make_report(5, 2, 20, 20, 40),
    ]
    input_dir = tables(enrollment_reports=reports)
    expected_buildings = [(1, 1, 1, 1, 120, 100, 1.2), (2, 1, 0, 0, 20, 40, 0.5)]
    assert_same_rows(schools.building_capacity(spark, input_dir), expected_buildings)
    expected_trend = [
        (1, 2023, 1, 50, None, 1),
        (1, 2024, 2, -10, -60, 2),
        (2, 2022, 1, 30, None, 1),
        (2, 2024, 1, 20, None, 1),
    ]
    assert_same_rows(schools.capacity_trend(spark, input_dir), expected_trend)


def test_forecast_for_growing_declining_new_and_closed_schools(spark, tables):
    report_dates = [
        str(date(2027, 10, 1) - timedelta(days_before))
        for days_before in (1200, 1100, 1000)
    ]
    enrollment_by_school = {1: (100, 110, 120), 2: (60, 40, 20), 3: (10, 70)}
    reports = [
        make_report(10 * school + k, school, school, count, 200, report_date)
        for school, counts in enrollment_by_school.items()
        for k, (count, report_date) in enumerate(zip(counts, report_dates))
    ]
    input_dir = tables(
        enrollment_reports=[*reports, make_report(99, 4, 4, 5, 9, "2023-12-31")]
    )
    expected = [
        (1, 1, 200, 220.0, -20.0),
        (2, 1, 200, 0.0, 200.0),
        (3, 1, 200, 70.0, 130.0),
    ]
    assert_same_rows(schools.enrollment_forecast(spark, input_dir), expected)


def test_access_curve_with_missing_conflicting_and_decreasing_values(spark, tables):
    measurements = [
        (5.0, 15),
        (1e5, 15),
        (float("nan"), 30),
        (9e4, 45),
        (9e4, 45),
        (2e5, 60),
    ]
    input_dir = tables(
        transit_access=[jobs(1, *measurement) for measurement in measurements]
    )
    expected = [(census_id(1), 3, 1, 1e5, None, 9e4, 2e5, 1, 15)]
    assert_same_rows(transit.transit_access_curves(spark, input_dir), expected)
