"""Test data for a synthetic town of 8 by 4 blocks. Invalid rows and documents are intentional."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headroom.sources.tables import SCHEMAS
from tests.support.payloads import make_feature_collection, feature
from tests.support.shapes import area, box, moved, perimeter, ring, square

BLOCK_SIZE_FT = 1000


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write one Parquet file for an input table, filling missing columns with null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    for name in SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def layer(code_column: str, *features: tuple) -> list[dict]:
    """Build district layer rows from ``(code, geom)`` pairs, with coordinates in feet."""
    return [
        {
            "fid": fid,
            code_column: code,
            "geom": geom,
            "shape_area": area(geom),
            "shape_leng": perimeter(geom),
        }
        for fid, (code, geom) in enumerate(features, start=1)
    ]


def block(tract: int, block_no: int, geom: list | None, **overrides) -> dict:
    shape_metrics = {"shape_area": area(geom), "shape_leng": perimeter(geom)}
    return {
        "geoid": f"06001{tract:06d}{block_no:04d}",
        "ct2020": f"{tract:06d}",
        "geom": geom,
    } | (shape_metrics | overrides)


def census_id(tract: int) -> int:
    return 6_001_000_000 + tract


def jobs(
    tract: int | None, total_jobs: float | None, threshold: int | None = 45
) -> dict:
    tract_id = None if tract is None else census_id(tract)
    return {
        "census_id": tract_id,
        "threshold": threshold,
        "weighted_average_total_jobs": total_jobs,
    }


def make_report(
    report_id,
    district,
    school_id,
    enrollment,
    capacity,
    as_of="2024-01-10",
    days_late=3,
    **overrides,
):
    timestamp = datetime.fromisoformat(as_of or "2024-01-10")
    return {
        "report_id": report_id,
        "geo_dist": district,
        "org_id": school_id,
        "org_enroll": enrollment,
        "org_target_cap": capacity,
        "bldg_id": school_id and school_id // 2,
        "bldg_enroll": enrollment,
        "target_bldg_cap": capacity,
        "data_as_of": timestamp if as_of else None,
        "received_at": timestamp + timedelta(days=days_late),
    } | overrides


def update(update_id: int, day: int, geojson: str | None) -> dict:
    timestamp = datetime(2024, 3, day)
    return {
        "update_id": update_id,
        "effective_at": timestamp,
        "received_at": timestamp,
        "geojson": geojson,
    }


def _blocks_to_feet(geom: list | None) -> list | None:
    """Convert block units to feet, with an offset so that some coordinates are negative."""
    return geom and moved(geom, -3 * BLOCK_SIZE_FT, -BLOCK_SIZE_FT, BLOCK_SIZE_FT)


def _districts(code_column: str, *features: tuple) -> list[dict]:
    return layer(
        code_column, *((code, _blocks_to_feet(geom)) for code, geom in features)
    )


def _make_district_geom(column: int, row: int) -> list:
    """Build a district geometry whose centroid lies well inside a block."""
    return square(2 * column + 0.25, 2 * row + 0.25, 2)


_ZERO_AREA_GEOM = [[ring((0, 0), (4, 4), (2, 2))]]
_HORSESHOE_GEOM = [
    [ring((0, 0), (3, 0), (3, 3), (2, 3), (2, 1), (1, 1), (1, 3), (0, 3))]
]
_POINT_FEATURE = feature(108, None) | {
    "geometry": {"type": "Point", "coordinates": [1, 2]}
}

TABLES = {
    "community_districts": _districts(
        "boro_cd",
        (101, _make_district_geom(0, 0)),
        (102, _make_district_geom(1, 0)),
        (203, _make_district_geom(2, 0)),
        (203, _make_district_geom(3, 0)),
        (304000007, _make_district_geom(0, 1)),
        (405, [[_make_district_geom(1, 1)[0][0][::-1]]]),
        (612, _make_district_geom(2, 1)),
        (164000007, _make_district_geom(3, 1)),
        (None, _make_district_geom(0, 0)),
        (None, _make_district_geom(1, 1)),
        (106, square(3, 0, 2)),
        (107, _HORSESHOE_GEOM),
        (501, None),
        (502, _ZERO_AREA_GEOM),
        (503, []),
        (504, square(900, 900, 1) + square(-700, 900, 2)),
        (505, square(40.25, 0.25, 1)),
        (506, square(0.25, -1, 0.5)),
    ),
    "school_districts": _districts(
        "school_dist",
        (1, [[ring((0, -1), (4, -1), (4, 2), (4, 2), (0, 2))]]),
        (2, [[box(4, -1, 8, 2), box(6, 0, 7, 1)]]),
        (3, [[box(0, 2, 4, 4)[::-1]]]),
        (4, [[box(4, 2, 7, 4)]] + square(-500, 0, 1)),
        (4, square(5, 3, 1)),
        (None, square(7, 2, 1)),
        (5, _ZERO_AREA_GEOM),
        (6, None),
        (7, square(40, 0, 2)),
    ),
    "council_districts": _districts(
        "coun_dist",
        (1, [[box(0, 0, 3.5, 4)]]),
        (2, [[box(3, 0, 6, 4)]]),
        (None, [[box(6, 0, 8, 2)]]),
        (3, []),
    ),
    "census_blocks": [
        *(
            block(
                1 + x // 2 + 4 * (y // 2),
                10 * x + y,
                _blocks_to_feet(square(x, y, 1)),
                boro_name=" Ünter ",
            )
            for x in range(8)
            for y in range(4)
        ),
        block(1, 900, _blocks_to_feet([[box(0, 0, 1, 1)[::-1]]]), shape_area=5.0),
        block(
            9,
            1,
            _blocks_to_feet([[box(90, 0, 93, 3), box(91, 1, 92, 2)]]),
            shape_leng=None,
        ),
        block(10, 1, _blocks_to_feet(square(91, 1, 1)), shape_area=float("nan")),
        block(11, 1, None),
        block(11, 2, []),
        block(11, 3, _blocks_to_feet(_ZERO_AREA_GEOM)),
    ],
    "housing_units": [
        {
            "commntydst": 101,
            "comp2010": 9,
            "comp2015": 700,
            "comp2020": 5,
            "comp2020ap": 4,
        },
        {"commntydst": 102, "comp2016": 100, "comp2024": -130},
        *[{"commntydst": 203, "comp2018": 400}] * 2,
        {"commntydst": 304000007, "comp2019": 400},
        {"commntydst": 304000007, "comp2019": 50, "comp2022": 20},
        *({"commntydst": code} for code in (405, 612, 106, 501, 505, 506, 999, None)),
    ],
    "enrollment_reports": [
        make_report(1, 1, 10, 500, 400, "2021-10-01", remarks='a, "b"\r\n\\'),
        make_report(2, 1, 10, 300, 1301, "2023-10-01", days_late=30),
        *[
            make_report(
                3, 2, 20, 900, 500, "2023-02-20", days_late=30.00001, org_name=" École "
            )
        ]
        * 2,
        make_report(4, 2, 20, 450, 500, "2023-02-20", days_late=300),
        make_report(5, 2, 21, None, 0, "2023-02-20", days_late=-0.5),
        make_report(6, 3, 30, 100, 9000, "2023-01-02 13:15:57"),
        make_report(7, 3, 30, 200, 5000, "2023-01-02 13:15:57.000001", remarks=""),
        make_report(8, 3, 30, 6000, 5000, "2023-11-05 01:30:00"),
        make_report(9, 1, 30, 10, 10, "2024-03-10 02:30:00"),
        make_report(10, 4, 40, 100, None),
        make_report(11, None, 50, 100, 5000),
        make_report(12, 8, None, 1, 2),
        make_report(13, 1, 10, 7, 7, as_of=None),
    ],
    "transit_access": [
        *(jobs(tract, 1000.9 * tract, t) for tract in (1, 2, 3, 5) for t in (15, 45)),
        *[jobs(2, 150000.0, 30)] * 2,
        jobs(5, 1000.2),
        jobs(6, float("nan")),
        jobs(7, None),
        jobs(77, 0.0),
        jobs(None, 5.0),
        jobs(1, 5.0, None),
    ],
    "boundary_updates": [
        *[
            update(
                1,
                5,
                make_feature_collection(
                    feature(
                        101.0, _blocks_to_feet(_make_district_geom(1, 1)), Shape_Area=2
                    )
                ),
            )
        ]
        * 2,
        update(
            2,
            1,
            make_feature_collection(feature(101, None), feature(203, None), indent=2),
        ),
        update(
            3,
            9,
            make_feature_collection(
                feature(777, _blocks_to_feet(_make_district_geom(0, 0))),
                feature(777, _blocks_to_feet(_HORSESHOE_GEOM)),
            ),
        ),
        update(
            4,
            9,
            make_feature_collection(
                feature(
                    164000007,
                    _blocks_to_feet(
                        _make_district_geom(0, 0) + _make_district_geom(1, 1)
                    ),
                )
            ),
        ),
        update(
            5,
            2,
            make_feature_collection(
                feature(None, None), feature("102", None), feature(102.5, None)
            ),
        ),
        update(
            6,
            2,
            make_feature_collection(
                _POINT_FEATURE,
                feature(
                    102, _blocks_to_feet(_ZERO_AREA_GEOM), Shape_Leng="long", Note="x"
                ),
            ),
        ),
        update(
            7,
            2,
            make_feature_collection(
                feature(102, _blocks_to_feet([[ring((0, 0), (2, 2), (2, 0), (0, 3))]]))
            ),
        ),
        update(
            8,
            2,
            make_feature_collection(
                feature(102, [[box(0, 0, 9, 9)[:4]]]), feature(102, [[[[0, 0]]]])
            ),
        ),
        update(9, 2, make_feature_collection(feature(102, None))[:-1]),
        update(10, 2, make_feature_collection(feature(102, None)) + "}"),
        update(11, 2, '{"error": "no export"}'),
        update(12, 2, make_feature_collection()),
        update(13, 2, None),
    ],
}
