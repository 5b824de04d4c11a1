"""Synthetic download logs and pure-Python reference parsers for validating the jobs."""

import csv
import io
import re
import struct
import zipfile
from datetime import datetime

from tests.support import shapes
from tests.support.payloads import make_shapefile, make_zip

YEAR_COLUMNS = [f"comp{year}" for year in range(2015, 2025)]
KEY_FIELDS = {
    "census_blocks": "geoid",
    "community_districts": "borocd",
    "council_districts": "coundist",
    "school_districts": "schooldist",
}
REQUIRED_COLUMNS = {
    "housing_units": ["commntydst", *YEAR_COLUMNS],
    "school_capacity": ["Geo Dist", "Org Enroll", "Org Target Cap"],
    "transit_access": ["Census ID", "Threshold", "Weighted_average_total_jobs"],
}


def make_download(
    download_id, source, payload, fetched_at="2024-06-01", area=1, status=200, name=None
) -> dict:
    return {
        "download_id": download_id,
        "area_id": area,
        "source_name": source,
        "fetched_at": datetime.fromisoformat(fetched_at),
        "http_status": status,
        "file_name": name,
        "payload": payload,
    }


def make_housing_csv(units: dict) -> bytes:
    """Build a housing CSV with each district's ``units`` in 2024 and earlier years left empty."""
    lines = [
        ",".join(REQUIRED_COLUMNS["housing_units"]),
        *(f"{c}{',' * 10}{n}" for c, n in units.items()),
    ]
    return "\n".join(lines).encode()


def make_five_district_downloads() -> list[dict]:
    """Build downloads of all seven sources for five adjacent districts.

    The districts form a single row, and each has its own census block and tract.
    """
    cells = [[shapes.box(100 * k, 0, 100 * k + 100, 100)[::-1]] for k in range(5)]
    layers = {
        "community_districts": ("BoroCD", [101, 102, 203, 310, 414]),
        "school_districts": ("SchoolDist", [1, 1, 2, 3, 4]),
        "council_districts": ("COUNDIST", [7, 7, 8, 8]),
        "census_blocks": ("GEOID", [f"0600100000{k}1000" for k in range(5)]),
    }
    transit_rows = "".join(
        f"600100000{k},45,{j}\n"
        for k, j in enumerate([900.9, 200.5, 700, 500.99, 100.1])
    )
    capacity_rows = b"1,0,1001\n2,1,1001\n3,0,5000\n4,300,0"
    metrics = {
        "housing_units": make_housing_csv(
            {101: 700, 102: 100, 203: 400, 310: 400, 414: 50}
        ),
        "school_capacity": b"Geo Dist,Org Enroll,Org Target Cap\n" + capacity_rows,
        "transit_access": f"Census ID,Threshold,Weighted_average_total_jobs\n{transit_rows}".encode(),
    }
    payloads = {
        source: make_zip(make_shapefile("layer", field, list(zip(codes, cells))))
        for source, (field, codes) in layers.items()
    }
    return [
        make_download(download_id, source, payload, name="data.csv")
        for download_id, (source, payload) in enumerate((payloads | metrics).items())
    ]


def extract_files(download: dict) -> list[tuple]:
    """Return ``(member_no, member_path, name, content)`` for each file in a download."""
    payload = download["payload"] or b""
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        return [
            (
                member_no,
                entry.filename,
                entry.filename.split("/")[-1],
                archive.read(entry),
            )
            for member_no, entry in enumerate(archive.infolist(), start=1)
            if not entry.is_dir()
        ]
    except zipfile.BadZipFile:
        return [(0, None, download["file_name"] or "unknown_file", payload)]


def get_latest_downloads(downloads: list[dict]) -> dict[tuple, dict]:
    """Return the latest successful download for each area and source."""
    sorted_rows = sorted(
        downloads, key=lambda row: (row["fetched_at"], row["download_id"])
    )
    return {
        (r["area_id"], r["source_name"]): r
        for r in sorted_rows
        if r["http_status"] == 200
    }


def group_shapefile_bundles(download: dict) -> dict[str, dict]:
    bundles = {}
    for _, _, name, content in extract_files(download):
        stem, dot, extension = name.replace(".shp.xml", ".xml").rpartition(".")
        if dot and extension in ("shp", "shx", "dbf", "prj", "xml"):
            bundles.setdefault(stem, {})[extension] = content
    return bundles


def features_of(bundle: dict) -> list[tuple] | None:
    """Return ``(record_no, attributes, rings)`` per non-deleted record, using the .shx index."""
    if not {"shp", "shx", "dbf"} <= bundle.keys():
        return None
    shp = bundle["shp"]
    shx = bundle["shx"]
    dbf = bundle["dbf"]
    num_records, header_size, record_size = struct.unpack("<IHH", dbf[4:12])
    offsets = [2 * offset + 8 for offset, _ in struct.iter_unpack(">ii", shx[100:])]
    is_complete = (
        len(shp) >= 2 * struct.unpack(">i", shp[24:28])[0]
        and len(dbf) >= header_size + num_records * record_size
    )
    if not is_complete or num_records != len(offsets):
        return None
    fields = [
        (dbf[k : k + 11].strip(b"\0").decode().lower(), dbf[k + 16])
        for k in range(32, header_size - 1, 32)
    ]
    records = io.BytesIO(dbf[header_size:])
    features = []
    for record_no, offset in enumerate(offsets, start=1):
        deletion_flag = records.read(1)
        attributes = {
            name: records.read(size).decode().strip() or None for name, size in fields
        }
        num_parts, num_points = (
            struct.unpack_from("<ii", shp, offset + 36) if shp[offset] else (0, 0)
        )
        ring_bounds = [
            struct.unpack_from("<i", shp, offset + 44 + 4 * k)[0]
            for k in range(num_parts)
        ] + [num_points]
        xy = [
            list(struct.unpack_from("<dd", shp, offset + 44 + 4 * num_parts + 16 * k))
            for k in range(num_points)
        ]
        if deletion_flag != b"*":
            features.append(
                (
                    record_no,
                    attributes,
                    [xy[a:b] for a, b in zip(ring_bounds, ring_bounds[1:])],
                )
            )
    return features


def rings_to_geom(rings: list) -> list:
    polygons = sorted(
        ([r] for r in rings if shapes.signed_area(r) < 0),
        key=lambda p: shapes.area([p]),
    )
    for hole in (r for r in rings if shapes.signed_area(r) > 0):
        next(p for p in polygons if any(shapes.holds([p[:1]], v) for v in hole)).append(
            hole
        )
    return polygons


def parse_metric_records(download: dict) -> list[list | None]:
    """Parse the required columns of each CSV file in a download, returning one list per file.

    A rejected record is None, as is a file whose header is missing a required column.
    """
    files = []
    required_columns = REQUIRED_COLUMNS[download["source_name"]]
    for _, _, name, content in extract_files(download):
        if name.endswith(".csv"):
            lines = csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
            header, *records = [line for line in lines if line] or [[]]
            has_valid_header = set(required_columns) <= set(header)
            files.append(
                [_parse_values(header, required_columns, record) for record in records]
                if has_valid_header
                else None
            )
    return files


def _parse_values(header: list, required_columns: list, record: list) -> list | None:
    if len(record) != len(header):
        return None
    raw_values = [record[header.index(name)] for name in required_columns]
    if not all(re.fullmatch(r"(-?\d+(\.\d+)?)?", text) for text in raw_values):
        return None
    values = [float(text) if text else None for text in raw_values]
    num_int_columns = len(values) - required_columns[-1].endswith("jobs")
    if any(value and value % 1 for value in values[:num_int_columns]):
        return None
    return [
        None if value is None else int(value) for value in values[:num_int_columns]
    ] + values[num_int_columns:]
