"""Builders for source file payloads: ZIP archives, shapefiles and GeoJSON."""

import io
import json
import struct
import warnings
import zipfile

FEET_PRJ = b'PROJCS["Test plane",UNIT["Foot_US",0.3048006096012192]]'
DEGREES_PRJ = b'GEOGCS["Test globe",UNIT["Degree",0.0174532925199433]]'


def make_zip(members: dict | list, compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    """Build a ZIP archive from ``members``, given as a dict or as ``(name, content)`` pairs."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members.items() if isinstance(members, dict) else members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_shapefile(
    stem: str, field: str, records: list, deleted=(), prj: bytes | None = FEET_PRJ
) -> dict:
    """Build the component files of a shapefile, keyed by file name.

    Each record is ``(code, rings)``. Rings are written as given; None produces a null shape.
    """
    shp_body, shx_body = b"", b""
    for record_no, (_, rings) in enumerate(records, start=1):
        content = struct.pack("<i", 0) if rings is None else _polygon(rings)
        shx_body += struct.pack(">ii", 50 + len(shp_body) // 2, len(content) // 2)
        shp_body += struct.pack(">ii", record_no, len(content) // 2) + content
    dbf = struct.pack("<B3xIHH20x", 3, len(records), 97, 36)
    dbf += struct.pack("11sc4xB15x", field.encode(), b"C", 16)
    dbf += struct.pack("11sc4xBB14x", b"Shape_Area", b"F", 19, 11) + b"\r"
    for record_no, (code, _) in enumerate(records, start=1):
        deletion_flag = "*" if record_no in deleted else " "
        dbf += f"{deletion_flag}{'' if code is None else code:>16}{1.5 * record_no:19.11e}".encode()
    files = {
        "shp": _add_shapefile_header(shp_body),
        "shx": _add_shapefile_header(shx_body),
        "dbf": dbf,
        "prj": prj,
    }
    return {
        f"{stem}.{extension}": content
        for extension, content in files.items()
        if content
    }


def _polygon(rings: list) -> bytes:
    ring_offsets = [sum(map(len, rings[:k])) for k in range(len(rings))]
    coords = [value for ring in rings for point in ring for value in point]
    layout = f"<i32xii{len(ring_offsets)}i{len(coords)}d"
    return struct.pack(
        layout, 5, len(ring_offsets), len(coords) // 2, *ring_offsets, *coords
    )


def _add_shapefile_header(body: bytes) -> bytes:
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<ii64x", 1000, 5)
        + body
    )


def feature(code, geom: list | None, **properties) -> dict:
    """Build a GeoJSON feature that upserts a district, or deletes it if ``geom`` is None."""
    geometry = None
    if geom is not None:
        geom_type, coordinates = (
            ("Polygon", geom[0]) if len(geom) == 1 else ("MultiPolygon", geom)
        )
        geometry = {"type": geom_type, "coordinates": coordinates}
    properties = {"BoroCD": code, **properties}
    return {
        "id": str(code),
        "type": "Feature",
        "properties": properties,
        "geometry": geometry,
    }


def make_feature_collection(*features, indent: int | None = None) -> str:
    return json.dumps(
        {"type": "FeatureCollection", "features": features}, indent=indent
    )
