"""Extract files from downloaded payloads."""

import io
import zipfile
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from headroom.operators.keyed import columns_except
from headroom.sources.decoding import decode_rows

DEFAULT_FILE_NAME = "unknown_file"

_MEMBER_SIGNATURE = b"PK\x03\x04"


def expand_payloads(downloads: DataFrame) -> DataFrame:
    """Explode each download into one row per file, replacing ``payload`` and ``file_name``.

    A fully readable ZIP yields its members by base name; nested archives are not extracted. Any
    other payload, even a corrupt ZIP, yields one file with the download's name and ``member_no`` 0.
    """
    members = decode_rows(
        downloads,
        ["payload"],
        payload_files,
        "member_no int, member_path string, content binary",
    )
    name_expr = f"coalesce(substring_index(member_path, '/', -1), file_name, '{DEFAULT_FILE_NAME}')"
    return members.selectExpr(
        *columns_except(downloads, "payload", "file_name"),
        "member_no",
        "member_path",
        f"{name_expr} AS landed_name",
        "CAST(length(content) AS bigint) AS size_bytes",
        "sha2(content, 256) AS sha256",
        "content",
    )


def payload_files(payload: bytes | None) -> Iterable[tuple]:
    """Return ``(member_no, member_path, content)`` per file. A null payload is one empty file."""
    payload = payload or b""
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        entries = archive.infolist()
        # In a truncated archive, the central directory found may belong to a nested archive.
        if payload.startswith(_MEMBER_SIGNATURE) and all(
            e.header_offset for e in entries
        ):
            raise zipfile.BadZipFile("the directory belongs to another archive")
        # Read members twice, to validate and then to extract, so they are never all in memory.
        for _ in _iter_members(archive):
            pass
        return _iter_members(archive)
    except MemoryError:
        raise
    except Exception:
        # The exception type depends on which decompressor or parser hits the corruption first.
        return [(0, None, payload)]


def _iter_members(archive: zipfile.ZipFile) -> Iterator[tuple]:
    for member_no, entry in enumerate(archive.infolist(), start=1):
        if not entry.filename.endswith("/"):
            yield member_no, entry.filename, archive.read(entry)
