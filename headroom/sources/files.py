"""File utilities for any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession

from headroom.errors import MissingInputError


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def is_finished(self) -> bool:
        """Return whether this is a regular file or a directory with a ``_SUCCESS`` marker."""
        return self.exists() and (not self.is_folder() or (self / "_SUCCESS").exists())

    def require(self, description: str) -> str:
        """Return the path, or raise ``MissingInputError`` if the data is missing or uncommitted."""
        if not self.is_finished():
            raise MissingInputError(
                f"The {description} is missing or unfinished at {self.path}"
            )
        return self.path

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def change_endings(self, old_suffix: str, new_suffix: str) -> None:
        """Rename the files in this directory, replacing ``old_suffix`` with ``new_suffix``."""
        for name in (name for name in self.names() if name.endswith(old_suffix)):
            target = self / (name.removesuffix(old_suffix) + new_suffix)
            if not self._fs.rename((self / name)._path, target._path):
                raise OSError(f"Could not rename {name} to {target.path}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a small file in this directory."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if target.exists() or not self._fs.rename(temp_file._path, target._path):
            raise FileExistsError(f"Another writer got to {target.path} first")


class ManagedFolder(Location):
    """A uniquely named directory under ``parent`` whose contents are owned by the current run.

    This is the only type of location that supports deletion.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def discard(self, child: str | None = None) -> None:
        """Delete ``child``, or the whole directory if ``child`` is omitted or is the last entry."""
        remaining = [name for name in self.names() if name != child]
        self._fs.delete((self / child if child and remaining else self)._path, True)


class Journal:
    """A commit log of versioned JSON files, where the latest entry holds the current state."""

    def __init__(self, folder: Location):
        self._folder = folder
        names = folder.names()
        self._seen = (int(names[-1].removesuffix(".json")) - 1 if names else 0), {}

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its entry, or ``(0, {})`` if the journal is empty."""
        while (
            next_file := self._folder / _entry_file_name(self._seen[0] + 1)
        ).exists():
            self._seen = self._seen[0] + 1, json.loads(next_file.read_text())
        return self._seen

    def append(self, base_version: int, entry: dict) -> None:
        """Commit ``entry`` as version ``base_version + 1``; fail if that version already exists."""
        self._folder.add_file(_entry_file_name(base_version + 1), json.dumps(entry))


def _entry_file_name(version: int) -> str:
    return f"{version:012d}.json"
