"""Small text file I/O and tail reads of large files, on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


class Folder:
    """A folder of small, immutable files."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._path(location)
        self._files = self._folder.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self, pattern: str) -> list[str]:
        """List the names that match the glob pattern, in lexicographic order."""
        return [
            match.getPath().getName()
            for match in self._files.globStatus(self._path(self._folder, pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name that matches the glob pattern, if any."""
        matches = self._files.globStatus(self._path(self._folder, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read(self, name: str) -> str:
        stream = self._files.open(self._path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        target_path = self._path(self._folder, name)
        temp_path = self._path(self._folder, f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by another run"
            )


class FileTailReader:
    """Reads the last bytes of files through the session's JVM."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def read(self, file: str, n_bytes: int) -> bytes:
        path = self._path(file)
        file_system = path.getFileSystem(self._settings)
        stream = file_system.open(path)
        try:
            stream.seek(max(file_system.getFileStatus(path).getLen() - n_bytes, 0))
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


def arrow_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow file system and path, for file access from Python tasks."""
    if location.startswith("file:") or not re.match(r"\w+:/", location):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def read_tail_with_arrow(file: str, n_bytes: int) -> bytes:
    file_system, path = arrow_file_system(file)
    with file_system.open_input_file(path) as stream:
        stream.seek(max(stream.size() - n_bytes, 0))
        return stream.read()


def arrow_can_open(file: str) -> bool:
    try:
        read_tail_with_arrow(file, 1)
    except (OSError, pa.ArrowException):
        return False
    return True
