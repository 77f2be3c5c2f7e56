"""Basic file operations on any Hadoop-compatible file system. None of them deletes files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystems:
    """Wrapper around the Hadoop FileSystem API, using a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._settings), path

    def exists(self, location: str) -> bool:
        fs, path = self._locate(location)
        return fs.exists(path)

    def absolute(self, location: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._locate(location)
        return fs.makeQualified(path).toString().rstrip("/")

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted by name."""
        fs, path = self._locate(pattern)
        return [status.getPath().toString() for status in fs.globStatus(path) or []]

    def read_text(self, location: str) -> str:
        fs, path = self._locate(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, location: str, content: bytes) -> None:
        """Create a file atomically by writing and renaming a temporary file. Raises if it already exists."""
        fs, path = self._locate(location)
        temp_path = self._path(path.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise (
                FileExistsError(location)
                if fs.exists(path)
                else OSError(f"Could not create {location}")
            )

    def move(self, source: str, destination: str) -> None:
        """Move a file or directory. The destination must not exist."""
        fs, path = self._locate(destination)
        fs.mkdirs(path.getParent())
        if fs.exists(path) or not fs.rename(self._path(source), path):
            raise OSError(f"Could not move {source} to {destination}")
