"""File operations through the Hadoop FileSystem API, using the same credentials as Spark."""

import re

from pyspark.sql import SparkSession


class Storage:
    """Wraps the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def is_file(self, path: str) -> bool:
        """Return whether the path is a regular file."""
        return self._files.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._files.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(path)
        )

    def matching(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob. Filtering happens in the JVM."""
        escaped_dir = re.sub(r"[][{}*?\\]", r"\\\g<0>", directory)
        matches = self._files.globStatus(self._path(f"{escaped_dir}/{pattern}")) or []
        depth = len(pattern.split("/"))
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def rename(self, source: str, target: str) -> None:
        """Rename a directory. The target must not already exist."""
        new_path = self._path(target)
        if self._files.exists(new_path) or not self._files.rename(
            self._path(source), new_path
        ):
            raise OSError(f"could not rename {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file."""
        stream = self._files.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
