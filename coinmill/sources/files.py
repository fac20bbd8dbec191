"""File I/O: hosts that serve files by ID, and a shared directory that executors write to."""

import errno
import io
import os
import posixpath
import shutil
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import BinaryIO, Protocol

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coinmill.functions.paths import is_unsafe_path, normalize_path
from coinmill.operators.joins import Lookup
from coinmill.operators.python_rows import Record, map_records
from coinmill.runtime import materialize_as_parquet, new_work_folder
from coinmill.sources.http import Connection, Fetcher

# Errors caused by an invalid path, e.g. a parent component that is a file, not a directory.
_BAD_PATH_ERRNOS = {errno.ELOOP, errno.ENOTDIR, errno.ENAMETOOLONG}
_MAX_NAME_BYTES = 255
# HTTP status codes that indicate a missing file.
_NOT_FOUND_STATUSES = (404, 410)


class FileHost(Protocol):
    """Serves files by ID."""

    def fetch(self, requested: Lookup, staging: "Folder") -> DataFrame:
        """Return the requested rows whose ``file_id`` exists on the host.

        Each row gets either inline ``content`` or a ``staged`` path. Read it with `open_fetched`.
        """


@dataclass(frozen=True)
class TableHost:
    """Serves files from a ``(file_id, content)`` table."""

    files: DataFrame

    def fetch(self, requested: Lookup, staging: "Folder") -> DataFrame:
        matched_df = requested.join_to(self.files, spread_by=["file_id"])
        return matched_df.withColumn("staged", F.lit(None).cast("string"))


@dataclass(frozen=True)
class WebHost:
    """Streams files of any size from ``url``, a template with a ``{file_id}`` placeholder.

    Failures other than a missing file are retried with exponential backoff. The job fails once
    all ``attempts`` are exhausted.
    """

    url: str
    fetcher: Fetcher = Fetcher()
    attempts: int = 5
    retry_seconds: float = 5

    def fetch(self, requested: Lookup, staging: "Folder") -> DataFrame:
        def download(records: Iterator[Record]) -> Iterator[Record]:
            connection = Connection(self.fetcher)
            for record in records:
                if self._download(connection, record["url"], staging, record["staged"]):
                    yield record

        url = F.replace(F.lit(self.url), F.lit("{file_id}"), F.url_encode("file_id"))
        columns = {
            "content": F.lit(None).cast("binary"),
            "staged": F.sha2("file_id", 256),
        }
        df = requested.rows.withColumns(columns).repartition(
            self.fetcher.connections, "file_id"
        )
        return materialize_as_parquet(
            map_records(df.withColumn("url", url), download, df.schema)
        )

    def _download(
        self, connection: Connection, url: str, folder: "Folder", path: str
    ) -> bool:
        for attempt in range(self.attempts):
            time.sleep(self.retry_seconds * (2**attempt // 2))
            try:
                with connection.open(url) as (status, body):
                    if status == 200:
                        folder.save(path, body)
                    elif status not in _NOT_FOUND_STATUSES:
                        raise OSError(f"status {status}")
                return status == 200
            except OSError as error:
                last_error = error
        raise OSError(
            f"{self.attempts} attempts at {url} failed, the last with: {last_error}"
        )


def open_fetched(record: Record, staging: "Folder") -> BinaryIO:
    """Open a record returned by `FileHost.fetch` as a seekable binary stream."""
    return (
        staging.open(record["staged"])
        if record["staged"]
        else io.BytesIO(record["content"])
    )


@dataclass(frozen=True)
class Folder:
    """A directory accessible to all executors: a mounted path, or an HDFS, S3 or GCS URI."""

    location: str

    def with_states(self, df: DataFrame) -> DataFrame:
        """Add the `state` of each ``path``, checked on executors without listing directories."""

        def add_states(records: Iterator[Record]) -> Iterator[Record]:
            return (
                record | {"state": self.state(record["path"])} for record in records
            )

        return map_records(
            df, add_states, StructType([*df.schema]).add("state", "string")
        )

    def state(self, path: str | None) -> str:
        """Classify a path as 'present', 'absent' or 'blocked' (not a valid file destination).

        A path is blocked if it is a directory, is nested under a file, escapes the root through a
        symlink, or has an invalid name.
        """
        filesystem, root = self._file_system
        if (
            not path
            or "\0" in path
            or max(map(len, path.encode().split(b"/"))) > _MAX_NAME_BYTES
        ):
            return "blocked"
        if not _is_within_root(filesystem, root, posixpath.dirname(f"{root}/{path}")):
            return "blocked"
        try:
            prefixes = list(accumulate(path.split("/"), "{}/{}".format, initial=root))
            *parent_types, leaf_type = (
                info.type for info in filesystem.get_file_info(prefixes)
            )
        except OSError as error:
            if error.errno not in _BAD_PATH_ERRNOS:
                raise
            return "blocked"
        if fs.FileType.File in parent_types or leaf_type == fs.FileType.Directory:
            return "blocked"
        return "absent" if leaf_type == fs.FileType.NotFound else "present"

    def save_all(self, files_df: DataFrame) -> int:
        """Write each row's ``content`` to its ``file_path`` and return the number written."""

        def write_files(records: Iterator[Record]) -> Iterator[Record]:
            for record in records:
                if self.state(record["path"]) != "blocked":
                    self.save(record["path"], io.BytesIO(record["content"]))
                    yield {"path": record["path"]}

        safe_df = files_df.filter(~is_unsafe_path(F.col("file_path")))
        normalized_df = safe_df.select(
            normalize_path(F.col("file_path")).alias("path"), "content"
        )
        return map_records(normalized_df, write_files, "path string").count()

    def save(self, path: str, source: BinaryIO) -> None:
        """Stream a file to ``path``, creating parent directories. The path must not be blocked.

        The write is atomic, so a failed task never leaves a partial file at the destination.
        """
        filesystem, root = self._file_system
        parent_dir = posixpath.dirname(f"{root}/{path}")
        if not _is_within_root(filesystem, root, parent_dir):
            raise OSError(f"{path} leads out of {self.location}")
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
        filesystem.create_dir(parent_dir)
        try:
            with filesystem.open_output_stream(temp_path, compression=None) as sink:
                shutil.copyfileobj(source, sink)
            filesystem.move(temp_path, f"{root}/{path}")
        except Exception:
            with suppress(FileNotFoundError):
                filesystem.delete_file(temp_path)
            raise

    def open(self, path: str) -> BinaryIO:
        """Open a file for reading as a seekable binary stream."""
        filesystem, root = self._file_system
        return filesystem.open_input_file(f"{root}/{path}")

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator["Folder"]:
        """Create a temporary directory on the cluster's shared storage and delete it on exit."""
        folder = cls(new_work_folder(spark, "staging"))
        filesystem, root = folder._file_system
        filesystem.create_dir(root)
        try:
            yield folder
        finally:
            filesystem.delete_dir(root)

    @cached_property
    def _file_system(self) -> tuple[fs.FileSystem, str]:
        location = self.location.replace("s3a://", "s3://", 1)
        return fs.FileSystem.from_uri(
            location if ":/" in location else os.path.abspath(location)
        )


def read_archive_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read ``.zip`` files as ``(file_id, content)``, using the path as the ID."""
    reader = spark.read.format("binaryFile")
    files_df = reader.load(
        directory, recursiveFileLookup=True, pathGlobFilter="*.{zip,ZIP}"
    )
    return files_df.select(F.col("path").alias("file_id"), "content")


def _is_within_root(filesystem: fs.FileSystem, root: str, path: str) -> bool:
    """Return whether ``path`` is inside ``root`` after resolving symlinks."""
    resolve = (
        os.path.realpath
        if isinstance(filesystem, fs.LocalFileSystem)
        else posixpath.normpath
    )
    return f"{resolve(path)}/".startswith(f"{resolve(root).rstrip('/')}/")
