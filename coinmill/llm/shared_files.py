"""Write and memory-map files on shared storage directly from tasks, bypassing Spark's file I/O."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(location)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), (
            parts.path if parts.scheme else location
        )
    return fs.FileSystem.from_uri(location)


@contextmanager
def create(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary path, so that task retries are safe."""
    filesystem, path = _resolve_filesystem(location)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_pending-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_arrow(location: str) -> pa.ipc.RecordBatchFileReader:
    """Open an Arrow file. Local files are memory-mapped; remote files are read batch by batch."""
    filesystem, path = _resolve_filesystem(location)
    return pa.ipc.open_file(filesystem.open_input_file(path))
