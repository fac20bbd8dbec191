"""Readers for ZIP archives stored in a table of ``(file_id, content)``.

Members are streamed, so none has to fit in memory. An archive is valid only if every member is
readable and passes its checksum. Nested archives are not extracted.
"""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame

from coinmill.operators.python_rows import Record, map_records

PART_BYTES = 8 << 20
UNREADABLE_ARCHIVE = 0

# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

MemberReader = Callable[[zipfile.ZipFile, Record], Iterator[Record]]


def open_member(archive: zipfile.ZipFile, entry_no: int) -> io.BufferedReader:
    """Open an entry by its 1-based index in the ZIP directory, since names may not be unique."""
    return io.BufferedReader(archive.open(archive.infolist()[entry_no - 1]))


def list_verified_members(content: BinaryIO) -> list[Record] | None:
    """Return metadata for each non-directory entry, or None if any of the archive is unreadable."""
    members = []
    try:
        with zipfile.ZipFile(content) as archive:
            for entry_no, entry in enumerate(archive.infolist(), start=1):
                digest, size = hashlib.sha256(), 0
                for part in _iter_parts(archive, entry_no, PART_BYTES):
                    digest.update(part)
                    size += len(part)
                if not entry.filename.endswith("/"):
                    members.append(
                        {
                            "entry_no": entry_no,
                            "member_name": entry.filename,
                            "size_bytes": size,
                            "sha256": digest.hexdigest(),
                        }
                    )
    except _ARCHIVE_READ_ERRORS:
        return None
    return members


def _iter_parts(
    archive: zipfile.ZipFile, entry_no: int, part_bytes: int
) -> Iterator[bytes]:
    """Yield a member's bytes in chunks; an empty member yields one empty chunk."""
    with open_member(archive, entry_no) as member:
        yield member.read(part_bytes)
        yield from iter(partial(member.read, part_bytes), b"")


def _flat_map_members(
    files: DataFrame, reader: MemberReader, columns_ddl: str
) -> DataFrame:
    """Flat-map ``reader`` over all members; ``entry_no`` 0 marks an unreadable archive."""

    def process_partition(records: Iterator[Record]) -> Iterator[Record]:
        for file in records:
            file_key = {"file_id": file["file_id"]}
            content = io.BytesIO(file["content"])
            members = list_verified_members(content)
            if members is None:
                yield file_key | {"entry_no": UNREADABLE_ARCHIVE}
                continue
            with zipfile.ZipFile(content) as archive:
                for member in members:
                    yield from (
                        file_key | member | row for row in reader(archive, member)
                    )

    schema = f"file_id string, entry_no int, member_name string, {columns_ddl}"
    return map_records(files.select("file_id", "content"), process_partition, schema)


def read_member_parts(files: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Return one row per ``content`` chunk of each member, with the member's size and checksum.

    ``part_no`` is the 0-based chunk index. An unreadable archive yields a single row with
    ``entry_no`` 0.
    """

    def read_parts(archive: zipfile.ZipFile, member: Record) -> Iterator[Record]:
        for part_no, part in enumerate(
            _iter_parts(archive, member["entry_no"], part_bytes)
        ):
            yield {"part_no": part_no, "content": part}

    return _flat_map_members(
        files,
        read_parts,
        "size_bytes bigint, sha256 string, part_no int, content binary",
    )


def read_member_lines(
    files: DataFrame, suffix: str, run_bytes: int = 1 << 20
) -> DataFrame:
    """Read ``lines`` from members whose name ends in ``suffix``, in batches of about ``run_bytes``.

    Lines are split on LF and stripped of one trailing CR. ``first_line_no`` is 1-based within the
    member. An unreadable archive yields a single row with ``entry_no`` 0.
    """

    def read_line_batches(archive: zipfile.ZipFile, member: Record) -> Iterator[Record]:
        if not member["member_name"].endswith(suffix):
            return
        with open_member(archive, member["entry_no"]) as stream:
            line_no = 1
            while batch := stream.readlines(run_bytes):
                lines = [line.removesuffix(b"\n").removesuffix(b"\r") for line in batch]
                yield {"first_line_no": line_no, "lines": lines}
                line_no += len(batch)

    return _flat_map_members(
        files, read_line_batches, "first_line_no int, lines array<binary>"
    )
