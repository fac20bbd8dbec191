"""Tests for downloads and archives against a sequential Python reference implementation."""

import hashlib
import io
import posixpath
import random
import zipfile
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from coinmill.operators.archives import read_member_lines, read_member_parts
from coinmill.operators.python_rows import BATCH_BYTES, bounded_batches
from coinmill.plans.files.archives import (
    archive_backfill,
    archive_expand,
    load_archives,
)
from coinmill.plans.files.downloads import download, file_download
from coinmill.sources.files import Folder, TableHost, WebHost
from coinmill.sources.http import Fetcher
from coinmill.sources.inputs import read_input
from coinmill.sources.tables import Table
from tests.support import (
    assert_same_rows,
    make_input_df,
    read_input_rows,
    message,
    to_records,
    run_sql,
    values,
    write_tables,
    make_zip,
)


def is_unsafe_path(path: str) -> bool:
    return not path or path.startswith("/") or ".." in path.split("/")


def unzipped(content: bytes) -> list[tuple[int, str, bytes]] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        entries = [
            (entry.filename, archive.read(entry)) for entry in archive.infolist()
        ]
    except (zipfile.BadZipFile, zlib.error):
        return None
    return [
        (i, *entry) for i, entry in enumerate(entries, 1) if not entry[0].endswith("/")
    ]


def get_file_metadata(content: bytes | None) -> dict:
    if content is None:
        return {"size_bytes": None, "sha256": None}
    return {"size_bytes": len(content), "sha256": hashlib.sha256(content).hexdigest()}


def read_remote_files(data_dir: str) -> dict[str, bytes]:
    return {
        file["file_id"]: file["content"]
        for file in read_input_rows(data_dir, "remote_files")
    }


def simulate_sequential_downloads(data_dir: str) -> tuple[list[dict], dict[str, bytes]]:
    """Process the manifest in order and return the expected report and file contents by path."""
    remote_files = read_remote_files(data_dir)
    report = []
    local_files = {
        file["file_path"]: file["content"]
        for file in read_input_rows(data_dir, "landed_files")
    }

    def has_path_conflict(path: str) -> bool:
        return any(
            path.startswith(f"{file}/") or file.startswith(f"{path}/")
            for file in local_files
        )

    for entry in sorted(
        read_input_rows(data_dir, "file_manifest"), key=lambda entry: entry["entry_id"]
    ):
        path, content, member_count = entry["dest_path"], None, None
        if is_unsafe_path(path) or has_path_conflict(path):
            outcome = "refused"
        elif path in local_files and not entry["do_overwrite"]:
            outcome = "skipped"
        elif entry["file_id"] not in remote_files:
            outcome = "missing"
        else:
            local_files[path] = content = remote_files[entry["file_id"]]
            outcome = "bad_zip" if entry["do_unzip"] else "saved"
            if entry["do_unzip"] and (members := unzipped(content)) is not None:
                safe_members = {
                    name: data for _, name, data in members if not is_unsafe_path(name)
                }
                for name, data in safe_members.items():
                    if not has_path_conflict(
                        member_path := posixpath.join(posixpath.dirname(path), name)
                    ):
                        local_files[member_path] = data
                outcome = "unzipped"
                member_count = len(safe_members)
        report_row = {
            "entry_id": entry["entry_id"],
            "dest_path": path,
            "outcome": outcome,
        }
        report.append(
            report_row | get_file_metadata(content) | {"members": member_count}
        )
    return report, local_files


def read_files_recursively(folder: Path) -> dict[str, bytes]:
    files = filter(Path.is_file, folder.rglob("*"))
    return {str(file.relative_to(folder)): file.read_bytes() for file in files}


def make_manifest_df(spark, *rows: dict):
    return make_input_df(
        spark, "file_manifest", [row | {"entry_id": i} for i, row in enumerate(rows)]
    )


def make_archives_df(spark, **contents: bytes):
    rows = [{"file_id": name, "content": content} for name, content in contents.items()]
    return make_input_df(spark, "remote_files", rows)


def test_download_report_matches_sequential_reference(spark, sample_dir):
    assert_same_rows(
        file_download(spark, sample_dir), simulate_sequential_downloads(sample_dir)[0]
    )


@pytest.mark.usefixtures("as_if_large")
def test_downloaded_files_match_sequential_reference(
    spark, rough_dir, tmp_path, caplog
):
    folder = Folder(str(tmp_path / "target"))
    folder.save_all(read_input(spark, rough_dir, "landed_files"))
    host = TableHost(read_input(spark, rough_dir, "remote_files"))
    report_df = download(read_input(spark, rough_dir, "file_manifest"), host, folder)
    expected_report, expected_files = simulate_sequential_downloads(rough_dir)
    assert_same_rows(report_df, expected_report)
    assert read_files_recursively(tmp_path) == {
        f"target/{p}": data for p, data in expected_files.items()
    }
    assert "no readable ZIP" in caplog.text


def test_path_conflicts_are_resolved_in_manifest_order(spark, tmp_path):
    rng = random.Random(3)

    def random_path() -> str:
        return "/".join(rng.choices("abc", k=rng.choice([1, 2, 2, 3])))

    files = [
        make_zip(*[(random_path(), b"%d" % n) for n in range(size)])
        for size in range(6)
    ] + [b"text"]
    manifest = [
        {
            "entry_id": n,
            "file_id": str(rng.randrange(9)),
            "dest_path": f"{n % 12}/{random_path()}",
        }
        | {"do_overwrite": rng.random() < 0.3, "do_unzip": rng.random() < 0.7}
        for n in range(150)
    ]
    data_dir = write_tables(
        tmp_path,
        file_manifest=manifest,
        remote_files=[
            {"file_id": str(n), "content": file} for n, file in enumerate(files)
        ],
        landed_files=[
            {"file_path": f"{n}/{random_path()}", "content": b"old"} for n in range(6)
        ],
    )
    folder = Folder(str(tmp_path / "target"))
    folder.save_all(read_input(spark, data_dir, "landed_files"))
    host = TableHost(read_input(spark, data_dir, "remote_files"))
    expected_report, expected_files = simulate_sequential_downloads(data_dir)
    assert_same_rows(
        download(make_input_df(spark, "file_manifest", manifest), host, folder),
        expected_report,
    )
    assert read_files_recursively(tmp_path / "target") == expected_files


def test_download_retries_transient_errors_and_raises_on_persistent_errors(
    spark, tmp_path
):
    def transport(url: str):
        name = url.rpartition("/")[2]
        is_first_attempt = not (tmp_path / name).exists()
        (tmp_path / name).touch()
        body = io.BytesIO(b"who" if is_first_attempt else b"whole")
        body.length = 2 if is_first_attempt else 0
        if name == "silent":
            raise OSError("timed out")
        return 429 if name == "busy" and is_first_attempt else 200, body

    host = WebHost("https://files.example/{file_id}", Fetcher(transport, 1, 1000), 2, 0)
    folder = Folder(str(tmp_path / "target"))
    entries = [("busy", "a"), ("unneeded", "a/b"), ("unneeded", "a"), ("cut", "c")]
    manifest_df = make_manifest_df(
        spark, *[{"file_id": file, "dest_path": path} for file, path in entries]
    )
    outcomes = values(download(manifest_df, host, folder), "outcome")
    assert outcomes == ["saved", "refused", "skipped", "saved"]
    assert read_files_recursively(tmp_path / "target") == {"a": b"whole", "c": b"whole"}
    assert not (tmp_path / "unneeded").exists()
    with pytest.raises(PythonException, match="2 attempts.*timed out"):
        download(
            make_manifest_df(spark, {"file_id": "silent", "dest_path": "d"}),
            host,
            folder,
        )


def test_rerun_skips_existing_files_unless_overwrite_is_set(spark, tmp_path):
    request_log = tmp_path / "calls"

    def transport(url: str) -> tuple[int, bytes]:
        with request_log.open("a") as log:
            log.write(url.partition("=")[2] + "\n")
        return (404, b"gone") if url.endswith("lost") else (200, url.encode())

    host = WebHost("https://files.example/?id={file_id}", Fetcher(transport, 1, 1000))
    manifest_df = make_manifest_df(
        spark,
        {"file_id": "a&b", "dest_path": "once"},
        {"file_id": "fresh", "dest_path": "always", "do_overwrite": True},
        {"file_id": "lost", "dest_path": "never"},
    )
    folder = Folder(str(tmp_path / "target"))
    assert values(download(manifest_df, host, folder), "outcome") == [
        "saved",
        "saved",
        "missing",
    ]
    assert values(download(manifest_df, host, folder), "outcome") == [
        "skipped",
        "saved",
        "missing",
    ]
    assert sorted(request_log.read_text().split()) == [
        "a%26b",
        "fresh",
        "fresh",
        "lost",
        "lost",
    ]


def test_download_rejects_symlinks_and_invalid_destinations(spark, tmp_path):
    target_dir = tmp_path / "target"
    outside_dir = tmp_path / "outside"
    (target_dir / "kept").mkdir(parents=True)
    (target_dir / "kept" / "file").write_bytes(b"old")
    outside_dir.mkdir()
    (target_dir / "link").symlink_to(outside_dir)
    paths = ["link/escaped", "kept", "kept/file/below", "new/" + "long" * 99, "fine"]
    manifest_df = make_manifest_df(
        spark, *[{"file_id": "a", "dest_path": path} for path in paths]
    )
    report_df = download(
        manifest_df,
        TableHost(make_archives_df(spark, a=b"new")),
        Folder(str(target_dir)),
    )
    assert read_files_recursively(tmp_path) == {
        "target/kept/file": b"old",
        "target/fine": b"new",
    }
    assert values(report_df, "outcome") == ["refused"] * 4 + ["saved"]


def test_archive_expand_lists_members_with_checksums(spark, data_dir):
    expected = []
    for file_id, content in read_remote_files(data_dir).items():
        entries = unzipped(content)
        for entry_no, name, data in [(0, None, None)] if entries is None else entries:
            problem = (
                "bad_zip"
                if name is None
                else "unsafe_name" if is_unsafe_path(name) else None
            )
            member = {"file_id": file_id, "entry_no": entry_no, "member_name": name}
            expected.append(member | get_file_metadata(data) | {"problem": problem})
    assert_same_rows(archive_expand(spark, data_dir), expected)


def test_archive_lines_are_parsed_like_log_messages(spark, data_dir, tmp_path):
    line_metadata, messages = [], []
    for file_id, content in read_remote_files(data_dir).items():
        for entry_no, name, data in unzipped(content) or []:
            should_load = name.endswith(".jsonl") and not is_unsafe_path(name)
            for line_no, line in enumerate(data.split(b"\n") if should_load else [], 1):
                if line := line.removesuffix(b"\r"):
                    line_metadata.append(
                        {"file_id": file_id, "entry_no": entry_no, "line_no": line_no}
                    )
                    messages.append(message(len(messages), line))
    query = """-- uses: logged_markets
        SELECT * EXCLUDE (msg_partition, msg_time) FROM logged_markets"""
    log_rows = to_records(run_sql(write_tables(tmp_path, message_log=messages), query))
    expected = [line_metadata[row.pop("msg_offset")] | row for row in log_rows]
    assert_same_rows(archive_backfill(spark, data_dir), expected)


def test_large_members_are_chunked_without_data_loss(spark):
    content = b"".join(b"line %d\r\n" % line_no for line_no in range(1, 200))
    files_df = make_archives_df(spark, a=make_zip(("m.jsonl", content)))
    byte_chunks = values(read_member_parts(files_df, part_bytes=100), "content")
    assert len(byte_chunks) > 10
    assert b"".join(byte_chunks) == content
    line_chunks = values(
        read_member_lines(files_df, ".jsonl", run_bytes=100), "first_line_no", "lines"
    )
    assert all(
        lines[0] == b"line %d" % first_line_no for first_line_no, lines in line_chunks
    )
    assert [line for _, lines in line_chunks for line in lines] == content.splitlines()


def test_bounded_batches_limits_batch_bytes_for_large_input():
    rows = ({"lines": [b"x" * 1024] * 1024} for _ in range(100))
    batches = list(bounded_batches(rows, pa.schema({"lines": pa.list_(pa.binary())})))
    assert sum(map(len, batches)) == 100
    assert max(batch.nbytes for batch in batches) <= BATCH_BYTES + (1 << 20)


def test_load_archives_is_idempotent(spark, tmp_path):
    markets_table = Table(spark, tmp_path / "markets")
    error_table = Table(spark, tmp_path / "unreadable")
    valid_zip = make_zip(("m.jsonl", b"{}\n{}"))
    load_archives(
        make_archives_df(spark, a=valid_zip, cut=valid_zip[:-9]),
        markets_table,
        error_table,
    )
    load_archives(
        make_archives_df(spark, a=valid_zip, b=valid_zip, cut=valid_zip[:-9]),
        markets_table,
        error_table,
    )
    assert values(markets_table.read(), "file_id", "line_no") == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("b", 2),
    ]
    assert values(error_table.read(), "file_id") == ["cut"]
