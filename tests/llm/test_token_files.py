"""Test that Arrow token files round-trip exactly, both by document and by sequence."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from coinmill.llm.jobs import build_token_file_index
from coinmill.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpora import documents, edge_case_docs, generate_prose
from tests.support import assert_same_rows, to_records, values


def test_sample_round_trips_in_doc_id_order(spark, sample_dir, sample_docs, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(sample_docs):
        ids = np.array([*ids_of(text), 2], "<u4")
        token_span = {"start": start, "n_tokens": len(ids)}
        expected.append({"doc_id": doc_id, **token_span, "ids_crc32": zlib.crc32(ids)})
        start += len(ids)
    assert_same_rows(build_token_file_index(spark, sample_dir), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_cases_round_trip_with_small_batches_and_many_files(
    spark, tmp_path, encoder, ids_of, end_id
):
    docs = [*edge_case_docs(), (8, "# the end id is also the id of #")]
    write_token_files(
        documents(spark, docs), str(tmp_path), encoder, end_id, 16, batch_rows=64
    )
    stored = to_records(read_token_files(spark, str(tmp_path)).orderBy("start"))
    assert [row["start"] for row in stored] == [
        0,
        *np.cumsum([r["n_tokens"] for r in stored[:-1]]),
    ]
    non_null_doc_ids = sorted(doc_id for doc_id, _ in docs if doc_id is not None)
    assert [row["doc_id"] for row in stored] == [None, None, *non_null_doc_ids]
    assert_same_rows(
        [{"doc_id": row["doc_id"], "ids": row["ids"]} for row in stored],
        [
            {"doc_id": i, "ids": np.array([*ids_of(t), end_id], "<u4").tobytes()}
            for i, t in docs
        ],
    )


def test_sequences_are_zero_copy_views_of_memory_mapped_file(
    spark, tmp_path, encoder, ids_of
):
    docs = [(n, generate_prose(n, 25)) for n in range(9)]
    manifest = write_token_files(
        documents(spark, docs), str(tmp_path), encoder, 2, 31, 4, pad_id=5
    )
    [filename] = values(manifest, "file")
    allocated_before = pa.total_allocated_bytes()
    sequences = list(TokenFile(str(tmp_path / filename)))
    assert pa.total_allocated_bytes() <= allocated_before
    assert all(ids.dtype == np.uint16 and not ids.flags.owndata for ids, _ in sequences)

    expected_tokens = [token for _, text in docs for token in [*ids_of(text), 2]]
    n_padding = -len(expected_tokens) % 31
    assert [token for ids, _ in sequences for token in ids] == expected_tokens + [
        5
    ] * n_padding
    mask_bits = [bit for _, mask in sequences for bit in mask.to_pylist()]
    assert mask_bits == [True] * len(expected_tokens) + [False] * n_padding


def test_empty_input_writes_no_files_and_reused_output_dir_raises(
    spark, tmp_path, encoder
):
    assert write_token_files(
        documents(spark, []), str(tmp_path), encoder, end_id=2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), encoder, end_id=2)
