"""Test that sequence packing assigns every token to exactly one chunk and limits padding."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from coinmill.llm.jobs import pack_corpus
from coinmill.llm.packing import (
    assemble_sequences,
    fill_sequences,
    solve_subset_sum,
    pack_documents,
)
from tests.llm.corpora import documents, edge_case_docs, generate_prose
from tests.support import assert_same_rows, to_records

HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def group_and_assert_contiguous(
    chunks: list[dict], group_key: str, offset_key: str
) -> dict[int, list[dict]]:
    """Group chunks by document or sequence and assert each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_key]):
        assert chunk[offset_key] == sum(
            prev["length"] for prev in groups[chunk[group_key]]
        )
        groups[chunk[group_key]].append(chunk)
    return groups


@HYPOTHESIS_SETTINGS
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=4),
    st.integers(0, 60),
)
def test_subset_sum_is_optimal(counts, capacity):
    selected = solve_subset_sum(counts.items(), capacity)
    sums = (
        np.dot(list(counts), n)
        for n in product(*(range(n + 1) for n in counts.values()))
    )
    assert selected <= Counter(counts)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 70), min_size=1), st.integers(0, 5))
def test_only_last_sequence_may_exceed_max_padding(lengths, max_padding):
    sequences = list(fill_sequences([0, *accumulate(lengths)], 32, max_padding))
    positions = [
        start + n
        for chunks in sequences
        for start, length in chunks
        for n in range(length)
    ]
    assert sorted(positions) == list(range(sum(lengths)))
    sizes = [sum(length for _, length in chunks) for chunks in sequences]
    assert max(sizes) <= 32
    assert min(sizes[:-1], default=32) >= 32 - max_padding


def test_keeps_documents_whole_where_greedy_packing_would_split():
    sequences = fill_sequences(
        [0, *accumulate([5, 4, 3, 3, 3, 2])], capacity=10, max_padding=0
    )
    assert [sorted(length for _, length in chunks) for chunks in sequences] == [
        [2, 3, 5],
        [3, 3, 4],
    ]


def test_sample_is_packed_losslessly_with_high_utilization(
    spark, sample_dir, sample_docs, ids_of
):
    chunks = to_records(pack_corpus(spark, sample_dir))
    chunks_by_doc = group_and_assert_contiguous(chunks, "doc_id", "start")
    for doc_id, text in sample_docs:
        ids = np.array([*ids_of(text), 0], "<u4")
        assert sum(chunk["length"] for chunk in chunks_by_doc[doc_id]) == len(ids)
        for chunk in chunks_by_doc[doc_id]:
            chunk_tokens = ids[chunk["start"] :][: chunk["length"]]
            assert (chunk["ids_crc32"], chunk["doc_tokens"]) == (
                zlib.crc32(chunk_tokens),
                len(ids),
            )
    assert max(chunk["offset"] + chunk["length"] for chunk in chunks) == 1024
    total_capacity = 1024 * len(
        group_and_assert_contiguous(chunks, "sequence_id", "offset")
    )
    assert sum(chunk["length"] for chunk in chunks) > 0.995 * total_capacity


def test_edge_cases_and_duplicates_round_trip_through_sequences(spark, encoder, ids_of):
    docs = edge_case_docs() + [(n, generate_prose(0, 14)) for n in range(10, 400)]
    chunks, repartitioned_chunks = (
        pack_documents(
            documents(spark, docs, n_partitions), encoder, 64, 9, pool_bytes=400_000
        )
        for n_partitions in (1, 5)
    )
    assert_same_rows(repartitioned_chunks, chunks)
    token_counts = defaultdict(Counter)
    for sequence in to_records(assemble_sequences(chunks, capacity=64, pad_id=77)):
        ids = np.frombuffer(sequence["ids"], "<u4")
        *parts, padding = np.split(ids, np.cumsum(sequence["lengths"]))
        assert len(ids) == 64
        assert set(padding) <= {77}
        for doc_id, part in zip(sequence["doc_ids"], parts):
            token_counts[doc_id].update(part.tolist())
    for doc_id, text in docs:
        token_counts[doc_id].subtract([*ids_of(text), 9])
    assert not any(
        count for counts in token_counts.values() for count in counts.values()
    )


def test_empty_input_returns_no_chunks(spark, encoder):
    assert pack_documents(documents(spark, []), encoder).isEmpty()
