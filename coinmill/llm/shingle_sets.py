"""Build per-document shingle sets, globally ordered by document frequency.

This avoids broadcasting a frequency table. Each block of documents sends its distinct shingles to
their hash buckets, and each bucket responds with one byte per shingle, in request order.
"""

import hashlib
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coinmill.llm.arrays import (
    assign_buckets,
    distinct,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    stable_argsort,
    to_binary,
)
from coinmill.llm.corpus import assign_blocks
from coinmill.llm.words import Words, hash_sequences

_REQUEST_SCHEMA = "bucket long, sender long, keys binary, counts binary"
_RESPONSE_SCHEMA = "bucket long, sender long, levels binary"
_SET_SCHEMA = "doc_id long, size long, n_shared long, shared binary, prefix array<long>, digest binary"


def build_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return each row's shingle set ``size`` and the fields for a similarity join at ``threshold``.

    ``shared`` holds the ``n_shared`` shingles that also occur in other documents, rarest first, as
    64-bit keys. ``prefix`` is used for prefix filtering: similar sets share at least one prefix
    key. Both are empty if the set has too many unique shingles to match any other set. Identical
    sets have the same ``digest``, which is null if the set cannot have an exact duplicate.
    """
    texts, n_buckets = assign_blocks(docs, block_bytes)

    def build_requests(block: pa.Table) -> pa.Table:
        shingles, _ = _build_postings(block["text"], width)
        posting_offsets = run_offsets(shingles)
        shingles = shingles[posting_offsets[:-1]]
        buckets = assign_buckets(shingles, n_buckets)
        bucket_offsets = run_offsets(buckets)
        return pa.table(
            {
                "bucket": buckets[bucket_offsets[:-1]],
                "sender": pa.repeat(block["block"][0], len(bucket_offsets) - 1),
                # 32-bit key collisions and capped counts alter the order, but equally for all sets.
                "keys": to_binary(shingles.astype(np.uint32), bucket_offsets),
                "counts": to_binary(
                    np.diff(posting_offsets).clip(max=255).astype(np.uint8),
                    bucket_offsets,
                ),
            }
        )

    def build_sets(block: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, doc_indices = _build_postings(block["text"], width)
        levels, _ = from_binary(responses.sort_by("bucket")["levels"], np.uint8)
        levels = np.repeat(levels, np.diff(run_offsets(shingles)))
        return _build_set_table(
            block["doc_id"], shingles, doc_indices, levels, threshold
        )

    requests = texts.groupBy("block").applyInArrow(build_requests, _REQUEST_SCHEMA)
    responses = requests.groupBy("bucket").applyInArrow(
        _compute_frequency_levels, _RESPONSE_SCHEMA
    )
    return (
        texts.groupBy("block")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(build_sets, _SET_SCHEMA)
    )


def _build_postings(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, document index) pairs, sorted by hash."""
    words = Words(texts)
    shingles, offsets = words.shingles(width)
    postings = [(shingles, offsets_to_row_indices(offsets))]
    for length in range(1, width):
        short_docs = np.flatnonzero(words.counts == length)
        columns = [
            words.hashes[words.offsets[short_docs] + position]
            for position in range(length)
        ]
        postings.append((hash_sequences(columns), short_docs))
    shingles, doc_indices = map(np.concatenate, zip(*postings))
    order = stable_argsort(shingles)
    unique_indices = order[run_offsets(shingles[order], doc_indices[order])[:-1]]
    return shingles[unique_indices], doc_indices[unique_indices]


def _compute_frequency_levels(requests: pa.Table) -> pa.Table:
    """Compute each requested shingle's log-scaled document frequency (0 for a single document)."""
    keys, offsets = from_binary(requests["keys"], np.uint32)
    counts, _ = from_binary(requests["counts"], np.uint8)
    _, inverse = distinct(keys)
    levels = np.ceil(2 * np.log2(np.bincount(inverse, counts))).astype(np.uint8)
    encoded_levels = to_binary(levels[inverse], offsets)
    return requests.select(["bucket", "sender"]).append_column("levels", encoded_levels)


def _build_set_table(
    doc_ids: pa.ChunkedArray,
    shingles: np.ndarray,
    doc_indices: np.ndarray,
    levels: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    sizes = np.bincount(doc_indices, minlength=len(doc_ids))
    n_shared = np.bincount(doc_indices[levels > 0], minlength=len(doc_ids))
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    n_prefix = np.maximum(n_shared - min_overlap + 1, 0)
    n_shared[n_prefix == 0] = 0

    keep_mask = (levels > 0) & (n_prefix > 0)[doc_indices]
    keys = levels[keep_mask].astype(np.uint64) << 56 | shingles[keep_mask] >> 8
    keys = keys[np.lexsort((keys, doc_indices[keep_mask]))]
    offsets = lengths_to_offsets(n_shared)
    prefixes = keys[concat_ranges(offsets[:-1], n_prefix)].view(np.int64)
    digests = [
        (
            hashlib.sha256(keys[start:end]).digest()[:16]
            if 0 < size == end - start
            else None
        )
        for (start, end), size in zip(pairwise(offsets), sizes)
    ]
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "n_shared": n_shared,
            "shared": to_binary(keys, offsets),
            "prefix": pa.ListArray.from_arrays(
                lengths_to_offsets(n_prefix).astype(np.int32), prefixes
            ),
            "digest": pa.array(digests, pa.binary()),
        }
    )
