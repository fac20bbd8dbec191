"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles. A document containing the window contains all
of them, so a single prefix token suffices as the join key: the shingle that is rarest in the
corpus. Length and positional filters then locate the candidate span, which is verified by exact
word comparison. Documents are scanned twice and never shuffled.

Text is split into words on non-alphanumeric ASCII characters, and A-Z is lowercased.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from coinmill.llm.arrays import slice_text_batches
from coinmill.llm.bloom import BloomFilter
from coinmill.llm.corpus import select_texts, sanitized_text, exclude_ids
from coinmill.llm.words import BY_PUNCTUATION, Words
from coinmill.operators.joins import Lookup
from coinmill.runtime import materialize_as_parquet

_LONG, _TEXT = pa.int64(), pa.string()
_WINDOW_SCHEMA = pa.schema(
    {"item_id": _TEXT, "passage": _TEXT, "width": _LONG, "shingles": pa.list_(_LONG)}
)
_PROBE_TYPE = pa.struct(
    {"shingle": _LONG, "position": _LONG, "lead": _LONG, "context": _TEXT}
)
_PROBE_RESULT_SCHEMA = pa.schema(
    {"doc_id": _LONG, "n_words": _LONG, "probes": pa.list_(_PROBE_TYPE)}
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """Find windows of the ``(item_id, text)`` benchmark items in each row of ``docs``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Returns ``n_words``, the word ``spans`` of all matches, the number of words they cover
    (``n_hit``), and the distinct ``item_ids``, sorted as strings.

    Null and empty texts in either input have no words, and long texts are not truncated. Duplicate
    documents are each reported, and duplicate items count once. An item with a null id still
    matches but is not listed. Other columns are ignored; an empty benchmark matches nothing.
    """
    windows = _build_windows(benchmark, window_words, shingle_words)
    widths = windows.agg(F.collect_set(F.least("width", F.lit(shingle_words)))).first()[
        0
    ]
    texts = select_texts(docs)
    prefixes = Lookup(_with_rarest_shingle(windows, texts, widths), ["shingle"])

    probe = partial(_probe, BloomFilter(prefixes.rows, "shingle"), widths, window_words)
    probed = texts.mapInArrow(probe, from_arrow_schema(_PROBE_RESULT_SCHEMA))
    probed = materialize_as_parquet(
        probed.withColumn("row", F.monotonically_increasing_id())
    )
    candidates = prefixes.join_to(
        probed.select("row", "n_words", F.inline("probes")),
        spread_by=["row", "position"],
    )

    start = F.col("position") - F.col("offset")
    in_bounds = (start >= 0) & (start + F.col("width") <= F.col("n_words"))
    span_words = F.slice(
        F.split("context", " "), F.col("lead") - F.col("offset") + 1, F.col("width")
    )
    span = F.struct(start.alias("start"), (start + F.col("width")).alias("end"))
    matches = (
        candidates.where(
            F.when(in_bounds, F.array_join(span_words, " ") == F.col("passage"))
        )
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_set(span)).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
                "item_ids"
            ),
        )
    )
    empty_defaults = {
        name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")
    }
    return (
        probed.join(matches, "row", "left")
        .withColumns(empty_defaults)
        .select(
            "doc_id",
            "n_words",
            _count_covered_positions("spans").alias("n_hit"),
            "spans",
            "item_ids",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop documents that contain a benchmark window.

    Rows sharing an id are dropped together; rows with a null id are kept.
    """
    return exclude_ids(
        docs, find_benchmark_matches(docs, benchmark, window_words).where("n_hit > 0")
    )


def _build_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return each distinct window's ``passage``, ``width`` in words, shingles and item ids."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 1 << 18):
            words = Words(batch["text"], BY_PUNCTUATION)
            shingles_by_width = {
                width: words.shingles(width) for width in range(1, shingle_words + 1)
            }
            rows = []
            for item_idx in np.flatnonzero(words.counts):
                item_id = batch["item_id"][item_idx].as_py()
                item_offset = words.offsets[item_idx]
                width = min(int(words.counts[item_idx]), window_words)
                shingles, offsets = shingles_by_width[min(width, shingle_words)]
                item_shingles = shingles[
                    offsets[item_idx] : offsets[item_idx + 1]
                ].view(np.int64)
                for start in range(words.counts[item_idx] - width + 1):
                    passage = words.spelled(
                        item_offset + start, item_offset + start + width
                    )
                    window = item_shingles[
                        start : start + max(width - shingle_words, 0) + 1
                    ]
                    rows.append(
                        {
                            "item_id": item_id,
                            "passage": passage,
                            "width": width,
                            "shingles": window,
                        }
                    )
            yield pa.RecordBatch.from_pylist(rows, _WINDOW_SCHEMA)

    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), sanitized_text()
    )
    windows = items.mapInArrow(extract_windows, from_arrow_schema(_WINDOW_SCHEMA))
    grouped = windows.groupBy("passage", "width", "shingles")
    return materialize_as_parquet(grouped.agg(F.collect_set("item_id").alias("items")))


def _with_rarest_shingle(
    windows: DataFrame, texts: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Add each window's ``shingle`` with the lowest corpus frequency, and its ``offset``."""
    exploded = windows.select("*", F.posexplode("shingles").alias("offset", "shingle"))
    bloom = BloomFilter(exploded, "shingle")

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words(batch["text"], BY_PUNCTUATION)
            for shingles, _ in map(words.shingles, widths):
                matched, counts = np.unique(
                    shingles[bloom.admits(shingles)], return_counts=True
                )
                yield pa.record_batch(
                    {"shingle": matched.view(np.int64), "count": counts}
                )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, count long"
    )
    frequencies = Lookup(
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count")),
        ["shingle"],
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), "shingle", "offset")
    return (
        frequencies.join_to(exploded, spread_by=["passage"], how="left")
        .groupBy("passage", "width", "items")
        .agg(F.min(sort_key).alias("rarest"))
        .select("passage", "width", "items", "rarest.shingle", "rarest.offset")
    )


def _probe(
    prefix_filter: BloomFilter,
    widths: Sequence[int],
    window_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's candidate prefix positions, with enough context to verify a window."""
    for batch in slice_text_batches(batches):
        words = Words(batch["text"], BY_PUNCTUATION)
        probes = [[] for _ in range(batch.num_rows)]
        for width in widths:
            shingles, offsets = words.shingles(width)
            hits = np.flatnonzero(prefix_filter.admits(shingles))
            doc_indices = np.searchsorted(offsets, hits, "right") - 1
            candidates = zip(
                doc_indices, hits - offsets[doc_indices], shingles[hits].view(np.int64)
            )
            for doc_idx, position, shingle in candidates:
                n_before = min(position, window_words - width)
                word_idx = words.offsets[doc_idx] + position
                end = min(word_idx + window_words, words.offsets[doc_idx + 1])
                probes[doc_idx].append(
                    (
                        shingle,
                        position,
                        n_before,
                        words.spelled(word_idx - n_before, end),
                    )
                )
        yield pa.record_batch(
            [batch["doc_id"], words.counts, probes], schema=_PROBE_RESULT_SCHEMA
        )


def _count_covered_positions(spans_col: str) -> Column:
    """Count the positions covered by at least one span. The spans must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        added = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct((acc["total"] + added).alias("total"), max_end.alias("reach"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans_col, F.struct(zero.alias("total"), zero.alias("reach")), merge_span
    )["total"]
