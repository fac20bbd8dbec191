"""Skew-aware exact deduplication that runs entirely in the JVM.

A Misra-Gries sketch finds the frequent digests (heavy hitters). Their canonical rows are computed
exactly and applied with a broadcast join. All other digests are rare enough for a regular shuffle.

Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and blank
texts form one group. The canonical row of a group is the one with the most code points, with ties
broken by the smallest ``doc_id``, nulls last.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinmill.runtime import materialize_as_parquet

# Spark's limit on sketch counters, which also caps the number of broadcast rows.
MAX_COUNTERS = 1_000_000


def find_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``keep_id``, ``group_size``, a ``kept`` flag and ``text_sha256`` for each row.

    Texts are compared in full. Repeated rows each count towards ``group_size``, and all repeats of
    the canonical row are marked ``kept``. Other columns are ignored; empty input returns no rows.
    ``counters`` affects how the work is distributed, never the result.
    """
    fingerprints = materialize_as_parquet(
        docs.select(_text_digest(), _dedup_sort_key())
    )
    joined = fingerprints.join(
        F.broadcast(find_heavy_hitters(fingerprints, counters)), "digest", "left"
    )
    is_heavy_hitter = F.col("group_size").isNotNull()
    window = Window.partitionBy("digest")
    shuffled = joined.filter(~is_heavy_hitter).withColumns(
        {"winner": F.min("claim").over(window), "group_size": F.count("*").over(window)}
    )
    return shuffled.unionByName(joined.filter(is_heavy_hitter)).select(
        "claim.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("claim") == F.col("winner")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Keep exactly one row per group, even among identical rows, preserving all columns."""
    keyed = docs.select(F.struct("*").alias("row"), _text_digest(), _dedup_sort_key())
    heavy_hitters = find_heavy_hitters(
        materialize_as_parquet(keyed.drop("row")), counters
    )
    joined = keyed.join(F.broadcast(heavy_hitters), "digest", "left")
    candidates = joined.filter(F.col("claim") == F.coalesce("winner", "claim"))
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("claim"))
    return (
        candidates.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


def find_heavy_hitters(
    fingerprints: DataFrame, counters: int | None = None
) -> DataFrame:
    """Return the exact ``winner`` and ``group_size`` for at most ``counters`` frequent digests.

    ``approx_top_k`` builds a Misra-Gries sketch per task and merges them (Anderson et al., "A
    high-performance algorithm for identifying frequent items in data streams", 2017). It finds
    every digest with more than ``7 / counters`` of the rows, which by default is less than half of
    an average shuffle partition.
    """
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counters = counters or min(max(16 * n_partitions, 4096), MAX_COUNTERS)
    top_k = F.call_function(
        "approx_top_k", F.col("digest"), F.lit(counters), F.lit(counters)
    )
    candidates = (
        fingerprints.agg(top_k.alias("top")).select(F.inline("top")).filter("count > 1")
    )
    matched = fingerprints.join(
        F.broadcast(candidates), F.col("digest") == F.col("item"), "left_semi"
    )
    aggregates = F.min("claim").alias("winner"), F.count("*").alias("group_size")
    return materialize_as_parquet(matched.groupBy("digest").agg(*aggregates))


def _text_digest() -> Column:
    text = F.coalesce("text", F.lit(""))
    stripped = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), string.whitespace, text
    )
    return F.sha2(stripped, 256).alias("digest")


def _dedup_sort_key() -> Column:
    """Build a sort key that puts the canonical row of each group first."""
    neg_length = -F.coalesce(F.length("text"), F.lit(0))
    fields = (
        neg_length.alias("shortness"),
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
    )
    return F.struct(*fields).alias("claim")
