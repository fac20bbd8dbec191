"""Corpus table schemas and shared helpers for reading, partitioning and sampling."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.sources.inputs import input_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from a data folder."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and `sanitized_text` of each row."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), sanitized_text())


def assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Hash each text to a ``block`` of about ``block_bytes``; return the texts and the block count.

    The hash includes the id to avoid skew from duplicate texts or rows of the same source.
    """
    texts = select_texts(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    return (
        texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), n_blocks)),
        n_blocks,
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` is in ``fold`` of a deterministic split; null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows with non-null ids, to allow a broadcast."""
    labels_with_id = labels.filter(F.col("doc_id").isNotNull())
    return labels_with_id.orderBy(F.xxhash64("doc_id"), *labels.columns).limit(max_rows)


def exclude_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``. Rows with a null id are kept."""
    left_df = docs.alias("ours")
    right_df = rejected.select("doc_id").alias("theirs")
    return left_df.join(
        right_df, F.col("ours.doc_id") == F.col("theirs.doc_id"), "left_anti"
    )
