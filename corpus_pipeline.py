"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes the previous stage's output and the data directory containing the ``labels`` and
``benchmark`` tables. `run` materializes each stage's output in the cluster's shared storage, so
losing an executor never triggers recomputation of earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession

from coinmill.llm.corpus import read_table
from coinmill.llm.decontamination import drop_contaminated
from coinmill.llm.encoding import Encoder
from coinmill.llm.exact_dedup import drop_exact_duplicates
from coinmill.llm.jaccard_join import drop_near_duplicates
from coinmill.llm.jobs import build_packing_report
from coinmill.llm.packing import pack_documents
from coinmill.llm.toxicity import drop_toxic, learn_lexicon
from coinmill.runtime import materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels; a no-op without labels."""
    return drop_toxic(docs, learn_lexicon(docs, read_table(spark, sf_dir, "labels")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and treating null as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per cluster (5-word shingles, Jaccard >= 0.8) and all blank texts."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences; return each chunk's position and token IDs."""
    return build_packing_report(
        pack_documents(docs, Encoder(spark), capacity=1024), "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``; empty input yields no chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
