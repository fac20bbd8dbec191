"""Approximate search for pairs of coins with correlated returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.operators.history import build_return_vectors
from coinmill.operators.vectors import find_similar_pairs
from coinmill.registry import job
from coinmill.sources.inputs import read_input

MIN_RETURNS = 30
# False negative rate at the similarity threshold; it is much lower for more similar pairs.
MISS_RATE = 0.05


def find_comoving_pairs(history: DataFrame, min_similarity: float = 0.75) -> DataFrame:
    """Find coin pairs whose daily log returns have a cosine similarity of at least ``min_similarity``.

    The search is approximate and may miss a small fraction of pairs.
    """
    has_nonzero_return = F.exists("values", lambda value: value != 0)
    vectors = build_return_vectors(history, MIN_RETURNS).filter(has_nonzero_return)
    pairs = find_similar_pairs(vectors, min_similarity, MISS_RATE)
    return pairs.toDF("gecko_id_a", "gecko_id_b", "similarity", "shared_days")


@job
def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins with correlated returns, such as bridged tokens and their underlying assets."""
    return find_comoving_pairs(read_input(spark, data_dir, "market_history"))
