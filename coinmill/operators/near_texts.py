"""Fuzzy matching of strings at edit distance 1, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinmill.operators.joins import salted_join
from coinmill.runtime import materialize


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return each unordered pair ``(text, other)`` of distinct ``text`` values at edit distance 1.

    Two strings differ by a substitution if deleting the same position from both makes them equal,
    and by an insertion if one deletion turns the longer into the shorter. The join is therefore on
    hashes of single-character deletions. Only true pairs and hash collisions become candidates, and
    the strings themselves are not shuffled during candidate generation.
    """
    texts = materialize(
        texts.select("text", F.monotonically_increasing_id().alias("id"))
    )
    text, position = F.col("text"), F.col("place")
    deletion_variant = F.concat(
        F.left(text, position - 1), F.substr(text, position + 1)
    )
    deletions = materialize(
        texts.filter(text != "")
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.length(text))))
        .select("id", "place", F.xxhash64(deletion_variant).alias("rest"))
    )
    other_deletions = deletions.withColumnRenamed("id", "other_id")
    matches = salted_join(
        deletions, other_deletions, ["place", "rest"], spread_by=["id"]
    )
    substitutions = matches.filter(F.col("id") < F.col("other_id"))
    text_hashes = texts.select(
        F.col("id").alias("other_id"), F.xxhash64(text).alias("rest")
    )
    insertions = deletions.join(text_hashes, "rest")
    candidates = substitutions.select("id", "other_id").union(
        insertions.select("id", "other_id")
    )
    return (
        candidates.distinct()
        .join(texts, "id")
        .join(texts.toDF("other", "other_id"), "other_id")
        .filter(F.levenshtein("text", "other", threshold=1) == 1)
        .select("text", "other")
    )
