"""Linear algebra on sparse vectors, stored as rows of ``(id, indexes, values)``.

Spark partitions the vectors; NumPy does the arithmetic in batches or tiles of bounded size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinmill.operators.joins import HotKeys, Lookup
from coinmill.runtime import materialize

MIN_BITS = 4
# A signature has one sign bit per hyperplane, so it takes 32 bytes for a vector of any dimension.
SIGNATURE_BITS = 256


def _to_dense(
    indexes: pa.Array, values: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct indexes and a dense matrix over them; ``values`` defaults to all ones."""
    unique_indexes, columns = np.unique(
        pc.list_flatten(indexes).to_numpy(), return_inverse=True
    )
    rows = np.repeat(np.arange(len(indexes)), pc.list_value_length(indexes).to_numpy())
    matrix = np.zeros((len(indexes), len(unique_indexes)))
    matrix[rows, columns] = 1 if values is None else pc.list_flatten(values).to_numpy()
    return unique_indexes, matrix


def gram_matrix(vectors: DataFrame) -> DataFrame:
    """Sum the ``product`` of the values at each index pair ``low <= high`` over all vectors.

    The output size depends only on the number of distinct indexes.
    """

    def compute_partial_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexes, matrix = _to_dense(batch["indexes"], batch["values"])
            low, high = np.triu_indices(len(indexes))
            products = (matrix.T @ matrix)[low, high]
            yield pa.record_batch(
                {"low": indexes[low], "high": indexes[high], "product": products}
            )

    partials = vectors.drop("id").mapInArrow(
        compute_partial_products, "low int, high int, product double"
    )
    return partials.groupBy("low", "high").agg(F.sum("product").alias("product"))


@dataclass(frozen=True)
class Bands:
    """LSH banding parameters: ``count`` independent hashes of ``bits`` hyperplanes each."""

    count: int
    bits: int

    @classmethod
    def plan(
        cls, num_vectors: int, bucket_size: int, threshold: float, miss_rate: float
    ) -> "Bands":
        """Choose enough bits for ``bucket_size`` and bands for ``miss_rate`` at ``threshold``."""
        bits = max(MIN_BITS, math.ceil(math.log2(max(num_vectors / bucket_size, 1))))
        collision_probability = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(math.ceil(-math.log(miss_rate) / collision_probability), bits)


def _with_lsh_buckets(vectors: DataFrame, bands: Bands) -> DataFrame:
    """Return one ``(id, signature, bucket)`` row per vector and band."""

    @F.arrow_udf("signature array<bigint>, buckets array<bigint>")
    def compute_hashes(indexes: pa.Array, values: pa.Array) -> pa.Array:
        unique_indexes, matrix = _to_dense(indexes, values)
        # Seeding by index gives every task the same hyperplanes without broadcasting them.
        rngs = (np.random.default_rng(int(index) % 2**32) for index in unique_indexes)
        num_planes = SIGNATURE_BITS + bands.count * bands.bits
        sign_bits = (
            matrix @ np.array([rng.standard_normal(num_planes) for rng in rngs]) > 0
        )
        signatures = np.packbits(sign_bits[:, :SIGNATURE_BITS], axis=1).view(np.int64)
        band_bits = sign_bits[:, SIGNATURE_BITS:].reshape(
            len(matrix), bands.count, bands.bits
        )
        bucket_ids = band_bits @ (1 << np.arange(bands.bits)) + (
            np.arange(bands.count) << bands.bits
        )
        columns = [
            pa.array(list(rows), pa.list_(pa.int64()))
            for rows in (signatures, bucket_ids)
        ]
        return pa.StructArray.from_arrays(columns, ["signature", "buckets"])

    hashed = materialize(
        vectors.select("id", compute_hashes("indexes", "values").alias("hashes"))
    )
    return hashed.select(
        "id", "hashes.signature", F.explode("hashes.buckets").alias("bucket")
    )


def _split_oversized_buckets(members: DataFrame, bucket_size: int) -> DataFrame:
    """Split oversized buckets into shards and replicate each row to every pair with its shard."""
    shard_counts = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / bucket_size).alias("shards")
    )
    oversized = Lookup(shard_counts.filter(F.col("shards") > 1), ["bucket"])
    return (
        oversized.join_to(members, spread_by=["id"], how="left")
        .fillna({"shards": 1})
        .withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .withColumns(
            {"low": F.least("shard", "partner"), "high": F.greatest("shard", "partner")}
        )
    )


def find_similar_pairs(
    vectors: DataFrame,
    threshold: float,
    miss_rate: float = 0.01,
    bucket_size: int = 500,
) -> DataFrame:
    """Find vector pairs with cosine similarity of at least ``threshold``, without a cross join.

    Uses random-hyperplane locality-sensitive hashing (Charikar, "Similarity estimation techniques
    from rounding algorithms", 2002). Only ids and short signatures are shuffled to the LSH buckets.
    Full vectors are joined back for pairs whose signatures are close in Hamming distance.

    Vectors must be non-zero. Each pair is returned once, as ``id_a < id_b``, with its exact
    ``similarity`` and ``shared`` index count. The false negative rate is at most ``miss_rate``.
    """
    # Allow 3.5 standard deviations above the expected Hamming distance at the threshold.
    p_flip = math.acos(threshold) / math.pi
    max_distance = SIGNATURE_BITS * p_flip + 3.5 * math.sqrt(
        SIGNATURE_BITS * p_flip * (1 - p_flip)
    )

    def find_candidates(tile: pa.Table) -> pa.Table:
        signatures = (
            pc.list_flatten(tile["signature"])
            .to_numpy()
            .view(np.uint64)
            .reshape(len(tile), -1)
        )
        shards = tile["shard"].to_numpy()
        left, right = (
            np.flatnonzero(shards == tile[side].to_numpy()) for side in ("low", "high")
        )
        is_close = (
            np.bitwise_count(signatures[left, None] ^ signatures[right]).sum(axis=2)
            <= max_distance
        )
        rows, columns = np.nonzero(
            np.triu(is_close, 1) if np.array_equal(left, right) else is_close
        )
        return pa.table(
            {"a": tile["id"].take(left[rows]), "b": tile["id"].take(right[columns])}
        )

    vectors = materialize(vectors)
    bands = Bands.plan(vectors.count(), bucket_size // 2, threshold, miss_rate)
    tiles = _split_oversized_buckets(
        _with_lsh_buckets(vectors, bands), bucket_size
    ).groupBy("bucket", "low", "high")
    pair_ids = F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b")
    candidates = materialize(
        tiles.applyInArrow(find_candidates, "a string, b string")
        .select(*pair_ids)
        .distinct()
    )
    return _with_cosine_similarity(candidates, vectors).filter(
        F.col("similarity") >= threshold
    )


def _with_cosine_similarity(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    norm = F.sqrt(sum_array(F.transform("values", lambda value: value * value)))
    vector_maps = vectors.select("id", F.map_from_arrays("indexes", "values"), norm)
    joined = pairs
    for side in "ab":
        side_vectors = vector_maps.toDF(f"id_{side}", side, f"length_{side}")
        joined = HotKeys(pairs, [f"id_{side}"]).join(
            joined, side_vectors, spread_by=pairs.columns
        )
    products = F.array_compact(
        F.map_values(F.map_zip_with("a", "b", lambda _, a, b: a * b))
    )
    cosine = F.least(
        sum_array(products) / F.col("length_a") / F.col("length_b"), F.lit(1.0)
    )
    shared_count = F.size(products).alias("shared")
    return joined.select("id_a", "id_b", cosine.alias("similarity"), shared_count)
