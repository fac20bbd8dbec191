"""An exact n-gram Jaccard self-join that returns connected components of similar documents.

1. Order shingles by rarity, which prunes most documents; identical sets get one representative.
2. Place sets that share a prefix shingle in a candidate group keyed by that shingle's minimum id.
3. Split candidate groups into tiles of bounded size, and join each tile with a `PrefixTree`.

Tiles are joined in two passes. The first assigns each set to at most two tiles, which connects a
near-duplicate cluster of any size in linear work. The second completes the join by comparing sets
that share a candidate group but are not yet connected. Tiles return labels, never pairs.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinmill.llm.arrays import from_binary
from coinmill.llm.corpus import exclude_ids
from coinmill.llm.prefix_tree import PrefixTree
from coinmill.llm.shingle_sets import build_shingle_sets
from coinmill.operators.graphs import connected_components
from coinmill.operators.joins import Lookup
from coinmill.runtime import materialize_as_parquet

# Fixed weight added to each set's shingle count, which bounds the number of small sets per chunk.
_SET_OVERHEAD_WEIGHT = 500


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    chunk_shingles: int = 1 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each row's ``n_shingles`` and the minimum ``doc_id`` in its connected component.

    Each set holds the distinct ``width``-word shingles of a full text, split on ASCII whitespace
    with A-Z lowercased; a shorter text is a single shingle. Sets are connected if their Jaccard
    similarity is at least ``threshold`` (inclusive). Shingles are compared by 56-bit hashes.
    ``chunk_shingles`` and ``block_bytes`` bound task memory and never affect the result.

    Null and blank texts have no shingles and use their own id as ``component_id``. Rows sharing an
    id, identical or not, form one node with the edges of all their texts. A row with a null id has
    no edges and a null component. Other columns are ignored; empty input returns no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    sets = materialize_as_parquet(build_shingle_sets(docs, width, ratio, block_bytes))
    joinable = sets.filter((F.col("n_shared") > 0) & F.col("doc_id").isNotNull())
    duplicate_edges, representatives = _deduplicate_sets(joinable.drop("shared"))
    members = materialize_as_parquet(_build_candidate_groups(representatives, ratio))

    initial_edges = _join_tiles(
        _build_ring_tiles(members, chunk_shingles), joinable, ratio
    )
    labels = Lookup(
        _label_components(initial_edges.union(duplicate_edges), "doc_id", "label"),
        ["doc_id"],
    )
    labelled = labels.join_to(members, spread_by=["anchor"], how="left")
    labelled = materialize_as_parquet(
        labelled.withColumn("label", F.coalesce("label", "doc_id"))
    )
    remaining_edges = _join_tiles(
        _build_unresolved_tiles(labelled, chunk_shingles), joinable, ratio
    )

    min_ids = _get_min_component_ids(
        labels.rows, _label_components(remaining_edges, "label", "component")
    )
    return sets.join(min_ids, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("least_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep all rows whose id is the minimum in their component, and all rows with a null id."""
    components = jaccard_components(docs, width, threshold)
    return exclude_ids(
        docs, components.filter(F.col("doc_id") != F.col("component_id"))
    )


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(node, group)`` edges for identical sets, and one representative set per group."""
    groups = sets.filter(F.col("digest").isNotNull()).groupBy("digest")
    groups = groups.agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter(
        "n > 1"
    )
    joined = Lookup(groups, ["digest"]).join_to(sets, spread_by=["doc_id"], how="left")
    is_representative = F.col("doc_id") == F.coalesce("first", "doc_id")
    joined = materialize_as_parquet(
        joined.withColumn("prefix", F.when(is_representative, F.col("prefix")))
    )
    return joined.select("doc_id", "first").dropna(), joined.filter(is_representative)


def _build_candidate_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(anchor, doc_id, weight)`` rows such that any two similar sets share an anchor."""
    prefixes = sets.select(
        "doc_id", "size", "n_shared", F.posexplode("prefix").alias("place", "shingle")
    )
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("doc_id").alias("anchor"),
        F.min("size").alias("least_size"),
        F.count("*").alias("n"),
    )
    candidates = Lookup(shingle_stats.filter("n > 1").drop("n"), ["shingle"]).join_to(
        prefixes, ["doc_id"]
    )
    # Positional filter: from the first shared shingle, enough must remain for the required overlap.
    numerator, denominator = threshold.as_integer_ratio()
    remaining = F.col("n_shared") - F.col("place")
    total_size = F.col("size") + F.col("least_size")
    return (
        candidates.filter(
            remaining * (numerator + denominator) >= total_size * numerator
        )
        .select(
            "anchor",
            "doc_id",
            (F.col("n_shared") + _SET_OVERHEAD_WEIGHT).alias("weight"),
        )
        .distinct()
    )


def _build_ring_tiles(members: DataFrame, chunk_shingles: int) -> DataFrame:
    """Assign each set to its first candidate group only, pairing adjacent chunks in a ring."""
    assignments = members.groupBy("doc_id").agg(
        F.min("anchor").alias("anchor"), F.max("weight").alias("weight")
    )
    sizes = assignments.groupBy("anchor").agg(
        F.ceil(F.sum("weight") / chunk_shingles).alias("chunks"),
        F.count("*").alias("n"),
    )
    chunk = _assign_chunk(F.col("chunks"))
    tiles = F.array_distinct(F.array(chunk, (chunk + 1) % F.col("chunks")))
    return (
        Lookup(sizes.filter("n > 1"), ["anchor"])
        .join_to(assignments, spread_by=["doc_id"])
        .select(
            "anchor", "doc_id", F.col("doc_id").alias("label"), tiles.alias("tiles")
        )
    )


def _build_unresolved_tiles(members: DataFrame, chunk_shingles: int) -> DataFrame:
    """Build tiles covering all pairs in a candidate group that have different labels.

    A tile is a pair of chunks. Chunks of the label with the largest weight are already connected,
    so they are not paired with each other.
    """
    label_weights = members.groupBy("anchor", "label").agg(
        F.sum("weight").alias("weight")
    )
    unresolved_weight = F.sum("weight") - F.max("weight")
    sizes = label_weights.groupBy("anchor").agg(
        F.max(F.struct("weight", "label"))["label"].alias("settled_label"),
        F.ceil(F.max("weight") / chunk_shingles).alias("n_settled"),
        F.ceil(unresolved_weight / chunk_shingles).alias("n_open"),
    )
    joined = Lookup(sizes.filter("n_open > 0"), ["anchor"]).join_to(
        members, spread_by=["doc_id"]
    )
    is_unresolved = F.col("label") != F.col("settled_label")
    n_unresolved = F.col("n_open")
    n_resolved = F.col("n_settled")
    chunk = F.when(is_unresolved, _assign_chunk(n_unresolved)).otherwise(
        n_unresolved + _assign_chunk(n_resolved)
    )
    n_partners = F.when(is_unresolved, n_unresolved + n_resolved).otherwise(
        n_unresolved
    )
    tiles = F.transform(
        F.array_remove(F.sequence(F.lit(0), n_partners - 1), chunk),
        lambda partner: F.greatest(chunk, partner) * n_unresolved
        + F.least(chunk, partner),
    )
    return joined.select("anchor", "doc_id", "label", tiles.alias("tiles"))


def _assign_chunk(n_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_chunks)


def _join_tiles(members: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join each tile and return ``(node, group)`` edges for the connected labels."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tree = PrefixTree(
            *from_binary(tile["shared"], np.uint64), tile["size"].to_numpy()
        )
        labels = tile["label"].to_numpy()
        merged = tree.unite(labels, threshold)
        _, first_indices = np.unique(labels, return_index=True)
        connected = first_indices[
            np.isin(merged[first_indices], merged[merged != labels])
        ]
        return pa.table({"node": labels[connected], "group": merged[connected]})

    joined = members.join(sets, "doc_id")
    tiled = joined.select(
        "anchor", F.explode("tiles").alias("tile"), "label", "size", "shared"
    )
    return tiled.groupBy("anchor", "tile").applyInArrow(
        join_tile, "node long, group long"
    )


def _label_components(edges: DataFrame, node: str, label: str) -> DataFrame:
    return connected_components(edges).toDF(node, label)


def _get_min_component_ids(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Return the minimum id (``least_id``) in each connected document's component."""
    label_mapping = Lookup(label_mapping, ["label"])
    nodes = labels.union(label_mapping.rows.select("label", "label")).distinct()
    joined = label_mapping.join_to(nodes, spread_by=["doc_id"], how="left")
    components = materialize_as_parquet(
        joined.select("doc_id", F.coalesce("component", "label").alias("name"))
    )
    min_ids = Lookup(
        components.groupBy("name").agg(F.min("doc_id").alias("least_id")), ["name"]
    )
    return min_ids.join_to(components, spread_by=["doc_id"]).drop("name")
