"""Test that shards are balanced and that rebalancing limits data movement."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from coinmill.llm.jobs import assign_shards
from coinmill.llm.sharding import SlotMapStore, rebalance, shard_records, write_shards
from tests.llm.corpora import documents, edge_case_docs
from tests.support import assert_same_rows, to_records, values


def assert_contiguous_positions(
    rows: list[dict], position_key: str = "position"
) -> None:
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row["shard"]].append(row[position_key])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def shard_bytes(rows: list[dict]) -> Counter:
    return Counter(row["shard"] for row in rows for _ in range(len(row["text"]) + 16))


def test_sample_is_assigned_to_balanced_shards(spark, sample_dir, sample_docs):
    rows = to_records(assign_shards(spark, sample_dir))
    actual = sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
    encoded = [(doc_id, text.encode()) for doc_id, text in sample_docs]
    assert actual == sorted(
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert_contiguous_positions(rows, "slot")
    sizes = np.bincount([row["shard"] for row in rows], [row["size"] for row in rows])
    assert len(sizes) == 40
    assert sizes.max() < 1.02 * sizes.min()


def test_adding_shard_moves_only_proportional_share_of_data(spark, tmp_path):
    docs = documents(
        spark, [(n, "copy" if n % 3 else "a" * (n % 200)) for n in range(6000)]
    )
    map_store = SlotMapStore(spark, tmp_path, n_slots=1024)
    before, rerun, after = (
        to_records(shard_records(docs, map_store, n)) for n in (10, 10, 11)
    )
    assert [rows[0]["map_version"] for rows in (before, rerun, after)] == [1, 1, 2]
    assert_same_rows(rerun, before)
    assert_contiguous_positions(after)
    sizes = shard_bytes(after)
    assert max(sizes.values()) < 1.02 * min(sizes.values())

    old_shard_by_doc = {row["doc_id"]: row["shard"] for row in before}
    moved = [row for row in after if row["shard"] != old_shard_by_doc[row["doc_id"]]]
    assert shard_bytes(moved).total() < 1.15 * sizes.total() / 11
    assert {row["virtual_slot"] for row in moved} == set(
        values(map_store.moves(1, 2), "virtual_slot")
    )
    assert set(map_store.load(1)) == set(range(10))


def test_rebalances_after_shard_removal_and_slot_growth():
    sizes = np.random.default_rng(0).integers(1, 100, 2000)
    initial_map = rebalance(np.full(2000, -1), sizes, 8)
    scaled_down_map = rebalance(initial_map, sizes, 7)
    assert (scaled_down_map == initial_map)[initial_map < 7].all()
    skewed_sizes = np.where(scaled_down_map == 0, 3 * sizes, sizes)
    loads = np.bincount(rebalance(scaled_down_map, skewed_sizes, 7), skewed_sizes)
    assert loads.max() < 1.02 * loads.min()


def test_all_edge_cases_are_sharded_and_written(spark, tmp_path):
    docs = documents(spark, edge_case_docs())
    sharded = shard_records(docs, SlotMapStore(spark, tmp_path / "maps"), n_shards=3)
    assert_contiguous_positions(to_records(sharded))
    write_shards(sharded, str(tmp_path / "shards"))
    expected = docs.drop("shard", "position")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(expected.columns), expected
    )


def test_empty_input_still_creates_slot_map(spark, tmp_path):
    map_store = SlotMapStore(spark, tmp_path, n_slots=4)
    assert shard_records(documents(spark, []), map_store, n_shards=2).isEmpty()
    assert map_store.load(1).tolist() == [0, 1, 0, 1]
    with pytest.raises(ValueError, match="4 slots"):
        SlotMapStore(spark, tmp_path, n_slots=8).load(1)
