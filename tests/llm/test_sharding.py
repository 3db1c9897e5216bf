"""Tests for hash-tree sharding: load balance and bounded data movement on rebalancing."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from kilowatch.llm import sharding
from kilowatch.llm.arrays import mix64
from kilowatch.llm.sharding import ShardTree, assign_shards, assign_slots, write_shards
from kilowatch.workspace import materialize
from tests.llm.corpora import assert_passed_through, documents, make_edge_case_rows

KEYS = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
WEST = {"c": {4: 2.0, 5: 0.0}, "d": {6: 1.0}}


def make_shard_tree(first_shard_weight: float) -> ShardTree:
    return ShardTree(
        {
            "east": {"a": {0: first_shard_weight, 1: 3.0}, "b": {2: 1.0, 3: 2.0}},
            "west": WEST,
        }
    )


def test_shard_sizes_are_proportional_to_weights():
    assert np.bincount(make_shard_tree(1).place(KEYS)) / len(KEYS) == pytest.approx(
        [0.1, 0.3, 0.1, 0.2, 0.2, 0, 0.1], abs=0.005
    )


def test_rows_move_only_to_subtrees_with_increased_weight():
    before = make_shard_tree(1).place(KEYS)
    after = make_shard_tree(4).place(KEYS)
    moves = set(zip(before[before != after].tolist(), after[before != after].tolist()))
    assert {new for _, new in moves} <= {0, 1, 2, 3}
    assert {move for move in moves if move[0] < 4} == {
        (1, 0),
        (2, 0),
        (2, 1),
        (3, 0),
        (3, 1),
    }


@pytest.mark.parametrize("shards", [1, 2, 7, 16, 17, 31, 32, 33])
def test_adding_shard_preserves_balance_and_moves_rows_only_to_new_shard(shards):
    before, after = (
        ShardTree.regular(n_shards).place(KEYS) for n_shards in (shards, shards + 1)
    )
    assert set(after[before != after]) == {shards}
    assert np.bincount(after) / len(KEYS) == pytest.approx(
        [1 / (shards + 1)] * (shards + 1), rel=0.07
    )


def test_reweighting_with_vacant_shards_moves_no_rows_within_unchanged_subtrees():
    regular_tree = ShardTree.regular(16)
    reweighted_tree = ShardTree.regular(16)
    reweighted_tree.regions["region0"]["rack0"][0] = 2.0
    before = regular_tree.place(KEYS)
    after = reweighted_tree.place(KEYS)
    locations = regular_tree.locations()
    moves = set(zip(before[before != after].tolist(), after[before != after].tolist()))
    assert all(
        old != 0
        and (locations[old][0] != locations[new][0] or locations[new] == locations[0])
        for old, new in moves
    )
    assert np.bincount(after) / len(KEYS) == pytest.approx(
        [2 / 17] + [1 / 17] * 15, rel=0.05
    )


def test_placement_matches_per_key_tree_traversal():
    tree = ShardTree.regular(37)

    def sum_weights(node) -> float:
        return sum(map(sum_weights, node.values())) if isinstance(node, dict) else node

    def find_shard(key: int) -> int:
        visits = Counter()

        def compute_arrival_time(path: str) -> float:
            hashes = (
                mix64(
                    np.array(
                        [key ^ xxhash.xxh3_64_intdigest(f"{i}{path}".encode())],
                        np.uint64,
                    )
                ).item()
                for i in range(visits[path] + 1)
            )
            return -sum(math.log(((value >> 11) + 0.5) / 2**53) for value in hashes)

        while True:
            node, path = tree.regions, ""
            while isinstance(node, dict):
                name = min(
                    node,
                    key=lambda child: compute_arrival_time(f"{path}/{child}")
                    / sum_weights(node[child]),
                )
                node, path = node[name], f"{path}/{name}"
                visits[path] += 1
            if name not in tree.vacant:
                return name

    assert tree.place(KEYS[:500]).tolist() == list(map(find_shard, KEYS[:500].tolist()))


def test_invalid_trees_raise_value_error():
    for build_tree in (
        lambda: ShardTree.regular(0),
        lambda: ShardTree({"x": {"a": {0: 1}, "b": {0: 1}}}),
    ):
        with pytest.raises(ValueError):
            build_tree()


def test_slots_are_contiguous_and_written_in_order(spark, tmp_path):
    rows = (
        [(doc_id, "text") for doc_id in range(500)]
        + [(None, f"text {i}") for i in range(250)]
        + make_edge_case_rows(random.Random(0))
    )
    result = assign_slots(assign_shards(documents(spark, rows), ShardTree.regular(4)))
    sharded_rows = result.collect()
    slots_by_shard = defaultdict(list)
    locations_by_doc = defaultdict(set)
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
        locations_by_doc[row.doc_id].add((row.region, row.rack, row.shard))
    assert len(sharded_rows) == len(rows) and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(locations) == 1 for locations in locations_by_doc.values())
    assert_passed_through(result)

    reordered_result = assign_slots(
        assign_shards(documents(spark, rows[::-1]).repartition(3), ShardTree.regular(4))
    )
    assert Counter(reordered_result.collect()) == Counter(sharded_rows)

    write_shards(result, str(tmp_path / "shards"), rows_per_file=50)
    slots_per_file = [
        pq.ParquetFile(path).read(["slot"])["slot"].to_pylist()
        for path in tmp_path.glob("shards/region=*/rack=*/shard=*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == len(rows) and all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )


def test_splitting_skewed_keys_into_chunks_preserves_slots(spark, monkeypatch):
    rows = (
        [(doc_id, "text") for doc_id in range(2000)]
        + [(None, None)] * 1200
        + [(7, "again")] * 300
        + [(8, "twice")] * 2
    )
    sharded_df = assign_shards(
        documents(spark, rows).repartition(3), ShardTree.regular(2)
    )
    expected = assign_slots(sharded_df).collect()
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(sharding, "materialize", materialize_spy)
    assert Counter(assign_slots(sharded_df, lot_rows=50).collect()) == Counter(expected)
    for shard, shard_size in Counter(row.shard for row in expected).items():
        chunk_offsets = sorted(
            row.start for row in materialized_dfs[0].collect() if row.shard == shard
        )
        assert np.diff([*chunk_offsets, shard_size]).max() <= 50


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_slots(
            assign_shards(documents(spark, []), ShardTree.regular(4))
        ).collect()
        == []
    )
