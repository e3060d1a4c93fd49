"""Tests for weighted hash tree sharding: key distribution, rebalancing, slot assignment and file output."""

import json
import math
from collections import Counter
from dataclasses import replace

import pytest
import xxhash

from curbside.llm.sharding import (
    Shard,
    ShardTree,
    assign_slots,
    find_reassigned_rows,
    write_shards,
)
from curbside.operators.frames import local_frame
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows

NUM_KEYS = 30_000
WEIGHTED_SHARD_TREE = ShardTree(
    [
        Shard(7, "a", "x", 1),
        Shard(3, "a", "x", 3),
        Shard(5, "a", "y", 0),
        Shard(9, "b", "x", 6),
    ]
)


def reference_shard(tree: ShardTree, key: int) -> int:
    weights_by_path = {
        (shard.region, shard.rack, shard.number): shard.weight
        for shard in tree.shards
        if shard.weight
    }
    selected_path = ()

    def compute_rendezvous_score(node: tuple) -> float:
        hash_value = xxhash.xxh64_intdigest(
            json.dumps(node).encode(), xxhash.xxh64_intdigest(str(key).encode(), 42)
        )
        return -math.log(((hash_value >> 12) + 0.5) / 2**52) / sum(
            w for path, w in weights_by_path.items() if path[: len(node)] == node
        )

    for depth in range(3):
        selected_path = min(
            {
                path[: depth + 1]
                for path in weights_by_path
                if path[:depth] == selected_path
            },
            key=compute_rendezvous_score,
        )
    return selected_path[-1]


def moves(spark, old_tree: ShardTree, new_tree: ShardTree) -> Counter:
    return Counter(
        collect_sorted_rows(
            find_reassigned_rows(spark.range(NUM_KEYS), old_tree, new_tree, "id").drop(
                "id"
            )
        )
    )


def test_shard_assignment_matches_reference_and_is_proportional_to_weights(spark):
    assignments = collect_sorted_rows(
        spark.range(NUM_KEYS).select("id", WEIGHTED_SHARD_TREE.shard_of("id"))
    )
    assert assignments[:300] == [
        (key, reference_shard(WEIGHTED_SHARD_TREE, key)) for key in range(300)
    ]
    fractions = {
        shard: count / NUM_KEYS
        for shard, count in Counter(shard for _, shard in assignments).items()
    }
    assert fractions == pytest.approx({7: 0.1, 3: 0.3, 9: 0.6}, abs=0.01)


def test_adding_shard_in_new_region_moves_keys_only_to_that_shard(spark):
    reassignments = moves(spark, ShardTree.regular(8), ShardTree.regular(9))
    assert {new_shard for _, new_shard in reassignments} == {8}
    assert reassignments.total() / NUM_KEYS == pytest.approx(1 / 9, abs=0.01)


def test_rebalancing_moves_keys_only_to_reweighted_subtrees(spark):
    tree = ShardTree.regular(12)

    def reweight_tree(weights: dict) -> ShardTree:
        return ShardTree(
            [
                replace(shard, weight=weights.get(shard.number, 1))
                for shard in tree.shards
            ]
        )

    assert set(moves(spark, tree, reweight_tree({0: 0.5, 1: 1.5}))) == {(0, 1)}
    assert {
        new_shard for _, new_shard in moves(spark, tree, reweight_tree({0: 3}))
    } == {0, 1, 2, 3}


def test_slots_are_contiguous_with_null_and_duplicate_keys(spark):
    docs_df = local_frame(
        spark,
        [(key, None) for key in [None, None, *[5] * 40, *range(60)]],
        DOCUMENT_SCHEMA,
    )
    assigned_df = assign_slots(
        with_conflicting_columns(docs_df).selectExpr("*", "'old' AS slot"),
        ShardTree.regular(8),
    )
    slots = collect_sorted_rows(assigned_df.select("shard", "slot"))
    assert slots == [
        (shard, slot)
        for shard, count in Counter(row[0] for row in slots).items()
        for slot in range(count)
    ]
    assert len(slots) == 102
    assert collect_sorted_rows(assigned_df.select("_position", "`a.b`").distinct()) == [
        ("_position", "a.b")
    ]
    assert "Python" not in get_executed_plan(assigned_df)
    assert assign_slots(docs_df.limit(0), WEIGHTED_SHARD_TREE).count() == 0


def test_written_shards_contain_every_row_exactly_once(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    write_shards(docs_df, WEIGHTED_SHARD_TREE, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df) == [
        (key, text, reference_shard(WEIGHTED_SHARD_TREE, key))
        for key, text in enumerate(EDGE_CASE_TEXTS)
    ]


@pytest.mark.parametrize(
    "shards", [[], [Shard(0, "a", "a", -1)], [Shard(0, "a", "a"), Shard(0, "b", "b")]]
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
