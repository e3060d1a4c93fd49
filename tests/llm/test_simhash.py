"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest
import xxhash

from curbside.llm import simhash
from curbside.llm.bk_trees import BKForest, build_trees
from curbside.operators.frames import local_frame
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, sql_settings, collect_sorted_rows


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def plain_fingerprint(text: str | None) -> int:
    normalized = "".join(
        " " if c in "\t\n\v\f\r" else c.lower() if "A" <= c <= "Z" else c
        for c in text or ""
    )
    words = [word for word in normalized.split(" ") if word]
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def groups(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def generate_similar_fingerprints(rng, count: int, bits: range) -> list[int]:
    """Generate distinct fingerprints by repeatedly flipping a few of the given bits in an earlier fingerprint."""
    fingerprints = [rng.getrandbits(64)]
    while len(set(fingerprints)) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5)))
        )
    return [to_signed_int64(value) for value in set(fingerprints)]


def test_bk_tree_indexes_children_by_distance_and_finds_all_matches_within_radius(dice):
    fingerprints = np.array(generate_similar_fingerprints(dice, 700, range(20))).view(
        np.uint64
    )
    sizes = np.array([1, 99, 600])
    parents, edges = build_trees(fingerprints, sizes)
    assert len(set(zip(parents[100:], edges[100:], strict=True))) == 600
    assert (
        edges[101:]
        == np.bitwise_count(fingerprints[101:] ^ fingerprints[100 + parents[101:]])
    ).all()
    tree_ids = np.repeat([0, 1, 2], sizes)
    matches = np.concatenate(
        list(
            BKForest(fingerprints, sizes, parents, edges).search(
                fingerprints, tree_ids[::-1], 3
            )
        ),
        axis=1,
    )
    expected_mask = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3) & (
        tree_ids[::-1, None] == tree_ids
    )
    assert sorted(matches.T.tolist()) == np.argwhere(expected_mask).tolist()


@pytest.mark.parametrize(
    ("radius", "tree_size", "broadcast_rows"),
    [(3, 16, 10**6), (3, 16, 0), (9, 3, 10**6)],
)
def test_connected_components_match_brute_force_with_split_shards(
    spark, dice, monkeypatch, radius, tree_size, broadcast_rows
):
    monkeypatch.setattr(simhash, "BROADCAST_ROWS", broadcast_rows)
    fingerprints = [
        value
        for bits in [range(18), *[range(64)] * 6]
        for value in generate_similar_fingerprints(dice, 40, bits)
    ]
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        edges_df = simhash.link_fingerprints(
            local_frame(spark, zip(fingerprints), "fingerprint long"), radius, tree_size
        )
        assert ("BroadcastHashJoin" in get_executed_plan(edges_df)) == bool(
            broadcast_rows
        )
    similar_pairs = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    ]
    assert groups(fingerprints, edges_df.collect()) == groups(
        fingerprints, similar_pairs
    )


@pytest.mark.usefixtures("either_join")
def test_oversized_shards_are_split_without_separating_similar_pairs(spark, dice):
    fingerprints = [
        *generate_similar_fingerprints(dice, 900, range(40, 64)),
        *generate_similar_fingerprints(dice, 300, range(64)),
    ]
    fingerprints_df = local_frame(spark, zip(fingerprints), "fingerprint long")
    assignments = simhash.shard_fingerprints(fingerprints_df, tree_size=8).toPandas()
    shards = assignments.groupby("fingerprint").shard.agg(set).to_dict()
    similar_pairs = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 3
    ]
    assert assignments.shard.value_counts().max() <= 8 * simhash.TREES_PER_SHARD
    assert all(shards[left] & shards[right] for left, right in similar_pairs)
    assert groups(
        fingerprints, simhash.link_fingerprints(fingerprints_df, tree_size=8).collect()
    ) == groups(fingerprints, similar_pairs)


@pytest.mark.usefixtures("either_join")
def test_assigns_fingerprint_and_min_doc_id_of_connected_component(spark, dice):
    base_words = generate_text(dice, 1_500).split()
    variants = [
        " ".join([*base_words[:start], "edit", *base_words[start + 9 :]])
        for start in range(0, 1_500, 100)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\vB",
        "É",
        "é",
        "a b",
        "a b c d",
        *variants,
        *[variants[3]] * 20,
        generate_text(dice, 70_000),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    group_ids = groups(range(len(texts)), similar_pairs)
    groups_df = simhash.near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts))
    )
    assert collect_sorted_rows(groups_df) == [
        (doc_id, fingerprints[doc_id], group_id)
        for doc_id, group_id in sorted(group_ids.items())
    ]
    assert len(set(group_ids.values())) < len(set(fingerprints))


@pytest.mark.usefixtures("either_join")
def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (None, "a b"),
        (5, "A B"),
        (9, "a b"),
        (9, "other"),
        *[(7, "twice")] * 3,
        *[(None, "x")] * 2,
        (1, None),
        (2, ""),
    ]
    docs_df = with_conflicting_columns(local_frame(spark, rows, DOCUMENT_SCHEMA))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[:2] for row in collect_sorted_rows(deduplicated_df)] == [
        (None, "x"),
        (1, None),
        (5, "A B"),
        (7, "twice"),
        (9, "other"),
    ]


def test_empty_input_produces_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0
