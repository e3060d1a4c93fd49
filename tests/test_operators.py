"""Compare generic operators with brute-force implementations, using low thresholds to exercise large-data code paths."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, spark_partition_id

from curbside.operators import joins
from curbside.operators.components import connected_components
from curbside.operators.frames import (
    local_frame,
    repartition_small_scan,
    split_by_boundaries,
)
from curbside.operators.joins import null_safe_join, salted_join
from curbside.operators.kmeans import grouped_kmeans
from curbside.operators.latest import latest_per_key
from curbside.operators.pagerank import pagerank
from curbside.operators.prefix import with_prefix_max
from curbside.operators.quantiles import exact_quantiles, value_counts
from curbside.operators.ranges import index_ranges, with_narrowest_range
from curbside.operators.runs import hot_keys, state_changes
from tests.support import sort_rows, sql_settings, collect_sorted_rows

NON_ADAPTIVE_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def dice():
    return random.Random(7)


def test_latest_per_key_ranks_nulls_lowest_and_matches_null_keys(spark):
    rows = [("a", None, 9), ("a", 1, 1), ("a", 1, 2), (None, None, 3), (None, None, 4)]
    latest_df = latest_per_key(
        local_frame(spark, rows, "key string, ts int, line int"),
        ["key"],
        ["ts", "line"],
    )
    assert collect_sorted_rows(latest_df) == [(None, None, 4), ("a", 1, 2)]


def test_null_safe_join_matches_null_keys(spark):
    left_df = local_frame(spark, [("a",), (None,), ("",)], "key string")
    right_df = local_frame(spark, [(None, 1)], "key string, found int")
    assert collect_sorted_rows(null_safe_join(left_df, right_df, ["key"], "left")) == [
        (None, 1),
        ("", None),
        ("a", None),
    ]
    assert collect_sorted_rows(null_safe_join(left_df, right_df, ["key"], "anti")) == [
        ("",),
        ("a",),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "MIN_SHARE_ROWS", 1)
    keys = [*[None] * 30, *["unmatched"] * 30, "rare", ""]
    left_df = local_frame(spark, enumerate(keys), "_salt int, key string")
    right_df = local_frame(
        spark,
        [(None, 1), (None, 2), ("rare", 3), ("unused", 4)],
        "key string, found int",
    )
    assert collect_sorted_rows(
        salted_join(left_df, right_df, ["key"], "_salt", how)
    ) == collect_sorted_rows(null_safe_join(left_df, right_df, ["key"], how))
    assert salted_join(left_df.limit(0), right_df, ["key"], "_salt", how).count() == 0


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(400_000).selectExpr("id", "id * (id % 2) AS key")
    with sql_settings(spark, NON_ADAPTIVE_SHUFFLE_CONF):
        joined_df = salted_join(
            skewed_df, spark.range(400_000).toDF("key"), ["key"], "id"
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) < 50_000


def test_repartitions_only_scans_with_fewer_partitions_than_cores(spark):
    num_cores = spark.sparkContext.defaultParallelism
    single_partition_df, parallel_df = (
        spark.range(0, 100, 1, num_partitions) for num_partitions in (1, num_cores)
    )
    assert (
        repartition_small_scan(single_partition_df)
        .select(spark_partition_id())
        .distinct()
        .count()
        == num_cores
    )
    assert collect_sorted_rows(
        repartition_small_scan(single_partition_df)
    ) == collect_sorted_rows(single_partition_df)
    assert repartition_small_scan(parallel_df) is parallel_df


def test_split_by_boundaries_assigns_each_row_to_one_split(spark):
    splits = split_by_boundaries(spark.range(5), col("id"), [1, 1, 3])
    assert [[row.id for row in split_df.collect()] for split_df in splits] == [
        [0],
        [],
        [1, 2],
        [3, 4],
    ]


@pytest.mark.parametrize("min_share_rows", [10, 10_000], ids=["salted", "plain"])
def test_connected_components_on_path_star_and_random_graphs(
    spark, dice, monkeypatch, min_share_rows
):
    monkeypatch.setattr(joins, "MIN_SHARE_ROWS", min_share_rows)
    edges = [
        *pairwise(range(100)),
        *((100, leaf) for leaf in range(101, 160)),
        (500, 500),
    ]
    edges += [(1_300, leaf) for leaf in range(1_000, 1_600)]
    edges += [(dice.randrange(200, 300), dice.randrange(200, 300)) for _ in range(60)]
    expected: list[set[int]] = []
    for endpoints in ({a, b} for a, b in edges if a != b):
        merged = endpoints.union(*(nodes for nodes in expected if nodes & endpoints))
        expected = [nodes for nodes in expected if not nodes & endpoints] + [merged]
    actual = defaultdict(set)
    for node, component in connected_components(
        local_frame(spark, edges, "a int, b int")
    ).collect():
        actual[component].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize("broadcast_nodes", [0, 1_000])
def test_pagerank_with_self_loops_duplicate_edges_and_dangling_nodes(
    spark, dice, broadcast_nodes
):
    edges = [(dice.randrange(8), dice.randrange(12)) for _ in range(60)] + [(0, 0)] * 30
    out_degrees = Counter(src for src, _ in edges)
    nodes = {node for edge in edges for node in edge}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(4):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - out_degrees.keys()) / len(nodes)
        )
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degrees[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    ranks_df = pagerank(
        local_frame(spark, edges, "src bigint, dst bigint"),
        4,
        broadcast_nodes=broadcast_nodes,
    )
    assert dict(ranks_df.collect()) == pytest.approx(scores, rel=1e-12)


def test_exact_quantiles_with_ties_mixed_signs_and_extreme_values(spark, dice):
    groups = {
        "wide": [
            dice.uniform(-1, 1) * 10 ** dice.randrange(-5, 200) for _ in range(101)
        ],
        "close": [5 + dice.random() / 1e6 for _ in range(50)],
        "tied": [3.0] * 40 + [0.0, -2.0],
        None: [1.0],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    counts_df = value_counts(
        local_frame(spark, rows, "name string, amount double"), ["name"], "amount"
    )
    assert collect_sorted_rows(
        exact_quantiles(counts_df, ["name"], quantiles)
    ) == sort_rows(
        (
            group,
            *(
                sorted(values)[math.ceil(quantile * len(values)) - 1]
                for quantile in quantiles.values()
            ),
        )
        for group, values in groups.items()
    )


def test_prefix_max_propagates_across_blocks_and_gaps(spark, dice):
    rows = [
        (group, position, dice.randrange(1000))
        for group in (0, 1)
        for position in dice.sample(range(-40, 200), 50)
    ]
    df = local_frame(spark, rows, "log int, place bigint, value int")
    assert collect_sorted_rows(
        with_prefix_max(df, ["log"], "place", col("value"), "high", block_bits=3)
    ) == sorted(
        (
            *row,
            max(
                (
                    value
                    for group, position, value in rows
                    if group == row[0] and position < row[1]
                ),
                default=None,
            ),
        )
        for row in rows
    )


def test_range_lookup_selects_narrowest_range_and_breaks_ties_by_lowest_id(spark, dice):
    starts = [dice.randrange(500_000) for _ in range(20)]
    ranges = [
        (start, start + dice.randrange(100_000), range_id, f"area{range_id}")
        for range_id, start in enumerate(starts)
    ]
    ranges += [
        (*ranges[0][:2], 20, "twin"),
        (700_000, 700_000, 21, None),
        (9, 3, 22, "backwards"),
    ]
    lookup_keys = {
        bound + offset
        for start, end, *_ in ranges
        for bound in (start, end)
        for offset in (-1, 0, 1)
    }

    def get_expected_area(key):
        matches = [
            (end - start, range_id, area)
            for start, end, range_id, area in ranges
            if start <= key <= end
        ]
        return min(matches)[2] if matches else None

    range_index = index_ranges(
        local_frame(
            spark, ranges, "first bigint, last bigint, range_id bigint, value string"
        )
    )
    keys_df = local_frame(
        spark, [(key,) for key in [*lookup_keys, None]], "number bigint"
    )
    result_df = with_narrowest_range(keys_df, col("number"), range_index, "area")
    assert dict(result_df.collect()) == {
        key: get_expected_area(key) for key in lookup_keys
    } | {None: None}


@pytest.mark.parametrize("hot_rows", [100, 100_000])
def test_state_changes_are_independent_of_hot_key_threshold(spark, dice, hot_rows):
    rows = [
        ("busy", dice.choice("aaab" if step < 200 else "abc"), step)
        for step in range(400)
    ]
    rows += [(f"calm{step % 9}", dice.choice("ab"), step) for step in range(40)] + rows[
        ::7
    ]
    expected = []
    for key, history in groupby(
        sorted(rows, key=lambda row: (row[0], row[2])), key=lambda row: row[0]
    ):
        run_starts = [next(run) for _, run in groupby(history, key=lambda row: row[1])]
        expected += [
            (key, *current[1:], *previous[1:])
            for previous, current in pairwise(run_starts)
        ]
    df = local_frame(spark, rows, "key string, state string, step int")
    blocks = [[floor(col("step") / size)] for size in (16, 128)]
    changes_df = state_changes(df, ["step"], hot_keys(df, hot_rows), blocks)
    assert collect_sorted_rows(
        changes_df.selectExpr(
            "key", "state", "step", "previous.state s", "previous.step t"
        )
    ) == sorted(expected)


@pytest.mark.parametrize("size", [300, 6_000])
def test_kmeans_centroids_are_means_of_assigned_points(spark, dice, size):
    blobs = [
        (dice.gauss(100 + i % 3, 0.02), dice.gauss(20 + i % 2, 0.02))
        for i in range(size)
    ]
    groups = {
        "blobs and a stray": [*blobs, (-170.0, -80.0)],
        "two places": [(1.0, 1.0)] * 50 + [(2.0, 1.0)],
        "a hair apart": [(5 + step * 1e-9, 5.0) for step in range(6)],
    }
    rows = [(group, *point) for group, points in groups.items() for point in points]
    actual = collect_sorted_rows(
        grouped_kmeans(
            local_frame(spark, rows, "`group` string, x double, y double"), 4, 0.001
        )
    )
    for group, clusters in groupby(actual, key=lambda row: row[0]):
        _, cluster_ids, xs, ys, cluster_sizes = zip(*clusters, strict=True)
        points, centroids = np.array(groups.pop(group)), np.column_stack([xs, ys])
        assert cluster_ids == tuple(
            range(1, min(4, len(np.unique(points, axis=0))) + 1)
        )
        assert centroids.tolist() == sorted(centroids.tolist())
        assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert tuple(np.bincount(assignments)) == cluster_sizes
        assert all(
            math.dist(points[assignments == i].mean(axis=0), centroid) <= 0.001
            for i, centroid in enumerate(centroids)
        )
    assert not groups
