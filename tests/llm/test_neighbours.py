"""Tests for the inverted multi-index against brute-force nearest neighbour search."""

import math
from functools import reduce
from operator import add, mul

import numpy as np
import pytest

from curbside.llm import neighbours
from curbside.llm.multi_index import Codebooks
from curbside.operators.frames import local_frame
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: reduce(add, map(mul, vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return results


def test_traverses_cells_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(200, 5)), 6)
    query = rng.normal(size=5)
    distances = codebooks.first.distances(query[:3]), codebooks.second.distances(
        query[3:]
    )
    cell_order = list(codebooks.traverse(query))
    assert (
        cell_order
        == np.argsort(
            [first + second for first in distances[0] for second in distances[1]]
        ).tolist()
    )
    assert codebooks.depths(query, np.array(cell_order)).tolist() == list(range(1, 37))


def test_subspaces_are_quantised_independently():
    vectors = np.array(
        [[*first, *second] for first in np.eye(3) for second in np.eye(3)]
    )
    assert Codebooks.fit(vectors[::4], 3).cell_of(vectors).tolist() == list(range(9))


def test_exhaustive_search_is_exact_across_blocks_query_batches_and_skewed_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "LANE_QUERIES", 8)
    vectors = np.random.default_rng(1).normal(size=(300, 7))
    vectors[::3] = vectors[0]
    vectors_by_id = dict(enumerate(vectors.tolist()))
    vectors_df = neighbours.materialize_valid_vectors(
        local_frame(spark, vectors_by_id.items(), VECTOR_SCHEMA)
    )
    index = neighbours.build_index(vectors_df, sample_size=100, block_rows=16)
    result_df = index.search(
        vectors_df.filter("vec_id % 10 = 0"), 5, index.codebooks.cells
    )
    assert index.cell_sizes.sum() == 300
    assert collect_sorted_rows(result_df) == brute_force_neighbours(
        vectors_by_id, range(0, 300, 10), 5
    )


def test_calibrated_depth_meets_recall_on_held_out_queries_with_varying_norms(spark):
    rng = np.random.default_rng(2)
    vectors_by_id = dict(
        enumerate(
            (rng.normal(size=(3_000, 12)) * rng.lognormal(0, 0.4, (3_000, 1))).tolist()
        )
    )
    vectors_df = neighbours.materialize_valid_vectors(
        local_frame(spark, vectors_by_id.items(), VECTOR_SCHEMA)
    )
    index = neighbours.build_index(vectors_df)
    depth = index.calibrate(vectors_df.filter("vec_id % 20 = 1"), 10)
    actual = {
        (row[0], row[2])
        for row in index.search(
            vectors_df.filter("vec_id % 50 = 0"), 10, depth
        ).collect()
    }
    expected = {
        (row[0], row[2])
        for row in brute_force_neighbours(vectors_by_id, range(0, 3_000, 50), 10)
    }
    assert len(actual & expected) >= 0.9 * len(expected) and len(actual) == len(
        expected
    )
    assert depth < index.codebooks.cells / 3


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {0: [1.0, 2.0], 1: [-1.0], 2: [0.5, 0.25]}
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    rows = [
        *valid.items(),
        *enumerate(invalid, 3),
        (None, [1.0, 1.0]),
        (2, valid[2]),
        (2, [9.0, 9.0]),
    ]
    df = with_conflicting_columns(local_frame(spark, rows, VECTOR_SCHEMA))
    assert collect_sorted_rows(
        neighbours.nearest_neighbours(df, df, 20, recall=0.1)
    ) == brute_force_neighbours(valid, valid, 20)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    df = local_frame(spark, rows, VECTOR_SCHEMA)
    result_df = neighbours.nearest_neighbours(df, df, 20)
    assert result_df.count() == 0
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
