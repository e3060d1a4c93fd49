"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each vector is assigned to a cell, and cells are partitioned into blocks of bounded size. A query probes cells nearest
first and is routed to the blocks that contain them, where only entries in the probed cells are scored on the original
vectors. The probe depth is calibrated against a brute-force search to reach the target recall.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    inline,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from curbside.llm.multi_index import Codebooks
from curbside.llm.texts import segment_positions
from curbside.llm.training import is_bottom_k_candidate
from curbside.operators.frames import local_frame
from curbside.operators.joins import null_safe_join
from curbside.workspace import drop_materialized, materialize

SAMPLE_VECTORS = 20_000
CALIBRATION_QUERIES = 256
RECALL = 0.96

BLOCK_ROWS = 2_048
"""Approximate number of indexed vectors a task scores at a time."""

LANE_QUERIES = 4_096
"""Approximate number of queries per task. A block probed by more queries is replicated across several tasks."""

MAX_CENTROIDS = 1_024
"""Maximum centroids per half-vector. Caps the cell size table, which is shipped with tasks, at a million values."""

_ROWS_PER_CELL = 32
_QUERIES_AT_ONCE = 512

# Entries scanned per requested neighbour in the first probe round, and the growth factor for each later round.
_FIRST_LEG, _LEG_GROWTH = 4, 32

_HITS = "query_id long, vec_id long, score double, cell long"
_ROUTE = pa.list_(
    pa.struct({"leg": pa.int32(), "block": pa.int64(), "cells": pa.list_(pa.int32())})
)
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class VectorIndex:
    """An inverted multi-index of vectors, keyed by codebook cell.

    Attributes:
        entries: ``vec_id``, ``vector``, ``cell`` and ``block``. A large cell spans several blocks.
        codebooks: The quantiser.
        cell_sizes: The number of entries in each cell.
        block_rows: The number of entries per block. Cells are concatenated in order, then split into blocks.
        dimensions: The length of every vector.
    """

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    block_rows: int
    dimensions: int

    def search(self, queries: DataFrame, k: int, depth: int) -> DataFrame:
        """Find the top ``k`` entries in the ``depth`` nearest cells of each query (``vec_id``, ``vector``).

        Probing continues until ``k`` other entries are found, if that many exist. Probing all cells is an exact search.

        Cells are probed in rounds of increasing size (the ``leg`` column). Each query's current ``k``-th best hit is
        its threshold, and a block returns only hits that outrank it. The number of hits per query therefore barely
        grows with the number of blocks probed.
        """
        queries = queries.select(
            col("vec_id").alias("query_id"), col("vector").alias("query")
        )
        # Queries are small but expensive to route, so size-based partitioning would give too few tasks.
        repartitioned = queries.repartition(queries.count() // _QUERIES_AT_ONCE + 1)
        probes = materialize(
            repartitioned.select("query_id", inline(self._route("query", k, depth))),
            "visits",
        )
        top_k = _top_k_hits(local_frame(queries.sparkSession, [], _HITS), k)
        for (round_id,) in sorted(probes.select("leg").distinct().collect()):
            cutoffs = top_k.where(col("rank") == k).selectExpr(
                "query_id", "score AS bar_score", "vec_id AS bar_id"
            )
            hits = self._visit(
                probes.where(col("leg") == round_id),
                queries.join(cutoffs, "query_id", "left"),
                k,
            )
            top_k, previous = (
                materialize(
                    _top_k_hits(top_k.drop("rank").unionByName(hits), k), "neighbours"
                ),
                top_k,
            )
            drop_materialized(previous)
        drop_materialized(probes)
        return top_k.drop("cell")

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float = RECALL,
        max_queries: int = CALIBRATION_QUERIES,
    ) -> int:
        """Return the probe depth that achieves ``recall`` on a sample of at most ``max_queries`` queries.

        The ground truth comes from one brute-force pass of the sample over all entries.
        """
        if recall >= 1:
            return self.codebooks.cells
        sample = _sample_vectors(queries, max_queries)
        dimensions = self.dimensions
        query_ids = sample["vec_id"].to_numpy()
        vectors = _stack_vectors(sample["vector"], dimensions)

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), BLOCK_ROWS):
                    entries = batch.slice(start, BLOCK_ROWS)
                    entry_vectors = _stack_vectors(entries["vector"], dimensions)
                    yield _select_top_k(
                        vectors @ entry_vectors.T,
                        query_ids,
                        vectors,
                        entries,
                        entry_vectors,
                        k,
                    )

        ground_truth = _top_k_hits(
            self.entries.mapInArrow(search_brute_force, _HITS), k
        ).toArrow()
        depths = []
        for query_id, vector in zip(query_ids, vectors, strict=True):
            cells = ground_truth["cell"].to_numpy()[
                ground_truth["query_id"].to_numpy() == query_id
            ]
            depths += self.codebooks.depths(vector, cells).tolist()
        depth = (
            sorted(depths)[max(math.ceil(recall * len(depths)) - 1, 0)] if depths else 1
        )
        _LOG.info(
            "walking %d of %d cells gives a recall of at least %.3f",
            depth,
            self.codebooks.cells,
            recall,
        )
        return depth

    def _route(self, query_col: str, k: int, depth: int) -> Column:
        """List a query's probes: the ``cells`` to scan for each round (``leg``) and ``block``."""
        codebooks = self.codebooks
        sizes = self.cell_sizes
        block_rows = self.block_rows
        dimensions = self.dimensions

        def plan_probes(vectors: pa.Array) -> pa.Array:
            ends, routes = np.cumsum(sizes), []
            for vector in _stack_vectors(vectors, dimensions):
                cells = _nearest_cells(codebooks.traverse(vector), sizes, depth, k + 1)
                probes = _group_cell_probes(
                    cells, ends[cells] - sizes[cells], ends[cells], block_rows, k
                )
                routes.append(pa.array([probes], _ROUTE))
            return pa.concat_arrays(routes)

        return arrow_udf(plan_probes, from_arrow_type(_ROUTE))(query_col)

    def _visit(self, probes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
        """Cogroup each probed block with its queries and score them, salting hot blocks with the ``lane`` column."""
        dimensions = self.dimensions

        def rerank(block_queries: pa.Table, entries: pa.Table) -> pa.Table:
            return _rerank(block_queries, entries, k, dimensions)

        salt_counts = probes.groupBy("block").agg(
            ceil(F.count("*") / LANE_QUERIES).alias("lanes")
        )
        routed = null_safe_join(probes, salt_counts, ["block"]).join(
            queries, "query_id"
        )
        routed = routed.withColumn("lane", pmod(xxhash64("query_id"), "lanes")).drop(
            "lanes"
        )
        all_salts = explode(sequence(lit(0).cast("long"), col("lanes") - 1))
        entries = (
            self.entries.join(salt_counts, "block")
            .withColumn("lane", all_salts)
            .drop("lanes")
        )
        return (
            routed.groupBy("block", "lane")
            .cogroup(entries.groupBy("block", "lane"))
            .applyInArrow(rerank, _HITS)
        )


def materialize_valid_vectors(
    df: DataFrame, key: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Materialize the ``vec_id`` and ``vector`` (as doubles) of the rows that are valid for search.

    Drops rows with a null id and vectors that are null, empty or zero or contain a null or non-finite value.
    Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored.
    """
    df = df.select(
        col(key).cast("long").alias("vec_id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = df.where(
        isnotnull("vec_id") & is_finite & exists("vector", lambda value: value != 0)
    )
    return materialize(
        valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors"
    )


def build_index(
    vectors: DataFrame, sample_size: int = SAMPLE_VECTORS, block_rows: int = BLOCK_ROWS
) -> VectorIndex:
    """Index the output of :func:`materialize_valid_vectors`, fitting codebooks on at most ``sample_size`` vectors.

    Requires at least one vector. Shorter vectors are treated as zero-padded to the length of the longest.
    """
    count, max_length = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    dimensions = max(max_length, 2)
    num_centroids = min(max(math.isqrt(count // _ROWS_PER_CELL), 16), MAX_CENTROIDS)
    codebooks = Codebooks.fit(
        _stack_vectors(_sample_vectors(vectors, sample_size)["vector"], dimensions),
        num_centroids,
    )

    def assign_cells(batch: pa.Array) -> pa.Array:
        return pa.array(codebooks.cell_of(_stack_vectors(batch, dimensions)))

    entries = materialize(
        vectors.withColumn("cell", arrow_udf(assign_cells, "long")("vector")),
        "vector-index",
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(codebooks.cells, np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

    # The cell table has at most one row per pair of centroids, so it is safe to broadcast.
    cells = pa.table(
        {
            "cell": np.arange(len(sizes)),
            "start": np.cumsum(sizes) - sizes,
            "size": sizes,
        }
    )
    joined = entries.join(
        broadcast(vectors.sparkSession.createDataFrame(cells.filter(sizes > 0))), "cell"
    )
    block = floor((col("start") + pmod(xxhash64("vec_id"), "size")) / block_rows).alias(
        "block"
    )
    return VectorIndex(
        joined.select("vec_id", "vector", "cell", block),
        codebooks,
        sizes,
        block_rows,
        dimensions,
    )


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = RECALL,
    sample_size: int = SAMPLE_VECTORS,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours by inner product. Both inputs need ``vec_id`` and ``embedding``.

    Both inputs are filtered by :func:`materialize_valid_vectors`, and a query never matches the row with its own id.
    If there are at most ``k`` other rows, all are returned. The result is empty if either input is empty.

    Args:
        corpus: The vectors to search; all of them are indexed.
        queries: The query vectors.
        k: The number of neighbours.
        recall: The target recall, measured on a sample of the queries. 1 gives the exact result.
        sample_size: The maximum number of vectors collected to fit the codebooks.

    Returns:
        ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id`` and ``score``, the inner product of the
        original vectors in double precision.
    """
    vectors = materialize_valid_vectors(corpus)
    queries = materialize_valid_vectors(queries)
    if vectors.isEmpty() or queries.isEmpty():
        return _top_k_hits(local_frame(corpus.sparkSession, [], _HITS), k).drop("cell")
    index = build_index(vectors, sample_size)
    return index.search(queries, k, index.calibrate(queries, k, recall))


def _sample_vectors(vectors: DataFrame, count: int) -> pa.Table:
    """Collect the ``count`` vectors with the lowest id hashes. A prefilter limits transfer to about twice that many."""
    id_hash = xxhash64("vec_id")
    return (
        vectors.where(is_bottom_k_candidate(id_hash, count, vectors.count()))
        .orderBy(id_hash, "vec_id")
        .limit(count)
        .toArrow()
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score", "cell").where(
        col("rank") <= k
    )


def _stack_vectors(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``dimensions``. Truncated values would only be multiplied by zero."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]


def _nearest_cells(
    traversal: Iterator[int], sizes: np.ndarray, depth: int, min_entries: int
) -> np.ndarray:
    cells = list(islice(traversal, depth))
    num_entries = sizes[cells].sum()
    while num_entries < min_entries and (cell := next(traversal, None)) is not None:
        cells.append(cell)
        num_entries += sizes[cell]
    return np.array(cells)[sizes[cells] > 0]


def _group_cell_probes(
    cells: np.ndarray, starts: np.ndarray, ends: np.ndarray, block_rows: int, k: int
) -> list[tuple]:
    """Group a query's probed cells by round and block, given their start and end offsets in the index."""
    probes: dict[tuple[int, int], list[int]] = {}
    round_id, num_entries = 0, 0
    for cell, start, end in zip(
        cells.tolist(), starts.tolist(), ends.tolist(), strict=True
    ):
        for block in range(start // block_rows, (end - 1) // block_rows + 1):
            round_id += num_entries >= k * _FIRST_LEG * _LEG_GROWTH**round_id
            probes.setdefault((round_id, block), []).append(cell)
            num_entries += min(end, (block + 1) * block_rows) - max(
                start, block * block_rows
            )
    return [(*group_key, probed_cells) for group_key, probed_cells in probes.items()]


def _rerank(queries: pa.Table, entries: pa.Table, k: int, dimensions: int) -> pa.Table:
    """Score each cell of a block against the queries probing it, and keep the top hits above each query's cutoff."""
    entries = entries.sort_by("cell")
    entry_vectors = _stack_vectors(entries["vector"], dimensions)
    cells = entries["cell"].to_numpy()
    hits = []
    for start in range(0, max(len(queries), 1), _QUERIES_AT_ONCE):
        batch = queries.slice(start, _QUERIES_AT_ONCE)
        query_vectors = _stack_vectors(batch["query"], dimensions)
        probed_cells = pc.list_flatten(batch["cells"]).to_numpy()
        query_rows = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["cells"]).to_numpy()
        )[np.argsort(probed_cells)]
        probed_cells, probe_counts = np.unique(probed_cells, return_counts=True)
        bounds = np.searchsorted(cells, probed_cells), np.searchsorted(
            cells, probed_cells, side="right"
        )
        scores = np.full((len(batch), len(entries)), -np.inf)
        for rows, low, high in zip(
            np.split(query_rows, np.cumsum(probe_counts)), *bounds, strict=False
        ):
            scores[rows, low:high] = query_vectors[rows] @ entry_vectors[low:high].T
        top_k = _select_top_k(
            scores,
            batch["query_id"].to_numpy(),
            query_vectors,
            entries,
            entry_vectors,
            k,
        )
        hit_query_rows = pc.index_in(
            top_k["query_id"], batch["query_id"].combine_chunks()
        )
        cutoffs = batch.select(["bar_score", "bar_id"]).take(hit_query_rows)
        wins_tie = pc.and_(
            pc.equal(top_k["score"], cutoffs["bar_score"]),
            pc.less(top_k["vec_id"], cutoffs["bar_id"]),
        )
        beats_cutoff = pc.or_(
            pc.greater(top_k["score"], cutoffs["bar_score"]), wins_tie
        ).fill_null(True)
        hits.append(top_k.filter(beats_cutoff.combine_chunks()))
    return pa.Table.from_batches(hits)


def _select_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query_vectors: np.ndarray,
    entries: pa.Table | pa.RecordBatch,
    entry_vectors: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Select each query's top ``k`` hits from a score matrix in which ``-inf`` marks unscored pairs.

    Matrix multiplication may round identical pairs differently. All pairs that reach the ``k``-th best score within
    that error are therefore rescored by summing left to right, so equal vectors get equal scores in every task.
    """
    entry_ids = entries["vec_id"].to_numpy()
    scores[ids[:, None] == entry_ids] = -np.inf
    kth_scores = (
        np.partition(scores, -k, axis=1)[:, -k]
        if len(entry_vectors) >= k
        else np.full(len(ids), -np.inf)
    )
    tolerance = 1e-12 * (
        np.abs(query_vectors) @ np.abs(entry_vectors).max(axis=0, initial=0)
    )
    row, column = np.nonzero(
        (scores >= (kth_scores - tolerance)[:, None]) & (scores > -np.inf)
    )
    rescored = np.zeros(len(row))
    for left, right in zip(query_vectors.T, entry_vectors.T, strict=True):
        rescored += left[row] * right[column]
    order = np.lexsort((entry_ids[column], -rescored, row))
    top_k = order[segment_positions(np.bincount(row)) < k]
    row, column, cells = (
        row[top_k],
        column[top_k],
        entries["cell"].to_numpy()[column[top_k]],
    )
    return pa.record_batch(
        {
            "query_id": ids[row],
            "vec_id": entry_ids[column],
            "score": rescored[top_k],
            "cell": cells,
        }
    )
