"""Best-fit-decreasing packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the longest sequence (Ding et al., "Fewer Truncations Improve Language Modeling",
2024). Chunks are assigned, longest first, to the open sequence of any length with the tightest fit. If none has room,
one of the lowest-cost length is opened. Finally, each sequence shrinks to the cheapest length that holds its contents
(Crainic et al., "Efficient lower bounds and heuristics for the variable cost and size bin packing problem", 2011).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from curbside.llm.columns import as_column
from curbside.llm.ordering import with_prefix_sum
from curbside.operators.joins import null_safe_join
from curbside.workspace import materialize

PIECES_PER_GROUP = 10_000
"""Number of chunks packed together. A group wastes at most a sequence or two out of thousands."""


def sequence_costs(
    lengths: Sequence[int], overhead: float = 64.0, attention_span: float = 65_536.0
) -> dict[int, float]:
    """Return the cost of each length in token-equivalents: fixed ``overhead``, tokens and quadratic attention.

    ``attention_span`` is the length at which attention costs as much as the rest of the model.
    """
    return {
        length: overhead + length * (1 + length / attention_span) for length in lengths
    }


DEFAULT_COSTS = sequence_costs((512, 1024, 2048, 4096, 8192))


def pack_documents(
    documents: DataFrame,
    token_count: Column | str,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    key: str = "doc_id",
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Build a packing plan from document token counts. Every token is assigned exactly once.

    Chunks are ranked by length and distributed round-robin, so every group has the same length distribution and at
    most ``group_pieces`` chunks, regardless of skew in sizes or ids. Only ids and sizes are shuffled, and the plan is
    independent of input partitioning.

    A null, zero or negative token count produces no chunks. Duplicate rows and null ids are packed like any others,
    and ties in length are broken by id. Other columns are ignored, and empty input gives an empty result.

    Args:
        documents: One row for each copy of a document to be packed.
        token_count: The number of tokens in a document.
        costs: The cost of one sequence for each allowed length.
        key: The document id column.
        group_pieces: The maximum number of chunks that one task packs at a time.

    Returns:
        One row per chunk: ``doc_id``, the chunk's ``start`` in the document and its ``length``, then ``sequence_id``,
        the chunk's ``offset`` in that sequence and the sequence's ``capacity``. Sequence ids are unique but have gaps.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "there must be a permitted length, and lengths and costs must be above 0"
        )
    costs, max_length = dict(costs), max(costs)
    doc_sizes = documents.select(
        col(key).alias("doc_id"), as_column(token_count).cast("long").alias("size")
    )
    starts = when(
        col("size") > 0, sequence(lit(0).cast("long"), col("size") - 1, lit(max_length))
    )
    chunks = doc_sizes.select("doc_id", "size", explode(starts).alias("start"))
    length = least(col("size") - col("start"), lit(max_length)).cast("int")
    chunks = materialize(
        chunks.select("doc_id", "start", length.alias("length")), "pieces"
    )

    num_groups = max(-(-chunks.count() // group_pieces), 1)
    ranked = with_prefix_sum(
        chunks, [], [desc("length"), "doc_id", "start"], lit(1), "rank"
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("rank")
        packing = _pack_min_cost(group["length"].to_pylist(), costs)
        bins = np.array(packing.bins)
        assignments = {
            "sequence_id": bins * num_groups + group["group"][0].as_py(),
            "offset": np.array(packing.offsets, np.int32),
            "capacity": np.array(packing.capacities, np.int32)[bins],
        }
        return pa.table(
            {name: group[name] for name in ("doc_id", "start", "length")} | assignments
        )

    schema = f"doc_id {chunks.dtypes[0][1]}, start long, length int, sequence_id long, offset int, capacity int"
    return (
        ranked.withColumn("group", col("rank") % num_groups)
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )


def build_sequences(
    plan: DataFrame,
    documents: DataFrame,
    tokens: Column | str,
    padding: int,
    key: str = "doc_id",
) -> DataFrame:
    """Fill the planned sequences with token ids. Rows with the same id must be duplicates of one document.

    Returns:
        ``sequence_id``, ``tokens`` (padded to the sequence's capacity) and the ordered ``doc_ids`` and ``lengths``
        of its chunks, which a trainer uses to build the attention mask.
    """
    encoded = documents.dropDuplicates([key]).select(
        col(key).alias("doc_id"), as_column(tokens).alias("tokens")
    )
    chunk_tokens = F.slice("tokens", (col("start") + 1).cast("int"), col("length"))
    chunk = struct("offset", "doc_id", "length", chunk_tokens.alias("tokens"))
    chunks = null_safe_join(plan, encoded, ["doc_id"]).select(
        "sequence_id", "capacity", chunk.alias("piece")
    )
    sequences = chunks.groupBy("sequence_id", "capacity").agg(
        sort_array(collect_list("piece")).alias("pieces")
    )
    unpadded = flatten("pieces.tokens")
    return sequences.select(
        "sequence_id",
        concat(
            unpadded, array_repeat(lit(padding), col("capacity") - size(unpadded))
        ).alias("tokens"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


@dataclass(frozen=True)
class _Packing:
    """The bin and offset of each chunk, and the capacity of each bin."""

    bins: list[int]
    offsets: list[int]
    capacities: list[int]


def _pack_min_cost(lengths: list[int], costs: dict[int, float]) -> _Packing:
    """Pack twice, choosing new bins by per-token cost and by total cost, and return the cheaper result."""
    cost_fns = (lambda capacity: costs[capacity] / capacity, costs.get)
    packings = [_pack_best_fit(lengths, costs, cost_fn) for cost_fn in cost_fns]
    return min(packings, key=lambda packing: sum(map(costs.get, packing.capacities)))


def _pack_best_fit(
    lengths: list[int], costs: dict[int, float], new_bin_cost: Callable[[int], float]
) -> _Packing:
    capacities = sorted(costs)

    def find_cheapest_capacity(
        min_capacity: int, cost_fn: Callable[[int], float]
    ) -> int:
        return min(capacities[bisect_left(capacities, min_capacity) :], key=cost_fn)

    open_bins: list[tuple[int, int]] = []
    bins, offsets, loads = [], [], []
    for length in lengths:
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = find_cheapest_capacity(length, new_bin_cost)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return _Packing(
        bins, offsets, [find_cheapest_capacity(load, costs.get) for load in loads]
    )
