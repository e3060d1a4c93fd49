"""Weighted PageRank with one join and one aggregation per iteration."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, when

from curbside.operators.joins import null_safe_join
from curbside.workspace import cached, drop_materialized, materialize

MAX_BROADCAST_NODES = 1_000_000
"""Maximum node count for broadcasting the scores (16 bytes each). Larger graphs use a shuffle join."""

_EDGES_PER_TASK = 250_000
_CHECKPOINT_INTERVAL = 10
_VIRTUAL_NODE_ID = -1


def pagerank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Compute PageRank over directed edges ``src``, ``dst`` (non-negative ids). Duplicate edges add weight.

    All N nodes start at 1/N. In each iteration a node distributes ``damping`` of its score along its out-edges, or
    to all nodes if it is dangling, and the rest is distributed uniformly. Summing that teleport share would cost a
    separate job per iteration, so a virtual node carries it and all iterations chain into one query plan.

    Returns:
        ``node`` and ``score``. The scores sum to 1.
    """
    links = materialize(edges.groupBy("src", "dst").count(), "rank-links")
    endpoints = links.select(col("src").alias("node"), "count").union(
        links.select("dst", lit(0))
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(
            F.sum("count").alias("out"), count("*").alias("ends")
        ),
        "rank-nodes",
    )
    num_nodes, num_dangling, num_endpoints = nodes.agg(
        count("*"), count_if(col("out") == 0), F.sum("ends")
    ).first()
    if not num_nodes:
        return nodes.select("node", lit(0.0).alias("score"))

    initial_teleport = (
        (1 - damping) * num_nodes + damping * num_dangling
    ) / num_nodes**2
    virtual_node = edges.sparkSession.range(
        _VIRTUAL_NODE_ID, _VIRTUAL_NODE_ID + 1, numPartitions=1
    ).withColumn("score", lit(initial_teleport))
    scores = nodes.select(
        col("node").alias("src"), lit(1 / num_nodes).alias("score")
    ).union(virtual_node)
    transitions = _build_transitions(links, nodes, num_nodes, damping)
    if num_nodes <= broadcast_nodes:
        # Partition the transitions by destination and broadcast the scores, so iterations need no shuffle.
        with cached(
            transitions.repartition(
                math.ceil(num_endpoints / 2 / _EDGES_PER_TASK), "dst"
            )
        ) as partitioned_df:
            scores = _iterate(
                scores,
                iterations,
                lambda scores_df: partitioned_df.join(broadcast(scores_df), "src"),
            )
    else:
        materialized_df = materialize(transitions, "rank-flows")
        scores = _iterate(
            scores,
            iterations,
            lambda scores_df: null_safe_join(materialized_df, scores_df, ["src"]),
        )
    return scores.filter(col("src") != _VIRTUAL_NODE_ID).withColumnRenamed(
        "src", "node"
    )


def _build_transitions(
    links: DataFrame, nodes: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Build the transition matrix (``src``, ``dst``, ``weight``). An iteration sums weight * score by destination."""
    weight = (col("count") * damping / col("out")).alias("weight")
    link_transitions = links.join(nodes.withColumnRenamed("node", "src"), "src").select(
        "src", "dst", weight
    )
    to_real_nodes = link_transitions.union(
        nodes.select(lit(_VIRTUAL_NODE_ID), "node", lit(1.0))
    )
    # The virtual node holds the next iteration's teleport share, computed from the score each node receives in this one.
    teleport_weight = when(col("out") == 0, 1.0).otherwise(1 - damping) / num_nodes
    incoming = to_real_nodes.join(
        nodes.select(col("node").alias("dst"), teleport_weight.alias("given_up")), "dst"
    )
    to_virtual_node = incoming.groupBy("src").agg(
        lit(_VIRTUAL_NODE_ID), F.sum(col("weight") * col("given_up"))
    )
    return to_real_nodes.union(to_virtual_node)


def _iterate(
    scores: DataFrame,
    iterations: int,
    join_transitions: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    last_checkpoint = scores
    for iteration in range(1, iterations + 1):
        new_score = F.sum(col("weight") * col("score")).alias("score")
        scores = (
            join_transitions(scores).groupBy(col("dst").alias("src")).agg(new_score)
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            scores = materialize(scores, "rank-scores")
            drop_materialized(last_checkpoint)
            last_checkpoint = scores
    return scores
