"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from curbside.operators.joins import salted_join
from curbside.workspace import (
    drop_materialized,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_STEPS_PER_JOB = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected graph with edge columns ``a`` and ``b``.

    Each step merges every node into the neighbour (or itself) with the lowest hash. This removes a constant
    fraction of the nodes for any graph shape, so even a long chain takes a logarithmic number of steps
    (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018). A step is an
    aggregation and two salted joins on materialized tables, so no task gets all the edges of a high-degree node. Once
    no edges remain, the root node ids are propagated back through the steps as component labels.

    Returns:
        ``node`` and ``component`` for each node with an edge to another. The label is one of the component's nodes.
    """
    steps: list[tuple[DataFrame, dict]] = []
    edges, edge_count = _normalize_edges(edges)
    labels = edges.select(col("a").alias("node"), col("b").alias("component")).limit(0)
    while edge_count:
        parents, degree_stats = materialize_with_metrics(
            _min_neighbours(edges, len(steps)),
            "component-parents",
            total=F.sum("count"),
            largest=F.max("count"),
        )
        steps.append((parents.drop("count"), degree_stats))
        contracted = previous_edges = edges
        for src, dst in ("ab", "ba"):
            mapping = parents.withColumnsRenamed(
                {"node": src, "parent": f"{src}_parent"}
            )
            contracted = salted_join(
                contracted,
                mapping.drop("count"),
                [src],
                dst,
                counts=mapping,
                **degree_stats,
            )
        edges, edge_count = _normalize_edges(
            contracted.select("a_parent", "b_parent").toDF("a", "b")
        )
        drop_materialized(previous_edges)
    for step, (parents, degree_stats) in enumerate(reversed(steps)):
        if step and step % _STEPS_PER_JOB == 0:
            labels = materialize(labels, "components")
        parent_labels = labels.withColumnRenamed("node", "parent")
        joined = salted_join(
            parents, parent_labels, ["parent"], "node", "left", **degree_stats
        )
        labels = joined.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    ordered = edges.filter("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize_with_count(ordered.distinct(), "component-edges")


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        struct(xxhash64(lit(seed), name).alias("rank"), col(name).alias("id"))
        for name in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked).alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min("offer")["id"].alias("parent"), count("*").alias("count")
    )
