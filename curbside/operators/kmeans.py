"""Distributed per-group k-means clustering of geographic points."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    array_sort,
    asinh,
    col,
    collect_list,
    concat,
    count,
    element_at,
    floor,
    forall,
    get,
    greatest,
    hypot,
    lit,
    max_by,
    percentile_approx,
    posexplode,
    size,
    struct,
)

from curbside.operators.frames import union_all, with_column_computed_once
from curbside.operators.kernels import weighted_kmeans
from curbside.workspace import materialize

# The initialization grid is finest at a group's median and coarsens outwards, so outliers get their own cells. It
# has at most about 500 cells per axis across 360 degrees, regardless of group size.
_CELLS_PER_SPREAD = 16
_MIN_SPREAD = 1e-4


def grouped_kmeans(points: DataFrame, k: int, tolerance: float) -> DataFrame:
    """Cluster the points ``x``, ``y`` (degrees) of each non-null ``group`` around ``k`` centres.

    Centres are initialized from a bounded grid summary of each group. Distributed Lloyd iterations over all points
    then refine them until each is within ``tolerance`` of its cluster mean. Every iteration lowers the sum of
    squared distances, so all groups converge. Converged groups are excluded from later iterations.

    Returns:
        ``group``, ``cluster`` (1-based, ordered by x then y), ``x``, ``y`` and ``size``. No cluster is empty, and a
        group has fewer than ``k`` only if it has fewer distinct points. Ties go to the lowest-numbered cluster.
    """
    points = materialize(
        points.groupBy("group", "x", "y").agg(count("*").alias("weight")),
        "cluster-points",
    )
    centres = materialize(_init_centres(points, k), "cluster-seeds")
    distances = _squared_distances(k)
    is_converged = _has_converged(k, tolerance)
    updated_centres = _update_centres(k)
    converged_dfs = []
    while not converged_dfs or not centres.isEmpty():
        distances_df = with_column_computed_once(
            points.join(centres, "group"), "distances", distances
        )
        groups = materialize(
            _assign_clusters(distances_df).withColumn("settled", is_converged),
            "clusters",
        )
        converged_dfs.append(groups.filter("settled"))
        centres = groups.filter("not settled").select(
            "group", updated_centres.alias("centres")
        )
    clusters = union_all(converged_dfs).select(
        "group", posexplode("clusters").alias("index", "found")
    )
    return clusters.select(
        "group", (col("index") + 1).alias("cluster"), "found.centre.*", "found.size"
    )


def _point(x: Column, y: Column) -> Column:
    return struct(x.alias("x"), y.alias("y"))


def _weighted_mean(axis: str) -> Column:
    return F.sum(col(axis) * col("weight")) / F.sum("weight")


def _init_centres(points: DataFrame, k: int) -> DataFrame:
    quartiles = [
        percentile_approx(axis, [0.25, 0.5, 0.75], 100).alias(f"{axis}_quartiles")
        for axis in "xy"
    ]
    quartiles_df = materialize(
        points.groupBy("group").agg(*quartiles), "cluster-frames"
    )

    def bucketize(axis: str) -> Column:
        q1, median, q3 = (col(f"{axis}_quartiles")[index] for index in range(3))
        iqr = greatest(q3 - q1, lit(_MIN_SPREAD))
        return floor(asinh((col(axis) - median) / iqr) * _CELLS_PER_SPREAD).alias(
            f"{axis}_cell"
        )

    def fit_group_centres(cells: pa.Table) -> pa.Table:
        coords = np.column_stack([cells["x"].to_numpy(), cells["y"].to_numpy()])
        centres = sorted(
            set(map(tuple, weighted_kmeans(coords, cells["weight"].to_numpy(), k)))
        )
        return pa.table(
            {
                "group": cells["group"][:1],
                "centres": [[{"x": x, "y": y} for x, y in centres]],
            }
        )

    cells = points.join(quartiles_df, "group").groupBy(
        "group", bucketize("x"), bucketize("y")
    )
    summary = cells.agg(
        *(_weighted_mean(axis).alias(axis) for axis in "xy"),
        F.sum("weight").alias("weight"),
    )
    schema = f"group {points.schema['group'].dataType.simpleString()}, centres array<struct<x double, y double>>"
    # The summaries are small but expensive to cluster, so repartition explicitly to prevent size-based coalescing.
    repartitioned = summary.repartition(
        points.sparkSession.sparkContext.defaultParallelism, "group"
    )
    return repartitioned.groupBy("group").applyInArrow(fit_group_centres, schema)


def _squared_distances(k: int) -> Column:
    def squared_distance(centre: Column) -> Column:
        dx = col("x") - centre["x"]
        dy = col("y") - centre["y"]
        return dx * dx + dy * dy

    return array(*(squared_distance(get("centres", index)) for index in range(k)))


def _assign_clusters(distances_df: DataFrame) -> DataFrame:
    """Assign each point to its nearest centre and aggregate each group's non-empty ``clusters``, sorted by centre."""
    nearest = element_at(
        "centres", array_position("distances", col("distance")).cast("int")
    )
    assigned = distances_df.withColumn("distance", array_min("distances")).withColumn(
        "centre", nearest
    )
    clusters = assigned.groupBy(
        "group", *(col(f"centre.{axis}").alias(f"centre_{axis}") for axis in "xy")
    ).agg(
        F.sum("weight").alias("size"),
        count("*").alias("places"),
        _point(_weighted_mean("x"), _weighted_mean("y")).alias("mean"),
        _point(max_by("x", "distance"), max_by("y", "distance")).alias("farthest"),
    )
    centre = _point(col("centre_x"), col("centre_y")).alias("centre")
    cluster_stats = struct(centre, "size", "places", "mean", "farthest")
    return clusters.groupBy("group").agg(
        array_sort(collect_list(cluster_stats)).alias("clusters")
    )


def _new_centres(k: int) -> Column:
    """Reseed missing clusters from the farthest points of clusters with more than one distinct point."""
    splittable = F.filter("clusters", lambda cluster: cluster["places"] > 1)
    return F.slice(splittable["farthest"], 1, k - size("clusters"))


def _has_converged(k: int, tolerance: float) -> Column:
    def is_within_tolerance(cluster: Column) -> Column:
        return (
            hypot(*(cluster["centre"][axis] - cluster["mean"][axis] for axis in "xy"))
            <= tolerance
        )

    return forall("clusters", is_within_tolerance) & (size(_new_centres(k)) == 0)


def _update_centres(k: int) -> Column:
    return array_sort(array_distinct(concat(col("clusters.mean"), _new_centres(k))))
