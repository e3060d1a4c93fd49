"""Pickup and drop-off location analytics. Each function expects one row per ride and ignores invalid coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    row_number,
)

from curbside.functions.geo import cell, cell_coordinates, cell_id, is_valid_coordinate
from curbside.operators.components import connected_components
from curbside.operators.joins import null_safe_join
from curbside.operators.kmeans import grouped_kmeans
from curbside.operators.pagerank import pagerank
from curbside.workspace import materialize

# Offsets to four of a cell's eight neighbours. Adjacency is symmetric, so the other four would duplicate edges.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def top_routes(rides: DataFrame, count: int = 10) -> DataFrame:
    """Return each city's busiest directed routes between grid cells, with their mean fee."""
    route_col_names = ("from_x", "from_y", "to_x", "to_y")
    route_cols = [
        coord.alias(name)
        for coord, name in zip(
            (*_cell("starting"), *_cell("dest")), route_col_names, strict=True
        )
    ]
    valid_rides = rides.dropna(subset="city_id").filter(
        _has_valid_coordinates("starting") & _has_valid_coordinates("dest")
    )
    routes = valid_rides.groupBy("city_id", *route_cols).agg(
        F.count("*").alias("total"), avg("pre_total_fee").alias("mean_fee")
    )
    # Filtering on the row number lets each task keep only its local top routes per city before the shuffle.
    position = row_number().over(
        Window.partitionBy("city_id").orderBy(desc("total"), *route_col_names)
    )
    ranked = routes.select(
        "city_id", position.alias("position"), *route_col_names, "total", "mean_fee"
    )
    return ranked.filter(col("position") <= count)


def pickup_hotspots(rides: DataFrame, busy_factor: int = 2) -> DataFrame:
    """Cluster each city's adjacent busy cells, including diagonals, into hotspots identified by their minimum cell.

    A cell is busy if it has at least ``busy_factor`` times its city's mean pickups per cell.
    """
    busy_cells = materialize(_find_busy_cells(rides, busy_factor), "busy-cells")
    x, y = col("cell_x"), col("cell_y")

    def node_id(dx: int = 0, dy: int = 0) -> Column:
        return concat_ws(",", x + dx, y + dy, "city_id")

    neighbours = explode(array(*(node_id(*offset) for offset in _FORWARD_NEIGHBOURS)))
    edges = busy_cells.select(node_id().alias("a"), neighbours.alias("b")).join(
        busy_cells.select(node_id().alias("b")), "b", "semi"
    )
    labelled = busy_cells.withColumn("node", node_id()).join(
        connected_components(edges), "node", "left"
    )
    hotspot_cells = materialize(
        labelled.withColumn("component", coalesce("component", "node")), "hotspot-cells"
    )
    hotspots = hotspot_cells.groupBy("component").agg(
        F.min(cell_id(x, y)).alias("smallest"),
        F.sum("pickups").alias("hotspot_pickups"),
    )
    hotspot_x, hotspot_y = cell_coordinates(col("smallest"))
    return null_safe_join(hotspot_cells, hotspots, ["component"]).select(
        *busy_cells.columns,
        hotspot_x.alias("hotspot_x"),
        hotspot_y.alias("hotspot_y"),
        "hotspot_pickups",
    )


def zone_rank(rides: DataFrame, iterations: int = 20) -> DataFrame:
    """Score grid cells by PageRank on the origin-destination graph. High scores show where vehicles accumulate."""
    valid_rides = rides.filter(
        _has_valid_coordinates("starting") & _has_valid_coordinates("dest")
    )
    edges = valid_rides.select(
        cell_id(*_cell("starting")).alias("src"), cell_id(*_cell("dest")).alias("dst")
    )
    x, y = cell_coordinates(col("node"))
    return pagerank(edges, iterations).select(
        x.alias("cell_x"), y.alias("cell_y"), "score"
    )


def pickup_stands(
    rides: DataFrame, stands: int = 8, tolerance: float = 0.0015
) -> DataFrame:
    """Choose stand locations per city by k-means clustering of pickups.

    Each stand is within ``tolerance`` degrees of the centroid of the pickups nearest to it.
    """
    pickups = rides.dropna(subset="city_id").filter(_has_valid_coordinates("starting"))
    points = pickups.select("city_id", "starting_lng", "starting_lat").toDF(
        "group", "x", "y"
    )
    return grouped_kmeans(points, stands, tolerance).toDF(
        "city_id", "stand", "lng", "lat", "pickups"
    )


def _has_valid_coordinates(prefix: str) -> Column:
    return is_valid_coordinate(col(f"{prefix}_lng"), col(f"{prefix}_lat"))


def _cell(prefix: str) -> tuple[Column, Column]:
    return cell(col(f"{prefix}_lng")), cell(col(f"{prefix}_lat"))


def _find_busy_cells(rides: DataFrame, busy_factor: int) -> DataFrame:
    x, y = _cell("starting")
    pickups = rides.dropna(subset="city_id").filter(_has_valid_coordinates("starting"))
    cell_counts = pickups.groupBy("city_id", x.alias("cell_x"), y.alias("cell_y")).agg(
        F.count("*").alias("pickups")
    )
    city_totals = cell_counts.groupBy("city_id").agg(
        F.count("*").alias("city_cells"), F.sum("pickups").alias("city_pickups")
    )
    is_busy = col("pickups") * col("city_cells") >= col("city_pickups") * busy_factor
    return (
        null_safe_join(cell_counts, city_totals, ["city_id"])
        .filter(is_busy)
        .select(*cell_counts.columns)
    )
