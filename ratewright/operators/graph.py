"""Graph algorithms on the bipartite user-movie graph, where each rated pair is an edge."""

import logging
import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from ratewright.functions.ratings import (
    ENTITY_KEY_COLUMNS,
    PAIR_COLUMNS,
    SIDE_ID_COLUMNS,
    explode_sides,
)
from ratewright.operators.joins import lookup, select_side, union_sides
from ratewright.sources.hot_keys import mark_hot_keys
from ratewright.sources.workspace import IterationCheckpointer, materialize

logger = logging.getLogger(__name__)

_EDGE_COLUMNS = ("node", "parent")
_PASSES_BEFORE_SHORTCUT = 3
_EDGES_PER_PARTITION = 1_000_000
_SHRINK_RATIO_THRESHOLD = 0.9


def get_vertices(ratings: DataFrame) -> DataFrame:
    """Return the distinct users and movies in ``ratings`` as ``(side, id)`` rows."""
    return ratings.select(explode_sides()).distinct()


def connected_components(ratings: DataFrame) -> DataFrame:
    """Label each user and movie with its ``component``, the smallest movie id reachable from it.

    User vertices are contracted first by connecting each user's movies to that user's smallest
    movie id, which leaves a much smaller movie-only graph.
    """
    user_min_movies = materialize(
        ratings.groupBy("user_id").agg(F.min("movie_id").alias("node"))
    )
    user_min_movies = mark_hot_keys(user_min_movies, ["node"])
    edges = lookup(ratings, user_min_movies, "user_id").selectExpr(
        "movie_id AS node", "node AS parent"
    )
    edges = mark_hot_keys(materialize(edges.distinct()), _EDGE_COLUMNS)
    roots = contract_to_stars(edges.filter("node != parent"))

    movies = edges.select("node").distinct().withColumn("movie_id", col("node"))
    vertices = lookup(union_sides(user_min_movies, movies), roots, "node")
    vertices = vertices.select(
        "side", "id", coalesce("parent", "node").alias("component")
    )
    vertices = mark_hot_keys(materialize(vertices), ["component"])
    size_exprs = [
        count_if(col("side") == side).alias(f"n_{side}s") for side in SIDE_ID_COLUMNS
    ]
    return lookup(vertices, vertices.groupBy("component").agg(*size_exprs), "component")


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire ``node > parent`` edges until every node's only parent is its component's minimum.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), so the number of
    passes is logarithmic in path length, and high-degree nodes only need a map-side minimum.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession, keep=2)
    while not _is_star_forest(edges):
        # Large star: attach each node's children to its smallest parent.
        grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
        large_star = lookup(edges, grandparents, "parent")
        large_star = large_star.select(
            "node", coalesce("smallest", "parent").alias("parent")
        )
        edges = mark_hot_keys(checkpointer.save(large_star.distinct()), _EDGE_COLUMNS)

        # Small star: attach each node's other parents to its smallest parent too.
        small_star = lookup(edges, _get_min_parents(edges), "node")
        child = expr("if(parent = smallest, node, parent)")
        small_star = small_star.select(
            child.alias("node"), col("smallest").alias("parent")
        )
        edges = mark_hot_keys(checkpointer.save(small_star.distinct()), _EDGE_COLUMNS)
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree one."""
    endpoints = edges.unpivot([], list(_EDGE_COLUMNS), "role", "id").groupBy("id")
    degrees = endpoints.agg(
        F.max(col("role") == "node").alias("is_child"), F.count("*").alias("degree")
    )
    return degrees.filter("is_child AND degree > 1").isEmpty()


def compute_k_core(
    ratings: DataFrame,
    min_degree: int = 10,
    edges_per_partition: int = _EDGES_PER_PARTITION,
) -> DataFrame:
    """Return the vertices of the largest subgraph where every degree is at least ``min_degree``.

    Vertices below the threshold are peeled until none remain, with no iteration limit. Their edges
    are removed too, so each pass reads only the output of the previous one.
    ``edges_per_partition`` controls how the work is split and does not affect the result.
    """
    edge_checkpointer, vertex_checkpointer = (
        IterationCheckpointer(ratings.sparkSession) for _ in range(2)
    )
    edges = edge_checkpointer.save(ratings.select(*PAIR_COLUMNS).distinct())
    movie_partitions = None
    repartition_at = _PASSES_BEFORE_SHORTCUT
    for n_passes in count():
        degrees = (
            edges.select(explode_sides())
            .groupBy(*ENTITY_KEY_COLUMNS)
            .agg(F.count("*").alias("n_links"))
        )
        vertices = vertex_checkpointer.save(degrees)
        if vertices.filter(col("n_links") < min_degree).isEmpty():
            logger.info("the core settled after %d passes", n_passes)
            return vertices
        remaining = vertices.filter(col("n_links") >= min_degree)
        if n_passes >= _PASSES_BEFORE_SHORTCUT:
            low_degree_edges = _get_low_degree_edges(edges, vertices, min_degree)
            if n_passes == repartition_at:
                movie_partitions = _partition_graph(
                    low_degree_edges, edges_per_partition
                )
                repartition_at = 8 * n_passes
            removals = _find_cascading_removals(
                low_degree_edges, movie_partitions, min_degree
            )
            remaining = vertex_checkpointer.save(
                remaining.join(removals, list(ENTITY_KEY_COLUMNS), "left_anti")
            )
        edges = edge_checkpointer.save(filter_ratings_by_vertices(edges, remaining))


def _get_low_degree_edges(
    edges: DataFrame, vertices: DataFrame, min_degree: int
) -> DataFrame:
    """Return edges between vertices of degree below ``2 * min_degree``, with both degrees."""
    low_degree_vertices = vertices.filter(col("n_links") < 2 * min_degree)
    for side, key in SIDE_ID_COLUMNS.items():
        degrees = select_side(low_degree_vertices, side).withColumnRenamed(
            "n_links", f"{side}_links"
        )
        edges = lookup(edges, degrees, key, how="inner")
    return edges


def _partition_graph(
    low_degree_edges: DataFrame, edges_per_partition: int
) -> DataFrame:
    """Assign each movie a bounded-size partition (``piece``), aiming to colocate connected movies.

    Each movie starts in its own cluster. On every iteration, each cluster merges into its neighbor
    with the lowest hash, unless the result would exceed the size limit. Whole clusters are then
    hash-partitioned.
    """
    checkpointer = IterationCheckpointer(low_degree_edges.sparkSession)
    edges = checkpointer.save(
        low_degree_edges.select(*PAIR_COLUMNS, xxhash64("movie_id").alias("cluster"))
    )
    n_edges, n_clusters = edges.agg(F.count("*"), count_distinct("cluster")).first()
    n_partitions = max(math.ceil(n_edges / edges_per_partition), 1)

    previous_n_clusters = math.inf
    while (
        n_partitions > 1 and n_clusters < _SHRINK_RATIO_THRESHOLD * previous_n_clusters
    ):
        with_user_min = edges.withColumn(
            "lowest", F.min("cluster").over(Window.partitionBy("user_id"))
        )
        with_target = with_user_min.withColumn(
            "wanted", F.min("lowest").over(Window.partitionBy("cluster"))
        )
        with_target_size = lookup(
            with_target, with_target.groupBy("wanted").count(), "wanted"
        )
        can_merge = col("count") <= edges_per_partition
        cluster = xxhash64(
            can_merge, when(can_merge, col("wanted")).otherwise(col("cluster"))
        )
        edges = checkpointer.save(
            with_target_size.select(*PAIR_COLUMNS, cluster.alias("cluster"))
        )
        previous_n_clusters = n_clusters
        n_clusters = edges.select("cluster").distinct().count()
    return edges.select(
        "movie_id", pmod("cluster", lit(n_partitions)).alias("piece")
    ).distinct()


def _find_cascading_removals(
    low_degree_edges: DataFrame, movie_partitions: DataFrame, min_degree: int
) -> DataFrame:
    """Find vertices that cascading removals are guaranteed to drop from the k-core.

    A cascade would otherwise cost one pass per step. Since it propagates along low-degree edges,
    each partition of those edges is peeled to completion within a task. A partition sees only a
    subset of the removals, so any vertex removed locally is also removed in the full graph. A movie
    that became low-degree after the last partitioning uses its own id as its partition.
    """
    assigned_edges = lookup(low_degree_edges, movie_partitions, "movie_id")
    partitions = assigned_edges.withColumn(
        "piece", coalesce("piece", "movie_id")
    ).groupBy("piece")
    return partitions.applyInArrow(
        lambda partition: _peel_partition(partition, min_degree), "side string, id long"
    )


def _peel_partition(partition: pa.Table, min_degree: int) -> pa.Table:
    """Peel one partition of edges and return the vertices that end up below ``min_degree``."""
    users, user_indices = np.unique(
        partition["user_id"].to_numpy(), return_inverse=True
    )
    movies, movie_indices = np.unique(
        partition["movie_id"].to_numpy(), return_inverse=True
    )
    endpoints = np.stack([user_indices, len(users) + movie_indices])
    degrees = np.empty(len(users) + len(movies), dtype=np.int64)
    degrees[endpoints] = [
        partition["user_links"].to_numpy(),
        partition["movie_links"].to_numpy(),
    ]
    while (drop_mask := (degrees[endpoints] < min_degree).any(axis=0)).any():
        np.subtract.at(degrees, endpoints[:, drop_mask], 1)
        endpoints = endpoints[:, ~drop_mask]
    sides = np.repeat(["user", "movie"], [len(users), len(movies)])
    vertices = pa.table({"side": sides, "id": np.concatenate([users, movies])})
    return vertices.filter(degrees < min_degree)


def filter_ratings_by_vertices(ratings: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the ratings whose user and movie both appear in a ``(side, id)`` vertex table."""
    for side, key in SIDE_ID_COLUMNS.items():
        ratings = lookup(
            ratings, select_side(vertices, side).select(key), key, how="left_semi"
        )
    return ratings
