from collections import Counter

import numpy as np
import pandas as pd
import pytest
from ratewright.operators import graph
from ratewright.operators.sparse_matrix import SparseMatrix, compute_truncated_svd
from ratewright.sources.tables import create_small_table
from ratewright.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    generate_random_ratings,
    make_ratings_df,
    shuffle_meter,
)

CELLS_SCHEMA = "user_id bigint, movie_id bigint, value double"


def build_bipartite_edges(ratings):
    return {
        (("user", user_id), ("movie", movie_id)) for user_id, movie_id, *_ in ratings
    }


def reference_connected_components(ratings):
    component_by_node = {}
    for edge in build_bipartite_edges(ratings):
        merged = set(edge).union(
            *(component_by_node.get(endpoint, ()) for endpoint in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    for node, component in component_by_node.items():
        movie_ids = [
            node_id for node_type, node_id in component if node_type == "movie"
        ]
        yield (*node, min(movie_ids), len(component) - len(movie_ids), len(movie_ids))


def reference_k_core(ratings, min_degree):
    edges = build_bipartite_edges(ratings)
    while True:
        degrees = Counter(endpoint for edge in edges for endpoint in edge)
        remaining_edges = {
            edge
            for edge in edges
            if min(degrees[endpoint] for endpoint in edge) >= min_degree
        }
        if remaining_edges == edges:
            return [(*node, degree) for node, degree in degrees.items()]
        edges = remaining_edges


def test_connected_components_handles_long_paths_and_overlapping_user_and_movie_ids(
    spark,
):
    movie_ids = np.random.default_rng(4).permutation(24).tolist()
    path_edges = [
        (100 + i, movie_ids[i + step], 3.0) for i in range(23) for step in (0, 1)
    ]
    disconnected_edges = [
        (0, 50, 3.0),
        (0, 50, 4.0),
        (50, -(2**40), 3.0),
        (50, 60, 3.0),
        (51, 60, 3.0),
    ]
    components_df = graph.connected_components(
        make_ratings_df(spark, path_edges + disconnected_edges)
    )
    assert_same_rows(
        components_df, reference_connected_components(path_edges + disconnected_edges)
    )


@pytest.mark.parametrize("links_per_piece", [10_000, 250], ids=["one piece", "several"])
def test_k_core_completes_cascading_removals_in_few_passes(
    spark, caplog, links_per_piece
):
    biclique_edges = [
        (user_id, movie_id, 3.0) for user_id in (-1, -2) for movie_id in (0, -1)
    ]
    path_edges = [(i, i + step, 3.0) for i in range(400) for step in (0, 1)] + [
        (399, 400, 4.0)
    ]
    cycle_edges = [
        (1000 + i, 1000 + (i + step) % 50, 3.0) for i in range(50) for step in (0, 1)
    ]
    with caplog.at_level("INFO", graph.__name__):
        k_core_df = graph.compute_k_core(
            make_ratings_df(spark, biclique_edges + path_edges + cycle_edges),
            2,
            links_per_piece,
        )
    assert_same_rows(k_core_df, reference_k_core(biclique_edges + cycle_edges, 2))
    (n_passes,) = caplog.records[-1].args
    assert n_passes <= 12


@pytest.mark.parametrize(
    ("scale", "expected"), [(300.0, [(1, 1500.0)]), (1e-9, []), (0.0, [])]
)
def test_truncated_svd_drops_near_zero_singular_values(spark, scale, expected):
    entries_df = create_small_table(
        spark, [(1, 1, 3 * scale), (1, 2, 4 * scale), (2, 3, 0.0)], CELLS_SCHEMA
    )
    actual_df = (
        compute_truncated_svd(entries_df).select("pattern", "singular_value").distinct()
    )
    assert_same_rows(actual_df, expected)


def test_normal_product_does_not_shuffle_per_user_data(spark):
    n_users = 10_000
    entries_df = generate_random_ratings(
        spark, 3 * n_users, n_users, 50
    ).withColumnRenamed("rating", "value")
    vectors_df = spark.range(50).selectExpr(
        "id AS movie_id", "array(sqrt(id)) AS vector"
    )
    with SparseMatrix(materialize(entries_df)) as matrix, shuffle_meter(
        spark
    ) as get_shuffle_bytes:
        product_df = matrix.normal_product(vectors_df, 1)
        assert len(product_df.collect()) == 50
        assert get_shuffle_bytes() < n_users


def test_normal_product_is_exact_for_user_split_across_blocks(spark):
    entries_df = generate_random_ratings(spark, 300, 10, 50).withColumnRenamed(
        "rating", "value"
    )
    hot_key_entries_df = entries_df.withMetadata(
        "user_id", {"hot_keys": {"4": {"ids": [3], "null": False}}}
    )
    vectors_df = spark.range(50).selectExpr(
        "id AS movie_id", "array(double(id)) AS vector"
    )
    with SparseMatrix(hot_key_entries_df) as matrix:
        actual = (
            matrix.normal_product(vectors_df, 1)
            .selectExpr("movie_id", "product[0]")
            .collect()
        )

    dense = entries_df.toPandas().pivot_table(
        "value", "user_id", "movie_id", "sum", fill_value=0
    )
    assert_same_rows(
        actual, list((dense.T @ (dense @ dense.columns.to_numpy())).items())
    )
