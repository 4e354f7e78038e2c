"""Tests for physical plans with broadcast joins disabled and data skewed by a hot key."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rand, spark_partition_id, when

from ratewright.functions.ratings import PAIR_COLUMNS
from ratewright.models.effect_family import fit_effect_family
from ratewright.operators import joins
from ratewright.operators.joins import lookup
from ratewright.operators.profiling import profile_genres
from ratewright.operators.ranking import top_k_per_group
from ratewright.operators.sparse_matrix import SparseMatrix
from ratewright.operators.totals import rating_totals
from ratewright.plans import (
    exploration,
)
from ratewright.sources import hot_keys
from ratewright.sources.tables import read_table, table_path
from ratewright.sources.workspace import materialize
from tests.support import generate_random_ratings, to_sorted_rows, session_settings

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
}


@pytest.fixture
def hot_movie_ratings(spark):
    movie_id_col = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(0, 60_000, 1, 6).select(
        movie_id_col.alias("movie_id"), rand(1).alias("rating")
    )


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("Initial Plan")[0]


def test_lookup_between_aggregations_on_join_key_uses_skew_join(
    spark, hot_movie_ratings, capsys
):
    with session_settings(spark, LARGE_SCALE_CONF):
        joined_df = lookup(
            hot_movie_ratings, rating_totals(hot_movie_ratings, "movie_id"), "movie_id"
        )
        result_df = joined_df.groupBy("movie_id").agg(
            F.sum(col("rating") / col("total"))
        )
        assert "skew=true" in get_final_plan(result_df, capsys)


@pytest.fixture
def marked_ratings(spark, tmp_path, monkeypatch):
    """Yield skewed ratings: 1/3 share a movie, 1/6 have a null movie_id, 1/6 duplicate one row."""
    row_type_col = col("id") % 6
    user_id_col = when(row_type_col == 3, 7).otherwise(col("id"))
    movie_id_col = (
        when(row_type_col < 2, -1)
        .when(row_type_col == 3, 2**40)
        .when(row_type_col > 3, col("id") % 999)
    )
    ratings_df = spark.range(0, 24_000, 1, 12).select(
        user_id_col.alias("user_id"), movie_id_col.alias("movie_id")
    )
    data_dir = tmp_path / "100% odd name"
    ratings_df.write.parquet(table_path(data_dir, "ratings"))
    monkeypatch.setattr(hot_keys, "SAMPLED_FILES", 9)
    no_aqe_conf = LARGE_SCALE_CONF | {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.files.minPartitionNum": "12",
    }
    with session_settings(spark, no_aqe_conf):
        yield materialize(
            read_table(spark, str(data_dir), "ratings").select(*PAIR_COLUMNS)
        )


def test_hot_keys_are_salted_across_partitions(spark, marked_ratings):
    movies_df = spark.range(-1, 500).toDF("movie_id").withColumn("title", lit("any"))
    by_partition = lookup(marked_ratings, movies_df, "movie_id").groupBy(
        spark_partition_id()
    )
    partition_sizes = [
        n for _, n, _ in by_partition.agg(count("*"), count("title")).collect()
    ]
    assert sum(partition_sizes) == 24_000
    assert max(partition_sizes) < 24_000 / 8


def test_hot_key_sampling_is_deferred_until_join_and_cached(
    spark, small_dir, monkeypatch
):
    sampled_scans = []
    monkeypatch.setattr(
        hot_keys, "mark_hot_keys", lambda scan: sampled_scans.append(scan) or scan
    )
    ratings_df, movies_df = (
        read_table(spark, small_dir, name) for name in ("ratings", "movies")
    )

    rating_totals(ratings_df, "movie_id")
    assert not sampled_scans
    for _ in range(2):
        lookup(ratings_df, movies_df, "movie_id")
    assert len(sampled_scans) == 1


def test_salt_counts_survive_sample_cache_eviction(marked_ratings):
    original_expr = str(hot_keys.get_salt_count(marked_ratings, "movie_id"))
    hot_keys._get_sampled_schema.cache_clear()
    assert "CASE" in original_expr
    assert str(hot_keys.get_salt_count(marked_ratings, "movie_id")) == original_expr


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, marked_ratings, how):
    movies_df = spark.range(-1, 500).selectExpr("id AS movie_id", "2 * id AS value")
    expected_df = marked_ratings.join(movies_df, "movie_id", how)
    actual_df = lookup(marked_ratings, movies_df, "movie_id", how=how)
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert to_sorted_rows(actual_df.select(*expected_df.columns)) == to_sorted_rows(
        expected_df
    )


def test_normal_product_does_not_shuffle_cached_matrix_entries(
    spark, marked_ratings, capsys
):
    entries_df = materialize(marked_ratings.dropna().withColumn("value", lit(1.0)))
    vectors_df = spark.range(-1, 500).selectExpr(
        "id AS movie_id", "array(1D) AS vector"
    )
    with SparseMatrix(entries_df) as matrix:
        plan = get_final_plan(matrix.normal_product(vectors_df, 1), capsys)

    plan_nodes = re.findall(
        r"Exchange|SortMergeJoin|InMemoryTableScan|InMemoryRelation", plan
    )
    scan_parents = [
        parent for parent, node in pairwise(plan_nodes) if node == "InMemoryTableScan"
    ]
    assert scan_parents == ["SortMergeJoin"] * 2


def test_top_k_applies_partial_group_limit_before_shuffle(hot_movie_ratings, capsys):
    top_k_df = top_k_per_group(hot_movie_ratings, ["movie_id"], ["rating"], 2)
    assert "row_number(), 2, Partial" in get_final_plan(top_k_df, capsys)


def test_validity_filter_and_projection_are_pushed_down(spark, small_dir, capsys):
    exploration.movie_popularity_histogram(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(rating,0.5)" in plan
    assert "ts:bigint" not in plan


def test_multi_penalty_aggregation_has_bounded_partition_sizes(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_GROUPING", 1_000)
    users_df = fit_effect_family(
        generate_random_ratings(spark, 12_000, 3_000, 50), [0, 1]
    ).users
    partition_sizes = [
        n for _, n in users_df.groupBy(spark_partition_id()).sum("user_n").collect()
    ]
    assert sum(partition_sizes) == 12_000
    assert max(partition_sizes) < 1_500


def test_repartition_by_key_spreads_hot_keys_across_partitions(
    marked_ratings, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_GROUPING", 1_200)
    by_partition = joins.repartition_by_key(marked_ratings, "movie_id", 24_000).groupBy(
        spark_partition_id()
    )
    assert max(n for _, n in by_partition.count().collect()) < 24_000 / 8


def test_genre_profile_shuffles_by_user_once_into_bounded_partitions(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "ROWS_PER_GROUPING", 1_000)
    movies_df = spark.range(50).selectExpr(
        "id AS movie_id", "'Any' AS title", "'Drama|War' AS genres"
    )
    profile_genres(
        generate_random_ratings(spark, 12_000, 3_000, 50), movies_df
    ).explain()
    plan = capsys.readouterr().out
    user_exchanges = re.findall(
        r"Exchange hashpartitioning\(([^)]*user_id[^)]*)\)", plan
    )
    assert [re.sub(r"#\w+", "", keys) for keys in user_exchanges] == ["user_id, 12"]
