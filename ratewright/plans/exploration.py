"""Exploratory analysis jobs that profile the ratings before model fitting."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators import matrix_views, profiling
from ratewright.operators.totals import rating_totals
from ratewright.sources.store import Store
from ratewright.sources.tables import read_ratings, read_table


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten ratings ordered by user and movie, with titles and genres."""
    return profiling.preview_ratings(
        read_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating, user and movie counts, the rating range and the matrix density."""
    return profiling.profile_ratings(read_ratings(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating value's frequency and its stratum for stratified splitting."""
    return profiling.compute_rating_distribution(read_ratings(spark, data_dir))


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-rated movies, including ties."""
    movies = read_table(spark, data_dir, "movies")
    return profiling.get_most_rated_movies(
        _read_rating_totals(spark, data_dir, "movie_id"), movies
    )


def popular_movie_crosstab(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate a few users' ratings of the most-rated movies; also save a ``wide`` pivot."""
    cells = matrix_views.crosstab(
        read_ratings(spark, data_dir), most_rated_movies(spark, data_dir)
    )
    with Store(spark, out_dir).draft("crosstab") as version:
        cells = version.write("cells", cells)
        version.write_series("wide", matrix_views.widen_crosstab(cells))
    return cells


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 100 users, regardless of their rating counts."""
    return matrix_views.sample_keys(
        read_ratings(spark, data_dir), "user", matrix_views.BLOCK_SIZE
    )


def sparsity_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sample 100 users by 100 movies and flag the rated cells; also save a ``transposed`` copy."""
    with Store(spark, out_dir).draft("sparsity_sample") as version:
        block = version.write(
            "cells", matrix_views.sample_block(read_ratings(spark, data_dir))
        )
        version.write("transposed", matrix_views.transpose_block(block))
    return block


def movie_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin log-scale histogram of rating counts per movie."""
    return profiling.activity_histogram(
        _read_rating_totals(spark, data_dir, "movie_id")
    )


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin log-scale histogram of rating counts per user."""
    return profiling.activity_histogram(_read_rating_totals(spark, data_dir, "user_id"))


def movie_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 10-bin histogram of movie effects."""
    return profiling.movie_offset_histogram(
        _read_rating_totals(spark, data_dir, "movie_id")
    )


def user_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of users' mean offsets from the global mean rating."""
    return profiling.user_offset_histogram(
        _read_rating_totals(spark, data_dir, "user_id")
    )


def best_and_worst_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best and ten worst movies by raw effect, with their rating counts."""
    movies = read_table(spark, data_dir, "movies")
    return profiling.get_best_and_worst_movies(
        _read_rating_totals(spark, data_dir, "movie_id"), movies
    )


def short_title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map rated movies to their full and shortened titles, and count short-title collisions."""
    movies = read_table(spark, data_dir, "movies")
    return profiling.build_title_lookup(read_ratings(spark, data_dir), movies)


def genre_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile user counts and mean ratings by genre, to assess genre as a model feature."""
    movies = read_table(spark, data_dir, "movies")
    return profiling.profile_genres(read_ratings(spark, data_dir), movies)


def approx_yearly_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct users and movies per year and overall from stored, mergeable sketches."""
    sketches = profiling.build_yearly_sketches(read_ratings(spark, data_dir))
    stored_sketches = Store(spark, out_dir).publish("yearly_sketches", sketches)
    return profiling.profile_from_sketches(stored_sketches)


def _read_rating_totals(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return rating_totals(read_ratings(spark, data_dir), key)
