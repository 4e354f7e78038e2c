"""Extend the effect model with per-user genre affinities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, explode_outer, zeroifnull

from ratewright.functions.ratings import PAIR_COLUMNS, clamp_rating
from ratewright.functions.titles import genre_labels
from ratewright.models.effects import DEFAULT_PENALTY, EffectModel
from ratewright.operators.joins import lookup


def compute_genre_affinities(
    model: EffectModel,
    ratings: DataFrame,
    movies: DataFrame,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Return each user's regularized mean residual per genre as ``(user_id, genre, affinity)``."""
    residuals = model.residuals(_join_genres(ratings, movies))
    by_genre = residuals.withColumn("genre", explode("genres")).groupBy(
        "user_id", "genre"
    )
    return by_genre.agg((F.sum("residual") / (count("*") + penalty)).alias("affinity"))


def predict_with_genres(
    model: EffectModel, affinities: DataFrame, pairs: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return ``baseline`` and ``prediction`` for each distinct pair with a known user and movie.

    The prediction is the baseline plus the user's mean affinity for the movie's genres, clamped.
    """
    known_pairs = model.attach(
        _join_genres(pairs.select(*PAIR_COLUMNS).distinct(), movies)
    )
    known_pairs = known_pairs.withColumn("baseline", model.baseline).dropna(
        subset="baseline"
    )
    by_genre = known_pairs.withColumn("genre", explode_outer("genres"))
    baseline = F.max("baseline")
    affinity = avg(zeroifnull("affinity"))
    return (
        lookup(by_genre, affinities, "user_id", "genre")
        .groupBy(*PAIR_COLUMNS)
        .agg(
            baseline.alias("baseline"),
            clamp_rating(baseline + affinity).alias("prediction"),
        )
    )


def _join_genres(df: DataFrame, movies: DataFrame) -> DataFrame:
    movie_genres = movies.select(
        "movie_id", genre_labels(col("genres")).alias("genres")
    )
    return lookup(df, movie_genres, "movie_id")
