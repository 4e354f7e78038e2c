"""Data profiling for ratings: summary statistics, distributions and top movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    size,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from ratewright.functions.metrics import round_for_comparison
from ratewright.functions.ratings import PAIR_COLUMNS, RATING_COLUMNS
from ratewright.functions.times import utc_year
from ratewright.functions.titles import genre_labels, short_title
from ratewright.operators.histograms import histogram
from ratewright.operators.joins import repartition_by_key, lookup, union_all, add_titles
from ratewright.operators.ranking import top_k, top_with_ties
from ratewright.operators.splitting import rating_stratum
from ratewright.operators.totals import (
    compute_global_mean,
    rating_totals,
    add_mean_offset,
)
from ratewright.sources.workspace import materialize

NO_GENRE = "(none)"

# 2**14 registers give a standard error below 1% in a few kilobytes.
_SKETCH_PRECISION = 14


def preview_ratings(
    ratings: DataFrame, movies: DataFrame, n_rows: int = 10
) -> DataFrame:
    """Return the first rows by user and movie, with row number (``place``), title and genres."""
    first_rows = top_k(ratings, [col(name) for name in RATING_COLUMNS], n_rows)
    return lookup(first_rows, movies, "movie_id").select(
        "place", *RATING_COLUMNS, "title", "genres"
    )


def profile_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row with exact counts, rating summary statistics and matrix density."""
    # Several distinct counts in one aggregation would replicate every row before the shuffle.
    count_expr = struct(
        count_distinct("user_id").alias("users"), count("*").alias("pairs")
    )
    distinct_counts = ratings.select(*PAIR_COLUMNS).distinct().agg(count_expr).scalar()
    summary = ratings.agg(
        count("*").alias("n_ratings"),
        distinct_counts["users"].alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        distinct_counts["pairs"].alias("n_pairs"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        avg("rating").alias("mean_rating"),
        stddev_pop("rating").alias("sd_rating"),
    )
    summary = summary.withColumn(
        "n_cells", col("n_users").cast("double") * col("n_movies")
    )
    return summary.withColumn("density", try_divide("n_pairs", "n_cells"))


def compute_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Return the count, share of all rows and stratum for each rating value."""
    counts = ratings.groupBy("rating").agg(count("*").alias("n"))
    share = col("n") / counts.agg(F.sum("n")).scalar()
    return counts.withColumns({"share": share, "stratum": rating_stratum(ratings)})


def get_most_rated_movies(
    movie_totals: DataFrame, movies: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` movies by rating count, including ties."""
    top_movies = top_with_ties(movie_totals.select("movie_id", "n"), "n", k)
    return add_titles(top_movies, movies).select("movie_id", "title", "n", "place")


def get_best_and_worst_movies(
    movie_totals: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top and bottom ``k`` movies by unregularized effect, breaking ties by lower id."""
    effects = add_mean_offset(movie_totals, "b_i")
    effect = round_for_comparison("b_i")
    extremes = union_all(
        top_k(effects, [order, col("movie_id")], k).withColumn("side", lit(side))
        for side, order in (("best", -effect), ("worst", effect))
    )
    return add_titles(extremes, movies).select(
        "side", "place", "movie_id", "title", "b_i", "n"
    )


def activity_histogram(totals: DataFrame, bins: int = 30) -> DataFrame:
    """Return a log-scale histogram of rating counts per user or movie."""
    return histogram(totals, "n", bins, log=True)


def movie_offset_histogram(movie_totals: DataFrame, bins: int = 10) -> DataFrame:
    """Return a histogram of each movie's mean rating minus the global mean."""
    return histogram(add_mean_offset(movie_totals, "offset"), "offset", bins)


def user_offset_histogram(user_totals: DataFrame, bins: int = 30) -> DataFrame:
    """Return a histogram of user means minus the global mean, not adjusted for movie effects."""
    return histogram(add_mean_offset(user_totals, "offset"), "offset", bins)


def build_title_lookup(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each rated movie's full and short title, and how many share that short title."""
    titles = add_titles(ratings.select("movie_id").distinct(), movies)
    titles = materialize(titles.withColumn("short_title", short_title(col("title"))))
    by_short_title = titles.dropna(subset="short_title").groupBy("short_title")
    return lookup(
        titles, by_short_title.agg(count("*").alias("n_sharing")), "short_title"
    )


def profile_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return counts and mean rating per genre. A rating counts toward every genre of its movie."""
    labels = genre_labels(col("genres"))
    genres = when(size(labels) > 0, labels).otherwise(lit([NO_GENRE]))
    movie_totals = lookup(
        rating_totals(ratings, "movie_id"), movies.drop("title"), "movie_id"
    )
    movie_totals = materialize(movie_totals.withColumn("genres", genres))

    mean_rating = F.sum("total") / F.sum("n")
    genre_stats = (
        movie_totals.withColumn("genre", explode("genres"))
        .groupBy("genre")
        .agg(
            F.sum("n").alias("n_ratings"),
            count("*").alias("n_movies"),
            mean_rating.alias("mean_rating"),
        )
    )
    n_ratings = movie_totals.agg(F.sum("n")).first()[0] or 0
    ratings_with_genres = lookup(
        ratings, movie_totals.select("movie_id", "genres"), "movie_id"
    )
    user_counts = (
        repartition_by_key(ratings_with_genres, "user_id", n_ratings)
        .select("user_id", explode("genres").alias("genre"))
        .groupBy("genre")
        .agg(count_distinct("user_id").alias("n_users"))
    )
    effect = (col("mean_rating") - compute_global_mean(movie_totals).scalar()).alias(
        "effect"
    )
    return genre_stats.join(user_counts, "genre").select(
        "genre", "n_ratings", "n_users", "n_movies", "mean_rating", effect
    )


def build_yearly_sketches(ratings: DataFrame) -> DataFrame:
    """Return the rating count and HyperLogLog id sketches for each year (or ``unknown``)."""
    by_year = ratings.groupBy(utc_year(col("ts")).alias("year")).agg(
        count("*").alias("n_ratings"),
        hll_sketch_agg("user_id", _SKETCH_PRECISION).alias("users"),
        hll_sketch_agg("movie_id", _SKETCH_PRECISION).alias("movies"),
    )
    period = coalesce(col("year").cast("string"), lit("unknown"))
    return by_year.select(period.alias("period"), "n_ratings", "users", "movies")


def profile_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct user and movie counts per period, plus an overall ``all`` row."""
    overall = sketches.agg(
        lit("all").alias("period"),
        coalesce(F.sum("n_ratings"), lit(0)).alias("n_ratings"),
        hll_union_agg("users").alias("users"),
        hll_union_agg("movies").alias("movies"),
    )
    return sketches.unionByName(overall).select(
        "period",
        "n_ratings",
        hll_sketch_estimate("users").alias("approx_users"),
        hll_sketch_estimate("movies").alias("approx_movies"),
    )
