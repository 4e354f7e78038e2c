"""Data quality checks for the assumptions the models make about a ratings table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from ratewright.functions.ratings import (
    PAIR_COLUMNS,
    RATING_COLUMNS,
    has_pair_ids,
    is_in_rating_range,
)
from ratewright.operators.joins import lookup


def count_check_failures(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the rows that fail each check, as ``(check_name, n)``. A row may fail several checks.

    A single scan is rolled up from distinct rows to user-movie pairs to movies, so each shuffle is
    smaller than the previous one and the catalog is joined to one row per movie.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("all_rows")))

    def roll_up(df: DataFrame, keys: tuple[str, ...], **checks: Column) -> DataFrame:
        count_columns = [
            name for name in df.columns if name not in (*RATING_COLUMNS, "listed")
        ]
        aggregates = {name: F.sum(name) for name in count_columns} | checks
        return df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )

    n_duplicates = col("all_rows") - 1
    distinct_rows = ratings.groupBy(*RATING_COLUMNS).agg(count("*").alias("all_rows"))
    by_pair = roll_up(
        distinct_rows,
        PAIR_COLUMNS,
        null_user=count_rows_where(isnull("user_id")),
        null_movie=count_rows_where(isnull("movie_id")),
        null_rating=count_rows_where(isnull("rating")),
        null_ts=count_rows_where(isnull("ts")),
        off_scale=count_rows_where(~is_in_rating_range(col("rating"))),
        exact_copy=F.sum(n_duplicates),
    )
    by_movie = roll_up(
        by_pair, ("movie_id",), repeated_pair=F.sum(when(has_pair_ids(), n_duplicates))
    )
    by_movie = lookup(
        by_movie, movies.select("movie_id", lit(True).alias("listed")), "movie_id"
    )
    not_in_catalog = isnotnull("movie_id") & isnull("listed")
    counts = roll_up(by_movie, (), unlisted_movie=count_rows_where(not_in_catalog))
    return counts.unpivot([], counts.columns, "check_name", "n").fillna(0)
