"""Jobs that ingest and validate ratings and movie catalogs before modeling."""

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators.joins import lookup
from ratewright.operators.merging import latest_per_pair
from ratewright.operators.quality import count_check_failures
from ratewright.sources import delimited
from ratewright.sources.archive import restore_text
from ratewright.sources.store import Store
from ratewright.sources.tables import read_ratings, read_table
from ratewright.stages.ingest import ingest_movies, ingest_ratings


def ingest_rating_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw ratings file into a typed table and quarantine invalid lines."""
    store = Store(spark, out_dir)
    return ingest_ratings(store, restore_text(store, data_dir, "rating_lines")).read()


def ingest_movie_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the raw catalog file into a typed table with one row per line and titles unchanged."""
    store = Store(spark, out_dir)
    path = restore_text(store, data_dir, "movie_lines", keep_order=True)
    return ingest_movies(store, path).read().select("movie_id", "title", "genres")


def audit_rating_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List rejected rating lines, each with its first validation error, for upstream correction."""
    rejected = delimited.get_rejected_lines(read_table(spark, data_dir, "rating_lines"))
    return Store(spark, out_dir).publish("rejected_lines", rejected)


def check_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the unfiltered ratings table that fail each data quality check."""
    ratings = read_table(spark, data_dir, "ratings")
    return count_check_failures(ratings, read_table(spark, data_dir, "movies"))


def enrich_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join title and genres onto all ratings, valid or not, without dropping or duplicating any."""
    ratings, movies = (
        read_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    enriched = lookup(ratings, movies, "movie_id")
    return Store(spark, out_dir).publish("enriched_ratings", enriched)


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the rating history, keeping the latest rating per user-movie pair."""
    return latest_per_pair(read_ratings(spark, data_dir))
