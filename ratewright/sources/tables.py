"""Readers for the site's Parquet tables. Schemas are declared, never inferred."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewright.functions.ratings import is_valid_rating
from ratewright.sources.hot_keys import scan_with_skew_metadata

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"

# Timestamps are timezone-naive and represent UTC; ``ts`` is in Unix epoch seconds.
SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "holdout_ratings": RATING_SCHEMA,
    "later_ratings": RATING_SCHEMA,
    "movies": "movie_id bigint, title string, genres string",
    "rating_lines": "line_id bigint, line string",
    "movie_lines": "line_id bigint, line string",
    "rating_events": (
        "event_id bigint, user_id bigint, movie_id bigint, kind string, rating double, "
        "event_time timestamp_ntz, received_at timestamp_ntz"
    ),
    "score_requests": (
        "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp_ntz"
    ),
    "submissions": "team string, user_id bigint, movie_id bigint, prediction double",
    "user_factors": "user_id bigint, factors array<double>",
    "movie_factors": "movie_id bigint, factors array<double>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table unfiltered, attaching hot key metadata if it has user and movie ids."""
    return _scan(spark, table_path(data_dir, name), name)


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the rating history."""
    return read_table(spark, data_dir, "ratings").where(is_valid_rating())


def read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the holdout set used for model evaluation."""
    return read_table(spark, data_dir, "holdout_ratings").where(is_valid_rating())


def read_later_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid ratings submitted after the rating history and the event feed."""
    return read_table(spark, data_dir, "later_ratings").where(is_valid_rating())


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving under ``path``, using the named table's schema.

    Hot user and movie keys are detected from the files already present.
    """
    reader = spark.readStream.schema(_scan(spark, path, name).schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small local DataFrame that Spark can plan and read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _scan(spark: SparkSession, path: str, name: str) -> DataFrame:
    return scan_with_skew_metadata(spark, path, StructType.fromDDL(SCHEMAS[name]))
