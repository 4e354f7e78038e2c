"""Helpers for building small inputs and comparing results."""

import math
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewright.plans.shared_sql import VALID_RATING_CONDITION
from ratewright.sources.tables import (
    RATING_SCHEMA,
    SCHEMAS,
    create_small_table,
    table_path,
)


def make_arrow_table(rows, schema):
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_ratings_df(spark, rows):
    """Build a DataFrame from ``(user, movie, rating)`` or ``(user, movie, rating, ts)`` tuples."""
    return create_small_table(spark, [(*row, None)[:4] for row in rows], RATING_SCHEMA)


def write_tables(data_dir, **rows_by_table):
    """Write every table to ``data_dir`` and return its path. Unspecified tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            table_path(data_dir, name),
        )
    return str(data_dir)


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def read_valid_ratings(data_dir, table="ratings"):
    return run_sql(
        data_dir, f"SELECT * FROM {table} WHERE {VALID_RATING_CONDITION}"
    ).to_pandas()


def with_baseline(train, ratings):
    """Add a one-pass ``baseline`` fitted on ``train``, dropping rows with an unknown user or movie."""
    movie_means = train.groupby("movie_id").rating.mean()
    user_effects = (
        (train.rating - train.movie_id.map(movie_means)).groupby(train.user_id).mean()
    )
    ratings = ratings.assign(
        baseline=ratings.movie_id.map(movie_means) + ratings.user_id.map(user_effects)
    )
    return ratings.dropna(subset="baseline")


def vectors_by_id(factors):
    """Return the valid vectors from a two-column table of IDs and factors, keyed by ID."""
    return {
        key: vector
        for key, vector in factors.itertuples(index=False)
        if vector is not None and len(vector) == 30 and np.isfinite(vector).all()
    }


def root_mean_square(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table or list to row tuples in a deterministic order."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        floats = [value for value in row if isinstance(value, float)]
        return non_floats, [
            (1, 0) if math.isnan(value) else (0, round(value, 7)) for value in floats
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates, with floats equal within 1e-9."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        approx_row = tuple(
            (
                pytest.approx(value, abs=1e-9, nan_ok=True)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )
        assert (
            actual_row == expected_row or actual_row == approx_row
        ), f"found {actual_row}, expected {expected_row}"


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffle_meter(spark):
    """Disable auto-broadcast joins and yield a function returning the bytes in new shuffle files."""

    def get_shuffle_file_sizes():
        sizes = {}
        for path in Path(spark.conf.get("spark.local.dir")).glob(
            "blockmgr-*/*/shuffle_*.data"
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda: sum(
            size
            for path, size in get_shuffle_file_sizes().items()
            if path not in existing_files
        )


def generate_random_ratings(spark, n_rows, n_users, n_movies):
    """Generate about ten years of ratings, with users and movies spread pseudo-randomly across rows."""
    return spark.range(n_rows, numPartitions=3).selectExpr(
        f"pmod(xxhash64(id, 1), {n_users}) AS user_id",
        f"pmod(xxhash64(id, 2), {n_movies}) AS movie_id",
        "(1 + pmod(xxhash64(id, 3), 10)) / 2 AS rating",
        "1000000000 + pmod(xxhash64(id, 4), 300000000) AS ts",
    )


def list_scratch_tables(spark):
    """Return the directories of all existing scratch tables."""
    return set(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("ratewright/scratch/*")
    )
