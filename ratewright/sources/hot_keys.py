"""Detection of hot user and movie keys that need salting to avoid join skew.

A large table is sampled once, and its hot keys are stored as metadata on the id columns. Spark
propagates that metadata through filters, joins, renames and scratch tables, so any later ``lookup``
on those columns can salt the hot keys without rescanning the data.
"""

import json
import math
import re
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from ratewright.functions.ratings import PAIR_COLUMNS
from ratewright.sources import files

SAMPLED_FILES = 200
SAMPLE_SIZE = 200_000

_METADATA_KEY = "hot_keys"
_PENDING_METADATA_KEY = "hot_keys_pending"
_MIN_SAMPLE_COUNT = 20

# Column metadata is persisted with a table, so another process's may refer to deleted files.
_PROCESS_TOKEN = uuid.uuid4().hex

# Split a hot key until each salt bucket is at most this fraction of an average shuffle partition.
_SALT_PARTITION_FRACTION = 0.25


def mark_hot_keys(df: DataFrame, keys: Sequence[str] = PAIR_COLUMNS) -> DataFrame:
    """Sample a file scan and record the hot values of its integer ``keys`` as column metadata.

    The sample only affects how joins are distributed across tasks, never their results. Tables
    small enough to broadcast are not sampled, since they cannot overload a task.
    """
    spark = df.sparkSession
    paths = df.inputFiles()
    n_files = len(paths)
    if n_files < SAMPLED_FILES and files.get_total_bytes(
        spark, paths
    ) <= _get_broadcast_threshold(spark):
        return df

    # Filtering on the file path prunes the other files without opening them.
    file_bucket = pmod(xxhash64("_metadata.file_path"), lit(n_files))
    keys_df = df.filter(file_bucket < SAMPLED_FILES).select(*keys)
    n_rows = max(keys_df.count(), 1)
    n_sampled = min(n_rows, SAMPLE_SIZE)
    rows_per_salt = (
        _SALT_PARTITION_FRACTION
        * n_sampled
        / int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    sample_df = keys_df.sample(n_sampled / n_rows, seed=0).unpivot(
        [], list(keys), "key", "id"
    )
    counts_df = sample_df.groupBy("key", "id").count()

    hot_keys = {key: defaultdict(list) for key in keys}
    for key, value, count in counts_df.filter(
        col("count") > max(rows_per_salt, _MIN_SAMPLE_COUNT)
    ).collect():
        n_salts = 2 ** math.ceil(math.log2(count / rows_per_salt))
        hot_keys[key][str(n_salts)].append(value)
    for key, ids_by_salt_count in hot_keys.items():
        if ids_by_salt_count:
            groups = {
                n_salts: _encode_key_group(values)
                for n_salts, values in ids_by_salt_count.items()
            }
            df = df.withMetadata(key, {_METADATA_KEY: groups})
    return df


def scan_with_skew_metadata(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a persistent table. A user-movie table is sampled lazily, when a join first needs it.

    The id column metadata holds everything needed to reload the table, so no state is kept here.
    """
    df = spark.read.load(path, file_format, schema, **(options or {})).to(schema)
    if not set(PAIR_COLUMNS) <= set(schema.names):
        return df
    ticket = json.dumps(
        [uuid.uuid4().hex, path, file_format, schema.toDDL(), options or {}]
    )
    for key in PAIR_COLUMNS:
        df = df.withMetadata(
            key, {_PENDING_METADATA_KEY: [_PROCESS_TOKEN, ticket, key]}
        )
    return df


def get_salt_count(df: DataFrame, key: str) -> Column | None:
    """Return the number of salt buckets for each value of ``key``, or None if no value is hot."""
    cases = []
    for n_salts, group in _get_skew_metadata(df, key).items():
        if group["ids"]:
            cases.append(
                f"WHEN {key} IN ({', '.join(map(str, group['ids']))}) THEN {n_salts}"
            )
        if group["null"]:
            cases.append(f"WHEN {key} IS NULL THEN {n_salts}")
    return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None


def _get_skew_metadata(df: DataFrame, key: str) -> dict[str, dict[str, object]]:
    metadata = df.schema[key].metadata
    process_token, *source = metadata.get(_PENDING_METADATA_KEY, [None])
    if process_token == _PROCESS_TOKEN:
        ticket, column = source
        metadata = _get_sampled_schema(df.sparkSession, ticket)[column].metadata
    return metadata.get(_METADATA_KEY, {})


@lru_cache(maxsize=1_000)
def _get_sampled_schema(spark: SparkSession, ticket: str) -> StructType:
    """Return a table's schema with hot key metadata. Cache eviction only causes resampling."""
    _, *load_args, options = json.loads(ticket)
    return mark_hot_keys(spark.read.load(*load_args, **options)).schema


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return max(int(number), 0) * 1024 ** " kmgtp".index(unit or " ")


def _encode_key_group(values: list[int | None]) -> dict[str, object]:
    return {
        "ids": sorted(value for value in values if value is not None),
        "null": None in values,
    }
