"""Join and union helpers that handle data skew from hot users or movies."""

from collections.abc import Iterable
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    spark_partition_id,
)

from ratewright.functions.ratings import PAIR_COLUMNS, SIDE_ID_COLUMNS
from ratewright.session import compute_task_count
from ratewright.sources.hot_keys import get_salt_count

ROWS_PER_GROUPING = 1_000_000
MAX_BROADCAST_KEYS = 50_000

_SALT_COLUMN = "_salt"


def lookup(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have no null keys and at most a few rows per key.

    No join hint is set: Spark broadcasts the lookup table if it measures it as small, and shuffles
    otherwise. Shuffle skew is handled in two ways. Keys flagged by ``mark_hot_keys`` are salted.
    Other skewed partitions are split by adaptive query execution (AQE), but only if the join does
    not share its shuffles with an aggregation. The lookup table usually comes from an aggregation
    on the same key, so the join uses null-safe equality to get its own partitioning expressions.
    """
    df, lookup_df, keys = _salt_hot_keys(df, lookup_df, keys)
    aliases = {key: f"_table_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how)
    return joined.drop(_SALT_COLUMN, *aliases.values())


def lookup_with_partial_broadcast(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Run a left ``lookup`` that broadcasts the most frequent keys and shuffles only the rest.

    ``lookup_df`` should be materialized and have each key's row count in ``n``, which is not added
    to the result. ``df`` may be scanned twice.
    """
    freq_bucket = floor(4 * log2(greatest("n", lit(1))))
    key_counts = dict(
        sorted(lookup_df.groupBy(freq_bucket).count().collect(), reverse=True)
    )
    rare = [
        bucket
        for bucket, n in zip(key_counts, accumulate(key_counts.values()))
        if n > MAX_BROADCAST_KEYS
    ]
    if not rare:
        return lookup(df, broadcast(lookup_df.drop("n")), key)
    common_df, rare_df = (
        lookup_df.filter(cond).drop("n")
        for cond in (freq_bucket > rare[0], freq_bucket <= rare[0])
    )
    shuffled = lookup(df.join(broadcast(common_df), key, "left_anti"), rare_df, key)
    combined = df.join(broadcast(common_df), key).unionByName(shuffled)
    return combined.select(*df.columns, *common_df.drop(key).columns)


def repartition_by_key(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition by ``key`` into bounded-size partitions before aggregating on that key.

    With high-cardinality, unclustered keys, map-side aggregation would hold and shuffle a partial
    result for nearly every input row. Hot keys are salted so they stay spread over several tasks.
    """
    n_tasks = compute_task_count(df.sparkSession, n_rows, ROWS_PER_GROUPING)
    n_salts = get_salt_count(df, key)
    if n_salts is None:
        return df.repartition(n_tasks, key)
    salted_df = df.withColumn(_SALT_COLUMN, _assign_salt(df, n_salts))
    return salted_df.repartition(n_tasks, key, _SALT_COLUMN).drop(_SALT_COLUMN)


class CachedPartitionedRows:
    """Cached rows, partitioned by ``block`` and sorted by key, so lookups do not reshuffle them.

    Partitions lost with an executor are recomputed from ``df``, which should be materialized.
    """

    def __init__(self, df: DataFrame, key: str, n_blocks: int):
        self._keys = ["block", key]
        partitioned_df = df.repartitionById(n_blocks, "block")
        self._rows = partitioned_df.sortWithinPartitions(*self._keys).persist()
        # Populate the cache now; until then Spark does not know its partitioning and reshuffles it.
        self._rows.count()

    def keys(self) -> DataFrame:
        """Return the distinct ``(block, key)`` pairs."""
        return self._rows.select(*self._keys).distinct()

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Inner join the cached rows to ``lookup_df`` on block and key."""
        return self._rows.join(lookup_df, self._keys)

    def close(self) -> None:
        """Unpersist the cached rows."""
        self._rows.unpersist()


def add_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add each movie's ``title``, or null if the movie is not in the catalog."""
    return lookup(df, movies.select("movie_id", "title"), "movie_id")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), tables)


def union_sides(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union user and movie tables with matching columns into one table keyed by ``(side, id)``."""
    return union_all(
        df.withColumnRenamed(key, "id").select(lit(side).alias("side"), "*")
        for (side, key), df in zip(SIDE_ID_COLUMNS.items(), (users, movies))
    )


def select_side(df: DataFrame, side: str) -> DataFrame:
    """Filter a ``(side, id)`` table to one side and rename ``id`` to that side's id column."""
    return (
        df.filter(col("side") == side)
        .drop("side")
        .withColumnRenamed("id", SIDE_ID_COLUMNS[side])
    )


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: tuple[str, ...]
) -> tuple[DataFrame, DataFrame, tuple[str, ...]]:
    """Salt the hot keys in ``df`` and replicate their lookup rows for every salt value."""
    salt_counts = [
        count for key in keys if (count := get_salt_count(df, key)) is not None
    ]
    if not salt_counts:
        return df, lookup_df, keys
    n_salts = reduce(greatest, salt_counts)
    salted_df = df.withColumn(_SALT_COLUMN, _assign_salt(df, n_salts))
    return (
        salted_df,
        lookup_df.withColumn(_SALT_COLUMN, _explode_salts(n_salts)),
        (*keys, _SALT_COLUMN),
    )


def _assign_salt(df: DataFrame, n_salts: Column) -> Column:
    # The partition id spreads even duplicate rows and, unlike a random salt, is stable on retry.
    row_hash = F.hash(
        spark_partition_id(), *(key for key in PAIR_COLUMNS if key in df.columns)
    )
    return pmod(row_hash, n_salts)


def _explode_salts(n_salts: Column) -> Column:
    return explode(sequence(lit(0), n_salts - 1))
