"""Attach computed columns to large materialized rows without shuffling those rows.

Packing and sharding are computed from a few small columns, but joining the results back would also
shuffle the texts or token ids. Instead, consecutive rows are stored as blocks in a bucketed table,
and only the results are shuffled, to the task that reads the matching block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    first,
    isnotnull,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from ratewright.llm.frames import ROW_COL, unpack_row_struct, row_struct
from ratewright.session import get_shuffle_partitions
from ratewright.sources.workspace import materialize_bucketed

# A block is at most 2**13 consecutive rows of one partition.
_BLOCK_BITS = 13

# Blocks are hashed into buckets, so extra buckets reduce collisions.
_BUCKETS_PER_PARTITION = 4

# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000


class MaterializedRows:
    """A DataFrame materialized once, with a unique ``key`` for every row, including duplicates."""

    def __init__(self, df: DataFrame):
        target_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(
            df.sparkSession
        )
        self._n_buckets = min(target_buckets, _MAX_BUCKETS)
        keyed_df = df.select(row_struct(), monotonically_increasing_id().alias("key"))
        self._stored = materialize_bucketed(
            keyed_df.select("*", _block()), "block", self._n_buckets
        )

    def describe(self, *col_names: str) -> DataFrame:
        """Select ``key`` and the given columns without reading the others."""
        return self._stored.select(
            "key", *(col(ROW_COL)[name].alias(name) for name in col_names)
        )

    def attach(self, updates_df: DataFrame) -> DataFrame:
        """Left-join the stored rows to ``updates_df``, which must have at most one row per ``key``.

        Its columns replace any of the same name and are null for unmatched rows.
        """
        col_names = updates_df.drop("key").columns
        routed_df = updates_df.select(
            "key", _block(), struct(*col_names).alias("decision")
        )
        routed_df = routed_df.repartition(self._n_buckets, "block")
        # A join would shuffle by block and key. A union in this order preserves the partitioning.
        union_df = routed_df.unionByName(self._stored, allowMissingColumns=True)
        agg_exprs = (
            first(name, ignorenulls=True).alias(name) for name in (ROW_COL, "decision")
        )
        merged_df = (
            union_df.groupBy("block", "key").agg(*agg_exprs).filter(isnotnull(ROW_COL))
        )
        return unpack_row_struct(
            merged_df, {name: col("decision")[name] for name in col_names}
        )


def _block() -> Column:
    return shiftright("key", _BLOCK_BITS).alias("block")
