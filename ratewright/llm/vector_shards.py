"""Run a set of queries against every row of a large table.

The table is partitioned into shards, and only the queries are replicated. Each task loads one
shard, prepares it once, and streams its queries through in blocks, so task memory depends on the
shard and block sizes rather than on the total size of either input.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    forall,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ratewright.operators.arrays import Batches

# Maps a block of queries to its result columns, split into any number of chunks.
SearchFn = Callable[[pa.StructArray], list[tuple[np.ndarray, ...]]]


def is_finite(vector: Column | str) -> Column:
    """Check that every component is finite; null if the vector or a component is null."""
    return forall(vector, lambda value: F.abs(value) < math.inf)


def hash_to_shard(key: Column | str, n_shards: int) -> Column:
    """Hash a key to a shard id in ``[0, n_shards)``."""
    return pmod(xxhash64(key), lit(n_shards)).cast("int")


def search_shards(
    corpus: DataFrame,
    queries: DataFrame,
    n_shards: int,
    build_search_fn: Callable[[pa.StructArray], SearchFn],
    schema: pa.Schema,
    block_size: int,
    shard_offsets: range | None = None,
) -> DataFrame:
    """Return each query's results from every shard that it is routed to.

    ``corpus`` must have a ``shard`` column and ``queries`` an ``id`` column. A query is routed to
    all shards by default, or only to those at ``shard_offsets`` from the shard that its id hashes
    to, modulo ``n_shards``.
    """
    shard_offsets = range(n_shards) if shard_offsets is None else shard_offsets
    offset = explode(sequence(lit(shard_offsets[0]), lit(shard_offsets[-1]))).alias(
        "step"
    )
    shard = ((hash_to_shard("query.id", n_shards) + col("step")) % n_shards).alias(
        "shard"
    )
    query_rows = queries.select(struct("*").alias("query"), offset).select(
        shard, "query"
    )
    corpus_rows = corpus.select(
        "shard", struct(*corpus.drop("shard").columns).alias("member")
    )
    rows = corpus_rows.unionByName(
        query_rows, allowMissingColumns=True
    ).repartitionById(n_shards, "shard")

    def search_partition(batches: Batches) -> Batches:
        corpus_chunks, search_fn = [], None
        for batch in batches:
            corpus_chunks += filter(len, [batch["member"].drop_null()])
            query_batch = batch["query"].drop_null()
            for start in range(0, len(query_batch) if corpus_chunks else 0, block_size):
                search_fn = search_fn or build_search_fn(
                    pa.concat_arrays(corpus_chunks)
                )
                if results := search_fn(query_batch[start : start + block_size]):
                    yield pa.record_batch(
                        [*map(np.concatenate, zip(*results))], schema=schema
                    )

    sorted_rows = rows.sortWithinPartitions(isnull("member"))
    return sorted_rows.mapInArrow(search_partition, from_arrow_schema(schema))
