"""Stratified sharding: every shard, and every range within a shard, has the corpus's source mix.

Each source is shuffled by a seeded hash, and its ``n`` rows are spaced evenly over the unit
interval at ``(rank + 1/2) / n``. Sorting all rows by that fraction interleaves the sources
proportionally, and splitting the sorted rows into equal ranges gives the shards. Both rankings use
range-partitioned sorts, so a dominant source is spread over as many tasks as it needs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
)

from ratewright.functions.hashing import DEFAULT_SEED, seeded_fraction
from ratewright.llm.frames import (
    ROW_COL,
    join_group_columns,
    unpack_row_struct,
    row_struct,
)
from ratewright.operators.ranking import add_global_row_number
from ratewright.sources.workspace import materialize

# Columns that locate a row in the written output.
SHARD_POSITION_COLUMNS = ("shard", "part", "slot")


def assign_shards(
    df: DataFrame,
    n_shards: int,
    source_col: str = "source",
    id_col: str = "doc_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each row's ``shard`` (0-based) and its ``slot`` in that shard (0-based, contiguous).

    Shard row counts differ by at most one, and the larger shards come first. The result depends
    only on the ids, the sources and the seed. Null is treated as a separate source. Rows with the
    same id, including null, get consecutive ranks within their source, in unspecified order.
    Existing ``shard`` and ``slot`` columns are replaced and all others are preserved. Empty input
    returns an empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    keyed_df = materialize(
        df.select(row_struct(), monotonically_increasing_id().alias("key"))
    )
    row = col(ROW_COL)
    keys = keyed_df.select(
        "key", row[source_col].alias("source"), row[id_col].alias("id")
    )
    shuffled = add_global_row_number(
        keys, ["source", seeded_fraction(seed, "shard", "id"), "id"], "number"
    )

    source_aggs = F.min("number").alias("first"), count("*").alias("n_rows")
    source_stats = materialize(shuffled.groupBy("source").agg(*source_aggs))
    ranked = join_group_columns(
        shuffled, source_stats, "source", "n_rows", spread="number"
    )
    fraction = (col("number") - col("first") + 0.5) / col("n_rows")
    fractional_ranks = ranked.select("key", "number", fraction.alias("fraction"))
    interleaved = add_global_row_number(
        fractional_ranks, ["fraction", "number"], "place"
    )

    base_size, remainder = divmod(keyed_df.count(), n_shards)
    shard = expr(
        f"CASE WHEN place <= {remainder * (base_size + 1)} THEN (place - 1) DIV {base_size + 1} "
        f"ELSE (place - 1 - {remainder}) DIV {max(base_size, 1)} END"
    )
    slot = col("place") - 1 - shard * base_size - least(shard, lit(remainder))
    positioned_df = keyed_df.join(interleaved.select("key", "place"), "key")
    return unpack_row_struct(positioned_df, {"shard": shard.cast("int"), "slot": slot})


def write_shards(
    sharded_df: DataFrame,
    path: str,
    rows_per_file: int = 100_000,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Write Parquet files to ``path/shard=S/part=P/`` and return a DataFrame that reads them.

    Reading a shard's parts in numeric order yields its slots in order. Each task writes one part
    at a time, so a shard can be far larger than a task's memory. An existing ``part`` column is
    replaced. If a slot has multiple rows, ``combine`` can group them by ``SHARD_POSITION_COLUMNS``
    without an additional shuffle.
    """
    partitioned_df = sharded_df.withColumn("part", floor(col("slot") / rows_per_file))
    partitioned_df = partitioned_df.repartition("shard", "part")
    output_df = combine(partitioned_df) if combine else partitioned_df
    writer = output_df.sortWithinPartitions(*SHARD_POSITION_COLUMNS).write.partitionBy(
        "shard", "part"
    )
    writer.parquet(path, compression="zstd")
    return output_df.sparkSession.read.schema(output_df.schema).parquet(path)
