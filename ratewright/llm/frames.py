"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from ratewright.operators.joins import lookup

# Input columns are nested in this struct to avoid name collisions with temporary columns.
ROW_COL = "row"

_SALTS_PER_PARTITION = 4
_MIN_ROWS_PER_SALT = 64


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often or deeply it is referenced."""
    return transform(array(value), lambda bound: func(bound))[0]


def row_struct() -> Column:
    """Pack all columns into a single ``ROW_COL`` struct."""
    return struct("*").alias(ROW_COL)


def unpack_row_struct(df: DataFrame, extra_cols: Mapping[str, Column]) -> DataFrame:
    """Select the fields of ``ROW_COL``, then ``extra_cols``, which replace any of the same name."""
    replaced = {name.lower() for name in extra_cols}
    names = [
        name
        for name in df.schema[ROW_COL].dataType.names
        if name.lower() not in replaced
    ]
    columns = {name: col(ROW_COL)[name] for name in names} | dict(extra_cols)
    return df.select(*(column.alias(name) for name, column in columns.items()))


def join_group_columns(
    df: DataFrame, groups: DataFrame, key: str, size_col: str, spread: str
) -> DataFrame:
    """Add each group's columns to its rows using a salted, null-safe join.

    ``groups`` is a materialized table with one row per ``key`` and its row count in ``size_col``.
    To mitigate skew, groups larger than a quarter of a shuffle partition are salted by the hash of
    ``spread``. Only these hot keys are broadcast, and there can be at most four of them per
    shuffle partition.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows = groups.agg(F.sum(size_col)).first()[0] or 0
    rows_per_salt = max(
        math.ceil(n_rows / (_SALTS_PER_PARTITION * n_partitions)), _MIN_ROWS_PER_SALT
    )
    n_salts = ceil(col(size_col) / rows_per_salt)

    hot_keys = groups.filter(n_salts > 1).select(
        col(key).alias("_hot"), n_salts.alias("_n_pieces")
    )
    flagged = df.join(broadcast(hot_keys), col(key).eqNullSafe(col("_hot")), "left")
    salt = pmod(xxhash64(spread, spark_partition_id()), coalesce("_n_pieces", lit(1)))
    salted = flagged.withColumn("_piece", salt).drop("_hot", "_n_pieces")
    replicated = groups.withColumn("_piece", explode(sequence(lit(0), n_salts - 1)))
    return lookup(salted, replicated, key, "_piece").drop("_piece")
