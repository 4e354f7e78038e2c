"""Ranking operators that avoid moving an entire table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    inline,
    isnull,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from ratewright.functions.metrics import round_for_comparison
from ratewright.operators.joins import lookup
from ratewright.sources.tables import create_small_table
from ratewright.sources.workspace import materialize


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers, ascending by the ``order_by`` expressions.

    Rows are range-partitioned and numbered within each partition, then offset by the row count of
    the preceding partitions. Even a large set of tied rows is spread over many partitions.
    """
    sort_keys = {
        f"_key{i}": col(key) if isinstance(key, str) else key
        for i, key in enumerate(order_by)
    }
    sort_keys["_source"] = spark_partition_id()
    sorted_df = df.withColumns(sort_keys).orderBy(*sort_keys).drop(*sort_keys)
    position_columns = {
        "_range": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(position_columns))
    partition_stats = indexed_df.groupBy("_range").agg(F.min(output_col), count("*"))
    offsets, next_row_number = [], 1
    for partition_id, first_id, n_rows in sorted(partition_stats.collect()):
        offsets.append((partition_id, next_row_number - first_id))
        next_row_number += n_rows
    offsets_df = create_small_table(
        df.sparkSession, offsets, "_range int, _shift bigint"
    )
    joined = indexed_df.join(broadcast(offsets_df), "_range")
    return joined.withColumn(output_col, col(output_col) + col("_shift")).drop(
        "_range", "_shift"
    )


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows ascending by ``order_by``, numbered from 1 in ``place``."""
    sort_key = struct(*(column.alias(f"key{i}") for i, column in enumerate(order_by)))
    top_rows = (
        df.select(sort_key.alias("key"), struct("*").alias("row"))
        .orderBy("key")
        .limit(k)
    )
    collected = top_rows.agg(
        sort_array(collect_list(struct("key", "row"))).alias("entries")
    )
    entries = collected.select(posexplode("entries").alias("index", "entry"))
    return entries.select("entry.row.*", (col("index") + 1).alias("place"))


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, numbered from 1 in ``place``.

    Spark applies the limit on the map side too, so a hot group shuffles ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def top_with_ties(
    df: DataFrame, score_col: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``k`` highest-scoring rows plus ties, with their rank in ``place``.

    Only the top ``k`` scores per group are collected; any number of tied rows stay distributed.
    """
    scores = df.select(*by, score_col)
    score_list = collect_list(score_col).alias("_leading")
    if by:
        top_scores = (
            top_k_per_group(scores, by, [desc(score_col)], k)
            .groupBy(*by)
            .agg(score_list)
        )
        df = lookup(df, top_scores, *by)
    else:
        top_scores = scores.orderBy(desc(score_col)).limit(k).agg(score_list)
        df = df.withColumn("_leading", top_scores.scalar())
    rank = size(F.filter("_leading", lambda top_score: top_score > col(score_col))) + 1
    return df.withColumn("place", rank).filter(col("place") <= k).drop("_leading")


def flag_best_trial(
    trials: DataFrame, error_col: str, param_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Flag the best trial of a hyperparameter search, given one row per candidate.

    Selects the lowest error, with nulls last. Ties are broken by the smallest parameter values.
    """
    params = struct(*param_cols)
    sort_key = struct(isnull(error_col), round_for_comparison(error_col), params)
    collected = trials.agg(
        collect_list(struct("*")).alias("trials"),
        min_by(params, sort_key).alias("_best"),
    )
    trials_with_best = collected.select(inline(sort_array("trials")), "_best")
    return trials_with_best.withColumn(output_col, params == col("_best")).drop("_best")
