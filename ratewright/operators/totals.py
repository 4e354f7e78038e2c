"""Per-key counts and sums: sufficient statistics for effects, histograms and refreshes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, var_pop


def rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the rating count ``n`` and sum ``total`` for each key."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )


def rating_moments(ratings: DataFrame, *keys: str) -> DataFrame:
    """Return ``rating_totals`` plus ``scatter``, the sum of squared deviations from the key mean."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("n"),
        F.sum("rating").alias("total"),
        (var_pop("rating") * count("*")).alias("scatter"),
    )


def combine_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum partial totals by ``keys``."""
    return totals.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )


def compute_global_mean(totals: DataFrame) -> DataFrame:
    """Return one row with the global mean rating ``mu``, which is null if there are no ratings."""
    return totals.agg(try_divide(F.sum("total"), F.sum("n")).alias("mu"))


def regularized_offset(mu: Column, penalty: float = 0.0) -> Column:
    """Return a key's mean offset from ``mu``, shrunk by ``penalty`` pseudo-ratings of ``mu``."""
    return (col("total") - col("n") * mu) / (col("n") + penalty)


def add_mean_offset(totals: DataFrame, output_col: str) -> DataFrame:
    """Replace ``total`` with the global mean ``mu`` and each key's mean offset from it."""
    totals_with_mean = totals.withColumn("mu", compute_global_mean(totals).scalar())
    return totals_with_mean.withColumn(output_col, regularized_offset(col("mu"))).drop(
        "total"
    )
