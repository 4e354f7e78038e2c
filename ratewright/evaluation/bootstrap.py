"""Bootstrap confidence intervals for RMSE.

The Poisson bootstrap samples with replacement by giving each row a hash-derived Poisson(1) weight
in each resample. As a result, all resamples are aggregated in one pass, no row is shuffled more
than once, and every method is evaluated on the same resamples.
"""

import math
from collections.abc import Mapping
from itertools import accumulate, count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    percentile,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from ratewright.functions.hashing import DEFAULT_SEED, fast_fraction
from ratewright.functions.metrics import squared
from ratewright.functions.ratings import PAIR_COLUMNS
from ratewright.operators.ranking import add_global_row_number

# Uniform draws are multiples of this value, so counts with a lower probability cannot be sampled.
_MIN_PROBABILITY = 2.0**-53


def rmse_intervals(
    df: DataFrame,
    predictions: Mapping[str, Column],
    n_resamples: int = 400,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each method's exact RMSE and percentile interval: ``(method, n, rmse, lo, hi)``."""
    errors = [
        squared(col("rating") - value).alias(name)
        for name, value in predictions.items()
    ]
    # Row numbers give duplicate ratings independent but deterministic draws.
    numbered = add_global_row_number(
        df.select(*PAIR_COLUMNS, "rating", *errors), [*PAIR_COLUMNS, "rating"], "row"
    )

    # Resample 0 gives every row a weight of 1, which yields the exact metrics.
    is_exact = col("resample") == 0
    weight = when(is_exact, 1).otherwise(_poisson_inverse_cdf(col("lot")))
    resamples = (
        numbered.withColumn("resample", explode(sequence(lit(0), lit(n_resamples))))
        .withColumn("lot", fast_fraction(seed, "row", "resample"))
        .withColumn("copies", weight)
        .groupBy("resample")
        .agg(
            F.sum("copies").alias("n"),
            *(
                F.sum(col("copies") * col(method)).alias(method)
                for method in predictions
            ),
        )
    )

    def summarize(method: str) -> Column:
        rmse = sqrt(try_divide(method, "n"))
        return struct(
            lit(method).alias("method"),
            coalesce(F.max(when(is_exact, col("n"))), lit(0)).alias("n"),
            F.max(when(is_exact, rmse)).alias("rmse"),
            percentile(when(~is_exact, rmse), (1 - confidence) / 2).alias("lo"),
            percentile(when(~is_exact, rmse), (1 + confidence) / 2).alias("hi"),
        )

    summaries = resamples.agg(array(*map(summarize, predictions)).alias("summaries"))
    return summaries.select(inline("summaries"))


def _poisson_inverse_cdf(uniform: Column) -> Column:
    """Map a uniform draw in [0, 1) to a Poisson(1) count."""
    pmf = (math.exp(-1) / math.factorial(k) for k in count())
    cdf = list(accumulate(takewhile(lambda prob: prob >= _MIN_PROBABILITY, pmf)))
    sample = when(uniform < cdf[0], 0)
    for k, threshold in enumerate(cdf[1:], start=1):
        sample = sample.when(uniform < threshold, k)
    return sample.otherwise(len(cdf))
