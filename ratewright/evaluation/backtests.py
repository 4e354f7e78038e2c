"""Backtests and learning curves for the effects model, trained on subsets of the ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ratewright.functions.hashing import DEFAULT_SEED, seeded_bucket
from ratewright.functions.ratings import PAIR_COLUMNS
from ratewright.functions.times import utc_year
from ratewright.models.effects import DEFAULT_PENALTY
from ratewright.models.scenarios import fit_scenarios
from ratewright.sources.tables import create_small_table


def backtest_by_year(ratings: DataFrame, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """Run an expanding-window backtest by year, excluding ratings without a plausible year."""
    with_year = ratings.withColumn("part", utc_year(col("ts"))).dropna(subset="part")
    models = fit_scenarios(
        with_year, lambda test_year, year: year < test_year, [penalty]
    )
    errors = (
        models.errors()
        .groupBy("scenario")
        .agg(
            F.sum("n").alias("n_test"),
            F.sum(when(col("known"), 0).otherwise(col("n"))).alias("n_cold"),
            models.rmse().alias("rmse_average"),
            models.rmse(penalty).alias("rmse_effects"),
        )
    )
    results = models.training_sizes().join(errors, "scenario")
    return results.withColumnRenamed("scenario", "rating_year")


def error_by_training_size(
    ratings: DataFrame,
    holdout: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute holdout RMSE with and without ``penalty`` for nested 10%, 20%, ..., 100% samples."""
    tenths = list(range(1, 11))
    bucketed = ratings.withColumn(
        "part", seeded_bucket(seed, "size", len(tenths), *PAIR_COLUMNS)
    )
    models = fit_scenarios(
        bucketed, lambda size, bucket: bucket < size, [0, penalty], tenths
    )
    errors = (
        models.errors(holdout)
        .groupBy("scenario")
        .agg(
            models.rmse(0).alias("rmse_plain"),
            models.rmse(penalty).alias("rmse_regularized"),
        )
    )
    scenarios = create_small_table(ratings.sparkSession, zip(tenths), "scenario int")
    train_sizes = scenarios.join(models.training_sizes(), "scenario", "left")
    learning_curve = train_sizes.join(errors, "scenario", "left")
    return learning_curve.fillna(0, "n_train").withColumnRenamed("scenario", "tenths")
