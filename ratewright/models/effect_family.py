"""Fit many effect models together at roughly the cost of one.

The models in a family differ in their penalties, their training rows, or both. A movie's count and
sum determine its effect at any penalty. A user's effect follows likewise from their count and their
sum of residuals after movie effects. The ratings are therefore scanned twice regardless of the
number of penalties, and each penalty adds one column per user rather than a copy of the ratings.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from ratewright.operators.joins import (
    repartition_by_key,
    lookup,
    lookup_with_partial_broadcast,
)
from ratewright.operators.totals import combine_totals, rating_moments
from ratewright.sources.workspace import materialize

# Relative tolerance for the floating-point error left by subtracting from a sum of squares.
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class EffectFamily:
    """Sufficient statistics for the effects of every model in a family.

    ``movies`` has ``movie_n`` and ``movie_sum``, the sum of ``rating - mu``. ``users`` has
    ``user_n`` and, for each of ``movie_penalties``, a sum of ``rating - mu - b_i``. If the models
    have different training rows, both tables and ``mu`` also depend on a ``scenario`` column.
    """

    mu: Column
    movies: DataFrame
    users: DataFrame
    movie_penalties: tuple[float, ...]

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the statistics for effects and predictions; null for unseen users and movies."""
        scenario_keys = ["scenario"] if "scenario" in self.movies.columns else []
        df = lookup(df, self.movies, "movie_id", *scenario_keys)
        return lookup(df, self.users, "user_id", *scenario_keys)

    def attach_known(self, df: DataFrame) -> DataFrame:
        """Like ``attach``, but keep only rows whose user and movie were both seen in training."""
        return self.attach(df).filter(self.is_known)

    @property
    def is_known(self) -> Column:
        """Whether an attached row's user and movie were both seen in training."""
        return isnotnull("movie_n") & isnotnull("user_n")

    def movie_effect(self, penalty: float) -> Column:
        """Return ``b_i`` at the given penalty."""
        return expr(_movie_effect_sql(penalty))

    def user_effect(self, movie_penalty: float, user_penalty: float) -> Column:
        """Return ``b_u`` at ``user_penalty``, fitted on top of ``b_i`` at ``movie_penalty``."""
        index = self.movie_penalties.index(movie_penalty)
        return expr(f"user_sum_{index} / (user_n + {float(user_penalty)}D)")

    def prediction(self, penalty: float, user_penalty: float | None = None) -> Column:
        """Return ``mu + b_i + b_u``; ``user_penalty`` defaults to ``penalty``."""
        user_penalty = penalty if user_penalty is None else user_penalty
        return (
            self.mu
            + self.movie_effect(penalty)
            + self.user_effect(penalty, user_penalty)
        )

    def fallback_prediction(self, penalty: float) -> Column:
        """Return the prediction, using an effect of 0 for an unseen user or movie."""
        effects = self.movie_effect(penalty), self.user_effect(penalty, penalty)
        return sum(map(zeroifnull, effects), self.mu)

    def methods(self, penalty: float) -> dict[str, Column]:
        """Return the four models' predictions by name; the last is regularized at ``penalty``."""
        return {
            "average": self.mu,
            "movie": self.mu + self.movie_effect(0),
            "movie_user": self.prediction(0),
            "regularized": self.prediction(penalty),
        }

    def training_errors(self) -> DataFrame:
        """Return one row with ``n_scored`` and the training ``rmse`` at each shared penalty.

        An effect fitted to ``n`` values with sum ``s`` reduces their squared error by
        ``s^2 (n + 2 penalty) / (n + penalty)^2``, so the ratings need not be scanned again. Only
        valid for families without scenarios.
        """

        def sse_reduction(sum_col: str, count_col: str, penalty: float) -> Column:
            weight = f"({count_col} + {2.0 * penalty}D) / pow({count_col} + {float(penalty)}D, 2)"
            return expr(f"sum({sum_col} * {sum_col} * {weight})")

        indexed_penalties = list(enumerate(self.movie_penalties))
        movie_gains = array(
            *(
                sse_reduction("movie_sum", "movie_n", penalty)
                for _, penalty in indexed_penalties
            )
        )
        user_gains = array(
            *(
                sse_reduction(f"user_sum_{i}", "user_n", penalty)
                for i, penalty in indexed_penalties
            )
        )
        sums = self.movies.agg(
            zeroifnull(F.sum("movie_n")).alias("n_scored"),
            F.sum(expr("movie_scatter + movie_sum * movie_sum / movie_n")).alias(
                "total"
            ),
            movie_gains.alias("movie_gains"),
        ).withColumn("user_gains", self.users.agg(user_gains).scalar())

        def rmse(movie_gain: Column, user_gain: Column) -> Column:
            residual_sse = col("total") - movie_gain - user_gain
            is_exact_fit = residual_sse < _ROUNDING_TOLERANCE * col("total")
            return when(is_exact_fit, 0.0).otherwise(
                sqrt(try_divide(residual_sse, "n_scored"))
            )

        return sums.select(
            "n_scored", zip_with("movie_gains", "user_gains", rmse).alias("rmse")
        )


def fit_effect_family(
    ratings: DataFrame, movie_penalties: Sequence[float]
) -> EffectFamily:
    """Fit on all of ``ratings`` at each penalty."""
    totals = materialize(rating_moments(ratings, "movie_id"))
    n_ratings, rating_sum = combine_totals(totals).first()
    mu = lit(None if rating_sum is None else rating_sum / n_ratings).cast("double")
    movies = compute_movie_sums(totals, mu).withColumnRenamed(
        "scatter", "movie_scatter"
    )
    penalties = tuple(dict.fromkeys(movie_penalties))
    joined = lookup_with_partial_broadcast(
        ratings, movies.withColumn("n", col("movie_n")), "movie_id"
    )
    by_user = repartition_by_key(joined, "user_id", n_ratings or 0)
    users = compute_user_sums(by_user, ["user_id"], mu, penalties)
    return EffectFamily(mu, movies, users, penalties)


def _movie_effect_sql(penalty: float) -> str:
    return f"movie_sum / (movie_n + {float(penalty)}D)"


def compute_movie_sums(totals: DataFrame, mu: Column) -> DataFrame:
    """Compute a family's ``movies`` table from per-movie rating totals."""
    sums = {"movie_n": col("n"), "movie_sum": col("total") - col("n") * mu}
    return totals.withColumns(sums).drop("n", "total")


def compute_user_sums(
    ratings: DataFrame, keys: Sequence[str], mu: Column, penalties: Sequence[float]
) -> DataFrame:
    """Compute a family's ``users`` table from ratings already joined with their movie's sums."""
    sums = [
        expr(f"sum(centered - {_movie_effect_sql(penalty)}) AS user_sum_{index}")
        for index, penalty in enumerate(penalties)
    ]
    centered = ratings.withColumn("centered", col("rating") - mu)
    return centered.groupBy(*keys).agg(count("*").alias("user_n"), *sums)
