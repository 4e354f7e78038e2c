"""Fit movie and user effects jointly, solving the problem the one-pass model only approximates.

Given the movie effects, each user's optimal effect has a closed form. Substituting it leaves one
linear system in the movie effects, with matrix ``D - transpose(W) W``. The diagonal matrix D holds
each movie's regularized count (rating count plus penalty). W holds each pair's rating count divided
by the square root of its user's regularized count. Each solver iteration takes two lookup joins and
two map-side aggregations over the rated pairs.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, sqrt, when

from ratewright.functions.metrics import squared
from ratewright.functions.ratings import PAIR_COLUMNS
from ratewright.models.effects import EffectModel, fit_effects, fit_user_effects
from ratewright.operators.linear_systems import (
    EXACT_TOLERANCE,
    ConvergenceInfo,
    solve_conjugate_gradient,
)
from ratewright.operators.sparse_matrix import ConvergenceError, SparseMatrix
from ratewright.operators.totals import rating_moments
from ratewright.sources.store import Version
from ratewright.sources.workspace import materialize


@dataclass(frozen=True)
class JointFit:
    """A jointly fitted model and its convergence diagnostics."""

    model: EffectModel
    convergence: ConvergenceInfo

    def save(self, version: Version) -> EffectModel:
        """Write the model and diagnostics to a draft version and return the saved model.

        Raises ``ConvergenceError`` if the fit did not converge, so that an unconverged model never
        becomes the current one.
        """
        if not self.convergence.converged:
            raise ConvergenceError(f"the joint fit is unfinished: {self.convergence}")
        version.notes.update(asdict(self.convergence))
        return self.model.save(version)


def fit_joint_effects(
    ratings: DataFrame,
    penalty: float = 0.0,
    tolerance: float = 1e-4,
    max_iterations: int | None = None,
) -> JointFit:
    """Minimize the squared residuals plus ``penalty`` times all squared effects, with ``mu`` fixed.

    The solver starts from the one-pass fit. It stops once the loss has converged and refitting any
    single effect would change that effect by less than ``tolerance``.
    """
    initial_model = fit_effects(ratings, penalty).materialized()
    pairs = _weighted_pairs(ratings, initial_model)
    regularized_count = col("n") + penalty

    def apply_system_matrix(state: DataFrame) -> DataFrame:
        directions = state.select("movie_id", array("direction").alias("vector"))
        with_product = state.join(matrix.normal_product(directions, 1), "movie_id")
        system_product = regularized_count * col("direction") - col("product")[0]
        return with_product.withColumn("push", system_product).drop("product")

    scaled_residual = F.abs("pull") / regularized_count
    loss = _compute_loss(pairs, initial_model)
    with SparseMatrix(pairs) as matrix:
        solution, convergence = solve_conjugate_gradient(
            _init_solver_state(pairs, initial_model),
            apply_system_matrix,
            scaled_residual,
            loss,
            tolerance,
            max_iterations,
        )
    movies = solution.select("movie_id", "n", col("x").alias("b_i"))
    return JointFit(
        fit_user_effects(ratings, initial_model.mu, movies, penalty), convergence
    )


def _weighted_pairs(ratings: DataFrame, initial_model: EffectModel) -> DataFrame:
    """Return each pair's ``value`` in W, sum of residuals and sum of squared residuals."""
    pairs = initial_model.by_pair(ratings, rating_moments).withColumnRenamed(
        "n", "copies"
    )
    rating_count = col("copies")
    residual = col("total") - rating_count * initial_model.baseline
    # Materialize the counts and mostly zero ``scatter``, which take far less space than derived values.
    pair_stats = pairs.select(
        *PAIR_COLUMNS, "copies", "user_n", "scatter", residual.alias("residual")
    )
    return materialize(pair_stats, free_shuffles=True).select(
        *PAIR_COLUMNS,
        (rating_count / sqrt(col("user_n") + initial_model.penalty)).alias("value"),
        "residual",
        (squared(col("residual")) / rating_count + col("scatter")).alias(
            "squared_error"
        ),
    )


def _compute_loss(pairs: DataFrame, initial_model: EffectModel) -> float:
    penalty_terms = initial_model.by_side().select(
        initial_model.penalty * squared(col("effect"))
    )
    loss_terms = pairs.select("squared_error").union(penalty_terms)
    return loss_terms.agg(F.sum("squared_error")).first()[0] or 0.0


def _init_solver_state(pairs: DataFrame, initial_model: EffectModel) -> DataFrame:
    movie_sums = pairs.groupBy("movie_id").agg(
        F.sum("residual").alias("residual"),
        F.sum(squared(col("value"))).alias("absorbed"),
    )
    regularized_count = col("n") + initial_model.penalty
    diagonal = regularized_count - col("absorbed")
    # Without a penalty, a movie whose raters rated nothing else is unconstrained and keeps its effect.
    preconditioner = when(
        diagonal > EXACT_TOLERANCE * regularized_count, 1 / diagonal
    ).otherwise(0.0)
    system_residual = col("residual") - initial_model.penalty * col("b_i")
    return initial_model.movies.join(movie_sums, "movie_id").select(
        "movie_id",
        "n",
        col("b_i").alias("x"),
        system_residual.alias("pull"),
        preconditioner.alias("scale"),
    )
