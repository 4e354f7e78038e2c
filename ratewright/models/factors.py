"""Latent factors: a vector per user and per movie whose dot products fit the residuals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, sqrt

from ratewright.functions.hashing import DEFAULT_SEED
from ratewright.functions.ratings import OTHER_SIDE, PAIR_COLUMNS, SIDE_ID_COLUMNS
from ratewright.functions.vectors import dot, is_valid_vector
from ratewright.models.effects import EffectModel
from ratewright.operators.alternating import BlockedMatrix, FitConfig, TaskLimits
from ratewright.operators.joins import lookup, select_side, union_sides
from ratewright.operators.ridge import solve_per_key

N_FACTORS = 30


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters. A vector's L2 penalty is its side's penalty times its rating count."""

    n_factors: int = N_FACTORS
    user_penalty: float = 0.01
    movie_penalty: float = 0.1
    iterations: int = 6
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (
            min(self.n_factors, self.user_penalty, self.movie_penalty, self.iterations)
            <= 0
        ):
            raise ValueError(
                f"factors, penalties and iterations must be positive: {self}"
            )

    def penalty(self, side: str) -> float:
        """Return the penalty for ``user`` or ``movie`` vectors."""
        return self.user_penalty if side == "user" else self.movie_penalty

    def fit(self, without_fold: int | None = None) -> FitConfig:
        """Build a ``FitConfig`` from these settings, optionally holding out one fold."""
        return FitConfig(
            self.n_factors,
            {side: self.penalty(side) for side in SIDE_ID_COLUMNS},
            without_fold,
        )


@dataclass(frozen=True)
class Factors:
    """``users`` as ``(user_id, factors)`` and ``movies`` as ``(movie_id, factors)``."""

    users: DataFrame
    movies: DataFrame
    n_factors: int

    @classmethod
    def imported(
        cls, users: DataFrame, movies: DataFrame, n_factors: int = N_FACTORS
    ) -> "Factors":
        """Import an external model, keeping only finite vectors of length ``n_factors``."""
        is_valid = is_valid_vector("factors", n_factors)
        return cls(users.filter(is_valid), movies.filter(is_valid), n_factors)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``interaction``, the dot product of a pair's vectors; null if either is missing.

        Any other columns of the two factor tables are added too. Users are joined first because
        that join is the more likely to shuffle, and the rows do not yet carry a vector.
        """
        df = lookup(df, self.users.withColumnRenamed("factors", "_p"), "user_id")
        df = lookup(df, self.movies.withColumnRenamed("factors", "_q"), "movie_id")
        return df.withColumn("interaction", dot("_p", "_q", self.n_factors)).drop(
            "_p", "_q"
        )

    def by_side(self) -> DataFrame:
        """Union both factor tables as ``(side, id, factors)``."""
        return union_sides(self.users, self.movies)


def fit_side_factors(
    residuals: DataFrame,
    side: str,
    fixed_factors: DataFrame,
    settings: FactorSettings = FactorSettings(),
) -> DataFrame:
    """Solve for one side's vectors by ridge regression on the other side's ``fixed_factors``.

    Returns the id, the number ``n`` of its rows matched to a vector, ``factors`` and ``fit_rmse``.
    """
    key = SIDE_ID_COLUMNS[side]
    other_key = SIDE_ID_COLUMNS[OTHER_SIDE[side]]
    features = fixed_factors.select(other_key, col("factors").alias("features"))
    targets = residuals.select(*PAIR_COLUMNS, col("residual").alias("target"))
    training_rows = lookup(targets, features, other_key, how="inner")
    penalty = settings.penalty(side) * col("n")
    solutions = solve_per_key(training_rows, [key], settings.n_factors, penalty)
    fit_rmse = sqrt(col("squared_error") / col("n"))
    return solutions.select(
        key, "n", col("solution").alias("factors"), fit_rmse.alias("fit_rmse")
    )


def build_residual_matrix(
    ratings: DataFrame,
    effects: EffectModel,
    fold: Column | int = 0,
    limits: TaskLimits = TaskLimits(),
) -> BlockedMatrix:
    """Build the ``fit_factors`` input from residuals of the ratings ``effects`` was fitted to."""
    target = col("residual").alias("target")
    fold = lit(fold).alias("fold")
    residuals = effects.training_residuals(ratings).select(*PAIR_COLUMNS, target, fold)
    return BlockedMatrix(residuals, effects.by_side(), limits)


def fit_factors(
    residuals: BlockedMatrix,
    settings: FactorSettings,
    holdout_folds: Sequence[int | None] = (None,),
) -> list[Factors]:
    """Fit one model per entry in ``holdout_folds``, excluding that fold; None uses all rows."""
    configs = [settings.fit(fold) for fold in holdout_folds]
    vectors = residuals.alternate(configs, settings.iterations, settings.seed)
    vectors = vectors.withColumnRenamed("vector", "factors")
    fit_dfs = (
        vectors.filter(col("fit") == fit_id).drop("fit")
        for fit_id in range(len(holdout_folds))
    )
    return [
        Factors(
            *(select_side(df, side) for side in SIDE_ID_COLUMNS), settings.n_factors
        )
        for df in fit_dfs
    ]
