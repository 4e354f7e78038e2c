"""Hybrid model combining unregularized effects with latent factors fitted to their residuals."""

from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, zeroifnull

from ratewright.functions.metrics import rmse
from ratewright.functions.ratings import ENTITY_KEY_COLUMNS, PAIR_COLUMNS, clamp_rating
from ratewright.models.effects import EffectModel, fit_effects
from ratewright.models.factors import (
    Factors,
    FactorSettings,
    build_residual_matrix,
    fit_factors,
)
from ratewright.operators.alternating import TaskLimits
from ratewright.operators.joins import select_side
from ratewright.session import run_concurrently, start_python_workers
from ratewright.sources.store import Version
from ratewright.sources.workspace import get_cleanup_session, scratch_scope

MODEL_TABLES = ("movie_effects", "user_effects", "movie_factors", "user_factors")


@dataclass(frozen=True)
class HybridModel:
    """Effects and latent factors for the same users and movies, with the factorization settings."""

    effects: EffectModel
    factors: Factors
    settings: FactorSettings

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the effects-only ``baseline`` and the full, clamped ``prediction`` to each row.

        Both are null for an unseen user or movie.
        """
        joined = self._attach(pairs).withColumn("baseline", self.effects.baseline)
        prediction = clamp_rating(col("baseline") + col("interaction"))
        return joined.select(*pairs.columns, "baseline", prediction.alias("prediction"))

    def predict_with_fallback(self, pairs: DataFrame) -> DataFrame:
        """Like ``predict``, but use zeros for unseen users or movies and flag those rows ``cold``."""
        joined = self._attach(pairs).withColumn(
            "baseline", self.effects.fallback_baseline
        )
        prediction = clamp_rating(col("baseline") + zeroifnull("interaction")).alias(
            "prediction"
        )
        is_cold_start = isnull("interaction").alias("cold")
        return joined.select(*pairs.columns, "baseline", prediction, is_cold_start)

    def by_side(self) -> DataFrame:
        """Return all model parameters except ``mu`` as ``(side, id, n, effect, factors)``."""
        return self.effects.by_side().join(
            self.factors.by_side(), list(ENTITY_KEY_COLUMNS)
        )

    def save(self, version: Version) -> "HybridModel":
        """Write the model to a draft version and return a copy backed by the saved tables."""
        version.notes["settings"] = asdict(self.settings)
        tables = {
            "user_factors": self.factors.users,
            "movie_factors": self.factors.movies,
        }
        writes = [
            partial(self.effects.save, version),
            partial(version.write_all, tables),
        ]
        run_concurrently(version.spark, writes)
        return self.load(version)

    @classmethod
    def load(cls, version: Version) -> "HybridModel":
        """Load the model saved in a version. The training data is not required."""
        settings = FactorSettings(**version.notes["settings"])
        users = version.read("user_factors")
        movies = version.read("movie_factors")
        return cls(
            EffectModel.load(version),
            Factors(users, movies, settings.n_factors),
            settings,
        )

    def with_values(self, parameters: DataFrame) -> "HybridModel":
        """Build a model from a ``by_side`` table, keeping this model's ``mu`` and settings."""
        users = select_side(parameters, "user")
        movies = select_side(parameters, "movie")
        effects = replace(
            self.effects,
            users=users.selectExpr("user_id", "n", "effect AS b_u"),
            movies=movies.selectExpr("movie_id", "n", "effect AS b_i"),
        )
        vectors = users.select("user_id", "factors"), movies.select(
            "movie_id", "factors"
        )
        return HybridModel(
            effects, Factors(*vectors, self.settings.n_factors), self.settings
        )

    def _attach(self, pairs: DataFrame) -> DataFrame:
        """Join effects and factors separately, so the factor vectors are shuffled only once."""
        return self.factors.attach(self.effects.attach(pairs))


def fit_hybrid(
    ratings: DataFrame,
    settings: FactorSettings = FactorSettings(),
    limits: TaskLimits = TaskLimits(),
) -> HybridModel:
    """Fit the effects, then factorize their residuals."""
    limits = limits.for_width(settings.n_factors)

    def fit() -> HybridModel:
        effects = fit_effects(ratings).materialized()
        with build_residual_matrix(ratings, effects, limits=limits) as residuals:
            (factors,) = fit_factors(residuals, settings)
        return HybridModel(effects, factors, settings)

    spark = ratings.sparkSession
    model, _ = run_concurrently(
        spark, [fit, partial(start_python_workers, get_cleanup_session(spark))]
    )
    return model


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Aggregate the ratings with a prediction into one row: ``(n, baseline_rmse, rmse)``."""
    return predictions.dropna(subset="prediction").agg(
        count("*").alias("n"),
        rmse(col("baseline")).alias("baseline_rmse"),
        rmse(col("prediction")).alias("rmse"),
    )


def train_and_evaluate(
    version: Version,
    train: DataFrame,
    holdout: DataFrame,
    settings: FactorSettings = FactorSettings(),
) -> HybridModel:
    """Fit a model on ``train`` and write it to a draft version with its holdout evaluation.

    The ``predictions`` table contains each holdout pair that the saved model can score. The
    ``accuracy`` table contains the RMSE over those pairs' ratings, with and without factors.
    """
    with scratch_scope():
        model = fit_hybrid(train, settings).save(version)
    scored = model.predict(holdout.select(*PAIR_COLUMNS, "rating"))
    scored = version.write("scored_ratings", scored, free_shuffles=True)
    predictions = scored.dropna(subset="prediction").drop("rating").distinct()
    version.write_all(
        {"predictions": predictions, "accuracy": compute_accuracy(scored)}
    )
    return model
