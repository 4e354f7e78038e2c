"""Jobs that fit, tune and apply the movie and user effect models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ratewright.functions.ratings import PAIR_COLUMNS
from ratewright.models import penalties
from ratewright.models.effect_family import fit_effect_family
from ratewright.models.effects import (
    DEFAULT_PENALTY,
    fit_effects,
    rank_movies,
    regress_on_movies,
)
from ratewright.models.genres import compute_genre_affinities, predict_with_genres
from ratewright.models.joint_effects import fit_joint_effects
from ratewright.operators.joins import union_all, add_titles
from ratewright.operators.totals import rating_totals, add_mean_offset
from ratewright.sources.store import Store
from ratewright.sources.tables import read_holdout, read_ratings, read_table
from ratewright.sources.workspace import materialize, scratch_scope


def movie_effects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit each movie's effect: the offset of its mean rating from the global mean."""
    totals = rating_totals(read_ratings(spark, data_dir), "movie_id")
    return Store(spark, out_dir).publish(
        "movie_effects", add_mean_offset(totals, "b_i")
    )


@scratch_scope()
def user_effects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit each user's effect (rating bias), controlling for movie effects."""
    model = fit_effects(read_ratings(spark, data_dir))
    return Store(spark, out_dir).publish("user_effects", model.users)


def regularized_effects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save regularized movie and user effects, shrunk toward zero at low rating counts."""
    with Store(spark, out_dir).draft("regularized_effects") as version:
        return (
            fit_effects(read_ratings(spark, data_dir), DEFAULT_PENALTY)
            .save(version)
            .by_side()
        )


@scratch_scope()
def rating_residuals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add both effects and the residual to every distinct training and holdout rating."""
    datasets = {
        "train": read_ratings(spark, data_dir),
        "holdout": read_holdout(spark, data_dir),
    }
    distinct_ratings = union_all(
        ratings.groupBy(lit(name).alias("dataset"), *PAIR_COLUMNS, "rating").agg(
            count("*").alias("n_rows")
        )
        for name, ratings in datasets.items()
    )
    residuals = (
        fit_effects(datasets["train"]).materialized().residuals(distinct_ratings)
    )
    return Store(spark, out_dir).publish("residuals", residuals, partition_by="dataset")


@scratch_scope()
def holdout_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict every holdout pair with the four effect models; null where an effect is missing."""
    family = fit_effect_family(read_ratings(spark, data_dir), [0, DEFAULT_PENALTY])
    pairs = family.attach(
        read_holdout(spark, data_dir).select(*PAIR_COLUMNS).distinct()
    )
    columns = [
        expr.alias(f"by_{name}")
        for name, expr in family.methods(DEFAULT_PENALTY).items()
    ]
    return Store(spark, out_dir).publish(
        "holdout_predictions", pairs.select(*PAIR_COLUMNS, *columns)
    )


def genre_affinity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout ratings from movie and user effects plus per-user genre affinities."""
    ratings = read_ratings(spark, data_dir)
    movies = read_table(spark, data_dir, "movies")
    model = fit_effects(ratings).materialized()
    affinities = compute_genre_affinities(model, ratings, movies)
    return predict_with_genres(model, affinities, read_holdout(spark, data_dir), movies)


def shrunk_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies by raw and regularized effect, to show shrinkage of rarely rated movies."""
    ranked = rank_movies(
        materialize(rating_totals(read_ratings(spark, data_dir), "movie_id"))
    )
    with_titles = add_titles(ranked, read_table(spark, data_dir, "movies"))
    return with_titles.select("movie_id", "title", *ranked.columns[1:])


def movie_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress rating on movie as a categorical feature; return coefficients and standard errors."""
    return regress_on_movies(read_ratings(spark, data_dir))


@scratch_scope()
def two_way_least_squares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit movie and user effects jointly by least squares.

    The saved model's metadata records whether the fit converged.
    """
    fit = fit_joint_effects(read_ratings(spark, data_dir), tolerance=0.01)
    with Store(spark, out_dir).draft("least_squares_effects") as version:
        return fit.save(version).by_side()


@scratch_scope()
def joint_penalized_effects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit movie and user effects jointly by iteratively minimizing the regularized loss.

    The saved model's metadata records whether the fit converged.
    """
    fit = fit_joint_effects(
        read_ratings(spark, data_dir), DEFAULT_PENALTY, tolerance=1e-4
    )
    with Store(spark, out_dir).draft("joint_effects") as version:
        return fit.save(version).by_side()


def penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularized model's training and holdout RMSE for 41 penalty values."""
    ratings = read_ratings(spark, data_dir)
    return penalties.sweep(ratings, read_holdout(spark, data_dir))


def penalty_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best of the 41 penalty values by five-fold cross-validation."""
    return penalties.cross_validate(read_ratings(spark, data_dir))


def refit_at_best_penalty(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit at the best cross-validated penalty and save the model and validation ``curve``."""
    ratings = read_ratings(spark, data_dir)
    with Store(spark, out_dir).draft("tuned_effects") as version:
        with scratch_scope():
            curve = version.write(
                "curve", penalties.cross_validate(ratings), free_shuffles=True
            )
        model = fit_effects(ratings, curve.filter("chosen").first().penalty).save(
            version
        )
    return model.by_side().withColumn("penalty", lit(model.penalty))


def two_penalty_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over separate movie and user penalties, evaluated on the holdout set."""
    ratings = read_ratings(spark, data_dir)
    return penalties.search_two_penalties(ratings, read_holdout(spark, data_dir))
