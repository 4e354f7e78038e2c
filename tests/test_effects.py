import numpy as np
import pandas as pd
import pytest

from ratewright.functions.metrics import rmse
from ratewright.functions.ratings import clamp_rating
from ratewright.models.effects import EffectModel, fit_effects, regress_on_movies
from ratewright.models.joint_effects import fit_joint_effects
from ratewright.operators.sparse_matrix import ConvergenceError
from ratewright.plans import effects
from tests.support import (
    assert_same_rows,
    make_ratings_df,
    root_mean_square,
    to_sorted_rows,
    read_valid_ratings,
)

TRAIN = [
    (1, 10, 5.0),
    (1, 20, 3.0),
    (2, 10, 4.0),
    (2, 30, 1.0),
    (3, 10, 4.5),
    (3, 20, 2.0),
    (3, 30, 0.5),
    (4, 20, 4.0),
]
TEST = [(1, 30, 1.0), (2, 20, 3.0), (4, 10, 5.0), (4, 30, 2.0)]


@pytest.mark.parametrize(
    ("penalty", "movie_effects", "user_effects", "errors"),
    [
        (0, [3 / 2, 0, -9 / 4], [1 / 4, -1 / 8, -5 / 12, 1], (0.286411, 0.139754)),
        (
            1,
            [9 / 8, 0, -3 / 2],
            [7 / 24, -5 / 24, -13 / 32, 1 / 2],
            (0.450212, 0.450212),
        ),
    ],
)
def test_reloaded_model_matches_hand_computed_values(
    spark, store, penalty, movie_effects, user_effects, errors
):
    with store.draft("model") as version:
        fit_effects(make_ratings_df(spark, TRAIN), penalty).save(version)
    model = EffectModel.load(store.current("model"))

    assert (model.mu, model.penalty) == (3, penalty)
    actual_effects = [effect for *_, effect in to_sorted_rows(model.by_side())]
    assert actual_effects == pytest.approx(movie_effects + user_effects)
    scored_df = model.attach(make_ratings_df(spark, TEST))
    raw_and_clamped_rmse = scored_df.agg(
        rmse(model.baseline), rmse(clamp_rating(model.baseline))
    ).first()
    assert tuple(raw_and_clamped_rmse) == pytest.approx(errors, abs=1e-6)


def test_standard_errors_are_null_when_each_movie_has_one_rating(spark):
    coefficients_df = regress_on_movies(
        make_ratings_df(spark, [(1, 7, 2.0), (1, 5, 3.0)])
    )
    assert to_sorted_rows(coefficients_df) == [
        (5, 1, 3.0, 3.0, None),
        (7, 1, 2.0, -1.0, None),
    ]


def test_joint_least_squares_matches_hand_computed_predictions(spark):
    fit = fit_joint_effects(make_ratings_df(spark, TRAIN))
    scored_df = fit.model.attach(make_ratings_df(spark, TEST))
    assert fit.convergence.converged
    assert_same_rows(
        scored_df.select(fit.model.baseline), zip([1.6, 2.1, 92 / 15, 8 / 3])
    )


def test_unconverged_joint_fit_is_flagged_and_not_published(spark, store):
    chain = [(i, i + step, 1.0 + 3 * step) for i in range(12) for step in (0, 1)]
    fit = fit_joint_effects(make_ratings_df(spark, chain), max_iterations=1)
    assert (fit.convergence.converged, fit.convergence.iterations) == (False, 1)

    with pytest.raises(ConvergenceError), store.draft("effects") as version:
        fit.save(version)
    assert store.latest("effects") is None


@pytest.mark.parametrize(
    ("job", "name", "penalty", "tolerance"),
    [
        (effects.two_way_least_squares, "least_squares_effects", 0, 0.01),
        (effects.joint_penalized_effects, "joint_effects", 3, 1e-4),
    ],
)
def test_joint_fits_converge_to_dense_solution(
    spark, odd_dir, store, job, name, penalty, tolerance
):
    effects_pdf = (
        job(spark, odd_dir, store.folder).toPandas().sort_values(["side", "id"])
    )
    ratings_pdf = read_valid_ratings(odd_dir)
    design = (
        np.hstack(
            [pd.get_dummies(ratings_pdf.movie_id), pd.get_dummies(ratings_pdf.user_id)]
        )
        * 1.0
    )
    centered = (ratings_pdf.rating - ratings_pdf.rating.mean()).to_numpy()
    normal_matrix = design.T @ design + penalty * np.eye(design.shape[1])
    dense_solution = np.linalg.lstsq(normal_matrix, design.T @ centered, rcond=None)[0]

    residuals = centered - design @ effects_pdf.effect
    coordinate_updates = (design.T @ residuals - penalty * effects_pdf.effect) / (
        effects_pdf.n + penalty
    )
    assert list(effects_pdf.n) == list(design.sum(axis=0))
    assert np.abs(coordinate_updates).max() <= tolerance
    assert root_mean_square(residuals) <= 1.0001 * root_mean_square(
        centered - design @ dense_solution
    )
    assert store.current(name).notes["converged"]
