"""Test jobs on small inputs against hand-computed values or simple reference implementations."""

import hashlib
import math
from itertools import product
from statistics import mean

import pytest

from ratewright.plans import effects
from tests.support import assert_same_rows, root_mean_square, write_tables

IN_2020, IN_2021 = 1_600_000_000, 1_630_000_000
TRAIN = [
    (u, m, 1.0 + (u * m + u) % 5, None)
    for u in range(1, 7)
    for m in range(1, 6)
    if u != m
]
HOLDOUT = [(1, 1, 3.0, None), (2, 2, 5.0, None), (9, 1, 2.0, None)]


def reference_residuals(
    train_rows, test_rows, movie_penalty, user_penalty, known_only=False
):
    mu = mean(rating for _, _, rating, _ in train_rows)

    def compute_movie_effect(movie_id):
        residuals = [rating - mu for _, m, rating, _ in train_rows if m == movie_id]
        return sum(residuals) / (len(residuals) + movie_penalty) if residuals else None

    def compute_user_effect(user_id):
        residuals = [
            rating - mu - compute_movie_effect(m)
            for u, m, rating, _ in train_rows
            if u == user_id
        ]
        return sum(residuals) / (len(residuals) + user_penalty) if residuals else None

    for user_id, movie_id, rating, _ in test_rows:
        row_effects = [compute_movie_effect(movie_id), compute_user_effect(user_id)]
        if None not in row_effects or not known_only:
            yield rating - mu - sum(filter(None, row_effects))


def hash_bucket(purpose, row, n_buckets):
    return (
        int(hashlib.md5(f"1:{purpose}:{row[0]}:{row[1]}".encode()).hexdigest()[:8], 16)
        % n_buckets
    )


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path, ratings=TRAIN, holdout_ratings=HOLDOUT)


def test_genre_affinities_are_averaged_over_movie_genres(spark, tmp_path):
    opposing_ratings = [
        (1, 10, 5.0, 0),
        (1, 20, 1.0, 0),
        (2, 10, 1.0, 0),
        (2, 20, 5.0, 0),
    ]
    data_dir = write_tables(
        tmp_path,
        ratings=[*opposing_ratings, (2, 30, 3.0, 0)],
        movies=[(10, "", "War"), (20, "", "Drama"), (30, "", " war |Musical|WAR")],
        holdout_ratings=[(1, 30, 4.0, 0)],
    )
    # All effects are 0. User 1 has a War affinity of 2/4 and no Musical ratings.
    assert_same_rows(
        effects.genre_affinity_predictions(spark, data_dir), [(1, 30, 3.0, 3.25)]
    )


def test_penalty_grid_matches_independent_fit_for_each_pair(spark, data_dir):
    expected = [
        (
            *penalties,
            2,
            root_mean_square(
                list(reference_residuals(TRAIN, HOLDOUT, *penalties, known_only=True))
            ),
        )
        for penalties in product(range(0, 11, 2), repeat=2)
    ]
    assert_same_rows(effects.two_penalty_grid(spark, data_dir).drop("chosen"), expected)


def test_stored_validation_curve_pools_residuals_across_five_folds(
    spark, data_dir, store
):
    expected = []
    for penalty in (step / 4 for step in range(41)):
        residuals = []
        for fold in range(5):
            test_rows = [row for row in TRAIN if hash_bucket("fold", row, 5) == fold]
            train_rows = [row for row in TRAIN if row not in test_rows]
            residuals.extend(
                reference_residuals(
                    train_rows, test_rows, penalty, penalty, known_only=True
                )
            )
        expected.append((penalty, len(residuals), root_mean_square(residuals)))

    refit_df = effects.refit_at_best_penalty(spark, data_dir, store.folder)

    assert_same_rows(store.read("tuned_effects", "curve").drop("chosen"), expected)
    assert refit_df.first().penalty == min(expected, key=lambda row: row[2])[0]
