"""Tests for disk and memory usage when fitting, scoring and updating a hybrid model."""

import os
import threading
import time
from unittest.mock import patch

import pandas as pd
import pytest
from pyspark.sql.functions import array, expr, posexplode, rand
from ratewright.models.effects import fit_effects
from ratewright.models.factors import Factors, FactorSettings, build_residual_matrix
from ratewright.models.hybrid import HybridModel, fit_hybrid
from ratewright.operators.alternating import TaskLimits
from ratewright.plans.effects import refit_at_best_penalty
from ratewright.sources.keyed_table import KeyedTable
from ratewright.sources.tables import table_path
from ratewright.sources.workspace import IterationCheckpointer, materialize
from tests.support import (
    assert_same_rows,
    generate_random_ratings,
    list_scratch_tables,
    shuffle_meter,
)

N_USERS = 5_000
VECTOR_BYTES = N_USERS * 30 * 8


class JobAborted(Exception):
    pass


class FakeFit:
    """Fit stub that sleeps briefly, records any concurrent call, and raises JobAborted."""

    def __init__(self):
        self.running = threading.Lock()
        self.overlapped = False

    def __call__(self, *_):
        if self.running.acquire(blocking=False):
            time.sleep(0.5)
            self.running.release()
        else:
            self.overlapped = True
        raise JobAborted


@pytest.fixture(scope="module")
def ratings(spark):
    return generate_random_ratings(spark, 600, 40, 20)


@pytest.fixture(scope="module")
def model(spark):
    effects = fit_effects(
        generate_random_ratings(spark, 10 * N_USERS, N_USERS, 20)
    ).materialized()
    factors_col = array(*(rand(100 * seed) for seed in range(30))).alias("factors")
    user_factors_df = materialize(effects.users.select("user_id", factors_col))
    movie_factors_df = materialize(effects.movies.select("movie_id", factors_col))
    return HybridModel(
        effects, Factors(user_factors_df, movie_factors_df, 30), FactorSettings()
    )


@pytest.fixture(scope="module")
def events(spark):
    return generate_random_ratings(spark, 500, N_USERS, 30).selectExpr(
        "ts AS event_id",
        "user_id",
        "movie_id",
        "'rate' AS kind",
        "rating",
        "timestamp_ntz '2024-01-02' AS event_time",
        "timestamp_ntz '2024-01-02' AS received_at",
    )


def test_residual_matrix_retains_no_shuffle_files(spark, ratings):
    effects = fit_effects(ratings).materialized()
    with (
        shuffle_meter(spark) as get_shuffle_bytes,
        build_residual_matrix(ratings, effects),
    ):
        assert get_shuffle_bytes() < 1_000


def test_large_fit_frees_shuffle_files_after_each_iteration(ratings):
    limits = TaskLimits(values_per_block=600)
    with (
        build_residual_matrix(
            ratings, fit_effects(ratings), limits=limits
        ) as residuals,
        patch.object(
            IterationCheckpointer,
            "save",
            autospec=True,
            side_effect=IterationCheckpointer.save,
        ) as save_spy,
    ):
        residuals.alternate([FactorSettings(2).fit()], iterations=3, seed=1)
    assert [call.kwargs for call in save_spy.call_args_list] == [
        {"free_shuffles": True}
    ] * 3


def test_upsert_and_compaction_retain_no_shuffle_data(spark, store, model):
    schema = "user_id bigint, factors array<double>"
    table = KeyedTable(
        store, "users", schema, ["user_id"], rows_per_bucket=N_USERS // 2
    )
    with shuffle_meter(spark) as get_shuffle_bytes:
        table.upsert(model.factors.users.repartition(2))
        assert get_shuffle_bytes() < 1_000
    assert table.read().count() == model.factors.users.count()


def test_batching_fits_under_block_size_limit_preserves_errors(ratings):
    effects = fit_effects(ratings).materialized()
    fold_col = expr("int((user_id + movie_id) % 3)")
    fits = [FactorSettings(2).fit(holdout_fold) for holdout_fold in range(3)]
    with build_residual_matrix(ratings, effects, fold_col) as residuals:
        single_batch_errors = residuals.errors(fits, iterations=1, seed=1)
    with (
        build_residual_matrix(
            ratings, effects, fold_col, TaskLimits(values_per_block=1_200)
        ) as residuals,
        patch.object(residuals, "_movies", wraps=residuals._movies) as movies_spy,
    ):
        assert_same_rows(
            residuals.errors(fits, iterations=1, seed=1), single_batch_errors
        )
    assert [len(call.args[0]) for call in movies_spy.call_args_list] == [2, 1]


def test_materialize_with_free_shuffles_reuses_python_worker_pool(spark):
    def get_worker_parent_pid(batches):
        for _ in batches:
            yield pd.DataFrame({"parent": [os.getppid()]})

    parent_pid_df = spark.range(1, numPartitions=1).mapInPandas(
        get_worker_parent_pid, "parent long"
    )
    assert (
        len(
            {
                materialize(parent_pid_df, free_shuffles=True).first().parent
                for _ in range(3)
            }
        )
        == 1
    )


def test_residual_matrix_retains_only_two_scratch_tables_until_closed(spark, ratings):
    effects = fit_effects(ratings).materialized()
    tables_before = list_scratch_tables(spark)
    with build_residual_matrix(ratings, effects):
        assert len(list_scratch_tables(spark) - tables_before) == 2
    assert list_scratch_tables(spark) <= tables_before


@pytest.mark.parametrize("rows_per_piece", [14, 1_000])
def test_batched_fit_limits_blocks_per_batch_and_produces_same_vectors(
    ratings, rows_per_piece
):
    effects = fit_effects(ratings).materialized()
    fold_col = expr("int(user_id % 7 = 0)")
    fits = [FactorSettings(30).fit(without_fold=1)]

    def fit_and_collect_factors(residuals):
        vectors_df = residuals.alternate(fits, iterations=2, seed=1)
        return vectors_df.select("side", "fit", "id", posexplode("vector")).collect()

    with build_residual_matrix(ratings, effects, fold_col) as residuals:
        expected = fit_and_collect_factors(residuals)
    limits = TaskLimits(100, rows_per_piece, pieces_per_sum=2, values_per_wave=1)
    with (
        build_residual_matrix(ratings, effects, fold_col, limits) as residuals,
        patch.object(residuals, "_meet", wraps=residuals._meet) as meet_spy,
    ):
        assert_same_rows(fit_and_collect_factors(residuals), expected)
    block_batches = [
        call.kwargs["only"] for call in meet_spy.call_args_list if "only" in call.kwargs
    ]
    assert [block for batch in block_batches for block in batch] == list(range(6)) * 4
    assert max(map(len, block_batches)) <= 3


def test_refit_starts_after_cross_validation_frees_disk_space(spark, store):
    ratings_df = generate_random_ratings(spark, 20_000, 40, 20)
    tables_before = list_scratch_tables(spark)

    def assert_cleanup_and_abort(*_):
        assert list_scratch_tables(spark) <= tables_before
        assert get_shuffle_bytes() < 20_000
        raise JobAborted

    with (
        patch("ratewright.plans.effects.read_ratings", return_value=ratings_df),
        patch("ratewright.plans.effects.fit_effects", assert_cleanup_and_abort),
        shuffle_meter(spark) as get_shuffle_bytes,
        pytest.raises(JobAborted),
    ):
        refit_at_best_penalty(spark, "unread", store.folder)


@pytest.mark.parametrize(("n_factors", "n_blocks"), [(10, 2), (30, 6)])
def test_higher_rank_fit_uses_smaller_blocks(ratings, n_factors, n_blocks):
    with (
        patch(
            "ratewright.models.hybrid.fit_factors", side_effect=JobAborted
        ) as fit_factors_mock,
        pytest.raises(JobAborted),
    ):
        fit_hybrid(
            ratings, FactorSettings(n_factors), TaskLimits(values_per_task=3_000)
        )
    assert fit_factors_mock.call_args.args[0]._n_blocks == n_blocks
