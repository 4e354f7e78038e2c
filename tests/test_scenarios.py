import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from ratewright.evaluation.backtests import backtest_by_year, error_by_training_size
from ratewright.models.scenarios import fit_scenarios
from tests.support import (
    assert_same_rows,
    generate_random_ratings,
    root_mean_square,
    shuffle_meter,
)

N_ROWS = 30_000


def measure_shuffle_bytes_per_rating(spark, job):
    with shuffle_meter(spark) as get_shuffle_bytes:
        result_df = job(generate_random_ratings(spark, N_ROWS, N_ROWS // 4, 200))
        result_df.collect()
        return get_shuffle_bytes() / N_ROWS


def reference_residuals(train, test, penalty):
    def regularized_mean(values, keys):
        return values.groupby(keys).sum() / (values.groupby(keys).size() + penalty)

    mu = train.rating.mean()
    b_i = regularized_mean(train.rating - mu, train.movie_id)
    b_u = regularized_mean(train.rating - mu - train.movie_id.map(b_i), train.user_id)
    return (
        test.rating
        - mu
        - test.movie_id.map(b_i).fillna(0)
        - test.user_id.map(b_u).fillna(0)
    )


@pytest.mark.parametrize("on_holdout", [False, True])
def test_errors_match_reference_with_multiple_blocks_and_skewed_user(spark, on_holdout):
    skewed_user_col = expr("if(ts % 4 = 0, 0, user_id)")
    ratings_df = generate_random_ratings(spark, 400, 120, 90).withColumn(
        "user_id", skewed_user_col
    )
    ratings_df = ratings_df.withColumn("part", expr("int(ts % 3)"))
    holdout_df = generate_random_ratings(spark, 100, 150, 100).withColumn(
        "user_id", skewed_user_col
    )

    models = fit_scenarios(ratings_df, lambda scenario, part: part < scenario, [0, 2.5])
    errors_df = models.errors(holdout_df if on_holdout else None, rows_per_block=150)
    actual_df = errors_df.groupBy("scenario", "known").agg(
        F.sum("n"), *map(models.rmse, (None, 0, 2.5))
    )

    ratings_pdf, expected = ratings_df.toPandas(), []
    for scenario in (1, 2):
        train = ratings_pdf[ratings_pdf.part < scenario]
        test = (
            holdout_df.toPandas()
            if on_holdout
            else ratings_pdf[ratings_pdf.part == scenario]
        )
        known_mask = test.user_id.isin(train.user_id) & test.movie_id.isin(
            train.movie_id
        )
        for is_known, group in test.groupby(known_mask):
            residuals = (
                reference_residuals(train, group, penalty) for penalty in (0, 2.5)
            )
            rmse_values = map(
                root_mean_square, [group.rating - train.rating.mean(), *residuals]
            )
            expected.append((scenario, bool(is_known), len(group), *rmse_values))
    assert_same_rows(actual_df, expected)


def test_learning_curve_does_not_shuffle_aggregates_per_user_and_size(spark):
    holdout_df = generate_random_ratings(spark, 500, 500, 200)
    assert (
        measure_shuffle_bytes_per_rating(
            spark, lambda df: error_by_training_size(df, holdout_df)
        )
        < 25
    )


def test_backtest_does_not_shuffle_aggregates_per_user_and_year(spark):
    assert measure_shuffle_bytes_per_rating(spark, backtest_by_year) < 25


def test_movie_to_block_routing_reuses_join_shuffle(spark, capsys):
    ratings_df = generate_random_ratings(spark, 400, 120, 90).withColumn(
        "part", expr("int(ts % 3)")
    )
    errors_df = fit_scenarios(
        ratings_df, lambda scenario, part: part < scenario, [0]
    ).errors()
    with shuffle_meter(spark):
        errors_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(movie_id") == 2


def test_more_scenarios_use_smaller_blocks_with_same_errors(spark, monkeypatch):
    ratings_df = generate_random_ratings(spark, 2_000, 500, 90).withColumn(
        "part", expr("int(ts % 10)")
    )
    models = fit_scenarios(ratings_df, lambda scenario, part: part < scenario, [3])
    expected_df = models.errors().groupBy("scenario").agg(F.sum("n"), models.rmse(3))

    monkeypatch.setattr("ratewright.models.scenarios.TOTALS_PER_BLOCK", 4_000)
    errors_df = models.errors()
    assert errors_df.select(spark_partition_id()).distinct().count() == 5
    assert_same_rows(
        errors_df.groupBy("scenario").agg(F.sum("n"), models.rmse(3)), expected_df
    )
