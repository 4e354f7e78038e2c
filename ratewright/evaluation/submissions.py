"""Scoring and blending of predictions submitted by external teams.

Predictions are joined to ground-truth ratings on ``(user_id, movie_id)``, never by row position.
Team names are compared exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    log2,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from ratewright.functions.metrics import round_for_comparison, is_finite, squared
from ratewright.functions.ratings import PAIR_COLUMNS, clamp_rating, has_pair_ids
from ratewright.operators.linear_systems import fit_sparse_ridge
from ratewright.operators.ranking import top_k_per_group
from ratewright.operators.totals import rating_moments
from ratewright.sources.workspace import materialize


def score_teams(submissions: DataFrame, holdout: DataFrame) -> DataFrame:
    """Compute each team's RMSE on the rows it predicts. ``rmse`` is null without full coverage."""
    n_rows = col("n_rows")
    squared_error = n_rows * squared(col("rating") - col("prediction")) + col("scatter")
    by_team = _join_predictions_to_holdout(submissions, holdout).groupBy("team")
    errors = by_team.agg(
        F.sum(n_rows).alias("n_scored"),
        sqrt(F.sum(squared_error) / F.sum(n_rows)).alias("rmse_scored"),
    )
    n = holdout.agg(count("*")).scalar()
    scores = _include_all_teams(submissions, errors).withColumn("n", n)
    complete_rmse = when(col("n_scored") == col("n"), col("rmse_scored"))
    return scores.select(
        "team", "n", "n_scored", "rmse_scored", complete_rmse.alias("rmse")
    )


def ranking_quality(
    submissions: DataFrame, holdout: DataFrame, k: int = 10
) -> DataFrame:
    """Compute each team's mean NDCG@k over the users for whom it predicts at least two movies."""
    if k < 2:
        raise ValueError("a ranking needs at least two places")
    matched = materialize(_join_predictions_to_holdout(submissions, holdout))

    def compute_dcg(sort_key: Column, output_col: str) -> DataFrame:
        top_k = top_k_per_group(
            matched, ["team", "user_id"], [sort_key.desc(), "movie_id"], k
        )
        dcg = F.sum(col("rating") / log2(col("place") + 1)).alias(output_col)
        per_user = top_k.groupBy("team", "user_id").agg(dcg, count("*").alias("length"))
        return per_user.filter("length > 1").drop("length")

    actual_dcg = compute_dcg(round_for_comparison("prediction"), "achieved")
    user_dcg = actual_dcg.join(compute_dcg(col("rating"), "ideal"), ["team", "user_id"])
    return user_dcg.groupBy("team").agg(
        count("*").alias("n_users"),
        avg(col("achieved") / col("ideal")).alias("mean_ndcg"),
    )


def blend_teams(
    submissions: DataFrame, holdout: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge blend of the teams' clamped, centered predictions; return its weights and RMSE.

    Missing predictions are imputed with the mean rating.
    """
    n, mean, variance = holdout.agg(
        count("*"), avg("rating"), var_pop("rating")
    ).first()

    def center_and_weight(rating: Column) -> Column:
        return (rating - lit(mean)) * sqrt("n_rows")

    terms = {
        "value": center_and_weight(clamp_rating(col("prediction"))),
        "target": center_and_weight(col("rating")),
    }
    design_matrix = materialize(
        _join_predictions_to_holdout(submissions, holdout).withColumns(terms)
    )
    weights = fit_sparse_ridge(design_matrix, PAIR_COLUMNS, "team", penalty)

    explained = weights.agg(zeroifnull(F.sum("explained"))).scalar()
    blend_rmse = sqrt(F.abs(lit(variance) - try_divide(explained, lit(n))))
    coverage = design_matrix.groupBy("team").agg(F.sum("n_rows").alias("n_scored"))
    teams = _include_all_teams(submissions, coverage.join(weights, "team")).fillna(
        0, "weight"
    )
    return teams.select("team", "n_scored", "weight", blend_rmse.alias("blend_rmse"))


def _join_predictions_to_holdout(
    submissions: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Join each team's mean finite prediction to the holdout statistics for the same pair.

    The statistics are the row count, mean rating and sum of squared deviations (``scatter``).
    Both sides are aggregated by pair first, so that duplicate keys cannot skew the join.
    """
    valid = submissions.filter(has_pair_ids() & is_finite(col("prediction")))
    predictions = valid.groupBy("team", *PAIR_COLUMNS).agg(
        avg("prediction").alias("prediction")
    )
    actuals = rating_moments(holdout, *PAIR_COLUMNS)
    actuals = actuals.selectExpr(
        *PAIR_COLUMNS, "n AS n_rows", "total / n AS rating", "scatter"
    )
    return predictions.join(actuals, list(PAIR_COLUMNS))


def _include_all_teams(submissions: DataFrame, results: DataFrame) -> DataFrame:
    return (
        submissions.select("team")
        .distinct()
        .join(results, "team", "left")
        .fillna(0, "n_scored")
    )
