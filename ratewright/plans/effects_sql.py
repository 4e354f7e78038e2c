"""DuckDB reference queries for the effect jobs. Grid searches fit each candidate separately."""

from ratewright.plans.shared_sql import (
    HISTORY,
    HOLDOUT,
    MOVIE_GENRES,
    PENALTY_GRID,
    hash_bucket_sql,
    effects,
    grouped_effects_sql,
    rmse,
    join_effects_sql,
)

SHARED_PENALTY_COLUMNS = "penalty AS movie_penalty, penalty AS user_penalty"


def grouped_errors_sql(
    source: str, keys: str = "penalty", by: str | None = None
) -> str:
    """Build a query for ``n`` and ``rmse`` of the ``grouped_effects_sql`` models on ``source``.

    Models are joined on ``keys``. Outer joins pin the join order; otherwise the optimizer may
    cross join movies and users.
    """
    return f"""
  SELECT {by or keys}, count(b_i + b_u) AS n, {rmse("mu + b_i + b_u")} AS rmse
  FROM (FROM {source}, grid) LEFT JOIN fits USING ({keys})
  LEFT JOIN movie_fits USING ({keys}, movie_id) LEFT JOIN user_fits USING ({keys}, user_id)
  GROUP BY ALL"""


MOVIE_EFFECTS = f"""
WITH {HISTORY}, {effects(0)}
SELECT movie_id, movie_n AS n, (FROM overall) AS mu, b_i FROM by_movie"""

USER_EFFECTS = f"""
WITH {HISTORY}, {effects(0)}
SELECT user_id, count(*) AS n, avg(rating - mu) AS raw_offset, min(b_u) AS b_u
FROM ({join_effects_sql("history")}) GROUP BY user_id"""

REGULARIZED_EFFECTS = f"""
WITH {HISTORY}, {effects(3)}
SELECT 'movie' AS side, movie_id AS id, movie_n AS n, b_i AS effect FROM by_movie
UNION ALL SELECT 'user', * FROM by_user"""

RESIDUALS = f"""
WITH {HISTORY}, {HOLDOUT}, {effects(0)},
counted AS (
  SELECT dataset, user_id, movie_id, rating, count(*) AS n_rows
  FROM (SELECT 'train' AS dataset, * FROM history UNION ALL SELECT 'holdout', * FROM holdout)
  GROUP BY ALL)
SELECT dataset, user_id, movie_id, rating, n_rows, b_i, b_u, rating - mu - b_i - b_u AS residual
FROM ({join_effects_sql("counted")})"""

HOLDOUT_PREDICTIONS = f"""
WITH {HISTORY}, {HOLDOUT}, {effects(0)}, {effects(3, tag="3")},
pairs AS (SELECT DISTINCT user_id, movie_id FROM holdout)
SELECT user_id, movie_id, mu AS by_average, mu + b_i AS by_movie, mu + b_i + b_u AS by_movie_user,
       mu + b_i3 + b_u3 AS by_regularized
FROM ({join_effects_sql("pairs", "", "3")})"""

GENRE_PREDICTIONS = f"""
WITH {HISTORY}, {HOLDOUT}, {effects(0)}, {MOVIE_GENRES},
affinities AS (
  SELECT user_id, genre, sum(rating - mu - b_i - b_u) / (count(*) + 3) AS affinity
  FROM ({join_effects_sql("history")}) JOIN movie_genres USING (movie_id) GROUP BY ALL),
pairs AS (SELECT DISTINCT user_id, movie_id FROM holdout)
SELECT user_id, movie_id, min(mu + b_i + b_u) AS baseline,
       least(5, greatest(0.5, baseline + avg(coalesce(affinity, 0)))) AS prediction
FROM ({join_effects_sql("pairs")})
LEFT JOIN movie_genres USING (movie_id) LEFT JOIN affinities USING (user_id, genre)
WHERE b_i + b_u IS NOT NULL GROUP BY user_id, movie_id"""

MOVIE_RANKING = f"""
WITH {HISTORY}, {effects(0)}, {effects(3, tag="3")}
SELECT movie_id, title, movie_n AS n, b_i AS raw_effect, b_i3 AS shrunk_effect,
       row_number() OVER (ORDER BY round(b_i, 9) DESC, movie_id) AS raw_place,
       row_number() OVER (ORDER BY round(b_i3, 9) DESC, movie_id) AS shrunk_place
FROM by_movie JOIN by_movie3 USING (movie_id) LEFT JOIN movies USING (movie_id)"""

MOVIE_COEFFICIENTS = f"""
WITH {HISTORY},
means AS (SELECT movie_id, count(*) AS n, avg(rating) AS fitted FROM history GROUP BY movie_id),
base AS (SELECT * FROM means ORDER BY movie_id LIMIT 1),
noise AS (
  SELECT sqrt(sum(pow(rating - fitted, 2)) / nullif(count(*) - count(DISTINCT movie_id), 0))
  FROM history JOIN means USING (movie_id))
SELECT movie_id, n, fitted, fitted - if(is_base, 0, (SELECT fitted FROM base)) AS coefficient,
       (FROM noise) * sqrt(1 / n + if(is_base, 0, (SELECT 1 / n FROM base))) AS std_error
FROM (SELECT *, movie_id = (SELECT movie_id FROM base) AS is_base FROM means)"""

PENALTY_CURVES = f"""
WITH {HISTORY}, {HOLDOUT}, grid AS ({PENALTY_GRID}),
{grouped_effects_sql(f"SELECT *, {SHARED_PENALTY_COLUMNS} FROM history, grid", "penalty")},
on_train AS ({grouped_errors_sql("history")}), on_holdout AS ({grouped_errors_sql("holdout")})
SELECT penalty, on_train.rmse AS train_rmse, on_holdout.rmse AS holdout_rmse,
       row_number() OVER (ORDER BY round(on_train.rmse, 9), penalty) = 1 AS best_on_train,
       row_number() OVER (ORDER BY round(on_holdout.rmse, 9), penalty) = 1 AS best_on_holdout
FROM grid LEFT JOIN on_train USING (penalty) LEFT JOIN on_holdout USING (penalty)"""

_TRAINING_FOLDS = f"""
  SELECT * EXCLUDE (fold), range AS fold, {SHARED_PENALTY_COLUMNS}
  FROM folded, grid, range(5) WHERE folded.fold <> range"""

CROSS_VALIDATED_PENALTIES = f"""
WITH {HISTORY}, grid AS ({PENALTY_GRID}),
folded AS (SELECT *, {hash_bucket_sql("fold", 5)} AS fold FROM history),
{grouped_effects_sql(_TRAINING_FOLDS, "penalty, fold")},
errors AS ({grouped_errors_sql("folded", "penalty, fold", by="penalty")})
SELECT penalty, coalesce(n, 0) AS n_scored, rmse,
       row_number() OVER (ORDER BY round(rmse, 9), penalty) = 1 AS chosen
FROM grid LEFT JOIN errors USING (penalty)"""

EFFECTS_AT_BEST_PENALTY = f"""
WITH {HISTORY},
best AS MATERIALIZED (SELECT penalty FROM ({CROSS_VALIDATED_PENALTIES}) WHERE chosen),
{effects("(FROM best)")}
SELECT 'movie' AS side, movie_id AS id, movie_n AS n, b_i AS effect, (FROM best) AS penalty
FROM by_movie UNION ALL SELECT 'user', *, (FROM best) FROM by_user"""

TWO_PENALTY_ERRORS = f"""
WITH {HISTORY}, {HOLDOUT},
grid AS (
  SELECT (range // 6 * 2)::INT AS movie_penalty, (range % 6 * 2)::INT AS user_penalty
  FROM range(36)),
{grouped_effects_sql("SELECT * FROM history, grid", "movie_penalty, user_penalty")},
errors AS ({grouped_errors_sql("holdout", "movie_penalty, user_penalty")})
SELECT movie_penalty, user_penalty, coalesce(n, 0) AS n_scored, rmse,
       row_number() OVER (ORDER BY round(rmse, 9), movie_penalty, user_penalty) = 1 AS chosen
FROM grid LEFT JOIN errors USING (movie_penalty, user_penalty)"""
