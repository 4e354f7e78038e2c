"""DuckDB SQL queries for the study stages that do not require a solver."""

from ratewright.plans.effects_sql import SHARED_PENALTY_COLUMNS, grouped_errors_sql
from ratewright.plans.exploration_sql import (
    best_and_worst_sql,
    histogram_sql,
    most_rated_sql,
    profile_sql,
)
from ratewright.plans.shared_sql import (
    HISTORY,
    PENALTY_GRID,
    effects,
    grouped_effects_sql,
    rmse,
    split_ratings_sql,
    join_effects_sql,
)

TRAINING_SET_STATS = f"""
WITH {HISTORY}, {split_ratings_sql("history")},
measures AS (SELECT COLUMNS(*)::DOUBLE FROM ({profile_sql("train")}))
SELECT 'profile' AS section, label, value
  FROM measures UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS(*)))
UNION ALL SELECT 'most_rated', movie_id::VARCHAR, n FROM ({most_rated_sql("train")})
UNION ALL SELECT side, movie_id::VARCHAR, b_i FROM ({best_and_worst_sql("train")})
UNION ALL SELECT 'movie_popularity', bin::VARCHAR, n
  FROM ({histogram_sql("train", "movie_id", 30, of_counts=True)})
UNION ALL SELECT 'user_activity', bin::VARCHAR, n
  FROM ({histogram_sql("train", "user_id", 30, of_counts=True)})
UNION ALL SELECT 'movie_effect', bin::VARCHAR, n
  FROM ({histogram_sql("train", "movie_id", 10, of_counts=False)})
UNION ALL SELECT 'user_effect', bin::VARCHAR, n
  FROM ({histogram_sql("train", "user_id", 30, of_counts=False)})"""

EFFECT_MODEL_TEST_ERRORS = f"""
WITH {HISTORY}, {split_ratings_sql("history")}, {effects(0, "train")}, grid AS ({PENALTY_GRID}),
{grouped_effects_sql(f"SELECT *, {SHARED_PENALTY_COLUMNS} FROM train, grid", "penalty")},
chosen AS (
  SELECT penalty FROM grid LEFT JOIN ({grouped_errors_sql("train")}) USING (penalty)
  ORDER BY round(rmse, 9), penalty LIMIT 1),
scored AS ({join_effects_sql("test")})
SELECT 1 AS step, 'average' AS method, NULL::DOUBLE AS penalty, count(*) AS n, {rmse("mu")} AS rmse
  FROM scored
UNION ALL SELECT 2, 'movie', NULL, count(*), {rmse("mu + b_i")} FROM scored
UNION ALL SELECT 3, 'movie_user', NULL, count(*), {rmse("mu + b_i + b_u")} FROM scored
UNION ALL SELECT 4, 'regularized', penalty, coalesce(n, 0), rmse
  FROM chosen LEFT JOIN ({grouped_errors_sql("test")}) USING (penalty)"""
