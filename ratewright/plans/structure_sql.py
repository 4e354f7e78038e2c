"""DuckDB reference queries for the structure jobs that do not require a solver."""

from ratewright.plans.shared_sql import HISTORY, HOLDOUT, effects, join_effects_sql

_QUALIFYING_PAIRS = f"""
{HISTORY}, {effects(0)},
cells AS (
  SELECT user_id, movie_id, avg(rating - mu - b_i - b_u) AS x
  FROM ({join_effects_sql("history")}) GROUP BY ALL),
pairs AS (
  SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS n_common, corr(a.x, b.x) AS correlation
  FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY ALL HAVING count(*) >= 20 AND var_pop(a.x) > 1e-9 AND var_pop(b.x) > 1e-9)"""

CORRELATED_MOVIES = f"""
WITH {_QUALIFYING_PAIRS}
SELECT movie_id,
       (row_number() OVER (
         PARTITION BY movie_id ORDER BY round(correlation, 9) DESC, neighbor_id))::INT AS place,
       neighbor_id, n_common, correlation
FROM pairs QUALIFY place <= 10"""

NEIGHBOR_PREDICTIONS = f"""
WITH {_QUALIFYING_PAIRS}, {HOLDOUT},
asked AS (
  SELECT DISTINCT user_id, movie_id, mu + b_i + b_u AS baseline
  FROM ({join_effects_sql("holdout")}) WHERE baseline IS NOT NULL),
nearest AS (
  SELECT a.user_id, a.movie_id, neighbor_id, round(correlation, 9) AS weight, x
  FROM asked a JOIN pairs p ON p.movie_id = a.movie_id
  JOIN cells c ON c.user_id = a.user_id AND c.movie_id = neighbor_id
  WHERE weight > 0
  QUALIFY row_number() OVER (
    PARTITION BY a.user_id, a.movie_id ORDER BY weight DESC, neighbor_id) <= 10)
SELECT user_id, movie_id, count(neighbor_id)::INT AS n_neighbors, baseline,
       least(greatest(baseline + coalesce(sum(weight * x) / sum(weight), 0), 0.5), 5) AS prediction,
       first(neighbor_id ORDER BY round(abs(weight * x), 9) DESC, neighbor_id) AS because_movie_id
FROM asked LEFT JOIN nearest USING (user_id, movie_id) GROUP BY user_id, movie_id, baseline"""
