"""DuckDB reference queries for the factor jobs that do not require a solver."""

from ratewright.plans.shared_sql import HISTORY, effects, join_effects_sql

_VALID_FACTORS_CONDITION = (
    "len(factors) = 30 AND len([x FOR x IN factors IF isfinite(x)]) = 30"
)

_VECTORS = f"""
user_vectors AS MATERIALIZED (SELECT user_id, factors AS p FROM user_factors WHERE {_VALID_FACTORS_CONDITION}),
movie_vectors AS MATERIALIZED (SELECT movie_id, factors AS q FROM movie_factors WHERE {_VALID_FACTORS_CONDITION})"""

INDEXED_RESIDUALS = f"""
WITH {HISTORY}, {effects(0)}
SELECT user_id, movie_id, dense_rank() OVER (ORDER BY user_id) AS user_index,
       dense_rank() OVER (ORDER BY movie_id) AS movie_index,
       avg(rating - mu - b_i - b_u) AS residual
FROM ({join_effects_sql("history")}) GROUP BY user_id, movie_id"""

FACTOR_PREDICTIONS = f"""
WITH {HISTORY}, {effects(0)}, {_VECTORS}
SELECT request_id, mu + b_i + b_u AS baseline, list_dot_product(p, q) AS interaction,
       CASE WHEN baseline + interaction > 5 THEN 5 WHEN baseline + interaction < 0.5 THEN 0.5
            ELSE baseline + interaction END AS prediction
FROM ({join_effects_sql("score_requests")})
LEFT JOIN user_vectors USING (user_id) LEFT JOIN movie_vectors USING (movie_id)"""

TOP_RECOMMENDATIONS = f"""
WITH {HISTORY}, {effects(3)}, {_VECTORS},
scores AS (
  SELECT user_id, movie_id, (FROM overall) + b_i + b_u + list_dot_product(p, q) AS score
  FROM (FROM by_user JOIN user_vectors USING (user_id)),
       (FROM by_movie JOIN movie_vectors USING (movie_id)))
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id))::INT
         AS place,
       movie_id, score
FROM scores ANTI JOIN history USING (user_id, movie_id) QUALIFY place <= 10"""
