"""DuckDB reference queries for the evaluation jobs with exact results."""

from ratewright.plans.shared_sql import (
    HISTORY,
    HOLDOUT,
    hash_bucket_sql,
    effects,
    grouped_effects_sql,
    rmse,
    join_effects_sql,
)

_FALLBACK_PREDICTION = "mu + coalesce(b_i, 0) + coalesce(b_u, 0)"

_TEAM_PREDICTIONS = """
predictions AS (
  SELECT team, user_id, movie_id, avg(prediction) AS prediction
  FROM submissions WHERE isfinite(prediction) GROUP BY ALL)"""

_METHODS = {
    "average": "mu",
    "movie": "mu + b_i",
    "movie_user": "mu + b_i + b_u",
    "regularized": "mu + b_i3 + b_u3",
}

_METHOD_ROWS = " UNION ALL ".join(
    f"""SELECT {step} AS step, '{method}' AS method, count(*) AS n, count({expr}) AS n_scored,
               {rmse(expr)} AS rmse_scored FROM scored"""
    for step, (method, expr) in enumerate(_METHODS.items(), start=1)
)

ERROR_BY_METHOD = f"""
WITH {HISTORY}, {HOLDOUT}, {effects(0)}, {effects(3, tag="3")},
scored AS ({join_effects_sql("holdout", "", "3")})
SELECT *, if(n_scored = n, rmse_scored, NULL) AS rmse FROM ({_METHOD_ROWS})"""

ERROR_BY_SUPPORT = f"""
WITH {HISTORY}, {HOLDOUT}, {effects(0)}, {effects(3, tag="3")},
sided AS (
  SELECT *, unnest(['movie', 'user']) AS side, unnest([movie_n, user_n]) AS support
  FROM ({join_effects_sql("holdout", "", "3")}) WHERE b_i + b_u IS NOT NULL)
SELECT side, pow(2, floor(log2(support + 0.5)))::BIGINT AS min_rows, count(*) AS n,
       {rmse("mu + b_i + b_u")} AS rmse_plain, {rmse("mu + b_i3 + b_u3")} AS rmse_regularized
FROM sided GROUP BY ALL"""

ERROR_BY_COLD_START = f"""
WITH {HISTORY}, {HOLDOUT}, {effects(3)}
SELECT if(b_u IS NULL, if(b_i IS NULL, 'both_new', 'new_user'),
          if(b_i IS NULL, 'new_movie', 'known')) AS segment,
       count(*) AS n, {rmse("mu")} AS rmse_average, {rmse(_FALLBACK_PREDICTION)} AS rmse_effects
FROM ({join_effects_sql("holdout")}) GROUP BY ALL"""

CALIBRATION_BINS = f"""
WITH {HISTORY}, {HOLDOUT}, {effects(0)},
predicted AS (
  SELECT rating, round(mu + b_i + b_u, 9) AS raw, least(5, greatest(0.5, raw)) AS clamped
  FROM ({join_effects_sql("holdout")}) WHERE b_i + b_u IS NOT NULL)
SELECT floor(clamped * 2 + 0.5) / 2 AS band, count(*) AS n,
       count(*) FILTER (raw <> clamped) AS n_clamped, avg(clamped) AS mean_prediction,
       avg(rating) AS mean_rating, {rmse("raw")} AS rmse_raw, {rmse("clamped")} AS rmse_clamped
FROM predicted GROUP BY ALL"""

_EARLIER_YEARS = """
  SELECT user_id, movie_id, rating, years.rating_year, 3 AS movie_penalty, 3 AS user_penalty
  FROM dated JOIN (SELECT DISTINCT rating_year FROM dated) years
    ON dated.rating_year < years.rating_year"""

ERROR_BY_YEAR = f"""
WITH {HISTORY},
dated AS MATERIALIZED (
  SELECT *, year(make_timestamp(ts * 1000000))::INT AS rating_year
  FROM history WHERE ts >= 0 AND ts < epoch(TIMESTAMP '2100-01-01')),
{grouped_effects_sql(_EARLIER_YEARS, "rating_year")}
SELECT rating_year, n_train, count(*) AS n_test, count(*) - count(b_i + b_u) AS n_cold,
       {rmse("mu")} AS rmse_average, {rmse(_FALLBACK_PREDICTION)} AS rmse_effects
FROM dated JOIN fits USING (rating_year) LEFT JOIN movie_fits USING (rating_year, movie_id)
LEFT JOIN user_fits USING (rating_year, user_id) GROUP BY ALL"""

_NESTED_TRAINING_SUBSETS = f"""
  SELECT *, penalty AS movie_penalty, penalty AS user_penalty
  FROM history JOIN grid ON {hash_bucket_sql("size", 10)} < tenths"""

ERROR_BY_TRAINING_SIZE = f"""
WITH {HISTORY}, {HOLDOUT},
grid AS (SELECT range::INT AS tenths, unnest([0, 3]) AS penalty FROM range(1, 11)),
{grouped_effects_sql(_NESTED_TRAINING_SUBSETS, "tenths, penalty")},
errors AS (
  SELECT tenths, penalty, {rmse(_FALLBACK_PREDICTION)} AS rmse
  FROM (FROM holdout, fits) LEFT JOIN movie_fits USING (tenths, penalty, movie_id)
  LEFT JOIN user_fits USING (tenths, penalty, user_id) GROUP BY ALL)
SELECT tenths, coalesce(min(n_train), 0) AS n_train, min(rmse) FILTER (penalty = 0) AS rmse_plain,
       min(rmse) FILTER (penalty = 3) AS rmse_regularized
FROM grid LEFT JOIN fits USING (tenths, penalty) LEFT JOIN errors USING (tenths, penalty)
GROUP BY tenths"""

TEAM_SCORES = f"""
WITH {HOLDOUT}, {_TEAM_PREDICTIONS},
errors AS (
  SELECT team, count(*) AS n_matched, {rmse("prediction")} AS rmse_scored
  FROM holdout JOIN predictions USING (user_id, movie_id) GROUP BY team),
teams AS (SELECT DISTINCT team, (SELECT count(*) FROM holdout) AS n FROM submissions)
SELECT team, n, coalesce(n_matched, 0) AS n_scored, rmse_scored,
       if(n_matched = n, rmse_scored, NULL) AS rmse
FROM teams LEFT JOIN errors USING (team)"""

TEAM_RANKING_QUALITY = f"""
WITH {HOLDOUT}, {_TEAM_PREDICTIONS},
placed AS (
  SELECT team, user_id, gain,
         row_number() OVER (
           PARTITION BY team, user_id ORDER BY round(prediction, 9) DESC, movie_id) AS place,
         row_number() OVER (PARTITION BY team, user_id ORDER BY gain DESC) AS ideal
  FROM (SELECT user_id, movie_id, avg(rating) AS gain FROM holdout GROUP BY ALL)
  JOIN predictions USING (user_id, movie_id)),
ratios AS (
  SELECT team, sum(gain / log2(place + 1)) FILTER (place <= 10)
             / sum(gain / log2(ideal + 1)) FILTER (ideal <= 10) AS ndcg
  FROM placed GROUP BY team, user_id HAVING count(*) >= 2)
SELECT team, count(*) AS n_users, avg(ndcg) AS mean_ndcg FROM ratios GROUP BY team"""
