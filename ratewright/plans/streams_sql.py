"""DuckDB reference queries for each streaming job's output after all input is processed."""

from ratewright.plans.shared_sql import (
    LATEST_EVENTS,
    HISTORY,
    PARSED_RATING_LINES,
    VALID_RATING_CONDITION,
    effects,
    rmse,
    join_effects_sql,
)

_NEW_RATINGS = f"""
new_ratings AS (SELECT DISTINCT * FROM rating_events WHERE kind = 'rate' AND {VALID_RATING_CONDITION}),
timed AS (SELECT *, event_time::DATE AS event_date FROM new_ratings WHERE event_time IS NOT NULL)"""

TITLED_RATING_LINES = f"""
WITH {PARSED_RATING_LINES}
SELECT user_id, movie_id, rating, ts, title FROM good_lines LEFT JOIN movies USING (movie_id)"""

CURRENT_RATINGS = f"""
WITH {LATEST_EVENTS}
SELECT user_id, movie_id, rating, event_id FROM deciding WHERE kind = 'rate'"""

STREAMING_MOVIE_EFFECTS = f"""
WITH {_NEW_RATINGS}, {effects(0, "new_ratings")}
SELECT movie_id, movie_n AS n, (FROM overall) AS mu, b_i FROM by_movie"""

UPDATED_USER_EFFECTS = f"""
WITH {HISTORY}, {_NEW_RATINGS}, {effects(3)},
all_ratings AS (
  SELECT user_id, movie_id, rating, false AS is_event FROM history
  UNION ALL SELECT user_id, movie_id, rating, true FROM new_ratings)
SELECT user_id, count(*) FILTER (NOT is_event) AS n_history, count(*) FILTER (is_event) AS n_events,
       sum(rating - (FROM overall) - coalesce(b_i, 0)) / (count(*) + 3) AS b_u
FROM all_ratings LEFT JOIN by_movie USING (movie_id) GROUP BY user_id HAVING n_events > 0"""

REQUEST_PREDICTIONS = f"""
WITH {HISTORY}, {effects(3)}
SELECT request_id,
       if(mu IS NULL, NULL, least(5, greatest(0.5, mu + coalesce(b_i, 0) + coalesce(b_u, 0))))
         AS prediction,
       if(b_i IS NULL, if(b_u IS NULL, 'average', 'user'),
          if(b_u IS NULL, 'movie', 'both')) AS basis
FROM ({join_effects_sql("score_requests")})"""

REQUESTS_WITH_FEEDBACK = f"""
WITH {_NEW_RATINGS}
SELECT request_id, event_id, rating,
       (epoch_us(event_time) - epoch_us(requested_at)) // 1000000 AS delay_seconds
FROM score_requests JOIN timed USING (user_id, movie_id)
WHERE event_time BETWEEN requested_at AND requested_at + INTERVAL 24 HOUR"""

DAILY_ERROR = f"""
WITH {HISTORY}, {_NEW_RATINGS}, {effects(3)}
SELECT event_date, count(*) AS n, count(b_i + b_u) AS n_scored,
       avg(rating - mu - b_i - b_u) AS mean_error, {rmse("mu + b_i + b_u")} AS rmse
FROM ({join_effects_sql("timed")}) GROUP BY event_date"""

WEEKLY_TOP_MOVIES = f"""
WITH {_NEW_RATINGS},
weekly AS (
  SELECT date_trunc('week', event_date)::DATE AS week_start, movie_id, count(*) AS n,
         avg(rating) AS mean_rating
  FROM timed GROUP BY ALL)
SELECT *, (rank() OVER (PARTITION BY week_start ORDER BY n DESC))::INT AS place
FROM weekly QUALIFY place <= 5"""

UNSEEN_KEYS = f"""
WITH {HISTORY}, {_NEW_RATINGS},
sightings AS (
  SELECT 'user' AS side, user_id AS id, event_date FROM timed ANTI JOIN history USING (user_id)
  UNION ALL SELECT 'movie', movie_id, event_date FROM timed ANTI JOIN history USING (movie_id))
SELECT side, id, count(*) AS n_events, min(event_date) AS first_date, max(event_date) AS last_date
FROM sightings GROUP BY ALL"""
