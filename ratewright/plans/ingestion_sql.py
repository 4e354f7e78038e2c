"""DuckDB reference queries for the ingestion jobs."""

from ratewright.plans.shared_sql import HISTORY, PARSED_MOVIE_LINES, PARSED_RATING_LINES

TYPED_RATING_LINES = f"WITH {PARSED_RATING_LINES} SELECT * FROM good_lines"

TYPED_MOVIE_LINES = (
    f"WITH {PARSED_MOVIE_LINES} SELECT movie_id, title, genres FROM parsed_movies"
)

REJECTED_RATING_LINES = f"""
WITH {PARSED_RATING_LINES}
SELECT line_id, line, reason FROM judged_lines WHERE reason IS NOT NULL"""

CHECK_FAILURE_COUNTS = """
WITH paired AS (
  SELECT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
SELECT 'all_rows' AS check_name, count(*) AS n FROM ratings
UNION ALL SELECT 'null_user', count(*) FROM ratings WHERE user_id IS NULL
UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'null_ts', count(*) FROM ratings WHERE ts IS NULL
UNION ALL SELECT 'off_scale', count(*) FILTER (isnan(rating) OR rating < 0.5 OR rating > 5)
  FROM ratings
UNION ALL SELECT 'exact_copy', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
  FROM ratings
UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM paired
UNION ALL SELECT 'unlisted_movie', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)"""

ENRICHED_RATINGS = """
SELECT user_id, movie_id, rating, ts, title, genres
FROM ratings LEFT JOIN movies USING (movie_id)"""

LATEST_RATINGS = f"""
WITH {HISTORY}
SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_rows FROM history
QUALIFY row_number() OVER (
  PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1"""
