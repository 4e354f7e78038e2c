"""DuckDB reference queries for the merge and refresh jobs."""

from ratewright.plans.ingestion_sql import LATEST_RATINGS
from ratewright.plans.shared_sql import LATEST_EVENTS, PARSED_MOVIE_LINES

_MERGED = f"""
starting AS ({LATEST_RATINGS}), {LATEST_EVENTS},
merged AS (
  SELECT user_id, movie_id, rating, ts, 'kept' AS origin
  FROM starting ANTI JOIN deciding USING (user_id, movie_id)
  UNION ALL
  SELECT user_id, movie_id, deciding.rating, floor(epoch(event_time))::BIGINT,
         if(starting.rating IS NULL, 'inserted', 'updated')
  FROM deciding LEFT JOIN starting USING (user_id, movie_id) WHERE kind = 'rate')"""

MERGED_RATINGS = f"WITH {_MERGED} SELECT * FROM merged"

MERGED_CATALOG = f"""
WITH {PARSED_MOVIE_LINES},
both_versions AS (
  SELECT movie_id, movies.movie_id IS NULL AS is_new,
         movies.title AS old_title, movies.genres AS old_genres,
         coalesce(nullif(delivered.title, ''), movies.title) AS title,
         coalesce(nullif(delivered.genres, ''), movies.genres) AS genres
  FROM movies FULL JOIN delivered USING (movie_id))
SELECT movie_id, title, genres, CASE
  WHEN is_new THEN 'inserted'
  WHEN title IS DISTINCT FROM old_title OR genres IS DISTINCT FROM old_genres THEN 'updated'
  ELSE 'unchanged' END AS status
FROM both_versions"""

MOVIE_EFFECTS_BEFORE_AND_AFTER = f"""
WITH {_MERGED},
earlier AS (
  SELECT movie_id, count(*) AS n, avg(rating) - (SELECT avg(rating) FROM starting) AS b_i
  FROM starting GROUP BY movie_id),
later AS (
  SELECT movie_id, count(*) AS n, avg(rating) - (SELECT avg(rating) FROM merged) AS b_i
  FROM merged GROUP BY movie_id)
SELECT movie_id, coalesce(earlier.n, 0) AS n_before, earlier.b_i AS b_i_before,
       coalesce(later.n, 0) AS n_after, later.b_i AS b_i_after
FROM earlier FULL JOIN later USING (movie_id)"""
