"""DuckDB reference queries for the dataset splitting jobs."""

from ratewright.plans.shared_sql import (
    HISTORY,
    HOLDOUT,
    PARSED_MOVIE_LINES,
    PARSED_RATING_LINES,
    split_ratings_sql,
)

STRATIFIED_SAMPLE = f"WITH {HISTORY}, {split_ratings_sql('history')} SELECT * FROM validation_candidates"

TRAIN_AND_VALIDATION = f"""
WITH {HISTORY}, {split_ratings_sql("history")}
SELECT * EXCLUDE (held), if(held, 'validation', 'train') AS split FROM validation_draw"""

TRAIN_VALIDATION_TEST_SPLITS = (
    f"WITH {HISTORY}, {split_ratings_sql('history')} SELECT * FROM sets"
)

TITLED_SPLITS_FROM_LINES = f"""
WITH {PARSED_RATING_LINES}, {PARSED_MOVIE_LINES}, {split_ratings_sql("good_lines")}
SELECT user_id, movie_id, rating, ts, title, genres, split
FROM sets LEFT JOIN delivered USING (movie_id)"""

HOLDOUT_COVERAGE = f"""
WITH {HISTORY}, {HOLDOUT},
marked AS (
  SELECT *, user_id IN (SELECT user_id FROM history) AS user_known,
         movie_id IN (SELECT movie_id FROM history) AS movie_known
  FROM holdout)
SELECT *, if(user_known AND movie_known, 'holdout', 'train') AS split FROM marked"""

STABLE_HOLDOUT_PAIRS = f"""
WITH {HISTORY}
SELECT user_id, movie_id, count(*) AS n_rows,
       CAST('0x' || left(md5(concat('1:stable:', user_id, ':', movie_id)), 13) AS BIGINT)
         / pow(16, 13) < 0.1 AS held_out
FROM history GROUP BY user_id, movie_id"""
