"""DuckDB reference queries for the exploration jobs."""

from ratewright.plans.shared_sql import HISTORY, MOVIE_GENRES, stratify_sql

_SHORT_TITLE = "regexp_replace(regexp_replace(title, ', The', ''), ':.*', '', 's')"


def profile_sql(source: str) -> str:
    """Build a query for the single-row summary statistics of a ratings table."""
    return f"""
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, count(DISTINCT (user_id, movie_id)) AS n_pairs,
       min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating,
       stddev_pop(rating) AS sd_rating, n_users::DOUBLE * n_movies AS n_cells,
       n_pairs / nullif(n_cells, 0) AS density
FROM {source}"""


def most_rated_sql(source: str) -> str:
    """Build a query for the five most-rated movies in a ratings table, including ties."""
    return f"""
SELECT movie_id, title, n, (rank() OVER (ORDER BY n DESC))::INT AS place
FROM (SELECT movie_id, count(*) AS n FROM {source} GROUP BY movie_id)
LEFT JOIN movies USING (movie_id) QUALIFY place <= 5"""


def best_and_worst_sql(source: str) -> str:
    """Build a query for the ten best and ten worst movies in a ratings table."""
    return f"""
SELECT side,
       (row_number() OVER (
         PARTITION BY side ORDER BY round(b_i, 9) * if(side = 'best', -1, 1), movie_id
       ))::INT AS place,
       movie_id, title, b_i, n
FROM (SELECT unnest(['best', 'worst']) AS side, movie_id, count(*) AS n,
             avg(rating) - (SELECT avg(rating) FROM {source}) AS b_i
      FROM {source} GROUP BY movie_id)
LEFT JOIN movies USING (movie_id) QUALIFY place <= 10"""


def histogram_sql(source: str, key: str, n_bins: int, of_counts: bool) -> str:
    """Build a histogram query over each key's log count or its offset from the global mean."""
    expr = (
        "log10(count(*))"
        if of_counts
        else f"avg(rating) - (SELECT avg(rating) FROM {source})"
    )
    bin_edge = "pow(10, coalesce({}, min(x)))" if of_counts else "coalesce({}, 0)"
    return f"""
SELECT bin, {bin_edge.format("(bin - 0.5) * w")} AS lo, {bin_edge.format("(bin + 0.5) * w")} AS hi,
       count(*) AS n
FROM (SELECT x, if(span > 1e-9, span / {n_bins - 1}, NULL) AS w,
             coalesce(ceil(round(x / w - 0.5, 9)), 0)::INT AS bin
      FROM (SELECT x, max(x) OVER () - min(x) OVER () AS span
            FROM (SELECT {expr} AS x FROM {source} GROUP BY {key})))
GROUP BY bin, w"""


RATINGS_PREVIEW = f"""
WITH {HISTORY}
SELECT (row_number() OVER (ORDER BY user_id, movie_id, rating, ts NULLS FIRST))::INT AS place,
       user_id, movie_id, rating, ts, title, genres
FROM history LEFT JOIN movies USING (movie_id) QUALIFY place <= 10"""

PROFILE = f"WITH {HISTORY} {profile_sql('history')}"

MOST_RATED_MOVIES = f"WITH {HISTORY} {most_rated_sql('history')}"

BEST_AND_WORST_MOVIES = f"WITH {HISTORY} {best_and_worst_sql('history')}"

MOVIE_POPULARITY_BINS = (
    f"WITH {HISTORY} {histogram_sql('history', 'movie_id', 30, of_counts=True)}"
)

USER_ACTIVITY_BINS = (
    f"WITH {HISTORY} {histogram_sql('history', 'user_id', 30, of_counts=True)}"
)

MOVIE_EFFECT_BINS = (
    f"WITH {HISTORY} {histogram_sql('history', 'movie_id', 10, of_counts=False)}"
)

USER_OFFSET_BINS = (
    f"WITH {HISTORY} {histogram_sql('history', 'user_id', 30, of_counts=False)}"
)

RATING_DISTRIBUTION = f"""
WITH {HISTORY}
SELECT rating, count(*) AS n, count(*) / (SELECT count(*) FROM history) AS share, stratum
FROM ({stratify_sql("history")}) GROUP BY rating, stratum"""

CROSSTAB_CELLS = f"""
WITH {HISTORY}, popular AS ({most_rated_sql("history")}),
cells AS (
  SELECT user_id, movie_id, max(rating) AS rating FROM history SEMI JOIN popular USING (movie_id)
  WHERE user_id BETWEEN 13 AND 20 GROUP BY ALL),
shown AS (SELECT movie_id, {_SHORT_TITLE} AS short FROM popular SEMI JOIN cells USING (movie_id)),
labeled AS (
  SELECT movie_id, CASE
    WHEN short IS NULL THEN '#' || movie_id
    WHEN count(*) OVER (PARTITION BY short) > 1 THEN short || ' #' || movie_id
    ELSE short END AS label
  FROM shown)
SELECT user_id, movie_id, label, rating
FROM (SELECT unnest((SELECT list(DISTINCT user_id) FROM cells)) AS user_id, * FROM labeled)
LEFT JOIN cells USING (user_id, movie_id)"""

SAMPLED_USERS = f"""
WITH {HISTORY}
SELECT user_id, (row_number() OVER (ORDER BY md5('1:users:' || user_id)))::INT AS place
FROM (SELECT DISTINCT user_id FROM history) QUALIFY place <= 100"""

SAMPLED_BLOCK = f"""
WITH {HISTORY},
drawn_users AS (SELECT user_id, place AS user_pos FROM ({SAMPLED_USERS})),
drawn_movies AS (
  SELECT movie_id, (row_number() OVER (ORDER BY md5('1:movies:' || movie_id)))::INT AS movie_pos
  FROM (SELECT DISTINCT movie_id FROM history SEMI JOIN drawn_users USING (user_id))
  QUALIFY movie_pos <= 100)
SELECT user_id, movie_id, user_pos, movie_pos, coalesce(rated, 0) AS rated
FROM (SELECT unnest((SELECT list(user_id) FROM drawn_users)) AS user_id, * FROM drawn_movies)
JOIN drawn_users USING (user_id)
LEFT JOIN (SELECT DISTINCT user_id, movie_id, 1 AS rated FROM history) USING (user_id, movie_id)"""

SHORT_TITLES = f"""
WITH {HISTORY},
titled AS (
  SELECT movie_id, title, {_SHORT_TITLE} AS short_title
  FROM (SELECT DISTINCT movie_id FROM history) LEFT JOIN movies USING (movie_id))
SELECT *, nullif(count(short_title) OVER (PARTITION BY short_title), 0) AS n_sharing FROM titled"""

GENRE_PROFILE = f"""
WITH {HISTORY}, {MOVIE_GENRES}
SELECT coalesce(genre, '(none)') AS genre, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating, avg(rating) - (SELECT avg(rating) FROM history) AS effect
FROM history LEFT JOIN movie_genres USING (movie_id) GROUP BY 1"""
