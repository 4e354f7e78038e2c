"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

# Parquet statistics exclude NaN, so DuckDB may optimize away a range filter that would reject NaN.
_RATING_IN_RANGE = "rating BETWEEN 0.5 AND 5 AND NOT isnan(rating)"

VALID_RATING_CONDITION = (
    f"user_id IS NOT NULL AND movie_id IS NOT NULL AND {_RATING_IN_RANGE}"
)

HISTORY = f"history AS (SELECT * FROM ratings WHERE {VALID_RATING_CONDITION})"

HOLDOUT = f"holdout AS (SELECT * FROM holdout_ratings WHERE {VALID_RATING_CONDITION})"

PENALTY_GRID = "SELECT range / 4 AS penalty FROM range(41)"

PARSED_RATING_LINES = """
line_fields AS (
  SELECT line_id, line, [trim(field, ' ') FOR field IN string_split(line, '::')] AS f
  FROM rating_lines WHERE trim(line, ' ') <> ''),
judged_lines AS (
  SELECT *, CASE
    WHEN len(f) <> 4 THEN 'field_count'
    WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'user_id'
    WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'movie_id'
    WHEN NOT regexp_full_match(f[3], '[0-9]+([.][0-9]+)?') THEN 'rating'
    WHEN TRY_CAST(f[3] AS DOUBLE) NOT BETWEEN 0.5 AND 5 THEN 'off_scale'
    WHEN NOT regexp_full_match(f[4], '[0-9]{1,18}') THEN 'ts' END AS reason
  FROM line_fields),
good_lines AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id,
         TRY_CAST(f[3] AS DOUBLE) AS rating, TRY_CAST(f[4] AS BIGINT) AS ts
  FROM judged_lines WHERE reason IS NULL)"""

PARSED_MOVIE_LINES = """
parsed_movies AS (
  SELECT line_id,
         CASE WHEN regexp_full_match(trim(f[1], ' '), '[0-9]{1,18}')
              THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS movie_id,
         coalesce(f[2], '') AS title,
         coalesce(array_to_string(f[3:], '::'), '') AS genres
  FROM (SELECT line_id, string_split(line, '::') AS f FROM movie_lines)),
delivered AS (
  SELECT movie_id, title, genres FROM parsed_movies WHERE movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1)"""

MOVIE_GENRES = """
movie_genres AS (
  SELECT DISTINCT movie_id, lower(trim(label, ' ')) AS genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS label FROM movies)
  WHERE trim(label, ' ') <> '')"""

LATEST_EVENTS = f"""
deciding AS (
  SELECT * FROM rating_events
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND event_time IS NOT NULL
    AND (kind = 'delete' OR (kind = 'rate' AND {_RATING_IN_RANGE}))
  QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY event_time DESC, event_id DESC) = 1)"""


def effects(penalty: float | str, source: str = "history", tag: str = "") -> str:
    """Build the ``overall(mu)``, ``by_movie(movie_n, b_i)`` and ``by_user(user_n, b_u)`` CTEs.

    ``tag`` is appended to the CTE names and to the count and effect column names.
    """
    return f"""
overall{tag} AS (SELECT avg(rating) AS mu FROM {source}),
by_movie{tag} AS (
  SELECT movie_id, count(*) AS movie_n{tag},
         sum(rating - (FROM overall{tag})) / (count(*) + {penalty}) AS b_i{tag}
  FROM {source} GROUP BY movie_id),
by_user{tag} AS (
  SELECT user_id, count(*) AS user_n{tag},
         sum(rating - (FROM overall{tag}) - b_i{tag}) / (count(*) + {penalty}) AS b_u{tag}
  FROM {source} JOIN by_movie{tag} USING (movie_id) GROUP BY user_id)"""


def join_effects_sql(source: str, *tags: str) -> str:
    """Build a query that adds ``mu`` and each tag's ``effects`` to ``source``.

    Effects are null for users and movies not seen in training.
    """
    joins = " ".join(
        f"LEFT JOIN by_movie{tag} USING (movie_id) LEFT JOIN by_user{tag} USING (user_id)"
        for tag in tags or [""]
    )
    return f"SELECT *, (FROM overall) AS mu FROM {source} {joins}"


def grouped_effects_sql(training_query: str, keys: str) -> str:
    """Build the ``fits(mu)``, ``movie_fits(b_i)`` and ``user_fits(b_u)`` CTEs.

    One model is fitted per value of ``keys``. ``training_query`` must return ratings with the key
    columns, ``movie_penalty`` and ``user_penalty``.
    """
    return f"""
training AS NOT MATERIALIZED ({training_query}),
fits AS (SELECT {keys}, count(*) AS n_train, avg(rating) AS mu FROM training GROUP BY ALL),
movie_fits AS (
  SELECT {keys}, movie_id, sum(rating - mu) / (count(*) + min(movie_penalty)) AS b_i
  FROM training JOIN fits USING ({keys}) GROUP BY ALL),
user_fits AS (
  SELECT {keys}, user_id, sum(rating - mu - b_i) / (count(*) + min(user_penalty)) AS b_u
  FROM training JOIN fits USING ({keys}) JOIN movie_fits USING ({keys}, movie_id) GROUP BY ALL)"""


def rmse(prediction: str) -> str:
    """Build an expression for the root mean squared error of ``prediction`` against ``rating``."""
    return f"sqrt(avg(pow(rating - ({prediction}), 2)))"


def hash_bucket_sql(salt: str, n_buckets: int) -> str:
    """Build an expression that assigns a user-movie pair to a bucket using a seeded hash."""
    digest = f"md5(concat('1:{salt}:', user_id, ':', movie_id))"
    return f"CAST('0x' || left({digest}, 8) AS BIGINT) % {n_buckets}"


def stratify_sql(source: str) -> str:
    """Build a query that adds a ``stratum`` column to ``source`` based on rating quartiles."""
    return f"""
  SELECT * EXCLUDE (lowest, cuts),
         len([cut FOR cut IN cuts IF cut > lowest AND cut < rating])::INT AS stratum
  FROM (SELECT *, min(rating) OVER () AS lowest,
               list_distinct(quantile_cont(rating, [0.25, 0.5, 0.75]) OVER ()) AS cuts
        FROM {source})"""


def split_ratings_sql(source: str) -> str:
    """Build the ``sets`` (``source`` ratings labeled by ``split``), ``train`` and ``test`` CTEs."""

    def build_split_ctes(split: str, table: str) -> str:
        return f"""
{split}_candidates AS MATERIALIZED (
  SELECT user_id, movie_id, rating, ts,
         row_number() OVER (
           PARTITION BY stratum
           ORDER BY md5(concat('1:{split}:', user_id, ':', movie_id)), rating, ts NULLS FIRST
         ) <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS drawn
  FROM ({stratify_sql(table)})),
{split}_draw AS MATERIALIZED (
  SELECT user_id, movie_id, rating, ts,
         drawn AND user_id IN (SELECT user_id FROM {split}_candidates WHERE NOT drawn)
               AND movie_id IN (SELECT movie_id FROM {split}_candidates WHERE NOT drawn) AS held
  FROM {split}_candidates)"""

    return f"""{build_split_ctes("validation", source)},
dev AS (SELECT * EXCLUDE (held) FROM validation_draw WHERE NOT held), {build_split_ctes("test", "dev")},
sets AS (
  SELECT * EXCLUDE (held), 'validation' AS split FROM validation_draw WHERE held
  UNION ALL SELECT * EXCLUDE (held), if(held, 'test', 'train') FROM test_draw),
train AS (SELECT * FROM sets WHERE split = 'train'),
test AS (SELECT * FROM sets WHERE split = 'test')"""
