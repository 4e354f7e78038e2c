"""The effect model: a rating is the mean ``mu`` plus movie effect ``b_i`` plus user effect ``b_u``.

It is fitted without iterating, movies first. A penalty shrinks each effect as if its user or movie
had that many extra ratings with zero residual, which regularizes effects based on few ratings.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ratewright.functions.metrics import round_for_comparison
from ratewright.functions.ratings import PAIR_COLUMNS
from ratewright.operators.joins import (
    ROWS_PER_GROUPING,
    lookup,
    lookup_with_partial_broadcast,
    select_side,
    union_sides,
)
from ratewright.operators.ranking import add_global_row_number
from ratewright.operators.totals import (
    compute_global_mean,
    rating_moments,
    rating_totals,
    regularized_offset,
)
from ratewright.session import get_shuffle_partitions, compute_task_count
from ratewright.sources.hot_keys import get_salt_count
from ratewright.sources.store import Version
from ratewright.sources.workspace import materialize

# Penalty for jobs that use a regularized model without tuning it.
DEFAULT_PENALTY = 3.0


@dataclass(frozen=True)
class EffectModel:
    """Mean ``mu``, ``movies`` as ``(movie_id, n, b_i)`` and ``users`` as ``(user_id, n, b_u)``.

    ``mu`` is None if there were no ratings. The column properties apply to ``attach`` output.
    """

    mu: float | None
    movies: DataFrame
    users: DataFrame
    penalty: float = 0.0

    @property
    def mean(self) -> Column:
        """``mu`` as a column."""
        return lit(self.mu).cast("double")

    @property
    def baseline(self) -> Column:
        """The unclamped prediction; null for an unseen user or movie."""
        return self.mean + col("b_i") + col("b_u")

    @property
    def fallback_baseline(self) -> Column:
        """The prediction, using an effect of 0 for an unseen user or movie."""
        return self.mean + zeroifnull("b_i") + zeroifnull("b_u")

    def attach(self, df: DataFrame) -> DataFrame:
        """Join ``b_i`` on ``movie_id`` and ``b_u`` on ``user_id``; null for an unseen id."""
        df = lookup(df, self.movies.select("movie_id", "b_i"), "movie_id")
        return lookup(df, self.users.select("user_id", "b_u"), "user_id")

    def residuals(self, ratings: DataFrame) -> DataFrame:
        """Add both effects and ``residual``, the rating minus the baseline prediction."""
        return self.attach(ratings).withColumn(
            "residual", col("rating") - self.baseline
        )

    def training_residuals(self, ratings: DataFrame) -> DataFrame:
        """Like ``residuals``, for the training ratings; adds labels and shuffles fewer rows."""
        joined = lookup_with_partial_broadcast(ratings, self.movies, "movie_id")
        joined = lookup(joined, self.users.drop("n", "raw_offset"), "user_id")
        return joined.withColumn("residual", col("rating") - self.baseline)

    def labeled(self, users: DataFrame, movies: DataFrame) -> "EffectModel":
        """Return a copy with extra user and movie columns (labels) joined to the effect tables."""
        movies = materialize(
            self.movies.join(movies, "movie_id", "left"), free_shuffles=True
        )
        return replace(
            self, users=self.users.join(users, "user_id", "left"), movies=movies
        )

    def by_pair(
        self, ratings: DataFrame, aggregate: Callable[..., DataFrame]
    ) -> DataFrame:
        """Apply ``aggregate(df, *keys)`` per rated pair, adding its effects, labels and ``user_n``.

        Unless ``user_id`` has hot keys, the aggregation and the user join share one shuffle.
        """
        joined = lookup_with_partial_broadcast(
            ratings.select(*PAIR_COLUMNS, "rating"), self.movies, "movie_id"
        )
        keys = joined.drop("rating").columns
        users = self.users.drop("raw_offset").withColumnRenamed("n", "user_n")
        if get_salt_count(joined, "user_id") is not None:
            return lookup(aggregate(joined, *keys), users, "user_id")
        (n_rows,) = self.movies.agg(zeroifnull(F.sum("n"))).first()
        spark = joined.sparkSession
        n_tasks = max(
            compute_task_count(spark, n_rows, ROWS_PER_GROUPING),
            get_shuffle_partitions(spark),
        )
        return aggregate(joined.repartition(n_tasks, "user_id"), *keys).join(
            users, "user_id", "left"
        )

    def residual_matrix(
        self, ratings: DataFrame, keys: Sequence[str] = PAIR_COLUMNS
    ) -> DataFrame:
        """Return a sparse matrix whose ``value`` is each rated pair's mean residual.

        ``keys`` identify a cell, and may be the user and movie ids or their label columns.
        """
        mean_residual = col("total") / col("n") - self.baseline
        return self.by_pair(ratings, rating_totals).select(
            *keys, mean_residual.alias("value")
        )

    def by_side(self) -> DataFrame:
        """Union both effect tables as ``(side, id, n, effect)``."""
        return union_sides(
            self.users.select("user_id", "n", col("b_u").alias("effect")),
            self.movies.select("movie_id", "n", col("b_i").alias("effect")),
        )

    def with_values(self, effects: DataFrame) -> "EffectModel":
        """Return a copy with the same ``mu`` and penalty, and ``effects`` in ``by_side`` format."""
        users = select_side(effects, "user").withColumnRenamed("effect", "b_u")
        movies = select_side(effects, "movie").withColumnRenamed("effect", "b_i")
        return replace(self, users=users, movies=movies)

    def materialized(self) -> "EffectModel":
        """Return a copy with the user effects materialized, for reuse across actions."""
        return replace(self, users=materialize(self.users, free_shuffles=True))

    def save(self, version: Version) -> "EffectModel":
        """Write the model to a draft version and return a copy backed by the saved tables."""
        version.notes.update(mu=self.mu, penalty=self.penalty)
        version.write_all({"movie_effects": self.movies, "user_effects": self.users})
        return self.load(version)

    @classmethod
    def load(cls, version: Version) -> "EffectModel":
        """Load the model saved in a version."""
        movies = version.read("movie_effects")
        users = version.read("user_effects")
        return cls(version.notes["mu"], movies, users, version.notes["penalty"])


def fit_effects(ratings: DataFrame, penalty: float = 0.0) -> EffectModel:
    """Fit the model in two scans: one for ``mu`` and the movies, one for the users."""
    totals = materialize(rating_totals(ratings, "movie_id"))
    mu = compute_global_mean(totals).first().mu
    b_i = regularized_offset(lit(mu).cast("double"), penalty)
    return fit_user_effects(
        ratings, mu, totals.select("movie_id", "n", b_i.alias("b_i")), penalty
    )


def fit_user_effects(
    ratings: DataFrame, mu: float | None, movies: DataFrame, penalty: float = 0.0
) -> EffectModel:
    """Fit user effects given the movie effects. ``raw_offset`` is not adjusted for ``b_i``."""
    mean = lit(mu).cast("double")
    users = (
        lookup_with_partial_broadcast(ratings, movies, "movie_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("n"),
            avg(col("rating") - mean).alias("raw_offset"),
            (F.sum(col("rating") - mean - col("b_i")) / (count("*") + penalty)).alias(
                "b_u"
            ),
        )
    )
    return EffectModel(mu, movies, users, penalty)


def regress_on_movies(ratings: DataFrame) -> DataFrame:
    """Regress rating on an intercept and movie indicators by least squares, with standard errors.

    The smallest movie id is the reference level. The design is one-way, so each movie's count,
    mean and variance are sufficient for the whole fit.
    """
    movies = materialize(rating_moments(ratings, "movie_id"))
    movies = movies.withColumn("fitted", col("total") / col("n"))
    variance = try_divide(F.sum("scatter"), F.sum("n") - count("*"))
    reference = F.min(struct("movie_id", "n", "fitted"))
    fit_stats = movies.agg(
        struct(variance.alias("variance"), reference.alias("base"))
    ).scalar()

    def zero_if_reference(value: Column) -> Column:
        return when(col("movie_id") == fit_stats["base"]["movie_id"], 0.0).otherwise(
            value
        )

    coefficient = col("fitted") - zero_if_reference(fit_stats["base"]["fitted"])
    std_error = sqrt(
        fit_stats["variance"]
        * (1 / col("n") + zero_if_reference(1 / fit_stats["base"]["n"]))
    )
    return movies.select(
        "movie_id",
        "n",
        "fitted",
        coefficient.alias("coefficient"),
        std_error.alias("std_error"),
    )


def rank_movies(movie_totals: DataFrame, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """Rank movies by raw and by regularized effect, breaking ties by the lower id."""
    mean = lit(compute_global_mean(movie_totals).first().mu).cast("double")
    ranked = movie_totals.select(
        "movie_id",
        "n",
        regularized_offset(mean).alias("raw_effect"),
        regularized_offset(mean, penalty).alias("shrunk_effect"),
    )
    for kind in ("raw", "shrunk"):
        ranked = add_global_row_number(
            ranked,
            [-round_for_comparison(f"{kind}_effect"), "movie_id"],
            f"{kind}_place",
        )
    return ranked
