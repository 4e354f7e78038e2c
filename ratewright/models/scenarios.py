"""Fit and evaluate effect models on overlapping subsets of the ratings, such as all folds but one.

Every user has an effect per scenario and penalty. A table of those would be many times larger than
the ratings, so it is never materialized. Instead, users are hash-partitioned into blocks, a movie's
totals are replicated once to each block that has ratings for it, and each task fits and evaluates
its users' effects locally. Only the few skewed users with too many rows for a block go through
distributed aggregations and joins.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ratewright.functions.metrics import squared
from ratewright.functions.ratings import PAIR_COLUMNS
from ratewright.models.effect_family import (
    EffectFamily,
    compute_movie_sums,
    compute_user_sums,
)
from ratewright.operators.joins import lookup
from ratewright.operators.totals import combine_totals, rating_totals
from ratewright.session import compute_task_count
from ratewright.sources.tables import create_small_table
from ratewright.sources.workspace import materialize

ROWS_PER_BLOCK = 2_000_000

# Each row can add a movie to its block, with one total per part, so more parts need more blocks.
TOTALS_PER_BLOCK = 20_000_000

# Users with more than this fraction of a block's rows are treated as skewed and handled with joins.
_MAX_BLOCK_FRACTION = 0.25

# A movie's totals are shuffled as one array per column, which is smaller than an array of structs.
_TOTALS_COLUMNS = ("part", "n", "total")

_ERRORS_SCHEMA = pa.schema(
    {
        "scenario": pa.int32(),
        "known": pa.bool_(),
        "n": pa.int64(),
        "squared_offset": pa.float64(),
        "squared_errors": pa.list_(pa.float64()),
    }
)


class Scenario(NamedTuple):
    """The ``parts`` that a scenario trains on, with the count and mean of their ratings."""

    number: int
    parts: list[int]
    n_train: int
    mu: float


@dataclass(frozen=True)
class ScenarioFamily:
    """The ``scenarios`` that have training data, with totals per movie and part in ``by_part``."""

    ratings: DataFrame
    by_part: DataFrame
    scenarios: tuple[Scenario, ...]
    penalties: tuple[float, ...]
    n_parts: int

    def training_sizes(self) -> DataFrame:
        """Return each scenario's training set size as ``(scenario, n_train)``."""
        sizes = [(scenario.number, scenario.n_train) for scenario in self.scenarios]
        return create_small_table(
            self.ratings.sparkSession, sizes, "scenario int, n_train bigint"
        )

    def errors(
        self, holdout: DataFrame | None = None, rows_per_block: int = ROWS_PER_BLOCK
    ) -> DataFrame:
        """Return partial sums of squared errors for each ``scenario``.

        Scenarios are evaluated on ``holdout`` if given, otherwise on the part with the same number.
        Each row summarizes ``n`` ratings, and ``known`` indicates whether both their users and
        movies were seen in training. Unseen users and movies have effect 0. Aggregate the rows with
        ``rmse``. ``rows_per_block`` only affects partitioning.
        """
        ratings, use_holdout = self.ratings, holdout is not None
        if use_holdout:
            ratings = ratings.unionByName(
                holdout.select(*PAIR_COLUMNS, "rating"), allowMissingColumns=True
            )
        rows_per_block = min(
            rows_per_block, max(TOTALS_PER_BLOCK // max(self.n_parts, 1), 1)
        )
        n_blocks = compute_task_count(
            ratings.sparkSession, ratings.count(), rows_per_block
        )
        is_skewed = col("count") > _MAX_BLOCK_FRACTION * rows_per_block
        skewed_users = materialize(
            ratings.groupBy("user_id").count().where(is_skewed).drop("count")
        )
        if skewed_users.isEmpty():
            return self._errors_in_blocks(ratings, use_holdout, n_blocks)
        regular, skewed = (
            lookup(ratings, skewed_users, "user_id", how=how)
            for how in ("left_anti", "left_semi")
        )
        block_errors = self._errors_in_blocks(regular, use_holdout, n_blocks)
        return block_errors.unionByName(self._errors_by_joins(skewed, use_holdout))

    def rmse(self, penalty: float | None = None) -> Column:
        """Aggregate ``errors`` rows into the RMSE at ``penalty``, or of ``mu`` alone if omitted."""
        squared_error = col("squared_offset")
        if penalty is not None:
            squared_error = col("squared_errors")[self.penalties.index(penalty)]
        return sqrt(try_divide(F.sum(squared_error), F.sum("n")))

    def _errors_in_blocks(
        self, ratings: DataFrame, use_holdout: bool, n_blocks: int
    ) -> DataFrame:
        scenarios = self.scenarios
        penalties = self.penalties
        block = pmod(F.hash("user_id"), lit(n_blocks))
        totals = collect_list(struct(*_TOTALS_COLUMNS)).alias("totals")
        totals_arrays = [
            sort_array("totals")[name].alias(name) for name in _TOTALS_COLUMNS
        ]
        by_movie = (
            self.by_part.groupBy("movie_id")
            .agg(totals)
            .select("movie_id", *totals_arrays)
        )
        movie_blocks = ratings.groupBy("movie_id").agg(
            collect_set(block).alias("block")
        )
        replicated = movie_blocks.join(by_movie, "movie_id").withColumn(
            "block", explode("block")
        )
        ratings_by_block, totals_by_block = (
            df.repartitionById(n_blocks, "block").groupBy("block")
            for df in (
                ratings.withColumn("block", block),
                replicated.toDF("id", "block", *_TOTALS_COLUMNS),
            )
        )
        return ratings_by_block.cogroup(totals_by_block).applyInArrow(
            lambda left, right: _compute_block_errors(
                left, right, scenarios, penalties, use_holdout
            ),
            from_arrow_schema(_ERRORS_SCHEMA),
        )

    def _errors_by_joins(self, ratings: DataFrame, use_holdout: bool) -> DataFrame:
        def lookup_by_scenario(values: list[object], data_type: str) -> Column:
            value_map = map_from_arrays(
                scenario_ids, lit(values).cast(f"array<{data_type}>")
            )
            return try_element_at(value_map, col("scenario"))

        scenario_ids = lit([scenario.number for scenario in self.scenarios]).cast(
            "array<int>"
        )
        mu = lookup_by_scenario([scenario.mu for scenario in self.scenarios], "double")
        train_parts = lookup_by_scenario(
            [scenario.parts for scenario in self.scenarios], "array<int>"
        )
        is_train = array_contains(train_parts, col("part"))
        train_totals = self.by_part.withColumn("scenario", explode(scenario_ids)).where(
            is_train
        )
        movies = compute_movie_sums(
            materialize(combine_totals(train_totals, "movie_id", "scenario")), mu
        )

        # Join each rating to one row holding all its movie's scenarios, and explode only after the join.
        scenario_sums = collect_list(struct("scenario", "movie_n", "movie_sum")).alias(
            "fits"
        )
        joined = lookup(
            ratings, movies.groupBy("movie_id").agg(scenario_sums), "movie_id"
        )
        train = joined.select("user_id", "rating", "part", inline_outer("fits")).where(
            is_train
        )
        users = compute_user_sums(train, ["user_id", "scenario"], mu, self.penalties)
        family = EffectFamily(mu, movies, users, self.penalties)

        if use_holdout:
            test = ratings.where(isnull("part")).withColumn(
                "scenario", explode(scenario_ids)
            )
        else:
            test = ratings.withColumnRenamed("part", "scenario").where(isnotnull(mu))
        predictions = [mu, *map(family.fallback_prediction, self.penalties)]
        mu_error, *errors = (
            F.sum(squared(col("rating") - prediction)) for prediction in predictions
        )
        grouped = family.attach(test).groupBy("scenario", family.is_known)
        return grouped.agg(count("*"), mu_error, array(*errors)).toDF(
            *_ERRORS_SCHEMA.names
        )


def fit_scenarios(
    ratings: DataFrame,
    trains_on: Callable[[Column, Column], Column],
    penalties: Sequence[float],
    scenarios: Sequence[int] | None = None,
) -> ScenarioFamily:
    """Fit an effect model for each penalty on several overlapping subsets of ``ratings``.

    The integer column ``part`` splits the ratings into a few parts, such as folds or years, and the
    predicate ``trains_on(scenario, part)`` selects each scenario's training parts. By default there
    is one scenario per distinct part, with the same number as that part.
    """
    ratings = materialize(
        ratings.select(*PAIR_COLUMNS, "rating", col("part").cast("int"))
    )
    ratings = ratings.dropna(subset="part")
    by_part = materialize(rating_totals(ratings, "movie_id", "part"))
    if scenarios is None:
        scenarios = sorted(
            part for (part,) in by_part.select("part").distinct().collect()
        )
    scenario_ids = lit(list(scenarios)).cast("array<int>")
    matching_ids = F.filter(
        scenario_ids, lambda scenario: trains_on(scenario, col("part"))
    )
    part_totals = sorted(
        combine_totals(by_part, "part").withColumn("learners", matching_ids).collect()
    )

    fitted = []
    for scenario_id in scenarios:
        train_totals = [row for row in part_totals if scenario_id in row.learners]
        if n_train := sum(row.n for row in train_totals):
            mu = sum(row.total for row in train_totals) / n_train
            fitted.append(
                Scenario(scenario_id, [row.part for row in train_totals], n_train, mu)
            )
    penalties = tuple(dict.fromkeys(penalties))
    return ScenarioFamily(ratings, by_part, tuple(fitted), penalties, len(part_totals))


def _compute_block_errors(
    ratings: pa.Table,
    movies: pa.Table,
    scenarios: Sequence[Scenario],
    penalties: Sequence[float],
    use_holdout: bool,
) -> pa.Table:
    """Sum the squared errors for one block, given all ``ratings`` of its users.

    Holdout rows have a null ``part``.
    """
    user_ids = pc.unique(ratings["user_id"])
    user_idx = _positions(ratings["user_id"], user_ids)
    movie_idx = _positions(ratings["movie_id"], movies["id"].combine_chunks())
    n_users, n_movies = len(user_ids), len(movies) + 1
    totals = [movies[name].combine_chunks() for name in _TOTALS_COLUMNS]
    totals_movie_idx = totals[0].value_parent_indices().to_numpy()
    parts, counts, sums = (list_array.flatten().to_numpy() for list_array in totals)
    part = ratings["part"].to_numpy()
    rating = ratings["rating"].to_numpy()

    records = []
    for scenario_id, train_parts, _, mu in scenarios:
        totals_mask = np.isin(parts, train_parts)
        movie_n = np.bincount(totals_movie_idx, counts * totals_mask, n_movies)
        movie_sum = (
            np.bincount(totals_movie_idx, sums * totals_mask, n_movies) - movie_n * mu
        )

        is_train = np.isin(part, train_parts)
        is_test = np.isnan(part) if use_holdout else part == scenario_id
        train_user = user_idx[is_train]
        train_movie = movie_idx[is_train]
        test_user = user_idx[is_test]
        test_movie = movie_idx[is_test]
        offsets = rating[is_test] - mu
        user_n = np.bincount(train_user, minlength=n_users)
        user_offset = np.bincount(train_user, rating[is_train] - mu, n_users)
        known = ((user_n[test_user] > 0) & (movie_n[test_movie] > 0)).astype(np.intp)

        error_sums = [np.bincount(known, offsets**2, 2)]
        for penalty in penalties:
            b_i = _regularized_effects(movie_sum, movie_n, penalty)
            user_sum = user_offset - np.bincount(train_user, b_i[train_movie], n_users)
            b_u = _regularized_effects(user_sum, user_n, penalty)
            error_sums.append(
                np.bincount(known, (offsets - b_i[test_movie] - b_u[test_user]) ** 2, 2)
            )
        for is_known, n in enumerate(np.bincount(known)):
            mu_error, *errors = (float(total[is_known]) for total in error_sums)
            records.append(
                dict(
                    zip(
                        _ERRORS_SCHEMA.names,
                        (scenario_id, bool(is_known), n, mu_error, errors),
                    )
                )
            )
    return pa.Table.from_pylist(records, _ERRORS_SCHEMA)


def _positions(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or ``len(value_set)`` if it is missing."""
    return (
        pc.index_in(values, value_set)
        .fill_null(len(value_set))
        .to_numpy()
        .astype(np.intp)
    )


def _regularized_effects(
    sums: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the regularized effect per key. A key with no rows has sum 0, so its effect is 0."""
    return sums / (np.maximum(counts, 1) + penalty)
