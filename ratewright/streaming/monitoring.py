"""Streaming monitors for the event feed. Late events update their day or week, with no cutoff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    sqrt,
    try_divide,
)

from ratewright.functions.metrics import squared
from ratewright.functions.ratings import ENTITY_KEY_COLUMNS, explode_sides
from ratewright.functions.times import week_start
from ratewright.models.effects import EffectModel
from ratewright.operators.ranking import top_with_ties
from ratewright.operators.totals import rating_totals
from ratewright.sources.keyed_table import KeyedTable
from ratewright.sources.store import Store
from ratewright.streaming.feeds import timed_ratings
from ratewright.streaming.lookups import apply_once_per_batch, frozen_stream
from ratewright.streaming.sinks import keep_aggregate


def monitor_daily_error(
    store: Store, events: DataFrame, model: EffectModel
) -> DataFrame:
    """Track a frozen model's daily mean error, RMSE and number of scored ratings."""
    schema = (
        "event_date date, n bigint, n_scored bigint, error double, squared_error double"
    )
    daily_totals = KeyedTable(store, "daily_error", schema, ["event_date"])
    effects = frozen_stream(store, "daily_error_effects", model.by_side())

    def merge_daily_totals(ratings: DataFrame, batch_effects: DataFrame) -> DataFrame:
        dated_df = ratings.withColumn("event_date", col("event_time").cast("date"))
        increments_df = (
            model.with_values(batch_effects)
            .residuals(dated_df)
            .select(
                "event_date",
                lit(1).alias("n"),
                isnotnull("residual").cast("int").alias("n_scored"),
                col("residual").alias("error"),
                squared(col("residual")).alias("squared_error"),
            )
        )
        sum_exprs = [F.sum(name).alias(name) for name in increments_df.columns[1:]]
        return (
            daily_totals.read(only=dated_df)
            .unionByName(increments_df)
            .groupBy("event_date")
            .agg(*sum_exprs)
        )

    timestamped_events = events.dropna(subset="event_time")
    return apply_once_per_batch(
        store, daily_totals, timestamped_events, effects, merge_daily_totals
    ).select(
        "event_date",
        "n",
        "n_scored",
        try_divide("error", "n_scored").alias("mean_error"),
        sqrt(try_divide("squared_error", "n_scored")).alias("rmse"),
    )


def monitor_weekly_top_movies(store: Store, events: DataFrame, k: int = 5) -> DataFrame:
    """Track each week's ``k`` most-rated movies, including ties. Weeks start on Monday.

    Weekly totals are stored for all movies, since a late event can move any into the top ``k``.
    """
    week = week_start(col("event_time")).alias("week_start")
    totals = rating_totals(timed_ratings(events), week, "movie_id")
    stored_totals = keep_aggregate(
        store, "weekly_totals", totals, ["week_start", "movie_id"]
    )
    mean_rating = (col("total") / col("n")).alias("mean_rating")
    top_movies = top_with_ties(stored_totals, "n", k, by=["week_start"])
    return top_movies.select("week_start", "movie_id", "n", mean_rating, "place")


def monitor_unseen_keys(
    store: Store, events: DataFrame, known_keys: DataFrame
) -> DataFrame:
    """Track event counts and first and last dates for users and movies not in ``known_keys``.

    The known ``(side, id)`` keys enter the aggregation state once, so each micro-batch only
    updates its own keys.
    """
    known_keys_stream = frozen_stream(
        store, "known_keys", known_keys.select(*ENTITY_KEY_COLUMNS)
    )
    day = col("event_time").cast("date").alias("day")
    event_keys = timed_ratings(events).select(explode_sides(), day)
    by_entity = event_keys.unionByName(
        known_keys_stream, allowMissingColumns=True
    ).groupBy(*ENTITY_KEY_COLUMNS)
    summary = by_entity.agg(
        count("day").alias("n_events"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        bool_or(isnull("day")).alias("is_known"),
    )
    unseen_keys = summary.filter("NOT is_known").drop("is_known")
    return keep_aggregate(store, "unseen_keys", unseen_keys, list(ENTITY_KEY_COLUMNS))
