"""Serve streaming prediction requests and join them with subsequent ratings."""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    date_add,
    explode,
    from_json,
    isnotnull,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    try_element_at,
    when,
)

from ratewright.functions.ratings import PAIR_COLUMNS, clamp_rating, has_pair_ids
from ratewright.functions.times import whole_seconds_between
from ratewright.models.effects import EffectModel
from ratewright.session import get_shuffle_partitions
from ratewright.sources.keyed_table import KeyedTable
from ratewright.sources.store import Store, Version
from ratewright.streaming.feeds import timed_ratings
from ratewright.streaming.lookups import frozen_stream, upsert_with_members
from ratewright.streaming.sinks import append, catch_up

_MIN_REQUESTS_PER_SALT = 100


def serve_predictions(
    store: Store, requests: DataFrame, model: EffectModel
) -> DataFrame:
    """Append a clamped ``prediction`` for every request; ``basis`` indicates the effects used.

    The model passed on the stream's first run is loaded into keyed state and reused on later runs.
    Each micro-batch looks up only its own users and movies, and writes only its own predictions.
    """
    schema = "request_id bigint, prediction double, basis string"
    predictions = KeyedTable(store, "predictions", schema, ["request_id"])
    effects = frozen_stream(store, "serving_effects", model.by_side())
    has_movie = isnotnull("b_i")
    has_user = isnotnull("b_u")
    basis = (
        when(has_movie & has_user, "both")
        .when(has_movie, "movie")
        .when(has_user, "user")
        .otherwise("average")
    )

    def predict_batch(batch: DataFrame, batch_effects: DataFrame) -> DataFrame:
        return (
            model.with_values(batch_effects)
            .attach(batch)
            .select(
                "request_id",
                clamp_rating(model.fallback_baseline).alias("prediction"),
                basis.alias("basis"),
            )
        )

    writer = upsert_with_members(
        predictions,
        requests.select("request_id", *PAIR_COLUMNS),
        effects,
        predict_batch,
    )
    catch_up(store, {predictions.name: writer})
    return predictions.read()


def join_feedback(
    store: Store,
    requests: DataFrame,
    events: DataFrame,
    within_hours: int = 24,
    typical_requests: DataFrame | None = None,
) -> DataFrame:
    """Append each request joined to its user-movie pair's ratings in the next ``within_hours``.

    Either side may arrive first and arbitrarily late, so both are retained in the join state. The
    day is part of the join key, so a row is compared only with same-pair rows from nearby days.

    A stream cannot be sampled, so hot pairs are detected from the static ``typical_requests``
    table. Their requests are salted, and only their ratings are replicated across the salts.
    """
    n_salts = _get_or_init_salt_counts(store, typical_requests)
    first_day = col("requested_at").cast("date")
    days = array(
        *(date_add(first_day, i) for i in range(math.ceil(within_hours / 24) + 1))
    )
    keyed_requests = requests.filter(has_pair_ids()).withColumn("day", explode(days))
    ratings = timed_ratings(events).withColumn("day", col("event_time").cast("date"))
    keyed_requests = keyed_requests.withColumn(
        "salt", pmod(F.hash("request_id"), n_salts)
    )
    ratings = ratings.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))

    requested_at = col("requested_at")
    rated_at = col("event_time")
    in_window = rated_at.between(
        requested_at, requested_at + make_dt_interval(hours=lit(within_hours))
    )
    matches = keyed_requests.join(ratings, [*PAIR_COLUMNS, "day", "salt"]).filter(
        in_window
    )
    delay = whole_seconds_between(requested_at, rated_at).alias("delay_seconds")
    feedback = matches.select("request_id", "event_id", "rating", delay)
    return append(store, {"feedback": feedback})["feedback"]


def _get_or_init_salt_counts(store: Store, requests: DataFrame | None) -> Column:
    """Return each pair's salt count, computed only once because the join state depends on it.

    Each salt targets a quarter of a shuffle partition, so at most four pairs per partition are hot.
    """

    def find_hot_pairs(version: Version) -> None:
        version.notes["salts"] = {}
        if requests is not None:
            pairs = requests.filter(has_pair_ids()).select(
                concat_ws(":", *PAIR_COLUMNS).alias("pair")
            )
            rows_per_salt = max(
                pairs.count() / (4 * get_shuffle_partitions(store.spark)),
                _MIN_REQUESTS_PER_SALT,
            )
            hot_pairs = (
                pairs.groupBy("pair")
                .count()
                .filter(col("count") > rows_per_salt)
                .collect()
            )
            version.notes["salts"] = {
                pair: math.ceil(count / rows_per_salt) for pair, count in hot_pairs
            }

    salt_counts = store.once("feedback_salts", None, find_hot_pairs).notes["salts"]
    salt_count_map = from_json(lit(json.dumps(salt_counts)), "map<string, int>")
    return coalesce(
        try_element_at(salt_count_map, concat_ws(":", *PAIR_COLUMNS)), lit(1)
    )
