"""The rating scale and validation rules for ratings and rating events."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnan,
    least,
    lit,
    struct,
    when,
)

# Bounds of the rating scale, in stars.
MIN_RATING = 0.5
MAX_RATING = 5.0

PAIR_COLUMNS = ("user_id", "movie_id")
RATING_COLUMNS = (*PAIR_COLUMNS, "rating", "ts")

# The two sides of the rating matrix and their id columns.
SIDE_ID_COLUMNS = {"user": "user_id", "movie": "movie_id"}
OTHER_SIDE = {"user": "movie", "movie": "user"}

# Composite key for tables that contain both users and movies.
ENTITY_KEY_COLUMNS = ("side", "id")


def has_pair_ids() -> Column:
    """Check that both ``user_id`` and ``movie_id`` are non-null."""
    return col("user_id").isNotNull() & col("movie_id").isNotNull()


def is_in_rating_range(rating: Column) -> Column:
    """Check that a value is within the rating scale: false for NaN, null for null."""
    return rating.between(MIN_RATING, MAX_RATING)


def is_valid_rating() -> Column:
    """Check that a row is valid for training: it has both ids and an in-range rating."""
    return has_pair_ids() & is_in_rating_range(col("rating"))


def is_rating_event() -> Column:
    """Check that a row is a ``rate`` event with a valid rating."""
    return (col("kind") == "rate") & is_valid_rating()


def is_change_event() -> Column:
    """Check that an event has an event time and upserts or deletes a pair's rating. Never null."""
    is_delete = (col("kind") == "delete") & has_pair_ids()
    return coalesce(
        col("event_time").isNotNull() & (is_delete | is_rating_event()), lit(False)
    )


def clamp_rating(prediction: Column) -> Column:
    """Clamp a prediction to the rating scale. Null and NaN map to null rather than to a bound."""
    clamped = least(greatest(prediction, lit(MIN_RATING)), lit(MAX_RATING))
    return when(prediction.isNotNull() & ~isnan(prediction), clamped)


def explode_sides() -> Column:
    """Explode a pair into two ``(side, id)`` rows: one for the user and one for the movie."""
    entities = [
        struct(lit(side).alias("side"), col(id_col).alias("id"))
        for side, id_col in SIDE_ID_COLUMNS.items()
    ]
    return inline(array(*entities))
