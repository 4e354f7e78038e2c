import hashlib

import pytest
from pyspark.sql.functions import col

from ratewright.functions import hashing, metrics
from ratewright.sources.tables import create_small_table


def test_seeded_values_derive_from_md5_of_seed_purpose_and_ids(spark):
    digest = hashlib.md5(b"4:fold:-3:1099511627776").hexdigest()
    hashed_df = create_small_table(spark, [(-3, 2**40)], "a bigint, b bigint").select(
        hashing.seeded_digest(4, "fold", "a", "b"),
        hashing.seeded_bucket(4, "fold", 5, "a", "b"),
        hashing.seeded_fraction(4, "fold", "a", "b"),
    )
    assert tuple(hashed_df.first()) == (
        digest,
        int(digest[:8], 16) % 5,
        int(digest[:13], 16) / 16**13,
    )


def test_only_complete_rmse_is_null_when_a_prediction_is_missing(spark):
    predictions_df = create_small_table(
        spark, [(4.0, 1.0), (2.0, None)], "rating double, guess double"
    )
    errors_df = predictions_df.agg(
        metrics.rmse(col("guess")), metrics.complete_rmse(col("guess"))
    )
    assert tuple(errors_df.first()) == (3.0, None)
