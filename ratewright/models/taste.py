"""Cluster users and movies into taste groups and model the residuals per pair of groups."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, zeroifnull

from ratewright.functions.ratings import SIDE_ID_COLUMNS
from ratewright.models.effects import EffectModel
from ratewright.models.factors import FactorSettings
from ratewright.models.hybrid import HybridModel
from ratewright.operators.joins import lookup, select_side, union_all
from ratewright.session import run_concurrently
from ratewright.sources.workspace import materialize

# A few clusters can only capture the strongest patterns, so use few, strongly regularized factors.
TASTE_SETTINGS = FactorSettings(n_factors=6, user_penalty=0.1, movie_penalty=0.1)

_GROUP_COLUMNS = ("user_group", "movie_group")


def cluster_taste_groups(model: HybridModel, n_groups: int = 8) -> DataFrame:
    """Run k-means on the user and movie factors separately, weighted by rating count.

    Returns ``(side, id, n, taste_group)``.
    """
    entities = materialize(model.by_side().drop("effect"))
    entities = entities.withColumn("features", array_to_vector("factors"))

    def cluster(side: str) -> DataFrame:
        points = entities.filter(col("side") == side)
        if points.isEmpty():
            return points.withColumn("prediction", lit(0))
        # Only the row solver handles having fewer distinct vectors than clusters.
        kmeans = KMeans(k=n_groups, weightCol="n", maxIter=10, solver="row")
        return kmeans.setSeed(model.settings.seed).fit(points).transform(points)

    clustered = union_all(
        run_concurrently(
            entities.sparkSession, [partial(cluster, s) for s in SIDE_ID_COLUMNS]
        )
    )
    return clustered.select(
        "side", "id", "n", (col("prediction") + 1).alias("taste_group")
    )


def compute_group_offsets(
    effects: EffectModel, groups: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the mean residual, ``offset``, for each combination of user group and movie group."""
    labeled_effects = effects.labeled(*_group_assignments_by_side(groups))
    by_group_pair = labeled_effects.training_residuals(ratings).groupBy(*_GROUP_COLUMNS)
    return by_group_pair.agg(count("*").alias("n"), avg("residual").alias("offset"))


def predict_with_groups(
    effects: EffectModel, groups: DataFrame, offsets: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add the effects-only ``baseline`` and a ``prediction`` that includes the group offset."""
    joined = lookup(
        _join_groups(effects.attach(pairs), groups), offsets.drop("n"), *_GROUP_COLUMNS
    )
    prediction = effects.baseline + zeroifnull("offset")
    return joined.select(
        *pairs.columns,
        effects.baseline.alias("baseline"),
        prediction.alias("prediction")
    )


def _group_assignments_by_side(groups: DataFrame) -> list[DataFrame]:
    return [
        select_side(groups, side).select(
            id_column, col("taste_group").alias(group_column)
        )
        for (side, id_column), group_column in zip(
            SIDE_ID_COLUMNS.items(), _GROUP_COLUMNS
        )
    ]


def _join_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    for join_key, assignments in zip(
        SIDE_ID_COLUMNS.values(), _group_assignments_by_side(groups)
    ):
        df = lookup(df, assignments, join_key)
    return df
