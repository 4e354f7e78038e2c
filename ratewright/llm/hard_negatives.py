"""Mine hard negatives for contrastive training from labelled embeddings.

An anchor's positives are the highest-scoring rows with the same label. For each positive, the hard
negatives are the highest-scoring rows with a different label within a band below the positive's
score: high enough to be informative, but not so high that they are likely mislabelled.

Vectors are quantized to integers, so scores are exact and results are reproducible on any cluster.
Every anchor is scored against every row twice: once for positives and once for negatives.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    desc,
    floor,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from ratewright.llm.packed_products import PackedCandidates
from ratewright.llm.vector_shards import (
    SearchFn,
    is_finite,
    hash_to_shard,
    search_shards,
)
from ratewright.operators.ranking import top_k_per_group
from ratewright.sources.workspace import materialize

# Below this size, scheduling overhead exceeds the cost of scoring a shard.
_MIN_SHARD_SIZE = 4_096

_POSITIVES_SCHEMA = pa.schema(
    dict.fromkeys(["anchor_id", "positive_id", "positive_score"], pa.int64())
)
_NEGATIVES_SCHEMA = pa.schema(
    dict.fromkeys(["negative_id", "negative_score"], pa.int64())
)
_TRIPLES_SCHEMA = pa.schema([*_POSITIVES_SCHEMA, *_NEGATIVES_SCHEMA])

# Maps an anchor and a shard's ids, scores and same-label mask to result columns.
_Selector = Callable[
    [pa.StructScalar, np.ndarray, np.ndarray, np.ndarray],
    Iterator[tuple[np.ndarray, ...]],
]


@dataclass(frozen=True)
class MiningSettings:
    """Hard negative mining parameters.

    Each component ``x`` is quantized to ``floor(scale * x)``. The ``band`` bounds are percentages
    of the positive's score. Scoring is batched by ``shard_size`` rows and ``block_size`` anchors;
    neither affects the result.
    """

    n_positives: int = 5
    n_negatives: int = 3
    band: tuple[int, int] = (50, 95)
    scale: int = 256
    shard_size: int = 65_536
    block_size: int = 32

    def __post_init__(self) -> None:
        sizes = (
            self.n_positives,
            self.n_negatives,
            self.scale,
            self.shard_size,
            self.block_size,
        )
        if min(sizes) < 1:
            raise ValueError(f"counts, scale and sizes must be positive: {self}")


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Mine triples as ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Results are ranked by descending score, with ties broken by the smaller id. Both band bounds are
    inclusive. An anchor is never its own positive, and a positive with no negative in its band
    produces no row.

    Rows are dropped if the integer id, label or vector is null, or if any component is null or
    non-finite. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest
    (label, vector). Other columns are ignored, and empty input returns no rows. Raises an error if
    vector norms are large enough that a score could overflow 64 bits.
    """
    valid_df = materialize(
        _quantize_vectors(df, is_anchor, settings.scale, id_col, vector_col, label_col)
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, value: acc + F.pow(value, 2)
    )
    max_squared_norm = zeroifnull(F.max(when(col("is_anchor"), squared_norm)))
    n_rows, max_anchor_square = valid_df.agg(count("*"), max_squared_norm).first()
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, n_rows // _MIN_SHARD_SIZE
    )
    n_shards = max(math.ceil(n_rows / settings.shard_size), parallelism, 1)
    candidates = valid_df.drop("is_anchor").withColumn(
        "shard", hash_to_shard("id", n_shards)
    )

    def search_candidates(
        anchors: DataFrame, select: _Selector, schema: pa.Schema
    ) -> DataFrame:
        build_search = partial(
            _build_shard_search, max_anchor_square, partial(select, settings)
        )
        return search_shards(
            candidates, anchors, n_shards, build_search, schema, settings.block_size
        )

    anchors = valid_df.filter("is_anchor").drop("is_anchor")
    positives = top_k_per_group(
        search_candidates(anchors, _select_positives, _POSITIVES_SCHEMA),
        ["anchor_id"],
        [desc("positive_score"), "positive_id"],
        settings.n_positives,
    )
    positive_list = collect_list(array("positive_id", "positive_score")).alias(
        "positives"
    )
    anchors = anchors.join(
        positives.groupBy(col("anchor_id").alias("id")).agg(positive_list), "id"
    )
    triples = top_k_per_group(
        search_candidates(anchors, _select_negatives, _TRIPLES_SCHEMA),
        ["anchor_id", "positive_id"],
        [desc("negative_score"), "negative_id"],
        settings.n_negatives,
    )
    return triples.withColumnRenamed("place", "rank").select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _quantize_vectors(
    df: DataFrame,
    is_anchor: Column,
    scale: int,
    id_col: str,
    vector_col: str,
    label_col: str,
) -> DataFrame:
    """Return valid rows as ``(id, label, vector, is_anchor)``, quantized and deduplicated by id."""
    selected = df.select(
        col(id_col).cast("long").alias("id"),
        col(label_col).cast("string").alias("label"),
        col(vector_col).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    quantized = transform("vector", lambda value: floor(value.cast("double") * scale))
    valid_df = selected.dropna(subset=["id", "label"]).filter(is_finite("vector"))
    min_row = F.min(struct("label", quantized.alias("vector"), "is_anchor")).alias(
        "first"
    )
    return valid_df.groupBy("id").agg(min_row).select("id", "first.*")


def _build_shard_search(
    max_anchor_square: float, select: _Selector, shard: pa.StructArray
) -> SearchFn:
    shard = shard.sort(by="id")
    ids = shard.field("id").to_numpy()
    labels = shard.field("label").dictionary_encode()
    width = pc.max(shard.field("vector").value_lengths()).as_py()
    packed = PackedCandidates(
        _to_padded_matrix(shard.field("vector"), width), max_anchor_square
    )

    def search(anchors: pa.StructArray) -> list[tuple[np.ndarray, ...]]:
        scores = packed.scores(_to_padded_matrix(anchors.field("vector"), width))
        anchor_labels = pc.index_in(
            anchors.field("label"), labels.dictionary
        ).fill_null(-1)
        is_same_label = anchor_labels.to_numpy()[:, None] == labels.indices.to_numpy()
        per_anchor = zip(anchors, scores, is_same_label)
        return [
            result
            for anchor, *row in per_anchor
            for result in select(anchor, ids, *row)
        ]

    return search


def _select_positives(
    settings: MiningSettings,
    anchor: pa.StructScalar,
    ids: np.ndarray,
    scores: np.ndarray,
    is_alike: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    anchor_id = anchor["id"].as_py()
    top_k = _top_k_indices(scores, is_alike & (ids != anchor_id), settings.n_positives)
    yield np.full(len(top_k), anchor_id), ids[top_k], scores[top_k]


def _select_negatives(
    settings: MiningSettings,
    anchor: pa.StructScalar,
    ids: np.ndarray,
    scores: np.ndarray,
    is_alike: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    (low, high), is_other_label = settings.band, ~is_alike
    for positive_id, score in anchor["positives"].as_py():
        in_band = (scores >= -(-low * score // 100)) & (scores <= high * score // 100)
        top_k = _top_k_indices(scores, is_other_label & in_band, settings.n_negatives)
        pair_cols = (
            np.full(len(top_k), value)
            for value in (anchor["id"].as_py(), positive_id, score)
        )
        yield *pair_cols, ids[top_k], scores[top_k]


def _top_k_indices(scores: np.ndarray, is_eligible: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest eligible scores, breaking ties by lowest index."""
    indices = np.flatnonzero(is_eligible)
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def _to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix, truncating or zero-padding each to ``width`` components."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max())), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
