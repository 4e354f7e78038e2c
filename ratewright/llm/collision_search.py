"""Approximate nearest neighbours by collision counting (Gan et al., 2012; Huang et al., 2015).

Unit vectors are projected onto many random lines, with one sorted array per line. A vector
collides with a query on a line if its projection falls in a window centred on the query's.
Widening the windows replaces rehashing at a larger radius. A vector that collides on enough lines
is verified by computing its exact cosine similarity.

The search stops once ``k`` verified vectors lie within the current radius. The collision threshold
is chosen so that a vector within that radius is missed with probability at most ``miss_rate``.
This bounds the expected recall loss on any dataset; only the cost depends on the data.

The arrays are sorted once per shard and persisted. A query first probes an eighth of the shards,
then uses the distance to its ``k``-th match to bound the search radius in the remaining shards.
"""

import math
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exists, isnotnull, lit, size

from ratewright.functions.hashing import DEFAULT_SEED
from ratewright.llm.vector_shards import (
    SearchFn,
    is_finite,
    hash_to_shard,
    search_shards,
)
from ratewright.operators.arrays import from_bytes, to_bytes, to_matrix
from ratewright.operators.ranking import top_k_per_group
from ratewright.sources.store import MAIN_TABLE, Version
from ratewright.sources.workspace import materialize

# Window half-width as a multiple of the radius. Roughly optimal for separating near and far vectors.
_SEARCH_RADIUS_FACTOR = 1.3
_INITIAL_RADIUS = 1 / 8
_RADIUS_GROWTH_FACTOR = 2.0

# Visiting one entry of a sorted array costs about as much as comparing this many ranks.
_RANKS_PER_VISIT = 8

# Maximum Euclidean distance between two unit vectors.
_MAX_DISTANCE = 2.0

_PROBE_FRACTION = 1 / 8

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. ``shard_size`` vectors and ``block_size`` queries bound task memory."""

    n_lines: int = 96
    miss_rate: float = 0.05
    shard_size: int = 16_384
    block_size: int = 1_024
    seed: int = DEFAULT_SEED

    @property
    def min_collisions(self) -> int:
        """The highest threshold that misses a vector at the radius with probability <= ``miss_rate``."""
        p = math.erf(_SEARCH_RADIUS_FACTOR / math.sqrt(2))
        n = self.n_lines
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``(shard, id, vector, ranks)`` rows, with a vector's rank in each sorted array."""

    rows: DataFrame
    n_shards: int
    settings: SearchSettings

    def save(self, version: Version) -> "VectorIndex":
        """Write the index to a draft version and return an index backed by that version."""
        version.notes.update(n_shards=self.n_shards, settings=asdict(self.settings))
        version.write(MAIN_TABLE, self.rows)
        return self.load(version)

    @classmethod
    def load(cls, version: Version) -> "VectorIndex":
        """Load the index saved in ``version``."""
        metadata = version.notes
        return cls(
            version.read(), metadata["n_shards"], SearchSettings(**metadata["settings"])
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Query the index without re-sorting it or replicating its vectors.

        Returns the same result as ``find_nearest_neighbours``.
        """
        if k < 1:
            raise ValueError("k must be positive")
        queries = _select_valid_vectors(queries, id_col, vector_col)
        n_probed = math.ceil(self.n_shards * _PROBE_FRACTION)
        search_args = (
            partial(_build_shard_search, k, self.settings),
            _MATCH_SCHEMA,
            self.settings.block_size,
        )

        def keep_top_k(matches: DataFrame) -> DataFrame:
            return top_k_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)

        def probe_shards(bounded_queries: DataFrame, steps: range) -> DataFrame:
            return search_shards(
                self.rows, bounded_queries, self.n_shards, *search_args, steps
            )

        neighbours = keep_top_k(
            probe_shards(queries.withColumn("floor", lit(-1.0)), range(n_probed))
        )
        if n_probed < self.n_shards:
            neighbours = materialize(neighbours)
            min_scores = neighbours.filter(col("place") == k).selectExpr(
                "query_id AS id", "score AS floor"
            )
            bounded_queries = queries.join(min_scores, "id", "left").fillna(
                -1.0, "floor"
            )
            remaining_matches = probe_shards(
                bounded_queries, range(n_probed, self.n_shards)
            )
            neighbours = keep_top_k(
                neighbours.drop("place").unionByName(remaining_matches)
            )
        return neighbours.select(
            "query_id", col("place").alias("rank"), "vec_id", "score"
        )


def build_index(
    vectors: DataFrame,
    settings: SearchSettings = SearchSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Build an index of all valid vectors, sharded by the hash of their id."""
    n_shards = max(math.ceil(vectors.count() / settings.shard_size), 1)
    group_cols = {"shard": hash_to_shard("id", n_shards), "width": size("vector")}
    sharded = _select_valid_vectors(vectors, id_col, vector_col).withColumns(group_cols)

    def add_ranks(shard: pa.Table) -> pa.Table:
        matrix = to_matrix(shard["vector"], shard["width"][0].as_py())
        ranks = CollisionIndex(shard["id"].to_numpy(), matrix, settings).ranks
        return shard.append_column(
            "ranks", to_bytes(ranks.T, np.ones(len(shard), dtype=int))
        )

    shards = sharded.repartitionById(n_shards, "shard").groupBy("shard", "width")
    ranked = shards.applyInArrow(
        add_ranks, f"{sharded.schema.toNullable().toDDL()}, ranks binary"
    )
    return VectorIndex(
        materialize(ranked.drop("width"), free_shuffles=True), n_shards, settings
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find each query's ``k`` approximate nearest neighbours by cosine similarity.

    Returns ``(query_id, rank, vec_id, score)``. Both inputs need an integer id and a vector column.
    Every vector is indexed, and every query searches every shard. Scores are exact, ties are broken
    by the smaller id, and a query never matches its own id. If there are fewer than ``k``
    candidates, all are returned.

    Rows are dropped if the id or vector is null, or if the vector is zero or contains a null or
    non-finite value. Only vectors of the same dimension are compared. Rows are deduplicated by id,
    keeping the smallest vector. Other columns are ignored, and empty input returns no rows.
    """
    return build_index(vectors, settings, id_col, vector_col).search(
        queries, k, id_col, vector_col
    )


class CollisionIndex:
    """Sorted projections for one shard of vectors. Passing precomputed ``ranks`` skips the sort."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        settings: SearchSettings,
        ranks: np.ndarray | None = None,
    ):
        self._ids = ids
        self._vectors, self._norms = _rescale_with_norms(vectors)
        self._min_collisions = settings.min_collisions
        shape = (settings.n_lines, vectors.shape[1])
        self._lines = np.random.default_rng(settings.seed).standard_normal(shape)

        # Concatenate the sorted arrays, offsetting their values so that no window can span two.
        # A single binary search call then finds the window boundaries on every line.
        spacing = 2 * (
            np.linalg.norm(self._lines, axis=1).max()
            + _SEARCH_RADIUS_FACTOR * _MAX_DISTANCE
        )
        self._shifts = spacing * np.arange(settings.n_lines)
        projections = self._lines @ self._vectors.T / self._norms + np.c_[self._shifts]
        indices = np.arange(len(ids), dtype=np.min_scalar_type(len(ids)))
        self.ranks = (
            _scatter_rows(projections.argsort(axis=1), indices)
            if ranks is None
            else ranks
        )
        self._positions = _scatter_rows(self.ranks, projections).ravel()
        self._members = _scatter_rows(self.ranks, indices).ravel()
        self._offsets, self._is_inside = np.empty_like(self.ranks), np.empty_like(
            self.ranks, bool
        )

    def search(
        self, query_id: int, query: np.ndarray, k: int, floor: float = -1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosines of all candidates verified while finding the ``k`` nearest.

        ``floor`` is a lower bound on the ``k``-th best cosine, obtained from other shards.
        """
        (query,), (norm,) = _rescale_with_norms(query[None])
        centres = self._lines @ query / norm + self._shifts
        windows = np.searchsorted(self._positions, [centres, centres])
        collisions = np.zeros(len(self._ids), dtype=np.int64)
        unverified = self._ids != query_id
        match_ids = np.empty(0, dtype=np.int64)
        scores = np.empty(0)

        # Shards have similar distributions, so start from the radius that other shards needed.
        radius = (
            max(_cosine_to_distance(floor), _INITIAL_RADIUS)
            if floor > -1
            else _INITIAL_RADIUS
        )
        while True:
            half_width = _SEARCH_RADIUS_FACTOR * radius
            new_windows = np.searchsorted(
                self._positions, [centres - half_width, centres + half_width]
            )
            collisions = self._widen(collisions, windows, new_windows)
            windows = new_windows

            threshold = self._min_collisions if radius < _MAX_DISTANCE else 0
            rows = np.flatnonzero(unverified & (collisions >= threshold))
            unverified[rows] = False
            # A row-wise sum, unlike a matrix product, gives equal vectors exactly equal scores.
            cosines = (self._vectors[rows] * query).sum(axis=1) / (
                self._norms[rows] * norm
            )
            match_ids = np.append(match_ids, self._ids[rows])
            scores = np.append(scores, cosines)

            kth_score = np.partition(scores, -k)[-k] if len(scores) >= k else -1.0
            kth_distance = _cosine_to_distance(max(kth_score, floor))
            if kth_distance <= radius:
                return match_ids, scores
            radius = min(radius * _RADIUS_GROWTH_FACTOR, kth_distance)

    def _widen(
        self, collisions: np.ndarray, windows: np.ndarray, new_windows: np.ndarray
    ) -> np.ndarray:
        """Return the collision counts after widening ``windows`` to ``new_windows``.

        Each holds a row of starts and a row of stops. If few entries are newly covered, the counts
        are updated incrementally. Otherwise it is faster to recompute them by comparing ranks.
        """
        n_lines, n_vectors = self.ranks.shape
        starts = np.append(new_windows[0], windows[1])
        stops = np.append(windows[0], new_windows[1])
        if (stops - starts).sum() * _RANKS_PER_VISIT < self.ranks.size:
            covered = [
                self._members[span]
                for span in map(slice, starts.tolist(), stops.tolist())
            ]
            return collisions + np.bincount(
                np.concatenate(covered), minlength=n_vectors
            )
        low, high = (new_windows - n_vectors * np.arange(n_lines)).astype(
            self.ranks.dtype
        )[..., None]
        # Ranks are unsigned, so those below the window wrap around and also fail the range check.
        np.less(
            np.subtract(self.ranks, low, out=self._offsets),
            high - low,
            out=self._is_inside,
        )
        return self._is_inside.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(n_lines)
        )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    selected = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_nonzero = exists("vector", lambda value: value != 0)
    valid_df = selected.filter(isnotnull("id") & is_finite("vector") & is_nonzero)
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _build_shard_search(
    k: int, settings: SearchSettings, shard: pa.StructArray
) -> SearchFn:
    dims = shard.field("vector").value_lengths().to_numpy()
    index_by_dim = {}
    for dim in np.unique(dims):
        ids, vectors, ranks = shard.filter(dims == dim).flatten()
        ranks_by_line = (
            from_bytes(ranks, np.min_scalar_type(len(ids)))
            .reshape(len(ids), -1)
            .T.copy()
        )
        matrix = to_matrix(vectors, dim)
        index_by_dim[dim] = CollisionIndex(
            ids.to_numpy(), matrix, settings, ranks_by_line
        )

    def find_matches(
        query_id: int, query: list[float], floor: float
    ) -> tuple[np.ndarray, ...]:
        ids, scores = index_by_dim[len(query)].search(
            query_id, np.array(query), k, floor
        )
        eligible = np.flatnonzero(np.maximum(scores, -1) >= floor)
        top_k = eligible[np.lexsort((ids[eligible], -scores[eligible]))[:k]]
        return np.full(len(top_k), query_id), ids[top_k], scores[top_k]

    def search(block: pa.StructArray) -> list[tuple[np.ndarray, ...]]:
        queries = zip(
            *(block.field(name).to_pylist() for name in ("id", "vector", "floor"))
        )
        return [
            find_matches(*query) for query in queries if len(query[1]) in index_by_dim
        ]

    return search


def _cosine_to_distance(cosine: float) -> float:
    return min(math.sqrt(max(2 - 2 * cosine, 0)), _MAX_DISTANCE)


def _scatter_rows(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Scatter ``values`` to the given ``indices`` within each row."""
    scattered = np.empty(indices.shape, values.dtype)
    np.put_along_axis(scattered, indices, values, axis=1)
    return scattered


def _rescale_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled float64 vectors and their L2 norms.

    Scaling by a power of two is exact and prevents overflow when squaring.
    """
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))
