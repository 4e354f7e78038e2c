"""A sparse user-by-movie matrix in coordinate (COO) format: ``(user_id, movie_id, value)``."""

from dataclasses import dataclass
from itertools import count, islice
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    transform,
)

from ratewright.functions.hashing import DEFAULT_SEED
from ratewright.functions.vectors import random_vector
from ratewright.operators.arrays import compute_gram_matrix, multiply_vectors
from ratewright.operators.joins import CachedPartitionedRows
from ratewright.operators.ranking import add_global_row_number
from ratewright.session import compute_task_count
from ratewright.sources.hot_keys import get_salt_count
from ratewright.sources.workspace import IterationCheckpointer, materialize

MIN_SINGULAR_VALUE = 1e-6
CELLS_PER_BLOCK = 4_000_000

# Rounding error thresholds, relative to the largest eigenvalue or to a unit norm.
_EIGENVALUE_EPSILON = 1e-13
_RESIDUAL_EPSILON = 1e-7
_LINEAR_DEPENDENCE_TOLERANCE = 1e-8


class ConvergenceError(RuntimeError):
    """Raised when an iterative method reaches its iteration limit without converging."""


def build_dense_index(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Assign consecutive 1-based indices to the distinct values of ``key``, in ascending order."""
    return add_global_row_number(df.select(key).distinct(), [key], output_col)


class SparseMatrix:
    """Materialized matrix entries, partitioned into user blocks for repeated multiplication.

    Each block is cached twice, sorted by movie and sorted by user. Only hot users span multiple
    blocks. Use as a context manager to release both caches on exit.
    """

    def __init__(self, entries: DataFrame):
        # Use at least two blocks: Spark does not assume one partition is small and reshuffles it.
        self._n_blocks = max(
            compute_task_count(entries.sparkSession, entries.count(), CELLS_PER_BLOCK),
            2,
        )
        self._n_pieces = get_salt_count(entries, "user_id")
        salt = (
            lit(0)
            if self._n_pieces is None
            else pmod(F.hash("movie_id"), self._n_pieces)
        )
        entries = entries.select(
            self._block(salt).alias("block"), "user_id", "movie_id", "value"
        )
        self._by_movie = CachedPartitionedRows(entries, "movie_id", self._n_blocks)
        self._by_user = CachedPartitionedRows(entries, "user_id", self._n_blocks)
        blocks = collect_list("block").alias("blocks")
        self._routes = materialize(
            self._by_movie.keys().groupBy("movie_id").agg(blocks)
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._by_movie.close()
        self._by_user.close()

    def normal_product(self, vectors: DataFrame, width: int) -> DataFrame:
        """Compute ``transpose(R) R V`` as ``product``, where V has one ``vector`` per movie.

        Both multiplications are a join and a sum within blocks, so the Gram matrix is never formed.
        Each movie's vector is sent once to every block that contains the movie, and each of those
        blocks returns one partial sum.
        """
        names = [f"v{i}" for i in range(width)]
        sum_exprs = [expr(f"sum(value * {name}) AS {name}") for name in names]
        element_exprs = (f"vector[{i}] AS v{i}" for i in range(width))
        routed = vectors.selectExpr("movie_id", *element_exprs).join(
            self._routes, "movie_id"
        )
        by_movie = self._placed(
            routed.withColumn("block", explode("blocks")).drop("blocks")
        )
        by_user = (
            self._by_movie.lookup(by_movie).groupBy("block", "user_id").agg(*sum_exprs)
        )
        if self._n_pieces is not None:
            user_totals = by_user.groupBy("user_id").agg(
                *(F.sum(name).alias(name) for name in names)
            )
            salts = sequence(lit(0), least(self._n_pieces, lit(self._n_blocks)) - 1)
            blocks = explode(transform(salts, lambda salt: self._block(salt)))
            by_user = self._placed(user_totals.withColumn("block", blocks))
        products = self._by_user.lookup(by_user).groupBy("movie_id").agg(*sum_exprs)
        return products.select("movie_id", array(*names).alias("product"))

    def _block(self, salt: Column) -> Column:
        return (pmod(F.hash("user_id"), lit(self._n_blocks)) + salt) % self._n_blocks

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._n_blocks, "block")


@dataclass(frozen=True)
class _RitzEstimate:
    """Approximate eigenpairs in a subspace: Ritz values, basis coefficients and residual norms."""

    values: np.ndarray
    weights: np.ndarray
    residuals: np.ndarray


def compute_truncated_svd(
    entries: DataFrame,
    k: int = 3,
    tolerance: float = 0.01,
    max_iterations: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the top ``k`` singular values and right singular vectors (a ``loading`` per movie).

    Uses a restarted block Krylov method. Each movie's row holds its components of a few ``basis``
    vectors and of their ``image`` under ``transpose(R) R``; only their inner products are collected
    to the driver. Iteration stops when each residual is within ``tolerance`` times its eigenvalue.
    Raises ``ConvergenceError`` if ``max_iterations`` is set and is reached first.
    """
    block_size = k + 5
    checkpointer = IterationCheckpointer(entries.sparkSession, keep=2)
    basis_and_image = concat("basis", "image")

    n_kept, n_new = 0, block_size
    initial_vector = random_vector(seed, "movie_id", block_size).alias("vector")
    vectors = entries.select("movie_id").distinct().select("movie_id", initial_vector)
    with SparseMatrix(entries) as matrix:
        for _ in islice(count(), max_iterations):
            state = checkpointer.save(
                _extend_basis(matrix, checkpointer.save(vectors), n_kept, n_new)
            )
            basis_size = n_kept + n_new
            estimate = _rayleigh_ritz(
                compute_gram_matrix(state, basis_and_image, 2 * basis_size), basis_size
            )
            max_eigenvalue = estimate.values.max(initial=0.0)
            is_active = estimate.residuals > _RESIDUAL_EPSILON * max_eigenvalue
            if not (is_active & (estimate.residuals > tolerance * estimate.values))[
                :k
            ].any():
                break
            active = np.flatnonzero(is_active[:block_size])
            n_kept, n_new = min(2 * block_size, len(estimate.values)), len(active)
            vectors = multiply_vectors(
                state,
                "movie_id",
                basis_and_image,
                _build_restart_matrix(estimate, n_kept, active),
            )
        else:
            raise ConvergenceError(
                f"singular vectors did not settle in {max_iterations} iterations"
            )

    eigenvalue_cutoff = max(MIN_SINGULAR_VALUE**2, _EIGENVALUE_EPSILON * max_eigenvalue)
    n_components = int((estimate.values[:k] >= eigenvalue_cutoff).sum())
    loadings = multiply_vectors(
        state, "movie_id", col("basis"), estimate.weights[:, :n_components]
    )
    singular_value = get(lit(np.sqrt(estimate.values[:n_components])), col("index"))
    return loadings.select(
        "movie_id", posexplode("vector").alias("index", "loading")
    ).select(
        (col("index") + 1).alias("pattern"),
        "movie_id",
        singular_value.alias("singular_value"),
        "loading",
    )


def _extend_basis(
    matrix: SparseMatrix, vectors: DataFrame, n_kept: int, n_new: int
) -> DataFrame:
    """Extend the basis and its image, given rows of ``[kept basis, its image, new directions]``."""
    new_directions = F.slice("vector", 2 * n_kept + 1, n_new)
    images = matrix.normal_product(vectors.withColumn("vector", new_directions), n_new)
    return vectors.join(images, "movie_id").select(
        "movie_id",
        concat(F.slice("vector", 1, n_kept), new_directions).alias("basis"),
        concat(F.slice("vector", n_kept + 1, n_kept), "product").alias("image"),
    )


def _rayleigh_ritz(gram: np.ndarray, size: int) -> _RitzEstimate:
    """Run Rayleigh-Ritz on the Gram matrix of ``[basis, image]``, dropping dependent directions."""
    basis_gram = gram[:size, :size]
    cross_gram = gram[:size, size:]
    image_gram = gram[size:, size:]
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(basis_gram)
    is_independent = (
        gram_eigenvalues > _LINEAR_DEPENDENCE_TOLERANCE * gram_eigenvalues.max()
    )
    orthonormal = gram_eigenvectors[:, is_independent] / np.sqrt(
        gram_eigenvalues[is_independent]
    )
    values, rotation = np.linalg.eigh(
        orthonormal.T @ (cross_gram + cross_gram.T) @ orthonormal / 2
    )
    values = values[::-1]
    weights = orthonormal @ rotation[:, ::-1]
    squared_residuals = np.einsum("ij,ij->j", weights, image_gram @ weights) - values**2
    return _RitzEstimate(values, weights, np.sqrt(squared_residuals.clip(min=0)))


def _build_restart_matrix(
    estimate: _RitzEstimate, n_kept: int, active: np.ndarray
) -> np.ndarray:
    """Build the map from ``[basis, image]`` to ``[Ritz vectors, their image, unit residuals]``."""
    kept_weights = estimate.weights[:, :n_kept]
    scaled_weights = estimate.weights[:, active] / estimate.residuals[active]
    zeros = np.zeros_like(kept_weights)
    return np.block(
        [
            [kept_weights, zeros, -scaled_weights * estimate.values[active]],
            [zeros, kept_weights, scaled_weights],
        ]
    )
