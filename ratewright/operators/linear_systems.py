"""Least-squares solvers: iterative for distributed unknowns, direct for small feature sets."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from ratewright.operators.arrays import compute_gram_matrix, ridge_inverse
from ratewright.sources.tables import create_small_table
from ratewright.sources.workspace import IterationCheckpointer

logger = logging.getLogger(__name__)

# A gap this small is rounding error, so the system is treated as solved.
EXACT_TOLERANCE = 1e-11

# The loss has converged once its relative improvement per iteration falls below this threshold.
_MIN_IMPROVEMENT = 1e-6


@dataclass(frozen=True)
class ConvergenceInfo:
    """Solver outcome. ``largest_gap`` is the maximum distance of any unknown from its optimum."""

    converged: bool
    iterations: int
    largest_gap: float


def solve_conjugate_gradient(
    unknowns: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    gap: Column,
    loss: float,
    tolerance: float,
    max_iterations: int | None = None,
) -> tuple[DataFrame, ConvergenceInfo]:
    """Minimize a quadratic ``loss`` by conjugate gradients with a diagonal preconditioner.

    ``unknowns`` holds the initial guess (``x``), its residual (``pull``) and the inverse of the
    matrix diagonal (``scale``). ``matvec`` adds ``push``, the product of the matrix and the
    ``direction`` column. Only aggregates are collected to the driver. Iteration stops once the loss
    has converged and no row's ``gap`` exceeds ``tolerance``, or at ``max_iterations`` if it is set.
    """
    x, residual, preconditioner, direction, product = map(
        col, ("x", "pull", "scale", "direction", "push")
    )

    def collect_aggregates(*aggregates: Column) -> list[float]:
        return [value or 0.0 for value in state.agg(*aggregates).first()]

    checkpointer = IterationCheckpointer(unknowns.sparkSession)
    state = checkpointer.save(unknowns).withColumn("direction", lit(0.0))
    previous_rho = decrease = float("inf")
    for iterations in count():
        rho, largest_gap = collect_aggregates(
            F.sum(residual * residual * preconditioner), F.max(gap)
        )
        converged = largest_gap <= EXACT_TOLERANCE or (
            largest_gap <= tolerance and decrease <= _MIN_IMPROVEMENT * loss
        )
        if converged or iterations == max_iterations:
            break
        state = state.withColumn(
            "direction", residual * preconditioner + rho / previous_rho * direction
        )
        state = checkpointer.save(matvec(state))
        (curvature,) = collect_aggregates(F.sum(direction * product))
        if curvature <= 0:
            converged = largest_gap <= tolerance
            break
        step_size = rho / curvature
        state = state.withColumns(
            {"x": x + step_size * direction, "pull": residual - step_size * product}
        )
        previous_rho = rho
        decrease = step_size * rho
        loss = loss - step_size * rho

    convergence = ConvergenceInfo(converged, iterations, largest_gap)
    logger.log(logging.INFO if converged else logging.WARNING, "%s", convergence)
    return state, convergence


def fit_sparse_ridge(
    entries: DataFrame, row_keys: Sequence[str], column_key: str, penalty: float
) -> DataFrame:
    """Fit a ridge regression on sparse features, returning a ``weight`` per ``column_key`` value.

    Each entry holds one feature's ``value`` in one row, along with that row's ``target``. The
    ``explained`` column sums to the reduction in squared error. Spark computes the Gram matrix over
    any number of rows, leaving a local system with one equation per feature.
    """
    moments = dict(
        entries.groupBy(column_key).agg(F.sum(expr("value * target"))).collect()
    )
    keys = list(moments)
    key_type = dict(entries.dtypes)[column_key]
    feature_map = map_from_entries(collect_list(struct(column_key, "value"))).alias(
        "values"
    )
    ordered_keys = lit(keys).cast(f"array<{key_type}>")
    features = transform(
        ordered_keys, lambda key: zeroifnull(try_element_at("values", key))
    )
    gram = compute_gram_matrix(
        entries.groupBy(*row_keys).agg(feature_map), features, len(keys)
    )

    rhs = np.array(list(moments.values()))
    weights = ridge_inverse(gram, penalty) @ rhs
    explained = weights * (rhs + penalty * weights)
    schema = f"{column_key} {key_type}, weight double, explained double"
    return create_small_table(
        entries.sparkSession, zip(keys, weights, explained), schema
    )
