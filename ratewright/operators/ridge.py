"""Small per-key ridge regressions that scale to any number of keys and rows per key."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    collect_list,
    count,
    floor,
    lit,
    rand,
)

from ratewright.operators.arrays import Batches, to_matrix, to_vectors
from ratewright.operators.joins import lookup
from ratewright.sources.workspace import IterationCheckpointer

MAX_ROWS_PER_SOLVE = 2048


def solve_per_key(
    df: DataFrame,
    keys: Sequence[str],
    width: int,
    penalty: Column,
    max_rows: int = MAX_ROWS_PER_SOLVE,
) -> DataFrame:
    """For each key, minimize ``sum((target - features . x)^2) + penalty * |x|^2`` exactly.

    ``df`` has the keys, ``features`` of length ``width`` and ``target``. ``penalty`` must be
    positive and may reference the keys and the key's row count ``n``. Returns the keys, ``n``,
    ``solution`` and the total ``squared_error`` at the solution.

    No task collects much more than ``max_rows`` rows per key. Larger groups are split into chunks,
    and each chunk is replaced by the R factor of its QR decomposition: ``width + 1`` rows with the
    same squared error for every ``x``. This repeats until every group is within the limit.
    """
    if max_rows < 4 * (width + 1):
        raise ValueError(
            "chunks must be several times taller than wide, or they do not shrink"
        )
    checkpointer = IterationCheckpointer(df.sparkSession)
    equation = array_append("features", col("target")).alias("equation")
    equations = df.select(*keys, lit(1).cast("long").alias("n"), equation)
    aggregates = [F.sum("n").alias("n"), collect_list("equation").alias("equations")]
    key_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in df.select(*keys).dtypes
    )

    while True:
        equations = checkpointer.save(equations, free_shuffles=True)
        n_chunks = ceil(count("*") / max_rows).alias("n_chunks")
        oversized_keys = equations.groupBy(*keys).agg(n_chunks).filter("n_chunks > 1")
        if oversized_keys.isEmpty():
            break
        rows_to_split = lookup(
            equations.withColumn("lot", rand(seed=0)),
            oversized_keys,
            *keys,
            how="inner",
        )
        chunks = rows_to_split.groupBy(
            *keys, floor(col("lot") * col("n_chunks")).alias("chunk")
        )
        r_factors = chunks.agg(*aggregates).mapInArrow(
            partial(_compute_qr_factors, list(keys), width),
            f"{key_schema}, n long, equation array<double>",
        )
        equations = lookup(
            equations, oversized_keys, *keys, how="left_anti"
        ).unionByName(r_factors)

    problems = (
        equations.groupBy(*keys)
        .agg(*aggregates)
        .withColumn("penalty", penalty.cast("double"))
    )
    return problems.mapInArrow(
        partial(_solve_batches, list(keys), width),
        f"{key_schema}, n long, solution array<double>, squared_error double",
    )


def _unpack_equations(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's equations as one matrix, with each group's start offset and row count."""
    sizes = batch["equations"].value_lengths().to_numpy()
    return (
        to_matrix(batch["equations"].flatten(), width + 1),
        np.cumsum(sizes) - sizes,
        sizes,
    )


def _compute_qr_factors(keys: list[str], width: int, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        equations, offsets, _ = _unpack_equations(batch, width)
        r_factors = [
            np.linalg.qr(chunk, mode="r") for chunk in np.split(equations, offsets[1:])
        ]
        factor_sizes = np.array([len(r_factor) for r_factor in r_factors])
        counts = np.zeros(factor_sizes.sum(), dtype=np.int64)
        counts[np.cumsum(factor_sizes) - 1] = batch["n"].to_numpy()
        group_indices = np.repeat(np.arange(len(batch)), factor_sizes)
        yield pa.record_batch(
            {key: batch[key].take(group_indices) for key in keys}
            | {"n": counts, "equation": to_vectors(np.vstack(r_factors))}
        )


def _solve_batches(keys: list[str], width: int, batches: Batches) -> Batches:
    for batch in batches:
        equations, offsets, sizes = _unpack_equations(batch, width)
        penalties = batch["penalty"].to_numpy()
        solutions = np.empty((len(batch), width))
        errors = np.empty(len(batch))
        for size in np.unique(sizes):
            group_indices = np.flatnonzero(sizes == size)
            stacked = equations[offsets[group_indices, None] + np.arange(size)]
            features = stacked[..., :-1]
            targets = stacked[..., -1]
            solutions[group_indices] = solve_batched_ridge(
                features, targets, penalties[group_indices, None, None]
            )
            fitted = np.einsum("kij,kj->ki", features, solutions[group_indices])
            errors[group_indices] = np.square(targets - fitted).sum(axis=1)
        yield pa.record_batch(
            {name: batch[name] for name in (*keys, "n")}
            | {"solution": to_vectors(solutions), "squared_error": errors}
        )


def solve_batched_ridge(
    features: np.ndarray, targets: np.ndarray, penalty: np.ndarray | float
) -> np.ndarray:
    """Solve a batch of same-shape ridge problems, using the dual form when it is smaller."""
    transposed = features.transpose(0, 2, 1)
    targets = targets[..., None]
    _, n_samples, n_features = features.shape
    ridge = penalty * np.eye(min(n_samples, n_features))
    if n_samples < n_features:
        return (transposed @ np.linalg.solve(features @ transposed + ridge, targets))[
            ..., 0
        ]
    return np.linalg.solve(transposed @ features + ridge, transposed @ targets)[..., 0]
