"""Dense linear algebra on ``array<double>`` columns, one Arrow batch at a time."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

CELLS_SCHEMA = "cell long, value double"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of vectors."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_bytes(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Serialize an array to a binary column, packing the next ``lengths[i]`` rows into value i."""
    row_bytes = values.itemsize * math.prod(values.shape[1:])
    offsets = pa.array(
        np.concatenate(([0], np.cumsum(lengths))) * row_bytes, pa.int32()
    )
    data = pa.py_buffer(np.ascontiguousarray(values).ravel().view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], data]
    )


def from_bytes(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize a binary column into a single flat array of ``dtype``."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    combined = pa.concat_arrays([pa.array([], column.type), *chunks])
    return np.frombuffer(
        combined.buffers()[2], np.uint8, combined.total_values_length
    ).view(dtype)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``0, 1, ..., length - 1`` for each run length."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer, a bijection with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def ridge_inverse(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Return the inverse of a Gram matrix with ``penalty`` added to its diagonal."""
    # Avoid LU: in some OpenBLAS builds its threads hang in a process that has started a JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors / (eigenvalues + penalty) @ eigenvectors.T


def to_nonzero_cells(partial_sum: np.ndarray) -> pa.RecordBatch:
    """Encode a task's partial sum as sparse ``(cell, value)`` rows for ``sum_partition_arrays``."""
    cells = np.flatnonzero(partial_sum)
    return pa.record_batch({"cell": cells, "value": partial_sum.flat[cells]})


def sum_partition_arrays(
    df: DataFrame, partial_sum_fn: Callable[[Batches], Batches], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the small arrays that ``partial_sum_fn`` yields for each partition of ``df``."""
    return collect_cell_sums(df.mapInArrow(partial_sum_fn, CELLS_SCHEMA), shape)


def collect_cell_sums(partials: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum ``to_nonzero_cells`` rows by cell and collect them into a small dense array."""
    sums = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return result


def compute_gram_matrix(df: DataFrame, vector: Column, width: int) -> np.ndarray:
    """Return the ``width`` by ``width`` Gram matrix, the sum of each vector's outer product."""

    def compute_partial_gram(batches: Batches) -> Batches:
        gram = np.zeros((width, width))
        for batch in batches:
            matrix = to_matrix(batch["vector"], width)
            gram += matrix.T @ matrix
        yield to_nonzero_cells(gram)

    return sum_partition_arrays(
        df.select(vector.alias("vector")), compute_partial_gram, (width, width)
    )


def multiply_vectors(
    df: DataFrame, key: str, vector: Column, matrix: np.ndarray
) -> DataFrame:
    """Multiply each row's vector by a small matrix and return ``(key, vector)``."""

    def multiply_batches(batches: Batches) -> Batches:
        for batch in batches:
            product = to_matrix(batch["vector"], len(matrix)) @ matrix
            yield pa.record_batch({key: batch[key], "vector": to_vectors(product)})

    schema = f"{key} long, vector array<double>"
    return df.select(key, vector.alias("vector")).mapInArrow(multiply_batches, schema)
