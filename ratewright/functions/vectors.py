"""Column expressions for vectors stored as ``array<double>``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    expr,
    forall,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

from ratewright.functions.hashing import fast_fraction
from ratewright.functions.metrics import is_finite


def is_valid_vector(vector: Column | str, length: int) -> Column:
    """Check that a vector has exactly ``length`` elements, all finite."""
    return (size(vector) == length) & forall(vector, is_finite)


def dot(left_col: str, right_col: str, length: int) -> Column:
    """Compute the dot product of two vector columns of size ``length``; null if either is null.

    The sum is unrolled because higher-order array functions do not support whole-stage codegen.
    """
    return expr(
        " + ".join(f"{left_col}[{i}] * {right_col}[{i}]" for i in range(length))
    )


def scale_vector(vector: Column | str, factor: Column | float) -> Column:
    """Multiply a vector by a scalar that is evaluated once per row rather than per element."""
    return zip_with(vector, array_repeat(lit(factor), size(vector)), lambda x, y: x * y)


def random_vector(seed: int, key_col: str, length: int) -> Column:
    """Generate a deterministic random vector per key, with elements uniform in [-0.5, 0.5)."""
    positions = sequence(lit(1), lit(length))
    return transform(
        positions, lambda position: fast_fraction(seed, key_col, position) - 0.5
    )
