"""Error metrics and comparison helpers that are robust to floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, when

# Computed values that agree to this many decimals count as tied.
TIE_DECIMALS = 9
TIE_TOLERANCE = 10.0**-TIE_DECIMALS


def round_for_comparison(value: Column | str) -> Column:
    """Round off the digits that depend on floating-point summation order."""
    return F.round(value, TIE_DECIMALS)


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def squared(value: Column) -> Column:
    """Return the square of a value."""
    return value * value


def rmse(prediction: Column, label_col: str = "rating") -> Column:
    """Compute root mean squared error over rows with a prediction; null if there are none."""
    return sqrt(avg(F.pow(col(label_col) - prediction, 2)))


def complete_rmse(prediction: Column, label_col: str = "rating") -> Column:
    """Like ``rmse``, but null if any prediction is missing, so gaps cannot improve the score."""
    return when(count(prediction) == count("*"), rmse(prediction, label_col))
