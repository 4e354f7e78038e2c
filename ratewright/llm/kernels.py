"""Arrow UDF helpers for processing text columns with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ratewright.operators.arrays import find_run_starts

SLICE_BYTES = 2 << 20

Kernel = Callable[..., pa.Array]


def utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty.

    ``bytes.split`` and ``bytes.lower`` are ASCII-only, which matches how this package defines a
    word: a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
    """
    return coalesce(text, lit("")).cast("binary")


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a binary or list array into row slices of about ``target_size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64)
    starts = find_run_starts((np.cumsum(sizes) - sizes) // target_size)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    )


def sliced_udf(
    kernel_factory: Callable[[], Kernel],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that builds one kernel per task and calls it on size-bounded row slices.

    Slices are sized by the UDF's first argument, which must be a binary or array column.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0], slice_bytes):
                yield kernel(*(column[row_slice] for column in columns))
        # Python workers are reused across tasks and would otherwise retain this memory.
        pa.default_memory_pool().release_unused()

    # Nondeterministic, so the optimizer does not inline the UDF into every filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()


def apply_text_udf(
    func: Callable[[bytes], Any], result_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each full text, passing null as empty bytes."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in texts.to_pylist()], arrow_type)

    return sliced_udf(lambda: kernel, result_type)(utf8_bytes(text))
