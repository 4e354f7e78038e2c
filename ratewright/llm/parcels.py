"""Pack many small records into a few binary payloads for shuffling.

Spark's per-row overhead far exceeds the cost of a few bytes, so each task sorts its records by
target bucket and emits one packed row (a parcel) per bucket. Integers are varint-encoded
independently of their position, so a record's size does not depend on the size of its payload.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from ratewright.operators.arrays import from_bytes, find_run_starts, to_bytes
from ratewright.session import get_shuffle_partitions

# Varint encoding: seven bits per byte, least significant first. The top bit marks a continuation.
_BITS, _MORE = 7, 128

# Number of integers per batch, chosen to fit in the CPU cache.
_PACK_BATCH_SIZE = 1 << 15


class Routing(NamedTuple):
    """The ``order`` that sorts records by bucket, and the distinct ``buckets`` and their ``sizes``."""

    order: np.ndarray
    buckets: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, buckets: np.ndarray) -> "Routing":
        """Build the routing from each record's bucket, preserving order within a bucket."""
        downcast = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
        order = np.argsort(downcast, kind="stable")
        run_starts = find_run_starts(downcast[order])
        sizes = np.diff(run_starts, append=len(order))
        return cls(order, downcast[order[run_starts]].astype(np.int64), sizes)


def group_by_bucket(packed_df: DataFrame, n_buckets: int) -> GroupedData:
    """Group packed rows by ``bucket``, distributing the buckets evenly across partitions."""
    n_partitions = min(n_buckets, get_shuffle_partitions(packed_df.sparkSession))
    bucketed_df = packed_df.withColumn("bucket", packed_df["bucket"].cast("int"))
    return bucketed_df.repartitionById(n_partitions, "bucket").groupBy("bucket")


def pack_int_records(records: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Varint-encode rows of non-negative integers into payloads of ``sizes[i] > 0`` rows each."""
    values = records.ravel()
    parts = [np.empty(0, np.uint8)]
    for start in range(0, len(values), _PACK_BATCH_SIZE):
        batch = values[start : start + _PACK_BATCH_SIZE]
        max_value = int(batch.max())
        remaining = batch.astype(np.min_scalar_type(max_value))
        width = max_value.bit_length() // _BITS + 1
        encoded = np.empty((len(batch), width), np.uint8)
        for byte_idx in range(width):
            continuation = (remaining >= _MORE).view(np.uint8) * np.uint8(_MORE)
            encoded[:, byte_idx], remaining = (
                remaining.astype(np.uint8) | continuation,
                remaining >> _BITS,
            )
        is_used = encoded != 0
        is_used[:, 0] = True
        parts.append(np.compress(is_used.ravel(), encoded.ravel()))
    data = np.concatenate(parts)
    last_value_idx = np.cumsum(sizes) * records[:1].size - 1
    return to_bytes(
        data, np.diff(np.flatnonzero(data < _MORE)[last_value_idx], prepend=-1)
    )


def unpack_int_records(
    payloads: pa.Array | pa.ChunkedArray, n_fields: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode payloads, returning one array per field and the record count of each payload."""
    data = from_bytes(payloads, np.uint8)
    ends = np.flatnonzero(data < _MORE)
    fields = np.empty((n_fields, len(ends) // n_fields), np.int64)
    step = _PACK_BATCH_SIZE // n_fields
    for start in range(0, fields.shape[1], step):
        positions = ends[start * n_fields : (start + step) * n_fields]
        values = data[positions].astype(np.int64)
        pending = np.arange(len(positions))
        while len(positions):
            # Index -1 wraps around to the last byte, which is safe because it also ends a varint.
            prev_bytes = data[positions - 1]
            continuing = np.flatnonzero(prev_bytes >= _MORE)
            positions = positions[continuing] - 1
            pending = pending[continuing]
            values[pending] = values[pending] << _BITS | prev_bytes[continuing] - _MORE
        fields[:, start : start + step] = values.reshape(-1, n_fields).T
    value_offsets = np.searchsorted(
        ends, np.cumsum(pc.binary_length(payloads).to_numpy())
    )
    return fields, np.diff(value_offsets, prepend=0) // n_fields


def representative_indices(codes: np.ndarray, n_codes: int) -> np.ndarray:
    """Return the index of one occurrence of each code in ``range(n_codes)``."""
    positions = np.empty(n_codes, dtype=np.int64)
    positions[codes] = np.arange(len(codes))
    return positions
