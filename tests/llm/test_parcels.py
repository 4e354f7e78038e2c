import numpy as np
import pyarrow as pa
import pytest

from ratewright.llm.parcels import Routing, pack_int_records, unpack_int_records


@pytest.mark.parametrize("n_records", [0, 1, 50_000])
def test_integers_of_any_bit_width_round_trip(n_records):
    rng = np.random.default_rng(12)
    shape = n_records, 3
    records = rng.integers(2**63, size=shape) >> rng.integers(64, size=shape)
    order, _, sizes = Routing.of(rng.integers(700, size=n_records))

    payloads = pack_int_records(records[order], sizes)
    fields, unpacked_sizes = unpack_int_records(
        pa.chunked_array([payloads[:5], payloads[5:]]), 3
    )

    assert np.array_equal(fields.T, records[order])
    assert np.array_equal(unpacked_sizes, sizes)


def test_varint_encoding_uses_one_byte_per_seven_bits():
    payloads = pack_int_records(
        np.array([0, 127, 128, 2**14 - 1, 2**14]), np.ones(5, dtype=int)
    )
    assert [len(payload) for payload in payloads.to_pylist()] == [1, 1, 2, 2, 3]


def test_routing_preserves_record_order_within_each_bucket():
    order, buckets, sizes = Routing.of(np.array([70_000, 2, 70_000, 2, 0]))
    assert (list(order), list(buckets), list(sizes)) == (
        [4, 1, 3, 0, 2],
        [0, 2, 70_000],
        [1, 2, 2],
    )
