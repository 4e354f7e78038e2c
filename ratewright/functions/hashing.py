"""Deterministic, hash-based randomness.

Random values come from hashing a row's ids with a seed, so they do not depend on row order,
partitioning or task retries. ``salt`` keeps different uses of the same seed independent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

DEFAULT_SEED = 1

# Thirteen hex digits are 52 bits, which a double represents exactly.
_FRACTION_DIGITS = 13


def seeded_digest(seed: int, salt: str, *id_cols: str) -> Column:
    """Return the hex MD5 of ``seed:salt:id[:id...]``. Sort by it for a pseudorandom order."""
    parts = [col(name).cast("string") for name in id_cols]
    return md5(concat_ws(":", lit(f"{seed}:{salt}"), *parts))


def seeded_fraction(seed: int, salt: str, *id_cols: str) -> Column:
    """Return a uniform value in [0, 1) that is monotonic in ``seeded_digest``."""
    digest = seeded_digest(seed, salt, *id_cols)
    return _hex_prefix_to_long(digest, _FRACTION_DIGITS) / float(16**_FRACTION_DIGITS)


def seeded_bucket(seed: int, salt: str, n_buckets: int, *id_cols: str) -> Column:
    """Return a uniformly distributed bucket id from 0 to ``n_buckets - 1``."""
    return (
        _hex_prefix_to_long(seeded_digest(seed, salt, *id_cols), 8) % n_buckets
    ).cast("int")


def fast_fraction(seed: int, *cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) using xxHash64, for cases where MD5 is too expensive."""
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / float(2**53)


def _hex_prefix_to_long(digest: Column, n_digits: int) -> Column:
    return conv(substring(digest, 1, n_digits), 16, 10).cast("long")
