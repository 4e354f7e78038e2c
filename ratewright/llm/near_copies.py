"""Near-duplicate grouping for a bounded sample of texts, using MinHash (Broder, 1997).

Two signatures match at each position with probability equal to the Jaccard similarity of the texts'
shingle sets. This also finds duplicates with more edits than a small SimHash distance allows.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from ratewright.llm.contexts import Tokens, extend_context_hashes
from ratewright.llm.kernels import sliced_udf, utf8_bytes
from ratewright.operators.arrays import positions_in_runs, mix_hash64, to_vectors

SIGNATURE_WIDTH = 64

_SHINGLE_WORDS = 3
_BAND_WIDTH = 4
_MIN_SIMILARITY = 0.5


def minhash_signature(text: Column | str) -> Column:
    """Compute the MinHash signature of the full text's word shingles, treating null as empty."""
    return sliced_udf(lambda: _compute_signatures, "array<int>")(utf8_bytes(text))


def group_near_duplicates(signatures: np.ndarray) -> np.ndarray:
    """Return, for each signature, the index of the first row in its near-duplicate group.

    Uses LSH banding and union-find. In each band, a row is compared only with the first row in its
    bucket and merged if at least half of their positions match, so the cost is linear regardless
    of group size.
    """
    parents = list(range(len(signatures)))

    def find_root(row: int) -> int:
        while parents[row] != row:
            parents[row] = parents[parents[row]]
            row = parents[row]
        return row

    for band in np.hsplit(signatures, SIGNATURE_WIDTH // _BAND_WIDTH):
        band_hashes = np.zeros(len(band), dtype=np.uint64)
        for column in band.T:
            band_hashes = extend_context_hashes(band_hashes, column.astype(np.uint64))
        bucket_ids, _ = pd.factorize(band_hashes)
        first_rows = np.unique(bucket_ids, return_index=True)[1][bucket_ids]
        is_similar = (signatures == signatures[first_rows]).mean(
            axis=1
        ) >= _MIN_SIMILARITY
        for row in np.flatnonzero(
            is_similar & (first_rows < np.arange(len(first_rows)))
        ):
            min_root, max_root = sorted((find_root(row), find_root(first_rows[row])))
            parents[max_root] = min_root
    return np.array([find_root(row) for row in range(len(parents))], dtype=np.int64)


def _compute_signatures(texts: pa.Array) -> pa.Array:
    tokens = Tokens.of(texts)
    words = tokens.words[tokens.codes]
    offsets = positions_in_runs(tokens.lengths)
    shingles = words
    for lag in range(1, _SHINGLE_WORDS):
        shingles = extend_context_hashes(
            shingles, np.roll(words, lag) * (offsets >= lag)
        )
    shingles, starts = shingles.astype(np.uint32), np.flatnonzero(offsets == 0)
    multipliers = (
        mix_hash64(np.arange(SIGNATURE_WIDTH, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = [
        np.minimum.reduceat(shingles * multiplier, starts) for multiplier in multipliers
    ]
    return to_vectors(np.column_stack(min_hashes).view(np.int32))
