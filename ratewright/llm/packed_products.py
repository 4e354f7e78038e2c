"""Exact integer inner products, computed several at a time by Kronecker substitution.

The same component of several candidates is biased to be non-negative and packed into separate bit
fields of one 64-bit word. Multiplying the word by an anchor's component multiplies every field at
once, and summing over the components leaves one candidate's inner product in each field.

Intermediate results may carry or borrow across fields, and the word may overflow. The sum is linear
modulo 2**64, so the result is exact as long as each final score fits in its field. The field width
is derived from the Cauchy-Schwarz bound on the scores, which guarantees this.
"""

import math

import numpy as np

_WORD_BITS = 64


class PackedCandidates:
    """Integer vectors, bit-packed for anchors with squared norm at most ``max_anchor_sq_norm``."""

    def __init__(self, candidates: np.ndarray, max_anchor_sq_norm: float):
        max_sq_norm = np.square(candidates, dtype=float).sum(axis=1).max(initial=0)
        # The small margin covers floating-point rounding error in both norms.
        self._largest_score = math.ceil(
            math.sqrt(max_sq_norm * max(max_anchor_sq_norm, 1)) * (1 + 1e-9)
        )
        self.n_fields = _WORD_BITS // max((2 * self._largest_score).bit_length(), 1)
        if not self.n_fields:
            raise OverflowError(
                "these vectors are so long that their scores may not fit 64 bits"
            )

        field_bits = _WORD_BITS // self.n_fields
        self._mask = np.uint64(2**field_bits - 1)
        self._shifts = np.arange(self.n_fields, dtype=np.uint64) * np.uint64(field_bits)
        self._n_candidates = len(candidates)
        self._bias = -candidates.min(initial=0)
        n_words = math.ceil(len(candidates) / self.n_fields)
        padded = np.pad(
            candidates, ((0, n_words * self.n_fields - len(candidates)), (0, 0))
        )
        fields = (padded + self._bias).astype(np.uint64)
        by_field = fields.reshape(self.n_fields, n_words, candidates.shape[1])
        self._words = (by_field << self._shifts[:, None, None]).sum(axis=0)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Return the matrix of inner products, with a row per anchor and a column per candidate."""
        sums = anchors.astype(np.uint64) @ self._words.T
        # The bias shifted every field equally. Replace it with an offset that keeps scores >= 0.
        correction = self._largest_score - self._bias * anchors.sum(
            axis=1, keepdims=True
        )
        sums += correction.astype(np.uint64) * (np.uint64(1) << self._shifts).sum()
        fields = sums[:, None, :] >> self._shifts[:, None] & self._mask
        scores = fields.view(np.int64).reshape(len(anchors), -1) - self._largest_score
        return scores[:, : self._n_candidates]
