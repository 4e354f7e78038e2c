"""Sample and decode SentencePiece segmentations for subword regularization (Kudo, 2018).

The possible segmentations of a text form a lattice. A forward pass sums the weights of the paths
that reach each position, and a backward pass samples one path in proportion to its weight. Each
random draw is a hash of the row's key, the seed and the position, so a row's sample is independent
of other rows, partitioning and task retries.

Every path passes through the boundaries that no piece can span, such as the start of a word. These
split the lattice into independent units, so the forward pass runs once per distinct unit in a batch.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from ratewright.functions.hashing import DEFAULT_SEED
from ratewright.llm.kernels import Kernel, sliced_udf
from ratewright.operators.arrays import (
    GOLDEN_GAMMA,
    positions_in_runs,
    find_run_starts,
    mix_hash64,
)

# The character SentencePiece uses to represent a space inside a piece.
_SPACE_MARKER = "▁"

# Keep slices small: a lattice uses about 100 times the memory of its text.
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class PieceVocabulary:
    """The surface bytes of each piece id, and the log-probabilities of the non-special pieces."""

    surfaces: list[bytes]
    log_probabilities: dict[int, float]
    byte_ids: list[int]

    @classmethod
    def load(cls, model_file: str) -> "PieceVocabulary":
        """Load a SentencePiece model with byte fallback. Only the driver needs the file.

        A unigram model provides its own probabilities. A BPE model only has integer ranks, so its
        probabilities are estimated from the piece order using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_file} has no byte fallback, so decoding would lose text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in normal_ids])
        if (scores == np.rint(scores)).all():
            weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(weights / weights.sum())

        surface_by_id = {
            i: model.id_to_piece(i).replace(_SPACE_MARKER, " ").encode()
            for i in normal_ids
        }
        surface_by_id |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        surfaces = [surface_by_id.get(i, b"") for i in range(len(model))]
        return cls(surfaces, dict(zip(normal_ids, scores.tolist())), byte_ids)


def sample_pieces(
    text: Column | str,
    key: Column | str,
    vocabulary: PieceVocabulary,
    alpha: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Sample one segmentation, weighted by ``probability ** alpha``, and return its piece ids.

    The result is deterministic for a given text, key (which may be null) and seed, so change the
    seed for each epoch. Null text returns null and empty text an empty array. As in SentencePiece,
    a space is prepended to the text. No normalization is applied, and characters without a piece,
    including the space marker itself, fall back to bytes, so ``decode_pieces`` is lossless.
    """
    text = col(text) if isinstance(text, str) else text
    encode = sliced_udf(lambda: _Sampler(vocabulary, alpha), "array<int>", _SLICE_BYTES)
    return encode(text.cast("binary"), xxhash64(lit(seed), key))


def decode_pieces(ids: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Decode piece ids to text, skipping control ids.

    Returns null if the array is null or contains a null or out-of-vocabulary id.
    """

    def make_kernel() -> Kernel:
        surfaces = pa.array(vocabulary.surfaces, pa.binary())

        def decode(id_lists: pa.Array) -> pa.Array:
            flat_ids = id_lists.flatten()
            is_known = pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(surfaces))
            )
            pieces = surfaces.take(pc.if_else(is_known, flat_ids, None))
            ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
            texts = pc.binary_join(
                _to_list_array(pieces, ends, id_lists.is_null()), b""
            )
            unpadded = pc.binary_replace_slice(texts, 0, 1, b"")
            return pc.if_else(pc.starts_with(texts, " "), unpadded, texts)

        return decode

    return sliced_udf(make_kernel, "binary", _SLICE_BYTES)(ids).cast("string")


class _Lattice(NamedTuple):
    """Edges grouped by end position; ``chance`` is an edge's probability within its group."""

    first_edge: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    chance: np.ndarray


class _Sampler:
    """Samples segmentations for a batch of texts, byte by byte, vectorized across all units."""

    def __init__(self, vocabulary: PieceVocabulary, alpha: float):
        scores = vocabulary.log_probabilities
        self._byte_ids = np.array(vocabulary.byte_ids, dtype=np.int32)
        self._log_weights = np.full(
            len(vocabulary.surfaces), alpha * min(scores.values())
        )
        self._log_weights[list(scores)] = alpha * np.array(list(scores.values()))
        self._is_character = np.zeros(len(vocabulary.surfaces), dtype=bool)
        self._spanned = np.zeros((256, 256), dtype=bool)

        # Build a trie in which transition n, keyed by 256 * parent + byte, leads to node n + 1.
        transitions: dict[int, int] = {}
        piece_by_node = {}
        for piece in scores:
            surface, node = vocabulary.surfaces[piece], 0
            for byte in surface:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            piece_by_node[node] = piece
            self._is_character[piece] = len(surface.decode()) == 1
            for pair in pairwise(surface):
                self._spanned[pair] = True
        self._steps = pd.Index(list(transitions))
        self._piece_of_node = np.full(len(transitions) + 1, -1, dtype=np.int32)
        self._piece_of_node[list(piece_by_node)] = list(piece_by_node.values())

    def __call__(self, texts: pa.Array, seeds: pa.Array) -> pa.Array:
        padded = [b" " + text if text else b"" for text in texts.to_pylist()]
        data = np.frombuffer(b"".join(padded), np.uint8)
        sizes = np.array([len(text) for text in padded])
        text_ends = np.cumsum(sizes)
        text_starts = text_ends - sizes

        is_boundary = np.ones(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = ~self._spanned[data[:-1], data[1:]]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        units = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        unit_sizes = pc.binary_length(units.dictionary).to_numpy()
        unit_data = np.frombuffer(b"".join(units.dictionary.to_pylist()), np.uint8)
        lattice = self._filter_forward(unit_data, unit_sizes)

        # Each draw depends on the row's seed and the position relative to the start of that row.
        row_seeds = (
            seeds.to_numpy().view(np.uint64)
            - text_starts.astype(np.uint64) * GOLDEN_GAMMA
        )
        unit_seeds = row_seeds[
            np.searchsorted(text_ends, boundaries[:-1], side="right")
        ]
        end_nodes = (np.cumsum(unit_sizes) - 1)[units.indices.to_numpy()]
        piece_ending_at = _sample_backward(lattice, end_nodes, boundaries, unit_seeds)
        positions = np.flatnonzero(piece_ending_at >= 0)
        ids = pa.array(piece_ending_at[positions])
        return _to_list_array(
            ids, np.searchsorted(positions, text_ends), texts.is_null()
        )

    def _filter_forward(self, data: np.ndarray, unit_sizes: np.ndarray) -> _Lattice:
        depths = positions_in_runs(unit_sizes)
        end, length, piece = self._edges(
            data, np.repeat(unit_sizes, unit_sizes) - depths
        )
        order = np.lexsort(
            (end, depths[end].astype(np.min_scalar_type(depths.max(initial=0))))
        )
        end = end[order]
        length = length[order]
        piece = piece[order]
        group_starts = find_run_starts(end)
        first_edge = np.zeros(len(data), dtype=np.int64)
        first_edge[end[group_starts]] = group_starts

        # The last entry stays zero: it is the log-weight of the empty path that starts a unit.
        log_forward = np.zeros(len(data) + 1)
        source = np.where(length > depths[end], len(data), end - length)
        log_weight = self._log_weights[piece]
        bounds = np.append(group_starts, len(end))
        for low, high in pairwise(
            [*find_run_starts(depths[end[group_starts]]).tolist(), len(group_starts)]
        ):
            edges = slice(bounds[low], bounds[high])
            starts = group_starts[low:high]
            log_weight[edges] += log_forward[source[edges]]
            log_forward[end[starts]] = np.logaddexp.reduceat(
                log_weight[edges], starts - edges.start
            )

        edge_probs = np.exp(log_weight - log_forward[end])
        # The last edge of each group absorbs any rounding error.
        edge_probs[bounds[1:] - 1] = np.inf
        return _Lattice(first_edge, piece, length, edge_probs)

    def _edges(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the end position, length and id of every matching piece, longest first."""
        edges = []
        has_piece = np.zeros(len(data), dtype=bool)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), dtype=np.int64)
        length = 0
        while len(starts):
            nodes = self._steps.get_indexer(256 * nodes + data[starts + length]) + 1
            length += 1
            pieces = self._piece_of_node[nodes]
            matching = np.flatnonzero(pieces >= 0)
            match_starts = starts[matching]
            pieces = pieces[matching]
            edges.append(
                (
                    match_starts + length - 1,
                    np.full(len(match_starts), length, dtype=np.int32),
                    pieces,
                )
            )
            has_piece[
                np.c_[match_starts[self._is_character[pieces]]] + np.arange(length)
            ] = True
            active = np.flatnonzero((nodes > 0) & (remaining_bytes[starts] > length))
            starts, nodes = starts[active], nodes[active]
        unmatched = np.flatnonzero(~has_piece)
        fallback = (
            unmatched,
            np.ones(len(unmatched), dtype=np.int32),
            self._byte_ids[data[unmatched]],
        )
        return tuple(
            np.concatenate(column) for column in zip(*reversed(edges), fallback)
        )


def _sample_backward(
    lattice: _Lattice, nodes: np.ndarray, boundaries: np.ndarray, unit_seeds: np.ndarray
) -> np.ndarray:
    """Return the id of the sampled piece ending at each byte of the batch, or -1 if none does."""
    piece_ending_at = np.full(boundaries[-1], -1, dtype=np.int32)
    starts, positions = boundaries[:-1], boundaries[1:] - 1
    while len(positions):
        random_bits = mix_hash64(
            unit_seeds + positions.astype(np.uint64) * GOLDEN_GAMMA
        )
        edges = lattice.first_edge[nodes]
        residual = (random_bits >> np.uint64(11)) / 2.0**53 - lattice.chance[edges]
        pending = np.flatnonzero(residual >= 0)
        while len(pending):
            edges[pending] += 1
            residual[pending] -= lattice.chance[edges[pending]]
            pending = pending[residual[pending] >= 0]
        piece_ending_at[positions] = lattice.piece[edges]
        lengths = lattice.length[edges]
        nodes, positions = nodes - lengths, positions - lengths
        active = np.flatnonzero(positions >= starts)
        nodes, positions, starts, unit_seeds = (
            x[active] for x in (nodes, positions, starts, unit_seeds)
        )
    return piece_ending_at


def _to_list_array(values: pa.Array, ends: np.ndarray, is_null: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, ends], pa.int32()), values, mask=is_null
    )
