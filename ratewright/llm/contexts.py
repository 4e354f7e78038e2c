"""Array representations of tokens, contexts and their counts, for use within tasks.

Words and contexts are identified by 64-bit hashes. With a billion distinct words, the probability
of any hash collision is about 3%. Colliding words are counted as the same word.
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from ratewright.llm.parcels import representative_indices
from ratewright.operators.arrays import GOLDEN_GAMMA, mix_hash64

ROOT_STATE = 0

# Words are never empty, so the empty string can serve as the end-of-text token.
END_TOKEN_HASH = np.uint64(xxh64_intdigest(b""))

_HEADER_FORMAT = "<3sQ"


class Tokens(NamedTuple):
    """The concatenated tokens of several texts. ``codes`` index into the distinct ``words``."""

    words: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Split each text on whitespace, lowercasing ASCII and appending ``END_TOKEN_HASH``."""
        lowered = pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
        trimmed = pc.ascii_trim_whitespace(lowered)
        # A trailing space and an empty text both split to one empty word, which is the end token.
        terminated = pc.ascii_ltrim_whitespace(
            pc.binary_join_element_wise(trimmed, "", " ")
        )
        split = pc.ascii_split_whitespace(terminated)
        encoded = split.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)
        codes, words = pd.factorize(
            np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64)
        )
        return cls(
            words, codes[encoded.indices.to_numpy()], split.value_lengths().to_numpy()
        )

    def extend(
        self, contexts: np.ndarray, positions: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the context hashes of the tokens at ``positions``, extended to ``depth`` tokens.

        Each text's first token is preceded by ``END_TOKEN_HASH``, which doubles as a start marker.
        """
        return extend_context_hashes(contexts, self.before(positions, depth))

    def before(self, positions: np.ndarray, distance: int) -> np.ndarray:
        """Return the word hashes ``distance`` tokens before each of ``positions``."""
        return self.words[self.codes.take(positions - distance, mode="wrap")]


class Transitions(NamedTuple):
    """The distinct (context, next word) pairs in a token sequence.

    Pairs with the empty context come first. ``parents`` maps each pair to the pair for the same
    word in the next shorter context. ``entries`` maps each token to its longest-context pair.
    """

    keys: np.ndarray
    states: np.ndarray
    parents: np.ndarray
    entries: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Contexts indexed in order of depth. A context's parent omits its oldest token."""

    keys: np.ndarray
    parents: np.ndarray
    depths: np.ndarray

    def __len__(self) -> int:
        return len(self.keys)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def levels(self) -> range:
        """Return the tree's depths, excluding the root."""
        return range(1, self.depths[-1] + 1)

    def suffixes(self, states: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        """Return the longest ``allowed`` suffix of each context."""
        for _ in self.levels():
            states = np.where(allowed[states], states, self.parents[states])
        return states

    def transitions(self, tokens: Tokens) -> Transitions:
        """Pair each token with every context in the tree that is a suffix of the preceding text."""
        n_pairs = len(tokens.words)
        entries = tokens.codes.astype(np.int64)
        unigram_keys = extend_context_hashes(self.keys[[ROOT_STATE]], tokens.words)
        levels = [(unigram_keys, np.full(n_pairs, ROOT_STATE), np.arange(n_pairs))]
        positions = np.arange(len(entries))
        nodes = np.roll(self._index.get_indexer(unigram_keys)[entries], 1)
        for depth in self.levels():
            matched = np.flatnonzero(nodes >= 0)
            positions = positions[matched]
            nodes = nodes[matched]
            codes, pairs = pd.factorize(entries[positions] * len(self) + nodes)
            parents, states = np.divmod(pairs, len(self))
            words = tokens.words[
                tokens.codes[positions[representative_indices(codes, len(pairs))]]
            ]
            levels.append(
                (extend_context_hashes(self.keys[states], words), states, parents)
            )
            entries[positions], n_pairs = n_pairs + codes, n_pairs + len(pairs)
            nodes = self._index.get_indexer(
                tokens.extend(self.keys[nodes], positions, depth + 1)
            )
        return Transitions(*map(np.concatenate, zip(*levels)), entries)

    def count(self, table: Transitions, token_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each pair among the tokens selected by ``token_mask``."""
        counts = np.bincount(table.entries, token_mask)
        depths = self.depths[table.states]
        for depth in reversed(self.levels()):
            indices = np.flatnonzero(depths == depth)
            counts += np.bincount(table.parents[indices], counts[indices], len(counts))
        return counts.astype(np.int64)


def extend_context_hashes(contexts: np.ndarray, older_words: np.ndarray) -> np.ndarray:
    """Return the context hashes after prepending one word. The empty context hashes to zero."""
    return mix_hash64(contexts * GOLDEN_GAMMA + older_words)


def iter_context_batches(
    tokens: Tokens, positions: np.ndarray, max_depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(key, parent, depth)`` batches for non-empty contexts of the tokens at ``positions``."""
    parent_keys = np.zeros(len(positions), dtype=np.uint64)
    for depth in range(1, max_depth + 1):
        keys = tokens.extend(parent_keys, positions, depth)
        columns = (
            keys.view(np.int64),
            parent_keys.view(np.int64),
            np.full(len(positions), depth),
        )
        yield pa.record_batch(list(columns), ["key", "parent", "depth"])
        can_extend = tokens.before(positions, depth) != END_TOKEN_HASH
        positions = positions[can_extend]
        parent_keys = keys[can_extend]


def compress(values: np.ndarray) -> bytes:
    """Serialize an array as a dtype and length header followed by byte-shuffled zstd data."""
    if values.dtype.kind == "i" and np.array_equal(
        downcast := values.astype(np.int32), values
    ):
        values = downcast
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    header = struct.pack(_HEADER_FORMAT, values.dtype.str.encode(), len(values))
    return header + pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def expand(data: bytes) -> np.ndarray:
    """Deserialize an array written by ``compress``."""
    dtype_name, length = struct.unpack_from(_HEADER_FORMAT, data)
    dtype = np.dtype(dtype_name.decode())
    byte_planes = pa.decompress(
        data[struct.calcsize(_HEADER_FORMAT) :], length * dtype.itemsize, "zstd"
    )
    return (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(dtype.itemsize, length)
        .T.flatten()
        .view(dtype)
    )
