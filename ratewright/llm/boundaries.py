"""Tokenizer wrappers that identify token boundaries where encodings can safely be spliced.

At such a stable boundary the tokenizer's model carries no context over, so the tokens on one side
cannot depend on the text on the other. Each wrapper derives this from its tokenizer's structure.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import Protocol

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Within this many bytes of a split point, normalization may differ from that of the full text.
_NORMALIZER_CONTEXT_SIZE = 16


@dataclass(frozen=True)
class Encoding:
    """Each token's starting byte offset, and whether the boundary before it is stable."""

    n_tokens: int
    start_of: Callable[[int], int]
    is_stable: Callable[[int], bool]


class BoundaryTokenizer(Protocol):
    """A tokenizer that adds no special tokens. Unreliable within ``guard`` bytes of a split."""

    guard: int

    def count(self, text: bytes) -> int:
        """Return only the token count, which is much faster than computing offsets."""

    def encode(self, text: bytes) -> Encoding:
        """Tokenize the text and return its token offsets."""


def make_tokenizer_loader(tokenizer_file: str) -> Callable[[], BoundaryTokenizer]:
    """Return a picklable loader for a ``tokenizers`` .json or SentencePiece .model file."""
    path = Path(tokenizer_file)
    classes_by_suffix = {
        ".json": HuggingFaceBoundaryTokenizer,
        ".model": SentencePieceBoundaryTokenizer,
    }
    if path.suffix not in classes_by_suffix:
        raise ValueError(f"{path.name} is neither a .json nor a .model tokenizer")
    return partial(classes_by_suffix[path.suffix], path.read_bytes())


class SentencePieceBoundaryTokenizer:
    """SentencePiece wrapper. A boundary is stable if no piece contains the bigram that spans it.

    No merge or lattice path can then cross the boundary, regardless of the surrounding text.
    """

    guard = _NORMALIZER_CONTEXT_SIZE

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        non_text_checks = processor.is_byte, processor.is_unknown, processor.is_control
        self._pieces = [
            (
                ""
                if any(check(piece_id) for check in non_text_checks)
                else processor.id_to_piece(piece_id)
            )
            for piece_id in range(len(processor))
        ]
        self._joined = {bigram for piece in self._pieces for bigram in pairwise(piece)}

    def count(self, text: bytes) -> int:
        """Return the token count."""
        return len(self._processor.encode(text, return_type="numpy"))

    def encode(self, text: bytes) -> Encoding:
        """Tokenize the text and return its token offsets."""
        encoded = self._processor.encode(text, return_type="offset_mapping")
        ids, spans = encoded["ids"], encoded["offsets"]

        def is_stable(index: int) -> bool:
            # When one character yields several tokens, all but the last have an empty span.
            start, stop = spans[index - 1]
            bigram = self._pieces[ids[index - 1]][-1:], self._pieces[ids[index]][:1]
            return start < stop and bigram not in self._joined

        return Encoding(len(ids), lambda index: spans[index][0], is_stable)


class HuggingFaceBoundaryTokenizer:
    """``tokenizers`` wrapper. The model encodes each word separately, so word starts are stable.

    The exception is a word whose predecessor ends in whitespace, because how a run of whitespace
    is split can depend on where the run ends.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Without special tokens, the post-processor would only trim the offsets.
        self._tokenizer.post_processor = None
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        max_added_bytes = max(
            (len(token.content.encode()) for token in added_tokens), default=0
        )
        self.guard = _NORMALIZER_CONTEXT_SIZE + max_added_bytes

    def count(self, text: bytes) -> int:
        """Return the token count."""
        return len(
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0]
        )

    def encode(self, text: bytes) -> Encoding:
        """Tokenize the text and return its token offsets."""
        decoded = text.decode()
        encoded = self._tokenizer.encode(decoded, add_special_tokens=False)
        word_ids = encoded.word_ids
        spans = encoded.offsets
        byte_offsets = np.flatnonzero(
            np.frombuffer(text + b" ", np.uint8) & 0xC0 != 0x80
        )

        def is_stable(index: int) -> bool:
            (_, stop), (start, _) = spans[index - 1 : index + 1]
            is_new_word = word_ids[index] != word_ids[index - 1] and stop <= start
            return is_new_word and not decoded[stop - 1].isspace()

        return Encoding(
            len(word_ids), lambda index: int(byte_offsets[spans[index][0]]), is_stable
        )
