"""Tokenize documents and split the token ids into pieces that fit a model's context window."""

import json
import os
import string
import struct
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, make_valid_utf8, posexplode
from tokenizers import Tokenizer

from ratewright.llm.kernels import Kernel, sliced_udf, utf8_bytes

# Token ids are stored as little-endian uint32, the format that trainers memory-map from disk.
TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 4 << 20
_MAX_CACHE_ENTRIES = 1_000_000
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

# JSON config of the normalizers and pre-tokenizers of a tokenizer that ignores case and whitespace
# and splits punctuation from words. With this pipeline, no token spans two words.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Maps a string array to a binary array holding each string's packed token ids.
Encoder = Callable[[pa.Array], pa.Array]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it every ``max_tokens`` tokens.

    Returns the id, ``piece`` (0-based), ``start`` (the piece's token offset in the document),
    ``length`` and ``ids`` (packed ``TOKEN_ID_DTYPE`` values). A null or empty text yields one piece
    containing only ``end_id``. Each row is a separate document regardless of its id. Other columns
    are ignored.

    ``tokenizer_file`` is a ``tokenizers`` JSON file. Its contents are serialized with the tasks, so
    it only needs to exist on the submitting machine.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    end_token = _ids_to_bytes([end_id])
    piece_bytes = max_tokens * TOKEN_ID_DTYPE.itemsize
    per_word = supports_per_word_encoding(tokenizer_json)

    def make_kernel() -> Kernel:
        encode = _build_encoder(tokenizer_json, per_word)

        def tokenize_and_split(texts: pa.Array) -> pa.Array:
            documents = (
                ids + end_token for ids in encode(texts.view(pa.string())).to_pylist()
            )
            pieces = [
                [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
                for ids in documents
            ]
            return pa.array(pieces, pa.list_(pa.binary()))

        return tokenize_and_split

    text = utf8_bytes(make_valid_utf8(text_col))
    pieces = sliced_udf(make_kernel, "array<binary>", _SLICE_BYTES)(text)
    tokenized_df = docs.select(id_col, pieces.alias("pieces"))
    return tokenized_df.select(
        id_col, posexplode("pieces").alias("piece", "ids")
    ).select(
        id_col,
        "piece",
        (col("piece").cast("long") * max_tokens).alias("start"),
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def supports_per_word_encoding(tokenizer_json: str) -> bool:
    """Return whether a tokenizer's config guarantees that words can be encoded independently.

    Its normalizers and pre-tokenizers must match the known pipeline, and its model must be
    deterministic. Added tokens are matched before that pipeline runs, so none may span two words or
    occur inside a plain word. Other tokenizers must encode whole texts.
    """
    config = json.loads(tokenizer_json)

    def is_safe_added_token(token: dict) -> bool:
        content = token["content"]
        is_plain_word = not content.lstrip(_LATIN_LETTERS).rstrip(string.punctuation)
        return not (
            token["normalized"] or is_plain_word or any(map(str.isspace, content))
        )

    return (
        (config.get("normalizer") or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config.get("pre_tokenizer") or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(map(is_safe_added_token, config.get("added_tokens", [])))
    )


def _build_encoder(tokenizer_json: str, per_word: bool) -> Encoder:
    # Spark already runs one task per core, so extra threads would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _CachingWordEncoder(tokenizer) if per_word else partial(_encode_each, tokenizer)
    )


class _CachingWordEncoder:
    """Encoder for tokenizers that ignore case and whitespace and split punctuation from words.

    Most tokenization time would be spent on repeated words, so each distinct word is encoded once.
    A plain word is a run of Latin letters followed by a run of punctuation. Each run is a single
    pre-token, so it is passed directly to the tokenizer's model after applying the same character
    mapping as the normalizer and pre-tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._spelling = {}
        for character in _LATIN_LETTERS + string.punctuation:
            normalized = tokenizer.normalizer.normalize_str(character)
            pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            self._spelling[ord(character)] = "".join(
                pre_token for pre_token, _ in pre_tokens
            )
        self._runs = pa.array([""])
        self._ids = pa.array([b""])

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        ids = _encode_distinct(self._encode_words, words.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        letters = pc.ascii_rtrim(words, string.punctuation)
        punctuation = pc.utf8_ltrim(words, _LATIN_LETTERS)
        combined_length = pc.add(
            pc.binary_length(letters), pc.binary_length(punctuation)
        )
        needs_fallback = pc.not_equal(combined_length, pc.binary_length(words))
        runs = pa.concat_arrays(
            [pc.if_else(needs_fallback, "", run) for run in (letters, punctuation)]
        )
        run_ids = _encode_distinct(self._encode_runs, pc.utf8_lower(runs))
        plain_ids = pc.binary_join_element_wise(
            run_ids[: len(words)], run_ids[len(words) :], b""
        )
        fallback_ids = _encode_each(self._tokenizer, words.filter(needs_fallback))
        return pc.replace_with_mask(plain_ids, needs_fallback, fallback_ids)

    def _encode_runs(self, runs: pa.Array) -> pa.Array:
        cached_ids = self._ids.take(pc.index_in(runs, self._runs))
        new_runs = runs.filter(cached_ids.is_null())
        tokenize = self._tokenizer.model.tokenize
        normalized = (
            run.translate(self._spelling)
            for run in new_runs.to_numpy(zero_copy_only=False)
        )
        encoded = [
            _ids_to_bytes([token.id for token in tokenize(run)]) for run in normalized
        ]
        new_ids = pa.array(encoded, pa.binary())
        if len(self._runs) < _MAX_CACHE_ENTRIES:
            self._runs = pa.concat_arrays([self._runs, new_runs])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)


def _encode_distinct(encode: Encoder, strings: pa.Array) -> pa.Array:
    dictionary_array = strings.dictionary_encode()
    return encode(dictionary_array.dictionary).take(dictionary_array.indices)


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    return pa.array(
        [_ids_to_bytes(encode([text])[0].ids) for text in texts.to_pylist()],
        pa.binary(),
    )


def _ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
