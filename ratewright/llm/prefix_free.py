"""Compute exact phrase counts using prefix-free parsing (Boucher et al., 2019).

A window of a few tokens slides over each text. Wherever its hash is divisible by a modulus, one
chunk ends and the next begins, overlapping on that window. Boundaries are content-defined, so a
passage is chunked the same way wherever it appears. The chunks are deduplicated into a dictionary
that records the frequency of each.

Phrases are then counted over the dictionary, weighted by frequency, so duplicate text is processed
once. A phrase belongs to the chunk in which it starts before the trailing window. The window is one
token shorter than the longest phrase, so each occurrence is fully contained in exactly one chunk.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rtrim

from ratewright.llm.kernels import iter_slices
from ratewright.llm.parcels import (
    Routing,
    group_by_bucket,
    representative_indices,
    pack_int_records,
    unpack_int_records,
)
from ratewright.operators.arrays import (
    GOLDEN_GAMMA,
    Batches,
    from_bytes,
    positions_in_runs,
    mix_hash64,
    to_bytes,
    to_lists,
)

# Delimiters that a phrase cannot span. In a chunk, each run collapses to a single ``BREAK_TOKEN``.
BREAK_CHARS = ".,;:!?\n\x0b\x0c\r"
BREAK_TOKEN = "."

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + "\t" + BREAK_CHARS).encode(),
    (string.ascii_lowercase + " " + BREAK_TOKEN * len(BREAK_CHARS)).encode(),
)


@dataclass(frozen=True)
class ParseSettings:
    """Tuning parameters that control how the work is split. They do not affect the counts.

    A chunk has about ``modulus`` tokens. A task counts phrases in ``block_bytes`` of chunks at a
    time, and merges at most about ``bucket_phrases`` partial counts at a time.
    """

    modulus: int = 32
    block_bytes: int = 4 << 20
    bucket_phrases: int = 1_000_000


def build_chunk_dictionary(texts_df: DataFrame, window: int, modulus: int) -> DataFrame:
    """Build ``(lang, chunk, n_words, frequency)`` rows from ``lang`` and binary ``text`` columns.

    A chunk's tokens are joined by spaces. ``n_words`` counts its words before the trailing window.
    """

    def parse_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                text_idx, chunks, n_words = _split_into_chunks(
                    batch["text"][row_slice], window, modulus
                )
                columns = batch["lang"][row_slice].take(text_idx), chunks, n_words
                yield pa.record_batch(list(columns), ["lang", "chunk", "n_words"])

    chunks_df = texts_df.mapInArrow(
        parse_batches, "lang string, chunk binary, n_words long"
    )
    return chunks_df.groupBy(*chunks_df.columns).agg(count("*").alias("frequency"))


def count_phrases(
    dictionary_df: DataFrame, window: int, min_count: int, settings: ParseSettings
) -> DataFrame:
    """Return ``(lang, phrase, length, count)`` for phrases of up to ``window + 1`` words.

    Phrases are shuffled as text and bucketed by a hash of the whole phrase, so counts are exact
    and common words do not cause skew. ``min_count`` is applied only to fully merged counts.
    """
    n_words = dictionary_df.agg(F.sum("n_words")).first()[0] or 1
    buckets_per_length = math.ceil(n_words / settings.bucket_phrases)

    def count_partition(batches: Batches) -> Batches:
        for block in _blocks(batches, settings.block_bytes):
            yield from _partial_counts(block, window, buckets_per_length)
        pa.default_memory_pool().release_unused()

    partial_counts_df = dictionary_df.drop("n_words").mapInArrow(
        count_partition, "bucket long, lang string, phrases binary, counts binary"
    )
    totals_df = group_by_bucket(
        partial_counts_df, buckets_per_length * (window + 1)
    ).applyInArrow(
        lambda table: _merge_partial_counts(
            table, table["bucket"][0].as_py() // buckets_per_length + 1, min_count
        ),
        "lang string, phrase binary, length long, count long",
    )
    return totals_df.withColumn("phrase", rtrim(col("phrase").cast("string")))


def _split_into_chunks(
    texts: pa.Array, window: int, modulus: int
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return each chunk's source text index, tokens and word count before the trailing window."""
    tokens, is_break, lengths = _tokenize(texts, window)
    token_hashes = window_hashes = _hash_tokens(tokens)
    for shift in range(1, window):
        window_hashes = mix_hash64(
            window_hashes * GOLDEN_GAMMA + np.roll(token_hashes, -shift)
        )
    ends = np.cumsum(lengths)
    is_chunk_start = window_hashes % np.uint64(modulus) == 0
    is_chunk_start[ends - lengths] = True
    is_chunk_start[(ends - 1)[:, None] - np.arange(window)] = False

    starts = np.flatnonzero(is_chunk_start)
    text_idx = np.searchsorted(ends, starts, side="right")
    stops = np.minimum(np.append(starts, len(tokens))[1:] + window, ends[text_idx])
    chunk_tokens = tokens.take(
        starts.repeat(stops - starts) + positions_in_runs(stops - starts)
    )
    word_offsets = np.append(0, np.cumsum(~is_break))
    chunks = pc.binary_join(to_lists(chunk_tokens, stops - starts), b" ")
    return text_idx, chunks, word_offsets[stops - window] - word_offsets[starts]


def _tokenize(texts: pa.Array, window: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return tokens, a break mask and per-text token counts. Each text ends in ``window`` breaks."""
    delimiter = BREAK_TOKEN.encode()
    normalized = (
        text.translate(_NORMALIZATION_TABLE) + delimiter for text in texts.to_pylist()
    )
    spaced = pa.array(
        [text.replace(delimiter, b" %b " % delimiter).strip() for text in normalized],
        pa.binary(),
    )
    token_lists = pc.ascii_split_whitespace(spaced.view(pa.string()))
    tokens = token_lists.flatten().view(pa.binary())
    ends = token_lists.offsets.to_numpy()[1:]
    is_break = pc.equal(tokens, delimiter).to_numpy(zero_copy_only=False)
    repeats = (~(is_break & np.roll(is_break, -1))).astype(np.int64)
    repeats[ends - 1] = window
    indices = np.arange(len(tokens)).repeat(repeats)
    return (
        tokens.take(indices),
        is_break[indices],
        np.diff(np.cumsum(repeats)[ends - 1], prepend=0),
    )


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Compute a fast hash of non-empty byte strings.

    Collisions are harmless because the hash only determines chunk boundaries and buckets.
    """
    data = from_bytes(tokens, np.uint8)
    lengths = pc.binary_length(tokens).to_numpy()
    starts = np.cumsum(lengths) - lengths
    prev_bytes = np.roll(data, 1).astype(np.uint16)
    prev_bytes[starts] = 0
    bigram_hashes = mix_hash64(np.arange(1, 2**16 + 1, dtype=np.uint64)).astype(
        np.uint32
    )
    sums = np.add.reduceat(
        bigram_hashes.take(prev_bytes << 8 | data), starts, dtype=np.uint32
    )
    return mix_hash64(sums.astype(np.uint64))


def _blocks(batches: Batches, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rebatch dictionary rows into blocks with about ``block_bytes`` of chunk data each."""
    pending, n_bytes = [], 0
    for batch in batches:
        for row_slice in iter_slices(batch["chunk"], max(block_bytes // 4, 1)):
            pending.append(batch[row_slice])
            n_bytes += pending[-1]["chunk"].total_values_length
            if n_bytes >= block_bytes:
                yield pa.concat_batches(pending)
                pending, n_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _partial_counts(
    block: pa.RecordBatch, window: int, buckets_per_length: int
) -> Batches:
    """Yield a block's distinct phrases and weighted counts, one packed row per language and bucket."""
    token_lists = pc.ascii_split_whitespace(block["chunk"].view(pa.string()))
    lengths = token_lists.value_lengths().to_numpy()
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    langs = block["lang"].dictionary_encode()
    words = pc.binary_join_element_wise(encoded.dictionary, "", " ").view(pa.binary())
    is_word = pc.not_equal(encoded.dictionary, BREAK_TOKEN).to_numpy(
        zero_copy_only=False
    )[codes]
    weights = block["frequency"].to_numpy().astype(float).repeat(lengths)
    lang_codes = langs.indices.to_numpy().astype(np.int64).repeat(lengths)
    word_hashes = _hash_tokens(words)

    positions = np.flatnonzero(
        positions_in_runs(lengths) < (lengths - window).repeat(lengths)
    )
    phrase_ids = lang_codes[positions]
    for offset in range(window + 1):
        extendable = np.flatnonzero(is_word[positions + offset])
        positions = positions[extendable]
        phrase_ids, uniques = pd.factorize(
            phrase_ids[extendable] * len(words) + codes[positions + offset]
        )
        starts = positions[representative_indices(phrase_ids, len(uniques))]
        word_codes = codes[starts[:, None] + np.arange(offset + 1)]
        phrase_hashes = np.zeros(len(starts), np.uint64)
        for column in word_codes.T:
            phrase_hashes = mix_hash64(
                phrase_hashes * GOLDEN_GAMMA + word_hashes[column]
            )
        routing_keys = lang_codes[starts] * buckets_per_length + (
            phrase_hashes % np.uint64(buckets_per_length)
        ).astype(np.int64)
        order, routing_keys, sizes = Routing.of(routing_keys)
        grouped_words = to_lists(
            words.take(word_codes.take(order, axis=0).ravel()), sizes * (offset + 1)
        )
        counts = np.bincount(phrase_ids, weights[positions]).astype(np.int64)
        yield pa.record_batch(
            {
                "bucket": offset * buckets_per_length
                + routing_keys % buckets_per_length,
                "lang": langs.dictionary.take(routing_keys // buckets_per_length),
                "phrases": pc.binary_join(grouped_words, b""),
                "counts": pack_int_records(counts[order], sizes),
            }
        )


def _merge_partial_counts(partials: pa.Table, length: int, min_count: int) -> pa.Table:
    """Sum a bucket's partial counts. Every word in the packed phrases is space-terminated."""
    (counts,), sizes = unpack_int_records(partials["counts"], 1)
    data = from_bytes(partials["phrases"], np.uint8)
    ends = np.flatnonzero(data == ord(" "))[length - 1 :: length]
    phrases = to_bytes(data, np.diff(ends, prepend=-1)).dictionary_encode()
    codes = phrases.indices.to_numpy()
    # Prefilter: a phrase below min_count across all languages is also below it in each language.
    candidates = np.flatnonzero((np.bincount(codes, counts) >= min_count)[codes])
    columns = {
        "lang": partials["lang"].take(np.arange(len(sizes)).repeat(sizes)[candidates]),
        "code": codes[candidates],
        "count": counts[candidates],
    }
    by_phrase = pa.table(columns).group_by(["lang", "code"], use_threads=False)
    sums = by_phrase.aggregate([("count", "sum")])
    sums = sums.filter(sums["count_sum"].to_numpy() >= min_count)
    return pa.table(
        {
            "lang": sums["lang"],
            "phrase": phrases.dictionary.take(sums["code"]),
            "length": np.full(len(sums), length),
            "count": sums["count_sum"],
        }
    )
