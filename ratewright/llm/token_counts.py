"""Exact token counts for texts of any length, using overlap resynchronisation.

A long text is split into chunks that are distributed across the cluster. Each chunk is encoded
with a small overlap into both of its neighbours. An encoding can be wrong near a split point, but
it quickly resynchronises. Adjacent chunks are therefore spliced at a token boundary in their
overlap that appears in both encodings and that the tokenizer proves stable, and the tokens past
that boundary are subtracted from each chunk's count.

If an overlap has no such boundary, for example inside a very long word, it is widened and only its
two chunks are re-encoded. If the overlap grows too large for its chunks, they are merged.
"""

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    every,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    length,
    lit,
    make_valid_utf8,
    map_keys,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from ratewright.llm.boundaries import BoundaryTokenizer, make_tokenizer_loader
from ratewright.llm.frames import let
from ratewright.llm.kernels import Kernel, sliced_udf, utf8_bytes
from ratewright.operators.joins import union_all
from ratewright.session import get_shuffle_partitions
from ratewright.sources.workspace import materialize

_OVERLAP_GROWTH_FACTOR = 4

# ``head`` maps each stable boundary in a chunk's leading overlap, as a byte offset into the full
# text, to the number of chunk tokens before it. ``tail`` maps each one in the trailing overlap to
# the number of tokens after it.
_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())
_ENCODING_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "head": _BOUNDARIES_TYPE, "tail": _BOUNDARIES_TYPE}
)

# A chunk covers the bytes from ``start`` to ``stop``, plus overlaps of ``before`` and ``after`` bytes.
_CHUNK_FIELDS = ("start", "stop", "before", "after")


@dataclass(frozen=True)
class ChunkSettings:
    """Chunk size and initial overlap with each neighbour, in bytes. Neither affects token counts."""

    chunk_bytes: int = 32_768
    overlap_bytes: int = 128

    def __post_init__(self) -> None:
        if not 0 < 2 * self.overlap_bytes <= self.chunk_bytes:
            raise ValueError(f"a chunk must have room for two overlaps: {self}")


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunking: ChunkSettings = ChunkSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_bytes``, ``n_tokens`` and ``n_chunks`` (number of chunks spliced).

    ``n_tokens`` matches tokenizing the whole text without special tokens, truncation or padding.
    ``tokenizer_file`` is a ``tokenizers`` .json or a SentencePiece .model file, and only needs to
    exist on the submitting machine.

    Null text is treated as empty, and invalid UTF-8 is decoded as replacement characters. Duplicate
    rows and rows with null ids are preserved, and other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    encode = _make_encoder_udf(make_tokenizer_loader(tokenizer_file))
    text = col("text")
    input_df = docs.select(
        col(id_col).alias("id"),
        length(utf8_bytes(text_col)).cast("long").alias("n_bytes"),
        utf8_bytes(make_valid_utf8(text_col)).alias("text"),
    )
    # Texts that fit in one chunk are encoded in their input partition, without a shuffle.
    needs_chunking = length(text) > chunking.chunk_bytes
    zero_bounds = [lit(0)] * len(_CHUNK_FIELDS)
    local_encoding = encode(
        when(needs_chunking, lit(b"")).otherwise(text), *zero_bounds
    )
    texts = input_df.withColumns(
        {"n_tokens": local_encoding["n_tokens"], "text": when(needs_chunking, text)}
    )
    texts = materialize(texts.withColumn("key", monotonically_increasing_id()))

    short_counts = texts.where(isnull("text")).withColumn(
        "n_chunks", lit(1).cast("long")
    )
    long_texts = texts.where(isnotnull("text")).drop("n_tokens")
    long_counts = long_texts.join(
        _count_chunked_tokens(long_texts.select("key", "text"), encode, chunking), "key"
    )
    columns = col("id").alias(id_col), "n_bytes", "n_tokens", "n_chunks"
    return short_counts.unionByName(long_counts).select(*columns)


def _count_chunked_tokens(
    texts: DataFrame, encode: Callable[..., Column], chunking: ChunkSettings
) -> DataFrame:
    """Return ``(key, n_tokens, n_chunks)``, retrying each text until all its chunks are spliced."""
    chunks = _encode_chunks(
        texts.withColumn("chunks", _initial_chunks(chunking)), encode
    )
    finished = []
    while True:
        spliced = materialize(_splice_chunks(chunks), free_shuffles=True)
        finished.append(spliced.where("is_finished"))
        if (unfinished := spliced.where("NOT is_finished")).isEmpty():
            break
        widened = _widen(unfinished, chunking)
        stale_chunks = collect_list(struct(*_CHUNK_FIELDS)).alias("chunks")
        pending = texts.join(
            widened.where("encoding IS NULL").groupBy("key").agg(stale_chunks), "key"
        )
        chunks = _encode_chunks(pending, encode).unionByName(
            widened.dropna(subset="encoding")
        )
    n_tokens = F.sum(col("encoding.n_tokens") - col("surplus")).alias("n_tokens")
    return (
        union_all(finished).groupBy("key").agg(n_tokens, count("*").alias("n_chunks"))
    )


def _initial_chunks(chunking: ChunkSettings) -> Column:
    def build_chunks(n_bytes: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            stop = least(start + chunking.chunk_bytes, n_bytes)
            has_neighbours = start > 0, stop < n_bytes
            values = (
                start,
                stop,
                *(
                    flag.cast("long") * chunking.overlap_bytes
                    for flag in has_neighbours
                ),
            )
            return struct(
                *(value.alias(name) for name, value in zip(_CHUNK_FIELDS, values))
            )

        return transform(
            sequence(lit(0), n_bytes - 1, lit(chunking.chunk_bytes)), build_chunk
        )

    return let(length("text").cast("long"), build_chunks)


def _encode_chunks(texts: DataFrame, encode: Callable[..., Column]) -> DataFrame:
    """Explode each text's ``chunks`` into one row per chunk and compute its ``encoding``."""

    def extract_windows(text: Column) -> Column:
        def with_window(chunk: Column) -> Column:
            window_start = chunk["start"] - chunk["before"]
            window_stop = chunk["stop"] + chunk["after"]
            return chunk.withField(
                "window", substring(text, window_start + 1, window_stop - window_start)
            )

        return transform("chunks", with_window)

    windows = texts.select("key", inline(let(col("text"), extract_windows)))
    repartitioned = windows.repartition(
        get_shuffle_partitions(texts.sparkSession), "key", "start"
    )
    return repartitioned.select(
        "key", *_CHUNK_FIELDS, encode("window", *_CHUNK_FIELDS).alias("encoding")
    )


def _splice_chunks(chunks: DataFrame) -> DataFrame:
    """Add ``surplus``, the excess token count in each chunk's leading overlap (null if splicing fails)."""
    ordered_window = Window.partitionBy("key").orderBy("start")
    head = col("encoding.head")
    previous_tail = col("earlier_tail")
    splice_point = array_min(array_intersect(map_keys(previous_tail), map_keys(head)))
    surplus = when(col("start") == 0, 0).otherwise(
        previous_tail[splice_point] + head[splice_point]
    )
    return (
        chunks.withColumn("earlier_tail", lag("encoding.tail").over(ordered_window))
        .withColumn("surplus", surplus)
        .withColumn(
            "is_finished", every(isnotnull("surplus")).over(Window.partitionBy("key"))
        )
        .drop("earlier_tail")
    )


def _widen(spliced: DataFrame, chunking: ChunkSettings) -> DataFrame:
    """Widen the overlaps where splicing failed, and set the encoding of changed chunks to null."""
    ordered_window = Window.partitionBy("key").orderBy("start")
    text_window = Window.partitionBy("key")
    before = when(isnull("surplus"), col("before") * _OVERLAP_GROWTH_FACTOR).otherwise(
        col("before")
    )
    widened = spliced.withColumns(
        {
            "earlier": struct(*_CHUNK_FIELDS),
            "before": before,
            "end": F.max("stop").over(text_window),
        }
    )
    chunks = widened.where(2 * col("before") <= chunking.chunk_bytes).withColumns(
        {
            "stop": coalesce(lead("start").over(ordered_window), "end"),
            "after": lead("before", default=0).over(ordered_window),
        }
    )
    encoding = when(struct(*_CHUNK_FIELDS) == col("earlier"), col("encoding"))
    return chunks.select("key", *_CHUNK_FIELDS, encoding.alias("encoding"))


def _make_encoder_udf(
    load_tokenizer: Callable[[], BoundaryTokenizer],
) -> Callable[..., Column]:
    """Build a UDF that encodes a chunk, given its bytes (including overlaps) and its bounds."""

    def make_kernel() -> Kernel:
        tokenizer = load_tokenizer()

        def encode_batch(*columns: pa.Array) -> pa.Array:
            chunks = zip(*(column.to_pylist() for column in columns))
            return pa.array(
                [_encode_chunk(tokenizer, *chunk) for chunk in chunks], _ENCODING_TYPE
            )

        return encode_batch

    return sliced_udf(make_kernel, from_arrow_type(_ENCODING_TYPE).simpleString())


def _encode_chunk(
    tokenizer: BoundaryTokenizer,
    window: bytes,
    start: int,
    stop: int,
    before: int,
    after: int,
) -> tuple[int, list[tuple[int, int]], list[tuple[int, int]]]:
    if not (before or after):
        return tokenizer.count(window), [], []
    # Splitting on byte offsets may leave a partial UTF-8 character at either end.
    trimmed = window.lstrip(bytes(range(0x80, 0xC0)))
    offset = start - before + len(window) - len(trimmed)
    encoding = tokenizer.encode(trimmed.decode(errors="ignore").encode())
    token_indices = range(1, encoding.n_tokens)

    def find_stable_boundaries(split_point: int, overlap: int) -> dict[int, int]:
        bounds = (
            split_point - offset - overlap + tokenizer.guard,
            split_point - offset + overlap - tokenizer.guard,
        )
        lo, hi = (
            bisect_left(token_indices, bound, key=encoding.start_of) for bound in bounds
        )
        candidates = token_indices[lo:hi]
        return {
            offset + encoding.start_of(i): i
            for i in candidates
            if encoding.is_stable(i)
        }

    tail = [
        (boundary, encoding.n_tokens - i)
        for boundary, i in find_stable_boundaries(stop, after).items()
    ]
    return encoding.n_tokens, list(find_stable_boundaries(start, before).items()), tail
