import math
import random
import struct
import zlib
from collections import Counter
from itertools import combinations

import pytest
from tokenizers import Tokenizer, normalizers

from ratewright.llm import jobs
from ratewright.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from ratewright.llm.tokenizing import supports_per_word_encoding, tokenize_into_pieces
from ratewright.sources.tables import create_small_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    read_rows,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows

CHUNK_SCHEMA = "doc_id long, piece int, length long"


def reference_packing(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        sequence = []
        for length in remaining.copy():
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(sequence) > 1:
            best_pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (Counter([*remaining, sequence.pop()]) - Counter(best_pair)).elements(),
                reverse=True,
            )
            sequence.extend(best_pair)
        yield sorted(sequence)


def reference_chunks(tokenizer_file, rows, max_tokens):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = token_ids[start : start + max_tokens]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def get_sequence_lengths(packed):
    """Return the sorted chunk lengths per sequence, asserting that the chunks are contiguous."""
    sequences = []
    for sequence_id, chunks in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence_id == len(sequences)
        assert list(chunks.offset) == list(chunks.length.cumsum() - chunks.length)
        sequences.append(sorted(chunks.length))
    return sequences


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    plan = best_two_fit(Counter([5, 4, 3, 3, 3, 2]), capacity=10)
    assert [sorted(length_counts.elements()) for length_counts, _ in plan] == [
        [2, 3, 5],
        [3, 3, 4],
    ]


def test_histogram_plan_matches_item_by_item_packing():
    rng = random.Random(2)
    for _ in range(300):
        capacity = rng.randint(1, 60)
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(1, 12))]
        lengths = rng.choices(sizes, k=rng.randrange(70))
        plan = best_two_fit(Counter(lengths), capacity)
        actual = [
            sorted(length_counts.elements())
            for length_counts, n in plan
            for _ in range(n)
        ]
        assert actual == list(reference_packing(lengths, capacity))


def test_plan_size_is_bounded_regardless_of_corpus_size():
    rng = random.Random(3)
    histogram = {length: rng.randrange(10**12 // length) for length in range(1, 513)}
    assert len(list(best_two_fit(histogram, 512))) < 3 * 512


def test_packing_edge_case_rows_matches_reference_and_preserves_columns(spark):
    rng = random.Random(4)
    rows = [(i, 0, rng.choice([30, rng.randint(1, 30)])) for i in range(150)]
    rows += [(None, None, 7), (1, 0, 4), (1, 0, 4)] * 3
    chunks = add_conflicting_columns(create_small_table(spark, rows, CHUNK_SCHEMA))

    packed = pack_pieces(chunks, 30)

    assert_same_rows(packed.select("doc_id", "piece", "length"), rows)
    packed_pdf = packed.toPandas()
    assert get_sequence_lengths(packed_pdf) == list(
        reference_packing([row[2] for row in rows], 30)
    )
    assert all(
        set(packed_pdf[name]) == {name}
        for name in CONFLICTING_COLUMN_NAMES
        if name != "sequence_id"
    )
    assert pack_pieces(chunks.limit(0), 30).isEmpty()


def test_rejects_chunks_with_invalid_lengths(spark):
    chunks = create_small_table(
        spark, [(1, 0, None), (2, 0, 0), (3, 0, 31), (4, 0, 30)], CHUNK_SCHEMA
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(chunks, 30)


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_full_text_encoding(spark, tokenizer_dir, name):
    rng = random.Random(5)
    alphabet = [
        *"aAsStd'.,!|<> \t\n\x1c\xa0ÉéßØ×İ\u0301 12漢",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(3000)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(random_texts)]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    actual = tokenize_into_pieces(
        docs, str(tokenizer_dir / name), max_tokens=201, end_id=0
    )
    assert to_sorted_rows(actual) == to_sorted_rows(
        reference_chunks(tokenizer_dir / name, rows, 201)
    )


def test_per_word_encoding_requires_known_tokenizer_pipeline(tokenizer_dir):
    names = jobs.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"
    word_config, byte_bpe_config = (
        (tokenizer_dir / name).read_text(encoding="utf-8") for name in names
    )
    assert supports_per_word_encoding(word_config)
    assert not supports_per_word_encoding(byte_bpe_config)


@pytest.mark.parametrize(
    "change", ["replacement", "token in a word", "token across words"]
)
def test_tokenization_respects_custom_normalizers_and_special_tokens(
    spark, tokenizer_dir, tmp_path, change
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.WORD_TOKENIZER_FILE))
    if change == "replacement":
        steps = [normalizers.Replace("new york", "newyork"), *tokenizer.normalizer]
        tokenizer.normalizer = normalizers.Sequence(steps)
    else:
        tokenizer.add_special_tokens(
            ["ork" if change == "token in a word" else "new york"]
        )
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    rows = [(1, "Snow in new york, and in New York!")]

    actual = tokenize_into_pieces(
        make_documents_df(spark, rows), path, max_tokens=64, end_id=0
    )

    assert to_sorted_rows(actual) == to_sorted_rows(reference_chunks(path, rows, 64))


def test_assembles_sequences_in_offset_order(spark):
    rows = [(7, b"late", 0, 2), (8, b"firstone", 0, 0), (9, b"solo", 1, 0)]
    packed = create_small_table(
        spark, rows, "doc_id long, ids binary, sequence_id long, offset long"
    )
    expected = [(0, [8, 7], [0, 2], b"firstonelate"), (1, [9], [0], b"solo")]
    assert to_sorted_rows(assemble_sequences(packed)) == expected


def test_packing_job_packs_all_tokens_with_near_optimal_sequence_count(
    spark, small_dir, tokenizer_dir
):
    packed = jobs.packed_pieces(spark, small_dir).toPandas()

    rows = read_rows(small_dir, "documents")[["doc_id", "text"]].itertuples(index=False)
    chunks = reference_chunks(tokenizer_dir / jobs.WORD_TOKENIZER_FILE, rows, 2048)
    expected = [
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in chunks
    ]
    assert_same_rows(packed.iloc[:, :5].itertuples(index=False), expected)
    sequences = get_sequence_lengths(packed)
    assert max(map(sum, sequences)) <= 2048
    assert len(sequences) <= math.ceil(packed.length.sum() / 2048) + 1
