import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from ratewright.llm import jobs
from ratewright.llm.piece_sampling import PieceVocabulary, decode_pieces, sample_pieces
from ratewright.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    prose,
    read_rows,
    make_documents_df,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return str(tokenizer_dir / jobs.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return PieceVocabulary.load(model_file)


def all_segmentations(text, piece_ids):
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if text[:length] in piece_ids:
            suffixes = all_segmentations(text[length:], piece_ids)
            yield from ((piece_ids[text[:length]], *suffix) for suffix in suffixes)


@pytest.mark.parametrize("alpha", [0.0, 0.2])
def test_segmentations_are_sampled_in_proportion_to_weight(spark, vocabulary, alpha):
    text, n_samples = "thé  ox", 30_000
    log_probs = vocabulary.log_probabilities
    piece_ids = {vocabulary.surfaces[piece_id]: piece_id for piece_id in log_probs}
    weights = {
        segmentation: math.exp(alpha * sum(map(log_probs.get, segmentation)))
        for segmentation in all_segmentations(f" {text}".encode(), piece_ids)
    }

    sampled_df = spark.range(n_samples).select(
        sample_pieces(lit(text), "id", vocabulary, alpha)
    )
    counts = Counter(map(tuple, sampled_df.toArrow()[0].to_pylist()))

    assert len(weights) > 20
    assert set(counts) <= set(weights)
    for segmentation, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert counts[segmentation] == pytest.approx(
            expected, abs=4 * math.sqrt(expected) + 3
        )


def test_text_round_trips_through_decode_pieces_and_sentencepiece(
    spark, vocabulary, model_file
):
    rng = random.Random(1)
    alphabet = "  ab\n\t▁é́漢𒀀🙂\x00<s>"
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(300)
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *enumerate(random_texts)])
    )

    encoded_df = docs_df.select(
        "text", sample_pieces("text", "doc_id", vocabulary).alias("ids")
    )
    rows = encoded_df.withColumn("decoded", decode_pieces("ids", vocabulary)).collect()

    processor = SentencePieceProcessor(model_file=model_file)
    assert len(rows) == len(EDGE_CASE_ROWS) + len(random_texts)
    for text, ids, decoded in rows:
        assert decoded == text
        assert ids is None if text is None else processor.decode(ids) == text
        assert bool(ids) == bool(text)
    assert encoded_df.limit(0).isEmpty()


def test_sampling_depends_only_on_text_key_and_seed(spark, vocabulary):
    def sample_ids(rows, n_partitions, seed):
        docs_df = make_documents_df(spark, rows).repartition(n_partitions)
        ids = sample_pieces("text", "doc_id", vocabulary, seed=seed)
        return dict(docs_df.select("doc_id", ids).collect())

    rows = [(None, prose(0)), *((i, prose(i // 2)) for i in range(20))]
    baseline = sample_ids(rows, 1, 1)
    subset = sample_ids(rows[::-2], 3, 1)
    reseeded = sample_ids(rows, 1, 2)

    assert subset.items() <= baseline.items()
    assert baseline[0] != baseline[1]
    assert all(baseline[key] != reseeded[key] for key in baseline)


def test_decode_handles_null_empty_special_and_out_of_range_ids(spark, vocabulary):
    letter_id = vocabulary.byte_ids[ord("a")]
    id_lists = [
        None,
        [],
        [1, letter_id, 2],
        [letter_id, None],
        [-1],
        [len(vocabulary.surfaces)],
    ]
    ids_df = create_small_table(spark, zip(id_lists), "ids array<int>").coalesce(1)
    decoded = ids_df.select(decode_pieces("ids", vocabulary)).collect()
    assert [text for (text,) in decoded] == [None, "", "a", None, None, None]


def test_job_segments_every_document_losslessly(spark, small_dir):
    result = jobs.sampled_segmentations(spark, small_dir).toArrow().to_pandas()
    assert sorted(result.doc_id) == sorted(read_rows(small_dir, "documents").doc_id)
    assert result.lossless.all()
    assert list(result.n_pieces) == [len(ids) for ids in result.ids]
