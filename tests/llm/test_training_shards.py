import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from ratewright.llm import jobs
from ratewright.llm.tokenizing import TOKEN_ID_DTYPE
from ratewright.llm.training_shards import write_training_shards
from ratewright.sources.tables import create_small_table
from tests.llm.corpus import EDGE_CASE_ROWS, add_conflicting_columns, write_corpus
from tests.support import assert_same_rows

SCHEMA = "doc_id long, piece int, source string, length long, ids binary"


def count_packed_pieces(sequences):
    """Split the sequences at their offsets and count the occurrences of each ``(doc_id, ids)``."""
    counts = Counter()
    for row in sequences:
        ids = np.frombuffer(row["ids"], TOKEN_ID_DTYPE).tolist()
        spans = pairwise([*row["offsets"], len(ids)])
        counts.update(
            (doc_id, tuple(ids[start:end]))
            for doc_id, (start, end) in zip(row["doc_ids"], spans)
        )
    return counts


def test_shards_preserve_source_mixture_and_slot_order(spark, tmp_path):
    sources = [None] * 30 + ["books"] * 90 + ["web"] * 280
    tokens = {
        doc_id: np.full(1 + doc_id % 16, doc_id, TOKEN_ID_DTYPE)
        for doc_id in range(len(sources))
    }
    rows = [
        (doc_id, 0, sources[doc_id], len(ids), ids.tobytes())
        for doc_id, ids in tokens.items()
    ]
    pieces_df = add_conflicting_columns(
        create_small_table(spark, rows, SCHEMA)
    ).repartition(3)

    written_df = write_training_shards(
        pieces_df, str(tmp_path / "shards"), 16, 3, sequences_per_file=25
    )

    sequences = written_df.toArrow().to_pylist()
    assert count_packed_pieces(sequences) == Counter(
        (doc_id, tuple(ids)) for doc_id, ids in tokens.items()
    )
    assert all(row["source"] == sources[row["doc_ids"][0]] for row in sequences)
    sequences_pdf = pd.DataFrame(sequences).fillna({"source": "none"})
    counts = pd.crosstab(sequences_pdf.shard, sequences_pdf.source)
    assert ((counts - counts.mean()).abs() < 2).all(axis=None)
    for shard, n_sequences in counts.sum(axis=1).items():
        files = sorted(tmp_path.glob(f"shards/shard={shard}/part=*/*.parquet"))
        slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
        assert sum(slots, []) == list(range(n_sequences))
        assert max(map(len, slots)) == 25


def test_shard_files_preserve_all_tokens_of_edge_case_documents(
    spark, tmp_path, store, tokenizer_dir
):
    documents = [
        (*row, None, [None, "web"][i % 2], None) for i, row in enumerate(EDGE_CASE_ROWS)
    ]

    manifest_df = jobs.training_shards(
        spark, write_corpus(tmp_path, documents=documents), store.folder
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.WORD_TOKENIZER_FILE))
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        expected.update(
            (doc_id, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        )
    sequences = pq.read_table(
        store.current("training_shards").table_path("shards")
    ).to_pylist()
    assert count_packed_pieces(sequences) == expected
    digests = [
        (s["shard"], s["slot"], len(s["ids"]) // 4, zlib.crc32(s["ids"]))
        for s in sequences
    ]
    assert_same_rows(
        manifest_df.select("shard", "slot", "n_tokens", "ids_crc32"), digests
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert jobs.training_shards(spark, write_corpus(tmp_path)).isEmpty()
