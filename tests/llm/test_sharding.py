import hashlib
import zlib
from fractions import Fraction

import pandas as pd
import pyarrow.parquet as pq

from ratewright.llm import jobs
from ratewright.llm.sharding import assign_shards, write_shards
from ratewright.sources.tables import create_small_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, to_sorted_rows

SCHEMA = "doc_id long, source string"
MIXTURE = {None: 40, "books": 120, "code": 301, "rare": 2, "web": 700}
ROWS = list(enumerate(source for source, n in MIXTURE.items() for _ in range(n)))


def reference_shard_assignments(n_shards, seed):
    ranked_rows = []
    for source_index, source in enumerate(MIXTURE):
        doc_ids = [doc_id for doc_id, doc_source in ROWS if doc_source == source]
        doc_ids.sort(
            key=lambda doc_id: hashlib.md5(f"{seed}:shard:{doc_id}".encode()).digest()
        )
        for rank, doc_id in enumerate(doc_ids):
            ranked_rows.append(
                (Fraction(2 * rank + 1, 2 * len(doc_ids)), source_index, doc_id, source)
            )
    shard_sizes = [len(range(shard, len(ROWS), n_shards)) for shard in range(n_shards)]
    positions = [
        (shard, slot) for shard, size in enumerate(shard_sizes) for slot in range(size)
    ]
    return [
        (*row[2:], *position)
        for row, position in zip(sorted(ranked_rows), positions, strict=True)
    ]


def test_shards_match_reference_interleaving_and_source_mixture(spark):
    assigned_df = assign_shards(
        create_small_table(spark, ROWS, SCHEMA).repartition(5), 7, seed=9
    )

    assert_same_rows(assigned_df, reference_shard_assignments(7, seed=9))
    assigned_pdf = assigned_df.fillna("none").toPandas()
    counts = pd.crosstab(assigned_pdf.shard, assigned_pdf.source)
    assert ((counts - counts.mean()).abs() < 2).all(axis=None)


def test_fewer_rows_than_shards_with_edge_case_ids_and_conflicting_columns(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, None)]
    docs_df = add_conflicting_columns(create_small_table(spark, rows, SCHEMA))

    assigned_df = assign_shards(docs_df, 16)

    assert_same_rows(assigned_df.select("doc_id", "source"), rows)
    assert to_sorted_rows(assigned_df.select("shard", "slot")) == [
        (shard, 0) for shard in range(4)
    ]
    first_row = assigned_df.first().asDict()
    assert all(
        first_row[name] == name
        for name in CONFLICTING_COLUMN_NAMES
        if name not in ("shard", "SLOT")
    )
    assert assign_shards(docs_df.limit(0), 16).isEmpty()


def test_parts_are_written_in_slot_order(spark, tmp_path):
    assigned_df = create_small_table(
        spark, reference_shard_assignments(2, 1), f"{SCHEMA}, shard int, slot long"
    )
    write_shards(
        assigned_df.repartition(3), str(tmp_path / "shards"), rows_per_file=200
    )
    parts = [
        pq.read_table(tmp_path / f"shards/shard=1/part={part}") for part in range(3)
    ]
    assert [slot for part in parts for slot in part["slot"].to_pylist()] == list(
        range(581)
    )


def test_manifest_lists_every_edge_case_document(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=[(*row, None, None, None) for row in EDGE_CASE_ROWS]
    )

    manifest_df = jobs.shard_manifest(spark, data_dir)

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows") for doc_id, data in encoded
    ]
    assert_same_rows(manifest_df.select(manifest_df.columns[:4]), expected)
    assert (
        sorted(n for _, n in manifest_df.groupBy("shard").count().collect())
        == [1] * 12 + [2] * 4
    )
