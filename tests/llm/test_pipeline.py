import pytest
from pyspark import TaskContext

import corpus_pipeline
from ratewright.llm.jobs import read_corpus_table
from ratewright.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    read_rows,
    make_documents_df,
    add_conflicting_columns,
    write_corpus,
)
from tests.llm.test_packing import get_sequence_lengths
from tests.llm.test_simhash import reference_duplicate_groups
from tests.support import assert_same_rows


def test_pipeline_filters_deduplicates_and_packs_documents(spark, medium_dir, store):
    pieces = corpus_pipeline.run(spark, medium_dir, store.folder).toArrow().to_pandas()

    docs = read_rows(medium_dir, "documents")
    labels = read_rows(medium_dir, "labels")
    non_toxic, high_quality, deduplicated = (
        store.read(name).toArrow().to_pandas()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    for before, after in [
        (docs, non_toxic),
        (non_toxic, high_quality),
        (high_quality, deduplicated),
    ]:
        assert list(after.columns) == list(docs.columns)
        assert len(after.merge(before)) == len(after) < len(before)

    retention_rate = labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    assert retention_rate[0] >= 0.99
    assert retention_rate[1] <= 0.2
    labels = labels[labels.doc_id.isin(non_toxic.doc_id)]
    retention_rate = (
        labels.doc_id.isin(high_quality.doc_id).groupby(labels.quality).mean()
    )
    assert retention_rate[1] >= 0.98
    assert retention_rate[0] <= 0.05

    groups = reference_duplicate_groups(
        list(zip(high_quality.doc_id, high_quality.text))
    )
    assert (
        set(deduplicated.doc_id)
        == {min_doc_id for _, _, min_doc_id, _ in groups}
        == set(pieces.doc_id)
    )
    assert max(map(sum, get_sequence_lengths(pieces))) <= 2048
    assert list(4 * pieces.length) == [len(ids) for ids in pieces.ids]
    ids_by_sequence = (
        pieces.sort_values("offset").groupby("sequence_id").ids.agg(b"".join)
    )
    assert_same_rows(
        store.read("sequences").select("sequence_id", "ids"),
        list(ids_by_sequence.items()),
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["no rows", "odd rows"])
def test_pipeline_without_labels_drops_only_near_duplicates(spark, tmp_path, rows):
    data_dir = write_corpus(
        tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    first_pieces_df = corpus_pipeline.run(spark, data_dir).where("piece = 0")
    assert first_pieces_df.count() == len(
        {fingerprint for _, fingerprint, _, _ in reference_duplicate_groups(rows)}
    )


def fail_first_attempt(df, marker_path):
    """Pass rows through unchanged, failing each task's first attempt after it yields all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            marker_path.touch()
            raise OSError("made up for the test: the task was lost")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_is_unaffected_by_task_retries_and_conflicting_columns(
    spark, small_dir, tmp_path, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    sample_df = read_corpus_table(spark, small_dir).select("doc_id", "text")
    docs_df = materialize(
        sample_df.union(make_documents_df(spark, EDGE_CASE_ROWS)).repartition(2)
    )
    flaky_df = add_conflicting_columns(fail_first_attempt(docs_df, tmp_path / "failed"))

    actual_df, expected_df = (stage(spark, df, small_dir) for df in (flaky_df, docs_df))

    assert_same_rows(
        actual_df,
        expected_df if name == "packing" else add_conflicting_columns(expected_df),
    )
    assert (tmp_path / "failed").exists()
