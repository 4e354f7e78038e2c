"""Streaming tests for out-of-order input, duplicates, and failures between write and commit."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratewright.models.effects import fit_effects
from ratewright.plans import streams_sql
from ratewright.sources.keyed_table import KeyedTable
from ratewright.sources.tables import SCHEMAS, read_ratings
from ratewright.streaming import serving
from tests.support import (
    assert_same_rows,
    run_sql,
)


class FileStreamSource:
    """Parquet source that delivers rows in two randomized batches, overlapping for rating events."""

    def __init__(self, spark, base_dir, name, table):
        self._folder = Path(base_dir, name)
        self._folder.mkdir()
        shuffled = table.take(np.random.default_rng(6).permutation(len(table)))
        n_duplicates = len(table) // 10 if name == "rating_events" else 0
        self._pending = [
            shuffled[len(table) // 2 - n_duplicates :],
            shuffled[: len(table) // 2],
        ]
        self.stream = spark.readStream.schema(SCHEMAS[name]).parquet(str(self._folder))

    def deliver(self):
        pq.write_table(
            self._pending.pop(), self._folder / f"{len(self._pending)}.parquet"
        )


def run_with_crash_and_restart(monkeypatch, run_query, store, source, *args):
    """Fail the query after its first batch is written but before it is committed, then restart."""
    original_upsert = KeyedTable.upsert

    def upsert_and_fail(table, changes, **metadata):
        original_upsert(table, changes, **metadata)
        if "batch" in metadata:
            raise InterruptedError("stopped by the test")

    source.deliver()
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", upsert_and_fail)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_query(store, source.stream, *args)
    source.deliver()
    return run_query(store, source.stream, *args)


@pytest.fixture(scope="module")
def frozen(spark, odd_dir):
    return fit_effects(read_ratings(spark, odd_dir), 3).materialized()


def test_feedback_join_matches_across_restarts_in_any_arrival_order(
    spark, odd_dir, store, tmp_path
):
    requests, events = (
        FileStreamSource(spark, tmp_path, name, run_sql(odd_dir, f"FROM {name}"))
        for name in ("score_requests", "rating_events")
    )
    for _ in range(2):
        requests.deliver()
        events.deliver()
        joined_df = serving.join_feedback(store, requests.stream, events.stream)
    assert_same_rows(joined_df, run_sql(odd_dir, streams_sql.REQUESTS_WITH_FEEDBACK))


def test_predictions_are_written_exactly_once_when_batch_is_replayed(
    spark, odd_dir, store, tmp_path, frozen
):
    requests = FileStreamSource(
        spark, tmp_path, "score_requests", run_sql(odd_dir, "FROM score_requests")
    )
    requests.deliver()
    serving.serve_predictions(store, requests.stream, frozen)
    # Simulate a crash after the first batch is written but before it is committed.
    for commit_file in Path(store.folder, "checkpoints/predictions/commits").iterdir():
        commit_file.unlink()

    requests.deliver()
    predictions_df = serving.serve_predictions(store, requests.stream, frozen)
    assert_same_rows(predictions_df, run_sql(odd_dir, streams_sql.REQUEST_PREDICTIONS))


def test_later_requests_are_scored_without_rereading_model(
    spark, odd_dir, store, tmp_path, frozen
):
    with store.draft("saved_effects") as version:
        model = frozen.save(version)
    requests = FileStreamSource(
        spark, tmp_path, "score_requests", run_sql(odd_dir, "FROM score_requests")
    )
    requests.deliver()
    serving.serve_predictions(store, requests.stream, model)
    # Corrupt both copies of the model so that scanning either one would fail.
    for path in Path(store.folder).glob("*_effects/**/*.parquet"):
        path.write_bytes(b"unreadable")

    requests.deliver()
    predictions_df = serving.serve_predictions(store, requests.stream, model)
    assert_same_rows(predictions_df, run_sql(odd_dir, streams_sql.REQUEST_PREDICTIONS))
