from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ratewright.session import run_concurrently
from ratewright.sources import files, workspace
from ratewright.sources.keyed_table import KeyedTable
from ratewright.sources.store import MAIN_TABLE
from ratewright.sources.tables import create_small_table
from tests.support import to_sorted_rows

SCHEMA = "key bigint, value string"


def test_aborted_draft_is_not_visible_or_overwritten(spark, store):
    store.publish("numbers", spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.draft("numbers") as aborted_draft:
        aborted_draft.write(MAIN_TABLE, spark.range(2))
        raise KeyboardInterrupt
    assert store.read("numbers").count() == 1

    store.publish("numbers", spark.range(3))
    assert store.read("numbers").count() == 3
    assert store.current("numbers").number == aborted_draft.number + 1


def test_reading_unpublished_result_raises(store):
    assert store.latest("nothing") is None
    with pytest.raises(FileNotFoundError):
        store.read("nothing")


def test_stage_reruns_only_when_inputs_change(store):
    built_versions = []
    for inputs in [("a", 1), ("a", 1), ("a", 2)]:
        store.once(
            "stage", inputs, lambda version: built_versions.append(version.number)
        )
    assert built_versions == [1, 2]


def test_manifest_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "note.json")
    files.write_json(spark, path, {"title": "Café"})
    with pytest.raises(FileExistsError):
        files.write_json(spark, path, {})
    assert files.read_json(spark, path) == {"title": "Café"}


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    (tmp_path / "a.dat").write_text("1")
    original_fingerprint = files.compute_fingerprint(spark, str(tmp_path))
    assert files.compute_fingerprint(spark, str(tmp_path)) == original_fingerprint
    (tmp_path / "b.dat").write_text("1")
    assert files.compute_fingerprint(spark, str(tmp_path)) != original_fingerprint


def test_upserts_survive_compaction_and_reopening(spark, store):
    def open_table():
        return KeyedTable(store, "table", SCHEMA, ["key"], max_layers=2)

    assert open_table().read().isEmpty()
    for changes in [[(1, "a"), (2, "a")], [(2, None)], [(3, "c")], [(1, "d")]]:
        open_table().upsert(create_small_table(spark, changes, SCHEMA))

    assert [layer["number"] for layer in open_table().notes["layers"]] == [3, 4]
    assert to_sorted_rows(open_table().read()) == [(1, "d"), (2, None), (3, "c")]
    assert to_sorted_rows(
        open_table().read(only=create_small_table(spark, [(1, "")] * 2, SCHEMA))
    ) == [(1, "d")]


def test_small_batches_avoid_full_table_rewrite_and_scan(spark, store):
    table = KeyedTable(
        store, "table", SCHEMA, ["key"], max_layers=3, rows_per_bucket=100
    )
    table.upsert(spark.range(1500).selectExpr("id AS key", "'old' AS value"))
    for key in range(5):
        table.upsert(create_small_table(spark, [(key, "new")], SCHEMA))

    assert table.notes["layers"][0] == {"number": 1, "n_rows": 1500, "n_buckets": 16}
    filtered_df = table.read(only=create_small_table(spark, [(3,), (700,)], "key int"))
    assert to_sorted_rows(filtered_df) == [(3, "new"), (700, "old")]
    assert sum("/v000001/" in path for path in filtered_df.inputFiles()) <= 2
    assert to_sorted_rows(table.read().groupBy("value").count()) == [
        ("new", 5),
        ("old", 1495),
    ]


def test_late_upsert_does_not_overwrite_newer_row(spark, store):
    table = KeyedTable(store, "table", SCHEMA, ["key"], newest_by=["value"])
    for value in "ba":
        table.upsert(create_small_table(spark, [(1, value)], SCHEMA))
    assert to_sorted_rows(table.read()) == [(1, "b")]


def test_checkpointer_uses_configured_dir_and_deletes_old_checkpoints(spark):
    checkpointer = workspace.IterationCheckpointer(spark)
    first_df = checkpointer.save(spark.range(3))
    first_file = Path(urlparse(first_df.inputFiles()[0]).path)
    assert first_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))

    assert checkpointer.save(first_df.filter("id > 0")).count() == 2
    assert not first_file.exists()


def test_stage_deletes_only_its_own_scratch_tables(spark, store):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    existing_df = workspace.materialize(spark.range(3))
    with store.draft("numbers") as version:
        (stage_df,) = run_concurrently(
            spark, [lambda: workspace.materialize(existing_df)]
        )
        version.write(MAIN_TABLE, stage_df)

    assert (exists_on_disk(existing_df), exists_on_disk(stage_df)) == (True, False)
    assert store.read("numbers").count() == 3


def test_cluster_without_checkpoint_dir_raises():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_bucketed_scratch_table_aggregates_without_shuffle_and_is_cleaned_up(
    spark, capsys
):
    df = spark.range(100).selectExpr("id DIV 10 AS block")
    tables_before = spark.catalog.listTables()
    with workspace.scratch_scope():
        bucketed_df = workspace.materialize_bucketed(df, "block", 4)
        counts_df = bucketed_df.groupBy("block").count()
        assert to_sorted_rows(counts_df) == [(block, 10) for block in range(10)]
        counts_df.explain()
        assert "Exchange" not in capsys.readouterr().out
        assert spark.catalog.listTables() == tables_before
    assert not any(
        Path(urlparse(uri).path).exists() for uri in bucketed_df.inputFiles()
    )


def test_free_shuffles_works_when_checkpoint_dir_is_set_at_runtime(spark, tmp_path):
    session = spark.newSession()
    # Mimic how SparkSession.builder applies its options to an existing session.
    sql_conf = session._jsparkSession.sessionState().conf()
    sql_conf.setConfString(workspace.CHECKPOINT_SETTING, str(tmp_path))

    materialized_df = workspace.materialize(
        session.range(5).repartition(2), free_shuffles=True
    )

    assert materialized_df.count() == 5
    assert all(str(tmp_path) in uri for uri in materialized_df.inputFiles())
