from ratewright.plans import ingestion
from tests.support import to_sorted_rows, write_tables


def test_ingest_is_idempotent_and_new_input_replaces_old_rows(spark, store, tmp_path):
    def ingest():
        return to_sorted_rows(
            ingestion.ingest_rating_file(spark, str(tmp_path), store.folder)
        )

    write_tables(tmp_path, rating_lines=[(1, "1::2::3::4")])
    assert ingest() == ingest() == [(1, 2, 3.0, 4)]
    assert store.current("ingested_ratings").number == 1

    write_tables(tmp_path, rating_lines=[(1, "50::60::0.5::70")])
    assert ingest() == [(50, 60, 0.5, 70)]


def test_ingest_and_audit_agree_on_lines_with_carriage_return_or_bom(
    spark, store, tmp_path
):
    # These malformed lines are synthetic test data.
    malformed_lines = ["\N{ZERO WIDTH NO-BREAK SPACE}1::2::3::4", "5::6::3::4\r"]
    lines = enumerate([*malformed_lines, "7::8::3::4", malformed_lines[0]])
    data_dir = write_tables(
        tmp_path, rating_lines=lines, movie_lines=[(1, "1::One::Drama\r")]
    )

    assert to_sorted_rows(
        ingestion.ingest_rating_file(spark, data_dir, store.folder)
    ) == [(7, 8, 3.0, 4)]
    audit_df = ingestion.audit_rating_lines(spark, data_dir).drop("line_id")
    assert to_sorted_rows(store.read("ingested_ratings", "rejected")) == to_sorted_rows(
        audit_df
    )
    assert to_sorted_rows(ingestion.ingest_movie_file(spark, data_dir)) == [
        (1, "One", "Drama\r")
    ]
