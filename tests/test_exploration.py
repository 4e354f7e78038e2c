import pyarrow.parquet as pq
import pytest
from ratewright.plans import exploration
from ratewright.plans.shared_sql import HISTORY
from tests.support import to_sorted_rows, run_sql, write_tables


def test_crosstab_preserves_cells_and_labels_for_many_tied_movies(
    spark, store, tmp_path
):
    n_movies = 10_001
    rows = [(13, movie_id, 1.0 + movie_id % 5, None) for movie_id in range(n_movies)]

    data_dir = write_tables(tmp_path, ratings=rows)
    crosstab_df = exploration.popular_movie_crosstab(spark, data_dir, store.folder)

    assert crosstab_df.count() == n_movies
    version, wide_row = store.current("crosstab"), {}
    for table_name in version.layouts.keys() - {"cells"}:
        (row,) = pq.read_table(version.table_path(table_name)).to_pylist()
        wide_row |= row
    assert wide_row == {"user_id": 13} | {
        f"#{movie_id}": rating for _, movie_id, rating, _ in rows
    }


def test_approx_yearly_counts_are_close_to_exact_counts(spark, odd_dir):
    exact_counts = run_sql(
        odd_dir,
        f"""WITH {HISTORY}
        SELECT period, count(*), count(DISTINCT user_id), count(DISTINCT movie_id)
        FROM (SELECT *, unnest(['all', CASE WHEN ts BETWEEN 0 AND 4102444799
                THEN year(make_timestamp(ts * 1000000))::VARCHAR ELSE 'unknown' END]) AS period
              FROM history)
        GROUP BY period""",
    )
    approx_counts_df = exploration.approx_yearly_profile(spark, odd_dir)
    for actual, expected in zip(
        to_sorted_rows(approx_counts_df), to_sorted_rows(exact_counts), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
