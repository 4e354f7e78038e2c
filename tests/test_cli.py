import pytest

from ratewright import cli
from ratewright.plans.catalog import discover_jobs
from tests.support import assert_same_rows


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_rejects_unknown_job():
    with pytest.raises(SystemExit):
        cli.parse_arguments(["run", "no_such_job", "--data", "in", "--out", "out"])


@pytest.mark.parametrize("job", ["dataset_profile", "movie_effects"])
def test_run_writes_result_to_output_dir(spark, small_dir, store, job):
    args = cli.parse_arguments(["run", job, "--data", small_dir, "--out", store.folder])
    assert_same_rows(cli.run_command(spark, args), store.read(job))
