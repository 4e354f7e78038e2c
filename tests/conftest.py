import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratewright.session import start_session
from ratewright.sources.store import Store
from ratewright.sources.tables import SCHEMAS, table_path
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import make_arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        # A time zone with DST exposes any time arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
        ),
    }
    # Allow one retry per task so that tests can inject a failure into the first attempt.
    with start_session("local[*,2]", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


def sample_tables(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir():
    """Directory of the smallest sample tables."""
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Directory of sample tables with enough ratings to evaluate model accuracy."""
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Directory of the largest sample tables."""
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, small_dir, tmp_path_factory):
    """Directory of the smallest sample tables with edge-case rows appended."""
    data_dir = str(tmp_path_factory.mktemp("odd"))
    for name, schema in SCHEMAS.items():
        edge_cases = make_arrow_table(EDGE_CASE_ROWS[name], schema)
        sample = pq.read_table(table_path(small_dir, name)).cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), table_path(data_dir, name)
        )
    return data_dir


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "out"))
