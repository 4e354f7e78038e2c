"""Utilities for creating a Spark session and running independent actions concurrently."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Beyond 2,000 shuffle partitions, block sizes are averaged and hide skew unless this is set.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Below this size, a task's scheduling overhead exceeds its run time.
_MIN_ROWS_PER_TASK = 50_000


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` sets it."""
    conf = _DEFAULT_SPARK_CONF | dict(conf or {})
    builder = SparkSession.builder.appName("ratewright").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which serves as a proxy for cluster size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return the task count for ``rows_per_task``, using every core if there are enough rows."""
    min_tasks = min(spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK)
    return max(math.ceil(n_rows / rows_per_task), min_tasks, 1)


def start_python_workers(spark: SparkSession) -> None:
    """Warm up Python workers, which takes seconds, leaving one core free for other work."""

    def load_libraries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from batches

    n_workers = max(spark.sparkContext.defaultParallelism - 1, 1)
    warmup_df = spark.range(n_workers, numPartitions=n_workers)
    warmup_df.mapInPandas(load_libraries, "id long").write.save(
        format="noop", mode="append"
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently so stragglers do not leave executors idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
