"""Intermediate tables, kept in the folder that the cluster names in ``spark.checkpoint.dir``.

Lineage is cut by writing Parquet. Such a table outlives any executor, later scans of it prune
columns, and Spark sees its true size when it chooses between a broadcast and a shuffle.
"""

import tempfile
import threading
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ratewright.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_MAX_CLEANUP_SESSIONS = 8

_folder_lock = threading.Lock()
_session_lock = threading.Lock()

# LRU cache keyed by application id and config, least recently used first.
_cleanup_sessions: dict[tuple[str, frozenset], SparkSession] = {}

# Scratch tables written by this process. Only these paths are ever deleted.
_owned_scratch_paths: set[str] = set()

# Scratch tables that belong to the innermost active ``scratch_scope``.
_scoped_scratch_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "scratch tables"
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory shared by all executors. Only local mode falls back to a temporary one."""
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratewright-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, subdir: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/ratewright/{subdir}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and return a DataFrame that reads it.

    If ``free_shuffles`` is set, shuffle files are deleted without waiting for garbage collection.
    """
    return df.sparkSession.read.schema(df.schema).parquet(
        _write_scratch(df, free_shuffles)
    )


def materialize_bucketed(df: DataFrame, column: str, n_buckets: int) -> DataFrame:
    """Materialize a large DataFrame in buckets so grouping by ``column`` needs no shuffle.

    The write does not shuffle either. Each task writes a file per bucket it has rows for, so it
    should hold few distinct values of ``column``. The catalog entry is dropped before returning.
    """
    _, bucketed_df = _write_buckets(df, column, n_buckets, free_shuffles=False)
    return bucketed_df


def get_cleanup_session(spark: SparkSession) -> SparkSession:
    """Return a session with the same config that deletes shuffle files after each query.

    A separate session keeps the setting from affecting other threads' queries. It is cached
    because each session starts its own Python workers, which stay alive and hold memory.
    """
    conf = spark.conf.getAll | {_SHUFFLE_CLEANUP_SETTING: "true"}
    key = spark.sparkContext.applicationId, frozenset(conf.items())
    with _session_lock:
        _cleanup_sessions[key] = _cleanup_sessions.pop(key, None) or _new_session(
            spark, conf
        )
        if len(_cleanup_sessions) > _MAX_CLEANUP_SESSIONS:
            del _cleanup_sessions[next(iter(_cleanup_sessions))]
        return _cleanup_sessions[key]


def get_writer(df: DataFrame, free_shuffles: bool) -> DataFrameWriter:
    """Return a writer for ``df``. With ``free_shuffles``, it deletes shuffle files once done."""
    if not free_shuffles:
        return df.write
    spark = df.sparkSession
    view = f"ratewright_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        database = spark.conf.get("spark.sql.globalTempDatabase")
        return get_cleanup_session(spark).table(f"{database}.{view}").write
    finally:
        spark.catalog.dropGlobalTempView(view)


def release_scratch(spark: SparkSession) -> None:
    """Delete every scratch table this process wrote. Call it after all results are consumed."""
    for path in list(_owned_scratch_paths):
        _remove_scratch(spark, path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables written inside a block or decorated function when it exits.

    Any data needed afterwards must be persisted elsewhere first.
    """
    scratch_tables: list[tuple[SparkSession, str]] = []
    token = _scoped_scratch_tables.set(scratch_tables)
    try:
        yield
    finally:
        _scoped_scratch_tables.reset(token)
        for spark, path in scratch_tables:
            _remove_scratch(spark, path)


class IterationCheckpointer:
    """Checkpoints the state of each loop iteration, retaining only the last ``keep``."""

    def __init__(self, spark: SparkSession, keep: int = 1):
        self._spark = spark
        self._keep = keep
        self._paths: deque[str] = deque()

    def save(self, df: DataFrame, free_shuffles: bool = False) -> DataFrame:
        """Checkpoint ``df``. Checkpoints older than the last ``keep`` become unreadable."""
        self._add(_write_scratch(df, free_shuffles))
        return self._spark.read.schema(df.schema).parquet(self._paths[-1])

    def save_in_buckets(self, df: DataFrame, column: str, n_buckets: int) -> DataFrame:
        """Checkpoint ``df`` like ``materialize_bucketed`` and delete its shuffle files."""
        path, bucketed_df = _write_buckets(df, column, n_buckets, free_shuffles=True)
        self._add(path)
        return bucketed_df

    def clear(self) -> None:
        """Delete all remaining checkpoints."""
        while self._paths:
            _remove_scratch(self._spark, self._paths.popleft())

    def _add(self, path: str) -> None:
        self._paths.append(path)
        if len(self._paths) > self._keep:
            _remove_scratch(self._spark, self._paths.popleft())


def _write_scratch(df: DataFrame, free_shuffles: bool) -> str:
    path = new_scratch_path(df.sparkSession, "scratch")
    get_writer(df, free_shuffles).parquet(path)
    _register_scratch(df.sparkSession, path)
    return path


def _write_buckets(
    df: DataFrame, column: str, n_buckets: int, free_shuffles: bool
) -> tuple[str, DataFrame]:
    spark = df.sparkSession
    table = f"ratewright_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, "scratch")
    writer = get_writer(df, free_shuffles).bucketBy(n_buckets, column)
    writer.saveAsTable(table, "parquet", path=path, compression="zstd")
    _register_scratch(spark, path)
    try:
        return path, spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def _register_scratch(spark: SparkSession, path: str) -> None:
    _owned_scratch_paths.add(path)
    _scoped_scratch_tables.get([]).append((spark, path))


def _new_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items() - session.conf.getAll.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # A builder can leave cluster-wide settings on a running session. They cannot be copied.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    return session


def _remove_scratch(spark: SparkSession, path: str) -> None:
    if path in _owned_scratch_paths:
        _owned_scratch_paths.discard(path)
        fs, hadoop_path = files.resolve_path(spark, path)
        fs.delete(hadoop_path, True)
