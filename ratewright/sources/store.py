"""Versioned storage for job results.

``<folder>/<result>/v000001/<table>/`` holds plain Parquet or text files. A version is committed by
writing its manifest last, so all of its tables are published atomically and an interrupted job
leaves readers on the previous version. Nothing is overwritten or deleted.
Each result supports only one writer at a time.
"""

import json
import logging
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, chain, count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratewright.session import run_concurrently
from ratewright.sources import files
from ratewright.sources.hot_keys import scan_with_skew_metadata
from ratewright.sources.workspace import new_scratch_path, scratch_scope, get_writer

logger = logging.getLogger(__name__)

MAIN_TABLE = "rows"

_MANIFEST_FILE = "_manifest.json"
_MAX_CONCURRENT_TABLES = 8
_VERSION_PATTERN = re.compile(r"v(\d+)")


@dataclass
class Version:
    """One version of a result: its tables, plus related scalars and settings in ``notes``."""

    store: "Store"
    name: str
    number: int
    notes: dict[str, Any] = field(default_factory=dict)
    layouts: dict[str, dict[str, Any]] = field(default_factory=dict)

    @property
    def id(self) -> str:
        """The version's identifier within its store, independent of the store's root path."""
        return f"{self.name}/v{self.number:06d}"

    @property
    def path(self) -> str:
        """The version's directory."""
        return f"{self.store.folder}/{self.id}"

    @property
    def spark(self) -> SparkSession:
        """The store's Spark session."""
        return self.store.spark

    def was_built_from(self, inputs: Any) -> bool:
        """Return whether ``inputs`` match those that ``Store.once`` recorded in ``notes``."""
        return self.notes.get("inputs") == json.loads(json.dumps(inputs))

    def table_path(self, table: str = MAIN_TABLE) -> str:
        """Return the directory containing a table's files."""
        return f"{self.path}/{table}"

    def schema(self, table: str = MAIN_TABLE) -> StructType:
        """Return the schema that a table was written with."""
        return StructType.fromJson(self.layouts[table]["schema"])

    def read(self, table: str = MAIN_TABLE) -> DataFrame:
        """Read a table in its original column order, with hot key metadata attached."""
        layout = self.layouts[table]
        path = self.table_path(table)
        schema = self.schema(table)
        return scan_with_skew_metadata(
            self.spark, path, schema, layout["format"], layout["options"]
        )

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
        free_shuffles: bool = False,
        **options: str,
    ) -> DataFrame:
        """Write a table to this uncommitted version and return a DataFrame that reads it.

        If ``free_shuffles`` is set, shuffle files are deleted as soon as the write finishes.
        """
        writer = get_writer(df, free_shuffles)
        writer.save(
            self.table_path(table), file_format, partitionBy=partition_by, **options
        )
        schema = df.schema.toNullable().jsonValue()
        self.layouts[table] = {
            "format": file_format,
            "options": options,
            "schema": schema,
        }
        return self.read(table)

    def write_all(
        self, tables: Mapping[str, DataFrame], free_shuffles: bool = False
    ) -> None:
        """Write several Parquet tables concurrently."""
        write = partial(self.write, free_shuffles=free_shuffles)
        run_concurrently(
            self.spark, [partial(write, name, df) for name, df in tables.items()]
        )

    def write_series(self, table: str, dfs: Iterable[DataFrame]) -> None:
        """Write a series of Parquet tables named ``table``, ``table_2``, ``table_3`` and so on."""
        names = chain([table], (f"{table}_{number}" for number in count(2)))
        for batch in batched(zip(names, dfs), _MAX_CONCURRENT_TABLES):
            self.write_all(dict(batch))


class Store:
    """Versioned results under ``folder``, by default a new path in the shared directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "output")
        )
        self._last_drafted: dict[str, int] = {}

    def version(self, name: str, number: int) -> Version:
        """Load a committed version of a result by number."""
        manifest = files.read_json(
            self.spark, f"{Version(self, name, number).path}/{_MANIFEST_FILE}"
        )
        return Version(self, name, number, manifest["notes"], manifest["tables"])

    def versions(self, name: str) -> Iterator[Version]:
        """Yield the committed versions of a result, newest first."""
        for number in self._numbers_newest_first(name):
            if files.exists(
                self.spark, f"{Version(self, name, number).path}/{_MANIFEST_FILE}"
            ):
                yield self.version(name, number)

    def find(self, version_id: str) -> Version | None:
        """Return the committed version with the given ``Version.id``, or None."""
        name, _, version_dir = version_id.rpartition("/")
        match = _VERSION_PATTERN.fullmatch(version_dir)
        if match and files.exists(
            self.spark, f"{self.folder}/{version_id}/{_MANIFEST_FILE}"
        ):
            return self.version(name, int(match[1]))
        return None

    def latest(self, name: str) -> Version | None:
        """Return the latest committed version of a result, or None."""
        return next(self.versions(name), None)

    def current(self, name: str) -> Version:
        """Return the latest committed version of a result, or raise ``FileNotFoundError``."""
        version = self.latest(name)
        if version is None:
            raise FileNotFoundError(
                f"{self.folder} holds no complete version of {name!r}"
            )
        return version

    def read(self, name: str, table: str = MAIN_TABLE) -> DataFrame:
        """Read a table from the latest committed version of a result."""
        return self.current(name).read(table)

    @contextmanager
    def draft(self, name: str) -> Iterator[Version]:
        """Open the next version and commit it only if the block exits without an error.

        Scratch tables written inside the block are deleted on exit.
        """
        version = Version(self, name, self._next_number(name))
        with scratch_scope():
            yield version
        manifest = {"notes": version.notes, "tables": version.layouts}
        files.write_json(self.spark, f"{version.path}/{_MANIFEST_FILE}", manifest)
        logger.info("published %s", version.path)

    def publish(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        free_shuffles: bool = False,
    ) -> DataFrame:
        """Commit ``df`` as the next version of a result and return a DataFrame that reads it."""
        with self.draft(name) as version:
            return version.write(
                MAIN_TABLE, df, partition_by, free_shuffles=free_shuffles
            )

    def finished(self, name: str, inputs: Any) -> Version | None:
        """Return a stage's latest version if ``once`` built it from ``inputs``, otherwise None."""
        version = self.latest(name)
        return version if version and version.was_built_from(inputs) else None

    def once(
        self, name: str, inputs: Any, build: Callable[[Version], object]
    ) -> Version:
        """Run a resumable stage: reuse the latest version if ``inputs`` match, or ``build`` one.

        ``inputs`` is any JSON-serializable value that identifies the stage's dependencies.
        """
        if version := self.finished(name, inputs):
            logger.info("kept %s", version.path)
            return version
        with self.draft(name) as version:
            version.notes["inputs"] = inputs
            build(version)
        return version

    def _next_number(self, name: str) -> int:
        """Allocate the next version number, caching it so a stream lists its versions only once."""
        last_number = self._last_drafted.get(name) or max(
            self._numbers_newest_first(name), default=0
        )
        number = last_number + 1
        while files.exists(self.spark, Version(self, name, number).path):
            number += 1
        self._last_drafted[name] = number
        return number

    def _numbers_newest_first(self, name: str) -> list[int]:
        names = files.list_names(self.spark, f"{self.folder}/{name}")
        matches = filter(None, map(_VERSION_PATTERN.fullmatch, names))
        return sorted((int(match[1]) for match in matches), reverse=True)
