"""A merge-on-read table whose upsert cost scales with the size of the change, not the table."""

import math
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64

from ratewright.sources import files
from ratewright.sources.store import MAIN_TABLE, Store, Version
from ratewright.sources.tables import create_small_table

# Holds the version number in which each row was written.
WRITE_VERSION_COLUMN = "_written_in"

_BUCKET_COLUMN = "bucket"
_BUCKETED_TABLE = "buckets"

# Compaction extends to an older layer only if it is at most this multiple of the newer ones' size.
_COMPACTION_RATIO = 2


class _Layer(NamedTuple):
    """The rows written by one version, bucketed unless ``n_buckets`` is 0."""

    number: int
    n_rows: int
    n_buckets: int


class KeyedTable:
    """A table with one row per key, stored as layers of changes that are merged on read.

    Each upsert writes only the changed rows, as a new version. When ``max_layers`` is exceeded, the
    newest layers are compacted into one, skipping large older layers until the newer ones approach
    their size. Large layers are bucketed by key hash, so key lookups read only matching buckets.

    A key's current row is the one with the greatest ``newest_by`` values, falling back to the
    latest write. In both cases, upserts are idempotent.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        max_layers: int = 16,
        rows_per_bucket: int = 1_000_000,
    ):
        self._store = store
        self.name = name
        self._empty = create_small_table(store.spark, [], schema)
        self._stored_schema = f"{schema}, {WRITE_VERSION_COLUMN} int"
        self._keys = list(keys)
        self._newest_by = [*newest_by, WRITE_VERSION_COLUMN]
        self._max_layers = max_layers
        self._rows_per_bucket = rows_per_bucket
        self._version = store.latest(name)

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata stored with the latest upsert, or an empty dict if there is none."""
        return self._version.notes if self._version else {}

    def upsert(self, changes: DataFrame, **notes: Any) -> None:
        """Atomically upsert ``changes``, which must have unique keys, and store ``notes``."""
        with self._store.draft(self.name) as version:
            df = changes.to(self._empty.schema).withColumn(
                WRITE_VERSION_COLUMN, lit(version.number)
            )
            older_layers = self._layers()
            written_df = version.write(MAIN_TABLE, df, free_shuffles=True)
            newer_layers = [_Layer(version.number, written_df.count(), 0)]
            if len(older_layers) >= self._max_layers:
                newer_layers.append(older_layers.pop())
                while older_layers and older_layers[
                    -1
                ].n_rows <= _COMPACTION_RATIO * _total_rows(newer_layers):
                    newer_layers.append(older_layers.pop())
            if (
                len(newer_layers) > 1
                or _total_rows(newer_layers) > self._rows_per_bucket
            ):
                newer_layers = [self._fold(newer_layers, version)]
            version.notes.update(
                notes, layers=[layer._asdict() for layer in older_layers + newer_layers]
            )
        self._version = version

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``only``."""
        layers, bucket_filter = self._layers(), None
        n_buckets = max((layer.n_buckets for layer in layers), default=0)
        if only is not None and n_buckets > 1:
            bucket_filter = {
                row[0]
                for row in only.select(self._bucket(n_buckets)).distinct().collect()
            }
        df = self._scan(layers, bucket_filter)
        if only is not None:
            df = df.join(only.select(*self._keys).distinct(), self._keys, "left_semi")
        return (self._newest(df) if len(layers) > 1 else df).select(
            *self._empty.columns
        )

    def changes(self) -> DataFrame:
        """Return a change stream of all upserted rows, including ``WRITE_VERSION_COLUMN``.

        It may contain rows from an interrupted upsert, whose retry has a higher version number.
        """
        reader = self._store.spark.readStream.schema(self._stored_schema)
        return reader.parquet(f"{self._store.folder}/{self.name}/v*/{MAIN_TABLE}")

    def _layers(self) -> list[_Layer]:
        return [_Layer(**layer) for layer in self.notes.get("layers", [])]

    def _fold(self, layers: list[_Layer], version: Version) -> _Layer:
        # Use powers of two so a key's bucket in a smaller layer can be derived by modulo.
        n_buckets = 2 ** math.ceil(
            math.log2(max(_total_rows(layers) / self._rows_per_bucket, 1))
        )
        df = self._newest(self._scan(layers)).withColumn(
            _BUCKET_COLUMN, self._bucket(n_buckets)
        )
        df = df.repartition(_BUCKET_COLUMN)
        written_df = version.write(
            _BUCKETED_TABLE, df, partition_by=_BUCKET_COLUMN, free_shuffles=True
        )
        return _Layer(version.number, written_df.count(), n_buckets)

    def _bucket(self, n_buckets: int) -> Column:
        keys = [col(key).cast(self._empty.schema[key].dataType) for key in self._keys]
        return pmod(xxhash64(*keys), lit(n_buckets))

    def _scan(
        self, layers: list[_Layer], bucket_filter: set[int] | None = None
    ) -> DataFrame:
        spark, paths = self._store.spark, []
        for layer in layers:
            version = Version(self._store, self.name, layer.number)
            if not layer.n_buckets:
                paths.append(version.table_path())
                continue
            table_dir = version.table_path(_BUCKETED_TABLE)
            bucket_ids = (
                range(layer.n_buckets) if bucket_filter is None else bucket_filter
            )
            bucket_dirs = {
                f"{_BUCKET_COLUMN}={bucket_id % layer.n_buckets}"
                for bucket_id in bucket_ids
            }
            existing_dirs = bucket_dirs.intersection(files.list_names(spark, table_dir))
            paths.extend(f"{table_dir}/{name}" for name in sorted(existing_dirs))
        return spark.read.schema(self._stored_schema).parquet(*paths)

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self._keys]
        latest_record = max_by(struct(*value_columns), struct(*self._newest_by)).alias(
            "newest"
        )
        return (
            df.groupBy(*self._keys).agg(latest_record).select(*self._keys, "newest.*")
        )


def _total_rows(layers: list[_Layer]) -> int:
    return sum(layer.n_rows for layer in layers)
