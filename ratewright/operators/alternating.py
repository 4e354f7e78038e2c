"""Alternating least squares (ALS) over a sparse matrix that is block-partitioned once per side.

Every user and movie has a home block, which stores its rows and solves for its factor vector. A
half-step shuffles only vectors, each once per destination block. A skewed key is salted to split
its rows across several blocks. Their partial normal equations are tree-aggregated into its home
block, so each key has exactly one vector in every half-step regardless of the partitioning.

Fits on the same rows are batched into shared passes, as long as their vectors stay within a
per-block limit, so memory and disk usage do not depend on the number of fits. A fit that holds out
a fold does not send a vector to a block where only rows of that fold would use it.

Vector replication in a half-step grows with the number of blocks. When the copies would be much
larger than the input rows, each vector is stored once with its routes and the blocks are processed
in waves. Only one wave's copies are on disk at a time.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import count, pairwise
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ratewright.functions.ratings import OTHER_SIDE, PAIR_COLUMNS, SIDE_ID_COLUMNS
from ratewright.operators.arrays import (
    GOLDEN_GAMMA,
    Batches,
    from_bytes,
    positions_in_runs,
    find_run_starts,
    mix_hash64,
    to_bytes,
    to_vectors,
)
from ratewright.operators.joins import lookup, select_side, union_all
from ratewright.operators.ridge import solve_batched_ridge
from ratewright.session import run_concurrently, compute_task_count
from ratewright.sources.workspace import IterationCheckpointer, materialize

# Spark does not assume that a single partition is small, and would reshuffle it at every step.
_MIN_BLOCKS = 2

_ROWS_PER_SOLVE = 8_192
_MAX_KEYS_PER_MESSAGE = 4_096
_BYTES_PER_BATCH = 8 << 20

# Checkpointing limits recomputation after an executor loss and frees earlier shuffle files. Those
# grow with the number of fits in a pass, so the interval counts iterations across all of them.
_CHECKPOINT_INTERVAL = 3

# Number of vector values that a wave may shuffle per input row.
_WAVE_VALUES_PER_ROW = 3

# Waves require storing the vectors of both sides, so fewer waves than this would save little space.
_MIN_WAVES = 3

# Sentinel ``home`` for an unsplit key, whose vector is solved in the block that holds its rows.
_COMPLETE_VECTOR = -1

# Sentinel ``home`` for a split key whose vector is sent back to the blocks that hold its rows.
_SPLIT_KEY_VECTOR = -2

# Sentinel fold for a route that may serve rows from multiple folds.
_ANY_FOLD = np.iinfo(np.int16).min

# A message (packet) belongs to one fit. It contains either the vectors for a batch of ids, or one
# split key's partial normal equations, to be aggregated in its ``home`` block.
_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "fit": pa.int32(),
        "home": pa.int32(),
        "ids": pa.binary(),
        "values": pa.binary(),
    }
)
_MESSAGE_SPARK_SCHEMA = from_arrow_schema(_MESSAGE_SCHEMA)

# Vectors pending delivery. Each vector's destinations are the next ``n_routes`` of ``blocks``.
_PENDING_SCHEMA = pa.schema(
    {"fit": pa.int32()}
    | dict.fromkeys(["ids", "values", "n_routes", "blocks"], pa.binary())
)

_FACTOR_SCHEMA = pa.schema(
    {"fit": pa.int32(), "id": pa.int64(), "vector": pa.list_(pa.float64())}
)

_ERROR_SCHEMA = pa.schema(
    {
        "fit": pa.int64(),
        "held_out": pa.bool_(),
        "n": pa.int64(),
        "squared_target": pa.float64(),
        "n_scored": pa.int64(),
        "squared_error": pa.float64(),
    }
)

# Arrays stored per block. Row ``i`` links ``keys[own[i]]`` to ``others[other[i]]``, and ``homes``
# is aligned with ``keys``. Block ``route_blocks[j]`` of the other side needs ``route_keys[j]`` for
# rows in ``route_folds[j]``, and block ``piece_blocks[j]`` of this side holds a split of
# ``piece_keys[j]``. Both routing tables are stored in the key's home block.
_ARRAY_DTYPES = {
    "keys": np.int64,
    "homes": np.int32,
    "others": np.int64,
    "own": np.int32,
    "other": np.int32,
    "target": np.float64,
    "fold": np.int16,
    "route_keys": np.int64,
    "route_blocks": np.int32,
    "route_folds": np.int16,
    "piece_keys": np.int64,
    "piece_blocks": np.int32,
}
_ROUTE_COLUMNS = ("route_keys", "route_blocks", "route_folds")
_SPLIT_KEY_COLUMNS = ("piece_keys", "piece_blocks")


@dataclass(frozen=True)
class TaskLimits:
    """Per-task size limits. They do not affect results.

    Attributes:
        rows_per_block: Rows in a block. A vector is sent once to each block that needs it, so
            larger blocks shuffle fewer vectors.
        rows_per_piece: Rows of a single key in a block.
        pieces_per_sum: Partial sums of a key merged at once (the tree aggregation fan-in).
        values_per_block: Values a block may receive between checkpoints, assuming one vector per
            row. One iteration of one fit is always allowed.
        values_per_wave: Values a wave may always send, even for a small input.
        values_per_task: Values a task may hold. See ``for_width``.
    """

    rows_per_block: int = 2_000_000
    rows_per_piece: int = 100_000
    pieces_per_sum: int = 1_024
    values_per_block: int = 24_000_000
    values_per_wave: int = 12_000_000
    values_per_task: int = 32_000_000

    def __post_init__(self) -> None:
        if min(self.rows_per_block, self.rows_per_piece) < 1 or self.pieces_per_sum < 2:
            raise ValueError(
                f"a task must take at least one row and add two pieces: {self}"
            )

    def for_width(self, width: int) -> Self:
        """Return a copy with block size capped so one vector per row fits ``values_per_task``."""
        max_rows = max(self.values_per_task // width, 1)
        return replace(self, rows_per_block=min(self.rows_per_block, max_rows))

    def levels_to_add(self, n_partials: int) -> int:
        """Return the tree aggregation depth needed to merge ``n_partials`` partial sums."""
        return next(
            depth for depth in count() if self.pieces_per_sum**depth >= n_partials
        )


class FitConfig(NamedTuple):
    """Settings for one fit: vector width, per-row penalty by side, and optional held-out fold."""

    width: int
    penalties: Mapping[str, float]
    without_fold: int | None = None


class _HalfStep(NamedTuple):
    """Parameters for one ALS half-step of the fit with index ``fit``."""

    fit: int
    width: int
    penalty: float
    without_fold: int | None

    def learns_from(self, folds: np.ndarray) -> np.ndarray | slice:
        """Return an indexer that selects the training entries, excluding the held-out fold."""
        return slice(None) if self.without_fold is None else folds != self.without_fold


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray

    def of(self, lookup_ids: np.ndarray) -> np.ndarray:
        """Look up the vector for each id, returning a row of NaN for missing ids."""
        padded = np.vstack([self.values, np.full(self.values.shape[1], np.nan)])
        return padded.take(pd.Index(self.ids).get_indexer(lookup_ids), axis=0)

    def plus(self, other: "_Vectors") -> "_Vectors":
        return _Vectors(*map(np.concatenate, zip(self, other)))


# A function that a task applies to one fit's messages and a block's arrays.
_BlockFunction = Callable[[pa.Table, pa.Table, _HalfStep], pa.Table]


class BlockedMatrix:
    """A block-partitioned matrix reusable across fits. Use ``with`` to release its storage."""

    def __init__(
        self, rows: DataFrame, counts: DataFrame, limits: TaskLimits = TaskLimits()
    ):
        """Partition ``rows`` (both ids, ``target``, ``fold``) using its ``(side, id, n)`` counts."""
        max_count_exprs = (
            F.max(when(col("side") == side, col("n"))) for side in SIDE_ID_COLUMNS
        )
        total_count, *max_counts = (
            n or 0 for n in counts.agg(F.sum("n"), *max_count_exprs).first()
        )
        spark = rows.sparkSession
        n_rows = total_count // 2
        self._n_blocks = max(
            compute_task_count(spark, n_rows, limits.rows_per_block), _MIN_BLOCKS
        )
        self._slots = _find_partition_keys(spark, self._n_blocks)
        self._width_at_once = limits.values_per_block * self._n_blocks // max(n_rows, 1)
        self._values_per_wave = max(
            limits.values_per_wave, _WAVE_VALUES_PER_ROW * n_rows, 1
        )
        self._n_rows = n_rows

        rows_per_split = limits.rows_per_piece
        self._pieces_per_sum = limits.pieces_per_sum
        self._n_levels = {
            side: limits.levels_to_add(
                min(math.ceil(n / rows_per_split), self._n_blocks)
            )
            for side, n in zip(SIDE_ID_COLUMNS, max_counts)
        }
        for side, key in SIDE_ID_COLUMNS.items():
            skewed_keys = select_side(
                counts.where(col("n") > rows_per_split).select("side", "id", "n"), side
            )
            skewed_keys = skewed_keys if self._n_levels[side] else skewed_keys.limit(0)
            n_splits = ceil(col("n") / rows_per_split)
            salt = zeroifnull(
                pmod(F.hash(spark_partition_id(), *PAIR_COLUMNS), n_splits)
            )
            home = pmod(F.hash(key), lit(self._n_blocks))
            block_columns = {
                f"{side}_block": ((home + salt) % self._n_blocks).cast("int"),
                f"{side}_home": when(isnotnull("n"), home),
            }
            rows = lookup(rows, skewed_keys, key).withColumns(block_columns).drop("n")
        self.rows = rows
        self._layouts = IterationCheckpointer(spark, keep=len(SIDE_ID_COLUMNS))
        staging = IterationCheckpointer(spark)
        assigned_rows = staging.save(rows, free_shuffles=True)
        layout_jobs = [
            partial(self._lay_out, assigned_rows, side) for side in SIDE_ID_COLUMNS
        ]
        concurrency = 1 if n_rows > limits.rows_per_block else len(SIDE_ID_COLUMNS)
        self._blocks = dict(
            zip(SIDE_ID_COLUMNS, run_concurrently(spark, layout_jobs, concurrency))
        )
        staging.clear()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._layouts.clear()

    def alternate(
        self, fits: Sequence[FitConfig], iterations: int, seed: int
    ) -> DataFrame:
        """Run ALS, solving for movies and then users, and return ``(side, fit, id, vector)``.

        Fits are indexed from 0. A key with no training rows in a fit gets no vector in that fit.
        Initial user vectors depend only on the user id and the seed.
        """
        if not any(map(self._needs_waves, fits)):
            return union_all(self._in_turns(fits, iterations, seed, self._vectors))
        return union_all(
            self._fit_in_waves(fit, iterations, seed).withColumn("fit", lit(fit_index))
            for fit_index, fit in enumerate(fits)
        )

    def errors(
        self, fits: Sequence[FitConfig], iterations: int, seed: int
    ) -> DataFrame:
        """Return training and held-out errors for the vectors that ``alternate`` would produce.

        Groups by ``fit`` and ``held_out``, summing ``n`` and ``squared_target`` over all rows, and
        ``n_scored`` and ``squared_error`` over rows that have both vectors. Rows are scored within
        their user blocks, which avoids storing or joining the vectors.
        """
        return union_all(self._in_turns(fits, iterations, seed, self._error_sums))

    def _in_turns(
        self,
        fits: Sequence[FitConfig],
        iterations: int,
        seed: int,
        finalize: Callable[[DataFrame, Sequence[FitConfig]], DataFrame],
    ) -> Iterator[DataFrame]:
        """Train fits in size-limited batches, yielding ``finalize`` of each batch's movie output."""
        start = 0
        while start < len(fits):
            cumulative_widths = np.cumsum([fit.width for fit in fits[start:]])
            fit_batch = fits[
                start : start
                + max(np.count_nonzero(cumulative_widths <= self._width_at_once), 1)
            ]
            checkpointer = IterationCheckpointer(self.rows.sparkSession)
            movies = self._movies(fit_batch, iterations, seed, checkpointer)
            result = materialize(finalize(movies, fit_batch), free_shuffles=True)
            checkpointer.clear()
            yield result.withColumn("fit", col("fit") + start)
            start += len(fit_batch)

    def _vectors(self, movies: DataFrame, fits: Sequence[FitConfig]) -> DataFrame:
        schema = from_arrow_schema(_FACTOR_SCHEMA)
        to_users = self._at_home("movie", movies, fits, _route_to_training_blocks)
        factors_by_side = {
            "user": self._solve_then(
                "user", to_users, fits, _messages_to_factor_rows, schema
            ),
            "movie": self._at_home(
                "movie", movies, fits, _messages_to_factor_rows, schema
            ),
        }
        return _union_sides(factors_by_side)

    def _error_sums(self, movies: DataFrame, fits: Sequence[FitConfig]) -> DataFrame:
        messages = self._at_home("movie", movies, fits, _route_to_all_folds)
        if self._n_levels["user"]:
            messages = messages.union(
                self._solve_then("user", messages, fits, _route_split_key_vectors)
            )
        block_errors = self._meet(
            "user", messages, fits, _evaluate_block, from_arrow_schema(_ERROR_SCHEMA)
        )
        sum_exprs = (F.sum(name).alias(name) for name in _ERROR_SCHEMA.names[2:])
        return block_errors.groupBy("fit", "held_out").agg(*sum_exprs)

    def _movies(
        self,
        fits: Sequence[FitConfig],
        iterations: int,
        seed: int,
        checkpointer: IterationCheckpointer,
    ) -> DataFrame:
        """Run the ALS iterations and return the checkpointed output of the last movie half-step."""
        max_interval = self._width_at_once // sum(fit.width for fit in fits)
        checkpoint_interval = max(
            min(_CHECKPOINT_INTERVAL // len(fits), max_interval), 1
        )
        to_movies = None
        solve = partial(_solve_from_random_init, seed)
        for iteration in range(1, iterations):
            if iteration % checkpoint_interval:
                to_users = self._solve_then(
                    "movie", to_movies, fits, _route_to_training_blocks, solve=solve
                )
            else:
                movies = checkpointer.save(
                    self._meet("movie", to_movies, fits, solve), free_shuffles=True
                )
                to_users = self._at_home(
                    "movie", movies, fits, _route_to_training_blocks
                )
            to_movies = self._solve_then(
                "user", to_users, fits, _route_to_training_blocks
            )
            solve = _solve_from_messages
        return checkpointer.save(
            self._meet("movie", to_movies, fits, solve), free_shuffles=True
        )

    @cached_property
    def _n_received(self) -> dict[str, int]:
        """Number of vectors that each side's blocks receive in a half-step."""
        n_bytes = zeroifnull(F.sum(length("others")))
        return {
            side: blocks.agg(n_bytes).first()[0] // 8
            for side, blocks in self._blocks.items()
        }

    def _needs_waves(self, fit: FitConfig) -> bool:
        max_vectors = (_MIN_WAVES - 1) * self._values_per_wave / fit.width
        return (
            self._n_rows > max_vectors and max(self._n_received.values()) > max_vectors
        )

    def _fit_in_waves(self, fit: FitConfig, iterations: int, seed: int) -> DataFrame:
        """Train one fit in waves, deleting a side's old vectors before computing its new ones."""
        spark = self.rows.sparkSession
        checkpointers = {
            side: IterationCheckpointer(spark, keep=self._n_blocks + 1)
            for side in SIDE_ID_COLUMNS
        }
        users = None
        solve = partial(_solve_from_random_init, seed)
        for remaining in reversed(range(iterations)):
            movies = self._half_step("movie", users, fit, solve, checkpointers["movie"])
            users = self._half_step(
                "user",
                movies,
                fit,
                _solve_from_messages,
                checkpointers["user"],
                is_last=not remaining,
            )
            solve = _solve_from_messages
        movie_factors = movies.mapInArrow(
            partial(_pending_to_factor_rows, fit.width),
            from_arrow_schema(_FACTOR_SCHEMA),
        )
        movies = materialize(movie_factors, free_shuffles=True)
        checkpointers["movie"].clear()
        return _union_sides({"user": users, "movie": movies})

    def _half_step(
        self,
        side: str,
        pending: DataFrame | None,
        fit: FitConfig,
        solve: _BlockFunction,
        checkpointer: IterationCheckpointer,
        is_last: bool = False,
    ) -> DataFrame:
        """Solve ``side`` in waves and checkpoint pending vectors, or factor rows if ``is_last``."""
        block_fn, schema = (
            (_messages_to_factor_rows, _FACTOR_SCHEMA)
            if is_last
            else (_attach_routes, _PENDING_SCHEMA)
        )
        unified_schema = pa.unify_schemas([_MESSAGE_SCHEMA, schema])

        def finalize_unsplit_keys(
            packets: pa.Table, block: pa.Table, step: _HalfStep
        ) -> pa.Table:
            solved = solve(packets, block, step)
            partials = solved.filter(solved["home"].to_numpy() != _COMPLETE_VECTOR)
            complete = block_fn(
                _filter_messages(solved, "home", _COMPLETE_VECTOR), block, step
            ).cast(schema)
            return pa.concat_tables(
                [unified_schema.empty_table(), partials, complete],
                promote_options="default",
            )

        def run_wave(wave: np.ndarray) -> DataFrame:
            emit_messages = partial(_emit_pending_messages, fit.width, wave)
            messages = (
                None
                if pending is None
                else pending.mapInArrow(emit_messages, _MESSAGE_SPARK_SCHEMA)
            )
            spark_schema = from_arrow_schema(unified_schema)
            result = self._meet(
                side, messages, [fit], finalize_unsplit_keys, spark_schema, only=wave
            )
            return checkpointer.save(result, free_shuffles=True)

        checkpointer.clear()
        n_waves = math.ceil(self._n_received[side] * fit.width / self._values_per_wave)
        waves = np.array_split(np.arange(self._n_blocks), min(n_waves, self._n_blocks))
        wave_results = union_all(map(run_wave, waves))
        unsplit_vectors = wave_results.where(isnull("home")).select(*schema.names)
        if not self._n_levels[side]:
            return unsplit_vectors
        partials = wave_results.where(isnotnull("home")).select(*_MESSAGE_SCHEMA.names)
        split_vectors = self._at_home(
            side, partials, [fit], block_fn, from_arrow_schema(schema)
        )
        return unsplit_vectors.unionByName(
            checkpointer.save(split_vectors, free_shuffles=True)
        )

    def _lay_out(self, assigned_rows: DataFrame, side: str) -> DataFrame:
        other_side = OTHER_SIDE[side]
        rows = assigned_rows.select(
            col(f"{side}_block").alias("block"),
            col(f"{side}_home").alias("home"),
            col(SIDE_ID_COLUMNS[side]).alias("own"),
            col(SIDE_ID_COLUMNS[other_side]).alias("other"),
            col(f"{other_side}_block").alias("other_block"),
            "target",
            "fold",
        )
        if self._n_levels[side]:
            # A split key's home block records which blocks need its vector and, encoded as negative
            # numbers, which blocks hold its rows.
            destinations = explode(F.array("other_block", -1 - col("block"))).alias(
                "other_block"
            )
            routes = rows.dropna(subset="home").select(
                col("home").alias("block"), "own", destinations
            )
            rows = rows.unionByName(routes.distinct(), allowMissingColumns=True)
        schema = ", ".join(
            ["slot int", "block int", *(f"{name} binary" for name in _ARRAY_DTYPES)]
        )
        packed = self._by_block(rows).applyInArrow(_pack_block, schema)
        # Caching instead would retain the upstream shuffle files for the lifetime of the cache.
        return self._layouts.save_in_buckets(packed, "slot", self._n_blocks)

    def _meet(
        self,
        side: str,
        packets: DataFrame | None,
        fits: Sequence[FitConfig],
        block_fn: _BlockFunction,
        schema: StructType | str = _MESSAGE_SPARK_SCHEMA,
        arrays: Sequence[str] = tuple(_ARRAY_DTYPES),
        only: np.ndarray | None = None,
    ) -> DataFrame:
        """Cogroup each block of ``side`` with its messages and apply ``block_fn`` once per fit.

        If ``only`` is given, blocks not listed in it are not read.
        """
        steps = [
            _HalfStep(fit_index, fit.width, fit.penalties[side], fit.without_fold)
            for fit_index, fit in enumerate(fits)
        ]

        def process_block(messages: pa.Table, block: pa.Table) -> pa.Table:
            results = (
                block_fn(_filter_messages(messages, "fit", step.fit), block, step)
                for step in steps
            )
            return _split_into_batches(pa.concat_tables(results))

        layout = self._blocks[side].select("slot", "block", *arrays)
        if only is not None:
            layout = layout.where(col("slot").isin(self._slots[only].tolist()))
        blocks = layout.groupBy("slot")
        if packets is None:
            return blocks.applyInArrow(
                lambda block: process_block(_MESSAGE_SCHEMA.empty_table(), block),
                schema,
            )
        return (
            self._by_block(packets).cogroup(blocks).applyInArrow(process_block, schema)
        )

    def _at_home(
        self,
        side: str,
        solved: DataFrame,
        fits: Sequence[FitConfig],
        block_fn: _BlockFunction,
        schema: StructType | str = _MESSAGE_SPARK_SCHEMA,
    ) -> DataFrame:
        """Tree-aggregate the solver output of ``side`` into home blocks and apply ``block_fn``."""
        offset = pmod(col("block") - col("home"), lit(self._n_blocks))
        parent_block = (
            col("home") + floor(offset / self._pieces_per_sum)
        ) % self._n_blocks
        next_block = when(col("home") == _COMPLETE_VECTOR, col("block")).otherwise(
            parent_block.cast("int")
        )
        for _ in range(self._n_levels[side] - 1):
            grouped = self._by_block(solved.withColumn("block", next_block), "fit")
            solved = grouped.applyInArrow(
                _combine_partial_messages, _MESSAGE_SPARK_SCHEMA
            )
        home_messages = solved.withColumn("block", next_block)
        return self._meet(
            side,
            home_messages,
            fits,
            block_fn,
            schema,
            arrays=_ROUTE_COLUMNS + _SPLIT_KEY_COLUMNS,
        )

    def _solve_then(
        self,
        side: str,
        messages: DataFrame | None,
        fits: Sequence[FitConfig],
        block_fn: _BlockFunction,
        schema: StructType | str = _MESSAGE_SPARK_SCHEMA,
        solve: _BlockFunction | None = None,
    ) -> DataFrame:
        """Solve, then apply ``block_fn`` in home blocks. One task does both if no key is split."""
        solve = solve or _solve_from_messages
        if self._n_levels[side]:
            return self._at_home(
                side, self._meet(side, messages, fits, solve), fits, block_fn, schema
            )

        def solve_and_apply(
            packets: pa.Table, block: pa.Table, step: _HalfStep
        ) -> pa.Table:
            return block_fn(solve(packets, block, step), block, step)

        return self._meet(side, messages, fits, solve_and_apply, schema)

    def _by_block(self, rows: DataFrame, *keys: str) -> GroupedData:
        """Group rows with one block per partition, co-partitioned with the stored layouts."""
        keyed_rows = rows.withColumn("slot", get(lit(self._slots), col("block")))
        return keyed_rows.repartition(self._n_blocks, "slot").groupBy("slot", *keys)


def _union_sides(dfs_by_side: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(lit(side).alias("side"), "*") for side, df in dfs_by_side.items()
    )


def _find_partition_keys(spark: SparkSession, n_partitions: int) -> np.ndarray:
    """Return, for each of ``n_partitions`` partitions or buckets, an integer that hashes to it."""
    partition = pmod(F.hash(col("id").cast("int")), lit(n_partitions))
    for n_candidates in count(32 * n_partitions, 32 * n_partitions):
        partition_keys = (
            spark.range(n_candidates, numPartitions=1)
            .groupBy(partition)
            .min("id")
            .collect()
        )
        if len(partition_keys) == n_partitions:
            return np.array([key for _, key in sorted(partition_keys)], np.int32)


def _split_into_batches(rows: pa.Table) -> pa.Table:
    """Rechunk a table so that the JVM never has to hold all of it as a single batch."""
    batches = rows.to_batches(
        math.ceil(len(rows) * _BYTES_PER_BATCH / (rows.nbytes + 1)) or None
    )
    return pa.Table.from_batches(batches, rows.schema)


def _pack_block(rows: pa.Table) -> pa.Table:
    entries = rows.filter(rows["other"].is_valid()).sort_by("own")
    own_idx, keys = pd.factorize(entries["own"].to_numpy())
    other_idx, other_ids = pd.factorize(entries["other"].to_numpy())

    home_rows = rows.filter(rows["home"].is_null())
    by_route = home_rows.group_by(["other_block", "own"], use_threads=False)
    routes = by_route.aggregate([("fold", "min"), ("fold", "max")]).sort_by(
        "other_block"
    )
    route_keys = routes["own"].to_numpy()
    destinations = routes["other_block"].to_numpy()
    min_fold, max_fold = (
        routes[name].fill_null(_ANY_FOLD).to_numpy()
        for name in ("fold_min", "fold_max")
    )
    arrays = {
        "keys": keys,
        "homes": entries["home"]
        .fill_null(_COMPLETE_VECTOR)
        .to_numpy()[find_run_starts(own_idx)],
        "others": other_ids,
        "own": own_idx,
        "other": other_idx,
        "target": entries["target"].to_numpy(),
        "fold": entries["fold"].to_numpy(),
        "route_keys": route_keys[destinations >= 0],
        "route_blocks": destinations[destinations >= 0],
        "route_folds": np.where(min_fold == max_fold, min_fold, _ANY_FOLD)[
            destinations >= 0
        ],
        "piece_keys": route_keys[destinations < 0],
        "piece_blocks": -1 - destinations[destinations < 0],
    }
    packed = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _ARRAY_DTYPES.items()
    }
    return pa.table({name: rows[name][:1] for name in ("slot", "block")} | packed)


def _solve_from_messages(
    packets: pa.Table, block: pa.Table, step: _HalfStep
) -> pa.Table:
    return _solve_block(block, _build_feature_matrix(packets, block, step.width), step)


def _solve_from_random_init(
    seed: int, _: pa.Table, block: pa.Table, step: _HalfStep
) -> pa.Table:
    return _solve_block(
        block,
        _random_vectors(_get_block_array(block, "others"), step.width, seed),
        step,
    )


def _solve_block(block: pa.Table, features: np.ndarray, step: _HalfStep) -> pa.Table:
    """Return vectors for a block's unsplit keys and partial normal equations for its split keys."""
    keys = _get_block_array(block, "keys")
    homes = _get_block_array(block, "homes")
    block_id = block["block"][0].as_py()
    train_mask = step.learns_from(_get_block_array(block, "fold"))
    own_idx, other_idx, target = (
        _get_block_array(block, name)[train_mask] for name in ("own", "other", "target")
    )
    row_counts = np.bincount(own_idx, minlength=len(keys))
    offsets = np.cumsum(row_counts) - row_counts

    split_idx = np.flatnonzero((homes >= 0) & (row_counts > 0))
    gram_matrices = np.empty((len(split_idx), step.width + 1, step.width + 1))
    for gram, key_idx in zip(gram_matrices, split_idx):
        rows = slice(offsets[key_idx], offsets[key_idx] + row_counts[key_idx])
        augmented = np.column_stack(
            [features.take(other_idx[rows], axis=0), target[rows]]
        )
        gram[:] = augmented.T @ augmented
    # The bottom-right entry is not part of the normal equations, so it stores the row count.
    gram_matrices[:, -1, -1] = row_counts[split_idx]

    unsplit_idx = np.flatnonzero((homes < 0) & (row_counts > 0))
    unsplit_idx = unsplit_idx[np.argsort(row_counts[unsplit_idx], kind="stable")]
    vectors = np.empty((len(unsplit_idx), step.width))
    for run_start, run_end in pairwise(
        [*find_run_starts(row_counts[unsplit_idx]), len(unsplit_idx)]
    ):
        n_rows = row_counts[unsplit_idx[run_start]]
        batch_size = math.ceil(_ROWS_PER_SOLVE / n_rows)
        for start in range(run_start, run_end, batch_size):
            batch = slice(start, min(start + batch_size, run_end))
            rows = offsets[unsplit_idx[batch], None] + np.arange(n_rows)
            batch_features = features.take(other_idx[rows], axis=0)
            vectors[batch] = solve_batched_ridge(
                batch_features, target[rows], step.penalty * n_rows
            )

    partials = _build_messages(
        step.fit, block_id, homes[split_idx], _Vectors(keys[split_idx], gram_matrices)
    )
    complete = _build_messages_by_block(
        step.fit,
        np.full(len(unsplit_idx), block_id),
        _Vectors(keys[unsplit_idx], vectors),
    )
    return pa.concat_tables([partials, complete])


def _combine_partial_messages(packets: pa.Table) -> pa.Table:
    """Sum each split key's partials into one message, passing complete vectors through."""
    packets, is_complete = (
        packets.select(_MESSAGE_SCHEMA.names),
        packets["home"].to_numpy() == _COMPLETE_VECTOR,
    )
    vectors = packets.filter(is_complete).cast(_MESSAGE_SCHEMA)
    partials = packets.filter(~is_complete)
    if not len(partials):
        return vectors
    sums, first_idx = _sum_partials_by_key(
        partials, width=len(from_bytes(partials["values"][:1], np.float64))
    )
    fit, block, homes = (
        partials[name].to_numpy()[first_idx] for name in ("fit", "block", "home")
    )
    return pa.concat_tables([vectors, _build_messages(fit, block, homes, sums)])


def _sum_partials_by_key(partials: pa.Table, width: int) -> tuple[_Vectors, np.ndarray]:
    """Return the sum of the partials for each key and the row index of its first partial."""
    ids = from_bytes(partials["ids"], np.int64)
    values = from_bytes(partials["values"], np.float64)
    keys, first_idx, key_idx = np.unique(ids, return_index=True, return_inverse=True)
    sums = np.zeros((len(keys), width))
    np.add.at(sums, key_idx, values.reshape(-1, width))
    return _Vectors(keys, sums), first_idx


def _finalize_vectors(packets: pa.Table, step: _HalfStep) -> _Vectors:
    """Return all vectors of a home block, solving the normal equations of its split keys."""
    dim = step.width + 1
    (keys, flat_sums), _ = _sum_partials_by_key(
        packets.filter(packets["home"].to_numpy() >= 0), dim * dim
    )
    gram_matrices = flat_sums.reshape(-1, dim, dim)
    ridge = step.penalty * gram_matrices[:, -1:, -1:] * np.eye(step.width)
    solutions = np.linalg.solve(
        gram_matrices[:, :-1, :-1] + ridge, gram_matrices[:, :-1, -1:]
    )[..., 0]
    return _unpack_by_home(packets, step.width).plus(_Vectors(keys, solutions))


def _route_to_training_blocks(
    packets: pa.Table, block: pa.Table, step: _HalfStep
) -> pa.Table:
    """Route a home block's vectors to the other side's blocks that need them for training."""
    route_keys, destinations, folds = (
        _get_block_array(block, name) for name in _ROUTE_COLUMNS
    )
    train_mask = step.learns_from(folds)
    return _route_vectors(
        packets, step, route_keys[train_mask], destinations[train_mask]
    )


def _route_to_all_folds(
    packets: pa.Table, block: pa.Table, step: _HalfStep
) -> pa.Table:
    """Like ``_route_to_training_blocks``, but include blocks that use a vector only for scoring."""
    return _route_to_training_blocks(packets, block, step._replace(without_fold=None))


def _route_split_key_vectors(
    packets: pa.Table, block: pa.Table, step: _HalfStep
) -> pa.Table:
    """Route the vectors of a home block's split keys to the blocks that hold their rows."""
    return _route_vectors(
        packets,
        step,
        *(_get_block_array(block, name) for name in _SPLIT_KEY_COLUMNS),
        _SPLIT_KEY_VECTOR,
    )


def _route_vectors(
    packets: pa.Table,
    step: _HalfStep,
    route_keys: np.ndarray,
    destinations: np.ndarray,
    home: int = _COMPLETE_VECTOR,
) -> pa.Table:
    """Build messages that send each route key's vector, if it has one, to its destination block."""
    ids, vectors = _finalize_vectors(packets, step)
    vector_idx = pd.Index(ids).get_indexer(route_keys)
    matched = np.flatnonzero(vector_idx >= 0)
    outgoing = _Vectors(route_keys[matched], vectors.take(vector_idx[matched], axis=0))
    return _build_messages_by_block(step.fit, destinations[matched], outgoing, home)


def _attach_routes(packets: pa.Table, block: pa.Table, step: _HalfStep) -> pa.Table:
    """Pack each of a home block's vectors once, with the other side's blocks that train on it."""
    route_keys, destinations, folds = (
        _get_block_array(block, name) for name in _ROUTE_COLUMNS
    )
    train_mask, (ids, vectors) = step.learns_from(folds), _finalize_vectors(
        packets, step
    )
    vector_idx = pd.Index(ids).get_indexer(route_keys[train_mask])
    vector_idx, destinations = (
        vector_idx[vector_idx >= 0],
        destinations[train_mask][vector_idx >= 0],
    )
    n_routes = np.bincount(vector_idx, minlength=len(ids)).astype(np.int32)
    offsets = np.arange(0, len(ids), _MAX_KEYS_PER_MESSAGE)
    sizes = np.diff(offsets, append=len(ids))
    per_key_columns = (to_bytes(array, sizes) for array in (ids, vectors, n_routes))
    routes = to_bytes(
        destinations[np.argsort(vector_idx, kind="stable")],
        np.add.reduceat(n_routes, offsets),
    )
    return pa.table(
        [np.full(len(sizes), step.fit, np.int32), *per_key_columns, routes],
        schema=_PENDING_SCHEMA,
    )


def _emit_pending_messages(width: int, wave: np.ndarray, batches: Batches) -> Batches:
    """Yield small batches of messages that send pending vectors to the blocks in ``wave``."""
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        ids, vectors = _unpack_vectors(row, width)
        n_routes, destinations = (
            from_bytes(row[name], np.int32) for name in ("n_routes", "blocks")
        )
        vector_idx = np.repeat(np.arange(len(ids)), n_routes)
        route_idx = np.flatnonzero(np.isin(destinations, wave))
        route_idx = route_idx[np.argsort(destinations[route_idx], kind="stable")]
        for start in range(0, len(route_idx), _MAX_KEYS_PER_MESSAGE):
            chunk = route_idx[start : start + _MAX_KEYS_PER_MESSAGE]
            outgoing = _Vectors(
                ids[vector_idx[chunk]], vectors.take(vector_idx[chunk], axis=0)
            )
            yield from _build_messages_by_block(
                row["fit"][0].as_py(), destinations[chunk], outgoing
            ).to_batches()


def _pending_to_factor_rows(width: int, batches: Batches) -> Batches:
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        ids, vectors = _unpack_vectors(row, width)
        fit = pa.repeat(row["fit"][0], len(ids))
        yield pa.record_batch([fit, ids, to_vectors(vectors)], schema=_FACTOR_SCHEMA)


def _messages_to_factor_rows(
    packets: pa.Table, _: pa.Table, step: _HalfStep
) -> pa.Table:
    ids, vectors = _finalize_vectors(packets, step)
    fit = np.full(len(ids), step.fit, np.int32)
    return pa.table([fit, ids, to_vectors(vectors)], schema=_FACTOR_SCHEMA)


def _evaluate_block(packets: pa.Table, block: pa.Table, step: _HalfStep) -> pa.Table:
    """Run a block's final solve, score its rows, and return training and held-out error sums."""
    features = _build_feature_matrix(packets, block, step.width)
    solved = _unpack_by_home(_solve_block(block, features, step), step.width)
    vectors = solved.plus(_unpack_by_home(packets, step.width, _SPLIT_KEY_VECTOR)).of(
        _get_block_array(block, "keys")
    )
    own_idx, other_idx, target = (
        _get_block_array(block, name) for name in ("own", "other", "target")
    )
    residuals = target.copy()
    for start in range(0, len(own_idx), _ROWS_PER_SOLVE):
        rows = slice(start, start + _ROWS_PER_SOLVE)
        residuals[rows] -= np.einsum(
            "ij,ij->i", vectors[own_idx[rows]], features[other_idx[rows]]
        )

    is_held_out = _get_block_array(block, "fold") == step.without_fold
    metrics = (
        np.ones(len(own_idx)),
        target**2,
        ~np.isnan(residuals),
        np.nan_to_num(residuals) ** 2,
    )
    sums = (np.bincount(is_held_out, values, minlength=2) for values in metrics)
    return pa.table([[step.fit] * 2, [False, True], *sums], schema=_ERROR_SCHEMA)


def _build_messages_by_block(
    fit: int, destinations: np.ndarray, vectors: _Vectors, home: int = _COMPLETE_VECTOR
) -> pa.Table:
    """Build messages from vectors already sorted by destination, slicing them by offsets only."""
    run_lengths = np.diff(find_run_starts(destinations), append=len(destinations))
    offsets = np.flatnonzero(
        positions_in_runs(run_lengths) % _MAX_KEYS_PER_MESSAGE == 0
    )
    return _build_messages(
        fit,
        destinations[offsets],
        home,
        vectors,
        np.diff(offsets, append=len(destinations)),
    )


def _build_messages(
    fit: np.ndarray | int,
    block: np.ndarray | int,
    home: np.ndarray | int,
    vectors: _Vectors,
    sizes: np.ndarray | None = None,
) -> pa.Table:
    """Pack consecutive vectors into messages of the given ``sizes`` (one each by default)."""
    sizes = np.ones(len(vectors.ids), dtype=int) if sizes is None else sizes
    header_columns = (
        np.full(len(sizes), value, np.int32) for value in (block, fit, home)
    )
    return pa.table(
        [*header_columns, *(to_bytes(array, sizes) for array in vectors)],
        schema=_MESSAGE_SCHEMA,
    )


def _filter_messages(packets: pa.Table, column: str, value: int) -> pa.Table:
    """Return the messages where ``column`` equals ``value``, without copying if all match."""
    matches = packets[column].to_numpy() == value
    return packets if matches.all() else packets.filter(matches)


def _build_feature_matrix(packets: pa.Table, block: pa.Table, width: int) -> np.ndarray:
    """Return the vectors for a block's ``others`` (NaN if missing), copying each only once."""
    vector_messages = _filter_messages(packets, "home", _COMPLETE_VECTOR)
    other_ids = _get_block_array(block, "others")
    row_idx = pd.Index(other_ids).get_indexer(
        from_bytes(vector_messages["ids"], np.int64)
    )
    # Vectors that the block does not need get index -1 and are written to the extra last row.
    features = np.full((len(other_ids) + 1, width), np.nan)
    for payload in vector_messages["values"]:
        vectors = np.frombuffer(payload.as_buffer(), np.float64).reshape(-1, width)
        features[row_idx[: len(vectors)]] = vectors
        row_idx = row_idx[len(vectors) :]
    return features[:-1]


def _unpack_by_home(
    packets: pa.Table, width: int, home: int = _COMPLETE_VECTOR
) -> _Vectors:
    return _unpack_vectors(_filter_messages(packets, "home", home), width)


def _unpack_vectors(packets: pa.Table | pa.RecordBatch, width: int) -> _Vectors:
    values = from_bytes(packets["values"], np.float64)
    return _Vectors(from_bytes(packets["ids"], np.int64), values.reshape(-1, width))


def _get_block_array(block: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(block[name][0].as_buffer(), _ARRAY_DTYPES[name])


def _random_vectors(ids: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Generate a deterministic random vector for each id, with values uniform in [-0.5, 0.5)."""
    id_seeds = mix_hash64(
        ids.view(np.uint64) + mix_hash64(np.array([seed]).view(np.uint64))
    )
    increments = np.arange(1, width + 1, dtype=np.uint64) * GOLDEN_GAMMA
    vectors = np.empty((len(ids), width))
    for start in range(0, len(ids), _ROWS_PER_SOLVE):
        chunk = slice(start, start + _ROWS_PER_SOLVE)
        vectors[chunk] = mix_hash64(id_seeds[chunk, None] + increments) / 2.0**64 - 0.5
    return vectors
