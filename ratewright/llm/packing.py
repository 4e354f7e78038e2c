"""Pack document pieces into training sequences with best-two-fit bin packing.

The algorithm (Friesen and Langston, 1991) greedily fills one sequence at a time with the longest
pieces that fit, then swaps the shortest for the two unpacked pieces that best fill the freed space.

It depends only on piece lengths, so the plan is computed from the global length histogram, which
has at most ``capacity`` entries. Spark then assigns pieces to the planned slots. The result matches
a sequential run over the whole corpus, with no space wasted at partition boundaries.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from ratewright.llm.frames import ROW_COL, unpack_row_struct, row_struct
from ratewright.operators.ranking import add_global_row_number
from ratewright.sources.tables import create_small_table
from ratewright.sources.workspace import materialize

_PLACEMENTS_SCHEMA = (
    "length long, first_number long, last_number long, copies long, "
    "first_sequence long, first_offset long"
)


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``copies[length]`` pieces of each length."""

    copies: Counter[int]
    repeats: int


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    length_col: str = "length",
    order_cols: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add each piece's ``sequence_id`` (consecutive from 0) and its ``offset`` in that sequence.

    Ties in length are broken by ``order_cols``, nulls first. Duplicate rows each get their own
    slot, and empty input gives empty output. Existing ``sequence_id`` and ``offset`` columns are
    replaced; all others are preserved. Raises ``ValueError`` if a length is null or outside 1 to
    ``capacity``, which never happens for the output of ``tokenize_into_pieces``.
    """
    keyed_df = materialize(
        pieces_df.select(row_struct(), monotonically_increasing_id().alias("key"))
    )
    length = col(ROW_COL)[length_col].cast("long")
    valid_length = when(length.between(1, capacity), length)
    histogram = dict(keyed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    tie_break = struct(*(col(ROW_COL)[name] for name in order_cols))
    lengths_df = keyed_df.select(
        "key", length.alias("length"), tie_break.alias("tie_break")
    )
    numbered_df = add_global_row_number(lengths_df, ["length", "tie_break"], "number")
    placements_df = create_small_table(
        pieces_df.sparkSession,
        _iter_placements(histogram, capacity),
        _PLACEMENTS_SCHEMA,
    )
    assignments_df = (
        numbered_df.join(broadcast(placements_df), "length")
        .filter("number BETWEEN first_number AND last_number")
        .selectExpr(
            "key",
            "first_sequence + (number - first_number) DIV copies AS sequence_id",
            "first_offset + (number - first_number) % copies * length AS offset",
        )
    )
    new_cols = {name: col(name) for name in ("sequence_id", "offset")}
    return unpack_row_struct(keyed_df.join(assignments_df, "key"), new_cols)


def assemble_sequences(
    placed: DataFrame, id_col: str = "doc_id", shared: Sequence[str] = ()
) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    The ``shared`` columns are preserved and must be constant within each sequence.
    """
    pieces = sort_array(collect_list(struct("offset", id_col, "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        placed.groupBy(*shared, "sequence_id")
        .agg(pieces)
        .select(
            *shared,
            "sequence_id",
            col("pieces")[id_col].alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            concatenated_ids.alias("ids"),
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns, in fill order, for ``histogram[length]`` pieces of each length.

    A pattern repeats until too few pieces of one of its lengths remain. That happens at most
    ``capacity / length + 1`` times per length, so the plan size is bounded by ``capacity`` alone.
    """
    remaining = np.zeros(capacity + 1, dtype=np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        required = _fill_greedily(remaining, capacity)
        copies = required.copy()
        if pair := _find_tighter_pair(remaining, required, capacity):
            copies = required - Counter([min(required)]) + Counter(pair)
            required.update(pair)
        repeats = 1 + min(
            int(remaining[size] - required[size]) // n for size, n in copies.items()
        )
        for size, n in copies.items():
            remaining[size] -= n * repeats
        yield PackingPattern(copies, repeats)


def _fill_greedily(remaining: np.ndarray, capacity: int) -> Counter[int]:
    """Repeatedly select the longest piece that fits, and return the counts by length."""
    selected = Counter()
    free_space = capacity
    max_size = capacity
    while (available := np.flatnonzero(remaining[: max_size + 1])).size:
        size = int(available[-1])
        selected[size] = min(int(remaining[size]), free_space // size)
        free_space -= size * selected[size]
        max_size = min(free_space, size - 1)
    return selected


def _find_tighter_pair(
    remaining: np.ndarray, selected: Counter[int], capacity: int
) -> tuple[int, int] | None:
    """Return the lengths of the two unpacked pieces that best replace the shortest selected one.

    Returns ``None`` if no pair fits more tightly. Ties go to the most balanced pair, which saves
    short pieces for later gaps. A sequence's only piece is never replaced, since it would just
    start the next sequence.
    """
    if selected.total() < 2:
        return None
    shortest = min(selected)
    free_space = capacity - sum(size * n for size, n in selected.items()) + shortest
    unpacked = remaining.copy()
    unpacked[list(selected)] -= list(selected.values())
    sizes = np.flatnonzero(unpacked[:free_space])
    max_partner_size = np.minimum(
        free_space - sizes, np.where(unpacked[sizes] > 1, sizes, sizes - 1)
    )
    partner_idx = np.searchsorted(sizes, max_partner_size, side="right") - 1
    totals = np.where(partner_idx >= 0, sizes + sizes[partner_idx], 0)
    if totals.max(initial=0) <= shortest:
        return None
    best_idx = totals.argmax()
    return int(sizes[best_idx]), int(sizes[partner_idx[best_idx]])


def _iter_placements(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``_PLACEMENTS_SCHEMA`` rows, with pieces numbered from 1 in order of length."""
    next_number, n_shorter = {}, 0
    for length in sorted(histogram):
        next_number[length] = n_shorter + 1
        n_shorter += histogram[length]
    sequence_id = 0
    for pattern in best_two_fit(histogram, capacity):
        offset = 0
        for length, copies in sorted(pattern.copies.items(), reverse=True):
            first_number = next_number[length]
            next_number[length] += copies * pattern.repeats
            yield length, first_number, next_number[
                length
            ] - 1, copies, sequence_id, offset
            offset += copies * length
        sequence_id += pattern.repeats
