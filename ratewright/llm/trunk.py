"""Build a suffix tree's trunk (its frequent contexts) and attach global counts to each text block.

Each block sends its distinct (trunk context, word) pairs and their local counts to the pairs' hash
buckets. Each bucket sums the counts and responds with the totals and an id for each word. The
counts grow with the corpus, and this way they are never collected on a single node.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, monotonically_increasing_id

from ratewright.llm.branches import NO_WORD_ID, TreeSettings, Trunk
from ratewright.llm.contexts import (
    ROOT_STATE,
    ContextTree,
    Tokens,
    compress,
    iter_context_batches,
    expand,
)
from ratewright.llm.kernels import iter_slices
from ratewright.llm.parcels import (
    Routing,
    group_by_bucket,
    representative_indices,
    pack_int_records,
    unpack_int_records,
)
from ratewright.operators.arrays import (
    CELLS_SCHEMA,
    Batches,
    collect_cell_sums,
    from_bytes,
    to_nonzero_cells,
    to_bytes,
    to_lists,
)
from ratewright.session import get_shuffle_partitions
from ratewright.sources.workspace import IterationCheckpointer, materialize

_CELLS_TYPE = f"array<struct<{CELLS_SCHEMA}>>"

# A context is included in the trunk if it precedes at least this many sampled tokens.
_MIN_SAMPLE_COUNT = 16
_SAMPLES_PER_BUCKET = 64
_SAMPLES_PER_PARTITION = 256
_CONTEXTS_PER_PARTITION = 64


@dataclass(frozen=True)
class CountedBlock:
    """A block of texts, encoded as indices (``entries``) into (trunk state, word id) pairs.

    ``counts[d]`` holds how often each pair's word follows the last ``d`` tokens of its state
    across the whole training corpus.
    """

    lengths: np.ndarray
    is_learned: np.ndarray
    entries: np.ndarray
    states: np.ndarray
    words: np.ndarray
    counts: list[np.ndarray]

    @classmethod
    def each_of(cls, batch: pa.RecordBatch) -> Iterator["CountedBlock"]:
        """Deserialize one block per row from a batch of the ``build_trunk`` output."""
        for arrays in batch["arrays"]:
            lengths, is_learned, entries, states, words, *counts = map(
                expand, arrays.as_py()
            )
            yield cls(
                lengths, is_learned, entries.astype(np.int64), states, words, counts
            )


def build_trunk(
    texts: DataFrame, settings: TreeSettings
) -> tuple[Trunk, DataFrame, int]:
    """Return the trunk, counted blocks and number of buckets for ``(id, text, is_learned)`` rows.

    Each block row has a ``block`` id, its text ``ids``, the ``arrays`` of a ``CountedBlock``, and
    its tokens' log-likelihood ``gains`` per trunk context. Every text is tokenized once.
    """
    checkpointer = IterationCheckpointer(texts.sparkSession)
    blocks = checkpointer.save(_tokenize_into_blocks(texts, settings.block_bytes))
    n_tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 1
    n_buckets = -(-n_tokens // settings.bucket_tokens)
    tree = _find_frequent_contexts(blocks, n_tokens, settings)

    def build_requests(batches: Batches) -> Batches:
        for block_id, tokens, is_training in _iter_blocks(batches):
            transitions = tree.transitions(tokens)
            counts = tree.count(transitions, is_training.repeat(tokens.lengths))
            order, buckets, sizes = Routing.of(transitions.keys % np.uint64(n_buckets))
            yield pa.record_batch(
                {
                    "asker": np.full(len(buckets), block_id),
                    "bucket": buckets,
                    "keys": to_bytes(transitions.keys[order], sizes),
                    "numbers": pack_int_records(
                        np.c_[transitions.states[order], counts[order]], sizes
                    ),
                }
            )

    requests = blocks.mapInArrow(
        build_requests, "asker long, bucket long, keys binary, numbers binary"
    )
    responses = group_by_bucket(requests, n_buckets).applyInArrow(
        lambda bucket_requests: _aggregate_bucket_counts(
            bucket_requests, n_buckets, len(tree)
        ),
        f"asker long, bucket int, numbers binary, sizes {_CELLS_TYPE}",
    )
    responses = materialize(responses, free_shuffles=True)
    trunk = Trunk(
        settings,
        tree,
        *collect_cell_sums(responses.select(inline("sizes")), (2, len(tree))),
    )
    cogrouped = blocks.groupBy("block").cogroup(
        responses.drop("sizes").groupBy("asker")
    )
    counted_blocks = cogrouped.applyInArrow(
        lambda block_row, block_responses: _build_counted_block(
            trunk, n_buckets, block_row, block_responses
        ),
        f"block long, ids {dict(blocks.dtypes)['ids']}, arrays array<binary>, gains {_CELLS_TYPE}",
    )
    return trunk, checkpointer.save(counted_blocks, free_shuffles=True), n_buckets


def to_single_row_list(
    values: np.ndarray | pa.Array, requests: pa.Table
) -> pa.ListArray:
    """Build a response column with bucket-level ``values`` in one row and empty lists elsewhere."""
    lengths = np.zeros(len(requests), dtype=np.int64)
    lengths[requests["bucket"][0].as_py() % len(requests)] = len(values)
    return to_lists(values, lengths)


def _tokenize_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row of ids and tokens per block. Materialize it to keep the block ids stable."""

    def tokenize(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], block_bytes):
                tokens = Tokens.of(batch["text"][row_slice])
                is_training = batch["is_learned"][row_slice].cast(pa.uint8()).to_numpy()
                yield pa.record_batch(
                    {
                        "ids": to_lists(batch["id"][row_slice], [len(tokens.lengths)]),
                        "n_tokens": [len(tokens.codes)],
                        "arrays": [[*map(compress, (*tokens, is_training))]],
                    }
                )
        pa.default_memory_pool().release_unused()

    ids_field = f"ids array<{dict(texts.dtypes)['id']}>"
    blocks = texts.mapInArrow(
        tokenize, f"{ids_field}, n_tokens long, arrays array<binary>"
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def _iter_blocks(batches: Batches) -> Iterator[tuple[int, Tokens, np.ndarray]]:
    for batch in batches:
        for block_id, arrays in zip(batch["block"], batch["arrays"]):
            *token_arrays, is_training = map(expand, arrays.as_py())
            yield block_id.as_py(), Tokens(*token_arrays), is_training


def _find_frequent_contexts(
    blocks: DataFrame, n_tokens: int, settings: TreeSettings
) -> ContextTree:
    """Find contexts with enough occurrences to fill 1/4 of a bucket and 1/16 of a partition.

    Frequencies are estimated from a random sample of tokens, and the number of contexts is capped
    in proportion to the number of shuffle partitions. The trunk and branches follow the same
    rules, so the selection does not affect any score.
    """
    n_partitions = get_shuffle_partitions(blocks.sparkSession)
    sample_rate = min(
        _SAMPLES_PER_BUCKET / settings.bucket_tokens,
        _SAMPLES_PER_PARTITION * n_partitions / n_tokens,
        1,
    )

    def sample_contexts(batches: Batches) -> Batches:
        for block_id, tokens, _ in _iter_blocks(batches):
            random_values = np.random.default_rng(block_id).random(len(tokens.codes))
            yield from iter_context_batches(
                tokens, np.flatnonzero(random_values < sample_rate), settings.max_depth
            )

    samples = blocks.mapInArrow(sample_contexts, "key long, parent long, depth long")
    frequent = (
        samples.groupBy(*samples.columns)
        .count()
        .where(col("count") >= _MIN_SAMPLE_COUNT)
    )
    # A parent is at least as frequent as its children, so it sorts before them.
    top_contexts = frequent.orderBy(desc("count"), "depth").limit(
        _CONTEXTS_PER_PARTITION * n_partitions
    )
    nodes = top_contexts.toArrow().sort_by(
        [("depth", "ascending"), ("count", "descending")]
    )
    keys, parents, depths, _ = (np.r_[0, column.to_numpy()] for column in nodes.columns)
    return ContextTree(
        keys.view(np.uint64), pd.Index(keys).get_indexer(parents), depths
    )


def _aggregate_bucket_counts(
    requests: pa.Table, n_buckets: int, n_states: int
) -> pa.Table:
    """Sum each pair's counts and assign word ids to root-context pairs, most frequent first."""
    (states, counts), sizes = unpack_int_records(requests["numbers"], 2)
    codes, keys = pd.factorize(from_bytes(requests["keys"], np.uint64))
    states, totals = states[representative_indices(codes, len(keys))], np.bincount(
        codes, counts
    )
    root_pairs = np.flatnonzero((states == ROOT_STATE) & (totals > 0))
    word_ids = np.full(len(keys), NO_WORD_ID)
    first_word_id = requests["bucket"][0].as_py() + 1
    frequency_order = root_pairs[np.lexsort((keys[root_pairs], -totals[root_pairs]))]
    word_ids[frequency_order] = first_word_id + n_buckets * np.arange(len(root_pairs))

    state_counts = np.array(
        [np.bincount(states, values, n_states) for values in (totals, totals > 0)]
    )
    payloads = pack_int_records(
        np.c_[totals.astype(np.int64)[codes], word_ids[codes]], sizes
    )
    responses = requests.select(["asker", "bucket"]).append_column("numbers", payloads)
    cells = to_nonzero_cells(state_counts).to_struct_array()
    return responses.append_column("sizes", to_single_row_list(cells, requests))


def _build_counted_block(
    trunk: Trunk, n_buckets: int, block_row: pa.Table, responses: pa.Table
) -> pa.Table:
    ((_, tokens, is_training),), tree = _iter_blocks(block_row.to_batches()), trunk.tree
    transitions = tree.transitions(tokens)
    request_order = Routing.of(transitions.keys % np.uint64(n_buckets)).order
    totals, word_ids = np.empty((2, len(request_order)), dtype=np.int64)
    records, _ = unpack_int_records(responses.sort_by("bucket")["numbers"], 2)
    totals[request_order], word_ids[request_order] = records

    pairs = np.arange(len(totals))
    depths = tree.depths[transitions.states]
    counts = np.zeros((trunk.settings.max_depth + 1, len(pairs)), dtype=np.int64)
    for depth in reversed([0, *tree.levels()]):
        indices = np.flatnonzero(depths >= depth)
        counts[depth, indices], pairs[indices] = (
            totals[pairs[indices]],
            transitions.parents[pairs[indices]],
        )

    local_counts = tree.count(transitions, is_training.repeat(tokens.lengths))
    indices = np.flatnonzero(local_counts * depths)
    states = transitions.states[indices]
    state_probs, parent_probs = (
        trunk.probabilities(nodes, counts[:, indices], left_out=1)
        for nodes in (states, tree.parents[states])
    )
    gains = np.bincount(
        states, local_counts[indices] * np.log(state_probs / parent_probs)
    ).astype(float)
    cells = to_nonzero_cells(gains).to_struct_array()
    arrays = (
        tokens.lengths,
        is_training,
        transitions.entries,
        transitions.states,
        word_ids[pairs],
        *counts,
    )
    result = block_row.select(["block", "ids"]).append_column(
        "arrays", [[[*map(compress, arrays)]]]
    )
    return result.append_column("gains", to_lists(cells, [len(cells)]))
