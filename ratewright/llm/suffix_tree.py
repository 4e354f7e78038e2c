"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The model predicts each word from a variable-length context. A context is a candidate if it occurs
often enough, and is retained if its next-word distribution diverges from that of its next shorter
suffix. Each word is scored using the longest retained context that is a suffix of the preceding text.

The tree is larger than its training text, so it is never materialized. Each token is shuffled once,
to the bucket for its branch, where a single task fits the branch and scores the token. Buckets are
processed in passes, each of which frees its shuffle files before the next starts. The few contexts
too frequent for a single task form the trunk, which is counted up front.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    zip_with,
)

from ratewright.llm.branches import (
    NO_WORD_ID,
    TokenOccurrences,
    TreeSettings,
    Trunk,
    fit_and_score_branches,
)
from ratewright.llm.contexts import ROOT_STATE, extend_context_hashes
from ratewright.llm.kernels import utf8_bytes
from ratewright.llm.parcels import (
    Routing,
    group_by_bucket,
    pack_int_records,
    unpack_int_records,
)
from ratewright.llm.trunk import CountedBlock, build_trunk, to_single_row_list
from ratewright.operators.arrays import (
    Batches,
    collect_cell_sums,
    from_bytes,
    find_run_starts,
    to_bytes,
    to_lists,
)
from ratewright.operators.joins import union_all
from ratewright.sources.workspace import materialize

_METRIC_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}

# A shuffled token record has four fixed fields (text index delta with the training flag, state,
# word and word count), followed by one slot per depth.
_N_FIXED_FIELDS = 4


@dataclass(frozen=True)
class ScoredTexts:
    """Per-text ``scores``, with the number of training tokens and of retained contexts."""

    scores: DataFrame
    train_tokens: int
    n_contexts: int


def score_texts(
    docs: DataFrame,
    learn_from: Column | DataFrame,
    settings: TreeSettings = TreeSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ScoredTexts:
    """Score each row of ``docs``, returning its id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``learn_from`` is either a predicate that selects the training rows or a separate DataFrame of
    training texts; the tree is trained on all of their tokens. A text's tokens are its words, with
    ASCII letters lowercased, plus one end token. ``score`` is the log10 probability of the whole
    text, ``base_score`` is the same without context (unigram), and ``n_known`` is the number of
    tokens seen in training. Results are independent of partitioning.

    A null or empty text consists of one end token. Duplicate rows and rows with null ids are trained
    on and returned once per occurrence. With no training rows, every text scores 0. Other columns
    are ignored. Empty input returns empty scores.
    """
    text = utf8_bytes(text_col).alias("text")
    id_struct = struct(col(id_col).alias("value")).alias("id")
    if isinstance(learn_from, DataFrame):
        train_texts = learn_from.select(text, lit(True).alias("is_learned"))
        texts = docs.select(id_struct, text, lit(False).alias("is_learned"))
        texts = texts.unionByName(train_texts, allowMissingColumns=True)
    else:
        texts = docs.select(
            id_struct, text, learn_from.eqNullSafe(True).alias("is_learned")
        )

    trunk, blocks, n_buckets = build_trunk(texts, settings)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_passes = min(settings.n_waves, -(-n_buckets // n_cores))
    passes = (
        BranchPass(index, n_passes, -(-n_buckets // n_passes))
        for index in range(n_passes)
    )
    branch_results = union_all(
        materialize(_score_branches(trunk, blocks, branch_pass), free_shuffles=True)
        for branch_pass in passes
    )

    anchors = (
        branch_results.select(explode("anchors").alias("state"))
        .distinct()
        .toArrow()["state"]
    )
    gains = collect_cell_sums(blocks.select(inline("gains")), (len(trunk.tree),))
    retained = trunk.retained(gains, anchors.to_numpy())
    n_contexts = int(retained.sum()) + (
        branch_results.agg(F.sum("n_contexts")).first()[0] or 0
    )
    scores = _add_branch_gains(
        _score_trunk(trunk, retained, blocks), branch_results
    ).dropna(subset="id")
    output_df = scores.select(col("id.value").alias(id_col), *_METRIC_TYPES)
    return ScoredTexts(output_df, int(trunk.n_tokens[ROOT_STATE]), n_contexts)


@dataclass(frozen=True)
class BranchPass:
    """One pass over an equal share of the branches, hash-partitioned into ``n_buckets`` buckets."""

    number: int
    n_waves: int
    n_buckets: int

    def parcels(self, trunk: Trunk, block: CountedBlock) -> tuple[np.ndarray, pa.Array]:
        """Return the buckets a block's tokens map to in this pass, and the packed records for each.

        A record's leading slots hold the words preceding its state; the rest hold its trunk counts.
        """
        max_depth = trunk.settings.max_depth
        entries = block.entries
        # A context cannot be more frequent than its rarest word.
        is_frequent = block.counts[0] >= trunk.settings.min_count
        context_words = np.where(is_frequent, block.words, NO_WORD_ID)[entries]
        states = block.states[entries]
        depths = trunk.tree.depths.astype(np.int8)[block.states][entries]
        preceding = context_words.take(
            np.arange(-1, len(entries) - 1) - depths, mode="wrap"
        )
        indices = np.flatnonzero(
            ((preceding + states) % self.n_waves == self.number)
            & (preceding != NO_WORD_ID)
        )

        text_indices = np.arange(len(block.lengths), dtype=np.int32).repeat(
            block.lengths
        )[indices]
        text_starts = np.cumsum(block.lengths) - block.lengths
        n_preceding = (
            np.minimum(indices - text_starts[text_indices] + 1, max_depth)
            - depths[indices]
        )
        branch_keys = extend_context_hashes(
            trunk.tree.keys[states[indices]], preceding[indices].astype(np.uint64)
        )
        in_branch = np.flatnonzero(n_preceding > 0)
        order, buckets, sizes = Routing.of(
            branch_keys[in_branch] % np.uint64(self.n_buckets)
        )
        order = in_branch[order]
        indices = indices[order]
        text_indices = text_indices[order]
        n_preceding = n_preceding[order]

        text_deltas = np.diff(text_indices, prepend=0)
        bucket_starts = np.cumsum(sizes) - sizes
        text_deltas[bucket_starts] = text_indices[bucket_starts]
        token_entries = entries[indices]
        depths = depths[indices]
        fields = [2 * text_deltas + block.is_learned[text_indices], states[indices]]
        fields += [block.words[token_entries], block.counts[0][token_entries]]
        for offset in range(max_depth):
            slot = context_words.take(indices - depths - offset - 1, mode="wrap") * (
                n_preceding > offset
            )
            counts = block.counts[max_depth - offset]
            slot = slot.astype(np.result_type(slot, counts), copy=False)
            in_trunk = np.flatnonzero(depths >= max_depth - offset)
            slot[in_trunk] = counts[token_entries[in_trunk]]
            fields.append(slot)
        return buckets, pack_int_records(np.stack(fields, axis=1), sizes)


def _score_branches(
    trunk: Trunk, blocks: DataFrame, branch_pass: BranchPass
) -> DataFrame:
    """Return one pass's per-text score gains, anchors and retained context counts, by block."""

    def route_tokens(batches: Batches) -> Batches:
        for batch in batches:
            for block_id, block in zip(
                batch["block"].to_numpy(), CountedBlock.each_of(batch)
            ):
                buckets, tokens = branch_pass.parcels(trunk, block)
                columns = np.full(len(buckets), block_id), buckets, tokens
                yield pa.record_batch(list(columns), ["block", "bucket", "tokens"])

    retained_schema = "anchors array<long>, n_contexts long"
    block_arrays = blocks.select("block", "arrays")
    routed_tokens = block_arrays.mapInArrow(
        route_tokens, "block long, bucket long, tokens binary"
    )
    bucket_results = group_by_bucket(routed_tokens, branch_pass.n_buckets).applyInArrow(
        lambda payloads: _score_bucket(trunk, payloads),
        f"block long, texts binary, gains binary, {retained_schema}",
    )
    return bucket_results.groupBy("block").applyInArrow(
        _sum_bucket_results, f"block long, gains array<double>, {retained_schema}"
    )


def _score_bucket(trunk: Trunk, payloads: pa.Table) -> pa.Table:
    """Fit a bucket's branches and return each payload's delta-encoded text indices and score gains."""
    max_depth = trunk.settings.max_depth
    fields, sizes = unpack_int_records(payloads["tokens"], _N_FIXED_FIELDS + max_depth)
    headers, states, words, word_counts, *slots = fields
    n_preceding = max_depth - trunk.tree.depths[states]
    preceding = [slot * (n_preceding > offset) for offset, slot in enumerate(slots)]
    occurrences = TokenOccurrences(
        headers & 1, states, words, [word_counts, *reversed(slots)], preceding
    )
    branches = fit_and_score_branches(occurrences, trunk)

    text_deltas = headers >> 1
    payload_indices = np.arange(len(sizes)).repeat(sizes)
    text_starts = find_run_starts(np.cumsum(text_deltas) + payload_indices)
    n_texts = np.bincount(payload_indices[text_starts])
    return pa.table(
        {
            "block": payloads["block"],
            "texts": pack_int_records(text_deltas[text_starts], n_texts),
            "gains": to_bytes(np.add.reduceat(branches.gains, text_starts), n_texts),
            "anchors": to_single_row_list(branches.anchors, payloads),
            "n_contexts": np.r_[
                branches.n_contexts, np.zeros(len(sizes) - 1, dtype=np.int64)
            ],
        }
    )


def _sum_bucket_results(replies: pa.Table) -> pa.Table:
    (text_deltas,), sizes = unpack_int_records(replies["texts"], 1)
    prefix_sums = np.cumsum(text_deltas)
    text_indices = prefix_sums - (prefix_sums - text_deltas)[
        np.cumsum(sizes) - sizes
    ].repeat(sizes)
    gains = np.bincount(text_indices, from_bytes(replies["gains"], np.float64))
    anchors = pc.unique(pc.list_flatten(replies["anchors"]))
    return pa.table(
        {
            "block": replies["block"][:1],
            "gains": to_lists(gains, [len(gains)]),
            "anchors": to_lists(anchors, [len(anchors)]),
            "n_contexts": [pc.sum(replies["n_contexts"])],
        }
    )


def _score_trunk(trunk: Trunk, retained: np.ndarray, blocks: DataFrame) -> DataFrame:
    """Return one row per block with arrays of per-text metrics, computed from the trunk alone."""

    def compute_metrics(block: CountedBlock) -> Iterator[np.ndarray]:
        text_starts = np.cumsum(block.lengths) - block.lengths
        yield block.lengths.astype(np.int64)
        yield np.add.reduceat(
            (block.counts[0] > 0)[block.entries], text_starts, dtype=np.int64
        )
        for states in np.full_like(block.states, ROOT_STATE), trunk.tree.suffixes(
            block.states, retained
        ):
            log_probs = np.log10(trunk.probabilities(states, block.counts))
            yield np.add.reduceat(log_probs[block.entries], text_starts)

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_index, block in enumerate(CountedBlock.each_of(batch)):
                metrics = (
                    to_lists(values, [len(values)]) for values in compute_metrics(block)
                )
                columns = (
                    batch["block"].slice(row_index, 1),
                    batch["ids"].slice(row_index, 1),
                    *metrics,
                )
                yield pa.record_batch(list(columns), ["block", "id", *_METRIC_TYPES])

    metrics_schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _METRIC_TYPES.items()
    )
    schema = f"block long, id {dict(blocks.dtypes)['ids']}, {metrics_schema}"
    return blocks.drop("gains").mapInArrow(score_batches, schema)


def _add_branch_gains(trunk_scores: DataFrame, branch_results: DataFrame) -> DataFrame:
    """Return one row per text, with the branch gains from all passes added to its score."""

    def add_gains(scores: Column, gains: Column) -> Column:
        return zip_with(
            scores, gains, lambda score, gain: score + coalesce(gain, lit(0.0))
        )

    pass_gains = branch_results.groupBy("block").agg(
        sort_array(collect_list("gains")).alias("waves")
    )
    total_score = coalesce(aggregate("waves", col("score"), add_gains), "score")
    scored = trunk_scores.join(pass_gains, "block", "left").withColumn(
        "score", total_score
    )
    return scored.select(inline(arrays_zip("id", *_METRIC_TYPES)))
