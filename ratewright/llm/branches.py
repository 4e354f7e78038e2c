"""Smoothing, pruning and scoring for a suffix tree, split into a trunk and branches.

The trunk holds the high-frequency contexts. A branch is a subtree rooted at a context whose parent
is in the trunk, and contains all longer contexts with that suffix. All tokens that reach a branch
are partitioned into the same bucket, so a single task can count, prune and score it. Words are
represented by integer ids, which are much more compact than their hashes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from ratewright.llm.contexts import ROOT_STATE, ContextTree
from ratewright.llm.parcels import representative_indices

# Sentinel id for a missing word. A context cannot be extended past it.
NO_WORD_ID = 0


@dataclass(frozen=True)
class TreeSettings:
    """Pruning, smoothing and partitioning settings for the suffix tree.

    A candidate context must precede at least ``min_count`` tokens, and is retained if it gains at
    least ``min_divergence`` nats per token. A context seen once has no gain, so by default only the
    divergence threshold matters. The root context adds ``pseudo_count`` to every word and to one
    unknown word. Every other context subtracts ``discount`` from each count, and assigns that mass
    plus ``concentration`` pseudo-tokens to its parent's distribution.

    ``block_bytes``, ``bucket_tokens`` and ``n_waves`` do not affect results. They set the bytes of
    text and the number of tokens a task processes at a time, and the number of sequential batches
    in which the tokens are shuffled.
    """

    max_depth: int = 4
    min_count: int = 2
    min_divergence: float = 0.02
    pseudo_count: float = 0.1
    discount: float = 0.8
    concentration: float = 100.0
    block_bytes: int = 5 << 20
    bucket_tokens: int = 350_000
    n_waves: int = 3

    def __post_init__(self) -> None:
        if (
            min(self.max_depth, self.min_count, self.pseudo_count, self.concentration)
            <= 0
        ):
            raise ValueError(
                f"depth, counts and concentration must be positive: {self}"
            )

    def smoothed(
        self,
        counts: np.ndarray,
        n_tokens: np.ndarray,
        n_words: np.ndarray,
        parent_probs: np.ndarray,
        left_out: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Compute smoothed word probabilities by interpolating with ``parent_probs``.

        Where ``left_out`` is 1, the result is the leave-one-out estimate.
        """
        counts = counts - left_out
        backoff_mass = self.concentration + self.discount * (
            n_words - left_out * (counts == 0)
        )
        mass = np.maximum(counts - self.discount, 0) + backoff_mass * parent_probs
        return mass / (n_tokens - left_out + self.concentration)

    def passes(self, n_tokens: np.ndarray, gain: np.ndarray) -> np.ndarray:
        """Check contexts against the count and divergence thresholds. ``gain`` is in total nats."""
        return (n_tokens >= self.min_count) & (gain >= self.min_divergence * n_tokens)


@dataclass(frozen=True)
class Trunk:
    """Contexts too frequent for one task, with counts of the tokens and distinct words after each."""

    settings: TreeSettings
    tree: ContextTree
    n_tokens: np.ndarray
    n_words: np.ndarray

    def probabilities(
        self,
        states: np.ndarray,
        counts: Sequence[np.ndarray],
        left_out: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Compute probabilities of words seen ``counts[d]`` times after a state's last d tokens."""
        left_out = np.broadcast_to(left_out, len(states))
        pseudo_count = self.settings.pseudo_count
        total = self.n_tokens[ROOT_STATE] + pseudo_count * (
            self.n_words[ROOT_STATE] + 1
        )
        probs = (counts[0] - left_out + pseudo_count) / (total - left_out)
        depths = self.tree.depths[states]
        for depth in self.tree.levels():
            idx = np.flatnonzero(depths >= depth)
            nodes = self.tree.suffixes(states[idx], self.tree.depths <= depth)
            stats = counts[depth][idx], self.n_tokens[nodes], self.n_words[nodes]
            probs[idx] = self.settings.smoothed(*stats, probs[idx], left_out[idx])
        return probs

    def retained(self, gains: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Return a mask of the root, contexts that pass pruning, anchors, and their ancestors."""
        retained = self.settings.passes(self.n_tokens, gains)
        retained[[ROOT_STATE, *anchors]] = True
        for depth in reversed(self.tree.levels()):
            retained[self.tree.parents[retained & (self.tree.depths == depth)]] = True
        return retained


class TokenOccurrences(NamedTuple):
    """Tokens with their trunk state, their ``counts`` in the trunk, and the words before the state."""

    is_learned: np.ndarray
    states: np.ndarray
    words: np.ndarray
    counts: Sequence[np.ndarray]
    older: Sequence[np.ndarray]


class BranchScores(NamedTuple):
    """Per-token log10 probability gains, plus the retained branches' anchors and context count."""

    gains: np.ndarray
    anchors: np.ndarray
    n_contexts: int


def fit_and_score_branches(tokens: TokenOccurrences, trunk: Trunk) -> BranchScores:
    """Fit a bucket's branches on its training tokens, then score all of its tokens.

    With a large vocabulary, plain Kullback-Leibler divergence prunes nothing, because each word
    seen once looks typical of its context. Gains therefore use leave-one-out estimates.
    """
    settings = trunk.settings
    trunk_probs = trunk.probabilities(tokens.states, tokens.counts)
    probs = trunk_probs.copy()
    loo_probs = trunk.probabilities(tokens.states, tokens.counts, tokens.is_learned)
    radix = (
        max(word_ids.max(initial=0) for word_ids in (tokens.words, *tokens.older)) + 1
    )

    idx = np.arange(len(probs))
    parents = tokens.states
    levels = []
    for context_words in tokens.older:
        nodes, contexts = pd.factorize(parents * radix + context_words[idx])
        context_parents, oldest_words = np.divmod(contexts, radix)
        n_tokens = np.bincount(nodes, tokens.is_learned[idx]) * (
            oldest_words != NO_WORD_ID
        )
        frequent_idx = np.flatnonzero((n_tokens >= settings.min_count)[nodes])
        idx = idx[frequent_idx]
        parents = nodes[frequent_idx]

        is_train = tokens.is_learned[idx]
        pair_ids, pairs = pd.factorize(parents * radix + tokens.words[idx])
        pair_nodes = pairs // radix
        counts = np.bincount(pair_ids, is_train)
        # Prefer a training token as the representative of each (context, word) pair.
        rep_idx = representative_indices(pair_ids, len(pairs))
        train_idx = np.flatnonzero(is_train)
        rep_idx[pair_ids[train_idx]] = train_idx
        rep_idx, is_observed = idx[rep_idx], counts > 0
        stats = (
            counts,
            n_tokens[pair_nodes],
            np.bincount(pair_nodes, is_observed)[pair_nodes],
        )
        parent_loo_probs = loo_probs[rep_idx]
        pair_loo_probs = settings.smoothed(
            *stats, parent_loo_probs, left_out=is_observed
        )
        level_probs = settings.smoothed(*stats, probs[rep_idx])[pair_ids]

        gains = np.bincount(
            pair_nodes,
            counts * np.log(pair_loo_probs / parent_loo_probs),
            len(contexts),
        )
        levels.append(
            (
                idx,
                parents,
                level_probs,
                context_parents,
                settings.passes(n_tokens, gains),
            )
        )
        probs[idx], loo_probs[idx] = level_probs, pair_loo_probs[pair_ids]

    required_parents = np.empty(0, dtype=np.int64)
    for *_, context_parents, retained in reversed(levels):
        retained[required_parents] = True
        required_parents = context_parents[retained]
    probs = trunk_probs.copy()
    for idx, nodes, level_probs, _, retained in levels:
        retained_idx = np.flatnonzero(retained[nodes])
        probs[idx[retained_idx]] = level_probs[retained_idx]
    n_contexts = sum(int(retained.sum()) for *_, retained in levels)
    return BranchScores(
        np.log10(probs / trunk_probs), np.unique(required_parents), n_contexts
    )
