"""Toxicity classification by a chain of linear models (Read et al., 2011).

Categories are predicted in order, and each model takes the text features and the probabilities of
the preceding categories. In training those probabilities are out-of-fold predictions. In-sample
predictions would be overly optimistic, and later models would give them too much weight.
Feature selection can leak labels too, so each fold is predicted from terms selected on the others.

A text's terms are its words, its punctuation runs, and their prefixes, which let unseen
inflections of a known word still match. There is no built-in word list. One additional feature is
the text's brevity, since a predictive term is less likely to occur by chance in a short text.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence, Set
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from ratewright.functions.hashing import DEFAULT_SEED
from ratewright.llm.kernels import apply_text_udf, sliced_udf
from ratewright.llm.logistic import SparseRows, fit_logistic, predict
from ratewright.llm.near_copies import (
    SIGNATURE_WIDTH,
    group_near_duplicates,
    minhash_signature,
)
from ratewright.operators.arrays import Batches, to_matrix, to_vectors
from ratewright.sources.workspace import materialize

_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]+")
_PREFIX_LENGTHS = (3, 4, 5, 6, 7)

# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
_MIN_G_STATISTIC = 10.83

# A term must be this many times as frequent in positives as in negatives, to exclude common words.
_MIN_LIFT = 3

# Brevity falls to zero between these distinct token counts, which bounds the effect of padding.
_FEW_TOKENS, _MANY_TOKENS = 10, 1_000


@dataclass(frozen=True)
class ClassifierChain:
    """One weight vector per category, over ``terms``, brevity and the preceding categories."""

    terms: Mapping[str, int]
    weights: Mapping[str, np.ndarray]

    def probabilities(self, text: Column | str) -> Column:
        """Score the full text into a struct of category probabilities. Null is treated as empty."""

        def predict_batch(feature_lists: pa.Array) -> pa.Array:
            features = _to_feature_matrix(feature_lists, len(self.terms))
            columns = []
            for weights in self.weights.values():
                columns.append(predict(features, weights))
                features = features.with_link(columns[-1])
            return pa.StructArray.from_arrays(columns, list(self.weights))

        fields = ", ".join(f"`{category}` double" for category in self.weights)
        return sliced_udf(lambda: predict_batch, f"struct<{fields}>")(
            _text_features(text, self.terms)
        )

    def keep_harmless(
        self, docs: DataFrame, limits: Mapping[str, float], text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows whose probability is below the threshold for every category in ``limits``.

        Rows are scored on their text alone and returned unchanged, without a shuffle.
        """
        scores = array(self.probabilities(text_col))

        def is_below_limits(score: Column) -> Column:
            return array_min(
                array(*(score[name] < limit for name, limit in limits.items()))
            )

        return docs.filter(forall(scores, is_below_limits)) if limits else docs


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 30_000,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> ClassifierChain:
    """Fit a chain over ``categories``, in that order; each is a 0/1 column in ``labels``.

    Training uses a seeded sample of at most ``max_examples`` labelled documents, and every term
    that is significantly more frequent in some category's positive examples.

    A null label excludes the document from that category's fit only. Exact duplicates are merged
    into one example, positive if any of its labels is, and null ids are dropped. Near duplicates
    are all kept but share a fold, and those with the same label have a total weight of one. A
    category without positive examples gets a probability near zero. Other columns are ignored.
    """
    if n_folds < 2:
        raise ValueError("out-of-fold predictions need at least two folds")
    sample = _sample_labelled_docs(
        docs, labels, categories, id_col, text_col, max_examples, seed
    )
    signatures = sample.select(
        "lot", "labels", minhash_signature("text").alias("signature")
    )
    signatures = signatures.toArrow().sort_by("lot")
    groups = group_near_duplicates(to_matrix(signatures["signature"], SIGNATURE_WIDTH))
    folds = signatures["lot"].to_numpy()[groups] % n_folds
    all_targets = to_matrix(signatures["labels"], len(categories)).T
    all_sample_weights = np.array(
        [_example_weights(groups, targets) for targets in all_targets]
    )

    fold_lookup = pa.table(
        {
            "lot": signatures["lot"],
            "fold": folds,
            "shares": to_vectors(all_sample_weights.T),
        }
    )
    weighted_sample = sample.join(
        broadcast(sample.sparkSession.createDataFrame(fold_lookup)), "lot"
    )
    candidates, (*fold_masks, overall_mask) = _select_terms(
        weighted_sample, len(categories), n_folds
    )
    examples = sample.select(
        "lot", _text_features("text", _build_term_index(candidates)).alias("found")
    )
    feature_lists = examples.toArrow().sort_by("lot")["found"].combine_chunks()

    features = _to_feature_matrix(feature_lists, len(candidates))
    weights = {}
    for category, targets, sample_weights in zip(
        categories, all_targets, all_sample_weights
    ):
        weights[category] = fit_logistic(
            features.narrowed(overall_mask), targets, sample_weights
        )
        if category != categories[-1]:
            features = features.with_link(
                out_of_fold(features, targets, folds, sample_weights, fold_masks)
            )
    return ClassifierChain(
        _build_term_index(compress(candidates, overall_mask)), weights
    )


def out_of_fold(
    features: SparseRows,
    targets: np.ndarray,
    folds: np.ndarray,
    shares: np.ndarray | float = 1.0,
    fold_masks: Sequence[np.ndarray] | None = None,
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the other folds.

    ``shares`` holds the sample weights. ``fold_masks`` has one mask per fold over the leading
    (term) features, marking those selected without that fold.
    """
    predictions = np.zeros(len(targets))
    for fold in np.unique(folds):
        is_held_out = folds == fold
        fold_features = features.narrowed(fold_masks[fold]) if fold_masks else features
        weights = fit_logistic(
            fold_features, np.where(is_held_out, np.nan, targets), shares
        )
        predictions[is_held_out] = predict(fold_features, weights)[is_held_out]
    return predictions


def _build_term_index(terms: Iterable[str]) -> dict[str, int]:
    return {term: index for index, term in enumerate(terms)}


def _example_weights(groups: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Weight each row by the inverse count of its near-duplicate group and label.

    Labels are counted separately, since a small edit may be what makes a near duplicate toxic.
    """
    group_label_keys = 3 * groups + np.where(np.isnan(targets), 2, targets > 0)
    return 1 / np.bincount(group_label_keys)[group_label_keys]


def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    id_col: str,
    text_col: str,
    max_examples: int,
    seed: int,
) -> DataFrame:
    """Return a deduplicated sample as ``(text, labels, lot)``; ``lot`` is a seeded text hash.

    Ids are sampled first, so only the sampled texts are shuffled.
    """
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    label_array = array(
        *(F.max(col(name).cast("double")) for name in categories)
    ).alias("labels")
    labels_by_id = labels.groupBy(col(id_col).alias("id")).agg(label_array)
    non_null_labels = labels_by_id.filter(exists("labels", isnotnull))
    matched_labels = non_null_labels.join(
        texts.select("id").distinct(), "id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64(lit(seed), "id"), "id").limit(
        max_examples
    )
    by_text = texts.join(broadcast(sampled_labels), "id").groupBy("text")
    merged_labels = array(*(F.max(col("labels")[i]) for i in range(len(categories))))
    text_hash = xxhash64(lit(seed), "text")
    return materialize(
        by_text.agg(merged_labels.alias("labels")).withColumn("lot", text_hash)
    )


def _select_terms(
    sample: DataFrame, n_categories: int, n_folds: int
) -> tuple[list[str], np.ndarray]:
    """Select the terms that a G-test finds more frequent in some category's positive examples.

    A single aggregation counts each term by fold. Returns the terms and a boolean mask with one row
    per fold, for the terms selected without that fold, and a final row for those selected on all.
    """
    shape = n_folds, n_categories, 2
    count_cols = [
        f"n_{fold}_{category}_{label}" for fold, category, label in np.ndindex(shape)
    ]
    weight_exprs = (
        when((col("fold") == fold) & (col("labels")[i] == label), col("shares")[i])
        for fold, i, label in np.ndindex(shape)
    )
    weighted_df = sample.select("text", *weight_exprs).toDF("text", *count_cols)
    counts_expr = array(
        *(coalesce(F.sum(name), lit(0.0)) for name in count_cols)
    ).alias("tallies")
    totals = _leave_one_fold_out_counts(
        np.reshape(weighted_df.agg(counts_expr).first()[0], (1, *shape))
    )

    def filter_significant_terms(batches: Batches) -> Batches:
        for batch in batches:
            term_counts = _leave_one_fold_out_counts(
                to_matrix(batch["tallies"], len(count_cols)).reshape(-1, *shape)
            )
            is_significant = (
                _g_statistics(term_counts, totals) >= _MIN_G_STATISTIC
            ).any(axis=2)
            results = pa.record_batch(
                {"term": batch["term"], "passes": to_vectors(is_significant)}
            )
            yield results.filter(is_significant.any(axis=1))

    distinct_terms = apply_text_udf(
        lambda text: list(set(_iter_terms(_tokenize(text)))), "array<string>", "text"
    )
    terms_df = weighted_df.select(*count_cols, distinct_terms.alias("terms"))
    counts_df = (
        terms_df.select(*count_cols, explode("terms").alias("term"))
        .groupBy("term")
        .agg(counts_expr)
    )
    significant_df = counts_df.mapInArrow(
        filter_significant_terms, "term string, passes array<boolean>"
    )
    selected = significant_df.toArrow().sort_by("term")
    return selected["term"].to_pylist(), to_matrix(selected["passes"], n_folds + 1).T


def _leave_one_fold_out_counts(fold_counts: np.ndarray) -> np.ndarray:
    """Convert per-fold counts on axis 1 to counts excluding each fold, followed by the total."""
    total = fold_counts.sum(axis=1, keepdims=True)
    return np.concatenate([total - fold_counts, total], axis=1)


def _g_statistics(term_counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute G statistics of 2x2 contingency tables; zero unless lift exceeds ``_MIN_LIFT``.

    The last axis holds the negative and the positive example counts.
    """

    def log_likelihood(n_matches: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
        outcome_counts = n_matches, n_rows - n_matches
        return sum(
            n * np.log(np.where(n > 0, n / np.maximum(n_rows, 1), 1))
            for n in outcome_counts
        )

    per_class_ll = log_likelihood(term_counts, totals).sum(axis=-1)
    pooled_ll = log_likelihood(term_counts.sum(axis=-1), totals.sum(axis=-1))
    exceeds_min_lift = (
        term_counts[..., 1] * totals[..., 0]
        > _MIN_LIFT * term_counts[..., 0] * totals[..., 1]
    )
    return 2 * (per_class_ll - pooled_ll) * exceeds_min_lift


def _tokenize(text: bytes) -> set[str]:
    return set(_TOKEN_PATTERN.findall(text.decode(errors="replace").lower()))


def _iter_terms(tokens: Set[str]) -> Iterator[str]:
    """Iterate over the tokens and their prefixes. A shared prefix appears once per token."""
    prefixes = (
        [token[:n] for token in tokens if len(token) > n] for n in _PREFIX_LENGTHS
    )
    return chain(tokens, *prefixes)


def _extract_features(terms: Mapping[str, int], text: bytes) -> list[tuple[int, float]]:
    """Return ``(feature index, value)`` pairs: ``log2(1 + count)`` per term, then brevity."""
    tokens = _tokenize(text)
    counts = Counter(filter(terms.__contains__, _iter_terms(tokens)))
    term_features = sorted(
        (terms[term], math.log2(1 + count)) for term, count in counts.items()
    )
    brevity = math.log10(
        _MANY_TOKENS / min(max(len(tokens), _FEW_TOKENS), _MANY_TOKENS)
    )
    return [*term_features, (len(terms), brevity)]


def _text_features(text: Column | str, terms: Mapping[str, int]) -> Column:
    return apply_text_udf(
        partial(_extract_features, terms),
        "array<struct<input int, value double>>",
        text,
    )


def _to_feature_matrix(feature_lists: pa.Array, n_terms: int) -> SparseRows:
    """Convert a ``_text_features`` column to a sparse matrix with one row per text."""
    col_indices, values = (
        field.to_numpy() for field in feature_lists.flatten().flatten()
    )
    row_indices = np.repeat(
        np.arange(len(feature_lists)), feature_lists.value_lengths().to_numpy()
    )
    return SparseRows(
        row_indices, col_indices, values, (len(feature_lists), n_terms + 1)
    )
