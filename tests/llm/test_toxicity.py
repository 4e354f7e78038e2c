"""Toxicity classifier tests. The insults and threats are made-up nonsense words."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from ratewright.llm import jobs, toxicity
from ratewright.llm.logistic import SparseRows, fit_logistic, predict
from ratewright.llm.toxicity import fit_classifier_chain, out_of_fold
from ratewright.sources.tables import create_small_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    prose,
    read_rows,
    make_documents_df,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
WORD_SUFFIXES = ["", "s", "ed", "ing", "er", "ish"]


def example(doc_id):
    rng = random.Random(doc_id)
    is_insult = rng.random() < 0.2
    is_threat = rng.random() < 0.2
    toxic_words = [
        stem + rng.choice(WORD_SUFFIXES)
        for stem in ["Zwomp"] * is_insult + ["qraxx"] * is_threat
    ]
    text = " ".join([prose(doc_id, 40), *toxic_words, prose(-doc_id, 10)])
    return (doc_id, text), (
        doc_id,
        int(is_insult),
        int(is_threat),
        int(is_insult or is_threat),
    )


@pytest.fixture(scope="module")
def training(spark):
    docs, labels = map(list, zip(*map(example, range(1000, 1300))))
    docs += [*EDGE_CASE_ROWS, docs[0]]
    labels += [
        labels[0],
        (None, 1, 1, 1),
        (0, None, 0, 0),
        (1, None, None, None),
        (999, 1, 1, 1),
    ]
    dfs = make_documents_df(spark, docs), create_small_table(
        spark, labels, LABELS_SCHEMA
    )
    return [add_conflicting_columns(df) for df in dfs]


@pytest.fixture(scope="module")
def chain(training):
    return fit_classifier_chain(*training, CATEGORIES)


def test_predicts_every_category_on_unseen_texts(spark, chain):
    docs, labels = zip(*map(example, range(2000, 2100)))
    scored_df = make_documents_df(spark, docs).select(
        "doc_id", chain.probabilities("text").alias("p")
    )
    flags = [(col("p")[name] >= 0.5).cast("int") for name in CATEGORIES]
    assert_same_rows(scored_df.select("doc_id", *flags), labels)


def test_later_classifiers_use_earlier_probabilities_as_features(spark, chain):
    n_features = len(chain.terms) + 1
    assert [len(chain.weights[name]) - n_features for name in CATEGORIES] == [1, 2, 3]

    weights = {
        "insult": chain.weights["insult"],
        "echo": np.r_[np.zeros(n_features), 4.0, -2.0],
    }
    model = toxicity.ClassifierChain(chain.terms, weights)
    docs_df = make_documents_df(spark, [(1, "zwomp"), (2, "calm")])
    for ((insult_prob, echo_prob),) in docs_df.select(
        model.probabilities("text")
    ).collect():
        assert echo_prob == pytest.approx(1 / (1 + np.exp(2 - 4 * insult_prob)))


def test_brevity_feature_is_bounded_and_ignores_repeated_words(spark):
    brevity_model = toxicity.ClassifierChain({}, {"toxic": np.array([1.0, 0.0])})
    texts = [
        None,
        "calm " * 5_000,
        *(" ".join(map(str, range(n))) for n in (100, 1_000, 50_000)),
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    scored_df = docs_df.select("doc_id", brevity_model.probabilities("text")["toxic"])
    probs = np.array([prob for _, prob in sorted(scored_df.collect())])
    assert np.log(probs / (1 - probs)) == pytest.approx([2, 2, 1, 0, 0])


def test_out_of_fold_predictions_do_not_leak_labels():
    n = 60
    one_hot = SparseRows(np.arange(n), np.arange(n), np.full(n, 10.0), (n, n))
    labels = np.arange(n) % 2.0
    folds = np.arange(n) % 3
    assert list(predict(one_hot, fit_logistic(one_hot, labels)) > 0.5) == list(labels)
    assert np.ptp(out_of_fold(one_hot, labels, folds)) < 1e-9


def test_random_labels_cannot_be_predicted_out_of_fold(spark, large_dir, monkeypatch):
    recorded = []

    def out_of_fold_spy(features, targets, *args):
        recorded.append((out_of_fold(features, targets, *args), targets))
        return recorded[-1][0]

    monkeypatch.setattr(toxicity, "out_of_fold", out_of_fold_spy)
    label_exprs = (
        f"int(pmod(xxhash64(doc_id, '{name}'), 6) = 0) AS {name}"
        for name in ("first", "next")
    )
    labels_df = jobs.read_corpus_table(spark, large_dir, "labels").selectExpr(
        "doc_id", *label_exprs
    )
    fit_classifier_chain(
        jobs.read_corpus_table(spark, large_dir), labels_df, ["first", "next"]
    )

    ((probs, targets),) = recorded
    roc_auc = (1 + np.sign(probs[targets == 1, None] - probs[targets == 0]).mean()) / 2
    assert roc_auc == pytest.approx(0.5, abs=0.05)


def excusable_example(doc_id):
    """Generate a labeled document in which a threat is toxic unless a word marks it as a joke."""
    rng = random.Random(doc_id)
    is_joke = rng.random() < 0.4
    is_threat = rng.random() < 0.3
    words = [f"{rng.randrange(1000):03}" for _ in range(8)]
    words += ["qrx"] * is_threat + [rng.choice(["lol", "hah", "jk"])] * is_joke
    return (doc_id, " ".join(words)), (
        doc_id,
        int(is_joke),
        int(is_threat and not is_joke),
    )


def reference_chain_probabilities(texts, all_targets, folds):
    """Compute each category's probabilities using dense matrices and per-fold feature selection."""
    word_sets = [set(text.split()) for text in texts]

    def is_informative(term, targets, train_mask):
        observed = Counter(
            (term in words, y)
            for words, y, is_train in zip(word_sets, targets, train_mask)
            if is_train
        )
        term_totals, label_totals = (
            [
                sum(n for key, n in observed.items() if key[axis] == value)
                for value in (0, 1)
            ]
            for axis in (0, 1)
        )
        expected = np.outer(term_totals, label_totals) / train_mask.sum()
        ratios = {key: n / expected[int(key[0]), key[1]] for key, n in observed.items()}
        g_statistic = 2 * sum(n * math.log(ratios[key]) for key, n in observed.items())
        return (
            g_statistic >= 10.83
            and observed[1, 1] * label_totals[0] > 3 * observed[1, 0] * label_totals[1]
        )

    def fit(targets, train_mask, chain_features):
        vocabulary = sorted(set().union(*word_sets))
        terms = [
            term
            for term in vocabulary
            if any(is_informative(term, y, train_mask) for y in all_targets)
        ]
        text_features = np.array(
            [[*(term in words for term in terms), 2.0] for words in word_sets]
        )
        matrix = np.column_stack([text_features, *chain_features, np.ones(len(texts))])[
            train_mask
        ]
        # Add an intercept-only negative example with weight 0.5, then run coordinate-wise Newton steps.
        matrix = np.vstack([matrix, np.eye(matrix.shape[1])[-1]])
        y = np.append(targets[train_mask], 0)
        sample_weights = np.append(np.ones(train_mask.sum()), 0.5)
        weights = np.zeros(matrix.shape[1])
        for j in list(range(len(weights))) * 3_000:
            probs = 1 / (1 + np.exp(-matrix @ weights))
            is_text_feature = j < text_features.shape[1]
            gradient = (
                sample_weights * (probs - y) @ matrix[:, j]
                + 0.02 * weights[j]
                + 0.1 * is_text_feature
            )
            curvature = sample_weights * probs * (1 - probs) @ matrix[:, j] ** 2 + 0.02
            weights[j] = max(
                weights[j] - gradient / curvature, 0 if is_text_feature else -np.inf
            )
        *coefs, intercept = weights
        return lambda upstream_probs: 1 / (
            1
            + np.exp(
                -np.column_stack([text_features, *upstream_probs]) @ coefs - intercept
            )
        )

    oof_probs, predictions = [], []
    for targets in all_targets:
        predictions.append(fit(targets, folds >= 0, oof_probs)(predictions))
        fold_probs = [
            fit(targets, folds != fold, oof_probs)(oof_probs)
            for fold in range(folds.max() + 1)
        ]
        oof_probs.append(np.choose(folds, fold_probs))
    return np.column_stack(predictions)


def test_chain_matches_reference_and_outperforms_standalone_classifier(spark):
    rows, labels = zip(*map(excusable_example, range(240)))
    docs_df = make_documents_df(spark, rows)
    labels_df = create_small_table(spark, labels, "doc_id long, jest int, toxic int")

    def predict_probs(model, docs):
        scored_df = make_documents_df(spark, docs).select(
            "doc_id", model.probabilities("text")
        )
        return np.array([probs for _, probs in sorted(scored_df.collect())])

    chain_model = fit_classifier_chain(docs_df, labels_df, ["jest", "toxic"], n_folds=3)

    folds = sorted(docs_df.selectExpr("doc_id", "pmod(xxhash64(1, text), 3)").collect())
    texts = [text for _, text in rows]
    expected = reference_chain_probabilities(
        texts, np.array(labels).T[1:], np.array(folds)[:, 1]
    )
    assert predict_probs(chain_model, rows) == pytest.approx(expected, abs=1e-3)

    eval_rows, eval_labels = zip(*map(excusable_example, range(1000, 1200)))
    is_toxic = np.array(eval_labels)[:, -1]
    standalone_model = fit_classifier_chain(docs_df, labels_df, ["toxic"])
    assert (
        np.mean((predict_probs(chain_model, eval_rows)[:, -1] >= 0.5) == is_toxic) == 1
    )
    assert (
        np.mean((predict_probs(standalone_model, eval_rows)[:, -1] >= 0.5) == is_toxic)
        < 0.95
    )


def test_fit_logistic_recovers_true_weights():
    rng = np.random.default_rng(11)
    indicators = rng.random((20_000, 3)) < 0.3
    labels = rng.random(len(indicators)) < 1 / (
        1 + np.exp(1.5 - indicators @ [2.0, 0.7, 0.0])
    )
    features = SparseRows(
        *np.nonzero(indicators), np.ones(indicators.sum()), indicators.shape
    )
    assert fit_logistic(features, labels.astype(float)) == pytest.approx(
        [2, 0.7, 0, -1.5], abs=0.1
    )


def test_drops_only_toxic_rows_including_unseen_word_forms_and_long_texts(spark, chain):
    toxic_rows = [(200, f"{LONG_TEXT} zwomp"), (201, "(QRAXXIEST!)"), (None, "zwomps")]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + toxic_rows)
    )
    filtered_df = chain.keep_harmless(docs_df, {"toxic": 0.5})
    assert_same_rows(
        filtered_df, add_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert chain.keep_harmless(docs_df.limit(0), {"toxic": 0.5}).isEmpty()


def test_training_sample_is_capped_at_max_examples(training, monkeypatch):
    shapes = []

    def fit_logistic_spy(features, targets, sample_weights):
        shapes.append(features.shape)
        return fit_logistic(features, targets, sample_weights)

    monkeypatch.setattr(toxicity, "fit_logistic", fit_logistic_spy)
    model = fit_classifier_chain(*training, ["toxic"], max_examples=90)
    n_features = len(model.terms) + 1  # One per term, plus the brevity feature.
    assert shapes == [(90, n_features)]


def fit_chain_with_extra_examples(spark, extra_examples):
    """Fit a chain on the standard examples plus the ``(text, label)`` pairs in ``extra_examples``."""
    docs, labels = map(list, zip(*map(example, range(1000, 1300))))
    docs += [(doc_id, text) for doc_id, (text, _) in enumerate(extra_examples)]
    labels += [
        (doc_id, 0, 0, label) for doc_id, (_, label) in enumerate(extra_examples)
    ]
    return fit_classifier_chain(
        make_documents_df(spark, docs),
        create_small_table(spark, labels, LABELS_SCHEMA),
        ["toxic"],
    )


def make_near_duplicate(text, seed):
    rng = random.Random(seed)
    return " ".join(word for word in text.split() if rng.random() > 0.03)


def test_feature_selection_keeps_every_significant_term(spark):
    insults = [f"vex{i:04}" for i in range(2_500)]
    rng = random.Random(0)
    model = fit_chain_with_extra_examples(
        spark, [(" ".join(rng.sample(insults, 2_000)), 1) for _ in range(40)]
    )
    assert {*insults, "zwomp", "qraxx"} <= set(model.terms)


def test_near_duplicates_of_long_toxic_text_count_as_one_example(spark):
    neutral_words = [f"{i:04}plain" for i in range(1_500)]
    near_duplicates = [
        (make_near_duplicate(" ".join(neutral_words), seed) + " zwomp", 1)
        for seed in range(200)
    ]

    model = fit_chain_with_extra_examples(spark, near_duplicates)

    assert {"zwomp", "qraxx"} <= set(model.terms)
    assert not set(neutral_words) & set(model.terms)
    docs, labels = zip(*map(example, range(2000, 2100)))
    non_toxic_docs = [doc for doc, label in zip(docs, labels) if not label[-1]]
    excerpt = (0, " ".join(neutral_words[:300]))
    filtered_df = model.keep_harmless(
        make_documents_df(spark, [*docs, excerpt]), {"toxic": 0.5}
    )
    assert_same_rows(filtered_df, [*non_toxic_docs, excerpt])


def test_learns_distinguishing_term_from_near_duplicates_with_different_labels(spark):
    clean_examples = [(prose(seed), 0) for seed in range(30)]
    model = fit_chain_with_extra_examples(
        spark, clean_examples + [(f"{text} blarg", 1) for text, _ in clean_examples]
    )
    docs = [(1, prose("new")), (2, f"{prose('new')} blarg")]
    assert_same_rows(
        model.keep_harmless(make_documents_df(spark, docs), {"toxic": 0.5}), docs[:1]
    )


def test_chain_fitted_without_labels_flags_no_documents(spark):
    docs_df = make_documents_df(spark, [(1, "zwomp"), (2, None)])
    model = fit_classifier_chain(
        docs_df, create_small_table(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert model.keep_harmless(docs_df, dict.fromkeys(CATEGORIES, 0.2)).count() == 2


def test_job_is_accurate_on_held_out_labels(spark, large_dir, tmp_path):
    labels = read_rows(large_dir, "labels")
    docs = read_rows(large_dir, "documents").merge(labels[["doc_id"]])
    train_mask = labels.doc_id % 4 > 0
    data_dir = write_corpus(
        tmp_path,
        documents=docs.to_numpy(),
        labels=labels[train_mask].itertuples(index=False),
    )

    flags = jobs.toxicity_scores(spark, data_dir).toPandas().set_index("doc_id").toxic

    held_out_labels = labels[~train_mask].set_index("doc_id").toxic
    flag_rate = flags[held_out_labels.index].groupby(held_out_labels).mean()
    assert len(flags) == len(docs)
    assert flag_rate[0] <= 0.01
    assert flag_rate[1] >= 0.9
