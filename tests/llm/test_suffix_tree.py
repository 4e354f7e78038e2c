import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from ratewright.llm import jobs
from ratewright.llm.suffix_tree import TreeSettings, BranchPass, score_texts
from ratewright.llm.trunk import CountedBlock, build_trunk
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    read_rows,
    make_documents_df,
    add_conflicting_columns,
    split_words,
)
from tests.support import to_sorted_rows

SETTINGS = TreeSettings(max_depth=3, concentration=2.0)
MULTI_TASK_SETTINGS = replace(SETTINGS, block_bytes=4_000, bucket_tokens=700)


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of the suffix tree model."""

    def __init__(self, texts, settings):
        self.settings = settings
        self.after = defaultdict(Counter)
        for text in texts:
            for word, contexts in self.positions(text):
                for context in contexts:
                    self.after[context][word] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.after.items()}
        )
        divergent = [
            context for context in self.totals if context and self.diverges(context)
        ]
        self.retained = {
            context[i:] for context in divergent for i in range(len(context))
        } | {()}

    def positions(self, text):
        tokens = ["", *split_words(ascii_lower(text)), ""]
        for i in range(1, len(tokens)):
            depths = range(min(self.settings.max_depth, i) + 1)
            yield tokens[i], [tuple(tokens[i - depth : i]) for depth in depths]

    def chance(self, context, word, left_out=0):
        counts = self.after[context]
        settings = self.settings
        count = counts[word] - left_out
        total = self.totals[context] - left_out
        if not context:
            return (count + 0.1) / (total + 0.1 * (len(counts) + 1))
        backoff_mass = settings.concentration + settings.discount * (
            len(counts) - (left_out and not count)
        )
        mass = max(count - settings.discount, 0) + backoff_mass * self.chance(
            context[1:], word, left_out
        )
        return mass / (total + settings.concentration)

    def diverges(self, context):
        if self.totals[context] < self.settings.min_count:
            return False
        gain = sum(
            count
            * math.log(
                self.chance(context, word, 1) / self.chance(context[1:], word, 1)
            )
            for word, count in self.after[context].items()
        )
        return gain >= self.settings.min_divergence * self.totals[context]

    def score(self, text):
        tokens = [
            (word, [context for context in contexts if context in self.retained][-1])
            for word, contexts in self.positions(text)
        ]
        return (
            len(tokens),
            sum(self.after[()][word] > 0 for word, _ in tokens),
            sum(math.log10(self.chance((), word)) for word, _ in tokens),
            sum(math.log10(self.chance(state, word)) for word, state in tokens),
        )


def invented_text(seed):
    """Generate noise words mixed with phrases whose last word depends on the word two back."""
    rng = random.Random(seed)
    phrases = ["Red big apple", "blue big sky", "green old tree"]
    noise = [f"w{int(rng.paretovariate(0.7))}" for _ in range(5)]
    return " ".join(rng.choices(phrases + noise, k=rng.randrange(25)))


def assert_scores_match_reference(reference, result, rows):
    assert result.n_contexts == len(reference.retained)
    assert result.train_tokens == reference.totals[()]
    expected = to_sorted_rows(
        [(doc_id, *reference.score(text)) for doc_id, text in rows]
    )
    for actual_row, expected_row in zip(
        to_sorted_rows(result.scores), expected, strict=True
    ):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=1e-10)


@pytest.mark.parametrize(
    ("settings", "n_partitions"), [(SETTINGS, 1), (MULTI_TASK_SETTINGS, 7)]
)
def test_scores_match_reference_regardless_of_partitioning(
    spark, settings, n_partitions
):
    rows = [(i, invented_text(i)) for i in range(400)]
    reference = ReferenceSuffixTree([text for _, text in rows[:300]], settings)
    docs_df = make_documents_df(spark, rows).repartition(n_partitions)

    result = score_texts(docs_df, col("doc_id") < 300, settings)

    assert ("red", "big") in reference.retained
    assert ("green", "old") not in reference.retained
    assert_scores_match_reference(reference, result, rows)


@pytest.mark.parametrize(
    "settings", [TreeSettings(), TreeSettings(bucket_tokens=20_000)]
)
def test_rare_informative_context_is_retained_in_large_corpus(spark, settings):
    rare_rows = [(i, "quiet harbour") for i in range(3)]
    train_rows = rare_rows + [(i, "tick tock " * 500) for i in range(3, 103)]
    eval_rows = [
        (-1, "tick quiet harbour"),
        (-2, "tick harbour quiet"),
        *train_rows[:5],
    ]

    result = score_texts(
        make_documents_df(spark, eval_rows),
        make_documents_df(spark, train_rows),
        settings,
    )

    in_order_score, swapped_score = (
        row[-1] for row in to_sorted_rows(result.scores.where("doc_id < 0"))
    )
    assert in_order_score > swapped_score + 2
    assert_scores_match_reference(
        ReferenceSuffixTree([text for _, text in train_rows], settings),
        result,
        eval_rows,
    )


def test_small_model_scores_much_larger_corpus(spark):
    rows = [(i, invented_text(i)) for i in range(600)]
    result = score_texts(
        make_documents_df(spark, rows),
        make_documents_df(spark, rows[:40]),
        MULTI_TASK_SETTINGS,
    )
    assert_scores_match_reference(
        ReferenceSuffixTree([text for _, text in rows[:40]], MULTI_TASK_SETTINGS),
        result,
        rows,
    )


def test_shuffle_bytes_and_trunk_size_do_not_grow_with_bucket_count(spark, medium_dir):
    docs_df = jobs.read_corpus_table(spark, medium_dir)
    texts_df = docs_df.selectExpr(
        "doc_id AS id", "binary(text) AS text", "true AS is_learned"
    )

    def measure_shuffle_bytes(bucket_tokens):
        trunk, blocks_df, n_buckets = build_trunk(
            texts_df, TreeSettings(bucket_tokens=bucket_tokens)
        )
        assert len(trunk.tree) <= 1 + 64 * 3
        (block,) = CountedBlock.each_of(blocks_df.toArrow())
        buckets, payloads = BranchPass(0, 1, n_buckets).parcels(trunk, block)
        assert len(buckets) > 0.99 * n_buckets
        return payloads.nbytes

    assert measure_shuffle_bytes(bucket_tokens=200) < 1.15 * measure_shuffle_bytes(
        bucket_tokens=50_000
    )


def test_probabilities_sum_to_one_for_every_state():
    reference = ReferenceSuffixTree(map(invented_text, range(100)), SETTINGS)
    vocabulary = [*reference.after[()], "unknown"]
    for state in reference.retained:
        assert sum(
            reference.chance(state, word) for word in vocabulary
        ) == pytest.approx(1)


def test_trains_on_and_scores_edge_case_rows(spark):
    docs_df = add_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    reference = ReferenceSuffixTree([text for _, text in EDGE_CASE_ROWS], SETTINGS)
    assert_scores_match_reference(
        reference, score_texts(docs_df, lit(True), SETTINGS), EDGE_CASE_ROWS
    )
    assert score_texts(docs_df.limit(0), lit(True)).scores.isEmpty()


def test_empty_training_set_produces_zero_scores(spark):
    docs_df = make_documents_df(spark, [(1, "two words"), (2, None)])
    scores_df = score_texts(docs_df, docs_df.limit(0)).scores
    assert to_sorted_rows(scores_df) == [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    docs = read_rows(medium_dir, "documents")
    scores = docs.merge(jobs.suffix_tree_scores(spark, medium_dir).toPandas())

    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in docs.doc_id]
    assert list(scores.held_out) == held_out
    assert list(scores.n_tokens) == [len(split_words(text)) + 1 for text in docs.text]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert scores.score[held_out].sum() > scores.base_score[held_out].sum()
