import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ratewright.llm import jobs, jobs_sql
from ratewright.llm.hard_negatives import MiningSettings, mine_hard_negatives
from ratewright.llm.packed_products import PackedCandidates
from ratewright.sources.tables import create_small_table
from tests.llm.corpus import run_duckdb_query, add_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, kind string"


def reference_hard_negatives(rows, is_anchor):
    valid_by_id = {}
    for vec_id, vector, label in rows:
        if (
            None not in (vec_id, vector, label)
            and np.isfinite(np.array(vector, float)).all()
        ):
            quantized = label, [math.floor(256 * x) for x in vector]
            valid_by_id[vec_id] = min(quantized, valid_by_id.get(vec_id, quantized))
    triples = []
    for anchor in filter(is_anchor, valid_by_id):
        label, vector = valid_by_id[anchor]
        scores = {
            i: sum(x * y for x, y in zip(vector, other))
            for i, (_, other) in valid_by_id.items()
        }
        ranking = sorted(set(valid_by_id) - {anchor}, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranking if valid_by_id[i][0] == label][:5]:
            low, high = 50 * scores[positive], 95 * scores[positive]
            ids_in_range = [i for i in ranking if low <= 100 * scores[i] <= high]
            for rank, i in enumerate(
                [i for i in ids_in_range if valid_by_id[i][0] != label][:3], 1
            ):
                triples.append((anchor, positive, rank, i, scores[positive], scores[i]))
    return triples


@pytest.mark.parametrize(
    ("largest", "n_fields"), [(0, 64), (1, 10), (100, 3), (10_000, 2), (700_000_000, 1)]
)
def test_packed_scores_are_exact_up_to_max_magnitude(largest, n_fields):
    vectors = np.random.default_rng(13).integers(-largest, largest + 1, size=(101, 16))
    vectors[:4] = np.array([[largest], [-largest], [-largest], [largest]])

    packed = PackedCandidates(vectors, 16.0 * largest**2)

    assert packed.n_fields == n_fields
    expected = vectors.astype(object) @ vectors.astype(object).T
    assert packed.scores(vectors).tolist() == expected.tolist()


def test_rejects_scores_that_could_overflow():
    with pytest.raises(OverflowError):
        PackedCandidates(np.array([[2**32]]), 2.0**64)


@pytest.mark.parametrize(
    "settings", [MiningSettings(), MiningSettings(shard_size=60, block_size=7)]
)
def test_triples_match_brute_force_on_ties_and_edge_case_rows(spark, settings):
    rng = np.random.default_rng(14)
    # Low-cardinality values produce many ties, including at both bounds of the score range.
    vectors = (rng.integers(-5, 6, size=(300, 3)) + rng.random((300, 3))) / 256
    rows = [
        (i - 20, vector, "abca"[i % 4]) for i, vector in enumerate(vectors.tolist())
    ]
    invalid_vectors = [None, [0.1, None, 0.1], [np.nan, 0.1, 0.1], [-np.inf, 0.1, 0.1]]
    rows += [(700 + 7 * i, vector, "a") for i, vector in enumerate(invalid_vectors)]
    rows += [
        (None, [0.1] * 3, "a"),
        (770, [0.1] * 3, None),
        rows[20],
        (7, [0.5] * 3, "z"),
    ]
    rows += [
        (777, [], "a"),
        (784, [0.0] * 3, "b"),
        (791, [0.02], "c"),
        (798, [0.01] * 5, "a"),
    ]
    rows += [(805, [0.01] * 3, "alone"), (2**63 - 1, [4e5, -4e5, 4e5], "b")]
    embeddings = add_conflicting_columns(create_small_table(spark, rows, SCHEMA))

    triples = mine_hard_negatives(
        embeddings, col("vec_id") % 7 == 0, settings, label_col="kind"
    )

    expected = reference_hard_negatives(rows, lambda vec_id: vec_id % 7 == 0)
    assert len(expected) > 500
    assert_same_rows(triples, expected)


def test_score_range_bounds_are_inclusive(spark):
    rows = [
        (0, [1.0], "a"),
        (1, [100.0], "a"),
        *((i, [float(i)], "b") for i in (49, 50, 95, 96)),
    ]
    embeddings = create_small_table(spark, rows, SCHEMA)
    settings = MiningSettings(scale=1)
    triples = mine_hard_negatives(
        embeddings, col("vec_id") == 0, settings, label_col="kind"
    )
    assert_same_rows(triples, [(0, 1, 1, 95, 100, 95), (0, 1, 2, 50, 100, 50)])
    assert mine_hard_negatives(
        embeddings.limit(0), lit(True), label_col="kind"
    ).isEmpty()


def test_training_triples_job_matches_reference_sql(spark, medium_dir):
    actual = jobs.training_triples(spark, medium_dir).toArrow()
    expected = run_duckdb_query(medium_dir, "embeddings", jobs_sql.TRAINING_TRIPLES)
    assert len(expected) > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
