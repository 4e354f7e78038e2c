import numpy as np
import pytest

from ratewright.llm import collision_search, jobs
from ratewright.llm.collision_search import (
    CollisionIndex,
    SearchSettings,
    VectorIndex,
    build_index,
    find_nearest_neighbours,
)
from ratewright.sources.tables import create_small_table
from tests.llm.corpus import read_rows, add_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(neighbours, vectors, query_ids, k):
    """Validate ranks and scores, then return recall@k. Ids are row indices into ``vectors``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    neighbours = neighbours.sort_values(
        ["query_id", "score", "vec_id"], ascending=[True, False, True]
    )
    assert list(neighbours.query_id) == list(np.repeat(query_ids, k))
    assert list(neighbours["rank"]) == list(range(1, k + 1)) * len(query_ids)
    assert list(neighbours.score) == pytest.approx(
        cosines[neighbours.query_id, neighbours.vec_id], abs=1e-12
    )
    return np.mean(
        neighbours.score >= np.sort(cosines)[neighbours.query_id, -k] - 1e-12
    )


@pytest.mark.parametrize(
    "settings", [SearchSettings(), SearchSettings(shard_size=500, block_size=40)]
)
def test_recall_is_high_on_random_vectors(spark, settings):
    vectors = np.random.default_rng(5).normal(size=(2000, 32))
    embeddings = create_small_table(spark, enumerate(vectors.tolist()), SCHEMA)
    neighbours = find_nearest_neighbours(
        embeddings, embeddings.where("vec_id % 20 = 0"), 5, settings
    ).toPandas()
    assert compute_recall(neighbours, vectors, range(0, 2000, 20), 5) >= 0.95


def test_saved_sharded_index_preserves_recall_and_replicates_only_queries(
    spark, store, capsys
):
    vectors = np.random.default_rng(9).normal(size=(2400, 32))
    embeddings = create_small_table(spark, enumerate(vectors.tolist()), SCHEMA)
    with store.draft("index") as version:
        build_index(embeddings, SearchSettings(shard_size=100)).save(version)

    index = VectorIndex.load(store.current("index"))
    neighbours = index.search(embeddings.where("vec_id % 20 = 0"), 5)

    assert (index.n_shards, index.rows.count()) == (24, 2400)
    assert compute_recall(neighbours.toPandas(), vectors, range(0, 2400, 20), 5) >= 0.95
    neighbours.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("Generate") == 1


def test_score_floor_from_other_shards_prunes_candidates_without_losing_matches():
    vectors = np.random.default_rng(10).normal(size=(4000, 32))
    vectors[1] = vectors[0] + 0.3 * vectors[1]
    index = CollisionIndex(np.arange(len(vectors)), vectors, SearchSettings())
    restored_index = CollisionIndex(
        np.arange(len(vectors)), vectors, SearchSettings(), index.ranks
    )

    unpruned, _ = index.search(0, vectors[0], 5)
    pruned, _ = restored_index.search(0, vectors[0], 5, floor=0.8)

    assert 1 in pruned
    assert len(pruned) < len(unpruned) / 10


def test_verifies_few_candidates_when_neighbours_are_close():
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.normal(size=(500, 32)), 10, axis=0)
    vectors += 0.2 * rng.normal(size=vectors.shape)
    index = CollisionIndex(np.arange(len(vectors)), vectors, SearchSettings())
    verified, _ = index.search(0, vectors[0], 5)
    assert 5 <= len(verified)
    assert set(verified) <= set(range(1, 10))


@pytest.mark.parametrize("n_vectors", [255, 256, 3000])
def test_both_collision_counting_strategies_verify_same_candidates(
    monkeypatch, n_vectors
):
    vectors = np.random.default_rng(8).normal(size=(n_vectors, 16))
    index = CollisionIndex(np.arange(n_vectors), vectors, SearchSettings())

    def get_verified_candidates(ranks_per_visit):
        monkeypatch.setattr(collision_search, "_RANKS_PER_VISIT", ranks_per_visit)
        return [
            list(index.search(query_id, vectors[query_id], 5)[0])
            for query_id in range(20)
        ]

    assert get_verified_candidates(0) == get_verified_candidates(10**9)


def test_handles_edge_case_rows_ties_and_fewer_than_k_neighbours(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [-np.inf, 1.0]]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    rows += [(4, [3e200, 4e200]), (3, [0.0, 1e-200]), (2, [0.0, 5.0]), (5, [-2.0, 0.0])]
    rows += [(6, [1.0, 0.0, 0.0]), (7, [1.0]), (8, [2.0])]
    embeddings = add_conflicting_columns(create_small_table(spark, rows, SCHEMA))
    queries = embeddings.where("vec_id IS NULL OR vec_id NOT IN (2, 3, 4, 5, 8)")

    expected = [
        (1, 1, 4, 0.6),
        (1, 2, 2, 0.0),
        (1, 3, 3, 0.0),
        (1, 4, 5, -1.0),
        (7, 1, 8, 1.0),
    ]
    assert_same_rows(find_nearest_neighbours(embeddings, queries, 5), expected)
    assert find_nearest_neighbours(embeddings.limit(0), queries, 5).isEmpty()
    assert find_nearest_neighbours(embeddings, queries.limit(0), 5).isEmpty()


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vector = np.random.default_rng(7).normal(size=37).tolist()
    embeddings = create_small_table(spark, [(i, vector) for i in range(300)], SCHEMA)
    neighbours = find_nearest_neighbours(
        embeddings, embeddings.where("vec_id = 1"), 3, SearchSettings(shard_size=70)
    )
    assert_same_rows(neighbours, [(1, 1, 0, 1.0), (1, 2, 2, 1.0), (1, 3, 3, 1.0)])


def test_embedding_neighbours_job_has_high_recall(spark, medium_dir):
    embeddings = read_rows(medium_dir, "embeddings").sort_values("vec_id")
    neighbours = jobs.embedding_neighbours(spark, medium_dir).toPandas()
    for name in ("query_id", "vec_id"):
        neighbours[name] = embeddings.vec_id.searchsorted(neighbours[name])
    vectors = np.stack(embeddings.embedding).astype(float)
    assert (
        compute_recall(
            neighbours, vectors, np.flatnonzero(embeddings.vec_id % 50 == 0), 5
        )
        >= 0.9
    )
