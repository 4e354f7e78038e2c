import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from ratewright.llm import jobs
from ratewright.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    simhash_fingerprint,
    find_near_duplicate_groups,
)
from ratewright.sources.tables import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    prose,
    read_rows,
    make_documents_df,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, session_settings


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(["0", *bits]), 2)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_close_pairs(fingerprints, radius):
    return [
        pair
        for pair in combinations(set(fingerprints), 2)
        if hamming_distance(*pair) <= radius
    ]


def reference_duplicate_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = connected_components(
        fingerprints, brute_force_close_pairs(fingerprints, 2)
    )
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), value in zip(rows, fingerprints)
            if value in components[fingerprint]
        ]
        min_doc_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, f"{fingerprint:016x}", min_doc_id, len(member_ids)


@pytest.fixture(scope="module")
def rows():
    """Return edge-case rows, a chain of single-word edits, and many exact duplicates."""
    words = prose("drift", 900).split()
    edit_chain = []
    for step in range(40):
        words[20 * step] = f"edit{step}"
        edit_chain.append((1000 - step, " ".join(words)))
    return EDGE_CASE_ROWS + edit_chain + [(2000 + i, prose("copy")) for i in range(150)]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_edges_produce_same_components_as_brute_force(spark, radius):
    rng = random.Random(radius)
    fingerprints = [0, -1, -(2**63), 2**63 - 1]
    for _ in range(90):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            ((rng.choice(fingerprints) ^ flip_mask) + 2**63) % 2**64 - 2**63
        )

    edges = find_near_duplicate_edges(
        create_small_table(spark, zip(set(fingerprints)), "fingerprint long"), radius
    ).collect()

    assert len(set(edges)) == len(edges)
    assert all(hamming_distance(*edge) <= radius for edge in edges)
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, brute_force_close_pairs(fingerprints, radius)
    )


def test_groups_match_brute_force_for_chains_duplicates_and_edge_cases(spark, rows):
    expected = list(reference_duplicate_groups(rows))
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))

    assert_same_rows(find_near_duplicate_groups(docs_df), expected)

    members = {
        (int(fingerprint, 16), component) for _, fingerprint, component, _ in expected
    }
    assert any(
        a == b and hamming_distance(x, y) > 2
        for (x, a), (y, b) in combinations(members, 2)
    )
    assert find_near_duplicate_groups(docs_df.limit(0)).isEmpty()


def test_deduplication_keeps_exactly_one_row_per_group(spark, rows):
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)

    groups = reference_duplicate_groups(rows)
    expected = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, min_doc_id, _ in groups
        if doc_id == min_doc_id
    }
    actual = [
        (row.doc_id, f"{reference_simhash(row.text):016x}")
        for row in deduplicated_df.collect()
    ]
    assert Counter(actual) == Counter(expected)
    assert deduplicated_df.columns == docs_df.columns


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    docs_df = make_documents_df(spark, [(1, " Één\tTWO\n")])
    actual, expected = docs_df.select(
        simhash_fingerprint("text"), xxhash64(lit("Één two"))
    ).first()
    assert actual == expected


def test_job_matches_brute_force(spark, small_dir):
    sample = read_rows(small_dir, "documents")[["doc_id", "text"]].itertuples(
        index=False
    )
    assert_same_rows(
        jobs.simhash_components(spark, small_dir),
        reference_duplicate_groups(list(sample)),
    )


@pytest.mark.parametrize(
    ("max_broadcast_bytes", "shuffles_text"), [(1 << 20, False), (10, True)]
)
def test_text_is_shuffled_only_when_duplicate_keys_exceed_broadcast_limit(
    spark, capsys, max_broadcast_bytes, shuffles_text
):
    rows = [(doc_id, prose(doc_id % 20)) for doc_id in range(30)]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        docs_df = make_documents_df(spark, rows)
        deduplicated_df = drop_near_duplicates(
            docs_df, max_broadcast_bytes=max_broadcast_bytes
        )
        deduplicated_df.explain()
        assert ("Exchange hashpartitioning" in capsys.readouterr().out) == shuffles_text
        assert_same_rows(deduplicated_df, rows[:20])
