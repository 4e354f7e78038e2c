"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a given Hamming distance if and only if the balls of half that radius
around them intersect. Each distinct fingerprint therefore emits every variant in its half-radius
ball, and shuffling by variant co-locates all close pairs. A variant can only be emitted by the
fingerprints in its own half-radius ball (65 for a distance of 2), so there are no hot keys no
matter how many duplicates the corpus contains.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    lower,
    lpad,
    octet_length,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from ratewright.llm.frames import join_group_columns, unpack_row_struct, row_struct
from ratewright.llm.kernels import apply_text_udf
from ratewright.operators.graph import contract_to_stars
from ratewright.operators.joins import lookup
from ratewright.sources.workspace import materialize

_FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 1 << 15

# Estimated size of a row key in a broadcast table, excluding its id.
_KEY_BYTES = 100


def simhash_fingerprint(
    text: Column | str, shingle_words: int = 3, seed: int = 42
) -> Column:
    """Return the 64-bit SimHash of all of a text's word shingles, including repeats, as a long.

    ASCII letters are lowercased first. A bit is set if it is set in more than half of the shingles'
    XXH64 hashes. A text shorter than a shingle counts as one shingle; a null text or one with no
    words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return apply_text_udf(
        partial(_simhash, shingle_words=shingle_words, seed=seed), "long", text
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified ``(node, parent)`` edges that connect all fingerprints within Hamming
    distance ``max_distance``. The input ``fingerprint`` column must be distinct.

    A fingerprint within ``max_distance // 2`` bits of a variant is close to every other fingerprint
    in that variant's bucket. Linking them all to the smallest such fingerprint yields the same
    connected components as enumerating every pair.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    masks = split(
        lit(",".join(map(str, _hamming_ball_masks((max_distance + 1) // 2)))), ","
    )
    exploded = fingerprints.select(
        "fingerprint", explode(masks.cast("array<long>")).alias("mask")
    )
    variants = exploded.selectExpr("fingerprint ^ mask AS variant", "mask")

    fingerprint = expr("variant ^ mask")
    is_hub_candidate = bit_count("mask") <= max_distance // 2
    hub = F.min(when(is_hub_candidate, fingerprint)).over(Window.partitionBy("variant"))
    collisions = variants.select(fingerprint.alias("member"), hub.alias("hub")).filter(
        "member != hub"
    )
    edges = collisions.selectExpr(
        "greatest(member, hub) AS node", "least(member, hub) AS parent"
    )
    return edges.distinct().filter(bit_count(expr("node ^ parent")) <= max_distance)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, hexadecimal ``fingerprint``, ``component_id`` and ``component_size``.

    A component contains all rows transitively connected by close fingerprints. It is identified by
    its smallest id, which is null only if all its ids are null. Null texts and texts with no words
    have fingerprint zero and are matched like any other. Duplicate rows are preserved and other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    assignments = _assign_components(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return assignments.select(
        col("member.id").alias(id_col),
        lower(lpad(F.hex("fingerprint"), _FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        col("leader.id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Keep only the row with the smallest id in each component, with all its columns.

    Exactly one row per component is kept, even with duplicate rows, duplicate ids or null ids. The
    rest are removed by an anti join on their keys. If those keys fit in ``max_broadcast_bytes``,
    they are broadcast and no text is shuffled, except for leader rows that have exact duplicates.
    Larger key sets require a shuffle join.
    """
    assignments = _assign_components(
        docs, shingle_words, max_distance, id_col, text_col
    )
    is_leader = (col("member") == col("leader")).alias("leads")
    key_counts = (
        assignments.filter("component_size > 1").groupBy("member", is_leader).count()
    )
    duplicate_keys = materialize(key_counts.filter("NOT leads OR count > 1"))
    key_bytes = _KEY_BYTES + zeroifnull(octet_length(col("member.id").cast("string")))
    n_bytes, n_leaders = duplicate_keys.agg(
        zeroifnull(F.sum(key_bytes)), count_if("leads")
    ).first()
    duplicate_keys = (
        broadcast(duplicate_keys) if n_bytes <= max_broadcast_bytes else duplicate_keys
    )

    keyed_df = docs.select(_row_identity_key(id_col, text_col), row_struct())
    deduplicated_df = keyed_df.join(duplicate_keys, "member", "left_anti")
    if n_leaders:
        duplicated_leaders = keyed_df.join(
            duplicate_keys.filter("leads"), "member", "left_semi"
        )
        deduplicated_df = deduplicated_df.unionByName(
            duplicated_leaders.dropDuplicates(["member"])
        )
    return unpack_row_struct(deduplicated_df, {})


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's key (``member``), fingerprint and smallest component key (``leader``)."""
    fingerprint = simhash_fingerprint(text_col, shingle_words).alias("fingerprint")
    members = materialize(docs.select(_row_identity_key(id_col, text_col), fingerprint))
    min_member = F.min("member").alias("first")
    n_rows = count("*").alias("n_rows")
    fingerprint_groups = materialize(
        members.groupBy("fingerprint").agg(min_member, n_rows)
    )

    star_edges = contract_to_stars(
        materialize(find_near_duplicate_edges(fingerprint_groups, max_distance))
    )
    with_roots = lookup(
        fingerprint_groups,
        star_edges.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
    )
    with_roots = with_roots.withColumn("root", coalesce("parent", "fingerprint"))
    leader = F.min("first").alias("leader")
    size = F.sum("n_rows").alias("component_size")
    components = materialize(
        with_roots.groupBy("root").agg(leader, size, count("*").alias("width"))
    )

    with_leaders = join_group_columns(
        with_roots, components, "root", "width", spread="fingerprint"
    )
    with_leaders = materialize(
        with_leaders.select("fingerprint", "n_rows", "leader", "component_size")
    )
    return join_group_columns(
        members, with_leaders, "fingerprint", "n_rows", spread="member"
    )


def _row_identity_key(id_col: str, text_col: str) -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes different texts with the same id."""
    return struct(
        isnull(id_col).alias("lacks_id"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("digest"),
    ).alias("member")


def _simhash(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    bit_counts = np.zeros(_FINGERPRINT_BITS, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _hamming_ball_masks(radius: int) -> list[int]:
    """Return every signed 64-bit mask with at most ``radius`` bits set."""
    subsets = (
        bits
        for size in range(radius + 1)
        for bits in combinations(range(_FINGERPRINT_BITS), size)
    )
    masks = [sum(1 << bit for bit in bits) for bits in subsets]
    return np.array(masks, dtype=np.uint64).view(np.int64).tolist()
